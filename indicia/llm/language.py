"""Language of whole texts and of the spans of mixed ones, from n-grams learned on labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import renamed, schema_of, texts_of
from indicia.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled documents that the model is learned from: about so many of each language, taken by a hash of their ids.
DOCUMENTS_A_LANGUAGE = 3_000
#: Table size for hashed n-grams; with the languages it bounds the model.
BUCKETS = 1 << 16
#: What a change of language inside a text costs, in nats.
SWITCH_PENALTY = 12.0
#: What a word costs a language that does not use the word's script.
FOREIGN_SCRIPT = 30.0
#: By how many nats random letters must explain a text better than every language for it to count as none.
UNLIKELY = 30.0
#: Words whose scores a worker process remembers; it then starts afresh.
REMEMBERED_WORDS = 400_000

#: Letters and what else \\w holds but digits and underscores.
WORD = re.compile(r"[^\W\d_]+")

#: First code point of each script's ranges; other letters between them count with the range they lie in.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"),
    (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"),
    (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"), (0x2E80, "Han"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFE70, "Arabic"), (0xFF00, "Latin"), (0x10000, "Other"),
    (0x20000, "Han"),
)
_STARTS = np.array([a for a, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_OF_RANGE = np.array([_NAMES.index(name) for _, name in SCRIPTS])


def script_of(words: list[str]) -> np.ndarray:
    """The script of each word's first character, as a number."""
    return _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, [ord(w[0]) for w in words], "right") - 1]


def grams_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three-letter windows of all words in lower case, their ends marked, and where each word's begin."""
    marked = [f"<{w.lower()}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(w) for w in marked])
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    buckets = ((mixed * np.uint64(0x165667B19E3779F9)) >> np.uint64(40)) % np.uint64(BUCKETS)
    inside = np.ones(len(codes), bool)
    inside[ends - 1] = inside[ends - 2] = False
    return buckets[inside[:-2]].astype(np.int64), np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(words))


@dataclass
class LanguageModel:
    """``weights``: log-probability of every bucket in every language; ``writes``: which scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language; where some language uses its script, the others lose theirs."""
        buckets, begins = grams_of(words)
        used = self.writes[script_of(words)]
        return np.add.reduceat(self.weights[buckets], begins) - FOREIGN_SCRIPT * (~used & used.any(1, keepdims=True))

    @cached_property
    def known(self) -> WordScores:
        """The words that this worker process has met; a broadcast model keeps them from task to task."""
        return WordScores(self)


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          documents_a_language: int = DOCUMENTS_A_LANGUAGE) -> LanguageModel:
    """Learn from about ``documents_a_language`` documents of each label.

    Rows without a label or text are passed over. The counts come back to the
    driver as one number for each bucket and language at most.
    """
    rows = renamed(labelled, id=id_col, text=text_col, lang=lang_col).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_NAMES), 0), bool))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents_a_language / n))))
    drawn = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = seen.setdefault(lang, np.zeros(BUCKETS + len(_NAMES), np.int64))
                if words := WORD.findall(text):
                    own[:BUCKETS] += np.bincount(grams_of(words)[0], minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(script_of(words), [len(w) for w in words], len(_NAMES)).astype(np.int64)
        for lang, own in seen.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "feature": used, "n": own[used]})

    counts = rows.where(drawn).mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    table[counts["feature"], counts["lang"].map(languages.index).astype(int)] = counts["n"]
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    weights = np.log((grams + 0.2) / (grams.sum(0) + 0.2 * BUCKETS))
    return LanguageModel(languages, weights.astype(np.float32), scripts > 0.02 * scripts.sum(0))


@dataclass
class WordScores:
    """Scores of the words that a task has met, as rows of one growing table; row 0 stands for words without letters."""

    model: LanguageModel
    rows: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.scores = np.zeros((1024, len(self.model.languages)), np.float32)
        self.letters = np.zeros(1024, np.int32)
        self.used = 1

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self.rows) >= REMEMBERED_WORDS:
            self.rows, self.used = {}, 1
        new = []
        for word in set(words).difference(self.rows):
            if word.isalpha() or any(map(str.isalpha, word)):
                new.append(word)
            else:
                self.rows[word] = 0
        if new:
            end = self.used + len(new)
            if end > len(self.letters):
                more = max(end, 2 * len(self.letters)) - len(self.letters)
                self.scores = np.concatenate([self.scores, np.zeros((more, self.scores.shape[1]), np.float32)])
                self.letters = np.concatenate([self.letters, np.zeros(more, np.int32)])
            self.scores[self.used : end] = self.model.score_words(new)
            self.letters[self.used : end] = [len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in new]
            self.rows.update(zip(new, range(self.used, end)))
            self.used = end
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))


def best_labels(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The labels with the highest sum of word scores less ``penalty`` for each change (Viterbi).

    Most texts need one label: where no stretch of words gains more than the
    penalty by any other labels, the single best label is the best path.
    """
    n, k = scores.shape
    best = int(scores.sum(0, dtype=np.float64).argmax())
    if k == 1:
        return np.zeros(n, np.int64)
    gain = np.cumsum(np.delete(scores, best, 1).max(1) - scores[:, best], dtype=np.float64)
    if (gain - np.minimum.accumulate(np.concatenate([[0.0], gain[:-1]]))).max() <= penalty:
        return np.full(n, best)
    came_from = np.empty((n, k), np.int64)
    total, stay = np.zeros(k), np.arange(k)
    for i in range(n):
        top = int(total.argmax())
        changed = total[top] - penalty > total
        came_from[i] = np.where(changed, top, stay)
        total = np.where(changed, total[top] - penalty, total) + scores[i]
    path = np.empty(n, np.int64)
    label = int(total.argmax())
    for i in range(n - 1, -1, -1):
        path[i] = label
        label = came_from[i, label]
    return path


def label_text(text: str, words: WordScores) -> tuple[str, float, list[dict]]:
    """The text's main language, the share of its letters in that language's spans, and the spans.

    Spans cover the whole text, each from the first word of its language to the next span.
    """
    found = WORD.findall(text)
    at = words.look_up(found)
    letters = words.letters[at]
    languages = words.model.languages
    if not letters.any() or not languages:
        return UNDETERMINED, 0.0, []
    path = best_labels(words.scores[at])
    per_language = np.bincount(path, letters, len(languages))
    top = int(per_language.argmax())
    changes = np.flatnonzero(np.diff(path)) + 1
    begins = [0]
    if len(changes):
        begins += np.array([m.start() for m in WORD.finditer(text)])[changes].tolist()
    spans = [{"begin": a, "end": b, "lang": languages[path[i]]} for a, b, i in zip(begins, [*begins[1:], len(text)], [0, *changes])]
    return languages[top], float(per_language[top] / letters.sum()), spans


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, lang_pred, score (0 to 1) and spans (begin, end in characters, lang).

    A null text, one without a letter, or a model without languages gives
    ``und``, 0 and no spans. Repeated rows and ids each give their own row;
    no other column is read.
    """
    rows = renamed(docs, id=id_col, text=text_col)
    schema = schema_of(rows, ["id"], "lang_pred string, score double, spans array<struct<begin: int, end: int, lang: string>>")
    spans_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x languages numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value.known
        for batch in batches:
            lang, score, spans = zip(*(label_text(t, words) for t in texts_of(batch))) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, spans_type)], ["id", "lang_pred", "score", "spans"])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def recognised_language(text: str, words: WordScores) -> str | None:
    """The text's main language; ``und`` if it has no letters or its words are less likely in any language than random letters are.

    Single unknown words don't suffice for that: the text must be unlikelier by UNLIKELY nats. None if the model has no languages.
    """
    at = words.look_up(WORD.findall(text))
    letters, languages = words.letters[at], words.model.languages
    if not letters.any():
        return UNDETERMINED
    if not languages:
        return None
    path = best_labels(words.scores[at])
    likelihood = words.scores[at, path].sum(dtype=np.float64) + letters.sum() * np.log(BUCKETS)
    return UNDETERMINED if likelihood < -UNLIKELY else languages[int(np.bincount(path, letters).argmax())]


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows, with all their columns, whose text is in a recognisable language, however many others it is mixed with.

    Rows without a label get the language found in ``lang_col``. Null texts,
    texts without a letter and strings of random letters go. A model without
    languages can tell none, so every text with letters stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x languages numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value.known
        for batch in batches:
            found = pa.array([recognised_language(t, words) for t in texts_of(batch, text_col)], pa.string())
            at = batch.schema.get_field_index(lang_col)
            labelled = batch.set_column(at, batch.schema.field(at), pc.coalesce(batch.column(at), found.cast(batch.schema.field(at).type)))
            yield labelled.filter(pc.fill_null(pc.not_equal(found, UNDETERMINED), True))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of the ids, kept from learning so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
