"""Token counts of whole texts by byte-pair merging, without making the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import renamed, schema_of, texts_of, tokenizer_file
from indicia.llm.pieces import WORD, PieceModel, load, spaced
from indicia.sources.tables import read_table

#: Words whose count a worker process remembers (about 100 MB); it then starts afresh.
REMEMBERED_WORDS = 500_000


class WordTokens(dict):
    """Tokens of each word, counted when it is first met."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        n = self[word] = count_word(word, self.model)
        return n


def count_word(word: str, model: PieceModel) -> int:
    """Symbols minus merges; a character without a piece counts as its bytes.

    The neighbours of every symbol form a linked list. A heap gives the
    adjacent pair whose piece ranks first (the leftmost, if several do), and
    each merge offers the new symbol's two pairs. Pairs that an earlier merge
    has changed are passed over when they come up.
    """
    scores, n = model.scores, len(word)
    symbol = list(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(-scores[p], i, p) for i in range(n - 1) if (p := word[i : i + 2]) in scores]
    heapify(heap)
    left = n
    while heap:
        _, i, piece = heappop(heap)
        j = after[i]
        if not symbol[i] or j == n or symbol[i] + symbol[j] != piece:
            continue
        symbol[i], symbol[j], after[i] = piece, "", after[j]
        left -= 1
        if after[i] < n:
            before[after[i]] = i
            if (p := piece + symbol[after[i]]) in scores:
                heappush(heap, (-scores[p], i, p))
        if before[i] >= 0 and (p := symbol[before[i]] + piece) in scores:
            heappush(heap, (-scores[p], before[i], p))
    return left + sum(len(s.encode()) - 1 for s in symbol if len(s) == 1 and s not in scores)


@lru_cache(2)
def word_tokens(model: bytes) -> WordTokens:
    return WordTokens(load(model))


def count_tokens(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Counts equal those of the SentencePiece library for ``model`` without
    begin and end tokens. A null text counts as empty; repeated rows and ids
    each give their own row; other columns are not read.
    """
    rows = renamed(docs, id=id_col, text=text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(model)
        for batch in batches:
            n = [sum(map(tokens.__getitem__, WORD.findall(spaced(t)))) for t in texts_of(batch)]
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(run, schema_of(rows, ["id"], "n_bytes long, n_tokens long"))
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which documents exceed a context of 4,096 tokens, and by how much."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir, "piece_bpe_32k.model"), 4096)
