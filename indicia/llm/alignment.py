"""Which tokens of two tokenizers cover the same bytes of a text.

For every text, two sparse matrices tell which bytes each token covers. Their
product links the tokens that overlap. Where tokens of both end together, the
text falls apart into groups, and the matrices of tokens and groups give the
links inside groups.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from indicia.llm import byte_pairs
from indicia.llm.common import renamed, schema_of, texts_of, tokenizer_file, written
from indicia.llm.piece_codec import CHUNK_CHARS, chunk_ids, chunks_of, piece_bytes
from indicia.llm.pieces import load, spaced
from indicia.sources.tables import read_table

#: Bytes of text whose matrices are made at once; only a single group can be longer.
MATRIX_BYTES = 1 << 17
#: Characters of text whose results are handed on at once; only a single text can be longer.
CHARS_AT_ONCE = 1 << 20
LISTS = ("a_ids", "b_ids", "link_a", "link_b", "group_a", "group_b")


class Rows(NamedTuple):
    """A sparse matrix of ones by rows: row k has its ones in the columns ``columns[starts[k]:starts[k + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[k], starts[k] + 1, ... (sizes[k] of them) of every k in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the non-zero entries of left times right, sorted.

    Each row of the product adds up the rows of ``right`` that the left row's ones name.
    """
    rows = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    sizes = np.diff(right.starts)
    if (sizes == 1).all():
        columns = right.columns[left.columns]
    else:
        sizes = sizes[left.columns]
        rows, columns = np.repeat(rows, sizes), right.columns[ranges(right.starts[left.columns], sizes)]
    keys = rows << 32 | columns
    if (keys[1:] < keys[:-1]).any():
        keys.sort()
    first = np.concatenate([np.zeros(min(1, len(keys)), int), np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys))


def by_column(of_row: np.ndarray) -> Rows:
    """The matrix whose row k has a single one, in column of_row[k]."""
    return Rows(np.arange(len(of_row) + 1), of_row)


class Alignment(NamedTuple):
    """Token positions (a, b) of the overlap links, and the group of each token."""

    link_a: np.ndarray
    link_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two tokenizations of the same bytes, given the bytes of each token (at least one)."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    ended = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 0), bool)
    ended[0, ends_a] = ended[1, ends_b] = True
    last_a, last_b = ended[1, ends_a], ended[0, ends_b]
    group_a, group_b, shared = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b, ends_a[last_a]
    # Blocks of whole groups, so that a giant text does not need matrices for all of its bytes.
    cuts = shared[np.flatnonzero(np.diff(shared // MATRIX_BYTES, append=-1))]
    links, a, b, at = [], 0, 0, 0
    for cut in cuts:
        to_a, to_b = np.searchsorted(ends_a, cut) + 1, np.searchsorted(ends_b, cut) + 1
        bytes_of_a = Rows(np.concatenate([[0], ends_a[a:to_a] - at]), np.arange(cut - at))
        b_of_bytes = by_column(np.repeat(np.arange(to_b - b), sizes_b[b:to_b]))
        rows, columns, _ = product(bytes_of_a, b_of_bytes)
        links.append((rows + a, columns + b))
        a, b, at = to_a, to_b, cut
    link_a, link_b = (np.concatenate(x) for x in zip(*links)) if links else (np.zeros(0, int), np.zeros(0, int))
    return Alignment(link_a, link_b, group_a, group_b)


def group_links(group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all tokens that share a group, from the matrices of tokens and groups."""
    n = int(group_b[-1]) + 1 if len(group_b) else 0
    rows, columns, _ = product(by_column(group_a), Rows(np.searchsorted(group_b, np.arange(n + 1)), np.arange(len(group_b))))
    return rows, columns


@lru_cache(2)
def _first_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-pair encoding without special tokens, and the bytes of each id."""
    tokens = {base64.b64decode(token): int(n) for token, n in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(tokens.values()) + 1, np.int64)
    sizes[list(tokens.values())] = list(map(len, tokens))
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=tokens, special_tokens={}), sizes


@lru_cache(2)
def _second_sizes(model: bytes) -> np.ndarray:
    return np.array([len(p) if p else 0 for p in piece_bytes(model).to_pylist()], np.int64)


def _second_ids(text: str, model: bytes) -> np.ndarray:
    if len(text) < CHUNK_CHARS:
        return np.array(load(model).library.encode(text), np.int32)
    return np.frombuffer(b"".join(chunk_ids(c, load(model)) for c in chunks_of(spaced(text), CHUNK_CHARS, load(model))), "<i4")


def _aligned(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    """Ids and LISTS for batches of ids and texts, about CHARS_AT_ONCE characters of text at once.

    The texts of a batch are aligned as one: both tokenizations end with each text.
    """
    encoding, sizes_a = _first_encoding(ranks)

    def ids_of(text: str) -> tuple[np.ndarray, np.ndarray]:
        b = _second_ids(text, model)
        if not text or b"".join(piece_bytes(model).take(pa.array(b)).buffers()[2:]) != (" " + text).encode():
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return np.array(byte_pairs.encode(encoding, " " + text), np.int32), b

    def lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    for batch in batches:
        texts, begin = texts_of(batch), 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and (end == begin or size + len(texts[end]) <= CHARS_AT_ONCE):
                size, end = size + len(texts[end]), end + 1
            a, b = zip(*map(ids_of, texts[begin:end]))
            to_a, to_b = np.cumsum([0, *map(len, a)]), np.cumsum([0, *map(len, b)])
            a, b = np.concatenate(a), np.concatenate(b)
            found = align(sizes_a[a], _second_sizes(model)[b])
            to_link = np.searchsorted(found.link_a, to_a)
            links, group = np.diff(to_link), np.append(found.group_a, 0)[to_a[:-1]]
            columns = [
                lists(to_a, a), lists(to_b, b),
                lists(to_link, found.link_a - np.repeat(to_a[:-1], links)), lists(to_link, found.link_b - np.repeat(to_b[:-1], links)),
                lists(to_a, found.group_a - np.repeat(group, np.diff(to_a))), lists(to_b, found.group_b - np.repeat(group, np.diff(to_b))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(begin, end - begin), *columns], ["id", *LISTS])
            begin = end


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the ids of both tokenizations and how they lie over each other.

    ``ranks`` is a byte-pair vocabulary (a), ``model`` a SentencePiece model
    (b); both encode a space and the text, without special tokens. a_ids and
    b_ids are the tokens; link_a and link_b the positions of the tokens that
    overlap; group_a and group_b the group of each token. A text that is null
    or empty, or that the model changes (it turns its own space sign into a
    space), has empty lists. Repeated rows each give their own; other columns
    are not read.
    """
    rows = renamed(docs, id=id_col, text=text_col)
    schema = schema_of(rows, ["id"], ", ".join(f"{name} array<int>" for name in LISTS))
    return rows.mapInArrow(lambda batches: _aligned(batches, ranks, model), schema).withColumnRenamed("id", id_col)


@lru_cache(1)
def _written_ids(ids: int) -> list[str]:
    """Each id followed by a comma, then each followed by a bar, then each followed by a semicolon."""
    return [f"{i}{sign}" for sign in ",|;" for i in range(ids)]


def groups_text(a_ids: np.ndarray, b_ids: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
    """The groups in order, each with its ids, as ``a1,a2|b1;a3|b2,b3;``: one string for each token."""
    ids = 1 << max(16, int(max(a_ids.max(initial=0), b_ids.max(initial=0))).bit_length())
    parts = np.empty(len(a_ids) + len(b_ids), np.int64)
    parts[np.arange(len(a_ids)) + np.searchsorted(group_b, group_a)] = a_ids + ids * (np.diff(group_a, append=-1) != 0)
    parts[np.arange(len(b_ids)) + np.searchsorted(group_a, group_b, "right")] = b_ids + 2 * ids * (np.diff(group_b, append=-1) != 0)
    # A group's last b id ends with a semicolon, its last a id with a bar.
    return list(map(_written_ids(ids).__getitem__, parts.tolist()))


def _chunks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each aligned batch as a chunk: a row for each document, and one for each pair of ids that the chunk links.

    A document's ``places`` tell for each of its links which of the chunk's pairs it is.
    """
    def filled(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(columns["chunk"])
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in schema], schema=schema)

    for number, batch in enumerate(batches):
        chunk = TaskContext.get().partitionId() << 32 | number
        a, b, link_a, link_b, group_a, group_b = (batch.column(name).flatten().to_numpy() for name in LISTS)
        to_a, to_b, to_link = (batch.column(name).offsets.to_numpy() for name in ("a_ids", "b_ids", "link_a"))
        n_a, n_b, links = np.diff(to_a), np.diff(to_b), np.diff(to_link)
        keys = a[link_a + np.repeat(to_a[:-1], links)].astype(np.int64) << 32 | b[link_b + np.repeat(to_b[:-1], links)]
        pairs, places, times = np.unique(keys, return_inverse=True, return_counts=True)
        n_groups = np.where(n_a > 0, np.append(group_a, 0)[to_a[1:] - 1] + 1, 0)
        before = np.cumsum(n_groups) - n_groups
        words = groups_text(a, b, group_a + np.repeat(before, n_a), group_b + np.repeat(before, n_b))
        texts = ["".join(words[i:j])[:-1] for i, j in pairwise((to_a + to_b).tolist())]
        yield filled({
            "chunk": pa.array(np.full(len(n_a), chunk)), "id": batch.column("id"), "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
            "groups_sha256": pa.array([t and hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
            "places": pa.ListArray.from_arrays(pa.array(to_link), pa.array(places.astype(np.int32))),
        })
        yield filled({"chunk": pa.array(np.full(len(pairs), chunk)), "pair": pa.array(pairs), "place": pa.array(np.arange(len(pairs))), "times": pa.array(times)})


def link_statistics(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of its alignment.

    The count of a pair of ids is the number of links between them in all
    rows. n_best counts the links whose pair has the highest count of its b
    id, ties included; count_sum adds up the counts of all links. The digest
    is that of ``groups_text``, empty without tokens. See ``align_tokens`` for
    nulls, repeated rows and other columns.

    Links are never shuffled. Each chunk of documents lists its different
    pairs once, looks up their counts, and gets them back for its documents.
    """
    rows = renamed(docs, id=id_col, text=text_col)
    schema = schema_of(rows, ["id"], "chunk long, n_a long, n_b long, n_groups long, groups_sha256 string, places array<int>, pair long, place int, times long")
    arrow = to_arrow_schema(schema)
    chunks = written(rows.mapInArrow(lambda batches: _chunks(_aligned(batches, ranks, model), arrow), schema), "aligned-chunks")
    pairs = chunks.where("pair IS NOT NULL").select("chunk", "pair", "place", "times")
    counts = written(pairs.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row for each id of the model's vocabulary, whatever the number of texts.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    looked_up = pairs.join(counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair").select(F.col("chunk").alias("of"), "place", "count", "best")
    documents = chunks.where("pair IS NULL").drop("pair", "place", "times")
    out = schema_of(rows, ["id"], "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

    def total(of_documents: pa.Table, of_pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(of_pairs.num_rows, np.int64), np.zeros(of_pairs.num_rows, np.int64)
        place = of_pairs["place"].to_numpy()
        count[place], best[place] = of_pairs["count"].to_numpy(), of_pairs["best"].to_numpy()
        places = of_documents["places"].combine_chunks()
        sums = [np.concatenate([[0], np.cumsum(x[places.flatten().to_numpy()])]) for x in (best, count)]
        links = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
        totals = {"n_links": np.diff(links), "n_best": np.diff(sums[0][links]), "count_sum": np.diff(sums[1][links])}
        return pa.table({f: totals[f] if f in totals else of_documents[f] for f in out.names})

    joined = documents.groupBy("chunk").cogroup(looked_up.groupBy("of")).applyInArrow(total, out)
    return joined.withColumnRenamed("id", id_col)


def alignment_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-pair vocabulary and of a SentencePiece model lie over each other in every document."""
    ranks, model = (tokenizer_file(tokenizer_dir, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return link_statistics(read_table(spark, data_dir, "documents"), ranks, model)
