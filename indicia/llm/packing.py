"""Documents cut into pieces of at most one training sequence, and pieces packed into few sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.llm import byte_pairs
from indicia.llm.common import renamed, schema_of, texts_of, tokenizer_file, written
from indicia.sources.tables import read_table

#: Pieces that one task packs. Each such share may end in a few sequences that are not full.
PIECES_A_TASK = 200_000


def cut_documents(docs: DataFrame, ranks: bytes, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each row's token ids followed by ``end_id``, in pieces of at most ``capacity``.

    Returns the id, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit numbers, as binary). Of a document longer
    than ``capacity`` the first piece takes what is over, the others are full.
    A null text counts as empty, so it gives the end id alone. Repeated rows
    and ids each give their own pieces; other columns are not read.
    """
    rows = renamed(docs, id=id_col, text=text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pairs.load(ranks)
        for batch in batches:
            row, piece, start, length, ids = [], [], [], [], []
            for k, text in enumerate(texts_of(batch)):
                tokens = np.array([*byte_pairs.encode(encoding, text), end_id], "<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens), capacity), len(tokens)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(k)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            columns = [batch.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(run, schema_of(rows, ["id"], "piece int, start long, length long, ids binary")).withColumnRenamed("id", id_col)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length.

    A sequence holds at most two pieces above a third of its capacity. They
    are matched first: each, from the largest down, takes the largest other
    one that fits beside it, which leaves the most pairs. The smaller pieces,
    from the largest down, each go into the tightest gap that holds them. Bit
    masks of the lengths and gaps at hand make both searches a few operations.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    n_large = int((lengths > capacity / 3).sum())
    waiting: dict[int, list[int]] = {}
    for i in order[:n_large][::-1].tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    at_hand = sum(1 << n for n in waiting)
    gaps: dict[int, list[int]] = {}
    open_gaps = count = 0

    def take(n: int) -> int:
        nonlocal at_hand
        i = waiting[n].pop()
        if not waiting[n]:
            at_hand &= ~(1 << n)
        return i

    def leave(number: int, gap: int) -> None:
        nonlocal open_gaps
        if gap:
            gaps.setdefault(gap, []).append(number)
            open_gaps |= 1 << gap

    while at_hand:
        size = at_hand.bit_length() - 1
        sequence[take(size)] = count
        beside = (at_hand & ((2 << (capacity - size)) - 1)).bit_length() - 1
        if beside > 0:
            i = take(beside)
            sequence[i], offset[i] = count, size
            size += beside
        leave(count, capacity - size)
        count += 1
    for i in order[n_large:].tolist():
        size = int(lengths[i])
        fits = open_gaps >> size
        if fits:
            gap = size + (fits & -fits).bit_length() - 1
            number = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps &= ~(1 << gap)
        else:
            number, gap, count = count, capacity, count + 1
        sequence[i], offset[i] = number, capacity - gap
        leave(number, gap - size)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """The rows with sequence_id and offset, by their column ``length`` (1 to ``capacity``).

    Offsets in a sequence follow on each other from 0. Rows are dealt out
    evenly to tasks that each pack a bounded number, whatever ids they carry.
    Carry no large columns along: pack first, then join them.
    """
    pieces = written(pieces, "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_A_TASK))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        share = [b for b in batches if len(b)]
        if share:
            rows = pd.concat(share, ignore_index=True)
            number, offset = pack_lengths(rows["length"].to_numpy(), capacity)
            yield rows.assign(sequence_id=number + (TaskContext.get().partitionId() << 40), offset=offset)

    fields = [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return pieces.repartition(tasks).mapInPandas(run, T.StructType(fields))


def packed_documents(docs: DataFrame, ranks: bytes, capacity: int) -> DataFrame:
    """Where every piece of every document lies, with the checksum of its ids."""
    pieces = cut_documents(docs, ranks, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence with all its ids, from placed pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))


def packing_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken"), 2048)
