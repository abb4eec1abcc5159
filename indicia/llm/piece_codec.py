"""SentencePiece ids of whole texts, and the way back.

The SentencePiece library encodes ordinary texts. Giant ones are cut into
chunks of equal size, wherever that falls. The chunks' matrices of best scores
fix the pieces at their borders, and every chunk gives the ids of its own part
of the best path (see ``piece_paths``).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import map_groups, renamed, schema_of, texts_of, tokenizer_file, written
from indicia.llm.piece_paths import Chunk, borders, paths_of
from indicia.llm.pieces import SPACE, PieceModel, load, spaced
from indicia.sources.tables import read_table

#: Texts of so many characters or more are cut into chunks of about so many.
CHUNK_CHARS = 65_536
#: Texts whose ids are handed on at once; Spark's own batches can hold thousands of long ones.
TEXTS_AT_ONCE = 256


def chunks_of(text: str, size: int, model: PieceModel) -> Iterator[str]:
    """The text in chunks of ``size`` characters, and as many more as it takes to the next place that no piece spans."""
    begin = 0
    while begin < len(text):
        end = begin + size
        while end < len(text) and text[end - 1 : end + 1] in model.pairs:
            end += 1
        yield text[begin:end]
        begin = end


def chunk_ids(chunk: str, model: PieceModel) -> bytes:
    """Ids of a chunk of a spaced text, as little-endian 32-bit numbers.

    The library puts a space before every text. A line break keeps it apart from the chunk, and the ids of both are taken off.
    """
    return np.array(model.library.encode("\n" + chunk)[len(model.library.encode("\n")) :], "<i4").tobytes()


def _id_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(b) // 4 for b in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def _encode_giants(giants: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """(row, ids) of the texts that are cut into chunks."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = paths_of(model).longest
        for batch in batches:
            for row, text in zip(batch["row"], map(spaced, batch["text"])):
                for k, at in enumerate(range(0, len(text), chunk_chars)):
                    yield pd.DataFrame({"row": [row], "chunk": [k], "before": [text[max(0, at - reach) : at]], "part": [text[at : at + chunk_chars + reach]],
                                        "size": [min(chunk_chars, len(text) - at)]})

    def read(batch: pd.DataFrame) -> Iterator[Chunk]:
        return (Chunk(*given, paths_of(model)) for given in zip(batch["before"], batch["part"], batch["size"]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["row", "chunk"]].assign(matrix=[pickle.dumps(c.matrix()) for c in read(batch)])

    def border(text: pd.DataFrame) -> pd.DataFrame:
        states = borders([pickle.loads(m) for m in text["matrix"]])
        return text[["row", "chunk"]].assign(ends=[pickle.dumps(pair) for pair in pairwise(states)])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["row", "chunk"]].assign(ids=[c.ids(*pickle.loads(ends)) for c, ends in zip(read(batch), batch["ends"])])

    chunks = giants.mapInPandas(cut, "row long, chunk int, before string, part string, size int").repartition("row", "chunk")
    chunks = written(chunks, "text-chunks")
    ends = map_groups(chunks.mapInPandas(score, "row long, chunk int, matrix binary"), ["row"], ["chunk"], border, "row long, chunk int, ends binary")
    encoded = chunks.join(ends, ["row", "chunk"]).mapInPandas(encode, "row long, chunk int, ids binary")
    return map_groups(encoded, ["row"], ["chunk"], lambda t: pd.DataFrame({"row": t["row"][:1], "ids": [b"".join(t["ids"])]}), "row long, ids binary")


def encode_pieces(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row its id and ``ids``, those that the SentencePiece library gives without begin and end tokens.

    Texts of ``chunk_chars`` characters or more are encoded in chunks of that
    size, even within one endless word. A null or empty text gives an empty list; repeated rows and ids
    each give their own row; other columns are not read.
    """
    rows = renamed(docs, id=id_col, text=text_col)
    giant = F.length("text") >= chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load(model).library
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            done = [np.array(library.encode(t), "<i4").tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _id_lists(done)], ["id", "ids"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), _id_lists(batch.column("ids").to_pylist())], ["id", "ids"])

    schema = schema_of(rows, ["id"], "ids array<int>")
    small = rows.where(~F.coalesce(giant, F.lit(False))).mapInArrow(encode, schema)
    giants = written(rows.where(giant).withColumn("row", F.monotonically_increasing_id()), "giant-texts")
    large = giants.select("row", "id").join(_encode_giants(giants.select("row", "text"), model, chunk_chars), "row").select("id", "ids")
    return small.unionByName(large.mapInArrow(listed, schema)).withColumnRenamed("id", id_col)


@lru_cache(2)
def piece_bytes(model: bytes) -> pa.Array:
    """The bytes that each id stands for, null for ids of control pieces."""
    pieces = load(model)
    known = {i: p.replace(SPACE, " ").encode() for p, i in pieces.ids.items()} | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
    return pa.array(map(known.get, range(max(known) + 1)), pa.large_binary())


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids", into: str = "text") -> DataFrame:
    """The rows with the text of their ids in ``into``; null ids give null, unknown ids an error.

    The model's own space sign (U+2581) in a text comes back as a space, as with the library.
    """

    def text_of(ids: pa.Array) -> str:
        pieces = piece_bytes(model).take(ids)
        if pieces.null_count:
            raise ValueError("ids without a piece")
        return b"".join(pieces.buffers()[2:]).decode(errors="replace").removeprefix(" ") if len(ids) else ""

    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([text_of(ids.values) if ids.is_valid else None for ids in lists], pa.string())

    return encoded.withColumn(into, F.arrow_udf(decode, "string")(ids_col))


def piece_codec_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids, their number, and the checksum of the text that they give back."""
    model = tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.crc32("text").alias("decoded_crc32"))
