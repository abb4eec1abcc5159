"""Vectors that point almost the same way, linked and grouped, by binary codes of random rotations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.llm.common import map_groups, renamed, schema_of, written
from indicia.llm.components import connected_components
from indicia.llm.vectors import finite_rows
from indicia.sources.tables import read_table

#: Vectors that one bucket of a table holds on average, and those of one block; a task compares two blocks.
VECTORS_A_BUCKET = 512
VECTORS_A_BLOCK = 1024
#: The chance that a pair just at the threshold shares no bucket; it falls steeply above it.
MISSED = 1e-4
#: Width of the estimates' confidence bounds, in standard deviations.
CONFIDENCE = 6.0


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation; the same for the same size and seed."""
    q, r = np.linalg.qr(np.random.default_rng([size, seed]).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def tables_for(n: int, cosine: float) -> tuple[int, int]:
    """(bits a key, tables) for ``n`` vectors: buckets keep their size, tables catch all but MISSED."""
    bits = max(1, min(30, round(math.log2(max(2, n / VECTORS_A_BUCKET)))))
    same = (1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-same)) if same < 1 else 1


def bucket_keys(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each vector and table, ``bits`` signs of its rotated coordinates as one number."""
    size = units.shape[1]
    planes = np.concatenate([rotation(size, 1 + k) for k in range(-(-bits * tables // size))], 1)[:, : bits * tables]
    signs = (units @ planes >= 0).reshape(len(units), tables, bits)
    return (signs * (1 << np.arange(bits))).sum(2).astype("<i4")


def units_of(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that squares of large numbers stay finite."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def close_pairs(units: np.ndarray, cosine: float) -> np.ndarray:
    """A square matrix of the pairs with at least that cosine, computed exactly where an estimate leaves it open.

    A vector's code is the signs of its rotated coordinates. Its inner product
    with any other vector, divided by that with the vector itself (the stored
    correction factor), estimates theirs without bias, and the factor gives
    the estimate's spread.
    """
    size = units.shape[1]
    turned = units @ rotation(size, 0)
    codes = np.where(turned >= 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned).sum(1)
    estimate = (codes.astype(np.float32) @ turned.T.astype(np.float32)) / factor[:, None]
    spread = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(size - 1, 1e-9))
    open_pairs = np.triu(estimate >= (cosine - 1e-5 - CONFIDENCE * spread)[:, None], 1)
    close = np.zeros((len(units), len(units)), bool)
    for a in range(0, len(units), 64):
        i, j = np.nonzero(open_pairs[a : a + 64])
        close[a + i, j] = (units[a + i] * units[j]).sum(1) >= cosine
    return close | close.T


def first_reachable(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the smallest row that links lead to."""
    label = np.full(len(links), -1)
    for start in range(len(links)):
        edge = np.array([start]) if label[start] < 0 else np.zeros(0, int)
        while len(edge):
            label[edge] = start
            edge = np.flatnonzero(links[edge].any(0) & (label < 0))
    return label


def link_vectors(vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: its id, n_links, component_id and kept.

    Rows link when the cosine of their vectors is at least ``cosine``.
    n_links counts the other rows linked directly; component_id is the
    smallest id reachable by links, the row's own included; ``kept`` marks rows
    with that id. Null, empty and zero vectors, and those with a null or
    non-finite component, link with nothing; nor do vectors of different
    lengths. Equal vectors are compared once and counted by their number.
    """
    rows = renamed(vectors, id=id_col, vector=vector_col)
    kind = np.float32 if rows.schema["vector"].dataType.elementType == T.FloatType() else np.float64

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [v.astype(kind).tobytes() if v is not None and v.any() else None for v in finite_rows(batch.column("vector"))]
            keys = [None if v is None else xxhash.xxh3_128_digest(v) for v in data]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.binary()), pa.array(data, pa.binary())], ["id", "node", "vector"])

    table = written(rows.mapInArrow(describe, schema_of(rows, ["id"], "node binary, vector binary")), "vectors")
    classes = written(table.where("node IS NOT NULL").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies")), "vector-classes")
    bits, tables = tables_for(classes.count(), cosine)

    def sort_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                units = units_of(np.array([np.frombuffer(v, kind) for v in part["vector"]]))
                yield pd.DataFrame({"node": part["node"], "size": size, "keys": [k.tobytes() for k in bucket_keys(units, bits, tables)]})

    keys = written(classes.select("node", "vector").mapInPandas(sort_out, "node binary, size int, keys binary"), "vector-keys")
    number = F.explode(F.sequence(F.lit(0), F.lit(tables - 1)))
    listed = keys.select("node", "size", "keys", number.alias("table")).withColumn("bucket", F.expr("substring(keys, 4 * table + 1, 4)")).drop("keys")
    bucket = ["table", "size", "bucket"]
    blocks = listed.groupBy(*bucket).count().where("count > 1").select(*bucket, F.ceil(F.col("count") / VECTORS_A_BLOCK).cast("int").alias("blocks"))
    placed = listed.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.concat(F.hex("bucket"), F.lit("-"), "size").alias("bucket"), "table", "node", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        at, block = int(group["table"].iloc[0]), group["block"].to_numpy()
        close = close_pairs(units_of(np.array([np.frombuffer(v, kind) for v in group["vector"]])), cosine)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            close &= block[:, None] != block[None, :]
        if at and close.any():  # an earlier table has counted pairs that share its bucket
            own = np.array([np.frombuffer(k, "<i4") for k in group["keys"]])
            for k in range(at):
                close &= own[:, k, None] != own[None, :, k]
        some = close.any(1)
        reached = group["node"].to_numpy()[first_reachable(close)]
        return pd.DataFrame({"node": group["node"][some], "to": reached[some], "n": (close @ group["copies"].to_numpy(np.float64))[some].astype(np.int64)})

    full = met.join(classes.join(keys.select("node", "keys"), "node"), "node")
    links = written(map_groups(full, ["bucket", "table", "low", "high"], [], compare, "node binary, to binary, n long"), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("to").alias("b")))
    counts = classes.select("node", "copies").join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    described = table.select("id", "node").join(counts, "node", "left")
    first = described.groupBy("component").agg(F.min("id").alias("first"))
    component_id = F.coalesce("first", "id")
    return described.join(first, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"))


def vector_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings: links of cosine 0.9 and more, and their groups."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), 0.9)
