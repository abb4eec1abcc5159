"""Exact best inner products of query vectors against all vectors, by distances to pivots."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.llm.common import map_groups, renamed, schema_of, written
from indicia.llm.vectors import finite_rows, stacked
from indicia.sources.tables import read_table

PIVOTS = 48
#: Rows of a block; a task compares one block of queries with one of candidates.
QUERIES_A_BLOCK = 1024
CANDIDATES_A_BLOCK = 8192
#: Candidates that are evaluated at once, in the order of their bounds.
STEP = 512


def inner_products(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact whole-number inner products of whole-number vectors; held within the range of a long."""
    if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * max(1, x.shape[-1]) < 2**53:
        return (x @ q).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.array([max(-(2**63), min(2**63 - 1, int(v))) for v in exact(x) @ exact(q)], np.int64)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivots: np.ndarray,
                  pivot_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of what may be among the ``k`` best of each query.

    The distance of two vectors is at least the difference of their distances
    to any pivot, so the largest such difference bounds the inner product
    from above. Rows are evaluated in the order of that bound until it falls
    below the k-th best score so far, which starts at that of the pivots.
    """
    distance = lambda a: np.sqrt(np.maximum(0, (a**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * a @ pivots.T))
    to_pivots, squares, sizes = distance(rows), (rows**2).sum(1), np.sqrt((pivots**2).sum(1))
    for q, own, here in zip(queries, query_ids, distance(queries)):
        apart = np.zeros(len(rows))
        for p in range(len(pivots)):
            rounding = 1e-7 * (np.sqrt(squares) + math.sqrt(q @ q) + 2 * sizes[p])
            np.maximum(apart, np.abs(to_pivots[:, p] - here[p]) - rounding, out=apart)
        bound = (q @ q + squares - apart**2) / 2
        bound += 1e-12 * (q @ q + squares) + 1
        order = np.argsort(-bound)
        known = np.sort(inner_products(pivots[pivot_ids != own], q))
        least = known[-k] if len(known) >= k else -np.inf
        best = np.zeros(0, np.int64)
        best_ids = np.zeros(0, np.int64)
        for at in range(0, len(order), STEP):
            part = order[at : at + STEP]
            if bound[part[0]] < least:
                break
            part = part[ids[part] != own]
            best, best_ids = np.concatenate([best, inner_products(rows[part], q)]), np.concatenate([best_ids, ids[part]])
            top = np.lexsort((best_ids, ~best))[:k]
            best, best_ids = best[top], best_ids[top]
            if len(best) == k:
                least = max(least, best[-1])
        yield from ((int(own), int(i), int(s)) for i, s in zip(best_ids, best) if s >= least)


def search(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Every component x counts as floor(256 * x). ``is_query`` is a condition on
    the column ``id``. Equal scores rank by id. Rows whose id is null or whose
    vector is null, empty or not wholly finite take no part; of rows with the
    same id one vector (the smallest by its bytes) does. Shorter vectors count
    as filled with zeros.
    """
    rows = renamed(vectors, id=id_col, vector=vector_col).where("id IS NOT NULL")

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [None if v is None else np.floor(256 * v.astype(np.float64)) for v in finite_rows(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([None if v is None else v.tobytes() for v in whole], pa.binary())], ["id", "vector"])

    table = rows.mapInArrow(scaled, schema_of(rows, ["id"], "vector binary")).where("vector IS NOT NULL")
    table = written(table.groupBy(F.col("id").cast("long").alias("id")).agg(F.min("vector").alias("vector")), "vectors")
    drawn = table.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    pivot_rows, pivot_ids = [np.frombuffer(v) for v in drawn["vector"]], drawn["id"].to_numpy(np.int64)
    blocks = max(1, -(-table.count() // CANDIDATES_A_BLOCK))
    query_blocks = max(1, -(-table.where(is_query).count() // QUERIES_A_BLOCK))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = table.select("id", "vector", F.lit(False).alias("query"), number(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = table.where(is_query).select("id", "vector", F.lit(True).alias("query"), every(blocks).alias("block"), number(query_blocks).alias("query_block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asked, ids = group["query"].to_numpy(bool), group["id"].to_numpy(np.int64)
        every_row = stacked([np.frombuffer(v) for v in group["vector"]] + pivot_rows)
        mine, pivots = every_row[: len(group)], every_row[len(group) :]
        found = list(best_of_block(mine[asked], ids[asked], mine[~asked], ids[~asked], pivots, pivot_ids, k)) if (~asked).any() else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = map_groups(candidates.unionByName(queries), ["query_block", "block"], [], compare, "query_id long, vec_id long, score long", blocks * query_blocks)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth one."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, 5)
