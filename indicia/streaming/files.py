"""Periodic ingest of newly landed files into the raw table.

A landing is ingested unless an earlier ingested landing of the same path has
identical content (same SHA-256). The stream carries no contents: the state
store remembers the (path, hash) pairs, and of each new pair the first landing
goes on. Each micro-batch then copies the contents of these landings from its
own input files into an attempt folder under its own batch folder of the raw
table. A replayed batch whose earlier attempt committed writes nothing; an
attempt that never committed left only Spark's hidden temporary files. So stops
and restarts give the same rows, none twice, and nothing is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from indicia.plans.tables import committed
from indicia.streaming.common import run_dirs, start, table_stream

BATCH_FOLDER = "batch"


def _attempts(spark: SparkSession, raw_dir: str) -> dict[int, str]:
    """Micro-batch -> folder of its first committed attempt; what never committed is not read."""
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(raw_dir)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for batch in fs.listStatus(top) if fs.exists(top) else ():
        for attempt in sorted(a.getPath().toString() for a in fs.listStatus(batch.getPath())):
            if committed(spark, attempt):
                found.setdefault(int(batch.getPath().getName().partition("=")[2]), attempt)
    return found


def _read(spark: SparkSession, attempts: list[str]) -> DataFrame | None:
    return reduce(DataFrame.unionByName, [spark.read.parquet(a) for a in attempts]) if attempts else None


def _first_landing(key: tuple, landings: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Of a (path, hash) that is new, the first landing; nothing if it was ingested before."""
    if not state.exists:
        state.update((True,))
        yield pd.concat(landings).sort_values(["landed_at", "file_id"])[:1][["file_id", "input_file"]]


def start_file_ingest(spark: SparkSession, landings: DataFrame, raw_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    hashed = landings.select("path", F.sha2("content", 256).alias("sha256"), "landed_at", "file_id", F.col("_metadata.file_path").alias("input_file"))
    chosen = hashed.groupBy("path", "sha256").applyInPandasWithState(
        _first_landing, "file_id long, input_file string", "ingested boolean", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _attempts(spark, raw_dir):
            return
        ids = batch.persist()
        inputs = [r.input_file for r in ids.select("input_file").distinct().collect()]
        if inputs:  # the files of this micro-batch
            rows = spark.read.schema(landings.schema).parquet(*inputs).withColumn("sha256", F.sha2("content", 256))
            rows.join(ids, "file_id", "left_semi").write.mode("errorifexists").parquet(f"{raw_dir}/{BATCH_FOLDER}={batch_id}/attempt={uuid.uuid4().hex[:12]}")
        ids.unpersist()

    return start(chosen, write, checkpoint, available_now, "10 minutes")


def ingested_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _read(spark, list(_attempts(spark, raw_dir).values()))
    if raw is None:
        return spark.createDataFrame([], "file_id long, path string, landed_at timestamp")
    return raw.select("file_id", "path", "landed_at")


def incremental_file_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_dir, checkpoint = run_dirs(spark, "file_ingest", data_dir)
    start_file_ingest(spark, table_stream(spark, data_dir, "landed_files"), raw_dir, checkpoint).awaitTermination()
    return ingested_files(spark, raw_dir)


# After the whole stream: the first landing of every (path, content) pair in landing order.
INCREMENTAL_FILE_INGEST_SQL = """
SELECT file_id, path, landed_at FROM (
  SELECT file_id, path, landed_at,
         row_number() OVER (PARTITION BY path, sha256(content) ORDER BY landed_at, file_id) AS rn
  FROM landed_files) f
WHERE rn = 1
"""
