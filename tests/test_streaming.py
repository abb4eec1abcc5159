"""Streams over input that lands in several files, stopped and restarted from their checkpoints."""

import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from indicia.operators import mobility
from indicia.streaming import accidents as acc_stream
from indicia.streaming import files as file_stream
from indicia.streaming.common import folder_stream, latest


def _land_in_parts(df, order_col, folder, parts):
    """Write the rows as separate Parquet files in order of ``order_col``, one call per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")


def _run_twice(spark, start, rows_dir, schema, table_dir, checkpoint, first_parts, all_parts):
    import os
    import shutil

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in range(1, first_parts + 1):
        for f in os.listdir(f"{rows_dir}/part{p}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{rows_dir}/part{p}/{f}", f"{src}/p{p}_{f}")
    start(spark, folder_stream(spark, src, schema, max_files=1), table_dir, checkpoint).awaitTermination()
    for p in range(first_parts + 1, all_parts + 1):
        for f in os.listdir(f"{rows_dir}/part{p}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{rows_dir}/part{p}/{f}", f"{src}/p{p}_{f}")
    start(spark, folder_stream(spark, src, schema, max_files=1), table_dir, checkpoint).awaitTermination()


def test_accident_stream_restarts_without_double_counting(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/accident_records.parquet")
    parts = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land_in_parts(raw, F.desc("extracted_at"), parts, 4)  # newest first
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(spark, acc_stream.start_accident_counts, parts, raw.schema, f"{out}/t", f"{out}/c", 2, 4)
    got = latest(spark, f"{out}/t").select("city", "period", "accidents")
    assert spark_rows(got)[1] == spark_rows(mobility.monthly_accidents(__import__("indicia.operators.silver", fromlist=["x"]).silver_accidents(raw)))[1]


def test_file_ingest_restart(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/landed_files.parquet")
    parts = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land_in_parts(raw, "landed_at", parts, 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(spark, file_stream.start_file_ingest, parts, raw.schema, f"{out}/raw", f"{out}/c", 1, 3)
    got = sorted((r.file_id, r.path) for r in file_stream.ingested_files(spark, f"{out}/raw").collect())
    # Brute force: walk the landings in time order and keep a landing unless the same path
    # already has an ingested landing with identical bytes.
    seen, want = set(), []
    for r in sorted(raw.collect(), key=lambda r: (r.landed_at, r.file_id)):
        key = (r.path, bytes(r.content))
        if key not in seen:
            seen.add(key)
            want.append((r.file_id, r.path))
    assert got == sorted(want)


def test_replayed_batch_keeps_its_committed_version(spark):
    from indicia.plans.tables import complete_versions
    from indicia.streaming.common import upsert_version

    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    first = spark.createDataFrame([("Madrid", "2024-01", 3)], "city string, period string, accidents long")
    upsert_version(spark, table, 0, first, ["city", "period"])
    # A replay of batch 0 with other rows must not change the committed version.
    upsert_version(spark, table, 0, spark.createDataFrame([("Madrid", "2024-01", 99)], first.schema), ["city", "period"])
    assert complete_versions(spark, table) == [1]
    assert [tuple(r) for r in latest(spark, table).collect()] == [("Madrid", "2024-01", 3)]
    second = spark.createDataFrame([("Madrid", "2024-01", 5), ("Bilbao", "2024-02", 1)], first.schema)
    upsert_version(spark, table, 1, second, ["city", "period"])
    assert sorted(tuple(r) for r in latest(spark, table).collect()) == [("Bilbao", "2024-02", 1), ("Madrid", "2024-01", 5)]
