"""Publication and refresh plans: atomic versions, reruns and resumption after a failed step."""

import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from indicia.operators import manifest
from indicia.plans import publish
from indicia.plans.tables import complete_versions, read_current


def test_refresh_resumes_after_a_failed_step(spark, sf001):
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = {"n": 0}

    def flaky(s, d, out):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure for the test")
        return out("first").select(F.count("*").alias("rows"))

    steps = [("first", lambda s, d, out: s.read.parquet(f"{d}/employment_rows.parquet").limit(5)), ("second", flaky)]
    try:
        publish.monthly_refresh(spark, sf001, run_dir, steps).collect()
    except RuntimeError:
        pass
    assert complete_versions(spark, f"{run_dir}/first") == [1]
    assert complete_versions(spark, f"{run_dir}/second") == []
    report = {r.step: (r.status, r.rows) for r in publish.monthly_refresh(spark, sf001, run_dir, steps).collect()}
    assert report == {"first": ("skipped", 5), "second": ("done", 1)}


def test_publish_twice_gives_the_same_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {k: v for k, v in publish.published_tables(spark, sf001).items() if k in ("silver_employment", "gold_employment")}
    first = spark_rows(publish.publish_tables(spark, tables, out))[1]
    second = spark_rows(publish.publish_tables(spark, tables, out))[1]
    assert first == second
    assert complete_versions(spark, f"{out}/gold_employment") == [1, 2]
    gold = read_current(spark, f"{out}/gold_employment")
    assert {"year", "month"} <= set(gold.columns)


def test_manifest_table_upsert_is_idempotent(spark, sf001):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/manifest"
    raw = spark.read.parquet(f"{sf001}/download_manifest.parquet")
    once = spark_rows(manifest.write_manifest(spark, raw, table))[1]
    again = spark_rows(manifest.write_manifest(spark, raw.limit(0), table))[1]
    assert once == again
