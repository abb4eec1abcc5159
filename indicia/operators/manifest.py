"""Download manifest: merge attempts into the current manifest and summarise it.

The merge is one aggregation keyed by (source, resource_url): ``max_by`` picks
the latest attempt (ties to the larger entry id) without a window, so a URL
attempted millions of times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.plans.tables import folder_of, read_current, write_version
from indicia.session import work_path
from indicia.sources.tables import read_table

MANIFEST_COLUMNS = (
    "source", "resource_url", "entry_id", "dataset_id", "download_kind", "output_file", "status",
    "rows_detected", "attempted_at", "attempts",
)
OK_STATUSES = ("OK", "OK_CACHED")
ERROR_STATUSES = ("ERROR", "TIMEOUT")


def manifest_upsert(attempts: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current manifest: per (source, resource_url) the latest attempt, status upper-cased and trimmed.

    ``current`` is an earlier output of this job; its rows carry their attempt
    counts, so merging a manifest with no new attempts gives it back unchanged.
    """
    new = attempts.select(
        "source", "resource_url", "entry_id", "dataset_id", "download_kind", "output_file", "status",
        "rows_detected", "attempted_at", F.lit(1).cast("long").alias("attempts"),
    )
    rows = new if current is None else new.unionByName(current.select(*MANIFEST_COLUMNS))
    latest = rows.groupBy("source", "resource_url").agg(
        F.max_by(
            F.struct("entry_id", "dataset_id", "download_kind", "output_file", "status", "rows_detected", "attempted_at"),
            F.struct("attempted_at", "entry_id"),
        ).alias("x"),
        F.sum("attempts").alias("attempts"),
    )
    return latest.select(
        "source", "resource_url", "x.entry_id", "x.dataset_id", "x.download_kind", "x.output_file",
        F.upper(F.trim("x.status")).alias("status"), "x.rows_detected", "x.attempted_at", "attempts",
    )


def manifest_summary(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("source").agg(
        F.count("*").alias("resources"),
        F.count_if(F.col("status").isin(*OK_STATUSES)).alias("ok"),
        F.count_if(F.col("status").isin(*ERROR_STATUSES)).alias("errors"),
        F.coalesce(F.sum(F.when(F.col("status").isin(*OK_STATUSES), F.col("rows_detected"))), F.lit(0)).cast("long").alias("rows_downloaded"),
    )


ALERT_AFTER = 3


def failing_downloads(attempts: DataFrame, alert_after: int = ALERT_AFTER) -> DataFrame:
    """Resources whose last attempt failed: since when, how often in a row, and whether that calls for an alert.

    Attempts that neither succeeded nor failed are ignored. Two aggregations
    do without a window over a resource's attempts, however many it has.
    """
    status, key = F.upper(F.trim("status")), ["source", "resource_url"]
    known = attempts.select(*key, F.struct("attempted_at", "entry_id").alias("at"), status.isin(*OK_STATUSES).alias("ok"), "error").where(status.isin(*OK_STATUSES, *ERROR_STATUSES))
    ends = known.groupBy(*key).agg(F.max_by("ok", "at").alias("ends_ok"), F.max(F.when(F.col("ok"), F.col("at"))).alias("last_ok"))
    failed = known.join(ends.where("NOT ends_ok"), key).where("last_ok IS NULL OR at > last_ok")
    return failed.groupBy(*key).agg(
        F.count("*").alias("failures"), F.min("at.attempted_at").alias("failing_since"), F.max("last_ok.attempted_at").alias("last_ok_at"),
        F.max_by("error", "at").alias("last_error")).withColumn("alert", F.col("failures") >= alert_after)


def write_manifest(spark: SparkSession, attempts: DataFrame, table_dir: str) -> DataFrame:
    """Upsert new attempts into the manifest table stored at ``table_dir`` (one Parquet folder per version).

    The new version is written beside the old one and becomes current only
    when complete, so a failed run leaves the previous manifest intact.
    """
    current = read_current(spark, table_dir)
    merged = manifest_upsert(attempts, current)
    return write_version(spark, merged, table_dir)


def refresh_manifest(spark: SparkSession, attempts: DataFrame, table_dir: str) -> DataFrame:
    """Bring the manifest table up to date with the log of all attempts; a resource that the log no longer holds keeps its row.

    Unlike with ``write_manifest``, attempts may come again in every run without being counted again.
    """
    merged, current = manifest_upsert(attempts), read_current(spark, table_dir)
    if current is not None:
        merged = merged.unionByName(current.join(merged, ["source", "resource_url"], "left_anti"))
    return write_version(spark, merged, table_dir)


def manifest_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_manifest(spark, read_table(spark, data_dir, "download_manifest"), work_path(spark, "download_manifest", folder_of(data_dir)))


def failing_downloads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return failing_downloads(read_table(spark, data_dir, "download_manifest"))


def manifest_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_summary(manifest_upsert(read_table(spark, data_dir, "download_manifest")))


MANIFEST_UPSERT_SQL = """
SELECT source, resource_url, x[1] AS entry_id, x[2] AS dataset_id, x[3] AS download_kind, x[4] AS output_file,
       upper(trim(x[5])) AS status, x[6] AS rows_detected, x[7] AS attempted_at, attempts
FROM (SELECT source, resource_url,
             arg_max((entry_id, dataset_id, download_kind, output_file, status, rows_detected, attempted_at),
                     (attempted_at, entry_id)) AS x,
             count(*) AS attempts
      FROM download_manifest GROUP BY source, resource_url) m
"""

MANIFEST_SUMMARY_SQL = f"""
SELECT source, count(*) AS resources,
       count(*) FILTER (WHERE status IN ('OK', 'OK_CACHED')) AS ok,
       count(*) FILTER (WHERE status IN ('ERROR', 'TIMEOUT')) AS errors,
       CAST(coalesce(sum(rows_detected) FILTER (WHERE status IN ('OK', 'OK_CACHED')), 0) AS BIGINT) AS rows_downloaded
FROM ({MANIFEST_UPSERT_SQL}) m GROUP BY source
"""
