"""Jobs that store what they make of landed files: published copies of changed files and the staging table."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.plans.tables import folder_of, read_current, write_version
from indicia.session import work_path
from indicia.sources.landed import changed_file_detection, staged_lines
from indicia.sources.tables import read_table


def target_store(out_dir: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, S3, GCS or HDFS) and the folder's path in it."""
    if "://" not in out_dir and not out_dir.startswith("file:"):
        return fs.LocalFileSystem(), out_dir
    if out_dir.startswith("file:"):
        return fs.LocalFileSystem(), "/" + unquote(out_dir.removeprefix("file:")).lstrip("/")
    return fs.FileSystem.from_uri(out_dir.replace("s3a://", "s3://", 1))


def _copy(batches: Iterator[pa.RecordBatch], out_dir: str) -> Iterator[pa.RecordBatch]:
    """Write each row's content to its path below ``out_dir``. A task that runs again writes the same bytes again."""
    store, top = target_store(out_dir)
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            # Taken from the root, so that no '..' leads out of the folder.
            target = top + posixpath.normpath("/" + path.lstrip("/"))
            store.create_dir(posixpath.dirname(target), recursive=True)
            with store.open_output_stream(target) as f:
                f.write(content.as_buffer())
        yield batch.select(["path", "sha256", "bytes"])


def publish_changed_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Copy the files that are new or changed since the last run to ``out_dir``/files; returns the run's counts.

    Of each path the newest landing counts. Executors write the copies, each
    file where its path says. The hashes of all published files form a table
    whose next version commits only when every copy is written, so a run that
    fails leaves the old hashes, and the next one copies the same files again.
    Files that no longer land stay published. The counts (files, uploaded,
    skipped, bytes_uploaded) are kept as a table too, one version for each run.
    """
    newest = files.groupBy("path").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    hashed = files.select("file_id", "path", F.sha2("content", 256).alias("sha256"), F.length("content").cast("long").alias("bytes"))
    present = hashed.join(newest, ["path", "file_id"], "left_semi")
    before = read_current(spark, f"{out_dir}/hashes")
    if before is None:
        before = spark.createDataFrame([], "path string, sha256 string, bytes long, copied boolean")
    changed = present.join(before, ["path", "sha256"], "left_anti").select("file_id", "path", "sha256", "bytes")
    contents = files.select("file_id", "content").join(changed, "file_id").select("path", "sha256", "bytes", "content")
    copied = contents.mapInArrow(lambda batches: _copy(batches, f"{out_dir}/files"), "path string, sha256 string, bytes long")
    kept = before.select("path", "sha256", "bytes").join(changed, "path", "left_anti")
    hashes = write_version(spark, copied.withColumn("copied", F.lit(True)).unionByName(kept.withColumn("copied", F.lit(False))), f"{out_dir}/hashes")
    # Paths of earlier runs that this one's input lacks are neither uploaded nor skipped.
    counted = hashes.join(newest, "path", "left_semi").agg(
        F.count("*").alias("files"), F.count_if("copied").alias("uploaded"), F.count_if(~F.col("copied")).alias("skipped"),
        F.coalesce(F.sum(F.when(F.col("copied"), F.col("bytes"))), F.lit(0)).alias("bytes_uploaded"))
    return write_version(spark, counted, f"{out_dir}/report")


def stage_files(spark: SparkSession, files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the staging table as a new version; returns its records and, per file, the lines staged and skipped.

    Skipped lines lie in a folder of their own within the table, with their text, so that they can be mended.
    """
    table = write_version(spark, staged_lines(files), f"{out_dir}/records", partition_by=["skipped"])
    report = table.groupBy("file_id", "path").agg(F.count_if(~F.col("skipped")).alias("lines_staged"), F.count_if("skipped").alias("lines_skipped"))
    return table.where("NOT skipped").drop("line", "skipped"), write_version(spark, report, f"{out_dir}/report")


def stage_raw_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of all landed CSV rows, just written."""
    return stage_files(spark, read_table(spark, data_dir, "landed_files"), work_path(spark, "staging", folder_of(data_dir)))[0]


def changed_file_detection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files that changed since the last run, and tell for every landing whether its file had changed."""
    files = read_table(spark, data_dir, "landed_files")
    publish_changed_files(spark, files, work_path(spark, "published_files", folder_of(data_dir)))
    return changed_file_detection(files)
