"""Shared pieces of the streaming jobs: sources and exactly-once table updates.

Streams write through ``foreachBatch``. Each micro-batch ``b`` writes its
result as version ``b + 1`` of a versioned table, computed only from the
versions written before it. If a run dies after writing but before the
checkpoint commits, the replayed batch finds version ``b + 1`` committed and
keeps it, so a restart never double counts and nothing is rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indicia.plans.tables import complete_versions, version_path, write_version
from indicia.session import work_path
from indicia.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A raw table, one Parquet file or a folder of them, read as a stream; each new file is new input."""
    path = table_path(data_dir, name)
    # The pattern matches this path alone. Spark refuses a single file as a stream's plain path.
    return folder_stream(spark, path.replace(".parquet", "[.]parquet"), spark.read.parquet(path).schema, max_files)


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def version_before(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """The table as it stood before micro-batch ``batch_id`` wrote (latest version <= batch_id)."""
    done = [v for v in complete_versions(spark, table_dir) if v <= batch_id]
    return spark.read.parquet(version_path(spark, table_dir, done[-1])) if done else None


def upsert_version(spark: SparkSession, table_dir: str, batch_id: int, updates: DataFrame, keys: list[str]) -> None:
    """Version batch_id + 1 = earlier version with the updated keys replaced by ``updates``."""
    base = version_before(spark, table_dir, batch_id)
    merged = updates if base is None else base.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    write_version(spark, merged, table_dir, version=batch_id + 1)


def latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = complete_versions(spark, table_dir)
    return spark.read.parquet(version_path(spark, table_dir, v[-1])) if v else None


def new_rows(rows: DataFrame) -> DataFrame:
    """The stream's rows that it has not had before, whatever order they arrive in.

    The state store keeps a 128-bit hash of every row, dealt out over the
    executors and saved with the stream's checkpoint. A micro-batch looks up
    its own rows' hashes only, so its work does not grow with earlier ones.
    """
    text = F.to_json(F.struct(*rows.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return rows.withColumn("_row", F.unhex(F.md5(text))).dropDuplicates(["_row"]).drop("_row")


def start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, every: str = "1 minute") -> StreamingQuery:
    """Run ``write`` on every micro-batch, on all that is available and then stop, or forever.

    New checkpoints keep their state in RocksDB, which spills to disk; a
    restarted stream keeps the store that it began with.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)).start()


def run_dirs(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    """The (table folder, checkpoint folder) of a job over one data folder; a later run goes on where it stopped."""
    base = work_path(spark, "streams", job, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])
    return f"{base}/table", f"{base}/checkpoint"
