"""Versioned Parquet tables on any Hadoop-compatible file system.

A table is a folder of numbered versions, each written once into its own
attempt folder (``v00000001_<attempt>``). Spark's committer writes
``_SUCCESS`` only once every task has committed, and readers take the highest
version holding it. A job that dies half-way therefore never changes what
readers see, a rerun simply writes the next version, and no folder is ever
overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v"
_VERSION_DIR = re.compile(r"^v(\d{8})(?:_([0-9a-f]+))?$")


def folder_of(data_dir: str) -> str:
    """One folder name for each data folder: a job run again continues or replaces what it wrote for the same data."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present state of the files below ``paths``: it changes when one is added, removed or written anew.

    Spark lists the files, whatever their number, and reads none.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "modificationTime", "length")
    r = files.agg(F.count("*"), F.coalesce(F.bit_xor(each), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    return hashlib.sha256(str(tuple(r)).encode()).hexdigest()[:16]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, path)
    return fs.exists(p.suffix("/_SUCCESS"))


def _committed_attempts(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Version number -> path of its first committed attempt folder."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for st in sorted(fs.listStatus(p), key=lambda x: x.getPath().getName()):
        m = _VERSION_DIR.match(st.getPath().getName())
        if st.isDirectory() and m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.setdefault(int(m.group(1)), st.getPath().toString())
    return out


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(_committed_attempts(spark, table_dir))


def version_path(spark: SparkSession, table_dir: str, n: int) -> str:
    return _committed_attempts(spark, table_dir)[n]


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    attempts = _committed_attempts(spark, table_dir)
    return attempts[max(attempts)] if attempts else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    p = current_path(spark, table_dir)
    return spark.read.parquet(p) if p else None


def write_version(spark: SparkSession, df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  version: int | None = None) -> DataFrame:
    """Write ``df`` as the next version (or the given one) and return it read back.

    Each write goes to a new attempt folder and nothing is overwritten or
    deleted. When the given version already has a committed attempt (a
    replayed micro-batch), that attempt is returned unchanged.
    """
    attempts = _committed_attempts(spark, table_dir)
    if version is None:
        version = (max(attempts) + 1) if attempts else 1
    elif version in attempts:
        return spark.read.parquet(attempts[version])
    path = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version:08d}_{uuid.uuid4().hex[:12]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # With the schema given, an empty table can be read too, and partition columns keep their types.
    return spark.read.schema(df.schema).parquet(path)


def append_rows(spark: SparkSession, df: DataFrame, table_dir: str) -> None:
    """Append rows to an audit table (each append adds its own files)."""
    df.write.mode("append").parquet(table_dir)
