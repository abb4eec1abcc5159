"""Column profiles of raw tables: rows, nulls, blanks, missing share and distinct values.

Every table is unpivoted into (table, column, value-as-text) rows and profiled
by one aggregation: nulls and blanks are conditional counts, and the distinct
count is exact (a shuffle on the value) or a HyperLogLog++ sketch for very
large tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.plans.tables import folder_of, read_current, write_version
from indicia.session import work_path
from indicia.sources.tables import read_table, table_path

PROFILED_TABLES = ("accident_records", "employment_rows", "income_rows", "indicator_table_rows")

# Relative standard deviation of the approximate distinct count (1%: a 5% error is five deviations).
APPROX_RSD = 0.01
# Binary logarithm of the buckets of a stored sketch; its error is about 0.8%.
SKETCH_SIZE = 14


def _long_form(name: str, df: DataFrame) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f.name).cast("string").alias("v"))
        for f in df.schema.fields
    ])
    return df.select(F.lit(name).alias("table_name"), F.inline(cells))


def column_profile(tables: dict[str, DataFrame], approx: bool = False) -> DataFrame:
    cells = reduce(DataFrame.unionByName, [_long_form(n, df) for n, df in tables.items()])
    distinct = F.approx_count_distinct("v", APPROX_RSD) if approx else F.count_distinct("v")
    g = cells.groupBy("table_name", "column_name", "type").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.trim("v") == "").alias("blanks"),
        distinct.alias("distinct"),
    )
    return _shown(g, F.col("distinct"))


def _shown(g: DataFrame, distinct: Column) -> DataFrame:
    return g.select(
        "table_name", "column_name", "rows", "nulls", "blanks",
        F.round(100 * (F.col("nulls") + F.col("blanks")) / F.col("rows"), 2).alias("missing_pct"),
        distinct.cast("long").alias("distinct"), "type",
    )


def _sketched(name: str, df: DataFrame) -> DataFrame:
    """Counts and a sketch of the distinct values of each column; both can be added up."""
    return _long_form(name, df).groupBy("table_name", "column_name", "type").agg(
        F.count("*").alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"), F.count_if(F.trim("v") == "").alias("blanks"),
        F.hll_sketch_agg("v", SKETCH_SIZE).alias("sketch"))


def profile_new_files(spark: SparkSession, name: str, path: str, state_dir: str) -> DataFrame:
    """The column profile of a table, reading only the files that came since the last run.

    Counts add up, and so do sketches of distinct values. The merged profile
    and the list of files that it covers are versions of one table, so a run
    that fails leaves both as they were. If a covered file changed or is gone,
    all files are read again. Distinct counts are within a few per cent.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "modificationTime", "length")
    stored, old, new = read_current(spark, state_dir), None, files
    if stored is not None:
        covered = stored.where("file IS NOT NULL").select("file.*")
        if covered.join(files, files.columns, "left_anti").isEmpty():
            old, new = stored.where("file IS NULL").drop("file"), files.join(covered, files.columns, "left_anti")
    paths = [f.path for f in new.select("path").collect()]  # Spark's reader lists a table's files on the driver too
    if paths:
        profile = _sketched(name, spark.read.parquet(*paths))
        if old is not None:
            profile = old.unionByName(profile).groupBy("table_name", "column_name", "type").agg(
                *[F.sum(c).alias(c) for c in ("rows", "nulls", "blanks")], F.hll_union_agg("sketch").alias("sketch"))
        stored = write_version(spark, profile.unionByName(files.select(F.struct("*").alias("file")), allowMissingColumns=True), state_dir)
    return _shown(stored.where("file IS NULL"), F.hll_sketch_estimate("sketch"))


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in PROFILED_TABLES}


def column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_tables(spark, data_dir))


def column_profile_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approximate profile, brought up to date with the files that came since the last run."""
    profiles = [profile_new_files(spark, t, table_path(data_dir, t), work_path(spark, "profiles", folder_of(data_dir), t)) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, profiles)


# The same profile in DuckDB SQL over the four raw tables; DuckDB type names
# are mapped to Spark's.
_SPARK_TYPE_NAMES = "CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' " \
    "WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' ELSE lower(t) END"


def _sql_long_form(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, u.column_name, c.t, u.v "
        f"FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))) u "
        f"JOIN (SELECT column_name, data_type AS t FROM information_schema.columns WHERE table_name = '{table}') c "
        f"ON c.column_name = u.column_name"
    )


COLUMN_PROFILE_SQL = f"""
WITH cells AS ({' UNION ALL '.join(_sql_long_form(t) for t in PROFILED_TABLES)})
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(v) = '') AS blanks,
       round(100.0 * (count(*) FILTER (WHERE v IS NULL) + count(*) FILTER (WHERE trim(v) = '')) / count(*), 2) AS missing_pct,
       count(DISTINCT v) AS "distinct", {_SPARK_TYPE_NAMES} AS type
FROM cells GROUP BY table_name, column_name, t
"""
