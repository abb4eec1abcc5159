"""Monthly accident counts per city kept current as accident rows stream in.

Files may land in any order. A row counts once, in the month of its accident,
however late or often it arrives: the state store drops rows that came before,
and each micro-batch adds its counts per city and month to a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.operators.mobility import MONTHLY_ACCIDENTS_SQL
from indicia.operators.silver import accident_columns
from indicia.plans.tables import write_version
from indicia.streaming.common import latest, new_rows, run_dirs, start, table_stream, version_before

KEYS = ["city", "period"]


def monthly_counts(rows: DataFrame) -> DataFrame:
    dated = accident_columns(rows).filter(F.col("date").isNotNull() & (F.col("city") != ""))
    return dated.groupBy("city", F.date_format("date", "yyyy-MM").alias("period")).agg(F.count("*").alias("accidents"))


def start_accident_counts(spark: SparkSession, rows: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = monthly_counts(batch)
        old = version_before(spark, table_dir, batch_id)
        both = new if old is None else old.unionByName(new)
        write_version(spark, both.groupBy(*KEYS).agg(F.sum("accidents").alias("accidents")), table_dir, version=batch_id + 1)

    return start(new_rows(rows), write, checkpoint, available_now)


def accident_counts_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over everything available in the accident table and return the counts table."""
    table_dir, checkpoint = run_dirs(spark, "accident_counts", data_dir)
    start_accident_counts(spark, table_stream(spark, data_dir, "accident_records"), table_dir, checkpoint).awaitTermination()
    out = latest(spark, table_dir)
    return out.select("city", "period", F.col("accidents").cast("long")) if out is not None else spark.createDataFrame([], "city string, period string, accidents long")


# After the whole stream the table equals the monthly counts over the whole accident table.
ACCIDENT_COUNTS_STREAM_SQL = MONTHLY_ACCIDENTS_SQL
