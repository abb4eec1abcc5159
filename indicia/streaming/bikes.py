"""Daily mean bike usage per feed kept current as readings stream in.

Each micro-batch adds to two small state tables: partial sums of usage per
(file, day read as epoch, day read as text), and per-file statistics of the
numeric time values (count, count above 1e10, largest value at or below it,
smallest above it) that decide exactly, like the batch job, whether a file
writes epoch milliseconds. Both merge by addition or min/max, so readings that
arrive weeks late simply add to their day. Of repeated readings
the first to arrive counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.operators.bikes import DAILY_BIKE_USAGE_SQL, EPOCH_MS_THRESHOLD, FEED_SEPARATOR, NUMERIC_PATTERN, TEXT_TIME_FORMAT
from indicia.plans.tables import write_version
from indicia.streaming.common import latest, new_rows, run_dirs, start, table_stream, version_before


def _partials(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    numeric = F.when(F.col("datetime").rlike(NUMERIC_PATTERN), F.abs(F.col("datetime").try_cast("double")))
    t = EPOCH_MS_THRESHOLD
    stats = batch.groupBy("source_file").agg(
        F.count(numeric).alias("n"),
        F.count_if(numeric > t).alias("k"),
        F.max(F.when(numeric <= t, numeric)).alias("lo"),
        F.min(F.when(numeric > t, numeric)).alias("hi"),
    )
    ms = F.when(F.col("datetime").rlike(r"^\s*[0-9]+\s*$"), F.trim("datetime").try_cast("long"))
    epoch_day = F.to_date(F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    text_day = F.to_date(F.try_to_timestamp(F.col("datetime"), F.lit(TEXT_TIME_FORMAT)).cast("timestamp_ntz"))
    usage = F.when(F.col("bikesinusage").rlike(r"^\s*[0-9]+\s*$"), F.trim("bikesinusage").try_cast("long"))
    sums = (
        batch.select("source_file", epoch_day.alias("epoch_day"), text_day.alias("text_day"), usage.alias("usage"))
        .filter(F.col("usage").isNotNull())
        .groupBy("source_file", "epoch_day", "text_day")
        .agg(F.sum("usage").alias("total"), F.count("*").alias("n"))
    )
    return stats, sums


def _merge_stats(old: DataFrame | None, new: DataFrame) -> DataFrame:
    both = new if old is None else old.unionByName(new)
    return both.groupBy("source_file").agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.max("lo").alias("lo"), F.min("hi").alias("hi"))


def _merge_sums(old: DataFrame | None, new: DataFrame) -> DataFrame:
    both = new if old is None else old.unionByName(new)
    return both.groupBy("source_file", "epoch_day", "text_day").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def daily_from_state(stats: DataFrame, sums: DataFrame) -> DataFrame:
    t = EPOCH_MS_THRESHOLD
    is_epoch = (
        F.when(F.col("n") == 0, F.lit(False)).when(2 * F.col("k") > F.col("n"), F.lit(True))
        .when(2 * F.col("k") < F.col("n"), F.lit(False)).otherwise((F.col("lo") + F.col("hi")) / 2 > t)
    )
    decided = stats.select("source_file", is_epoch.alias("is_epoch"))
    s = sums.join(decided, "source_file").select(
        F.substring_index("source_file", FEED_SEPARATOR, 1).alias("feed"),
        F.when(F.col("is_epoch"), F.col("epoch_day")).otherwise(F.col("text_day")).alias("day"),
        "total", F.col("n").alias("cnt"),
    ).filter(F.col("day").isNotNull())
    g = s.groupBy("feed", "day").agg(F.sum("total").alias("total"), F.sum("cnt").alias("readings"))
    return g.select("feed", "day", F.round(F.col("total") / F.col("readings"), 2).alias("mean_usage"), F.col("readings").cast("long"))


def start_bike_usage(spark: SparkSession, rows: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both tables read it
        stats, sums = _partials(batch)
        st = _merge_stats(version_before(spark, f"{table_dir}/stats", batch_id), stats)
        su = _merge_sums(version_before(spark, f"{table_dir}/sums", batch_id), sums)
        st = write_version(spark, st, f"{table_dir}/stats", version=batch_id + 1)
        su = write_version(spark, su, f"{table_dir}/sums", version=batch_id + 1)
        write_version(spark, daily_from_state(st, su), f"{table_dir}/daily", version=batch_id + 1)
        batch.unpersist()

    return start(new_rows(rows), write, checkpoint, available_now)


def bike_usage_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    table_dir, checkpoint = run_dirs(spark, "bike_usage", data_dir)
    start_bike_usage(spark, table_stream(spark, data_dir, "bike_readings"), table_dir, checkpoint).awaitTermination()
    out = latest(spark, f"{table_dir}/daily")
    return out if out is not None else spark.createDataFrame([], "feed string, day date, mean_usage double, readings long")


# After the whole stream the daily table equals the daily means over the whole readings table.
BIKE_USAGE_STREAM_SQL = DAILY_BIKE_USAGE_SQL
