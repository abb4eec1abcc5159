"""Electricity and housing prices over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.functions.numbers import parse_decimal_number
from indicia.plans.tables import folder_of, write_version
from indicia.session import work_path
from indicia.sources.tables import read_table

ISO_TIME = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})?\s*$"
# Changes of a daily mean up to this much count as none.
STEADY_CHANGE = 0.01


def utc_day(time: Column | str) -> Column:
    """UTC day of an ISO date-time text, read as UTC when it has no offset; null for other texts."""
    offset = F.regexp_extract(time, ISO_TIME, 2)
    stamp = F.concat(F.regexp_extract(time, ISO_TIME, 1), F.when(offset == "", "Z").otherwise(offset)).try_cast("timestamp")
    return F.date_from_unix_date(F.floor(F.unix_seconds(stamp) / 86_400).cast("int"))


def energy_daily_means(raw: DataFrame) -> DataFrame:
    """Mean of all readings of each price series and UTC day; exact repeats count once."""
    rows = raw.distinct().select("concepto", utc_day("fecha").alias("day"), parse_decimal_number("valor_eur_mwh").alias("price"))
    return rows.where("day IS NOT NULL AND price IS NOT NULL").groupBy("concepto", "day").agg(F.avg("price").alias("mean_price"))


def energy_daily_trend(daily: DataFrame) -> DataFrame:
    """Per price series the first and last day's mean and the change between them."""
    ends = daily.groupBy("concepto").agg(
        F.count("*").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min_by("mean_price", "day").alias("first_mean"), F.max_by("mean_price", "day").alias("last_mean"))
    change = F.col("last_mean") - F.col("first_mean")
    trend = F.when(change > STEADY_CHANGE, "sube").when(change < -STEADY_CHANGE, "baja").otherwise("estable")
    return ends.select("*", change.alias("delta"), trend.alias("trend"))


SHEET_QUARTER = r"(?i)T([1-4])A(20[0-9]{2})"
# From this many cells on, a row has its price per square metre in the later of the two places.
WIDE_ROW_CELLS = 10
PRICE_CELL, WIDE_PRICE_CELL = 3, 5


def _cell(index: int) -> Column:
    text = F.trim(F.get("cells", F.lit(index)))
    return F.when((text != "") & (F.lower(text) != "nan"), text)


def housing_price_trend(raw: DataFrame) -> DataFrame:
    """Price per square metre of each municipality and quarter, and its change on the same quarter a year before.

    A province stands only on its first row and holds for those below it in
    the sheet, so each sheet is read in order; sheets are bounded by their
    file format. Of several editions the newest counts.
    """
    above = Window.partitionBy("source_file", "sheet").orderBy("row_no").rangeBetween(Window.unboundedPreceding, -1)
    rows = raw.where(F.col("sheet").rlike(SHEET_QUARTER)).select(
        "source_file", "sheet", "row_no", "extraido_en", _cell(1).alias("own"), _cell(2).alias("municipality"),
        parse_decimal_number(F.when(F.size("cells") >= WIDE_ROW_CELLS, _cell(WIDE_PRICE_CELL)).otherwise(_cell(PRICE_CELL))).alias("price"),
        F.regexp_extract("sheet", SHEET_QUARTER, 1).alias("q"), F.regexp_extract("sheet", SHEET_QUARTER, 2).cast("int").alias("year"))
    last_above = F.max(F.when(F.col("own").isNotNull(), F.struct("row_no", "own"))).over(above)
    filled = rows.withColumn("province", F.coalesce("own", last_above["own"]))
    kept = filled.where(F.col("price").isNotNull() & ~F.lower("municipality").isin("municipio", "total"))
    place = ["province", "municipality", "q"]
    prices = kept.groupBy(*place, "year").agg(F.max(F.struct("extraido_en", "price"))["price"].alias("price"))
    # Each price also goes to the year after it, as that year's earlier price: one grouping instead of a self-join.
    none = F.lit(None).cast("double")
    shown = F.array(*[F.struct(year.alias("year"), now.alias("now"), before.alias("before"))
                      for year, now, before in ((F.col("year"), F.col("price"), none), (F.col("year") + 1, none, F.col("price")))])
    paired = prices.select(*place, F.inline(shown)).groupBy(*place, "year").agg(F.max("now").alias("price_m2"), F.max("before").alias("previous_price_m2"))
    return paired.where("price_m2 IS NOT NULL").select(
        "province", "municipality", F.concat("year", F.lit("-T"), "q").alias("quarter"), "price_m2", "previous_price_m2",
        (100 * (F.try_divide("price_m2", "previous_price_m2") - 1)).alias("yoy_pct"))


def energy_daily_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the daily means as a table of their own and reads the trend from it."""
    daily = energy_daily_means(read_table(spark, data_dir, "energy_price_rows"))
    return energy_daily_trend(write_version(spark, daily, work_path(spark, "energy_daily_means", folder_of(data_dir))))


def housing_price_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing_price_trend(read_table(spark, data_dir, "housing_sheet_rows"))
