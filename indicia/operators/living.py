"""What people can afford, and how safe the roads are, per city and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.cities import TARGET_CITIES, Cities, city_by_name, city_by_province
from indicia.functions.numbers import parse_locale_number
from indicia.functions.periods import normalize_period
from indicia.functions.text import blank_to_null, fold
from indicia.operators.gold import gold_income_city
from indicia.operators.labour import city_population
from indicia.operators.prices import housing_price_trend
from indicia.operators.silver import accident_columns
from indicia.sources.tables import read_table


def with_change(rows: DataFrame, keys: list[str], value: str, into: str) -> DataFrame:
    """The rows with the change of ``value`` in percent on the calendar year before; null without that year or if it is zero."""
    before = rows.select(*keys, (F.col("year") + 1).alias("year"), F.col(value).alias("_before"))
    changed = rows.join(before, [*keys, "year"], "left")
    return changed.withColumn(into, 100 * (F.try_divide(value, "_before") - 1)).drop("_before")


def housing_affordability(prices: DataFrame, income: DataFrame) -> DataFrame:
    """Square metres that a year's household income buys, from quarterly prices and yearly incomes of the same year."""
    year = F.substring("quarter", 1, 4).cast("int")
    price = prices.select(city_by_name("municipality").alias("city"), year.alias("year"), "quarter", "price_m2").where("city IS NOT NULL").groupBy("city", "year").agg(
        F.avg("price_m2").alias("price_m2"), F.count_distinct("quarter").cast("int").alias("quarters"))
    earned = income.where("variable = 'income_per_household'").select("city", F.year("date").alias("year"), F.col("value").alias("household_income"))
    both = price.where("price_m2 > 0").join(earned, ["city", "year"]).withColumn("affordable_m2", F.col("household_income") / F.col("price_m2"))
    return with_change(both, ["city"], "affordable_m2", "change_pct").select(
        "city", "year", "price_m2", "quarters", "household_income", "affordable_m2", "change_pct")


def consumer_prices(indicator_rows: DataFrame, cities: Cities = TARGET_CITIES) -> DataFrame:
    """(city, year, cpi): the yearly mean of the general index; the province stands in for its city."""
    holds = lambda column, text: F.instr(fold(column), text) > 0
    rows = indicator_rows.distinct().where(holds("grupos_ecoicop", "indice general") & holds("tipo_de_dato", "media anual")).select(
        city_by_province(F.regexp_extract("provincias", r"^\s*([0-9]{2})\b", 1), cities).alias("city"),
        F.year(normalize_period("periodo")[0]).alias("year"), parse_locale_number("total").alias("cpi"))
    return rows.dropna().groupBy("city", "year").agg(F.avg("cpi").alias("cpi"))


def real_income(income: DataFrame, prices: DataFrame) -> DataFrame:
    """Yearly incomes in the money of the price index's base year, with their real change."""
    rows = income.select("city", "variable", F.year("date").alias("year"), "value").join(prices.where("cpi > 0"), ["city", "year"])
    real = rows.withColumn("real_value", 100 * F.col("value") / F.col("cpi"))
    return with_change(real, ["city", "variable"], "real_value", "real_change_pct").select(
        "city", "variable", "year", "value", "cpi", "real_value", "real_change_pct")


def road_safety_rates(accidents: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents, persons involved and deaths per city and year, also per thousand inhabitants.

    Rows without an incident number are an incident each.
    """
    # The raw columns ride along in one that the cleaning copies.
    raw = accidents.distinct().withColumn("source_file", F.struct(blank_to_null(F.trim("num_expediente")).alias("incident"), "lesividad"))
    rows = accident_columns(raw).where("city <> '' AND date IS NOT NULL").select(
        "city", F.year("date").alias("year"), "source_file.incident", F.instr(F.lower("source_file.lesividad"), "fallecido").alias("death"))
    counts = rows.groupBy("city", "year").agg(
        (F.count_distinct("incident") + F.count_if(F.col("incident").isNull())).alias("incidents"), F.count("*").alias("persons"), F.count_if(F.col("death") > 0).alias("killed"))

    def rate(column: str) -> Column:
        return (1000 * F.col(column) / F.col("population")).alias(f"{column}_per_thousand")

    return counts.join(population.where("population > 0"), ["city", "year"], "left").select(
        "city", "year", "incidents", "persons", "killed", "population", rate("incidents"), rate("persons"))


def housing_affordability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing_affordability(housing_price_trend(read_table(spark, data_dir, "housing_sheet_rows")), gold_income_city(read_table(spark, data_dir, "income_rows")))


def real_income_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return real_income(gold_income_city(read_table(spark, data_dir, "income_rows")), consumer_prices(read_table(spark, data_dir, "indicator_table_rows")))


def road_safety_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return road_safety_rates(read_table(spark, data_dir, "accident_records"), city_population(read_table(spark, data_dir, "indicator_table_rows")))
