"""Early warnings and rates from the monthly employment indicators of the target cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.functions.cities import TARGET_CITIES, Cities, city_by_code
from indicia.functions.codes import municipality_code
from indicia.functions.numbers import parse_locale_number
from indicia.functions.periods import normalize_period
from indicia.functions.text import blank_to_null
from indicia.operators.gold import gold_employment
from indicia.operators.silver import silver_employment
from indicia.plans.tables import append_rows, folder_of
from indicia.session import work_path
from indicia.sources.tables import read_table

RISES = 3
FALL_PERCENT = 10.0


def labour_market_alerts(gold: DataFrame, fall_percent: float = FALL_PERCENT) -> DataFrame:
    """Cities whose unemployment rose three months running, or whose contracts fell well below the year before.

    Months are compared by the calendar: a missing month gives no alert.
    """
    month = F.year("date") * 12 + F.month("date")
    rows = gold.select("city", "variable", "date", "value", month.alias("month"))

    def earlier(months: int) -> Column:
        return F.max("value").over(Window.partitionBy("city", "variable").orderBy("month").rangeBetween(-months, -months))

    rows = rows.select("*", *[earlier(m).alias(f"m{m}") for m in (*range(1, RISES + 1), 12)])
    rising = (F.col("variable") == "unemployed_registered") & (F.col("value") > F.col("m1")) & (F.col("m1") > F.col("m2")) & (F.col("m2") > F.col("m3"))
    falling = (F.col("variable") == "contracts_registered") & (F.col("m12") != 0) & (100 * F.col("value") < (100 - fall_percent) * F.col("m12"))
    found = rows.select(
        F.when(rising, "unemployment_rising").when(falling, "contracts_falling").alias("alert"), "city", "date",
        F.add_months("date", F.when(rising, -RISES).otherwise(-12)).alias("from_date"),
        F.when(rising, F.col("m3")).otherwise(F.col("m12")).alias("from_value"), "value")
    return found.where("alert IS NOT NULL").withColumn("change_pct", 100 * (F.try_divide("value", "from_value") - 1))


def city_population(indicator_rows: DataFrame, cities: Cities = TARGET_CITIES) -> DataFrame:
    """(city, year, population): the highest total of both sexes and all birthplaces."""

    sexes, birthplaces = F.lower(F.trim("sexo")), F.lower(F.trim("pais_de_nacimiento"))
    # Only population tables have a column for the sex, so figures of other tables don't pass for inhabitants.
    whole = (sexes == "total") & (birthplaces.isNull() | birthplaces.isin("", "total"))
    rows = indicator_rows.where(blank_to_null("indicadores").isNull() & whole).select(
        city_by_code(municipality_code("municipios"), cities).alias("city"), F.year(normalize_period("periodo")[0]).alias("year"),
        parse_locale_number("total").alias("population"))
    return rows.dropna().groupBy("city", "year").agg(F.max("population").alias("population"))


def unemployment_per_thousand(gold: DataFrame, population: DataFrame) -> DataFrame:
    """Registered unemployed per thousand inhabitants of the same year."""
    rows = gold.where("variable = 'unemployed_registered'").select("city", "date", F.col("value").alias("unemployed"), F.year("date").alias("year"))
    return rows.join(population.where("population > 0"), ["city", "year"]).select(
        "city", "date", "unemployed", "population", (1000 * F.col("unemployed") / F.col("population")).alias("per_thousand"))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_employment(silver_employment(read_table(spark, data_dir, "employment_rows")))


def labour_market_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also appends the alerts, with the date they were made, to the alert history."""
    alerts = labour_market_alerts(_gold(spark, data_dir)).checkpoint()
    append_rows(spark, alerts.withColumn("generated_on", F.current_date()), work_path(spark, "labour_market_alerts", folder_of(data_dir)))
    return alerts


def unemployment_per_thousand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unemployment_per_thousand(_gold(spark, data_dir), city_population(read_table(spark, data_dir, "indicator_table_rows")))
