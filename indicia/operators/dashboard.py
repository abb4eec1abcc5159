"""Dashboard datasets over the Gold indicator rows.

Each dataset is one aggregation of the Gold union. Shares relative to the
largest group are computed with a window over the aggregated result, which
holds one row per source, city or variable, never over the fact rows. Top-k
datasets end in ``orderBy().limit()``, which Spark plans as a
``TakeOrderedAndProject`` (per-task top-k, no full sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.functions.labels import format_compact, format_display, quality_label, sql_format_compact, sql_format_display
from indicia.operators.gold import GOLD_EMPLOYMENT_SQL, GOLD_UNION_SQL, gold_employment, gold_union
from indicia.operators.national import gold_with_national
from indicia.operators.silver import silver_employment
from indicia.sources.tables import read_table

FRESHNESS_LIMIT = 80
TOP_VARIABLES = 10
HISTOGRAM_YEARS = 8
LATEST_ROWS = 12


def pct_of_max(c: str, digits: int = 1) -> Column:
    """100 * c / max(c) over the (small, aggregated) frame, rounded."""
    return F.round(100 * F.col(c) / F.max(c).over(Window.partitionBy()), digits)


def sorted_join(c: str, sep: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


def dashboard_kpis(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count("*").alias("rows"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("variable").alias("variables"),
    )


def source_coverage(gold: DataFrame) -> DataFrame:
    g = gold.groupBy("source").agg(F.count("*").alias("rows"), F.count_distinct("variable").alias("variables"))
    return g.select("source", "rows", "variables", pct_of_max("rows").alias("rows_pct"), pct_of_max("variables").alias("variables_pct"))


def variable_freshness(gold: DataFrame, limit: int = FRESHNESS_LIMIT) -> DataFrame:
    g = gold.groupBy("variable", "source").agg(F.count("*").alias("rows"), F.max("date").alias("latest"))
    return g.orderBy("variable", "source").limit(limit)


def top_variables(gold: DataFrame, k: int = TOP_VARIABLES) -> DataFrame:
    g = gold.groupBy("variable").agg(F.count("*").alias("rows"))
    return g.orderBy(F.col("rows").desc(), F.col("variable")).limit(k)


def year_histogram(gold: DataFrame, years: int = HISTOGRAM_YEARS) -> DataFrame:
    g = gold.groupBy(F.year("date").alias("year")).agg(F.count("*").alias("rows"))
    return g.filter(F.col("year").isNotNull()).orderBy(F.col("year").desc()).limit(years)


def city_coverage(gold: DataFrame) -> DataFrame:
    g = gold.groupBy("city").agg(
        F.count("*").alias("rows"),
        F.count_distinct("variable").alias("variables"),
        F.count_distinct("source").alias("sources"),
        F.max("date").alias("latest"),
        sorted_join("source", ", ").alias("source_list"),
    )
    return g.select("city", "rows", "variables", "sources", "latest", "source_list", pct_of_max("variables").alias("coverage_pct"))


def indicator_directory(gold: DataFrame) -> DataFrame:
    return gold.groupBy("variable").agg(
        sorted_join("source", ", ").alias("sources"),
        F.min("date").alias("first"),
        F.max("date").alias("latest"),
        sorted_join("unit", ", ").alias("units"),
        F.count("*").alias("rows"),
        F.count_distinct("city").alias("cities"),
    )


def latest_observations(gold: DataFrame, k: int = LATEST_ROWS) -> DataFrame:
    return (
        gold.select("city", "district", "variable", "value", "date")
        .orderBy(F.col("date").desc(), "city", "variable", "district", F.col("value").desc())
        .limit(k)
    )


def label_geo_quality(gold: DataFrame) -> DataFrame:
    """Geography text, granularity and quality label of each Gold row."""
    district = F.when(F.trim("district") != "", F.col("district"))
    city = F.when(F.trim("city") != "", F.col("city"))
    return gold.select(
        "city", "district", "variable", "date",
        F.concat_ws(", ", district, city).alias("geo"),
        F.when(district.isNotNull(), F.lit("district")).otherwise(F.lit("city")).alias("granularity"),
        quality_label(F.col("quality_score")).alias("quality"),
    )


def format_report_values(gold: DataFrame) -> DataFrame:
    return gold.select(
        "city", "variable", "date",
        format_display(F.col("value")).alias("display"),
        format_compact(F.col("value")).alias("compact"),
    )


def _q(fn):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(gold_union(spark, data_dir))

    query.__name__ = f"{fn.__name__}_query"
    query.__doc__ = fn.__doc__
    return query


dashboard_kpis_query = _q(dashboard_kpis)
source_coverage_query = _q(source_coverage)
variable_freshness_query = _q(variable_freshness)
top_variables_query = _q(top_variables)
year_histogram_query = _q(year_histogram)
city_coverage_query = _q(city_coverage)
indicator_directory_query = _q(indicator_directory)
latest_observations_query = _q(latest_observations)
label_geo_quality_query = _q(label_geo_quality)


def format_report_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_report_values(gold_employment(silver_employment(read_table(spark, data_dir, "employment_rows"))))


_G = f"({GOLD_UNION_SQL})"

DASHBOARD_KPIS_SQL = f"SELECT count(*) AS rows, count(DISTINCT source) AS sources, count(DISTINCT variable) AS variables FROM {_G} g"

SOURCE_COVERAGE_SQL = f"""
WITH s AS (SELECT source, count(*) AS rows, count(DISTINCT variable) AS variables FROM {_G} g GROUP BY source)
SELECT source, rows, variables, round(100.0 * rows / max(rows) OVER (), 1) AS rows_pct,
       round(100.0 * variables / max(variables) OVER (), 1) AS variables_pct FROM s
"""

VARIABLE_FRESHNESS_SQL = f"""
SELECT variable, source, count(*) AS rows, max(date) AS latest FROM {_G} g
GROUP BY variable, source ORDER BY variable, source LIMIT {FRESHNESS_LIMIT}
"""

TOP_VARIABLES_SQL = f"""
SELECT variable, count(*) AS rows FROM {_G} g GROUP BY variable ORDER BY rows DESC, variable LIMIT {TOP_VARIABLES}
"""

YEAR_HISTOGRAM_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS rows FROM {_G} g WHERE date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT {HISTOGRAM_YEARS}
"""

CITY_COVERAGE_SQL = f"""
WITH c AS (SELECT city, count(*) AS rows, count(DISTINCT variable) AS variables, count(DISTINCT source) AS sources,
                  max(date) AS latest, array_to_string(list_sort(list(DISTINCT source)), ', ') AS source_list
           FROM {_G} g GROUP BY city)
SELECT city, rows, variables, sources, latest, source_list,
       round(100.0 * variables / max(variables) OVER (), 1) AS coverage_pct FROM c
"""

INDICATOR_DIRECTORY_SQL = f"""
SELECT variable, array_to_string(list_sort(list(DISTINCT source)), ', ') AS sources, min(date) AS "first",
       max(date) AS latest, array_to_string(list_sort(list(DISTINCT unit)), ', ') AS units, count(*) AS rows,
       count(DISTINCT city) AS cities
FROM {_G} g GROUP BY variable
"""

LATEST_OBSERVATIONS_SQL = f"""
SELECT city, district, variable, value, date FROM {_G} g
ORDER BY date DESC, city, variable, district, value DESC LIMIT {LATEST_ROWS}
"""

LABEL_GEO_QUALITY_SQL = f"""
SELECT city, district, variable, date,
       concat_ws(', ', CASE WHEN trim(district) <> '' THEN district END, CASE WHEN trim(city) <> '' THEN city END) AS geo,
       CASE WHEN trim(district) <> '' THEN 'district' ELSE 'city' END AS granularity,
       CASE WHEN quality_score >= 8 THEN 'alta' WHEN quality_score >= 5 THEN 'media' ELSE 'baja' END AS quality
FROM {_G} g
"""

FORMAT_REPORT_VALUES_SQL = f"""
SELECT city, variable, date, {sql_format_display('value')} AS display, {sql_format_compact('value')} AS compact
FROM ({GOLD_EMPLOYMENT_SQL}) g
"""


# Headline variables of the city series panel.
CITY_SERIES_VARIABLES = (
    "unemployed_registered", "contracts_registered", "job_seekers", "income", "income_median",
    "income_per_household", "income_per_person", "gini_inequality", "inequality_p80p20", "traffic_accidents",
    "net_income_household", "net_income_per_capita", "net_income_consumption_unit",
)
BLANK_QUALITY = "Baja"


def quality_distribution(observations: DataFrame) -> DataFrame:
    """Rows and share per quality label of the observations; a blank label counts as 'Baja'."""
    q = F.when(F.trim(F.coalesce("quality", F.lit(""))) == "", F.lit(BLANK_QUALITY)).otherwise(F.initcap(F.trim("quality")))
    g = observations.groupBy(q.alias("quality")).agg(F.count("*").alias("rows"))
    return g.select("quality", "rows", F.round(100 * F.col("rows") / F.sum("rows").over(Window.partitionBy()), 1).alias("share_pct"))


def city_series(gold: DataFrame, variables=CITY_SERIES_VARIABLES) -> DataFrame:
    """City-level rows of the headline variables, ordered by variable, city and date."""
    return (
        gold.filter((F.col("district") == "") & F.col("variable").isin(*variables))
        .select("city", "variable", "date", "value", "unit", "source")
        .orderBy("variable", "city", "date")
    )


def annual_series(gold: DataFrame) -> DataFrame:
    """City x year series: mean of the year's values, except accidents which are summed."""
    rows = gold.filter(F.col("district") == "")
    g = rows.groupBy("variable", "city", F.year("date").alias("year")).agg(
        F.avg("value").alias("mean"), F.sum("value").alias("total"), F.count("*").alias("points")
    )
    value = F.when(F.col("variable") == "traffic_accidents", F.col("total")).otherwise(F.round("mean", 3))
    return g.select("variable", "city", "year", value.alias("value"), "points")


def quality_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from indicia.operators.semantic import semantic_observations

    return quality_distribution(semantic_observations(spark, data_dir))


def city_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_series(gold_with_national(spark, data_dir))


def annual_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_series(gold_with_national(spark, data_dir))
