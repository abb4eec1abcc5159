"""Accident series built from the Silver accident rows.

Counts are grouped aggregations (partial counts combine map-side, so a hot
city or district costs one partial row per task). The seasonal grid is built
per city from a 12-slot array instead of a join against a month table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from indicia.functions.text import clean_cell, sql_clean_cell
from indicia.operators.silver import SILVER_ACCIDENTS_SQL, dated_accidents, silver_accidents
from indicia.sources.tables import read_table

ACCIDENT_METRIC = "accidentes"


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_accidents(read_table(spark, data_dir, "accident_records"))


def monthly_accidents(silver: DataFrame) -> DataFrame:
    """Accident rows per target city and 'yyyy-MM' month."""
    return (
        dated_accidents(silver)
        .groupBy("city", F.date_format("date", "yyyy-MM").alias("period"))
        .agg(F.count("*").alias("accidents"))
    )


def district_monthly_accidents(silver: DataFrame) -> DataFrame:
    """Accident rows per city, lower-cased district and month, for rows naming a district."""
    d = dated_accidents(silver).filter(F.col("district") != "")
    return (
        d.groupBy("city", F.lower(F.trim("district")).alias("district"), F.date_format("date", "yyyy-MM").alias("period"))
        .agg(F.count("*").alias("value"))
    )


def seasonal_heatmap(silver: DataFrame) -> DataFrame:
    """City x calendar month totals over all years; all twelve months per city; intensity vs the largest cell."""
    cells = dated_accidents(silver).groupBy("city", F.month("date").alias("month")).agg(F.count("*").alias("n"))
    per_city = cells.groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("m"))
    grid = per_city.select(
        "city",
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
        "m",
    ).select("city", "month", F.coalesce(F.try_element_at("m", F.col("month")), F.lit(0)).cast("long").alias("accidents"))
    top = F.max("accidents").over(Window.partitionBy())
    return grid.select("city", "month", "accidents", F.round(F.try_divide(F.col("accidents"), top), 3).alias("intensity"))


def observations_accidents(silver: DataFrame) -> DataFrame:
    """Daily counts per city, severity and type for the semantic observation layer."""
    g = dated_accidents(silver).groupBy("city", "date", "severity", "accident_type").agg(F.count("*").alias("value"))
    return g.select(
        "city",
        F.date_format("date", "yyyy-MM-dd").alias("period"),
        "severity",
        "accident_type",
        F.concat_ws(" | ", F.lit(ACCIDENT_METRIC), F.col("severity"), F.coalesce(F.col("accident_type"), F.lit(""))).alias("metric"),
        F.lit("traffic_accidents").alias("variable"),
        "value",
        F.lit("accidents").alias("unit"),
        F.lit("silver").alias("layer"),
        F.lit("city").alias("granularity"),
    )


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Trim, repair mojibake and blank placeholder words in every string column, then drop duplicate rows."""
    cols = [
        clean_cell(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols).distinct()


def monthly_accidents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_accidents(_silver(spark, data_dir))


def district_monthly_accidents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_monthly_accidents(_silver(spark, data_dir))


def seasonal_heatmap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_heatmap(_silver(spark, data_dir))


def observations_accidents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations_accidents(_silver(spark, data_dir))


def clean_text_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_text_columns(read_table(spark, data_dir, "accident_records"))


_DATED = f"(SELECT * FROM ({SILVER_ACCIDENTS_SQL}) s WHERE date IS NOT NULL AND city <> '')"

MONTHLY_ACCIDENTS_SQL = f"""
SELECT city, strftime(date, '%Y-%m') AS period, count(*) AS accidents FROM {_DATED} d GROUP BY 1, 2
"""

DISTRICT_MONTHLY_ACCIDENTS_SQL = f"""
SELECT city, lower(trim(district)) AS district, strftime(date, '%Y-%m') AS period, count(*) AS value
FROM {_DATED} d WHERE district <> '' GROUP BY 1, 2, 3
"""

SEASONAL_HEATMAP_SQL = f"""
WITH cells AS (SELECT city, month(date) AS month, count(*) AS n FROM {_DATED} d GROUP BY 1, 2),
grid AS (SELECT c.city, m.month, coalesce(cells.n, 0) AS accidents
         FROM (SELECT DISTINCT city FROM cells) c
         CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
         LEFT JOIN cells ON cells.city = c.city AND cells.month = m.month)
SELECT city, month, accidents, round(accidents / max(accidents) OVER (), 3) AS intensity FROM grid
"""

OBSERVATIONS_ACCIDENTS_SQL = f"""
SELECT city, strftime(date, '%Y-%m-%d') AS period, severity, accident_type,
       '{ACCIDENT_METRIC}' || ' | ' || severity || ' | ' || coalesce(accident_type, '') AS metric,
       'traffic_accidents' AS variable, count(*) AS value, 'accidents' AS unit, 'silver' AS layer, 'city' AS granularity
FROM {_DATED} d GROUP BY city, date, severity, accident_type
"""

_ACCIDENT_TEXT_COLUMNS = (
    "source_file", "municipio", "num_expediente", "fecha", "hora", "nk_any", "mes_any", "dia_mes", "nom_districte",
    "tipo_accidente", "descripcio_tipus_accident", "lesividad", "tipo_persona", "edad", "sexo",
)

CLEAN_TEXT_COLUMNS_SQL = (
    "SELECT DISTINCT "
    + ", ".join(
        f"{sql_clean_cell(c)} AS {c}" if c in _ACCIDENT_TEXT_COLUMNS else c
        for c in ("source_file", "line_no", "municipio", "num_expediente", "fecha", "hora", "nk_any", "mes_any", "dia_mes",
                  "nom_districte", "tipo_accidente", "descripcio_tipus_accident", "lesividad", "tipo_persona", "edad", "sexo",
                  "extracted_at")
    )
    + " FROM accident_records"
)
