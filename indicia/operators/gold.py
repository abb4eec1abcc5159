"""Gold layer: one long indicator table, one row per (city, district, variable, date).

Every Gold table has the same nine columns (``GOLD_COLUMNS``). The jobs are
single aggregations over Silver or raw rows: Spark combines partial sums and
means map-side, so a city holding a third of all rows only adds one partial
row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.numbers import parse_locale_number, sql_locale_number
from indicia.functions.periods import first_year, sql_first_year, year_start
from indicia.functions.text import capitalize, path_segment
from indicia.operators.silver import (
    SILVER_ACCIDENTS_SQL,
    SILVER_EMPLOYMENT_SQL,
    dated_accidents,
    silver_accidents,
    silver_employment,
)
from indicia.sources.tables import read_table

GOLD_COLUMNS = ("city", "district", "variable", "value", "date", "source", "quality_score", "category", "unit")

# Quality score per source (10 = best): employment service 8, municipal income 7, accidents 6.
EMPLOYMENT_SOURCE, EMPLOYMENT_SCORE = "SEPE", 8
MUNICIPAL_SOURCE = "Municipal Open Data"
INCOME_SCORE, ACCIDENT_SCORE = 7, 6

EMPLOYMENT_UNITS = (("unemployed_registered", "persons"), ("job_seekers", "persons"), ("contracts_registered", "contracts"))

# Income measure columns are those whose name holds one of these words.
INCOME_COLUMN_WORDS = ("renda", "renta", "income")

# Income variable by column name: first rule whose words occur in the name wins.
INCOME_VARIABLE_RULES = (
    (("persona",), "income_per_person"),
    (("llar", "hogar"), "income_per_household"),
    (("mediana",), "income_median"),
)
INCOME_FALLBACK_VARIABLE = "income"

# Published inequality measures: column, variable, unit.
INEQUALITY_MEASURES = (("index_gini", "gini_inequality", "index"), ("distribucio_p80_20", "inequality_p80p20", "ratio"))


def conform_gold(df: DataFrame) -> DataFrame:
    """Cast to the Gold schema in the Gold column order."""
    return df.select(
        F.col("city").cast("string"),
        F.col("district").cast("string"),
        F.col("variable").cast("string"),
        F.col("value").cast("double"),
        F.col("date").cast("date"),
        F.col("source").cast("string"),
        F.col("quality_score").cast("int"),
        F.col("category").cast("string"),
        F.col("unit").cast("string"),
    )


def gold_employment(silver: DataFrame) -> DataFrame:
    unit = F.lit(None).cast("string")
    for variable, u in EMPLOYMENT_UNITS:
        unit = F.when(F.col("variable") == variable, F.lit(u)).otherwise(unit)
    g = silver.groupBy("city", "variable", "date").agg(F.sum("value").alias("value"))
    return conform_gold(g.select(
        "city", F.lit("").alias("district"), "variable", "value", "date",
        F.lit(EMPLOYMENT_SOURCE).alias("source"), F.lit(EMPLOYMENT_SCORE).alias("quality_score"),
        F.lit("employment").alias("category"), unit.alias("unit"),
    ))


def gold_traffic_accidents(silver: DataFrame) -> DataFrame:
    g = dated_accidents(silver).groupBy("city", F.year("date").alias("year")).agg(F.count("*").alias("value"))
    return conform_gold(g.select(
        "city", F.lit("").alias("district"), F.lit("traffic_accidents").alias("variable"), "value",
        year_start(F.col("year")).alias("date"), F.lit(MUNICIPAL_SOURCE).alias("source"),
        F.lit(ACCIDENT_SCORE).alias("quality_score"), F.lit("mobility").alias("category"), F.lit("accidents").alias("unit"),
    ))


def income_variable(column: str) -> str:
    name = column.lower()
    for words, variable in INCOME_VARIABLE_RULES:
        if any(w in name for w in words):
            return variable
    return INCOME_FALLBACK_VARIABLE


def income_measure_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if any(w in c.lower() for w in INCOME_COLUMN_WORDS)]


def _income_base(raw: DataFrame) -> DataFrame:
    """Distinct income rows with city (from the file path), year and trimmed district."""
    d = raw.distinct()
    district = F.trim(F.col("nom_districte"))
    return d.select(
        "*",
        capitalize(path_segment("source_file", 1)).alias("_city"),
        F.coalesce(first_year("any"), first_year("source_file")).alias("_year"),
        F.when(district != "", district).alias("_district"),
    )


def _melt(base: DataFrame, measures: list[tuple[str, str, str]]) -> DataFrame:
    """One row per (row, measure) with the parsed value; (column, variable, unit) triples.

    Values are parsed in a projection first, where code generation shares the
    common sub-expressions, and only then spread into rows.
    """
    parsed = base.select("_city", "_year", "_district", *[
        parse_locale_number(F.col(c)).alias(f"_v{i}") for i, (c, _, _) in enumerate(measures)
    ])
    items = F.array(*[
        F.struct(F.lit(variable).alias("variable"), F.lit(unit).alias("unit"), F.col(f"_v{i}").alias("value"))
        for i, (_, variable, unit) in enumerate(measures)
    ])
    return (
        parsed.select("_city", "_year", "_district", F.inline(items))
        .filter(F.col("value").isNotNull() & F.col("_year").isNotNull())
    )


def _income_details(raw: DataFrame) -> DataFrame:
    cols = income_measure_columns(raw.columns)
    return _melt(_income_base(raw), [(c, income_variable(c), "eur") for c in cols])


def _municipal_gold(g: DataFrame, district: F.Column, unit: F.Column) -> DataFrame:
    return conform_gold(g.select(
        F.col("_city").alias("city"), district.alias("district"), "variable", "value",
        year_start(F.col("_year")).alias("date"), F.lit(MUNICIPAL_SOURCE).alias("source"),
        F.lit(INCOME_SCORE).alias("quality_score"), F.lit("economy").alias("category"), unit.alias("unit"),
    ))


def gold_income_city(raw_income: DataFrame) -> DataFrame:
    """Unweighted mean of each income family per city and year."""
    g = _income_details(raw_income).groupBy("_city", "variable", "_year").agg(F.avg("value").alias("value"))
    return _municipal_gold(g, F.lit(""), F.lit("eur"))


def gold_income_district(raw_income: DataFrame) -> DataFrame:
    """The same mean per named district."""
    details = _income_details(raw_income).filter(F.col("_district").isNotNull())
    g = details.groupBy("_city", "_district", "variable", "_year").agg(F.avg("value").alias("value"))
    return _municipal_gold(g, F.col("_district"), F.lit("eur"))


def gold_inequality(raw_income: DataFrame) -> DataFrame:
    """Mean published Gini and P80/P20 per city and per district, one aggregation with two grouping sets."""
    details = _melt(_income_base(raw_income), [m for m in INEQUALITY_MEASURES if m[0] in raw_income.columns])
    g = (
        details.groupingSets([["_city", "variable", "unit", "_year"], ["_city", "_district", "variable", "unit", "_year"]],
                             "_city", "_district", "variable", "unit", "_year")
        .agg(F.avg("value").alias("value"), F.grouping("_district").alias("_city_level"))
        .filter((F.col("_city_level") == 1) | F.col("_district").isNotNull())
    )
    return _municipal_gold(g, F.coalesce(F.col("_district"), F.lit("")), F.col("unit"))


def gold_municipal(raw_income: DataFrame) -> DataFrame:
    """All income and inequality Gold rows (city and district level) from one scan and one aggregation.

    Equal to the union of gold_income_city, gold_income_district and
    gold_inequality: the income families and the published inequality measures
    are spread into detail rows once, and a two-set grouping produces the city
    and the district rows together.
    """
    cols = income_measure_columns(raw_income.columns)
    measures = [(c, income_variable(c), "eur") for c in cols] + [m for m in INEQUALITY_MEASURES if m[0] in raw_income.columns]
    details = _melt(_income_base(raw_income), measures)
    g = (
        details.groupingSets([["_city", "variable", "unit", "_year"], ["_city", "_district", "variable", "unit", "_year"]],
                             "_city", "_district", "variable", "unit", "_year")
        .agg(F.avg("value").alias("value"), F.grouping("_district").alias("_city_level"))
        .filter((F.col("_city_level") == 1) | F.col("_district").isNotNull())
    )
    return _municipal_gold(g, F.coalesce(F.col("_district"), F.lit("")), F.col("unit"))


#: Gives a Silver table by name.
Silver = Callable[[str], DataFrame]


def silver_from_raw(spark: SparkSession, data_dir: str) -> Silver:
    """Silver tables worked out from the raw rows, for jobs that have no stored ones; of accidents what indicators are counted by."""
    accidents = partial(silver_accidents, columns=("city", "date", "severity", "accident_type"))
    made = {"silver_employment": (silver_employment, "employment_rows"), "silver_accidents": (accidents, "accident_records")}
    return lambda name: made[name][0](read_table(spark, data_dir, made[name][1]))


def gold_union_parts(spark: SparkSession, data_dir: str, silver: Silver | None = None) -> list[DataFrame]:
    silver = silver or silver_from_raw(spark, data_dir)
    income = read_table(spark, data_dir, "income_rows")
    return [gold_employment(silver("silver_employment")), gold_municipal(income), gold_traffic_accidents(silver("silver_accidents"))]


def gold_union(spark: SparkSession, data_dir: str, silver: Silver | None = None) -> DataFrame:
    """All Gold indicator rows built from the employment, income and accident inputs."""
    return reduce(DataFrame.unionByName, gold_union_parts(spark, data_dir, silver))


def gold_catalog(gold: DataFrame) -> DataFrame:
    """Per (variable, category, unit): sorted distinct sources and cities joined by '|', and rows."""
    return gold.groupBy("variable", "category", "unit").agg(
        F.array_join(F.array_sort(F.collect_set("source")), "|").alias("sources"),
        F.array_join(F.array_sort(F.collect_set("city")), "|").alias("cities"),
        F.count("*").alias("rows"),
    )


def gold_employment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_employment(silver_employment(read_table(spark, data_dir, "employment_rows")))


def gold_traffic_accidents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_traffic_accidents(silver_accidents(read_table(spark, data_dir, "accident_records")))


def gold_income_city_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_income_city(read_table(spark, data_dir, "income_rows"))


def gold_income_district_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_income_district(read_table(spark, data_dir, "income_rows"))


def gold_inequality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_inequality(read_table(spark, data_dir, "income_rows"))


def gold_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_catalog(gold_union(spark, data_dir))


# SQL (DuckDB) stating what the Gold tables hold. Income columns are fixed
# here to those of the income files.

_INCOME_COLUMNS = ("import_renda_bruta_eur", "mediana_renda_eur", "renta_neta_media_por_hogar", "renta_neta_media_por_persona")

GOLD_EMPLOYMENT_SQL = f"""
SELECT city, '' AS district, variable, sum(value) AS value, date, '{EMPLOYMENT_SOURCE}' AS source,
       {EMPLOYMENT_SCORE} AS quality_score, 'employment' AS category,
       CASE WHEN variable = 'contracts_registered' THEN 'contracts' ELSE 'persons' END AS unit
FROM ({SILVER_EMPLOYMENT_SQL}) s
GROUP BY city, variable, date
"""

GOLD_TRAFFIC_ACCIDENTS_SQL = f"""
SELECT city, '' AS district, 'traffic_accidents' AS variable, CAST(count(*) AS DOUBLE) AS value,
       make_date(CAST(year(date) AS INTEGER), 1, 1) AS date, '{MUNICIPAL_SOURCE}' AS source, {ACCIDENT_SCORE} AS quality_score,
       'mobility' AS category, 'accidents' AS unit
FROM ({SILVER_ACCIDENTS_SQL}) s
WHERE date IS NOT NULL AND city <> ''
GROUP BY city, year(date)
"""

_INCOME_BASE_SQL = f"""
SELECT *, upper(substr(split_part(source_file, '/', 2), 1, 1)) || lower(substr(split_part(source_file, '/', 2), 2)) AS _city,
       coalesce({sql_first_year('"any"')}, {sql_first_year('source_file')}) AS _year,
       CASE WHEN trim(nom_districte) <> '' THEN trim(nom_districte) END AS _district
FROM (SELECT DISTINCT * FROM income_rows) r
"""


def _sql_melt(measures: list[tuple[str, str, str]]) -> str:
    parts = [
        f"SELECT _city, _year, _district, '{variable}' AS variable, '{unit}' AS unit, {sql_locale_number(c)} AS value FROM base"
        for c, variable, unit in measures
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") m WHERE value IS NOT NULL AND _year IS NOT NULL"


_INCOME_DETAILS_SQL = _sql_melt([(c, income_variable(c), "eur") for c in _INCOME_COLUMNS])
_INEQUALITY_DETAILS_SQL = _sql_melt(list(INEQUALITY_MEASURES))

GOLD_INCOME_CITY_SQL = f"""
WITH base AS ({_INCOME_BASE_SQL}), d AS ({_INCOME_DETAILS_SQL})
SELECT _city AS city, '' AS district, variable, avg(value) AS value, make_date(_year, 1, 1) AS date,
       '{MUNICIPAL_SOURCE}' AS source, {INCOME_SCORE} AS quality_score, 'economy' AS category, 'eur' AS unit
FROM d GROUP BY _city, variable, _year
"""

GOLD_INCOME_DISTRICT_SQL = f"""
WITH base AS ({_INCOME_BASE_SQL}), d AS ({_INCOME_DETAILS_SQL})
SELECT _city AS city, _district AS district, variable, avg(value) AS value, make_date(_year, 1, 1) AS date,
       '{MUNICIPAL_SOURCE}' AS source, {INCOME_SCORE} AS quality_score, 'economy' AS category, 'eur' AS unit
FROM d WHERE _district IS NOT NULL GROUP BY _city, _district, variable, _year
"""

GOLD_INEQUALITY_SQL = f"""
WITH base AS ({_INCOME_BASE_SQL}), d AS ({_INEQUALITY_DETAILS_SQL})
SELECT _city AS city, '' AS district, variable, avg(value) AS value, make_date(_year, 1, 1) AS date,
       '{MUNICIPAL_SOURCE}' AS source, {INCOME_SCORE} AS quality_score, 'economy' AS category, unit
FROM d GROUP BY _city, variable, unit, _year
UNION ALL
SELECT _city, _district, variable, avg(value), make_date(_year, 1, 1),
       '{MUNICIPAL_SOURCE}', {INCOME_SCORE}, 'economy', unit
FROM d WHERE _district IS NOT NULL GROUP BY _city, _district, variable, unit, _year
"""

GOLD_UNION_SQL = (
    f"({GOLD_EMPLOYMENT_SQL}) UNION ALL ({GOLD_INCOME_CITY_SQL}) UNION ALL ({GOLD_INCOME_DISTRICT_SQL}) "
    f"UNION ALL ({GOLD_INEQUALITY_SQL}) UNION ALL ({GOLD_TRAFFIC_ACCIDENTS_SQL})"
)

GOLD_CATALOG_SQL = f"""
SELECT variable, category, unit,
       array_to_string(list_sort(list(DISTINCT source)), '|') AS sources,
       array_to_string(list_sort(list(DISTINCT city)), '|') AS cities,
       count(*) AS rows
FROM ({GOLD_UNION_SQL}) g GROUP BY variable, category, unit
"""

