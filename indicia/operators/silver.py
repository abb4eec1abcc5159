"""Silver layer: raw file rows cleaned into typed, deduplicated tables.

* ``silver_employment``: monthly registered unemployed, contracts and job
  seekers per target city, from the rows of the employment files (title and
  repeated header rows dropped, numbers parsed with the Spanish-locale rules).
* ``silver_accidents``: both accident file layouts harmonised into one table of
  rows with city, district, date, severity and type.

Both jobs are narrow projections plus one ``distinct``; the distinct hashes the
whole row, so a city holding a third of the rows does not skew it. Accident rows
are told apart by ``row_marks``, so that their many raw columns are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.cities import TARGET_CITIES, Cities, city_by_code, city_from_municipio, sql_city_by_code, sql_city_from_municipio
from indicia.functions.codes import has_digit, municipality_code, sql_municipality_code
from indicia.functions.numbers import parse_locale_number, sql_locale_number
from indicia.functions.periods import day_first_date, month_from_digits, sql_month_from_digits, ymd_date
from indicia.functions.rows import ROW_MARKS, row_marks
from indicia.sources.landed import landed_load_report
from indicia.sources.tables import read_table

# Folder of an employment file -> the measure it holds.
EMPLOYMENT_FOLDERS = (
    ("paro_registrado", "unemployed_registered"),
    ("contratos_registrados", "contracts_registered"),
    ("demandantes_empleo", "job_seekers"),
)

EMPLOYMENT_VALUE_COLUMNS = ("total_paro_registrado", "total_contratos", "total_dtes_empleo")

UNCLASSIFIED_SEVERITY = "Sin clasificar"


def _folder_pattern(folder: str) -> str:
    return rf"(^|/){folder}(/|$)"


def employment_variable(source_file) -> F.Column:
    out = F.lit(None).cast("string")
    for folder, variable in reversed(EMPLOYMENT_FOLDERS):
        out = F.when(F.col(source_file).rlike(_folder_pattern(folder)), F.lit(variable)).otherwise(out)
    return out


def _employment_rows(raw: DataFrame, cities: Cities) -> DataFrame:
    code = municipality_code("codigo_municipio")
    return raw.filter(has_digit("codigo_municipio")).select(
        "source_file",
        city_by_code(code, cities).alias("city"),
        code.alias("municipality_code"),
        month_from_digits("codigo_mes").alias("date"),
        employment_variable("source_file").alias("variable"),
        parse_locale_number(F.coalesce(*[F.col(c) for c in EMPLOYMENT_VALUE_COLUMNS])).alias("value"),
    )


def _valid_employment(rows: DataFrame) -> F.Column:
    return F.col("city").isNotNull() & F.col("date").isNotNull() & F.col("value").isNotNull() & F.col("variable").isNotNull()


def silver_employment(raw: DataFrame, cities: Cities = TARGET_CITIES) -> DataFrame:
    """Distinct (city, municipality_code, date, variable, value) rows of the target cities."""
    rows = _employment_rows(raw, cities)
    return rows.filter(_valid_employment(rows)).drop("source_file").distinct()


def employment_load_report(raw: DataFrame, cities: Cities = TARGET_CITIES) -> DataFrame:
    """Per employment file: rows read, data rows (title and header rows excluded) and rows kept."""
    code = municipality_code("codigo_municipio")
    rows = raw.select(
        "source_file",
        has_digit("codigo_municipio").alias("is_data"),
        (city_by_code(code, cities).isNotNull()
         & month_from_digits("codigo_mes").isNotNull()
         & employment_variable("source_file").isNotNull()
         & parse_locale_number(F.coalesce(*[F.col(c) for c in EMPLOYMENT_VALUE_COLUMNS])).isNotNull()).alias("ok"),
    )
    return rows.groupBy("source_file").agg(
        F.count("*").alias("rows_read"),
        F.count_if("is_data").alias("data_rows"),
        F.count_if(F.col("is_data") & F.col("ok")).alias("rows_kept"),
    )


def accident_columns(rows: DataFrame, cities: Cities = TARGET_CITIES, also: Sequence[Column] = ()) -> DataFrame:
    """Row-by-row harmonisation of accident rows (both layouts), with the columns of ``also``; no deduplication."""
    district = F.trim(F.col("nom_districte"))
    return rows.select(
        "source_file",
        "line_no",
        city_from_municipio("municipio", cities).alias("city"),
        municipality_code("municipio").alias("municipality_code"),
        F.when(district != "", district).otherwise(F.lit("")).alias("district"),
        F.coalesce(day_first_date("fecha"), ymd_date(F.col("nk_any"), F.col("mes_any"), F.col("dia_mes"))).alias("date"),
        F.coalesce(F.trim("lesividad"), F.lit(UNCLASSIFIED_SEVERITY)).alias("severity"),
        F.coalesce(F.trim("tipo_accidente"), F.trim("descripcio_tipus_accident")).alias("accident_type"),
        *also,
    )


def silver_accidents(raw: DataFrame, cities: Cities = TARGET_CITIES, columns: Sequence[str] = ("*",)) -> DataFrame:
    """One row per distinct raw accident row, with city, district, date, severity and type, or only the named ``columns`` of these."""
    rows = accident_columns(raw, cities, row_marks(raw.columns))
    return (rows if "*" in columns else rows.select(*columns, *ROW_MARKS)).distinct().drop(*ROW_MARKS)


def accident_load_report(silver: DataFrame) -> DataFrame:
    """Per accident file: rows kept and rows without a date."""
    return silver.groupBy("source_file").agg(
        F.count("*").alias("rows_kept"),
        F.count_if(F.col("date").isNull()).alias("rows_without_date"),
    )


def dated_accidents(silver: DataFrame) -> DataFrame:
    """Accident rows that count: a resolved city and a valid date, which takes longer to find out."""
    return silver.filter((F.col("city") != "") & F.col("date").isNotNull())


def silver_employment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_employment(read_table(spark, data_dir, "employment_rows"))


def silver_accidents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_accidents(read_table(spark, data_dir, "accident_records"))


# SQL (DuckDB) stating what the two Silver tables hold.

def _sql_employment_variable(expr: str) -> str:
    whens = " ".join(
        f"WHEN regexp_matches({expr}, '{_folder_pattern(folder)}') THEN '{variable}'" for folder, variable in EMPLOYMENT_FOLDERS
    )
    return f"(CASE {whens} END)"


_EMP_CODE = sql_municipality_code("codigo_municipio")

SILVER_EMPLOYMENT_SQL = f"""
SELECT DISTINCT city, municipality_code, date, variable, value FROM (
  SELECT {sql_city_by_code(_EMP_CODE)} AS city,
         {_EMP_CODE} AS municipality_code,
         {sql_month_from_digits('codigo_mes')} AS date,
         {_sql_employment_variable('source_file')} AS variable,
         {sql_locale_number('coalesce(total_paro_registrado, total_contratos, total_dtes_empleo)')} AS value
  FROM employment_rows
  WHERE regexp_matches(codigo_municipio, '[0-9]')
) t
WHERE city IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND variable IS NOT NULL
"""


def _sql_ymd(y: str, m: str, d: str) -> str:
    yy = f"regexp_extract(trim({y}), '^([0-9]{{4}})$', 1)"
    mm = f"regexp_extract(trim({m}), '^([0-9]{{1,2}})$', 1)"
    dd = f"regexp_extract(trim({d}), '^([0-9]{{1,2}})$', 1)"
    return (
        f"(CASE WHEN {yy} <> '' AND {mm} <> '' AND {dd} <> '' "
        f"THEN CAST(try_strptime({yy} || '-' || lpad({mm}, 2, '0') || '-' || lpad({dd}, 2, '0'), '%Y-%m-%d') AS DATE) END)"
    )


_DAY_FIRST = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(\s|$)"

SILVER_ACCIDENTS_SQL = f"""
SELECT source_file, line_no,
       {sql_city_from_municipio('municipio')} AS city,
       {sql_municipality_code('municipio')} AS municipality_code,
       CASE WHEN trim(nom_districte) <> '' THEN trim(nom_districte) ELSE '' END AS district,
       coalesce({_sql_ymd(f"regexp_extract(fecha, '{_DAY_FIRST}', 3)", f"regexp_extract(fecha, '{_DAY_FIRST}', 2)", f"regexp_extract(fecha, '{_DAY_FIRST}', 1)")},
                {_sql_ymd('nk_any', 'mes_any', 'dia_mes')}) AS date,
       coalesce(trim(lesividad), '{UNCLASSIFIED_SEVERITY}') AS severity,
       coalesce(trim(tipo_accidente), trim(descripcio_tipus_accident)) AS accident_type
FROM (SELECT DISTINCT * FROM accident_records) r
"""


def silver_load_report(employment_raw: DataFrame, accident_raw: DataFrame) -> DataFrame:
    """Per input file of the Silver layer: status, rows kept and a note.

    ``OK`` when rows were kept, ``EMPTY`` when none were; the note gives the
    rows read (employment) or the rows without a date (accidents).
    """
    emp = employment_load_report(employment_raw).select(
        F.lit("silver_employment").alias("table_name"), "source_file",
        F.when(F.col("rows_kept") > 0, F.lit("OK")).otherwise(F.lit("EMPTY")).alias("status"),
        "rows_kept", F.format_string("%d rows read, %d data rows", "rows_read", "data_rows").alias("note"),
    )
    acc = accident_load_report(silver_accidents(accident_raw)).select(
        F.lit("silver_accidents").alias("table_name"), "source_file",
        F.when(F.col("rows_kept") > 0, F.lit("OK")).otherwise(F.lit("EMPTY")).alias("status"),
        "rows_kept", F.format_string("%d rows without date", "rows_without_date").alias("note"),
    )
    return emp.unionByName(acc)


def silver_load_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load report of the rows read and of the landed files themselves."""
    rows = silver_load_report(read_table(spark, data_dir, "employment_rows"), read_table(spark, data_dir, "accident_records"))
    return rows.unionByName(landed_load_report(read_table(spark, data_dir, "landed_files")))
