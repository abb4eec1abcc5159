"""Indicator facts taken straight from raw rows and landed files, every differing value kept.

* ``derive_section_income``: disposable income per census section and year.
* ``facts_municipal_employment``: monthly employment figures of every municipality.
* ``facts_series``: points of the landed statistical series.
* ``facts_auto_mapped`` and ``label_means``: landed CSV files of any layout,
  whose value, place, period and metric columns are found by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.codes import has_digit, municipality_code
from indicia.functions.numbers import parse_decimal_number, parse_locale_number
from indicia.functions.periods import first_year, month_from_digits
from indicia.functions.text import blank_to_null, capitalize, file_name, fold, path_segment
from indicia.operators.silver import EMPLOYMENT_VALUE_COLUMNS, employment_variable
from indicia.sources.landed import csv_data_lines, csv_files, flatten_series_json, split_fields
from indicia.sources.tables import read_table

# Measure of an employment file: label and unit.
EMPLOYMENT_LABELS = {
    "unemployed_registered": ("Paro registrado", "personas"),
    "contracts_registered": ("Contratos registrados", "contratos"),
    "job_seekers": ("Demandantes de empleo", "personas"),
}

# Column names (normalised) that hold each part of a fact, in order of preference.
VALUE_COLUMNS = ("valor", "value", "import", "preu", "precio", "price", "numero", "nombre", "total", "renda", "income",
                 "superficie", "area", "poblacio", "population", "quota", "cuota")
PLACE_COLUMNS = ("nom_barri", "barri", "nom_districte", "districte", "addresses_district_name")
EXTRACTION_COLUMN = "extraido_en"
PERIOD_COLUMNS = ("data_referencia", "data_revisio", "data", "datetime", "fecha", "periodo", "any", "year", "mes", EXTRACTION_COLUMN)
METRIC_COLUMNS = ("nom", "name", "descripcio")


def derive_section_income(raw_income: DataFrame) -> DataFrame:
    """Disposable income per city, census section and year; nothing is averaged, equal rows count once."""
    rows = raw_income.select(
        capitalize(path_segment("source_file", 1)).alias("city"),
        F.coalesce(blank_to_null(F.trim("nom_districte")), F.lit("Distrito no informado")).alias("district"),
        F.coalesce(blank_to_null(F.trim("nom_barri")), F.lit("Barrio no informado")).alias("neighborhood"),
        F.coalesce(blank_to_null(F.trim("seccio_censal")), F.lit("")).alias("section"),
        F.coalesce(first_year("any"), first_year("source_file")).cast("string").alias("period"),
        parse_locale_number("import_euros").alias("value"),
    )
    return rows.where("period IS NOT NULL AND value IS NOT NULL").distinct().select(
        "city", "district", "neighborhood", "section",
        F.concat("neighborhood", F.lit(", "), "district", F.lit(" | seccion "), "section").alias("geo"), "period", "value",
        F.lit("Ingreso disponible per capita").alias("variable"), F.lit("EUR/persona").alias("unit"), F.lit("alta").alias("quality"),
    )


def facts_municipal_employment(raw: DataFrame) -> DataFrame:
    """Unemployed, contracts and job seekers per month of every municipality, province totals left out."""
    town, province = blank_to_null(F.trim("municipio")), blank_to_null(F.trim("provincia"))
    label = F.create_map(*[F.lit(x) for v, (name, _) in EMPLOYMENT_LABELS.items() for x in (v, name)])
    unit = F.create_map(*[F.lit(x) for v, (_, u) in EMPLOYMENT_LABELS.items() for x in (v, u)])
    measure = employment_variable("source_file")
    rows = raw.where(has_digit("codigo_municipio") & ~F.lower(town).startswith("total")).select(
        municipality_code("codigo_municipio").alias("municipality_code"),
        F.concat(town, F.lit(", "), province).alias("geo"),
        month_from_digits("codigo_mes").alias("period"),
        F.try_element_at(label, measure).alias("variable"),
        parse_locale_number(F.coalesce(*EMPLOYMENT_VALUE_COLUMNS)).alias("value"),
        F.try_element_at(unit, measure).alias("unit"),
        F.lit("SEPE").alias("source"), F.lit("alta").alias("quality"),
    )
    return rows.dropna(subset=["geo", "period", "variable", "value"]).distinct()


def newest_landings(files: DataFrame) -> DataFrame:
    """(file_id, path, landed_at) of each path's newest landing; file contents are not read."""
    newest = files.groupBy("path").agg(F.max(F.struct("landed_at", "file_id")).alias("last"))
    return newest.select("last.file_id", "path", "last.landed_at")


def facts_series(files: DataFrame) -> DataFrame:
    """Points of the newest landed statistical series, their territory read from the series name."""
    points = flatten_series_json(files).drop("geo").where("value IS NOT NULL")
    name = F.trim("series_name")
    territory = (F.when(F.lower(name).contains("catalu"), "Cataluña").when(F.lower(name).contains("barcelona"), "Barcelona")
                 .otherwise("España"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("period") / 86_400).cast("int"))
    rows = points.join(newest_landings(files), "file_id").select(
        F.lit("INE").alias("source"), blank_to_null("series_code").alias("dataset"), blank_to_null(name).alias("variable"),
        blank_to_null(name).alias("metric"), territory.alias("geo"), F.date_format(day, "yyyy-MM-dd").alias("period"), "value",
        F.lit("").alias("unit"), F.lit("media").alias("quality"), F.col("path").alias("raw_file"), F.col("landed_at").alias("extracted_at"),
    )
    return rows.dropna(subset=["dataset", "variable", "period"]).distinct()


def _mapped_lines(files: DataFrame) -> DataFrame:
    """(raw_file, place, metric, period, value) of every data line with a number in the newest landed CSV files."""

    def first_of(names: Sequence[str]) -> Column:
        """Name of the file's first existing column of the list."""
        return F.get(F.array_intersect(F.array(*map(F.lit, names)), F.col("names")), F.lit(0))

    parts = {"value": VALUE_COLUMNS, "place": PLACE_COLUMNS, "period": PERIOD_COLUMNS, "metric": METRIC_COLUMNS}
    found = csv_files(files).select("*", *[first_of(names).alias(f"{part}_column") for part, names in parts.items()])
    lines = csv_data_lines(found)
    cells = lines.select("*", split_fields(F.col("line"), F.col("delimiter")).alias("cells"))

    def cell(part: str) -> Column:
        return F.trim(F.get("cells", F.array_position("names", F.col(f"{part}_column")) - 1))

    period = F.when(F.col("period_column") == EXTRACTION_COLUMN, F.substring(cell("period"), 1, 10)).otherwise(cell("period"))
    stem = F.regexp_replace(file_name("path"), r"\.[^.]*$", "")
    rows = cells.select(
        "file_id", F.col("path").alias("raw_file"), F.coalesce(blank_to_null(cell("place")), "source").alias("place"),
        F.when(F.col("metric_column").isNull(), stem).otherwise(blank_to_null(cell("metric"))).alias("metric"),
        blank_to_null(period).alias("period"), parse_decimal_number(cell("value")).alias("value"),
    )
    return rows.where("value IS NOT NULL").join(newest_landings(files).select("file_id"), "file_id", "left_semi").drop("file_id")


def facts_auto_mapped(files: DataFrame) -> DataFrame:
    """Facts of landed CSV files of any layout; lines without a number, period or metric are left out."""
    rows = _mapped_lines(files).dropna(subset=["metric", "period"])
    return rows.select("raw_file", "metric", F.col("place").alias("geo"), "period", "value").distinct()


def label_means(files: DataFrame) -> DataFrame:
    """Mean value and number of lines per landed CSV file and place, repeated lines included."""
    return _mapped_lines(files).groupBy("raw_file", F.col("place").alias("label")).agg(F.avg("value").alias("mean_value"), F.count("*").alias("lines"))


def derive_section_income_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_section_income(read_table(spark, data_dir, "income_rows"))


def facts_municipal_employment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_municipal_employment(read_table(spark, data_dir, "employment_rows"))


def facts_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_series(read_table(spark, data_dir, "landed_files"))


def facts_auto_mapped_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_auto_mapped(read_table(spark, data_dir, "landed_files"))


def label_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_means(read_table(spark, data_dir, "landed_files"))
