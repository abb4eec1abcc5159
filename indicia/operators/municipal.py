"""Rows of one municipal portal's files, cleaned by kind and turned into indicators.

All files share one sparse table; the third folder of a row's path names its
kind. A job reads the rows of its kinds only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.codes import district_code
from indicia.functions.numbers import parse_decimal_number
from indicia.functions.text import blank_to_null, clean_cell, path_segment
from indicia.operators.legacy import silver_premises_census, staging_count_indicators, staging_lane_totals
from indicia.plans.tables import folder_of, write_version
from indicia.session import work_path
from indicia.sources.tables import read_table

NO_DISTRICT, NO_NEIGHBORHOOD = "Distrito no informado", "Barrio no informado"


def _kind() -> Column:
    return path_segment("source_file", 2)


def _text(column: str, missing: str | None = None) -> Column:
    """The trimmed text; null (or ``missing``) if it is null or blank."""
    text = blank_to_null(F.trim(column))
    return text if missing is None else F.coalesce(text, F.lit(missing))


def _title_year() -> Column:
    """The first year that the resource's name or else the data set's title holds."""
    year = F.regexp_extract(F.concat_ws(" ", "resource_name", "dataset_title"), r"\b((?:19|20)[0-9]{2})\b", 1)
    return year.try_cast("int")


def traffic_counters(rows: DataFrame) -> DataFrame:
    """One row per distinct counter and file: type, lanes, district, coordinates and the year it was in use."""
    clean = lambda c: F.coalesce(clean_cell(c), F.lit(""))
    return rows.where(_kind() == "aforos").select(
        "source_file", _title_year().alias("year"), clean("id_aforament").alias("counter_id"), clean("desc_aforament").alias("description"),
        clean("desc_tipus_aforament").alias("counter_type"), parse_decimal_number("num_carrils").alias("lanes"),
        district_code("codi_districte").alias("district_code"), district_code("codi_barri").alias("neighborhood_code"),
        parse_decimal_number("latitud").alias("latitude"), parse_decimal_number("longitud").alias("longitude"),
    ).where("year IS NOT NULL OR counter_id <> '' OR description <> ''").distinct()


def photo_archive(rows: DataFrame) -> DataFrame:
    """One row per distinct photo record, with its issue date and the district that its place names."""
    clean = lambda c: F.coalesce(clean_cell(c), F.lit(""))
    issued = F.try_to_date(F.regexp_extract("dc_date_issued", r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    photos = rows.where(_kind() == "fotografias").select(
        "source_file", clean("dc_identifier_uri").alias("uri"), clean("dc_title").alias("title"), issued.alias("issued_date"),
        F.year(issued).alias("issued_year"), clean("dc_coverage_spatial").alias("spatial"))
    district = F.trim(F.regexp_extract("spatial", r"(?i)districte\s+[0-9]+\.([^.]*)", 1))
    named = photos.withColumn("district_name", F.when(district != "", district).otherwise(F.lit("Barcelona")))
    return named.where("issued_year IS NOT NULL OR title <> '' OR uri <> ''").distinct()


def premises(rows: DataFrame) -> DataFrame:
    """The premises of all census editions in one schema."""
    census = rows.where(_kind() == "locales")
    return silver_premises_census([(F.concat_ws(" ", "resource_name", "dataset_title"), census)])


#: Kind of facility: variable, unit and the category of those without one.
FACILITIES = {
    "equipamientos": ("Acceso a educacion", "equipamientos", "Tipo no informado"),
    "turismo": ("Turismo (nº visitantes)", "alojamientos", "Categoria no informada"),
}


def _by_kind(values: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[_kind()]


def facility_counts(rows: DataFrame) -> DataFrame:
    """Distinct schools and tourist lodgings per district and category.

    A facility is known by its register number, or by its id where it has
    none; repeated rows, phone numbers and extractions don't add to it.
    """
    variable, unit, category = (_by_kind({kind: spec[i] for kind, spec in FACILITIES.items()}) for i in range(3))
    facility = F.coalesce(F.concat(F.lit("register "), _text("register_id")), F.concat(F.lit("id "), _text("id")))
    found = rows.where(_kind().isin(*FACILITIES)).select(
        variable.alias("variable"), _text("addresses_district_name", NO_DISTRICT).alias("district"),
        F.coalesce(_text("secondary_filters_name"), category).alias("category"), unit.alias("unit"), facility.alias("facility"), "extraido_en")
    counts = found.where("facility IS NOT NULL").groupBy("variable", "district", "category", "unit").agg(
        F.count_distinct("facility").alias("value"), F.date_format(F.max("extraido_en"), "yyyy-MM-dd").alias("period"))
    return counts.select("variable", "district", "category", "period", "value", "unit", F.lit("media").alias("quality"))


def property_sales(rows: DataFrame) -> DataFrame:
    """Number and surface of property sales per neighbourhood, use and month; every distinct figure stays."""
    whole = lambda c: F.when(F.trim(c).rlike("^[0-9]+$"), F.trim(c).try_cast("int"))
    facts = F.array(*[
        F.struct(F.lit(variable).alias("variable"), parse_decimal_number(column).alias("value"), F.lit(unit).alias("unit"))
        for column, variable, unit in (("nombre", "Compraventa inmobiliaria", "transacciones"), ("superficie_m2", "Superficie inmobiliaria transmitida", "m2"))])
    sales = rows.where(_kind() == "compraventa").select("*", whole("any").alias("year"), whole("mes").alias("month"))
    return sales.where("year BETWEEN 1900 AND 2099 AND month BETWEEN 1 AND 12").select(
        _text("nom_districte", NO_DISTRICT).alias("district"), _text("nom_barri", NO_NEIGHBORHOOD).alias("neighborhood"),
        _text("tipologia_us_desc", "Uso no informado").alias("use"), F.format_string("%04d-%02d", "year", "month").alias("period"), F.inline(facts),
    ).where("value IS NOT NULL").distinct().withColumn("quality", F.lit("alta"))


def _fact(unit: str, label: Column, period: Column | None = None, each: Column | None = None, total: Column | None = None) -> Column:
    """What a row adds to an indicator: one to a count, a number to a total, or a number that is listed as it is."""
    none = F.lit(None)
    return F.struct(
        F.lit(unit).alias("unit"), label.alias("label"), (none if period is None else period).cast("string").alias("period"),
        (none if each is None else each).cast("double").alias("each"), (none if total is None else total).cast("double").alias("total"),
        F.lit("each" if each is not None else "total" if total is not None else "rows").alias("measure"))


def municipal_details(rows: DataFrame) -> DataFrame:
    """Green areas, air bands and terraces counted, and noise, parking fares and business tax listed, by label and period.

    Each row states its facts, and one aggregation serves all kinds. Where a
    kind has no period of its own, the day of the latest extraction stands in.
    """
    place = F.concat_ws(", ", _text("nom_barri", NO_NEIGHBORHOOD), _text("nom_districte", NO_DISTRICT))
    joined = lambda *parts: F.concat(*[p for part in parts for p in (F.lit(" | "), part)][1:])
    opened, number = F.coalesce(F.substring(_text("data_explo"), 1, 10), F.lit("")), parse_decimal_number("valor")
    facts = {
        "zonas_verdes": [_fact("elementos", place)],
        "aire": [_fact("tramos", _text("rang", "Rango no informado"))],
        "terrazas": [_fact("autorizaciones", place, opened), _fact("m2", place, opened, total=number)],
        "ruido": [_fact("%", joined(_text("font_soroll"), _text("periode_horari"), _text("rang")), F.lit("2022"), each=number)],
        "transporte": [_fact("EUR/fraccion", F.coalesce(_text("desc_curta"), _text("descripcio", "Tarifa movilidad")), each=number)],
        "iae": [_fact("EUR", joined(_text("descripcio_seccio", "Seccion no informada"), _text("descripcio_epigraf", "Epigrafe no informado")),
                      F.coalesce(F.substring(_text("resource_name"), 1, 4), F.lit("2025")), each=number)],
    }
    of_kind = F.coalesce(*[F.when(_kind() == kind, F.array(*own)) for kind, own in facts.items()])
    stated = rows.where(_kind().isin(*facts)).distinct().select(_kind().alias("kind"), "extraido_en", F.inline(of_kind))
    stated = stated.where("label IS NOT NULL AND (measure <> 'each' OR each IS NOT NULL)")
    grouped = stated.groupBy("kind", "unit", "label", "period", "measure", "each").agg(
        F.count("*").cast("double").alias("rows"), F.sum("total").alias("total"), F.date_format(F.max("extraido_en"), "yyyy-MM-dd").alias("extracted"))
    value = F.when(F.col("measure") == "rows", F.col("rows")).when(F.col("measure") == "total", F.col("total")).otherwise(F.col("each"))
    return grouped.select("kind", "label", F.coalesce("period", "extracted").alias("period"), "unit", value.alias("value")).where("value IS NOT NULL")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipal_rows")


def _stored(spark: SparkSession, data_dir: str, name: str, table: DataFrame) -> DataFrame:
    return write_version(spark, table, work_path(spark, "silver", folder_of(data_dir), name))


def silver_traffic_counters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "traffic_counters", traffic_counters(_rows(spark, data_dir)))


def silver_photo_archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "photo_archive", photo_archive(_rows(spark, data_dir)))


def silver_premises_census_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "premises_census", premises(_rows(spark, data_dir)))


def staging_count_indicators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premises, traffic counters and photos by year, district and category."""
    rows = _rows(spark, data_dir)
    return staging_count_indicators(premises(rows), traffic_counters(rows), photo_archive(rows))


def staging_lane_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_lane_totals(traffic_counters(_rows(spark, data_dir)))


def derive_facility_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facility_counts(_rows(spark, data_dir))


def derive_property_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_sales(_rows(spark, data_dir))


def derive_municipal_details_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipal_details(_rows(spark, data_dir))
