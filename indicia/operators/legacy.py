"""Jobs over staged catalog downloads: spreadsheets, census editions, counters and catalogs.

Each function takes DataFrames shaped like the staged files and returns a
DataFrame:

* ``facts_housing_sheets``: housing price spreadsheets as cell tables
  ``(source_file, sheet, row_no, cells)``; the quarter comes from the sheet name, the value
  columns from the sheet width, and the province, written only on the first
  row of each block, is carried down with a forward-filling window.
* ``silver_premises_census``: census editions with drifting column names
  unified into one schema.
* ``staging_count_indicators`` and ``staging_lane_totals``: counts by year,
  district and category from the staging tables.
* ``flatten_dcat_xml`` and ``flatten_arcgis_catalog``: catalog files in RDF
  DCAT XML and in feature-collection JSON flattened into resource rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.functions.codes import district_code, parse_flag
from indicia.functions.numbers import parse_decimal_number, parse_legacy_number
from indicia.functions.periods import first_year
from indicia.functions.text import blank_to_null, clean_cell
from indicia.sources.tables import read_table

HOUSING_SHEET_PATTERN = r"^T([1-4])A((?:19|20)[0-9]{2})$"
WIDE_SHEET_COLUMNS = 10
# 0-based cell positions of (value, appraisals) in wide and narrow sheets.
WIDE_VALUE_CELLS, NARROW_VALUE_CELLS = (5, 9), (3, 5)
SKIPPED_MUNICIPALITY_WORDS = ("municipio", "total")


def facts_housing_sheets(cells: DataFrame) -> DataFrame:
    """Housing price per m2 and appraisals per (quarter, province, municipality) from spreadsheet cell rows."""
    name = F.upper(F.trim("sheet"))
    m, quarter, year = (F.regexp_extract(name, HOUSING_SHEET_PATTERN, i) for i in range(3))
    width = F.max(F.size("cells")).over(Window.partitionBy("source_file", "sheet"))
    province_cell = blank_to_null(F.trim(F.get(F.col("cells"), 1)))
    rows = cells.filter(m != "").select(
        "source_file", "sheet", "row_no", "cells", width.alias("width"), province_cell.alias("province_cell"),
        F.concat(year, F.lit("-T"), quarter).alias("period"), year.cast("int").alias("year"), quarter.cast("int").alias("quarter"),
    )
    fill = Window.partitionBy("source_file", "sheet").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    wide = F.col("width") >= WIDE_SHEET_COLUMNS
    value = F.get(F.col("cells"), F.when(wide, F.lit(WIDE_VALUE_CELLS[0])).otherwise(F.lit(NARROW_VALUE_CELLS[0])))
    appraisals = F.get(F.col("cells"), F.when(wide, F.lit(WIDE_VALUE_CELLS[1])).otherwise(F.lit(NARROW_VALUE_CELLS[1])))
    municipality = blank_to_null(F.trim(F.get(F.col("cells"), 2)))
    filled = rows.select(
        "source_file", "sheet", "row_no", "period", "year", "quarter",
        F.last("province_cell", ignorenulls=True).over(fill).alias("province"),
        municipality.alias("municipality"),
        parse_legacy_number(value).alias("price_m2_eur"),
        parse_legacy_number(appraisals).alias("appraisals"),
    )
    return filled.filter(
        F.col("municipality").isNotNull()
        & ~F.lower("municipality").isin(*SKIPPED_MUNICIPALITY_WORDS)
        & (F.col("price_m2_eur").isNotNull() | F.col("appraisals").isNotNull())
    )


# Yes/no flags of the premises census and the names that its editions give them (absent ones stay null).
CENSUS_FLAGS = {
    "sn_carrer": ("sn_carrer",), "sn_mercat": ("sn_mercat",), "sn_galeria": ("sn_galeria",), "sn_eix": ("sn_eix",),
    "sn_obert24h": ("sn_obert24h",), "sn_ccomercial": ("sn_ccomercial", "sn_ccomerc"),
}


def _first_present(df: DataFrame, *names: str) -> Column:
    cols = [blank_to_null(F.trim(F.col(n))) for n in names if n in df.columns]
    return F.coalesce(*cols) if cols else F.lit(None).cast("string")


def silver_premises_census(editions: list[tuple[str | Column, DataFrame]]) -> DataFrame:
    """One schema for all census editions: (title, rows), the title being a text or a column. Codes fixed-width,
    coordinates numeric, yes/no flags three-valued, review date typed, year from the edition title; rows without any key dropped."""
    parts = []
    for title, df in editions:
        title = title if isinstance(title, Column) else F.lit(title)
        parts.append(df.select(
            _first_present(df, "id_global", "id_bcn_2019", "id_bcn", "id_bcn_2016").alias("premise_id"),
            clean_cell(_first_present(df, "nom_sector_activitat", "n_sector")).alias("sector"),
            clean_cell(_first_present(df, "nom_districte", "n_distri")).alias("district"),
            district_code(_first_present(df, "codi_districte")).alias("district_code"),
            parse_decimal_number(_first_present(df, "latitud", "latitud_1")).alias("latitude"),
            parse_decimal_number(_first_present(df, "longitud", "longitud_1")).alias("longitude"),
            *[parse_flag(_first_present(df, *names)).alias(flag) for flag, names in CENSUS_FLAGS.items()],
            F.try_to_date(F.substring(_first_present(df, "data_revisio", "data"), 1, 10), "yyyy-MM-dd").alias("review_date"),
            first_year(title).cast("int").alias("edition_year"),
            title.alias("edition"),
        ))
    out = reduce(DataFrame.unionByName, parts).withColumn("district_code", blank_to_null("district_code"))
    return out.dropna(how="all", subset=["premise_id", "sector", "district", "district_code"]).distinct()


def _count_rows(df: DataFrame, dataset: str, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(F.count("*").alias("value"))
    return g.select(
        F.lit(dataset).alias("dataset"),
        F.col(keys[0]).cast("int").alias("year"),
        F.col(keys[1]).cast("string").alias("district"),
        (F.col(keys[2]).cast("string") if len(keys) > 2 else F.lit(None).cast("string")).alias("category"),
        F.col("value").cast("long").alias("value"),
    )


def staging_count_indicators(premises: DataFrame, counters: DataFrame, photos: DataFrame) -> DataFrame:
    """Premises by (year, district, sector), traffic counters by (year, district, type) and photos by (year, district);
    null keys are groups."""
    p = premises.select(F.coalesce("edition_year", F.year("review_date")).alias("y"), F.coalesce("district", "district_code").alias("d"), F.col("sector").alias("c"))
    c = counters.select(F.col("year").alias("y"), F.col("district_code").alias("d"), F.col("counter_type").alias("c"))
    f = photos.select(F.col("issued_year").alias("y"), F.col("district_name").alias("d"))
    return (_count_rows(p, "premises_census", ["y", "d", "c"]).unionByName(_count_rows(c, "traffic_counters", ["y", "d", "c"]))
            .unionByName(_count_rows(f, "photo_archive", ["y", "d"])))


def staging_lane_totals(counters: DataFrame) -> DataFrame:
    """Traffic lanes per year and district; a group whose lane counts are all missing gives 0."""
    return counters.groupBy("year", F.col("district_code").alias("district")).agg(F.coalesce(F.sum("lanes"), F.lit(0.0)).alias("lanes"))


# RDF/DCAT catalogs: one <dcat:Dataset> element per row, read with Spark's XML reader. An address or format
# stands in an element's text or in its rdf:resource attribute.
_NAMED = "STRUCT<`_VALUE`: STRING, `_rdf:resource`: STRING>"
DCAT_SCHEMA = (
    "`_rdf:about` STRING, `dct:title` STRING, `dct:identifier` STRING, `dct:modified` STRING, "
    f"`dcat:distribution` ARRAY<STRUCT<`dcat:Distribution`: STRUCT<`_rdf:about` STRING, `dcat:accessURL` {_NAMED}, "
    f"`dcat:downloadURL` {_NAMED}, `dct:format` {_NAMED}, `dcat:mediaType` {_NAMED}, `dct:title` STRING, `dct:modified` STRING>>>"
)
DATASET_ELEMENT = r"(?s)<dcat:Dataset\b.*?</dcat:Dataset>"


def flatten_dcat_xml(catalogs: DataFrame) -> DataFrame:
    """(raw_file, xml) rows, each a whole catalog, to dataset x distribution rows.

    The id falls back to rdf:about and a distribution's date to its dataset's.
    A dataset without distributions keeps one row. Of a file that breaks off,
    the complete datasets are read.
    """
    each = catalogs.select("raw_file", F.explode(F.regexp_extract_all("xml", F.lit(DATASET_ELEMENT), 0)).alias("xml"))
    d = each.select("raw_file", F.from_xml("xml", DCAT_SCHEMA).alias("x"))
    e = d.select("raw_file", "x", F.explode_outer("x.`dcat:distribution`").alias("dist"))
    dist = F.col("dist.`dcat:Distribution`")

    def named(*elements: str) -> Column:
        return F.coalesce(*[blank_to_null(F.trim(dist.getField(x).getField(part))) for x in elements for part in ("_rdf:resource", "_VALUE")])

    return e.select(
        "raw_file",
        F.coalesce(blank_to_null(F.trim("x.`dct:identifier`")), F.col("x.`_rdf:about`")).alias("dataset_id"),
        F.col("x.`dct:title`").alias("dataset_title"),
        named("dcat:accessURL", "dcat:downloadURL").alias("resource_url"),
        F.lower(named("dct:format", "dcat:mediaType")).alias("resource_format"),
        F.coalesce(dist.getField("dct:title"), F.col("x.`dct:title`")).alias("resource_name"),
        F.try_to_date(F.substring(F.coalesce(dist.getField("dct:modified"), F.col("x.`dct:modified`")), 1, 10), "yyyy-MM-dd").alias("modified_at"),
    )


FEATURE_SCHEMA = (
    "features ARRAY<STRUCT<id: STRING, properties: STRUCT<id: STRING, title: STRING, name: STRING, url: STRING, "
    "type: STRING, modified: LONG, created: LONG>, links: ARRAY<STRUCT<href: STRING, type: STRING, title: STRING, rel: STRING>>>>"
)
STRUCTURED_LINK_FORMATS = ("csv", "json", "geojson", "xlsx", "xls", "xml", "zip")
EPOCH_MS_FROM = 100_000_000_000  # epoch values at or above this are milliseconds


def epoch_year(value: Column) -> Column:
    """Calendar year of an epoch time given in seconds or milliseconds."""
    secs = F.when(value >= EPOCH_MS_FROM, (value / 1000).cast("long")).otherwise(value)
    return F.year(F.timestamp_seconds(secs))


def feature_query_url(service_url: Column) -> Column:
    """GeoJSON query URL of a FeatureServer service (layer 0 unless the URL names a layer)."""
    base = F.regexp_replace(service_url, "/+$", "")
    layer = F.when(base.rlike(r"/FeatureServer/[0-9]+$"), base).otherwise(F.concat(base, F.lit("/0")))
    return F.concat(layer, F.lit("/query?where=1%3D1&outFields=*&f=geojson"))


def flatten_arcgis_catalog(collections: DataFrame, since_year: int = 0) -> DataFrame:
    """(file, feature collection JSON) rows to resource rows: a GeoJSON query URL per FeatureServer service
    and each structured link, with the item's year from epoch seconds or milliseconds."""
    fc = collections.select("raw_file", F.explode(F.from_json("json", FEATURE_SCHEMA)["features"]).alias("f"))
    item = fc.select(
        "raw_file", "f",
        F.coalesce("f.properties.id", "f.id").alias("dataset_id"),
        F.coalesce("f.properties.title", "f.properties.name", "f.id").alias("dataset_title"),
        epoch_year(F.coalesce("f.properties.modified", "f.properties.created")).alias("year"),
    ).filter(F.col("year").isNull() | (F.col("year") >= since_year))
    services = item.filter(F.col("f.properties.url").contains("FeatureServer")).select(
        "raw_file", "dataset_id", "dataset_title", "year", F.lit("arcgis_service").alias("kind"),
        F.concat("dataset_id", F.lit("_geojson")).alias("resource_id"), F.lit("geojson").alias("resource_format"),
        feature_query_url(F.col("f.properties.url")).alias("resource_url"),
    )
    links = item.select("raw_file", "dataset_id", "dataset_title", "year", F.explode("f.links").alias("l"))
    fmt = F.lower(F.coalesce("l.type", "l.title", F.regexp_extract("l.href", r"\.([A-Za-z]+)$", 1)))
    known = F.lit(None).cast("string")
    for f in reversed(STRUCTURED_LINK_FORMATS):
        known = F.when(F.instr(fmt, f) > 0, F.lit(f)).otherwise(known)
    link_rows = links.filter(F.col("l.href").isNotNull()).select(
        "raw_file", "dataset_id", "dataset_title", "year", F.lit("arcgis_link").alias("kind"),
        F.coalesce("l.rel", "dataset_id").alias("resource_id"), known.alias("resource_format"), F.col("l.href").alias("resource_url"),
    ).filter(F.col("resource_format").isNotNull())
    return services.unionByName(link_rows)


def facts_housing_sheets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_housing_sheets(read_table(spark, data_dir, "housing_sheet_rows"))


def _payloads(spark: SparkSession, data_dir: str, ending: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_payloads").where(F.lower("path").endswith(ending)).select(F.col("path").alias("raw_file"), F.col("content").alias(name))


def flatten_dcat_xml_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_dcat_xml(_payloads(spark, data_dir, ".rdf", "xml"))


def flatten_arcgis_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_arcgis_catalog(_payloads(spark, data_dir, ".json", "json"))
