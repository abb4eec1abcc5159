"""Indicators derived from detail tables and kept in the serving table beside its observations."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.text import blank_to_null
from indicia.operators import municipal
from indicia.operators.facts import derive_section_income_query
from indicia.operators.legacy import facts_housing_sheets_query
from indicia.operators.semantic import SERVING_COLUMNS, semantic_observations, serving_indicators
from indicia.plans.tables import folder_of, read_current, write_version
from indicia.session import work_path
from indicia.sources.tables import read_table

#: Columns without which a row says nothing.
REQUIRED = ("source", "dataset", "variable", "metric", "geo", "period")


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    counters = municipal.silver_traffic_counters_query(spark, data_dir)
    return counters.groupBy("year", "district_code").agg(F.count_distinct("counter_id").alias("value"))


def _premises(spark: SparkSession, data_dir: str) -> DataFrame:
    census = municipal.silver_premises_census_query(spark, data_dir)
    place = [F.coalesce(c, F.lit("No informado")).alias(c) for c in ("district", "sector")]
    return census.groupBy("edition_year", *place).agg(F.count("*").alias("value"))


#: What the serving columns hold unless a derivation says otherwise, as SQL expressions.
USUAL = {"source": "'Municipal Open Data'", "quality": "'media'", "notes": "'Derivado de tablas de detalle.'"}
HOUSING = {"source": "'MITMA/MIVAU'", "geo": "concat_ws(', ', municipality, province)", "quality": "'alta'"}
#: Dataset: the job that gives its detail rows, and SQL expressions for the serving columns that these lack.
DERIVATIONS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], dict[str, str]]] = {
    "precio_m2_vivienda": (facts_housing_sheets_query, HOUSING | {
        "variable": "'Precio vivienda m2'", "metric": "'Valor tasado de vivienda total'", "value": "price_m2_eur", "unit": "'EUR/m2'"}),
    "tasaciones_vivienda": (facts_housing_sheets_query, HOUSING | {
        "variable": "'Tasaciones vivienda'", "metric": "'Numero de tasaciones de vivienda'", "value": "appraisals", "unit": "'tasaciones'"}),
    "renta_seccion_censal": (derive_section_income_query, {"metric": "'Renta disponible por seccion censal'", "quality": "quality"}),
    "censo_locales": (_premises, {
        "variable": "'Locales por distrito y sector'", "metric": "'Numero de locales | ' || sector", "geo": "district", "period": "edition_year", "unit": "'locales'"}),
    "aforos": (_counters, {
        "variable": "'Aforos de trafico'", "metric": "'Numero de puntos de aforo'", "geo": "'Distrito ' || district_code", "period": "year", "unit": "'aforos'"}),
    "instalaciones": (municipal.derive_facility_counts_query, {"metric": "category", "geo": "district"}),
    "compraventa": (municipal.derive_property_sales_query, {"metric": "use", "geo": "neighborhood || ', ' || district", "quality": "quality"}),
    "detalles_municipales": (municipal.derive_municipal_details_query, {
        "variable": """CASE kind WHEN 'zonas_verdes' THEN 'Zonas verdes' WHEN 'aire' THEN 'Calidad del aire' WHEN 'terrazas' THEN 'Terrazas'
                       WHEN 'ruido' THEN 'Exposicion al ruido' WHEN 'transporte' THEN 'Tarifas de aparcamiento' ELSE 'Impuesto de actividad economica' END""",
        "metric": "unit", "geo": "label"}),
}


def serving_rows(dataset: str, details: DataFrame, extracted_at: Column) -> DataFrame:
    """A derivation's distinct rows in the serving table's columns; those without a value or a required text are left out."""
    given = USUAL | {"dataset": f"'{dataset}'", "raw_file": f"'derived/{dataset}'"} | DERIVATIONS[dataset][1]
    column = lambda c: extracted_at if c == "extracted_at" else F.expr(given.get(c, c))
    rows = details.select(*[column(c).cast("double" if c == "value" else "string").alias(c) for c in SERVING_COLUMNS])
    return rows.where(F.col("value").isNotNull() & reduce(Column.__and__, [blank_to_null(c).isNotNull() for c in REQUIRED])).distinct()


def derived_indicators(spark: SparkSession, data_dir: str, extracted_at: Column) -> DataFrame:
    """The rows of all derivations."""
    return reduce(DataFrame.unionByName, [serving_rows(name, job(spark, data_dir), extracted_at) for name, (job, _) in DERIVATIONS.items()])


def replace_derived(spark: SparkSession, serving: DataFrame, derived: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the serving rows and the derived ones as the table's next version; returns it and its rows by source.

    Rows that an earlier run derived give way to the new ones, so running again doubles nothing.
    """
    others = serving.where(~F.col("dataset").isin(*DERIVATIONS))
    table = write_version(spark, others.unionByName(derived.distinct()), table_dir)
    counts = table.groupBy("source").agg(F.count("*").alias("rows"), F.count_if(F.col("dataset").isin(*DERIVATIONS)).alias("derived_rows"))
    return table, write_version(spark, counts, f"{table_dir}_by_source")


def derive_legacy_indicators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the derived indicators of the serving table up to date and return them as they stand in it."""
    table_dir = work_path(spark, "serving", folder_of(data_dir))
    serving = read_current(spark, table_dir)
    if serving is None:
        serving = write_version(spark, serving_indicators(semantic_observations(spark, data_dir)), table_dir)
    newest = read_table(spark, data_dir, "municipal_rows").agg(F.date_format(F.max("extraido_en"), "yyyy-MM-dd'T'HH:mm:ss")).scalar()
    table, _ = replace_derived(spark, serving, derived_indicators(spark, data_dir, newest), table_dir)
    return table.where(F.col("dataset").isin(*DERIVATIONS))
