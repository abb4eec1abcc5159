"""Semantic layer: one long table of labelled observations and the serving view.

``semantic_observations`` has 19 columns: lineage (layer, source table and
file), geography (city, district, neighbourhood, geo text, granularity),
period, labelled variable and metric, value, unit, category, quality and
notes. Gold indicators enter relabelled; Silver employment, municipal income
at its native granularity, national tables and daily accident counts enter
with their own lineage. Text columns are never null and ``value`` never is.

``serving_indicators`` is the twelve-column view the dashboards and the
question retrieval read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.labels import geo_text, metric_label, quality_label, variable_label
from indicia.functions.numbers import parse_locale_number
from indicia.functions.periods import first_year
from indicia.functions.text import capitalize, path_segment
from indicia.operators.gold import Silver, silver_from_raw
from indicia.operators.mobility import observations_accidents
from indicia.operators.mobility_records import observations_bike_users_query
from indicia.operators.national import gold_with_national, silver_national_tables
from indicia.sources.tables import read_table

OBSERVATION_COLUMNS = (
    "layer", "source_table", "source", "dataset", "city", "district", "neighborhood", "geo", "period", "variable",
    "metric", "value", "unit", "category", "granularity", "quality", "source_file", "notes", "extracted_at",
)
SERVING_COLUMNS = (
    "source", "dataset", "variable", "metric", "geo", "period", "value", "unit", "quality", "notes", "raw_file",
    "extracted_at",
)

# Employment measures: variable, Silver table, label, metric text, unit.
EMPLOYMENT_OBSERVATIONS = (
    ("unemployed_registered", "silver_sepe_paro_registrado", "Paro registrado", "Personas en paro registrado", "persons"),
    ("contracts_registered", "silver_sepe_contratos_registrados", "Contratos registrados", "Contratos registrados por municipio", "contracts"),
    ("job_seekers", "silver_sepe_demandantes_empleo", "Demandantes de empleo", "Demandantes de empleo por municipio", "persons"),
)

# Municipal income columns observed at their native granularity: column, label, metric text, unit.
MUNICIPAL_INCOME_MEASURES = (
    ("import_renda_bruta_eur", "Renta bruta", "Renta bruta por seccion censal", "EUR"),
    ("import_euros", "Renta disponible", "Importe de renta disponible", "EUR"),
    ("mediana_renda_eur", "Renta mediana", "Mediana de renta", "EUR"),
    ("mitjana_renda_eur", "Renta media", "Media de renta", "EUR"),
    ("index_gini", "Desigualdad Gini", "Indice de Gini de renta", "indice"),
    ("distribucio_p80_20", "Desigualdad P80/P20", "Ratio P80/P20 de renta", "ratio"),
    ("media_de_la_renta_por_unidad_de_consumo", "Renta media por unidad de consumo", "Media de renta por unidad de consumo", "EUR"),
    ("mediana_de_la_renta_por_unidad_de_consumo", "Renta mediana por unidad de consumo", "Mediana de renta por unidad de consumo", "EUR"),
    ("renta_bruta_media_por_hogar", "Renta bruta media por hogar", "Renta bruta media por hogar", "EUR"),
    ("renta_bruta_media_por_persona", "Renta bruta media por persona", "Renta bruta media por persona", "EUR"),
    ("renta_neta_media_por_hogar", "Renta neta media por hogar", "Renta neta media por hogar", "EUR"),
    ("renta_neta_media_por_persona", "Renta neta media por persona", "Renta neta media por persona", "EUR"),
    ("mitja_de_la_renda_per_unitat_de_consum", "Renta media por unidad de consumo", "Mitja de la renda per unitat de consum", "EUR"),
    ("mitjana_de_la_renda_per_unitat_de_consum", "Renta mediana por unidad de consumo", "Mitjana de la renda per unitat de consum", "EUR"),
    ("renta_bruta_media_por_hogar_renda_bruta_mitja_per_llar", "Renta bruta media por hogar", "Renta bruta media por hogar", "EUR"),
    ("renta_bruta_mitja_per_persona", "Renta bruta media por persona", "Renta bruta mitja per persona", "EUR"),
    ("renda_neta_mitja_per_llar", "Renta neta media por hogar", "Renda neta mitja per llar", "EUR"),
    ("renda_neta_mitja_per_persona", "Renta neta media por persona", "Renda neta mitja per persona", "EUR"),
)


def conform_observations(df: DataFrame) -> DataFrame:
    """The 19 observation columns: text never null, value a non-null double."""
    cols = []
    for c in OBSERVATION_COLUMNS:
        if c == "value":
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c))
    out = df.select(*cols)
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def observations_from_gold(gold: DataFrame, extracted_at: Column) -> DataFrame:
    proxy = F.lower(F.col("source")).contains("proxy")
    district = F.coalesce(F.col("district"), F.lit(""))
    return conform_observations(gold.select(
        F.lit("gold").alias("layer"), F.lit("indicators").alias("source_table"), "source",
        F.col("category").alias("dataset"), "city", district.alias("district"), F.lit("").alias("neighborhood"),
        geo_text(F.col("city"), district, F.lit("")).alias("geo"),
        F.date_format("date", "yyyy-MM-dd").alias("period"),
        variable_label(F.col("variable")).alias("variable"), metric_label(F.col("variable")).alias("metric"),
        "value", "unit", "category",
        F.when(proxy, F.lit("province_proxy")).when(F.trim(district) != "", F.lit("district")).otherwise(F.lit("city")).alias("granularity"),
        quality_label(F.col("quality_score")).alias("quality"),
        F.lit("gold/indicators").alias("source_file"),
        F.format_string("%s de %s, %s.", "source", "city", F.when(proxy, F.lit("dato provincial")).otherwise(F.lit("dato municipal"))).alias("notes"),
        extracted_at.alias("extracted_at"),
    ))


def observations_from_employment(silver_emp: DataFrame, extracted_at: Column) -> DataFrame:
    def pick(i: int) -> Column:
        out = F.lit(None).cast("string")
        for spec in reversed(EMPLOYMENT_OBSERVATIONS):
            out = F.when(F.col("variable") == spec[0], F.lit(spec[i])).otherwise(out)
        return out

    table = pick(1)
    return conform_observations(silver_emp.select(
        F.lit("silver").alias("layer"), table.alias("source_table"), F.lit("SEPE").alias("source"),
        F.regexp_replace(table, "^silver_", "").alias("dataset"), "city", F.lit("").alias("district"),
        F.lit("").alias("neighborhood"), F.col("city").alias("geo"), F.date_format("date", "yyyy-MM-dd").alias("period"),
        pick(2).alias("variable"), pick(3).alias("metric"), "value", pick(4).alias("unit"),
        F.lit("employment").alias("category"), F.lit("city").alias("granularity"), F.lit("alta").alias("quality"),
        F.lit("silver/employment").alias("source_file"),
        F.format_string("SEPE, municipio de %s.", "city").alias("notes"), extracted_at.alias("extracted_at"),
    ))


def observations_from_income(raw_income: DataFrame, extracted_at: Column) -> DataFrame:
    """Every named income measure of every income row, at its own granularity (no aggregation)."""
    d = raw_income.distinct()
    measures = [m for m in MUNICIPAL_INCOME_MEASURES if m[0] in d.columns]
    city = capitalize(path_segment("source_file", 1))
    year = F.coalesce(first_year("any"), first_year("source_file"))
    base = d.select(
        city.alias("city"), F.coalesce(F.trim("nom_districte"), F.lit("")).alias("district"),
        F.coalesce(F.trim("nom_barri"), F.lit("")).alias("neighborhood"),
        F.when(year.isNotNull(), F.format_string("%04d-01-01", year)).otherwise(F.lit("")).alias("period"),
        F.when(F.trim("seccio_censal") != "", F.lit("census_section"))
        .when(F.trim("nom_barri") != "", F.lit("neighborhood"))
        .when(F.trim("nom_districte") != "", F.lit("district")).otherwise(F.lit("city")).alias("granularity"),
        "source_file",
        *[parse_locale_number(c).alias(f"_v{i}") for i, (c, *_rest) in enumerate(measures)],
    )
    items = F.array(*[
        F.struct(F.lit(label).alias("variable"), F.lit(metric).alias("metric"), F.lit(unit).alias("unit"),
                 F.lit(f"Columna {c}.").alias("notes"), F.col(f"_v{i}").alias("value"))
        for i, (c, label, metric, unit) in enumerate(measures)
    ])
    long = base.select("city", "district", "neighborhood", "period", "granularity", "source_file", F.inline(items))
    return conform_observations(long.select(
        F.lit("silver").alias("layer"), F.lit("silver_municipal_income").alias("source_table"),
        F.lit("Municipal Open Data").alias("source"), F.lit("municipal_income").alias("dataset"),
        "city", "district", "neighborhood", geo_text(F.col("city"), F.col("district"), F.col("neighborhood")).alias("geo"),
        "period", "variable", "metric", "value", "unit", F.lit("economy").alias("category"), "granularity",
        F.lit("alta").alias("quality"), "source_file", "notes", extracted_at.alias("extracted_at"),
    ))


def observations_from_national(national: DataFrame, extracted_at: Column) -> DataFrame:
    return conform_observations(national.select(
        F.lit("silver").alias("layer"), F.concat(F.lit("silver_ine_"), F.col("table_kind")).alias("source_table"),
        "source", F.col("table_kind").alias("dataset"), "city", F.lit("").alias("district"), F.lit("").alias("neighborhood"),
        F.col("city").alias("geo"), F.date_format("date", "yyyy-MM-dd").alias("period"),
        variable_label(F.col("variable")).alias("variable"), metric_label(F.col("variable")).alias("metric"),
        "value", "unit", "category", F.col("territorial_scope").alias("granularity"), quality_label(F.col("quality_score")).alias("quality"),
        F.lit("silver/national").alias("source_file"), "notes", extracted_at.alias("extracted_at"),
    ))


def observations_from_accidents(counts: DataFrame, extracted_at: Column) -> DataFrame:
    return conform_observations(counts.select(
        F.lit("silver").alias("layer"), F.lit("silver_accidents").alias("source_table"),
        F.lit("Municipal Open Data").alias("source"), F.lit("municipal_mobility").alias("dataset"), "city",
        F.lit("").alias("district"), F.lit("").alias("neighborhood"), F.col("city").alias("geo"), "period",
        variable_label(F.col("variable")).alias("variable"), "metric", "value", "unit", F.lit("mobility").alias("category"),
        "granularity", F.lit("media").alias("quality"), F.lit("silver/accidents").alias("source_file"),
        F.format_string("Accidentes por dia en %s.", "city").alias("notes"), extracted_at.alias("extracted_at"),
    ))


def observations_from_bike_users(users: DataFrame, extracted_at: Column) -> DataFrame:
    return conform_observations(users.select(
        "layer", F.lit("silver_bike_users").alias("source_table"), "source", F.lit("municipal_mobility").alias("dataset"), "city",
        F.lit("").alias("district"), F.lit("").alias("neighborhood"), F.col("city").alias("geo"), "period", "variable", "metric", "value",
        "unit", "category", "granularity", "quality", "source_file", F.format_string("Usuarios de bicicleta publica en %s.", "city").alias("notes"),
        extracted_at.alias("extracted_at"),
    ))


def semantic_observations(spark: SparkSession, data_dir: str, extracted_at: Column | None = None, silver: Silver | None = None) -> DataFrame:
    """All observations (duplicates kept): Gold relabelled plus Silver employment, income, national, accident and bike user rows.

    ``extracted_at`` defaults to the newest extraction in the data, so that building again gives the same rows.
    ``silver`` gives the Silver tables where they are stored already.
    """
    raw = silver_from_raw(spark, data_dir)
    national = silver("silver_national") if silver else silver_national_tables(read_table(spark, data_dir, "indicator_table_rows"))
    newest = read_table(spark, data_dir, "accident_records").agg(F.date_format(F.max("extracted_at"), "yyyy-MM-dd'T'HH:mm:ss"))
    at = extracted_at if extracted_at is not None else newest.scalar()
    parts = [
        observations_from_gold(gold_with_national(spark, data_dir, silver), at),
        observations_from_employment((silver or raw)("silver_employment"), at),
        observations_from_income(read_table(spark, data_dir, "income_rows"), at),
        observations_from_national(national, at),
        observations_from_accidents(observations_accidents((silver or raw)("silver_accidents")), at),
        observations_from_bike_users(observations_bike_users_query(spark, data_dir), at),
    ]
    return reduce(DataFrame.unionByName, parts)


def serving_indicators(observations: DataFrame) -> DataFrame:
    """Twelve-column serving view; layer, granularity and table appended to the notes; distinct rows."""
    notes = F.format_string("%s Capa: %s; granularidad: %s; tabla: %s.", "notes", "layer", "granularity", "source_table")
    return observations.select(
        "source", "dataset", "variable", "metric", "geo", "period", "value", "unit", "quality",
        notes.alias("notes"), F.col("source_file").alias("raw_file"), "extracted_at",
    ).distinct()


def semantic_observations_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return semantic_observations(spark, data_dir)


def serving_indicators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_indicators(semantic_observations(spark, data_dir))
