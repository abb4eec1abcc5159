"""National statistics tables cleaned into city indicator rows.

``indicator_table_rows`` holds rows of five kinds of national tables in long
form; the kind of each row is told by the columns it fills:

* population by birthplace (``pais_de_nacimiento``): both sexes and all
  countries only;
* urban indicators (``indicadores``): the label is matched against an ordered
  list of fragments, the first fragment found wins (specific before general);
* consumer prices (``grupos_ecoicop``): provincial, assigned to the province's
  target city and labelled as a proxy;
* business units (``estrato_de_asalariados``): provincial proxy, strata total
  and without employees;
* rent index (``tipo_de_dato`` with a municipality): municipal.

All rules are column expressions on the row: no join, no shuffle besides the
final ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.cities import TARGET_CITIES, Cities, city_by_code, city_by_province
from indicia.functions.codes import municipality_code
from indicia.functions.numbers import parse_locale_number
from indicia.functions.periods import first_year, year_start
from indicia.operators.gold import Silver, conform_gold, gold_union
from indicia.operators.mobility_records import gold_mobility_records_query
from indicia.sources.landed import normalize_name
from indicia.sources.tables import read_table

# Urban indicator label fragments (of the normalised label), in priority order:
# fragment, variable, unit, category.
URBAN_INDICATOR_SPECS = (
    ("poblacion_residente", "population_resident", "persons", "demography"),
    ("poblacion_de_0_14", "population_0_14_pct", "percent", "demography"),
    ("poblacion_de_15_64", "population_15_64_pct", "percent", "demography"),
    ("poblacion_65", "population_65_plus_pct", "percent", "demography"),
    ("edad_mediana", "median_age", "years", "demography"),
    ("nativos_nacionales", "native_born_pct", "percent", "demography"),
    ("nacidos_en_el_extranjero", "foreign_born_pct", "percent", "demography"),
    ("extranjeros_sobre", "foreign_population_pct", "percent", "demography"),
    ("nacionales_sobre", "national_population_pct", "percent", "demography"),
    ("natalidad", "birth_rate", "per_thousand", "demography"),
    ("mortalidad", "mortality_rate", "per_thousand", "demography"),
    ("esperanza_de_vida", "life_expectancy", "years", "demography"),
    ("hijos_por_mujer", "fertility_rate", "children_per_woman", "demography"),
    ("hogares_de_una_persona", "single_person_households_pct", "percent", "living_conditions"),
    ("total_de_hogares", "households_total", "households", "living_conditions"),
    ("tamano_medio_de_los_hogares", "household_size", "persons", "living_conditions"),
    ("viviendas_convencionales_segun_catastro", "dwellings_cadastre", "dwellings", "housing"),
    ("viviendas_convencionales_segun_censo", "dwellings_census", "dwellings", "housing"),
    ("viviendas_vac", "vacant_dwellings_pct", "percent", "housing"),
    ("mediana_del_alquiler_anual", "rent_median_eur_m2_year", "eur_m2_year", "housing"),
    ("mediana_del_alquiler_mensual", "rent_median_monthly", "eur_month", "housing"),
    ("primer_cuartil_del_alquiler_anual", "rent_q1_eur_m2_year", "eur_m2_year", "housing"),
    ("primer_cuartil_del_alquiler_mensual", "rent_q1_monthly", "eur_month", "housing"),
    ("tercer_cuartil_del_alquiler_anual", "rent_q3_eur_m2_year", "eur_m2_year", "housing"),
    ("tercer_cuartil_del_alquiler_mensual", "rent_q3_monthly", "eur_month", "housing"),
    ("alquiler_anual_medio", "rent_mean_eur_m2_year", "eur_m2_year", "housing"),
    ("alquiler_mensual_medio", "rent_mean_monthly", "eur_month", "housing"),
    ("precio_medio_por_metro_cuadrado_de_la_vivienda_tipo_unifamiliar", "house_price_mean_m2_detached", "eur_m2", "housing"),
    ("precio_medio_por_metro_cuadrado_de_la_vivienda_tipo_piso", "house_price_mean_m2_flat", "eur_m2", "housing"),
    ("precio_medio_por_metro_cuadrado_de_la_vivienda", "house_price_mean_m2", "eur_m2", "housing"),
    ("precio_medio_de_la_vivienda_tipo_unifamiliar", "house_price_mean_detached", "eur", "housing"),
    ("precio_medio_de_la_vivienda_tipo_piso", "house_price_mean_flat", "eur", "housing"),
    ("precio_medio_de_la_vivienda", "house_price_mean", "eur", "housing"),
    ("robos_y_hurtos", "robbery_theft_rate", "per_thousand", "safety"),
    ("libertad_sexual", "sexual_offences_rate", "per_thousand", "safety"),
    ("infracciones_penales", "crime_rate", "per_thousand", "safety"),
    ("tasa_de_desempleo", "unemployment_rate", "percent", "employment"),
    ("ocupados_entre_20_64", "employment_rate_20_64", "percent", "employment"),
    ("tasa_de_actividad", "activity_rate", "percent", "employment"),
    ("empleo_en_servicios", "services_employment_share", "percent", "economy"),
    ("empleo_en_industria", "industry_employment_share", "percent", "economy"),
    ("renta_neta_media_anual_de_los_hogares", "net_income_household", "eur", "economy"),
    ("renta_neta_media_anual_por_habitante", "net_income_per_capita", "eur", "economy"),
    ("renta_neta_media_anual_por_unidad_de_consumo", "net_income_consumption_unit", "eur", "economy"),
    ("guarder", "childcare_coverage_pct", "percent", "education"),
    ("isced_0_1_o_2", "education_low_pct", "percent", "education"),
    ("isced_3_o_4", "education_mid_pct", "percent", "education"),
    ("isced_5_6_7_o_8", "education_high_pct", "percent", "education"),
    ("superficie_total", "area_total_km2", "km2", "environment"),
    ("tejido_urbano_residencial_discontinuo", "land_discontinuous_urban_pct", "percent", "environment"),
    ("tejido_urbano_residencial_continuo", "land_continuous_urban_pct", "percent", "environment"),
    ("unidades_industriales", "land_industrial_commercial_pct", "percent", "environment"),
    ("infraestructuras_de_transporte", "land_transport_infrastructure_pct", "percent", "environment"),
    ("otras_zonas_artificiales", "land_other_artificial_pct", "percent", "environment"),
    ("zonas_verdes_urbanas", "land_urban_green_pct", "percent", "environment"),
    ("zonas_agr", "land_agricultural_pct", "percent", "environment"),
    ("zonas_naturales", "land_natural_pct", "percent", "environment"),
    ("relacion_de_zona_verdes", "green_space_to_residential_ratio", "ratio", "environment"),
    ("desplazamientos_al_trabajo_en_coche", "commute_car_pct", "percent", "mobility"),
    ("desplazamientos_al_trabajo_a_pie", "commute_walk_pct", "percent", "mobility"),
    ("desplazamientos_al_trabajo_en_transporte_publico", "commute_public_transport_pct", "percent", "mobility"),
    ("duracion_media_del_desplazamiento", "commute_duration_minutes", "minutes", "mobility"),
    ("pernoctaciones_tur", "tourism_overnight_stays", "overnight_stays", "tourism"),
    ("plazas_disponibles", "tourism_beds", "beds", "tourism"),
)

# Consumer price groups (fragment of the normalised group name) and their variable prefix.
CPI_GROUPS = (
    ("ndice_general", "cpi_general"),
    ("alimentos_y_bebidas_no_alcoholicas", "cpi_food"),
    ("vivienda_agua_electricidad_gas", "cpi_housing_energy"),
    ("transporte", "cpi_transport"),
    ("restaurantes_y_servicios_de_alojamiento", "cpi_hospitality"),
)

def _first_match(text: Column, specs) -> Column:
    """1-based index of the first spec whose fragment occurs in the text, or null.

    One higher-order expression over the literal fragment list keeps the
    generated code small however long the list is.
    """
    hits = F.transform(F.array(*[F.lit(s[0]) for s in specs]), lambda f: F.instr(text, f) > 0)
    pos = F.array_position(hits, True).cast("int")
    return F.when(pos > 0, pos)


def _pick(specs, index: Column, field: int) -> Column:
    return F.try_element_at(F.array(*[F.lit(s[field]) for s in specs]), index)


# Per table kind: source, quality score and territorial scope.
KIND_CONSTANTS = (
    ("population", "INE", 9, "city"),
    ("urban_indicators", "INE Indicadores Urbanos", 9, "city"),
    ("consumer_prices", "INE IPC provincial (proxy urbano)", 7, "province_proxy"),
    ("business_units", "INE DIRCE provincial (proxy urbano)", 7, "province_proxy"),
    ("rent_index", "INE IPVA", 9, "city"),
)


def _by_kind(kind: Column, field: int) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for k in KIND_CONSTANTS for x in (k[0], k[field])]), kind)


def silver_national_tables(rows: DataFrame, cities: Cities = TARGET_CITIES) -> DataFrame:
    """City indicator rows from the five national tables, in one pass; provincial data labelled as proxies.

    Rows of other places go first, before the longer rules for names.
    """
    kind = F.col("kind")
    provincial = kind.isin("consumer_prices", "business_units")
    city = F.when(
        provincial, city_by_province(F.regexp_extract(F.col("provincias"), r"([0-9]{2})", 1), cities)
    ).otherwise(city_by_code(municipality_code("municipios"), cities))
    placed = rows.withColumn(
        "kind",
        F.when(F.col("pais_de_nacimiento").isNotNull(), F.lit("population"))
        .when(F.col("indicadores").isNotNull(), F.lit("urban_indicators"))
        .when(F.col("grupos_ecoicop").isNotNull(), F.lit("consumer_prices"))
        .when(F.col("estrato_de_asalariados").isNotNull(), F.lit("business_units"))
        .when(F.col("tipo_de_dato").isNotNull() & F.col("municipios").isNotNull(), F.lit("rent_index")),
    ).withColumn("city", city).where("city IS NOT NULL")
    staged = placed.select(
        "municipios", "provincias", "periodo", "total", "kind", "city",
        (F.col("sexo").isNull() | (normalize_name(F.col("sexo")) == "total")).alias("_sex_total"),
        normalize_name(F.col("pais_de_nacimiento")).alias("_country"),
        normalize_name(F.col("indicadores")).alias("_label"),
        normalize_name(F.col("grupos_ecoicop")).alias("_group"),
        normalize_name(F.col("tipo_de_dato")).alias("_type"),
        normalize_name(F.col("estrato_de_asalariados")).alias("_stratum"),
    )
    staged = staged.select(
        "*",
        _first_match(F.col("_label"), URBAN_INDICATOR_SPECS).alias("_rule"),
        _first_match(F.col("_group"), CPI_GROUPS).alias("_cpi"),
        (F.instr(F.col("_type"), "variacion") > 0).alias("_change"),
    )
    keep = (
        F.when(kind == "population", F.col("_sex_total") & (F.col("_country") == "total"))
        .when(kind == "urban_indicators", F.col("_sex_total"))
        .when(kind == "business_units", F.col("_stratum").isin("total", "sin_asalariados"))
        .otherwise(kind.isNotNull())
    )
    cpi_prefix = _pick(CPI_GROUPS, F.col("_cpi"), 1)
    variable = (
        F.when(kind == "population", F.lit("population_birthplace_total"))
        .when(kind == "urban_indicators", _pick(URBAN_INDICATOR_SPECS, F.col("_rule"), 1))
        .when(kind == "consumer_prices",
              F.when(F.col("_change"), F.concat(cpi_prefix, F.lit("_change_pct")))
              .when(F.instr(F.col("_type"), "media_anual") > 0, F.concat(cpi_prefix, F.lit("_index"))))
        .when(kind == "business_units",
              F.when(F.col("_stratum") == "total", F.lit("business_local_units")).otherwise(F.lit("business_local_units_no_employees")))
        .when(kind == "rent_index", F.when(F.col("_change"), F.lit("rent_price_change_pct")).otherwise(F.lit("rent_price_index")))
    )
    unit = (
        F.when(kind == "population", F.lit("persons"))
        .when(kind == "urban_indicators", _pick(URBAN_INDICATOR_SPECS, F.col("_rule"), 2))
        .when(kind == "consumer_prices", F.when(F.col("_change"), F.lit("percent")).otherwise(F.lit("index_2025")))
        .when(kind == "business_units", F.lit("local_units"))
        .when(kind == "rent_index", F.when(F.col("_change"), F.lit("percent")).otherwise(F.lit("index_2015")))
    )
    category = (
        F.when(kind == "population", F.lit("demography"))
        .when(kind == "urban_indicators", _pick(URBAN_INDICATOR_SPECS, F.col("_rule"), 3))
        .when(kind == "consumer_prices", F.lit("cost_of_living"))
        .when(kind == "business_units", F.lit("business"))
        .when(kind == "rent_index", F.lit("housing"))
    )
    place = F.when(provincial, F.col("provincias")).otherwise(F.col("municipios"))
    out = staged.filter(keep).select(
        kind.alias("table_kind"), "city", year_start(first_year("periodo")).alias("date"),
        variable.alias("variable"), parse_locale_number("total").alias("value"),
        _by_kind(kind, 1).alias("source"), _by_kind(kind, 2).cast("int").alias("quality_score"),
        category.alias("category"), unit.alias("unit"), _by_kind(kind, 3).alias("territorial_scope"),
        place.alias("source_geography"),
        F.format_string("%s, dato publicado para %s.", _by_kind(kind, 1), place).alias("notes"),
    )
    return out.filter(
        F.col("variable").isNotNull() & F.col("value").isNotNull() & F.col("date").isNotNull()
    ).distinct()


def gold_national(silver: DataFrame) -> DataFrame:
    """National Silver rows in the Gold schema (city level)."""
    return conform_gold(silver.select(
        "city", F.lit("").alias("district"), "variable", "value", "date", "source", "quality_score", "category", "unit"
    ))


def gold_with_national(spark: SparkSession, data_dir: str, silver: Silver | None = None) -> DataFrame:
    """The Gold rows of the municipal sources and of the national tables, and the number of mobility records of each file."""
    national = silver("silver_national") if silver else silver_national_tables(read_table(spark, data_dir, "indicator_table_rows"))
    gold = gold_union(spark, data_dir, silver).unionByName(gold_national(national))
    return gold.unionByName(gold_mobility_records_query(spark, data_dir).select(gold.columns))


def silver_national_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_national_tables(read_table(spark, data_dir, "indicator_table_rows"))
