"""Display labels: quality words and Spanish number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality score thresholds: 8 and above is 'alta', 5 and above 'media', else 'baja'.
HIGH_QUALITY, MEDIUM_QUALITY = 8, 5

# Units shown in Spanish in reports.
UNIT_LABELS = (("persons", "personas"), ("person", "personas"), ("contracts", "contratos"),
               ("contract", "contratos"), ("percent", "%"), ("percentage", "%"))


def quality_label(score: Column) -> Column:
    return (
        F.when(score >= HIGH_QUALITY, F.lit("alta"))
        .when(score >= MEDIUM_QUALITY, F.lit("media"))
        .when(score.isNotNull(), F.lit("baja"))
        .otherwise(F.lit("media"))
    )


def _spanish(text: Column) -> Column:
    """Swap the English separators of format_number for Spanish ones."""
    return F.translate(text, ",.", ".,")


def _short(value: Column, digits: int) -> Column:
    """At most so many decimals, halves rounded away from zero, no trailing zeros and no thousands mark."""
    # Adding zero turns a negative zero into zero.
    text = F.format_number(F.round(value, digits) + F.lit(0.0), digits)
    return F.translate(F.regexp_replace(text, r"\.?0+$", ""), ".,", ",")


def format_display(value: Column) -> Column:
    """'1.234,0' from 1,000 up, with one decimal always; below, up to two decimals without trailing zeros."""
    large = _spanish(F.format_number(F.round(value, 1), 1))
    return F.when(F.abs(value) >= 1000, large).otherwise(_short(value, 2))


def format_compact(value: Column) -> Column:
    """'1,2 M' from a million, '12,3 mil' from a thousand, else the number; one decimal at most."""
    return (
        F.when(F.abs(value) >= 1_000_000, F.concat(_short(value / 1_000_000, 1), F.lit(" M")))
        .when(F.abs(value) >= 1000, F.concat(_short(value / 1000, 1), F.lit(" mil")))
        .otherwise(_short(value, 1))
    )


def unit_label(unit: Column) -> Column:
    m = F.create_map(*[F.lit(x) for pair in UNIT_LABELS for x in pair])
    return F.coalesce(F.try_element_at(m, F.lower(F.trim(unit))), unit)


def _sql_short(expr: str, digits: int) -> str:
    text = f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {digits}) AS DECIMAL(38, {digits}))::VARCHAR"
    return f"replace(regexp_replace({text}, '\\.?0+$', ''), '.', ',')"


def sql_format_display(expr: str) -> str:
    large = f"translate(format('{{:,.1f}}', CAST(round(CAST({expr} AS DECIMAL(38, 10)), 1) AS DOUBLE)), ',.', '.,')"
    return f"(CASE WHEN abs({expr}) >= 1000 THEN {large} ELSE {_sql_short(expr, 2)} END)"


def sql_format_compact(expr: str) -> str:
    return (
        f"(CASE WHEN abs({expr}) >= 1000000 THEN {_sql_short(f'{expr} / 1000000', 1)} || ' M' "
        f"WHEN abs({expr}) >= 1000 THEN {_sql_short(f'{expr} / 1000', 1)} || ' mil' ELSE {_sql_short(expr, 1)} END)"
    )


# Display labels of indicator variables (fallback: underscores as spaces, first letter capital).
VARIABLE_LABELS = (
    ("population_total", "Poblacion total"),
    ("unemployed_registered", "Paro registrado"),
    ("contracts_registered", "Contratos registrados"),
    ("job_seekers", "Demandantes de empleo"),
    ("income", "Renta"),
    ("income_median", "Renta mediana"),
    ("income_per_household", "Renta por hogar"),
    ("income_per_person", "Renta por persona"),
    ("mobility_resources_records", "Registros de movilidad"),
    ("gini_inequality", "Desigualdad Gini"),
    ("inequality_p80p20", "Desigualdad P80/P20"),
    ("traffic_accidents", "Accidentes de trafico"),
    ("population_resident", "Poblacion residente"),
    ("median_age", "Edad mediana"),
    ("life_expectancy", "Esperanza de vida"),
    ("households_total", "Numero de hogares"),
    ("household_size", "Tamano medio del hogar"),
    ("vacant_dwellings_pct", "Viviendas vacias"),
    ("rent_mean_eur_m2_year", "Alquiler medio anual por m2"),
    ("rent_mean_monthly", "Alquiler medio mensual"),
    ("rent_median_monthly", "Mediana del alquiler mensual"),
    ("house_price_mean", "Precio medio de la vivienda"),
    ("house_price_mean_m2", "Precio medio de vivienda por m2"),
    ("unemployment_rate", "Tasa de desempleo"),
    ("activity_rate", "Tasa de actividad"),
    ("services_employment_share", "Empleo en servicios"),
    ("industry_employment_share", "Empleo en industria"),
    ("net_income_household", "Renta neta media por hogar"),
    ("net_income_per_capita", "Renta neta media por habitante"),
    ("net_income_consumption_unit", "Renta neta por unidad de consumo"),
    ("commute_car_pct", "Desplazamientos al trabajo en coche"),
    ("commute_walk_pct", "Desplazamientos al trabajo a pie"),
    ("commute_public_transport_pct", "Desplazamientos al trabajo en transporte publico"),
    ("commute_duration_minutes", "Duracion del desplazamiento al trabajo"),
    ("tourism_overnight_stays", "Pernoctaciones turisticas"),
    ("tourism_beds", "Plazas turisticas"),
    ("cpi_general_change_pct", "Variacion anual del IPC general"),
    ("cpi_food_change_pct", "Variacion anual del IPC de alimentos"),
    ("cpi_housing_energy_change_pct", "Variacion anual del IPC de vivienda y energia"),
    ("cpi_transport_change_pct", "Variacion anual del IPC de transporte"),
    ("cpi_hospitality_change_pct", "Variacion anual del IPC de restauracion y alojamiento"),
    ("rent_price_change_pct", "Variacion anual del precio del alquiler"),
    ("rent_price_index", "Indice del precio del alquiler"),
    ("business_local_units", "Locales empresariales activos"),
    ("business_local_units_no_employees", "Locales empresariales sin asalariados"),
)

# Longer metric descriptions of indicator variables (fallback: the variable label).
METRIC_LABELS = (
    ("population_total", "Poblacion municipal total"),
    ("unemployed_registered", "Personas en paro registrado por ciudad y mes"),
    ("contracts_registered", "Contratos registrados por ciudad y mes"),
    ("job_seekers", "Demandantes de empleo por ciudad y mes"),
    ("income", "Indicador municipal de renta media"),
    ("income_median", "Indicador municipal de renta mediana"),
    ("income_per_household", "Renta por hogar"),
    ("income_per_person", "Renta por persona"),
    ("mobility_resources_records", "Numero de registros en recursos municipales de movilidad"),
    ("gini_inequality", "Indice de Gini de desigualdad de renta por ciudad y ano"),
    ("inequality_p80p20", "Ratio P80/P20 de desigualdad de renta por ciudad y ano"),
    ("traffic_accidents", "Accidentes de trafico registrados por ciudad y ano"),
    ("population_resident", "Poblacion residente anual de Indicadores Urbanos"),
    ("rent_mean_monthly", "Gasto medio mensual de alquiler de vivienda habitual"),
    ("rent_median_monthly", "Mediana mensual de alquiler de vivienda habitual"),
    ("house_price_mean", "Precio medio de compraventa de vivienda"),
    ("house_price_mean_m2", "Precio medio de compraventa por metro cuadrado"),
    ("unemployment_rate", "Porcentaje de poblacion activa desempleada"),
    ("activity_rate", "Tasa de actividad urbana"),
    ("services_employment_share", "Proporcion del empleo urbano en el sector servicios"),
    ("industry_employment_share", "Proporcion del empleo urbano en industria"),
    ("net_income_household", "Renta neta media anual de los hogares"),
    ("net_income_per_capita", "Renta neta media anual por habitante"),
    ("net_income_consumption_unit", "Renta neta media anual por unidad de consumo"),
    ("tourism_overnight_stays", "Numero anual de pernoctaciones turisticas"),
    ("tourism_beds", "Plazas disponibles en establecimientos turisticos"),
    ("cpi_general_change_pct", "Variacion de la media anual del IPC provincial general"),
    ("cpi_housing_energy_change_pct", "Variacion del IPC provincial de vivienda, agua, electricidad y gas"),
    ("rent_price_change_pct", "Variacion anual municipal del IPVA"),
    ("business_local_units", "Unidades locales activas en la provincia asociada"),
)


def _lookup(pairs, key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in pairs for x in pair]), key)


def fallback_label(variable: Column) -> Column:
    t = F.replace(variable, F.lit("_"), F.lit(" "))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def variable_label(variable: Column) -> Column:
    return F.coalesce(_lookup(VARIABLE_LABELS, variable), fallback_label(variable))


def metric_label(variable: Column) -> Column:
    return F.coalesce(_lookup(METRIC_LABELS, variable), variable_label(variable))


def geo_text(city: Column, district: Column, neighborhood: Column) -> Column:
    """Non-blank neighbourhood, district and city joined by ', ' (finest first)."""
    parts = [F.when(F.trim(c) != "", F.trim(c)) for c in (neighborhood, district, city)]
    return F.concat_ws(", ", *parts)
