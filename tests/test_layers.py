"""National indicator rows, observations and the serving view, worked out by hand on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from indicia.operators import national, semantic

COLUMNS = ("municipios", "provincias", "indicadores", "sexo", "pais_de_nacimiento", "tipo_de_dato", "grupos_ecoicop", "estrato_de_asalariados", "periodo", "total")


def silver(spark, *rows):
    schema = ", ".join(f"{c} string" for c in COLUMNS)
    return national.silver_national_tables(spark.createDataFrame([{c: r.get(c) for c in COLUMNS} for r in rows], schema))


def test_each_kind_of_national_table(spark):
    madrid, year = {"municipios": "28079 Madrid"}, {"periodo": "2022"}
    people = madrid | year | {"sexo": "Total", "pais_de_nacimiento": "Total", "total": "3.280.782"}
    urban = madrid | year | {"indicadores": "Edad mediana de la población", "total": "44,5"}
    prices = {"provincias": "28 Madrid", "grupos_ecoicop": "Índice general", "tipo_de_dato": "Media anual", "total": "104,2"} | year
    units = {"provincias": "28 Madrid", "estrato_de_asalariados": "Sin asalariados", "total": "1.234"} | year
    rent = madrid | year | {"tipo_de_dato": "Variación anual", "total": "1,5"}
    got = silver(
        spark, people, people, people | {"sexo": "Hombres"}, people | {"pais_de_nacimiento": "España"}, people | {"total": ".."}, urban, urban | {"municipios": "Total Nacional"},
        prices, units, units | {"estrato_de_asalariados": "De 1 a 2"}, rent)
    assert sorted((r.table_kind, r.city, r.date, r.variable, r.value, r.unit) for r in got.where("table_kind <> 'consumer_prices'").collect()) == [
        ("business_units", "Madrid", dt.date(2022, 1, 1), "business_local_units_no_employees", 1234.0, "local_units"),
        ("population", "Madrid", dt.date(2022, 1, 1), "population_birthplace_total", 3280782.0, "persons"),
        ("rent_index", "Madrid", dt.date(2022, 1, 1), "rent_price_change_pct", 1.5, "percent"),
        ("urban_indicators", "Madrid", dt.date(2022, 1, 1), "median_age", 44.5, "years")]
    (price,) = got.where("table_kind = 'consumer_prices'").collect()
    assert (price.city, price.value, price.source_geography) == ("Madrid", 104.2, "28 Madrid") and price.variable.endswith("_index") and "proxy" in price.source


def test_gold_row_in_the_serving_view(spark):
    row = ("Madrid", "Centro", "unemployed_registered", 5.0, dt.date(2022, 3, 1), "SEPE", 8, "employment", "persons")
    gold = spark.createDataFrame([row, row, (*row[:3], None, *row[4:])], "city string, district string, variable string, value double, date date, source string, quality_score int, category string, unit string")
    observations = semantic.observations_from_gold(gold, F.lit("2025-01-01"))
    assert observations.columns == list(semantic.OBSERVATION_COLUMNS) and observations.count() == 2
    (served,) = semantic.serving_indicators(observations).collect()
    assert tuple(served) == (
        "SEPE", "employment", "Paro registrado", "Personas en paro registrado por ciudad y mes", "Centro, Madrid", "2022-03-01", 5.0, "persons", "alta",
        "SEPE de Madrid, dato municipal. Capa: gold; granularidad: district; tabla: indicators.", "gold/indicators", "2025-01-01")
