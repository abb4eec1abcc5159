"""Worked examples of the fact, price, mobility, labour and quality jobs; all rows are made up for the tests."""

import datetime as dt

import pytest

from indicia.operators import facts, labour, mobility_records, prices, quality

INCOME = "source_file string, any string, nom_districte string, nom_barri string, seccio_censal string, import_euros string, index_gini string"
EMPLOYMENT = ("source_file string, codigo_mes string, codigo_municipio string, municipio string, provincia string, "
              "total_paro_registrado string, total_contratos string, total_dtes_empleo string")
LANDED = "file_id long, path string, scope string, source string, landed_at timestamp, content binary"


def tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_section_income_keeps_every_differing_value(spark):
    file = "municipal/malaga/renta_2020.csv"
    rows = [(file, "2021", " Centro ", None, "001", "12.345,67", None), (file, "2021", "Centro", " ", "001", "12345,67", None),
            (file, None, "", "Sur", None, "5", None), (file, "2021", "Centro", None, "001", "..", None), ("municipal/malaga/x.csv", None, "a", "b", "c", "1", None)]
    got = tuples(facts.derive_section_income(spark.createDataFrame(rows, INCOME)), "city", "geo", "period", "value")
    assert got == [("Malaga", "Barrio no informado, Centro | seccion 001", "2021", 12345.67),
                   ("Malaga", "Sur, Distrito no informado | seccion ", "2020", 5.0)]


def test_employment_of_every_municipality_without_province_totals(spark):
    file = "apis/sepe/paro_registrado/2023.csv"
    rows = [(file, "202305", "8019.0", " Barcelona", "08 Barcelona ", "1.234", None, None), (file, "202305", "01300", "Villa", "01 Alava", "<5", None, None),
            (file, "202305", "08000", "TOTAL Barcelona", "08 Barcelona", "9", None, None), (file, "202313", "01300", "Villa", "01 Alava", "1", None, None),
            (file, "202305", "01300", None, "01 Alava", "1", None, None)]
    got = tuples(facts.facts_municipal_employment(spark.createDataFrame(rows, EMPLOYMENT)), "municipality_code", "geo", "value")
    assert got == [("01300", "Villa, 01 Alava", 5.0), ("08019", "Barcelona, 08 Barcelona", 1234.0)]


def test_series_of_the_newest_landing_only(spark):
    def payload(name, value):
        return bytearray(f'{{"data":[{{"COD":"A","Nombre":"{name}","Data":[{{"Fecha":86400000,"Valor":{value}}}]}}]}}'.encode())

    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "a.json", "", "ine", old, payload("Paro. Cataluña", 1)), (2, "a.json", "", "ine", new, payload("Paro. Cataluña ", 2)),
            (3, "b.json", "", "ine", old, payload("IPC", 3)), (4, "b.json", "", "ine", new, bytearray(b"broken"))]
    got = tuples(facts.facts_series(spark.createDataFrame(rows, LANDED)), "variable", "geo", "period", "value")
    assert got == [("Paro. Cataluña", "Cataluña", "1970-01-02", 2.0)]


def test_columns_of_any_layout_are_found_by_name(spark):
    text = "Any;Barri;Valor;Preu\n2020;Raval;1.085,5 €;7\n2020;Raval;1.085,5 €;7\n;Raval;3;7\n2021;;2.5;7\n2021;Sants;x;7\n".encode()
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "m/bcn/pisos.2020.csv", "", "bcn", at, bytearray(text)), (2, "m/bcn/none.csv", "", "bcn", at, bytearray(b"a;b\n1;2\n"))]
    files = spark.createDataFrame(rows, LANDED)
    assert tuples(facts.facts_auto_mapped(files), "metric", "geo", "period", "value") == [
        ("pisos.2020", "Raval", "2020", 1085.5), ("pisos.2020", "bcn", "2021", 2.5)]
    assert tuples(facts.label_means(files), "label", "mean_value", "lines") == [("Raval", pytest.approx((1085.5 * 2 + 3) / 3), 3), ("bcn", 2.5, 1)]


def test_energy_days_are_utc_days(spark):
    at = dt.datetime(2024, 2, 1)
    rows = [("f", "2024-01-05T00:30:00.000+01:00", "spot", "80,00 €", at), ("f", "2024-01-04T10:00:00Z", "spot", "1.000,00", at),
            ("f", "2024-01-04T10:00:00Z", "spot", "1.000,00", at), ("f", "2024-01-06T10:00:00", "spot", "-3.5", at),
            ("f", "2024-02-31T10:00:00Z", "spot", "1", at), ("f", "2024-01-07T10:00:00Z", "spot", "n.d.", at)]
    raw = spark.createDataFrame(rows, "source_file string, fecha string, concepto string, valor_eur_mwh string, extraido_en timestamp")
    daily = prices.energy_daily_means(raw)
    assert tuples(daily, "day", "mean_price") == [(dt.date(2024, 1, 4), 540.0), (dt.date(2024, 1, 6), -3.5)]
    assert tuples(prices.energy_daily_trend(daily), "days", "delta", "trend") == [(2, -543.5, "baja")]


def test_housing_provinces_carry_down_and_later_editions_win(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    rows = [("e1", "T3A2024", 3, [None, "nan", "Ronda", "1.500,5", None, "4"], old), ("e1", "T3A2024", 2, [None, "Málaga", " Málaga ", "3000", None, "4"], old),
            ("e1", "T3A2024", 1, [None, "Provincia", "Municipio", "Valor"], old), ("e1", "T3A2024", 4, [None, None, "Total", "9"], old),
            ("e2", " t3a2024 ", 2, [None, "Málaga", "Málaga", "1", "2", "3300", None, None, None, "4"], new),
            ("e1", "T3A2023", 2, [None, "Málaga", "Málaga", "3000"], old), ("e1", "Notas", 1, [None, "a", "b", "1"], old), ("e1", "T3A2023", 3, None, old)]
    raw = spark.createDataFrame(rows, "source_file string, sheet string, row_no int, cells array<string>, extraido_en timestamp")
    assert tuples(prices.housing_price_trend(raw), "province", "municipality", "quarter", "price_m2", "yoy_pct") == [
        ("Málaga", "Málaga", "2023-T3", 3000.0, None), ("Málaga", "Málaga", "2024-T3", 3300.0, pytest.approx(10.0)), ("Málaga", "Ronda", "2024-T3", 1500.5, None)]


def test_mobility_counts_distinct_rows_of_files_with_a_city(spark):
    users = [("municipal/malaga/bici_2023-01.csv", 1, "H", "30"), ("municipal/malaga/bici_2023-01.csv", 1, "H", "30"),
             ("municipal/malaga/bici_2023-01.csv", 2, " ", "30"), ("municipal/malaga/bici_2023-01.csv", 3, "H", "NaN"), ("x/Málaga_bici.csv", 4, None, "9"), ("x/y_2020.csv", 5, "M", "1")]
    raw = spark.createDataFrame(users, "source_file string, user_id long, genero string, edad string")
    assert tuples(mobility_records.gold_mobility_records([raw, raw.select("source_file")]), "city", "value", "date") == [("Malaga", 4.0, dt.date(2023, 1, 1))]
    assert tuples(mobility_records.observations_bike_users(raw), "city", "genero", "edad", "period", "value") == [
        ("Malaga", "", "30", "2023-01-01", 1), ("Malaga", "", "9", "", 1), ("Malaga", "H", "30", "2023-01-01", 1)]


def test_alerts_compare_calendar_months(spark):
    def rows(variable, values):
        return [("Bilbao", variable, dt.date(2022 + m // 12, m % 12 + 1, 1), float(v)) for m, v in values.items()]

    gold = spark.createDataFrame(rows("unemployed_registered", {0: 1, 1: 2, 2: 3, 3: 4, 4: 5, 6: 6, 7: 7, 8: 8})
                                 + rows("contracts_registered", {0: 100, 1: 100, 2: 0, 12: 90, 13: 89, 14: 0}), "city string, variable string, date date, value double")
    assert tuples(labour.labour_market_alerts(gold), "alert", "date", "from_date", "change_pct") == [
        ("contracts_falling", dt.date(2023, 2, 1), dt.date(2022, 2, 1), pytest.approx(-11.0)),
        ("unemployment_rising", dt.date(2022, 4, 1), dt.date(2022, 1, 1), pytest.approx(300.0)),
        ("unemployment_rising", dt.date(2022, 5, 1), dt.date(2022, 2, 1), pytest.approx(150.0))]


def test_rate_uses_the_same_year_only(spark):
    gold = spark.createDataFrame([("Madrid", "unemployed_registered", dt.date(2022, 5, 1), 50.0), ("Madrid", "unemployed_registered", dt.date(2023, 5, 1), 50.0)],
                                 "city string, variable string, date date, value double")
    people = [("28079 Madrid", None, " total ", None, "2022", "1.000"), ("28079 Madrid", " ", "Total", "Total", "2022", "2.000"),
              ("28079 Madrid", None, "Mujeres", None, "2022", "9.000"), ("28079 Madrid", "Paro", "Total", None, "2023", "9.000"),
              ("28079 Madrid", None, None, None, "2022", "5.000")]  # the last is a rent index
    raw = spark.createDataFrame(people, "municipios string, indicadores string, sexo string, pais_de_nacimiento string, periodo string, total string")
    assert tuples(labour.unemployment_per_thousand(gold, labour.city_population(raw)), "date", "per_thousand") == [(dt.date(2022, 5, 1), 25.0)]


def test_completeness_counts_the_gaps_between_first_and_last_period(spark):
    rows = [("A", "", "v", dt.date(2022, m, 1), "SEPE", "employment") for m in (1, 3)] + [("B", "", "v", dt.date(2022, 2, 1), "SEPE", "employment")]
    rows += [("A", "", "w", dt.date(y, 1, 1), "Municipal Open Data", "economy") for y in (2020, 2021)] + [("C", "", "w", dt.date(2030, 1, 1), "Municipal Open Data", "economy")]
    gold = spark.createDataFrame(rows, "city string, district string, variable string, date date, source string, category string")
    cells = quality.expected_cells(gold, (("1", "A"), ("2", "B")))
    assert tuples(quality.indicator_completeness(cells), "source", "variable", "expected", "present", "meets_target") == [
        ("", "", 10, 5, None), ("Municipal Open Data", "", 4, 2, False), ("Municipal Open Data", "w", 4, 2, False), ("SEPE", "", 6, 3, False), ("SEPE", "v", 6, 3, False)]


def test_gate_counts_valid_rows_once(spark):
    accident = "source_file string, line_no int, municipio string, fecha string, nk_any string, mes_any string, dia_mes string, nom_districte string, lesividad string, tipo_accidente string, descripcio_tipus_accident string"
    rest = (None,) * 7
    accidents = spark.createDataFrame([("a", 1, "28079", "5/3/2023", *rest), ("a", 1, "28079", "5/3/2023", *rest), ("b", 1, "28079", "31/02/2021", *rest)], accident)
    employment = spark.createDataFrame([("x/paro_registrado/1", "202305", "08019", "B", "B", "1", None, None), ("x/paro_registrado/1", "Mes", "Código", None, None, None, None, None)], EMPLOYMENT)
    income = spark.createDataFrame([("m/malaga/r_2020.csv", None, None, None, None, None, "0,3"), ("m/malaga/r.csv", None, None, None, None, "1", None)], INCOME.replace("import_euros", "renda"))
    checked = quality.checked_rows(accidents, employment, income)
    assert tuples(checked["income_rows"].where("reason IS NOT NULL"), "source_file", "reason") == [("m/malaga/r.csv", "no year")]
    assert tuples(quality.publication_gate(checked).where("dataset <> 'income_rows'"), "dataset", "source_file", "rows", "valid_rows", "passed") == [
        ("accident_records", "a", 1, 1, True), ("accident_records", "b", 1, 0, False), ("accident_records", None, 2, 1, False),
        ("employment_rows", "x/paro_registrado/1", 1, 1, True), ("employment_rows", None, 1, 1, True)]
