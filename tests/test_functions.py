"""Literal cases for the column rules: numbers, periods, codes, cities, folding, labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicia.functions.cities import city_from_municipio, resolve_city
from indicia.functions.codes import district_code, municipality_code, parse_flag
from indicia.functions.labels import format_compact, format_display, quality_label
from indicia.functions.numbers import parse_legacy_number, parse_locale_number
from indicia.functions.periods import day_first_date, normalize_period, ymd_date
from indicia.functions.text import clean_cell, fold_search


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


NUMBERS = [
    ("1.234,56", 1234.56), ("1,234.56", 1234.56), ("1,234", 1.234), ("1.234", 1234.0), ("0.123", 123.0),
    ("12.34", 12.34), ("1.234.567", 1234567.0), ("<5", 5.0), ("12 %", 12.0), ("..", None), ("n.d.", None),
    ("-", None), ("", None), (None, None), ("12345,67 €", 12345.67), ("N/A", None), (":", None), ("-1.234", -1234.0),
]


def test_locale_numbers(spark):
    got = one_col(spark, [v for v, _ in NUMBERS], parse_locale_number)
    assert got == [w for _, w in NUMBERS]


def test_legacy_numbers(spark):
    got = one_col(spark, ["1.234", "12,5 €", "<5", "1.234.567"], parse_legacy_number)
    assert got == [1.234, 12.5, None, None]


def test_periods(spark):
    vals = ["202305", "2023M05", "2023", "Año 2021", "n/d", "05/2023", "2021-01-01"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    d, g = normalize_period(F.col("x"))
    got = [(r[0], r[1]) for r in df.select(d, g).collect()]
    assert got == [
        (dt.date(2023, 5, 1), "month"), (dt.date(2023, 5, 1), "month"), (dt.date(2023, 1, 1), "year"),
        (dt.date(2021, 1, 1), "year"), (None, None), (dt.date(2023, 1, 1), "year"), (dt.date(2021, 1, 1), "month"),
    ]


def test_day_first_dates(spark):
    got = one_col(spark, ["5/3/2023", "05/03/2023 0:00:00", "31/02/2021", "sin fecha", "", None], day_first_date)
    assert got == [dt.date(2023, 3, 5), dt.date(2023, 3, 5), None, None, None, None]


def test_ymd_dates(spark):
    df = spark.createDataFrame([("2024", "5", "24"), ("2021", "2", "30"), (None, "1", "1")], "y string, m string, d string")
    got = [r[0] for r in df.select(ymd_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [dt.date(2024, 5, 24), None, None]


def test_codes(spark):
    assert one_col(spark, ["08019 Barcelona", "8019", "8019.0", "48020.0", " 28079 ", "MADRID", None], municipality_code) == [
        "08019", "08019", "08019", "48020", "28079", "", ""]
    assert one_col(spark, ["3.0", "0", "00", "", None, "10", "1"], district_code) == ["03", "", "", "", "", "10", "01"]
    assert one_col(spark, ["Sí", "no", "1", "maybe", None], parse_flag) == [True, False, True, None, None]


def test_cities(spark):
    raw = ["08019 Barcelona", "8019", "MADRID", "Málaga", "Sevilla ", "01302", "Fuentenueva", "Valencia/València", None]
    assert one_col(spark, raw, city_from_municipio) == ["Barcelona", "Barcelona", "Madrid", "Malaga", "Sevilla", "", "", "Valencia", ""]
    assert one_col(spark, raw, resolve_city) == ["Barcelona", "Barcelona", "Madrid", "Malaga", "Sevilla", "", "", "Valencia", ""]


def test_fold_and_clean(spark):
    assert one_col(spark, ["  ¿Cómo  ESTÁ el\tPARO en Málaga? ", "Ñandú çà"], fold_search) == [
        "¿como esta el paro en malaga?", "nandu ca"]
    # Made-up mojibake: UTF-8 bytes of accented letters read as Latin-1.
    assert one_col(spark, [" ColisiÃ³n ", "nan", "NULL", "", "ok"], clean_cell) == ["Colisión", None, None, None, "ok"]


def test_labels(spark):
    assert one_col(spark, [9, 8, 5, 4, None], quality_label, "int") == ["alta", "alta", "media", "baja", "media"]
    numbers = [1234.0, 1234.5, 12.50, 7.0, 2000000.0, 1250.0, 1234567.0, 0.125, -1250.05, 999.999, -0.001, None]
    assert one_col(spark, numbers, format_display, "double") == [
        "1.234,0", "1.234,5", "12,5", "7", "2.000.000,0", "1.250,0", "1.234.567,0", "0,13", "-1.250,1", "1000", "0", None]
    assert one_col(spark, numbers, format_compact, "double") == [
        "1,2 mil", "1,2 mil", "12,5", "7", "2 M", "1,3 mil", "1,2 M", "0,1", "-1,3 mil", "1000", "0", None]


@pytest.mark.parametrize("delta,label", [(0.02, "sube"), (-0.02, "baja"), (0.005, "estable"), (0.0, "estable")])
def test_trend_label(spark, delta, label):
    from indicia.operators.analytics import trend_label

    assert one_col(spark, [delta], trend_label, "double") == [label]


def test_filter_on_a_city_folds_the_text_once(spark, capsys):
    texts = spark.createDataFrame([("Madrid",), ("28079",), ("Málaga capital",), ("Otra",), (None,)], "municipio string")
    found = texts.where(city_from_municipio("municipio") != "")
    assert sorted(x.municipio for x in found.collect()) == ["28079", "Madrid", "Málaga capital"]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("translate(") == 1
