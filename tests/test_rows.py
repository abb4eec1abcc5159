"""Repeated rows go and all others stay, without shuffling their raw columns; all rows are made up for the tests."""

import tempfile

from pyspark.sql import functions as F

from indicia.functions.rows import ROW_MARKS, row_marks
from indicia.operators.gold import gold_union, silver_from_raw
from indicia.operators.mobility import monthly_accidents, observations_accidents
from indicia.operators.mobility_records import gold_mobility_records
from indicia.operators.silver import silver_accidents, silver_employment

ACCIDENTS = ("source_file string, line_no int, municipio string, num_expediente string, fecha string, nk_any string, mes_any string, dia_mes string, "
             "nom_districte string, tipo_accidente string, descripcio_tipus_accident string, lesividad string")


def test_rows_that_differ_only_in_where_a_null_stands_stay_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None), ("", None), (None, "")], "x string, y string")
    assert rows.select(row_marks(rows.columns)).distinct().count() == 5
    assert len(ROW_MARKS) == 2


def test_accidents_are_counted_once_without_shuffling_every_column(spark, capsys):
    row = ("f.csv", 1, "28079", "A", "05/03/2023", None, None, None, "Centro", None, "Xoc", None)
    others = [(*row[:3], "B", *row[4:]), (*row[:9], "Xoc", None, None), (*row[:2], "Madrid.0", *row[3:])]
    raw = spark.createDataFrame([row, row, *others], ACCIDENTS)
    counts = monthly_accidents(silver_accidents(raw))
    assert [tuple(r) for r in counts.collect()] == [("Madrid", "2023-03", 4)]
    capsys.readouterr()
    counts.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert shuffles and not any("num_expediente" in line for line in shuffles)


def test_accidents_are_shuffled_with_only_what_indicators_are_counted_by(spark, capsys):
    row = ("f.csv", 1, "28079", "A", "05/03/2023", None, None, None, "Centro", "Choque", None, "Leve")
    others = [(*row[:3], "B", *row[4:]), ("g.csv", *row[1:]), (*row[:8], "Este", *row[9:])]
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([row, row, *others], ACCIDENTS).write.parquet(f"{data}/accident_records.parquet")
    daily = observations_accidents(silver_from_raw(spark, data)("silver_accidents"))
    assert [(r.city, r.period, r.severity, r.accident_type, r.value) for r in daily.collect()] == [("Madrid", "2023-03-05", "Leve", "Choque", 4)]
    capsys.readouterr()
    daily.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert shuffles and not any(c in line for line in shuffles for c in ("source_file", "line_no", "district", "municipality_code"))


def test_paths_are_tested_once_per_file_and_not_for_every_row(spark, capsys):
    rows = [("m/madrid/a_2023.csv", 1), ("m/madrid/a_2023.csv", 1), ("m/madrid/a_2023.csv", 2), ("m/madrid/a.csv", 1), ("m/a_2023.csv", 1), (None, 1)]
    raw = spark.createDataFrame(rows, "source_file string, line_no int")
    counts = gold_mobility_records([raw, raw.limit(1)])
    assert [(r.city, r.date.year, r.value) for r in counts.collect()] == [("Madrid", 2023, 3.0)]
    capsys.readouterr()
    gold_mobility_records([raw]).explain()
    plan = capsys.readouterr().out.splitlines()
    above = [over for over, line in zip(plan, plan[1:]) if "Scan" in line]
    assert above and not any("barcelona" in line for line in above)


def test_gold_rows_come_from_stored_silver_tables(spark, sf001):
    employment = silver_employment(spark.read.parquet(f"{sf001}/employment_rows.parquet"))
    stored = {"silver_employment": employment.limit(0), "silver_accidents": spark.sql("SELECT 'Madrid' AS city, DATE'2031-02-03' AS date")}
    gold = gold_union(spark, sf001, stored.get).where(F.col("category").isin("employment", "mobility"))
    assert [(r.city, r.value, r.date.year) for r in gold.collect()] == [("Madrid", 1.0, 2031)]
