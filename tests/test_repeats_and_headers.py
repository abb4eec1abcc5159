"""Repeated evidence, colliding headers, accented filters and repeated prices."""

import pytest
from pyspark.sql import functions as F
from indicia.operators.filters import filter_indicators, filter_observations
from indicia.plans.derived import serving_rows
from indicia.sources import landed

SERVING = "source string, dataset string, variable string, metric string, geo string, period string, value double, unit string, quality string, notes string, raw_file string, extracted_at string"


def test_colliding_headers_stay_apart(spark):
    content = b"Total;total;Total 1\n1;2;3\n4;5;6\n4;5;6\n"
    files = spark.createDataFrame([(1, "raw/madrid/a.csv", "municipal", "madrid", len(content), content)],
                                  "file_id long, path string, scope string, source string, size_bytes long, content binary")
    files = files.withColumn("landed_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    names = [r.name for r in landed.normalize_headers(files).orderBy("position").collect()]
    assert len(set(names)) == 3 and names[:2] == ["total", "total_1"]
    cells = {(r.row_number, r.column): r.value for r in landed.read_csv_mixed(files).collect()}
    assert len(cells) == 9 and cells[1, names[2]] == "3"
    assert landed.stage_raw_records(files).count() == 3
    assert sorted((r.row_number, r.record[names[2]]) for r in landed.silver_municipal_union(files).collect()) == [(1, "3"), (2, "6")]


@pytest.mark.parametrize("city", ["Málaga", "malaga"])
def test_accented_filter_values_match(spark, city):
    gold = spark.createDataFrame([("Málaga", "", "v", 1.0, "s", "u", "c"), ("Madrid", "", "v", 1.0, "s", "u", "c")],
                                 "city string, district string, variable string, value double, source string, unit string, category string")
    gold = gold.withColumn("date", F.lit("2024-01-01").cast("date"))
    assert [r.city for r in filter_indicators(gold, cities=[city], terms=[city]).collect()] == ["Málaga"]
    serving = spark.createDataFrame([("s", "d", "v", "m", "Málaga, Málaga", "2024", 1.0, "u", "alta", "n", "f", "")], SERVING)
    assert filter_observations(serving, cities=[city], terms=[city]).count() == 1


def test_every_price_of_a_quarter_stays(spark):
    housing = spark.createDataFrame([("P", "M", "2024-07", 1000.0, 5.0), ("P", "M", "2024-07", 1100.0, 5.0)],
                                    "province string, municipality string, period string, price_m2_eur double, appraisals double")
    rows = [r for dataset in ("precio_m2_vivienda", "tasaciones_vivienda") for r in serving_rows(dataset, housing, F.lit("2024-12-01")).collect()]
    assert sorted((r.dataset, r.value) for r in rows) == [("precio_m2_vivienda", 1000.0), ("precio_m2_vivienda", 1100.0), ("tasaciones_vivienda", 5.0)]
