"""Properties: cleaning is idempotent, merges are stable, results do not depend on partitioning."""

from compare import spark_rows
from indicia.operators import manifest, mobility, silver
from indicia.operators.gold import gold_employment


def test_clean_text_columns_is_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/accident_records.parquet")
    once = mobility.clean_text_columns(raw)
    twice = mobility.clean_text_columns(once)
    assert spark_rows(once)[1] == spark_rows(twice)[1]


def test_manifest_upsert_is_stable(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/download_manifest.parquet")
    first = manifest.manifest_upsert(raw)
    again = manifest.manifest_upsert(raw.limit(0), first)
    assert spark_rows(first)[1] == spark_rows(again)[1]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/employment_rows.parquet")
    a = gold_employment(silver.silver_employment(raw))
    b = gold_employment(silver.silver_employment(raw.repartition(13)))
    assert spark_rows(a)[1] == spark_rows(b)[1]


def test_odd_rows_keep_working(spark, data_root):
    odd = f"{data_root}/odd"
    df = gold_employment(silver.silver_employment(spark.read.parquet(f"{odd}/employment_rows.parquet")))
    assert df.filter("value IS NULL OR city IS NULL OR date IS NULL").count() == 0
    acc = silver.silver_accidents(spark.read.parquet(f"{odd}/accident_records.parquet"))
    assert acc.count() == spark.read.parquet(f"{odd}/accident_records.parquet").distinct().count()


def test_one_pass_municipal_gold_equals_the_three_jobs(spark, sf001, data_root):
    from indicia.operators.gold import gold_income_city, gold_income_district, gold_inequality, gold_municipal

    for d in (sf001, f"{data_root}/odd"):
        raw = spark.read.parquet(f"{d}/income_rows.parquet")
        separate = gold_income_city(raw).unionByName(gold_income_district(raw)).unionByName(gold_inequality(raw))
        assert spark_rows(gold_municipal(raw))[1] == spark_rows(separate)[1]


def test_accident_lookups_equal_row_by_row_parsing(spark, data_root):
    from indicia.operators.silver import accident_columns, silver_accidents

    raw = spark.read.parquet(f"{data_root}/odd/accident_records.parquet")
    assert spark_rows(silver_accidents(raw))[1] == spark_rows(accident_columns(raw.distinct()))[1]
