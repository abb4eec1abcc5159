"""The dashboard request: every dataset of the dashboard computed over one read of the Gold rows.

The Gold rows are checkpointed once into the cluster's shared checkpoint
folder (lineage cut, safe against lost executors) and every dataset is an
aggregation of them.
Each dataset is small (one row per source, city, variable or year) and is
returned as one JSON row, so the whole payload is a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.operators import analytics, dashboard, mobility
from indicia.operators.gold import gold_union
from indicia.operators.silver import silver_accidents
from indicia.sources.tables import read_table

def dashboard_payload(gold: DataFrame, accidents_silver: DataFrame) -> DataFrame:
    g = gold.checkpoint(eager=True)
    datasets = {
        "kpis": dashboard.dashboard_kpis(g),
        "source_coverage": dashboard.source_coverage(g),
        "variable_freshness": dashboard.variable_freshness(g),
        "latest_observations": dashboard.latest_observations(g),
        "top_variables": dashboard.top_variables(g),
        "year_histogram": dashboard.year_histogram(g),
        "city_coverage": dashboard.city_coverage(g),
        "indicator_directory": dashboard.indicator_directory(g),
        "city_series": dashboard.city_series(g),
        "monthly_accidents": mobility.monthly_accidents(accidents_silver),
        "unemployment_ranking": analytics.latest_unemployment_ranking(g),
        "annual_series": dashboard.annual_series(g),
    }
    parts = [
        df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("rows_json"), F.count("*").alias("rows"))
        .select(F.lit(name).alias("dataset"), "rows", "rows_json")
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_payload_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_payload(gold_union(spark, data_dir), silver_accidents(read_table(spark, data_dir, "accident_records")))
