"""Publication of the Silver, Gold and serving tables, and the monthly refresh.

Every table is written as a new version of a versioned Parquet table (see
``indicia.plans.tables``), so readers switch from the old to the new contents
only when the whole write has committed. Gold tables gain integer ``year`` and
``month`` columns and are partitioned by ``year``: a dashboard asking for
recent years reads only those folders.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from indicia.operators.gold import (
    Silver,
    gold_catalog,
    gold_employment,
    gold_income_city,
    gold_income_district,
    gold_inequality,
    gold_traffic_accidents,
    gold_union,
)
from indicia.operators.mobility import observations_accidents
from indicia.operators.national import gold_with_national, silver_national_tables
from indicia.operators.semantic import semantic_observations, serving_indicators
from indicia.operators.silver import silver_accidents, silver_employment
from indicia.plans.derived import derived_indicators
from indicia.plans.tables import append_rows, complete_versions, current_path, folder_of, input_state, write_version
from indicia.session import work_path
from indicia.sources.landed import bronze_inventory
from indicia.sources.tables import read_table, table_path


def published_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The published tables by name, in publication order."""
    emp = silver_employment(read_table(spark, data_dir, "employment_rows"))
    acc = silver_accidents(read_table(spark, data_dir, "accident_records"))
    income = read_table(spark, data_dir, "income_rows")
    return {
        "silver_employment": emp,
        "silver_accidents": acc,
        "gold_employment": gold_employment(emp),
        "gold_traffic_accidents": gold_traffic_accidents(acc),
        "gold_income_city": gold_income_city(income),
        "gold_income_district": gold_income_district(income),
        "gold_inequality": gold_inequality(income),
        "gold_catalog": gold_catalog(gold_union(spark, data_dir)),
        "observations_accidents": observations_accidents(acc),
    }


def layer_of(table_name: str) -> str:
    return "silver" if table_name.startswith(("silver_", "observations_")) else "gold"


def table_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns per published table and layer: one aggregation per table, unioned into one job."""
    parts = [
        df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(layer_of(name)).alias("layer"), "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def safe_table_name(name: str) -> str:
    """Lower case, letters, digits and underscores; 't_' before a leading digit."""
    t = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") or "table"
    return f"t_{t}" if t[0].isdigit() else t


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date").cast("int")).withColumn("month", F.month("date").cast("int"))


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table as a new version (Gold partitioned by year), append a load-audit row per table,
    and return the publication report: rows written and first/latest year of ``date``."""
    reports = []
    for name, df in tables.items():
        table = safe_table_name(name)
        gold = layer_of(name) == "gold" and "date" in df.columns
        year = F.year("date") if "date" in df.columns else F.lit(None).cast("int")
        # Counted while the rows are written.
        seen = Observation()
        data = (with_year_month(df) if gold else df).observe(seen, F.count(F.lit(1)).alias("rows"), F.min(year).alias("first_year"), F.max(year).alias("latest_year"))
        write_version(spark, data, f"{out_dir}/{table}", partition_by=["year"] if gold else None)
        reports.append((table, seen.get["rows"], seen.get["first_year"], seen.get["latest_year"]))
    report = spark.createDataFrame(reports, "table_name string, rows long, first_year int, latest_year int")
    report = write_version(spark, report, f"{out_dir}/_report")
    append_rows(spark, report.withColumn("loaded_at", F.current_timestamp()), f"{out_dir}/_load_audit")
    return report


def publish_serving_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = work_path(spark, "published", folder_of(data_dir))
    return publish_tables(spark, published_tables(spark, data_dir), out_dir)


def table_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_catalog(published_tables(spark, data_dir))


def gold_indicators(spark: SparkSession, data_dir: str, silver: Silver | None = None) -> DataFrame:
    """The Gold indicators table: national, employment, income, inequality and accident rows,
    conformed, deduplicated and sorted by city, variable, date and district."""
    g = gold_with_national(spark, data_dir, silver)
    g = g.filter(F.col("value").isNotNull() & (F.col("city") != "") & F.col("variable").isNotNull() & F.col("date").isNotNull())
    return g.distinct().orderBy("city", "variable", "date", "district")


def gold_indicators_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_indicators(spark, data_dir)


# Monthly refresh: each step's output is a versioned table; a step whose
# output for this run is already complete is skipped, so a rerun after a
# failure resumes at the step that failed.
RefreshStep = tuple[str, Callable[[SparkSession, str, Callable[[str], DataFrame]], DataFrame]]


def refresh_steps() -> list[RefreshStep]:
    """Steps in order; each gets (spark, data_dir, output) where output(name) reads an earlier step's table."""
    return [
        ("bronze_inventory", lambda s, d, out: bronze_inventory(read_table(s, d, "landed_files"))),
        ("silver_employment", lambda s, d, out: silver_employment(read_table(s, d, "employment_rows"))),
        ("silver_accidents", lambda s, d, out: silver_accidents(read_table(s, d, "accident_records"))),
        ("silver_national", lambda s, d, out: silver_national_tables(read_table(s, d, "indicator_table_rows"))),
        ("gold_indicators", lambda s, d, out: gold_indicators(s, d, out)),
        ("semantic_observations", lambda s, d, out: semantic_observations(s, d, silver=out)),
        ("derived_indicators", lambda s, d, out: derived_indicators(s, d, out("semantic_observations").agg(F.max("extracted_at")).scalar())),
        ("serving_indicators", lambda s, d, out: serving_indicators(out("semantic_observations")).unionByName(out("derived_indicators"))),
    ]


def monthly_refresh(spark: SparkSession, data_dir: str, run_dir: str, steps: list[RefreshStep] | None = None) -> DataFrame:
    """Run (or resume) the refresh into ``run_dir``; returns one row per step with its status and rows."""

    def output(name: str) -> DataFrame:
        return spark.read.parquet(current_path(spark, f"{run_dir}/{name}"))

    report = []
    for name, build in steps or refresh_steps():
        table_dir = f"{run_dir}/{name}"
        if complete_versions(spark, table_dir):
            status = "skipped"
        else:
            write_version(spark, build(spark, data_dir, output), table_dir)
            status = "done"
        report.append(output(name).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("step"), F.lit(status).alias("status"), "rows"))
    return reduce(DataFrame.unionByName, report)


REFRESH_INPUTS = ("landed_files", "employment_rows", "income_rows", "indicator_table_rows", "accident_records",
                  "bike_readings", "bike_user_rows", "housing_sheet_rows", "municipal_rows")


def monthly_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the tables from the inputs as they are now. A run that failed goes on; changed inputs start a new run."""
    state = input_state(spark, [table_path(data_dir, name) for name in REFRESH_INPUTS])
    return monthly_refresh(spark, data_dir, work_path(spark, "refresh", folder_of(data_dir), state))
