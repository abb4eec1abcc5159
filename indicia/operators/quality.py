"""How complete the indicators are, and which input files are good enough to publish."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.cities import TARGET_CITIES, Cities
from indicia.functions.codes import has_digit
from indicia.functions.numbers import parse_locale_number
from indicia.functions.periods import first_year, month_from_digits
from indicia.operators.gold import INEQUALITY_MEASURES, gold_union, income_measure_columns
from indicia.operators.silver import EMPLOYMENT_VALUE_COLUMNS, accident_columns, employment_variable
from indicia.plans.tables import folder_of, read_current, write_version
from indicia.session import work_path
from indicia.sources.tables import read_table

log = logging.getLogger(__name__)

# Share of expected values that each source should reach, in percent.
COMPLETENESS_TARGETS = {"SEPE": 95.0, "Municipal Open Data": 90.0}
# A fall of so many points since the last run is worth a warning.
WARNING_POINTS = 5.0
# Least share of valid rows, in percent, with which a dataset is published.
GATE_PERCENT = 99.5


def expected_cells(gold: DataFrame, cities: Cities = TARGET_CITIES) -> DataFrame:
    """(source, variable, city, period, present) for every city and period between an indicator's first and last one."""
    names = [name for _, name in cities]
    rows = gold.where((F.col("district") == "") & F.col("city").isin(names))
    step = F.when(F.col("category") == "employment", F.expr("INTERVAL 1 MONTH")).otherwise(F.expr("INTERVAL 12 MONTH"))
    spans = rows.groupBy("source", "variable", "category").agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.collect_set(F.struct("city", F.col("date").alias("period"))).alias("there"))
    cells = spans.select("source", "variable", "there", F.explode(F.sequence("first", "last", step)).alias("period"))
    cells = cells.select("source", "variable", "there", "period", F.explode(F.array(*map(F.lit, names))).alias("city"))
    return cells.select("source", "variable", "city", "period", F.array_contains("there", F.struct("city", "period")).alias("present"))


def indicator_completeness(cells: DataFrame) -> DataFrame:
    """Share of the expected cells that hold a value: per indicator, per source and overall."""
    counts = cells.rollup("source", "variable").agg(F.count("*").alias("expected"), F.count_if("present").alias("present"))
    source = F.coalesce("source", F.lit(""))
    target = F.try_element_at(F.create_map(*[F.lit(x) for pair in COMPLETENESS_TARGETS.items() for x in pair]), source)
    share = 100 * F.col("present") / F.col("expected")
    return counts.select(source.alias("source"), F.coalesce("variable", F.lit("")).alias("variable"), "expected", "present",
                         share.alias("completeness"), target.alias("target"), (share >= target).alias("meets_target"))


def checked_rows(accidents: DataFrame, employment: DataFrame, income: DataFrame) -> dict[str, DataFrame]:
    """Each dataset's distinct data rows with ``reason``: why a row is invalid, null for valid ones."""

    def reasons(*checks: tuple[Column, str]) -> Column:
        """The first failed check's name."""
        return F.coalesce(*[F.when(F.coalesce(ok, F.lit(False)), F.lit(None)).otherwise(F.lit(name)) for ok, name in checks])

    measures = {*income_measure_columns(income.columns), *(c for c, *_ in INEQUALITY_MEASURES if c in income.columns)}
    dated = accident_columns(accidents.distinct().withColumn("source_file", F.struct("*")))
    return {
        "accident_records": dated.select("source_file.*", reasons((F.col("date").isNotNull(), "no valid date")).alias("reason")),
        "employment_rows": employment.where(has_digit("codigo_municipio")).distinct().select("*", reasons(
            (month_from_digits("codigo_mes").isNotNull(), "no valid month"),
            (employment_variable("source_file").isNotNull(), "unknown measure"),
            (parse_locale_number(F.coalesce(*EMPLOYMENT_VALUE_COLUMNS)).isNotNull(), "no number")).alias("reason")),
        "income_rows": income.distinct().select("*", reasons(
            (F.coalesce(first_year("any"), first_year("source_file")).isNotNull(), "no year"),
            (F.coalesce(*map(parse_locale_number, sorted(measures))).isNotNull(), "no number")).alias("reason")),
    }


def publication_gate(checked: dict[str, DataFrame], least_percent: float = GATE_PERCENT) -> DataFrame:
    """Valid rows per dataset and file, and per dataset over all files (source_file null)."""
    rows = reduce(DataFrame.union, [df.select(F.lit(name).alias("dataset"), "source_file", F.col("reason").isNull().alias("valid")) for name, df in checked.items()])
    counts = rows.rollup("dataset", "source_file").agg(
        F.count("*").alias("rows"), F.count_if("valid").alias("valid_rows"), F.grouping("dataset").alias("all")).where("all = 0").drop("all")
    share = 100 * F.col("valid_rows") / F.col("rows")
    return counts.select("*", share.alias("valid_pct"), (share >= least_percent).alias("passed"))


def indicator_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the missing cells, and warns of indicators that fell well below the last run."""
    folder = work_path(spark, "completeness", folder_of(data_dir))
    cells = expected_cells(gold_union(spark, data_dir)).checkpoint()
    write_version(spark, cells.where("NOT present").select("variable", "city", "period"), f"{folder}/missing")
    before = read_current(spark, f"{folder}/report")
    report = write_version(spark, indicator_completeness(cells), f"{folder}/report")
    if before is not None:
        last = before.select("source", "variable", F.col("completeness").alias("last"))
        for r in report.join(last, ["source", "variable"]).where(F.col("completeness") <= F.col("last") - WARNING_POINTS).collect():
            log.warning("%s %s: %.1f%% complete after %.1f%%", r["source"], r["variable"], r["completeness"], r["last"])
    return report


def publication_gate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes invalid rows with their reason, and the valid rows of the datasets that pass; others keep their last version."""
    folder = work_path(spark, "gate", folder_of(data_dir))
    checked = checked_rows(*[read_table(spark, data_dir, t) for t in ("accident_records", "employment_rows", "income_rows")])
    checked = {name: write_version(spark, df, f"{folder}/checked/{name}") for name, df in checked.items()}
    report = write_version(spark, publication_gate(checked), f"{folder}/report")
    passed = {r["dataset"] for r in report.where("source_file IS NULL AND passed").collect()}
    for name, df in checked.items():
        write_version(spark, df.where("reason IS NOT NULL"), f"{folder}/quarantine/{name}")
        if name in passed:
            write_version(spark, df.where("reason IS NULL").drop("reason"), f"{folder}/published/{name}")
    return report
