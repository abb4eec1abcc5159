"""Filtered reads of the indicator table for the API: case-insensitive lists and search terms.

List filters (cities, variables, sources, categories) are ANDed; search terms
are ORed substring matches over the row's text. Results are newest first and
limited (18 by default, at most 200): a top-k, planned as a per-task top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.text import fold
from indicia.operators.gold import gold_union

DEFAULT_LIMIT, MAX_LIMIT = 18, 200


def _in_folded(col: str, values: Sequence[str]) -> F.Column:
    return fold(F.col(col)).isin(*[fold(F.lit(v)) for v in values])


def filter_indicators(
    gold: DataFrame,
    cities: Sequence[str] = (),
    variables: Sequence[str] = (),
    sources: Sequence[str] = (),
    categories: Sequence[str] = (),
    terms: Sequence[str] = (),
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    cond = F.lit(True)
    for col, values in (("city", cities), ("variable", variables), ("source", sources), ("category", categories)):
        if values:
            cond = cond & _in_folded(col, values)
    if terms:
        text = fold(F.concat_ws(" ", "city", "district", "variable", "source", "category", "unit"))
        any_term = F.lit(False)
        for t in terms:
            any_term = any_term | F.contains(text, fold(F.lit(t)))
        cond = cond & any_term
    geo = F.when(F.trim("district") != "", F.concat_ws(" - ", "city", "district")).otherwise(F.col("city"))
    k = max(1, min(int(limit), MAX_LIMIT))
    return (
        gold.filter(cond)
        .select("city", "district", geo.alias("geo"), "variable", "value", "date", "source", "unit", "category")
        .orderBy(F.col("date").desc(), "city", "variable", "district", F.col("value").desc())
        .limit(k)
    )


def filter_indicators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example request: employment indicators of Madrid and Barcelona mentioning 'paro' or 'contratos'."""
    return filter_indicators(
        gold_union(spark, data_dir), cities=("madrid", "barcelona"), categories=("employment",),
        terms=("paro", "unemployed", "contracts"),
    )


SERVING_DEFAULT_LIMIT, SERVING_MAX_LIMIT = 50, 500
SERIES_LIMIT = 200


def filter_observations(
    serving: DataFrame,
    cities: Sequence[str] = (),
    variables: Sequence[str] = (),
    sources: Sequence[str] = (),
    terms: Sequence[str] = (),
    limit: int = SERVING_DEFAULT_LIMIT,
) -> DataFrame:
    """The same filters on the serving view; a city matches as a substring of geo. Newest first, limited."""
    cond = F.lit(True)
    if cities:
        any_city = F.lit(False)
        for c in cities:
            any_city = any_city | F.contains(fold(F.col("geo")), fold(F.lit(c)))
        cond = cond & any_city
    if variables:
        cond = cond & _in_folded("variable", variables)
    if sources:
        cond = cond & _in_folded("source", sources)
    if terms:
        text = fold(F.concat_ws(" ", "source", "dataset", "variable", "metric", "geo", "notes"))
        any_term = F.lit(False)
        for t in terms:
            any_term = any_term | F.contains(text, fold(F.lit(t)))
        cond = cond & any_term
    k = max(1, min(int(limit), SERVING_MAX_LIMIT))
    return serving.filter(cond).orderBy(F.col("period").desc(), "source", "variable", "geo", F.col("value").desc()).limit(k)


def fetch_series(serving: DataFrame, dataset: str, variable_text: str, limit: int = SERIES_LIMIT) -> DataFrame:
    """Rows of one dataset whose accent-free variable contains the text, oldest first, limited."""
    cond = (F.col("dataset") == dataset) & (F.instr(fold(F.col("variable")), fold(F.lit(variable_text))) > 0)
    return serving.filter(cond).orderBy("period", "geo", "value").limit(limit)


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    from indicia.operators.semantic import semantic_observations, serving_indicators

    return serving_indicators(semantic_observations(spark, data_dir))


def filter_observations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example request: income observations of Malaga mentioning 'renta'."""
    return filter_observations(_serving(spark, data_dir), cities=("malaga",), terms=("renta",))


def fetch_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example request: the registered unemployment series of the employment dataset."""
    return fetch_series(_serving(spark, data_dir), "employment", "paro")
