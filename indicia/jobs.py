"""The jobs a data team runs, by name: each a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from indicia.operators import (
    analytics,
    bikes,
    catalog,
    conversation,
    dashboard,
    facts,
    filters,
    gold,
    labour,
    legacy,
    living,
    manifest,
    mobility,
    mobility_records,
    municipal,
    national,
    prices,
    profile,
    quality,
    retrieval,
    semantic,
    series,
    silver,
    values,
)
from indicia.plans import dashboard as dashboard_plan
from indicia.plans import derived
from indicia.plans import landed as landed_plan
from indicia.plans import publish
from indicia.sources import html, landed
from indicia.streaming import accidents as accident_stream
from indicia.streaming import bikes as bike_stream
from indicia.streaming import files as file_stream

Job = Callable[[SparkSession, str], DataFrame]


def _collect_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in (silver, gold, national, semantic, mobility, dashboard, filters, analytics, bikes, catalog, manifest,
                   values, profile, conversation, facts, prices, mobility_records, municipal, legacy, series, living, labour, quality, retrieval, landed, html, publish, landed_plan, dashboard_plan, derived,
                   accident_stream, bike_stream, file_stream):
        for name in dir(module):
            if name.endswith("_query") and not name.startswith("_"):
                jobs.setdefault(name[: -len("_query")], getattr(module, name))
    return jobs


JOBS: dict[str, Job] = _collect_jobs()
