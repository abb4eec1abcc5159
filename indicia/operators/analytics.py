"""Comparative and time-series analytics over the Gold indicator rows.

Rankings first reduce the fact rows to one row per city with an aggregate
(``max_by``), then rank that small result; no window ever runs over the raw
rows of a hot city. Global values (a maximum, the latest period) are scalar
subqueries: Spark computes them once and inlines them, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.operators.gold import (
    GOLD_EMPLOYMENT_SQL,
    GOLD_INCOME_CITY_SQL,
    GOLD_INEQUALITY_SQL,
    GOLD_UNION_SQL,
    gold_employment,
    gold_income_city,
    gold_inequality,
    gold_union,
)
from indicia.operators.silver import silver_employment
from indicia.sources.tables import read_table

# Income variables in order of preference for a city's headline income.
INCOME_PREFERENCE = ("income_per_person", "income_per_household", "income_median", "income")

EMPLOYMENT_VARIABLES = ("unemployed_registered", "contracts_registered", "job_seekers")

# A change smaller than this (in absolute value) is 'estable'.
TREND_EPSILON = 0.01


def trend_label(delta: F.Column, epsilon: float = TREND_EPSILON) -> F.Column:
    return F.when(delta > epsilon, F.lit("sube")).when(delta < -epsilon, F.lit("baja")).otherwise(F.lit("estable"))


def _gold_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_employment(silver_employment(read_table(spark, data_dir, "employment_rows")))


def latest_ranking(gold: DataFrame, variable: str) -> DataFrame:
    """Latest row per city for one variable, ranked by value, with the share of the highest value."""
    latest = (
        gold.filter(F.col("variable") == variable)
        .groupBy("city")
        .agg(F.max_by(F.struct("date", "value"), F.struct("date", "value")).alias("r"))
        .select("city", "r.date", "r.value")
    )
    top = latest.select(F.max("value")).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("city")))
    return latest.select(
        "city", "date", "value",
        rank.alias("rank"),
        F.when(top != 0, F.round(100 * F.col("value") / top, 1)).alias("pct_of_max"),
    )


def latest_unemployment_ranking(gold_employment_rows: DataFrame) -> DataFrame:
    return latest_ranking(gold_employment_rows, "unemployed_registered")


def latest_unemployment_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_unemployment_ranking(_gold_employment(spark, data_dir))


LATEST_UNEMPLOYMENT_RANKING_SQL = f"""
WITH g AS ({GOLD_EMPLOYMENT_SQL}),
latest AS (SELECT city, arg_max(date, date) AS date, arg_max(value, date) AS value
           FROM g WHERE variable = 'unemployed_registered' GROUP BY city)
SELECT city, date, value,
       CAST(row_number() OVER (ORDER BY value DESC, city) AS INTEGER) AS rank,
       CASE WHEN max(value) OVER () <> 0 THEN round(100 * value / max(value) OVER (), 1) END AS pct_of_max
FROM latest
"""


def city_level(gold: DataFrame) -> DataFrame:
    return gold.filter(F.col("district") == "")


def series_points(gold: DataFrame, keys: list[str]) -> DataFrame:
    """One point per series and date: the largest value of that date."""
    return gold.groupBy(*keys, "date").agg(F.max("value").alias("value"))


def series_trend(gold: DataFrame) -> DataFrame:
    """First, previous and latest point of every (city, district, variable) series, deltas and trend label.

    One window over the per-date points, partitioned by series: each partition
    holds one row per date of one series, so its size is bounded by the
    calendar, not by the number of raw rows behind it.
    """
    keys = ["city", "district", "variable"]
    pts = series_points(gold, keys)
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = (
        pts.select(
            *keys, "date", "value",
            F.row_number().over(w).alias("rn"),
            F.lead("value").over(w).alias("prev"),
            F.last("value").over(whole).alias("first_value"),
        )
        .filter(F.col("rn") == 1)
    )
    prev = F.coalesce(F.col("prev"), F.col("value"))
    delta_prev = F.round(F.col("value") - prev, 3)
    return latest.select(
        *keys,
        F.col("date").alias("latest_date"),
        "first_value",
        prev.alias("previous_value"),
        F.col("value").alias("latest_value"),
        F.round(F.col("value") - F.col("first_value"), 3).alias("delta_first"),
        delta_prev.alias("delta_previous"),
        trend_label(delta_prev).alias("trend"),
    )


def align_series(gold: DataFrame) -> DataFrame:
    """City-level series of each variable on the variable's shared date axis, null where a city lacks a date.

    The axis (distinct dates per variable) is joined to the list of cities of
    that variable, held as one array per variable, and exploded; the values are
    then left-joined back. No cartesian product beyond the requested grid.
    """
    pts = series_points(city_level(gold), ["variable", "city"])
    axis = pts.select("variable", "date").distinct()
    cities = pts.groupBy("variable").agg(F.collect_set("city").alias("cities"))
    grid = axis.join(cities, "variable").select("variable", F.explode("cities").alias("city"), "date")
    return grid.join(pts, ["variable", "city", "date"], "left").select("variable", "city", "date", "value")


def minmax_city_profile(gold: DataFrame) -> DataFrame:
    """Latest city value per variable scaled 0-100 across cities; missing pairs score 0.

    The list of all cities is attached with a window over the small
    (city, variable) aggregate, so the Gold rows are read once.
    """
    rows = city_level(gold)
    latest = rows.groupBy("city", "variable").agg(
        F.max_by(F.col("value"), F.struct("date", "value")).alias("value")
    ).select("*", F.collect_set("city").over(Window.partitionBy()).alias("all_cities"))
    stats = latest.groupBy("variable").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("n"),
        F.first("all_cities").alias("all_cities"),
    ).filter(F.col("n") >= 2)
    grid = stats.select("variable", "lo", "hi", F.explode("all_cities").alias("city"))
    scored = grid.join(latest.select("city", "variable", "value"), ["city", "variable"], "left")
    score = (
        F.when(F.col("value").isNull(), F.lit(0.0))
        .when(F.col("hi") == F.col("lo"), F.lit(100.0))
        .otherwise(F.round(100 * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")), 1))
    )
    return scored.select("city", "variable", score.alias("score"))


def coverage_overlap(gold: DataFrame) -> DataFrame:
    """Cities with both accident and employment indicators; comparable when there are at least two."""
    g = gold.groupBy("city").agg(
        F.bool_or(F.col("variable") == "traffic_accidents").alias("acc"),
        F.bool_or(F.col("variable").isin(*EMPLOYMENT_VARIABLES)).alias("emp"),
    ).filter("acc AND emp")
    return g.select("city", (F.count("*").over(Window.partitionBy()) >= 2).alias("comparable"))


def _preference(variable: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(v) for v in INCOME_PREFERENCE]), variable)


def preferred_income_ranking(income_city: DataFrame) -> DataFrame:
    """Per city the most preferred income variable it has, that variable's latest row, ranked by value."""
    rows = city_level(income_city).filter(F.col("variable").isin(*INCOME_PREFERENCE))
    best = rows.groupBy("city").agg(
        F.min_by(F.struct("variable", "date", "value"), F.struct(_preference(F.col("variable")), -F.unix_date("date"))).alias("r")
    ).select("city", "r.variable", "r.date", "r.value")
    rank = F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("city")))
    return best.select("city", "variable", "date", "value", rank.alias("rank"))


def income_gini_pairs(income_city: DataFrame, inequality: DataFrame) -> DataFrame:
    """Each city's preferred income value paired with its Gini index for the same date."""
    income = (
        city_level(income_city).filter(F.col("variable").isin(*INCOME_PREFERENCE))
        .groupBy("city", "date")
        .agg(F.min_by("value", _preference(F.col("variable"))).alias("income"))
    )
    gini = (
        city_level(inequality).filter(F.col("variable") == "gini_inequality")
        .groupBy("city", "date").agg(F.max("value").alias("gini"))
    )
    return income.join(gini, ["city", "date"]).select("city", "date", "income", "gini")


def employment_totals(gold_emp: DataFrame) -> DataFrame:
    return (
        gold_emp.filter(F.col("variable").isin("contracts_registered", "job_seekers"))
        .groupBy("variable", "date").agg(F.sum("value").alias("total"))
    )


def contracts_per_seeker(gold_emp: DataFrame) -> DataFrame:
    """At the latest month with contracts: contracts per job seeker (else per unemployed) per city, ranked."""
    period = gold_emp.filter(F.col("variable") == "contracts_registered").select(F.max("date")).scalar()
    at = gold_emp.filter(F.col("date") == period).groupBy("city").agg(
        F.max(F.when(F.col("variable") == "contracts_registered", F.col("value"))).alias("contracts"),
        F.max(F.when(F.col("variable") == "job_seekers", F.col("value"))).alias("seekers"),
        F.max(F.when(F.col("variable") == "unemployed_registered", F.col("value"))).alias("unemployed"),
    )
    den = F.coalesce(F.col("seekers"), F.col("unemployed"))
    ratios = at.select(
        "city", period.alias("period"), "contracts", den.alias("denominator"),
    ).filter(F.col("contracts").isNotNull() & F.col("denominator").isNotNull() & (F.col("denominator") != 0))
    ratios = ratios.withColumn("ratio", F.round(F.col("contracts") / F.col("denominator"), 3))
    everyone = Window.partitionBy()
    ranked = ratios.select(
        "*",
        F.row_number().over(Window.orderBy(F.col("ratio").desc(), F.col("city"))).alias("rank"),
        F.count("*").over(everyone).alias("_n"),
    )
    return ranked.filter(F.col("_n") >= 2).select("city", "period", "contracts", "denominator", "ratio", "rank")


def recommend_city(gold_emp: DataFrame) -> DataFrame:
    """Best contracts-per-seeker city; without two ratios, the city with most contracts at the latest month."""
    ratio = contracts_per_seeker(gold_emp).filter(F.col("rank") == 1).select(
        "city", F.lit("ratio").alias("basis"), F.col("ratio").alias("score"), F.lit(0).alias("_pref")
    )
    contracts = gold_emp.filter(F.col("variable") == "contracts_registered")
    period = contracts.select(F.max("date")).scalar()
    most = (
        contracts.filter(F.col("date") == period)
        .select("city", F.lit("contracts").alias("basis"), F.col("value").alias("score"), F.lit(1).alias("_pref"))
    )
    both = ratio.unionByName(most)
    pick = Window.orderBy(F.col("_pref"), F.col("score").desc(), F.col("city"))
    return both.select("*", F.row_number().over(pick).alias("_rn")).filter("_rn = 1").select("city", "basis", "score")


def _union_query(fn):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(gold_union(spark, data_dir))

    query.__name__ = f"{fn.__name__}_query"
    query.__doc__ = fn.__doc__
    return query


def _employment_query(fn):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_gold_employment(spark, data_dir))

    query.__name__ = f"{fn.__name__}_query"
    query.__doc__ = fn.__doc__
    return query


series_trend_query = _union_query(series_trend)
align_series_query = _union_query(align_series)
minmax_city_profile_query = _union_query(minmax_city_profile)
coverage_overlap_query = _union_query(coverage_overlap)
employment_totals_query = _employment_query(employment_totals)
contracts_per_seeker_query = _employment_query(contracts_per_seeker)
recommend_city_query = _employment_query(recommend_city)


def preferred_income_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return preferred_income_ranking(gold_income_city(read_table(spark, data_dir, "income_rows")))


def income_gini_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    income = read_table(spark, data_dir, "income_rows")
    return income_gini_pairs(gold_income_city(income), gold_inequality(income))


_G = f"({GOLD_UNION_SQL})"
_PREF = "list_position(['" + "', '".join(INCOME_PREFERENCE) + "'], variable)"

SERIES_TREND_SQL = f"""
WITH p AS (SELECT city, district, variable, date, max(value) AS value FROM {_G} g GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY city, district, variable ORDER BY date DESC) AS rn,
             lead(value) OVER (PARTITION BY city, district, variable ORDER BY date DESC) AS prev,
             first_value(value) OVER (PARTITION BY city, district, variable ORDER BY date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_value
      FROM p)
SELECT city, district, variable, date AS latest_date, first_value, coalesce(prev, value) AS previous_value,
       value AS latest_value, round(value - first_value, 3) AS delta_first,
       round(value - coalesce(prev, value), 3) AS delta_previous,
       CASE WHEN round(value - coalesce(prev, value), 3) > {TREND_EPSILON} THEN 'sube'
            WHEN round(value - coalesce(prev, value), 3) < -{TREND_EPSILON} THEN 'baja' ELSE 'estable' END AS trend
FROM r WHERE rn = 1
"""

ALIGN_SERIES_SQL = f"""
WITH p AS (SELECT variable, city, date, max(value) AS value FROM {_G} g WHERE district = '' GROUP BY 1, 2, 3)
SELECT a.variable, c.city, a.date, p.value
FROM (SELECT DISTINCT variable, date FROM p) a
JOIN (SELECT DISTINCT variable, city FROM p) c ON a.variable = c.variable
LEFT JOIN p ON p.variable = a.variable AND p.city = c.city AND p.date = a.date
"""

MINMAX_CITY_PROFILE_SQL = f"""
WITH r AS (SELECT * FROM {_G} g WHERE district = ''),
l AS (SELECT city, variable, arg_max(value, (date, value)) AS value FROM r GROUP BY 1, 2),
s AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM l GROUP BY 1 HAVING count(*) >= 2)
SELECT c.city, s.variable,
       CASE WHEN l.value IS NULL THEN 0.0 WHEN s.hi = s.lo THEN 100.0
            ELSE round(100 * (l.value - s.lo) / (s.hi - s.lo), 1) END AS score
FROM s CROSS JOIN (SELECT DISTINCT city FROM r) c
LEFT JOIN l ON l.city = c.city AND l.variable = s.variable
"""

COVERAGE_OVERLAP_SQL = f"""
WITH c AS (SELECT city FROM {_G} g GROUP BY city
           HAVING bool_or(variable = 'traffic_accidents')
              AND bool_or(variable IN ('unemployed_registered', 'contracts_registered', 'job_seekers')))
SELECT city, count(*) OVER () >= 2 AS comparable FROM c
"""

PREFERRED_INCOME_RANKING_SQL = f"""
WITH r AS (SELECT * FROM ({GOLD_INCOME_CITY_SQL}) g WHERE district = '' AND {_PREF} > 0),
b AS (SELECT city, arg_min((variable, date, value), ({_PREF}, -(date - DATE '1970-01-01'))) AS x FROM r GROUP BY city)
SELECT city, x[1] AS variable, x[2] AS date, x[3] AS value,
       CAST(row_number() OVER (ORDER BY x[3] DESC, city) AS INTEGER) AS rank FROM b
"""

INCOME_GINI_PAIRS_SQL = f"""
WITH i AS (SELECT city, date, arg_min(value, {_PREF}) AS income FROM ({GOLD_INCOME_CITY_SQL}) g
           WHERE district = '' AND {_PREF} > 0 GROUP BY 1, 2),
q AS (SELECT city, date, max(value) AS gini FROM ({GOLD_INEQUALITY_SQL}) g
      WHERE district = '' AND variable = 'gini_inequality' GROUP BY 1, 2)
SELECT i.city, i.date, i.income, q.gini FROM i JOIN q USING (city, date)
"""

EMPLOYMENT_TOTALS_SQL = f"""
SELECT variable, date, sum(value) AS total FROM ({GOLD_EMPLOYMENT_SQL}) g
WHERE variable IN ('contracts_registered', 'job_seekers') GROUP BY 1, 2
"""

CONTRACTS_PER_SEEKER_SQL = f"""
WITH g AS ({GOLD_EMPLOYMENT_SQL}),
p AS (SELECT max(date) AS period FROM g WHERE variable = 'contracts_registered'),
a AS (SELECT city, max(CASE WHEN variable = 'contracts_registered' THEN value END) AS contracts,
             coalesce(max(CASE WHEN variable = 'job_seekers' THEN value END),
                      max(CASE WHEN variable = 'unemployed_registered' THEN value END)) AS denominator
      FROM g, p WHERE g.date = p.period GROUP BY city),
r AS (SELECT a.city, p.period, contracts, denominator, round(contracts / denominator, 3) AS ratio
      FROM a, p WHERE contracts IS NOT NULL AND denominator IS NOT NULL AND denominator <> 0)
SELECT city, period, contracts, denominator, ratio,
       CAST(row_number() OVER (ORDER BY ratio DESC, city) AS INTEGER) AS rank
FROM r WHERE (SELECT count(*) FROM r) >= 2
"""

RECOMMEND_CITY_SQL = f"""
WITH c AS ({CONTRACTS_PER_SEEKER_SQL}),
g AS ({GOLD_EMPLOYMENT_SQL}),
m AS (SELECT city, value FROM g WHERE variable = 'contracts_registered'
      AND date = (SELECT max(date) FROM g WHERE variable = 'contracts_registered')),
x AS (SELECT city, 'ratio' AS basis, ratio AS score, 0 AS pref FROM c WHERE rank = 1
      UNION ALL SELECT city, 'contracts', value, 1 FROM m)
SELECT city, basis, score FROM x ORDER BY pref, score DESC, city LIMIT 1
"""


MUNICIPAL_INCOME_VARIABLES = INCOME_PREFERENCE


def income_source_fallback(municipal_income: DataFrame, national_income: DataFrame) -> DataFrame:
    """Income series per city: the municipal series where the city has any, else the national one."""
    municipal = city_level(municipal_income).filter(F.col("variable").isin(*MUNICIPAL_INCOME_VARIABLES))
    national = national_income.join(municipal.select("city").distinct(), "city", "left_anti")
    cols = ["city", "variable", "date", "value", "source"]
    return municipal.select(*cols).unionByName(national.select(*cols))


def income_source_fallback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from indicia.operators.national import gold_national, silver_national_tables

    national = gold_national(silver_national_tables(read_table(spark, data_dir, "indicator_table_rows")))
    national_income = national.filter(F.col("variable").startswith("net_income"))
    return income_source_fallback(gold_income_city(read_table(spark, data_dir, "income_rows")), national_income)
