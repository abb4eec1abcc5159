"""Checks and revision history of statistical series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.functions.numbers import parse_decimal_number
from indicia.functions.text import blank_to_null, fold_search
from indicia.sources.landed import flatten_series_json
from indicia.sources.tables import read_table

#: A name that differs from the usual one in a larger share of its letters is another name, not another spelling.
SPELLING_SHARE = 0.25
#: A word of the keys counts if the names of this share of the series that have it in their key hold it too.
WORD_SHARE = 0.5


def series_snapshot_checks(rows: DataFrame) -> DataFrame:
    """Per stored series: its usual name, its latest reading, and warnings if the names contradict each other or the key.

    The usual name is the one that most readings carry, case, accents and
    padding aside. A reading under another series' usual name, or under a name
    unlike the usual one, was stored in the wrong place. A key contradicts its
    series if the usual name lacks a word of the key that other series with
    this word do name, such as 'paro' in a key for inactive people. Names are
    compared once for each different name, not for each reading.
    """
    key = ["clave_config", "cod"]
    named = rows.distinct().withColumn("name", blank_to_null(fold_search("nombre")))
    names = named.where("name IS NOT NULL").groupBy(*key, "name").agg(F.count("*").alias("n"), F.min(F.trim("nombre")).alias("shown"))
    usual = names.groupBy(*key).agg(F.max_by(F.struct("name", "shown"), F.struct("n", "name")).alias("u")).select(*key, F.col("u.name").alias("usual"), F.col("u.shown").alias("series_name"))

    owners = usual.groupBy(F.col("usual").alias("name")).agg(F.lit(True).alias("owned"))
    compared = names.join(usual, key).where("name <> usual").join(owners, "name", "left")
    unlike = F.levenshtein("name", "usual") > SPELLING_SHARE * F.greatest(F.length("name"), F.length("usual"))
    swapped = compared.groupBy(*key).agg(F.coalesce(F.sum(F.when(F.col("owned") | unlike, F.col("n"))), F.lit(0)).alias("misplaced"))

    words = usual.select(*key, "usual", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("clave_config"), F.lit("[a-z]+"), 0))).alias("word"))
    words = words.withColumn("named", F.array_contains(F.split("usual", r"[^\p{L}\p{N}]+"), F.col("word")))
    telling = words.groupBy("word").agg(F.avg(F.col("named").cast("int")).alias("share")).where(F.col("share") >= WORD_SHARE)
    missing = words.where(~F.col("named")).join(telling, "word", "left_semi").groupBy(*key).agg(F.array_sort(F.collect_set("word")).alias("missing"))

    moment = F.timestamp_millis(F.trim("fecha").try_cast("long"))
    latest = named.select(*key, moment.alias("at"), parse_decimal_number("valor").alias("value"), "extraido_en").groupBy(*key).agg(
        F.count("*").alias("readings"), F.max("at").alias("latest_at"), F.max_by("value", F.struct("at", "extraido_en", "value")).alias("latest_value"))
    warnings = F.array_compact(F.array(
        F.when(F.col("missing").isNotNull(), F.concat(F.lit("name lacks "), F.array_join("missing", ", "))),
        F.when(F.col("misplaced") > 0, F.format_string("%d readings of another series", "misplaced"))))
    checked = latest.join(usual, key, "left").join(swapped, key, "left").join(missing, key, "left").withColumn("warnings", warnings)
    return checked.select(*key, "series_name", "readings", "latest_at", "latest_value", F.coalesce("misplaced", F.lit(0)).alias("misplaced"), "warnings",
                          F.when(F.size("warnings") > 0, F.lit("baja")).otherwise(F.lit("media")).alias("quality"))


def series_revisions(files: DataFrame) -> DataFrame:
    """Every value that a data point has had over the landings of its file, and how long it held.

    A point is a series' period in one path. A landing that lacks the point or
    repeats its value starts no version. If a landing holds a point several
    times, its highest value counts.
    """
    point = ["path", "series_code", "period"]
    points = flatten_series_json(files).where("series_code IS NOT NULL AND period IS NOT NULL").groupBy("file_id", "series_code", "period").agg(F.max("value").alias("value"))
    landed = points.join(files.select("file_id", "path", "landed_at"), "file_id")
    order = Window.partitionBy(*point).orderBy("landed_at", "file_id")
    started = landed.select("*", F.row_number().over(order).alias("k"), F.lag("value").over(order).alias("before")).where("k = 1 OR NOT (value <=> before)")
    return started.select(
        *point, F.row_number().over(order).alias("version"), "value", F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"), (F.col("value") - F.lag("value").over(order)).alias("change"))


def series_snapshot_checks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_snapshot_checks(read_table(spark, data_dir, "configured_series_rows"))


def series_revisions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_revisions(read_table(spark, data_dir, "landed_files"))
