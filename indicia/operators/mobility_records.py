"""Counts of mobility records per city and file, and of public-bike users by gender and age."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions.cities import city_of_path
from indicia.functions.periods import first_year, year_start
from indicia.functions.rows import row_marks
from indicia.functions.text import blank_to_null
from indicia.sources.tables import read_table


def placed_files(tables: list[DataFrame]) -> DataFrame:
    """The source files whose path names a city and a year.

    The condition needs the number of a file's rows, so that Spark tests each
    path once and not again for every row.
    """
    files = reduce(DataFrame.unionByName, [t.groupBy("source_file").agg(F.count("*").alias("n")) for t in tables])
    named = F.when(F.col("n") > 0, city_of_path("source_file").isNotNull() & first_year("source_file").isNotNull())
    return files.where(named).select("source_file").distinct()


def gold_mobility_records(tables: list[DataFrame]) -> DataFrame:
    """Distinct rows per source file over all tables, for files whose path names a city and a year."""
    files = F.broadcast(placed_files(tables))
    once = [t.join(files, "source_file", "left_semi").select("source_file", *row_marks(t.columns)).distinct() for t in tables]
    counts = reduce(DataFrame.unionByName, [t.groupBy("source_file").agg(F.count("*").alias("n")) for t in once])
    rows = counts.groupBy("source_file").agg(F.sum("n").cast("double").alias("value"))
    return rows.select(
        city_of_path("source_file").alias("city"), F.lit("").alias("district"), F.lit("mobility_resources_records").alias("variable"), "value",
        year_start(first_year("source_file")).alias("date"), F.lit("Municipal Open Data").alias("source"), F.lit(5).alias("quality_score"),
        F.lit("mobility").alias("category"), F.lit("records").alias("unit"), "source_file",
    )


def observations_bike_users(raw: DataFrame) -> DataFrame:
    """Distinct user rows with an age, counted per city, file, gender and age; users of several files count in each."""
    aged = raw.distinct().where(blank_to_null("edad").isNotNull() & (F.lower(F.trim("edad")) != "nan"))
    counts = aged.groupBy("source_file", F.coalesce(blank_to_null("genero"), F.lit("")).alias("genero"), "edad").agg(F.count("*").alias("value"))
    year = first_year("source_file")
    return counts.select(
        city_of_path("source_file").alias("city"), "source_file", "genero", "edad",
        F.coalesce(F.concat(year, F.lit("-01-01")), F.lit("")).alias("period"), F.lit("Usuarios bicicleta publica").alias("variable"),
        F.concat(F.lit("Usuarios por genero/edad: "), "genero", F.lit(" "), "edad").alias("metric"), "value", F.lit("users").alias("unit"),
        F.lit("mobility").alias("category"), F.lit("city_demographic_group").alias("granularity"), F.lit("media").alias("quality"),
        F.lit("silver").alias("layer"), F.lit("Municipal Open Data").alias("source"),
    ).where("city IS NOT NULL")


def gold_mobility_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_mobility_records([read_table(spark, data_dir, t) for t in ("accident_records", "bike_readings", "bike_user_rows")])


def observations_bike_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations_bike_users(read_table(spark, data_dir, "bike_user_rows"))
