"""Runs of lines that repeat earlier text, found with a suffix array over line numbers and deleted.

DataFrame functions only. Lines get ordered numbers, and prefix doubling sorts
the suffixes by their first 2, 4, 8, ... lines: the number of twice as many
lines comes from sorting the pairs of numbers that lie side by side. Only
lines that occur again take part, and the sorting stops at the depth that a
run of the wanted length needs. Suffixes that share their first n lines form
one interval of the suffix array; two overlapping numbers name it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.llm.common import written
from indicia.sources.tables import read_table

#: Shorter repeated runs, such as licence lines and headings, stay.
LEAST_WORDS = 50
#: A letter of the scripts that are written without spaces.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
#: One such letter with the marks and signs around it, or a run of other characters without white space.
WORD = rf"\p{{P}}*+[\p{{L}}&&[{UNSPACED}]][\p{{M}}\p{{P}}]*+|[\S&&[\P{{L}}[^{UNSPACED}]]]++"

#: Where these scripts lie, with some others; lines without such characters are counted by the plain pattern, which is much faster.
MAYBE_UNSPACED = r"[\x{E00}-\x{1FFF}\x{2E80}-\x{10FFFF}]"


def _words(line: Column) -> Column:
    """How many words the line has; each letter of a script without spaces is one."""
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(MAYBE_UNSPACED)
    return F.when(unspaced, F.regexp_count(line, F.lit(WORD))).otherwise(F.regexp_count(line, F.lit(r"\S+")))


def _numbered(values: DataFrame, *columns: str) -> DataFrame:
    """The combinations that occur more than once, with numbers in their order.

    The sort deals them out by range, so numbers that grow within and between partitions keep the order.
    """
    again = values.groupBy(*columns).count().where("count > 1").orderBy(*columns)
    return written(again.select(*columns, F.monotonically_increasing_id().alias("number")), "line-numbers")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: pos counts these lines, at counts all of them."""
    parts = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"), _words(line).alias("words")))
    lines = docs.select("id", "row_key", F.posexplode(F.filter(parts, lambda p: p["words"] > 0)).alias("pos", "part"))
    line = F.col("part.line")
    return lines.select("id", "row_key", "pos", "part.at", F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("other_hash"), "part.words")


def _windows(lines: DataFrame, least_words: int) -> DataFrame:
    """The shortest run of at least ``least_words`` from each line on, and the one up to each line.

    A longer run with its lines in these is covered by them, so no others are
    needed. Words are counted along each unbroken row of repeated lines. The
    place where a count is reached is found in one pass, by sorting counts and
    wanted counts together.
    """
    by_pos = Window.partitionBy("row_key").orderBy("pos")
    rows = lines.withColumn("stretch", F.col("pos") - F.row_number().over(by_pos))
    rows = rows.withColumn("after", F.sum("words").over(Window.partitionBy("row_key", "stretch").orderBy("pos")))
    rows = rows.select("id", "row_key", "stretch", F.struct("pos", "at").alias("line"), "after", (F.col("after") - F.col("words")).alias("before"))

    def reach(place: Column, wanted: Column, falling: bool) -> DataFrame:
        key = F.explode(F.array(F.struct(place.alias("words"), F.lit(0).alias("asks")), F.struct(wanted.alias("words"), F.lit(1).alias("asks"))))
        order = [F.desc("key.words") if falling else F.asc("key.words"), F.asc("key.asks")]
        seen = F.last(F.when(F.col("key.asks") == 0, F.col("line")), ignorenulls=True).over(Window.partitionBy("row_key", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("key", key).withColumn("other", seen).where("key.asks = 1 AND other IS NOT NULL")

    onward = reach(F.col("after"), F.col("before") + least_words, True).select("id", "row_key", F.col("line").alias("first"), F.col("other").alias("last"))
    back = reach(F.col("before"), F.col("after") - least_words, False).select("id", "row_key", F.col("other").alias("first"), F.col("line").alias("last"))
    return onward.union(back).distinct().withColumn("n", F.col("last.pos") - F.col("first.pos") + 1)


def _ranks(numbers: DataFrame, deepest: int) -> DataFrame:
    """(row_key, pos, depth, rank): the suffix's place by its first ``depth`` lines, for 1, 2, 4, ... up to ``deepest``."""
    level = numbers.select("row_key", "pos", F.lit(1).alias("depth"), F.col("number").alias("rank"))
    every, depth = level, 1
    while 2 * depth <= deepest:
        ahead = Window.partitionBy("row_key").orderBy("pos").rangeBetween(depth, depth)
        pairs = level.select("row_key", "pos", "rank", F.first("rank").over(ahead).alias("next")).where("next IS NOT NULL")
        depth *= 2
        level = pairs.join(_numbered(pairs, "rank", "next"), ["rank", "next"]).select("row_key", "pos", F.lit(depth).alias("depth"), F.col("number").alias("rank"))
        level = written(level, "line-ranks")
        every = every.union(level)
    return every


def later_copies(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row_key, begin, end): the first and last line of every stretch that repeats earlier text.

    ``docs`` has id, text and row_key. Earlier means by id, then by line. The
    first copy of every run always stays.
    """
    lines = written(_lines(docs), "lines")
    known = lines.join(_numbered(lines, "hash", "other_hash"), ["hash", "other_hash"]).select("id", "row_key", "pos", "at", "words", "number")
    known = written(known.dropDuplicates(["row_key", "pos"]), "repeated-lines")
    windows = written(_windows(known, least_words), "line-windows")
    deepest = windows.agg(F.max("n")).first()[0] or 0
    placed = windows.withColumn("depth", F.expr("shiftleft(1, length(bin(n)) - 1)"))  # the largest power of two up to n
    ranks = _ranks(known, deepest)
    head = ranks.select("row_key", F.col("pos").alias("from"), "depth", F.col("rank").alias("head"))
    tail = ranks.select("row_key", F.col("pos").alias("to"), "depth", F.col("rank").alias("tail"))
    placed = placed.withColumn("from", F.col("first.pos")).withColumn("to", F.col("last.pos") - F.col("depth") + 1)
    interval = ["n", "head", "tail"]
    placed = placed.join(head, ["row_key", "from", "depth"]).join(tail, ["row_key", "to", "depth"])
    placed = placed.withColumn("start", F.struct(F.col("id").isNotNull(), "id", "row_key", "from"))
    kept = placed.groupBy(*interval).agg(F.min("start").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    later = placed.join(kept, interval).where("start <> kept").select("row_key", "first", "last")
    before = Window.partitionBy("row_key").orderBy("first.pos", "last.pos")
    reached = F.max("last.pos").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first.pos") <= reached + 1, 0).otherwise(1)
    stretches = later.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy("row_key", "stretch").agg(F.min("first.at").alias("begin"), F.max("last.at").alias("end")).drop("stretch")


def delete_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, all their columns kept, without the runs of lines that repeat earlier text.

    A run counts from ``least_words`` words on. Only whole lines are compared:
    a repeated passage that begins or ends inside a longer line is found only
    as far as its whole lines make a run. Blank lines neither break nor
    make a run; those inside a deleted one go with it. A text of which nothing
    is left becomes empty, a null text stays null, and texts without repeats
    stay as they are. Rows with the same id and text count as one document and
    are treated alike.
    """
    row_key = F.xxhash64(id_col, text_col)
    cuts = later_copies(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key.alias("row_key")), least_words)
    cuts = cuts.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("cuts"))
    rows = docs.select(F.struct("*").alias("row"), row_key.alias("row_key")).join(cuts, "row_key", "left")
    begins = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c["end"] + 1))
    ends = F.concat(F.transform("cuts", lambda c: c["begin"]), F.array(F.size("lines")))
    left = F.flatten(F.zip_with(begins, ends, lambda b, e: F.slice("lines", b + 1, e - b)))
    rows = rows.withColumn("lines", F.when(F.col("cuts").isNotNull(), F.split(F.col("row")[text_col], "\n")))
    text = F.when(F.col("cuts").isNull(), F.col("row")[text_col]).otherwise(F.array_join(left, "\n"))
    return rows.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    return delete_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
