"""Conversation memory of the citizen assistant: compacted recent history per conversation.

The last turns are picked with ``row_number`` over each conversation and a
``<= 8`` filter, which Spark turns into a group limit applied before the
shuffle, so a very long conversation only ships eight rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.sources.tables import read_table

RECENT_TURNS = 8
TURN_CHARS = 1200
KEPT_ROLES = ("user", "assistant")


def conversation_context(turns: DataFrame, recent: int = RECENT_TURNS, chars: int = TURN_CHARS) -> DataFrame:
    role = F.lower(F.trim("role"))
    last = Window.partitionBy("conversation_id").orderBy(F.col("turn").desc(), F.col("message_id").desc())
    recent_rows = (
        turns.select("conversation_id", "turn", "message_id", "role", "text", F.row_number().over(last).alias("rn"))
        .filter(F.col("rn") <= recent)
        .select("conversation_id", "turn", "message_id", role.alias("r"), F.substring(F.trim("text"), 1, chars).alias("t"))
    )
    kept = recent_rows.filter(F.col("r").isin(*KEPT_ROLES) & (F.coalesce(F.col("t"), F.lit("")) != ""))
    history = kept.groupBy("conversation_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("turn", "message_id", F.concat_ws(": ", "r", "t").alias("line")))),
                lambda x: x["line"],
            ),
            "\n",
        ).alias("history"),
        F.count("*").cast("int").alias("kept_turns"),
    )
    users = turns.filter(role == "user")
    by_last = Window.partitionBy("conversation_id").orderBy(F.col("turn").desc(), F.col("message_id").desc())
    last_two = (
        users.select("conversation_id", "turn", "message_id", "text", F.row_number().over(by_last).alias("urn"))
        .filter(F.col("urn") <= 2)
        .groupBy("conversation_id")
        .agg(F.max(F.when(F.col("urn") == 2, F.col("text"))).alias("previous_question"))
    )
    first = users.groupBy("conversation_id").agg(
        F.min_by("text", F.struct("turn", "message_id")).alias("first_question")
    )
    ids = turns.select("conversation_id").distinct()
    return (
        ids.join(history, "conversation_id", "left")
        .join(first, "conversation_id", "left")
        .join(last_two, "conversation_id", "left")
        .select(
            "conversation_id",
            F.coalesce("history", F.lit("")).alias("history"),
            "first_question",
            "previous_question",
            F.coalesce("kept_turns", F.lit(0)).alias("kept_turns"),
        )
    )


def conversation_context_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_context(read_table(spark, data_dir, "chat_turns"))


CONVERSATION_CONTEXT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY turn DESC, message_id DESC) AS rn FROM chat_turns),
k AS (SELECT conversation_id, turn, message_id, lower(trim(role)) AS r, substr(trim(text), 1, {TURN_CHARS}) AS t
      FROM r WHERE rn <= {RECENT_TURNS}),
h AS (SELECT conversation_id, string_agg(r || ': ' || t, chr(10) ORDER BY turn, message_id) AS history,
             CAST(count(*) AS INTEGER) AS kept_turns
      FROM k WHERE r IN ('user', 'assistant') AND coalesce(t, '') <> '' GROUP BY conversation_id),
u AS (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY turn DESC, message_id DESC) AS urn
      FROM chat_turns WHERE lower(trim(role)) = 'user'),
f AS (SELECT conversation_id, arg_min(text, (turn, message_id)) AS first_question FROM u GROUP BY conversation_id),
p AS (SELECT conversation_id, max(CASE WHEN urn = 2 THEN text END) AS previous_question FROM u GROUP BY conversation_id)
SELECT i.conversation_id, coalesce(h.history, '') AS history, f.first_question, p.previous_question,
       coalesce(h.kept_turns, 0) AS kept_turns
FROM (SELECT DISTINCT conversation_id FROM chat_turns) i
LEFT JOIN h USING (conversation_id) LEFT JOIN f USING (conversation_id) LEFT JOIN p USING (conversation_id)
"""
