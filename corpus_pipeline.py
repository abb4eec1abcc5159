"""Raw documents to packed training sequences, one written table after each stage.

Every stage is a function of (spark, docs, data_dir) and returns documents
with their columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import tokenizer_file, written
from indicia.llm.language import keep_identified, learn
from indicia.llm.line_dedup import delete_repeated_lines
from indicia.llm.packing import packed_documents
from indicia.llm.shingle_join import drop_near_copies
from indicia.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a letter or a recognisable language go; mixed ones stay, and those without a label get one.

    A null text goes, and an empty table stays empty.
    """
    return keep_identified(docs, learn(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document holds go, and with them documents that hold nothing else.

    Of equal documents the first by id stays. ``n_chars``, if there is one, counts what is left.
    """
    left = delete_repeated_lines(docs).where(r"text RLIKE '\\S'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays, the first by id; texts without words have no copies."""
    return drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packed_documents(docs, tokenizer_file(None, "byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
