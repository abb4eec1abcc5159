"""Search for very many terms in very many texts."""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that one automaton holds, and texts that it reads.
TERMS_AT_ONCE, TEXTS_AT_ONCE = 100_000, 20_000


def _found(texts: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
    """(id, term) for each text and each term in it; one pass over a text finds them all."""
    automaton = ahocorasick.Automaton()
    for term in terms["term"]:
        automaton.add_word(term, term)
    automaton.make_automaton()
    pairs = [(i, term) for i, text in zip(texts["id"], texts["text"]) for term in {t for _, t in automaton.iter(text)}] if len(terms) else []
    return pd.DataFrame(pairs, columns=["id", "term"])


def terms_in_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, term) for every term of ``terms`` that occurs anywhere in a text of ``texts`` (id, text).

    Blocks of terms meet blocks of texts, so a task holds one block of each
    however many there are. Null texts and null or empty terms match nothing.
    """
    texts, terms = texts.where("text IS NOT NULL"), terms.select("term").where("term <> ''").distinct()
    text_blocks, term_blocks = -(-texts.count() // TEXTS_AT_ONCE) or 1, -(-terms.count() // TERMS_AT_ONCE) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = texts.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(text_blocks)).cast("int").alias("a"), every(term_blocks).alias("b"))
    right = terms.select("term", F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int").alias("b"), every(text_blocks).alias("a"))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_found, "id long, term string")
