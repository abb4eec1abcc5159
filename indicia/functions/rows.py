"""Telling whole rows apart without carrying all their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_MARKS = ("_mark1", "_mark2")


def row_marks(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of all ``columns``, alike only in rows that are alike in each of them.

    Removing repeated rows by these shuffles 16 bytes a row instead of every
    column. A null leaves a hash as it is, so each column's nullness is hashed too.
    """
    nulls = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(i), *columns, *nulls).alias(mark) for i, mark in enumerate(ROW_MARKS)]
