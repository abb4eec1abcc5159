"""Spanish-locale number text to double.

Statistics and municipal files write numbers as ``1.234,56``, ``1,234.56``,
``12345,67 €``, ``<5`` or placeholders such as ``..``. The rules:

* blank and the placeholders below are missing;
* a leading ``<`` is dropped (``<5`` is 5);
* every character except digits, ``.``, ``,`` and ``-`` is removed;
* with both marks present the later one is the decimal mark;
* commas without dots are decimal commas;
* several dots are thousands separators, and so is one dot with 1-3 digits
  before it and exactly 3 after it (``1.234`` is 1234, ``0.123`` is 123);
* any other single dot is a decimal point.

``legacy`` mode is a stricter parser for older files: only ``€``, ``%``
and spaces are stripped, a lone comma is decimal and a lone dot stays decimal;
``<5`` and multi-dot numbers are missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicia.functions.text import col_of

# Cell texts that mean "no value" in the statistics files (compared lower-cased).
MISSING_NUMBER_WORDS = ("nan", "n/a", "n.d.", "nd", "..", ":", "-")


# Whole-cell pattern (on the lower-cased text) of the blank and placeholder cells.
MISSING_NUMBER_PATTERN = r"^\s*(|nan|n/a|n\.d\.|nd|\.\.|:|-)\s*$"

# A lone dot that separates thousands: 1-3 digits before it, exactly 3 after.
THOUSANDS_DOT_PATTERN = r"^-*[0-9][0-9-]{0,2}\.[0-9-]{3}$"


def parse_locale_number(c: Column | str) -> Column:
    """Double value of a locale number text; null when missing or unparseable.

    Written as one filtered value and three ``translate`` branches so the
    expression stays small enough for whole-stage code generation.
    """
    c = col_of(c)
    d = F.regexp_replace(c, r"[^0-9.,\-]", "")
    normalised = (
        F.when(d.rlike(r",[^.]*$"), F.translate(d, ",.", "."))      # comma is the later (or only) mark
        .when(d.contains(","), F.translate(d, ",", ""))              # dot is the later mark
        .when(d.rlike(r"\..*\.") | d.rlike(THOUSANDS_DOT_PATTERN), F.translate(d, ".", ""))
        .otherwise(d)
    )
    return F.when(~F.lower(c).rlike(MISSING_NUMBER_PATTERN), normalised.try_cast("double"))


def parse_legacy_number(c: Column | str) -> Column:
    """Older, stricter parser: strip currency, percent and spaces; comma is decimal."""
    t = F.regexp_replace(col_of(c), r"[€%\s]", "")
    t = F.when(F.instr(t, ",") > 0, F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))).otherwise(t)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.cast("double"))


def parse_decimal_number(c: Column | str) -> Column:
    """A number whose only mark is the decimal one; with both marks the later is, and the other marks thousands.

    For prices, where ``1.234`` means a little over one. Spaces, currency and percent signs are dropped.
    """
    t = F.regexp_replace(col_of(c), r"[\s\u00a0€%]", "")
    plain = F.when(t.rlike(r",[^.]*$"), F.translate(t, ",.", ".")).otherwise(F.translate(t, ",", ""))
    return F.when(plain.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), plain.try_cast("double"))


def sql_locale_number(expr: str) -> str:
    """The same rules in DuckDB SQL."""
    d = f"regexp_replace({expr}, '[^0-9.,\\-]', '', 'g')"
    norm = (
        f"(CASE WHEN regexp_matches({d}, ',[^.]*$') THEN translate({d}, ',.', '.') "
        f"WHEN strpos({d}, ',') > 0 THEN translate({d}, ',', '') "
        f"WHEN regexp_matches({d}, '\\..*\\.') OR regexp_matches({d}, '{THOUSANDS_DOT_PATTERN}') THEN translate({d}, '.', '') "
        f"ELSE {d} END)"
    )
    return (
        f"(CASE WHEN {expr} IS NULL OR regexp_matches(lower({expr}), '{MISSING_NUMBER_PATTERN}') THEN NULL "
        f"WHEN {norm} IN ('', '-', '.') THEN NULL ELSE TRY_CAST({norm} AS DOUBLE) END)"
    )
