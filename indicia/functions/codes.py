"""Municipality and district codes, yes/no flags.

Codes arrive as ``08019``, ``8019``, ``8019.0``, ``08019 Barcelona`` or with
padding. Municipality codes are five digits and district codes two; both are
kept as text so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicia.functions.text import col_of, fold

# Accepted spellings of yes and no in the census flag columns (compared folded).
YES_WORDS = ("si", "s", "1", "true", "yes")
NO_WORDS = ("no", "n", "0", "false")


def without_float_tail(c: Column) -> Column:
    """Trimmed text without the '.0' of a code that was once read as a number."""
    return F.regexp_replace(F.trim(c), r"\.0$", "")


def municipality_code(c: Column | str) -> Column:
    """First run of five digits, else all digits zero-filled to five, else ''."""
    t = without_float_tail(col_of(c))
    run = F.regexp_extract(t, r"([0-9]{5})", 1)
    digits = F.regexp_replace(t, r"[^0-9]", "")
    padded = F.when(F.length(digits) >= 5, digits).otherwise(F.lpad(digits, 5, "0"))
    return (
        F.when(t.isNull(), F.lit(""))
        .when(run != "", run)
        .when(digits != "", padded)
        .otherwise(F.lit(""))
    )


def district_code(c: Column | str) -> Column:
    """Two-character district code; '0', '00', blank and null give ''."""
    t = without_float_tail(col_of(c))
    padded = F.when(F.length(t) < 2, F.lpad(t, 2, "0")).otherwise(t)
    return F.when(t.isNull() | (t == "") | padded.isin("00"), F.lit("")).otherwise(padded)


def parse_flag(c: Column | str) -> Column:
    """Three-valued flag: true, false or null."""
    f = F.trim(fold(c))
    return F.when(f.isin(*YES_WORDS), F.lit(True)).when(f.isin(*NO_WORDS), F.lit(False))


def has_digit(c: Column | str) -> Column:
    return F.coalesce(col_of(c).rlike(r"[0-9]"), F.lit(False))


# DuckDB spellings.

def sql_municipality_code(expr: str) -> str:
    t = f"regexp_replace(trim({expr}), '\\.0$', '')"
    run = f"regexp_extract({t}, '([0-9]{{5}})', 1)"
    digits = f"regexp_replace({t}, '[^0-9]', '', 'g')"
    return (
        f"(CASE WHEN {expr} IS NULL THEN '' WHEN {run} <> '' THEN {run} "
        f"WHEN {digits} <> '' THEN (CASE WHEN length({digits}) >= 5 THEN {digits} ELSE lpad({digits}, 5, '0') END) "
        f"ELSE '' END)"
    )


def sql_district_code(expr: str) -> str:
    t = f"regexp_replace(trim({expr}), '\\.0$', '')"
    padded = f"(CASE WHEN length({t}) < 2 THEN lpad({t}, 2, '0') ELSE {t} END)"
    return f"(CASE WHEN {expr} IS NULL OR {t} = '' OR {padded} = '00' THEN '' ELSE {padded} END)"
