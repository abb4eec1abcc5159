"""Period texts to typed dates.

A period cell may be ``2023``, ``Año 2021``, ``2023M05``, ``202305``,
``2021-01-01`` or ``05/2023``. Months become the first day of the month and
years the first of January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicia.functions.text import col_of

YEAR_PATTERN = r"(19[0-9]{2}|20[0-9]{2})"


def first_year(c: Column | str) -> Column:
    """First 19xx/20xx run as an int, or null."""
    y = F.regexp_extract(col_of(c), YEAR_PATTERN, 1)
    return F.when(y != "", y.cast("int"))


def year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def month_from_digits(c: Column | str) -> Column:
    """First day of the month given by the first six digits (yyyyMM) of the text.

    Null when there are fewer than six digits, the year is outside 1900-2099 or
    the month outside 1-12.
    """
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    y = F.substring(digits, 1, 4).try_cast("int")
    m = F.substring(digits, 5, 2).try_cast("int")
    ok = (F.length(digits) >= 6) & y.between(1900, 2099) & m.between(1, 12)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def normalize_period(c: Column | str) -> tuple[Column, Column]:
    """(date, grain): a month when the text holds a valid yyyyMM, else a year, else nulls."""
    month = month_from_digits(c)
    year = first_year(c)
    date = F.coalesce(month, F.when(year.isNotNull(), year_start(year)))
    grain = F.when(month.isNotNull(), F.lit("month")).when(year.isNotNull(), F.lit("year"))
    return date, grain


DAY_FIRST_PATTERN = r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:\s|$)"


def day_first_date(c: Column | str) -> Column:
    """Date of a day-first text such as ``5/3/2023`` or ``05/03/2023 0:00:00``; null if impossible."""
    parts = F.split(F.regexp_extract(col_of(c), DAY_FIRST_PATTERN, 1), "/")
    return F.array_join(F.reverse(parts), "-").try_cast("date")


def ymd_date(y: Column, m: Column, d: Column) -> Column:
    """Date from year, month and day texts; null when any is missing, not a number or the date is impossible."""
    parts = F.concat_ws("-", F.trim(y), F.trim(m), F.trim(d))
    return F.when(parts.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), parts.try_cast("date"))


# DuckDB spellings.

def sql_first_year(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '(19[0-9]{{2}}|20[0-9]{{2}})', 1), '') AS INTEGER)"


def sql_month_from_digits(expr: str) -> str:
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    y = f"TRY_CAST(substr({digits}, 1, 4) AS INTEGER)"
    m = f"TRY_CAST(substr({digits}, 5, 2) AS INTEGER)"
    return (
        f"(CASE WHEN length({digits}) >= 6 AND {y} BETWEEN 1900 AND 2099 AND {m} BETWEEN 1 AND 12 "
        f"THEN make_date({y}, {m}, 1) END)"
    )
