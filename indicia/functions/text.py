"""Text cleaning expressions: accent folding, blanks, mojibake repair.

Everything here returns a Spark Column built from built-in functions, so it
never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mean "missing" when they are the whole (trimmed, lower-cased) cell.
PLACEHOLDER_WORDS = ("nan", "none", "null")

# Letters whose UTF-8 bytes, when read as Latin-1, produce the mojibake seen in
# the municipal files ("Ã³" instead of "ó").
MOJIBAKE_LETTERS = "áéíóúñçÁÉÓÑ"


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters (U+00C0..U+017F) and their plain lower-case base letter."""
    src, dst = [], []
    for cp in range(0xC0, 0x180):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

MOJIBAKE_PAIRS = tuple((ch.encode("utf-8").decode("latin-1"), ch) for ch in MOJIBAKE_LETTERS)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim any white space (tabs and newlines too), not only blanks."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def worked_out_once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the value of ``c``, which is worked out once per row however often ``use`` names it.

    A filter repeats its input expressions at every mention, so a costly one
    with several mentions would otherwise dominate the scan.
    """
    return F.get(F.transform(F.array(c), use), F.lit(0))


def fold(c: Column | str) -> Column:
    """Lower case without accents or diacritics ('Málaga' -> 'malaga')."""
    return F.translate(F.lower(col_of(c)), ACCENTED, UNACCENTED)


def fold_search(c: Column | str) -> Column:
    """Folded text with white-space runs collapsed to one space and trimmed."""
    return F.trim(F.regexp_replace(fold(c), r"\s+", " "))


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(strip_ws(c) != "", c)


def fix_mojibake(c: Column | str) -> Column:
    """Replace UTF-8-read-as-Latin-1 sequences by the intended letter."""
    out = col_of(c)
    for bad, good in MOJIBAKE_PAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def clean_cell(c: Column | str) -> Column:
    """Trim, repair mojibake and blank the placeholder words of one text cell."""
    fixed = fix_mojibake(F.trim(col_of(c)))
    low = F.lower(fixed)
    return F.when((fixed == "") | low.isin(*PLACEHOLDER_WORDS), F.lit(None).cast("string")).otherwise(fixed)


def capitalize(c: Column | str) -> Column:
    """First letter upper case, the rest lower case ('malaga' -> 'Malaga')."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def path_segment(c: Column | str, index: int) -> Column:
    """The index-th (0-based) '/'-separated segment of a path, or null."""
    return F.get(F.split(col_of(c), "/"), index)


def file_name(c: Column | str) -> Column:
    return F.regexp_extract(col_of(c), r"([^/]*)$", 1)


def extension(c: Column | str) -> Column:
    """Lower-cased text after the last '.' of the file name; '' when none."""
    name = file_name(c)
    return F.lower(F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit("")))


# DuckDB spellings of the same rules, used by the SQL statements that state
# what a query must return.

def sql_fold(expr: str) -> str:
    return f"strip_accents(lower({expr}))"


def sql_clean_cell(expr: str) -> str:
    fixed = f"trim({expr})"
    for bad, good in MOJIBAKE_PAIRS:
        bad_sql = " || ".join(f"chr({ord(ch)})" for ch in bad)
        fixed = f"replace({fixed}, {bad_sql}, '{good}')"
    return f"CASE WHEN {fixed} = '' OR lower({fixed}) IN ('nan','none','null') THEN NULL ELSE {fixed} END"
