"""The target cities and how raw municipality texts resolve to them.

Cities are a parameter: every function takes an optional list of
``(code, name)`` pairs and defaults to the seven cities the service covers.
Because the list is small and fixed per run, resolution is a literal map
lookup or a short CASE chain inside the projection: no join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicia.functions.codes import municipality_code, sql_municipality_code, without_float_tail
from indicia.functions.text import col_of, fold, worked_out_once

# Target municipalities: INE municipality code and the canonical city name.
TARGET_CITIES: tuple[tuple[str, str], ...] = (
    ("08019", "Barcelona"),
    ("28079", "Madrid"),
    ("46250", "Valencia"),
    ("41091", "Sevilla"),
    ("48020", "Bilbao"),
    ("29067", "Malaga"),
    ("50297", "Zaragoza"),
)

Cities = Sequence[tuple[str, str]]


def _code_map(cities: Cities) -> Column:
    return F.create_map(*[F.lit(x) for pair in cities for x in pair])


def city_by_code(code: Column, cities: Cities = TARGET_CITIES) -> Column:
    """Canonical city for a normalised five-digit code, or null."""
    return F.try_element_at(_code_map(cities), code)


def city_by_province(code: Column, cities: Cities = TARGET_CITIES) -> Column:
    """City whose province (first two code digits) matches a two-digit province code, or null."""
    m = F.create_map(*[F.lit(x) for code_, name in cities for x in (code_[:2], name)])
    return F.try_element_at(m, code)


def city_by_name(text: Column | str, cities: Cities = TARGET_CITIES) -> Column:
    """City whose folded name equals the trimmed, folded text, or null."""
    m = F.create_map(*[F.lit(x) for _, name in cities for x in (name.lower(), name)])
    return F.try_element_at(m, F.trim(fold(text)))


def city_containing_name(text: Column | str, cities: Cities = TARGET_CITIES) -> Column:
    """First city, in list order, whose folded name occurs in the folded text, or null."""

    def first(folded: Column) -> Column:
        return F.coalesce(*[F.when(F.instr(folded, name.lower()) > 0, F.lit(name)) for _, name in cities], F.lit(None).cast("string"))

    return worked_out_once(fold(text), first)


def city_of_path(path: Column | str, cities: Cities = TARGET_CITIES) -> Column:
    """City that is a whole '/' segment of the path, else the first whose name occurs in it, or null."""
    folders = F.split(fold(path), "/")
    whole = F.coalesce(*[F.when(F.array_contains(folders, name.lower()), F.lit(name)) for _, name in cities])
    return F.coalesce(whole, city_containing_name(path, cities))


def city_from_municipio(text: Column | str, cities: Cities = TARGET_CITIES) -> Column:
    """City of a raw municipality cell: by its code when it has digits, else the first whose name it contains; '' otherwise.

    Most cells begin with the five-digit code, which is then taken as it stands.
    """
    t = col_of(text)
    city = (
        F.when(t.rlike("^[0-9]{5}"), city_by_code(F.substring(t, 1, 5), cities))
        .when(without_float_tail(t).rlike("[0-9]"), city_by_code(municipality_code(t), cities))
        .otherwise(city_containing_name(t, cities))
    )
    return F.coalesce(city, F.lit(""))


def resolve_city(text: Column | str, cities: Cities = TARGET_CITIES) -> Column:
    """Code match, else exact folded name, else first contained name; '' otherwise."""
    t = col_of(text)
    return F.coalesce(
        city_by_code(municipality_code(t), cities),
        city_by_name(t, cities),
        city_containing_name(t, cities),
        F.lit(""),
    )


# DuckDB spellings.

def sql_city_by_code(code_sql: str, cities: Cities = TARGET_CITIES) -> str:
    whens = " ".join(f"WHEN '{c}' THEN '{n}'" for c, n in cities)
    return f"(CASE {code_sql} {whens} END)"


def sql_city_by_name(expr: str, cities: Cities = TARGET_CITIES) -> str:
    whens = " ".join(f"WHEN '{n.lower()}' THEN '{n}'" for _, n in cities)
    return f"(CASE trim(strip_accents(lower({expr}))) {whens} END)"


def sql_city_containing_name(expr: str, cities: Cities = TARGET_CITIES) -> str:
    whens = " ".join(f"WHEN strpos(strip_accents(lower({expr})), '{n.lower()}') > 0 THEN '{n}'" for _, n in cities)
    return f"(CASE {whens} END)"


def sql_city_from_municipio(expr: str, cities: Cities = TARGET_CITIES) -> str:
    code = sql_municipality_code(expr)
    return (
        f"coalesce(CASE WHEN {code} <> '' THEN {sql_city_by_code(code, cities)} "
        f"ELSE {sql_city_containing_name(expr, cities)} END, '')"
    )


def sql_resolve_city(expr: str, cities: Cities = TARGET_CITIES) -> str:
    return (
        f"coalesce({sql_city_by_code(sql_municipality_code(expr), cities)}, "
        f"{sql_city_by_name(expr, cities)}, {sql_city_containing_name(expr, cities)}, '')"
    )
