"""Landed files and web pages checked against plain-Python readings of the same bytes."""

import csv
import io
import re

from indicia.sources import landed


def _decode(b: bytes) -> str:
    try:
        return b.decode("utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return b.decode("latin-1")


def _dialect(lines):
    def has(s):
        return s is not None and any(d in s for d in ";,|\t")

    h = 1 if len(lines) > 1 and not has(lines[0]) and has(lines[1]) else 0
    header = lines[h] if lines else ""
    counts = [header.count(d) for d in landed.DELIMITERS]
    return h, landed.DELIMITERS[counts.index(max(counts))]


def test_read_csv_mixed_matches_python_csv(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    got = {(r.file_id, r.row_number, r.column): r.value for r in landed.read_csv_mixed(files).collect()}
    heads = {(r.file_id, r.position): r.name for r in landed.normalize_headers(files).collect()}
    want = {}
    for f in files.collect():
        if not f.path.lower().endswith(".csv"):
            continue
        lines = re.split(r"\r?\n", _decode(bytes(f.content)))
        if lines and lines[-1] == "":
            lines = lines[:-1]
        if not lines:
            continue
        h, d = _dialect(lines)
        header = next(csv.reader([lines[h]], delimiter=d))
        names = [heads[(f.file_id, i + 1)] for i in range(len(header))]
        body = [ln for ln in lines[h + 1:] if ln != ""]
        for n, fields in enumerate(csv.reader(io.StringIO("\n".join(body)), delimiter=d), 1):
            for i, name in enumerate(names):
                want[(f.file_id, n, name)] = fields[i] if i < len(fields) else ""
    assert got == want


def test_normalize_headers_examples(spark):
    # Made-up header row with accents, a currency sign, a repeat and a symbol-only name.
    content = "Código Municipio;Import €;Total;total;%\n1;2;3;4;5\n".encode("utf-8")
    df = spark.createDataFrame([(1, "x/a.csv", "s", "src", content)], "file_id long, path string, scope string, source string, content binary")
    df = df.withColumn("landed_at", df.file_id.cast("timestamp"))
    names = [r.name for r in landed.normalize_headers(df).orderBy("position").collect()]
    assert names == ["codigo_municipio", "import_eur", "total", "total_1", "column"]


def test_inventory_counts_lines(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    inv = {r.file_id: r for r in landed.bronze_inventory(files).collect()}
    for f in files.collect():
        r = inv[f.file_id]
        assert r.bytes == len(bytes(f.content))
        if r.extension == "csv":
            lines = re.split(r"\r?\n", _decode(bytes(f.content)))
            if lines and lines[-1] == "":
                lines = lines[:-1]
            h, d = _dialect(lines) if lines else (0, ";")
            assert r.data_lines == max(len(lines) - h - 1, 0)
            if lines:
                assert r.delimiter == d
        else:
            assert r.encoding is None and r.data_lines is None
