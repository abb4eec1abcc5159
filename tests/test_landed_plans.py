"""Landed files published and staged over several runs."""

import datetime as dt
import tempfile
from pathlib import Path

from indicia.plans.landed import publish_changed_files, stage_files
from indicia.sources import landed

LANDED = "file_id long, path string, source string, landed_at timestamp, content binary"


def landings(spark, *rows):
    """Made-up landings (id, path, content), a minute apart."""
    return spark.createDataFrame([(i, p, "s", dt.datetime(2024, 1, 1, 0, i), c) for i, p, c in rows], LANDED).repartition(3)


def published(folder):
    top = Path(folder) / "files"
    return {str(p.relative_to(top)): p.read_bytes() for p in top.rglob("*") if p.is_file()}


def test_only_changed_files_are_copied(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = lambda *rows: tuple(publish_changed_files(spark, landings(spark, *rows), out).first())
    first = [(1, "a/x.csv", b"old"), (2, "a/x.csv", b"new"), (3, "b/y é.json", b"{}"), (4, "../../z", b""), (5, "b/same", b"new")]
    assert run(*first) == (4, 4, 0, 8)
    want = {"a/x.csv": b"new", "b/y é.json": b"{}", "z": b"", "b/same": b"new"}
    assert published(out) == want
    for name in want:  # a copy that is made again would come back
        (Path(out) / "files" / name).write_bytes(b"seen")
    assert run(*first) == (4, 0, 4, 0)
    assert set(published(out).values()) == {b"seen"}
    assert run(*first, (6, "b/y é.json", b"[1]"), (7, "c", b"c")) == (5, 2, 3, 4)
    assert published(out) == dict.fromkeys(want, b"seen") | {"b/y é.json": b"[1]", "c": b"c"}
    assert run((8, "c", b"c")) == (1, 0, 1, 0)
    assert run(*first) == (4, 1, 3, 2), "the older content of a path is a change again"
    assert run() == (0, 0, 0, 0)


def test_skipped_lines_are_reported_and_kept(spark):
    files = landings(spark, (1, "x.csv", b"a;b\nold;1\n"), (2, "x.csv", b'a;b\n"1;2";3\n"broken;4\n\n5\n'), (3, "y.csv", b"a;b\n"), (4, "z.json", b"{}"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        records, report = stage_files(spark, files, out)
        assert sorted((r.file_id, r.row_number, r.record_json) for r in records.collect()) == [(2, 1, '{"a":"1;2","b":"3"}'), (2, 3, '{"a":"5","b":""}')]
        assert [tuple(r) for r in report.collect()] == [(2, "x.csv", 2, 1)]
    assert stage_files(spark, files.limit(0), f"{out}/empty")[0].count() == 0
    assert [r.line for r in spark.read.parquet(*map(str, Path(out).glob("records/v00000002_*"))).where("skipped = 'true'").collect()] == ['"broken;4']


def test_lines_with_very_many_quotes(spark):
    quoted = ";".join(['"a;""b"'] * 250_000)
    cells = landed.read_csv_mixed(landings(spark, (1, "x.csv", f'k;v;w\n{quoted}\n"{"x;" * 500_000}";2;\n'.encode())))
    assert sorted((r.row_number, r.column, r.value[:8], len(r.value)) for r in cells.collect()) == [
        (1, "k", 'a;"b', 4), (1, "v", 'a;"b', 4), (1, "w", 'a;"b', 4), (2, "k", "x;x;x;x;", 1_000_000), (2, "v", "2", 1), (2, "w", "", 0)]


def test_large_files_are_read_by_several_tasks(spark, monkeypatch):
    files = landings(spark, (1, "x.csv", b"title\na;b\n" + b"".join(b"%d;%d\n" % (i, -i) for i in range(100))), (2, "y.csv", b"a\n"), (3, "z.csv", b"a;b\n1;2"))
    whole = sorted(map(tuple, landed.read_csv_mixed(files).collect()))
    monkeypatch.setattr(landed, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(landed, "CHUNK_LINES", 7)
    lines = landed.csv_data_lines(landed.csv_files(files))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small chunks are not put together again
    assert lines.where("file_id = 1").selectExpr("spark_partition_id() AS p").distinct().count() > 1
    assert sorted(map(tuple, landed.read_csv_mixed(files).collect())) == whole and len(whole) == 202
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
