"""Archives against a plain reading of the same pages."""

import base64
import gzip
import hashlib
import uuid
from pathlib import Path

from indicia.llm.archives import read_archives, with_payloads, write_archives
from indicia.session import work_path

# Made-up pages: copies, a page that quotes an archive, other scripts, line ends at the end, ids that repeat.
QUOTED = "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:0>\r\n\r\nWARC/1.1\r\n\r\n"
PAGES = [(1, "http://a/1", "same"), (7, "http://a/7", "same"), (3, "http://a/ 3\r\nWARC-Type: x", "same"), (2, None, None), (4, "http://b", ""), (5, "http://b", QUOTED),
         (6, "http://c", "漢字 é\r\n\r\n"), (8, "http://d", "long " * 300_000), (9, "http://d", "long " * 300_000), (None, "http://e", "same"), (10, "http://f", "twice"), (10, "http://f", "twice"),
         (11, "http://g", "id"), (11, "http://g", "other"), (12, "http://g", "id")]


def written_pages(spark, rows, **options):
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string").repartition(4)
    path = work_path(spark, "archive-tests", uuid.uuid4().hex)
    return path, read_archives(spark, path, write_archives(pages, path, **options))


def expected(rows, least=0):
    for key, _, text in rows:
        payload = (text or "").encode()
        same = [k for k, _, t in rows if k is not None and (t or "").encode() == payload]
        revisit = key is not None and len(payload) >= least and key < max(same)
        yield str(key), len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", str(max(same)) if revisit else None, payload


def test_records_are_those_of_a_plain_reading(spark):
    for least in (0, 5):
        _, records = written_pages(spark, PAGES, least_bytes=least)
        got = [(str(r.id), r.n_bytes, r.digest, r.record_type, r.refers_to, bytes(r.payload)) for r in with_payloads(records).collect()]
        assert sorted(got, key=str) == sorted(expected(PAGES, least), key=str)


def test_payloads_are_stored_once(spark):
    path, records = written_pages(spark, PAGES)
    stored = b"".join(gzip.open(f).read() for f in sorted(Path(path.removeprefix("file:")).glob("*.gz")))
    assert stored.count(b"long " * 300_000) == 1 and stored.count(b"WARC-Type: re") == len(PAGES)
    assert {r.url for r in records.where("id = 3").collect()} == {"http://a/%203%20%20WARC-Type:%20x"}


def test_empty_table(spark):
    assert written_pages(spark, [])[1].count() == 0
