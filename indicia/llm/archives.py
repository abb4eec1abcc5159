"""Web pages written as WARC archives in which every payload is stored once, and read back.

Spark's text source writes and reads the records: a row is a record, and the
line separator is what stands between two of them. So archives can be of any
size, on any store that Spark reaches, and no task holds more than a record.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import renamed, written
from indicia.session import work_path
from indicia.sources.tables import read_table

END = "\r\n"
#: The profile of revisits whose payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 as 32 upper-case base-32 characters: every 5 hexadecimal digits make 4 of them."""
    digits = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(id, digest, original) of the records that revisit another: those whose payload a record with a larger id has too.

    ``headers`` holds id, digest and n_bytes. Payloads below ``least_bytes``
    are never revisited. The originals are found by partial aggregation and
    written, so that the join's sides are both dealt out by digest alone and
    Spark can split a digest that very many records share.
    """
    long = headers.where((F.col("n_bytes") >= least_bytes) & F.col("id").isNotNull())
    originals = written(long.groupBy("digest").agg(F.max("id").alias("original"), F.min("id").alias("least")).where("least < original").drop("least"), "payload-originals")
    return long.join(originals, "digest").where("id < original").select("id", "digest", "original")


def _first_line(archive_id: str) -> str:
    """What every record of a set of archives begins with. No payload can hold it, since the id is drawn when the set is written."""
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{END}"


def _record(archive_id: str, kind: str, payload: Column, *more: Column) -> Column:
    """A record's text: fresh headers, then the HTTP headers and, for a response, the payload."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "), F.col("n_bytes").cast("string"), F.lit(END * 2))
    name = lambda key: F.concat(F.lit(f"<urn:page:{archive_id}:"), F.url_encode(key.cast("string")), F.lit(">"))
    headers = F.concat_ws(
        END,
        F.lit(f"WARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        *(F.concat(F.lit("WARC-Refers-To: "), name(original)) for original in more),
        *(F.lit(f"WARC-Profile: {SAME_PAYLOAD}") for _ in more),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(payload)).cast("string")),
    )
    return F.concat(F.lit(_first_line(archive_id)), headers, F.lit(END * 2), http, payload).alias("value")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> str:
    """Write one record per row below ``path``, a new folder, and return the id of this set of archives.

    Of the rows with equal payloads of at least ``least_bytes`` bytes, that
    with the largest id is stored as a response; the others become revisit
    records that name it. Shorter payloads are all responses. A null payload
    is an empty one and a null url is left out. Rows without an id, and rows
    that repeat both id and payload of the response, are responses too. An
    empty table gives archives without records. White space and control
    characters in urls become %20; other columns are not read.

    The files are compressed as a whole and end in .txt.gz, the text source's name for them.
    """
    archive_id = str(uuid.uuid4())
    rows = renamed(pages, id=id_col, url=url_col, payload=payload_col).withColumn("payload", F.coalesce(F.col("payload").cast("string"), F.lit("")))
    rows = rows.select("*", F.octet_length("payload").alias("n_bytes"), base32_sha1(F.col("payload")).alias("digest"))
    headers = written(rows.drop("payload"), "page-headers")
    revisits = written(resolve_revisits(headers, least_bytes).distinct(), "page-revisits")
    responses = rows.join(revisits, ["id", "digest"], "left_anti").select(_record(archive_id, "response", F.col("payload")))
    again = headers.join(revisits, ["id", "digest"]).select(_record(archive_id, "revisit", F.lit(""), F.col("original")))
    responses.union(again).write.option("lineSep", END * 2).option("compression", "gzip").text(path)
    return archive_id


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of a set of archives: id, url, record_type, digest, refers_to, n_bytes and payload.

    Ids are text. n_bytes is the length of the full payload, which a revisit
    record states too; its own payload is null. A record that is shorter than
    its headers say, or whose payload has another digest, is an error.
    """
    lines = spark.read.option("lineSep", _first_line(archive_id)).text(path).where("value != ''")
    parts = lines.select("value", F.substring_index("value", END * 2, 1).alias("head"))
    parts = parts.select(F.str_to_map("head", F.lit(END), F.lit(": ")).alias("warc"), F.col("value").cast("binary").alias("bytes"), (F.octet_length("head") + 5).alias("at"))
    parts = parts.withColumn("block", F.substring("bytes", F.col("at"), F.col("warc")["Content-Length"].cast("int"))).drop("bytes", "at")
    parts = parts.withColumn("http", F.substring_index(F.col("block").cast("string"), END * 2, 1))
    named = lambda field: F.url_decode(F.regexp_extract(F.col("warc")[field], f"^<urn:page:{archive_id}:(.*)>$", 1))
    records = parts.select(
        F.when(F.col("warc")["WARC-Record-ID"].startswith("<urn:page:"), named("WARC-Record-ID")).alias("id"),
        F.col("warc")["WARC-Target-URI"].alias("url"),
        F.col("warc")["WARC-Type"].alias("record_type"),
        F.substring_index(F.col("warc")["WARC-Payload-Digest"], ":", -1).alias("digest"),
        named("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long").alias("n_bytes"),
        F.when(F.col("warc")["WARC-Type"] == "response", F.substring("block", F.octet_length("http") + 5, F.octet_length("block"))).alias("payload"),
    )
    whole = F.col("payload").isNull() | ((F.octet_length("payload") == F.col("n_bytes")) & (base32_sha1(F.col("payload")) == F.col("digest")))
    return records.withColumn("digest", F.when(whole, F.col("digest")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), F.coalesce("id", F.lit("without an id"))))))


def with_payloads(records: DataFrame) -> DataFrame:
    """The records, revisits with the payload of the response that they name."""
    originals = records.where("record_type = 'response'").select(F.col("id").alias("refers_to"), F.col("payload").alias("original")).dropDuplicates(["refers_to"])
    return records.join(originals, "refers_to", "left").withColumn("payload", F.coalesce("payload", "original")).select(records.columns)


def archives_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every web page is stored in archives that hold each payload once."""
    path = work_path(spark, "archives", uuid.uuid4().hex)
    archive_id = write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, archive_id).select(
        F.col("id").cast("long").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
