"""Landed raw files: decoding, CSV dialect sniffing, cells, headers, JSON payloads.

``landed_files`` holds one row per landing with the file bytes in ``content``.
Everything is decided per file with column expressions on that row (encoding,
header line, delimiter) and then spread into lines and cells with
``posexplode``, so files are processed in parallel across tasks and the cell
rows are distributed by the next shuffle.

Dialect rules:

* decoding: UTF-8 (a leading BOM removed) when the bytes are valid UTF-8,
  else ISO-8859-1;
* header line: the first line, unless it holds no delimiter while the second
  does (a title row), then the second;
* delimiter: of ``;`` ``,`` ``|`` and tab, the one occurring most often in the
  header line, ties in that order;
* fields follow standard double-quote quoting; lines end with CRLF or LF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.functions.text import extension, fold
from indicia.sources.tables import read_table

DELIMITERS = (";", ",", "|", "\t")
INVENTORY_COLUMNS = 80
UTF8_BOM = "\ufeff"

# Stands for a delimiter outside quotes; this code point is reserved for such internal use and no text holds it.
_FIELD_END = "\ufdd0"

# Lines of a larger file are dealt out in chunks of CHUNK_LINES, so that one file does not keep one task busy.
LARGE_FILE_BYTES = 32 << 20
CHUNK_LINES = 50_000


def decoded_text(content: Column) -> Column:
    as_utf8 = F.regexp_replace(F.decode(content, "UTF-8"), "^" + UTF8_BOM, "")
    return F.when(F.is_valid_utf8(content.cast("string")), as_utf8).otherwise(F.decode(content, "ISO-8859-1"))


def encoding_name(content: Column) -> Column:
    bom = F.substring(content, 1, 3) == F.unhex(F.lit("EFBBBF"))
    return (
        F.when(~F.is_valid_utf8(content.cast("string")), F.lit("latin1"))
        .when(bom, F.lit("utf-8-sig"))
        .otherwise(F.lit("utf-8"))
    )


def split_lines(text: Column) -> Column:
    """Lines of a text (CRLF or LF); a final empty line is dropped."""
    parts = F.split(text, r"\r?\n")
    return F.when(F.get(parts, F.size(parts) - 1) == "", F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))).otherwise(parts)


def _count(line: Column, ch: str) -> Column:
    return F.coalesce(F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit(""))), F.lit(0))


def _has_delimiter(line: Column) -> Column:
    return F.coalesce(line.rlike("[;,|\t]"), F.lit(False))


def header_index(lines: Column) -> Column:
    """0-based index of the header line within the lines."""
    first, second = F.get(lines, 0), F.get(lines, 1)
    return F.when(~_has_delimiter(first) & _has_delimiter(second), F.lit(1)).otherwise(F.lit(0))


def sniff_delimiter(header: Column) -> Column:
    counts = [(_count(header, d), d) for d in DELIMITERS]
    best = F.greatest(*[c for c, _ in counts])
    out = F.lit(DELIMITERS[-1])
    for c, d in reversed(counts):
        out = F.when(c == best, F.lit(d)).otherwise(out)
    return out


def split_fields(line: Column, delimiter: Column) -> Column:
    """Fields of one CSV line with quotes removed and doubled quotes unescaped.

    Cut at the quotes, a line's parts lie outside and inside of quotes in
    turn. Delimiters in the outer parts end a field.
    """
    parts = F.transform(F.split(line, '"'), lambda part, k: F.when(k % 2 == 0, F.replace(part, delimiter, F.lit(_FIELD_END))).otherwise(part))
    return F.transform(
        F.split(F.array_join(parts, '"'), _FIELD_END),
        lambda f: F.when(f.rlike(r'^\s*".*"\s*$'), F.replace(F.regexp_extract(f, r'^\s*"(.*)"\s*$', 1), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def normalize_name(name: Column) -> Column:
    """Safe lower-case column name: accents removed, '€' as 'eur', other runs as '_', 'column' when empty."""
    t = F.replace(fold(F.trim(name)), F.lit("€"), F.lit("eur"))
    t = F.regexp_replace(F.regexp_replace(t, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return F.when(t == "", F.lit("column")).otherwise(t)


def number_repeats(names: Column) -> Column:
    """Names made different in header order: one that is taken gets the first free of '_1', '_2', ..."""

    def free(taken: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(1), F.size(taken)), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        return F.when(F.array_contains(taken, name), F.get(F.array_except(numbered, taken), F.lit(0))).otherwise(name)

    return F.aggregate(names, F.array().cast("array<string>"), lambda taken, name: F.concat(taken, F.array(free(taken, name))))


def is_csv(path: Column) -> Column:
    return F.lower(path).endswith(".csv")


def csv_files(files: DataFrame) -> DataFrame:
    """One row per landed CSV: lines, header position, raw header fields, names and delimiter."""
    text = decoded_text(F.col("content"))
    d = files.filter(is_csv(F.col("path"))).select(
        "file_id", "path", "source", "landed_at", (F.length("content") >= LARGE_FILE_BYTES).alias("large"), split_lines(text).alias("lines"),
    )
    d = d.select("*", header_index(F.col("lines")).alias("h"))
    d = d.select("*", F.get(F.col("lines"), F.col("h")).alias("header"))
    d = d.select("*", sniff_delimiter(F.col("header")).alias("delimiter"))
    d = d.select("*", split_fields(F.col("header"), F.col("delimiter")).alias("fields"))
    return d.select("*", number_repeats(F.transform("fields", normalize_name)).alias("names"))


def bronze_inventory(files: DataFrame) -> DataFrame:
    """Per landed file: scope, source, extension, bytes; for CSV files encoding, delimiter, columns, data lines.

    Built in stages (text, lines, header, delimiter, fields) so each step is
    computed once per file instead of once per output column.
    """
    d = files.select(
        "file_id", "path", "scope", "source", extension(F.col("path")).alias("extension"),
        F.length("content").cast("long").alias("bytes"),
        F.when(is_csv(F.col("path")), encoding_name(F.col("content"))).alias("encoding"),
        F.when(is_csv(F.col("path")), split_lines(decoded_text(F.col("content")))).alias("lines"),
    )
    d = d.select("*", header_index(F.col("lines")).alias("h"))
    d = d.select("*", F.get(F.col("lines"), F.col("h")).alias("header"))
    d = d.select("*", sniff_delimiter(F.col("header")).alias("delim"))
    d = d.select("*", split_fields(F.col("header"), F.col("delim")).alias("fields"))
    has_lines = F.size("lines") > 0
    return d.select(
        "file_id", "path", "scope", "source", "extension", "bytes", "encoding",
        F.when(has_lines, F.col("delim")).alias("delimiter"),
        F.when(has_lines, F.array_join(F.slice("fields", 1, INVENTORY_COLUMNS), "|")).alias("columns"),
        F.when(F.col("lines").isNotNull(), F.greatest(F.size("lines") - F.col("h") - 1, F.lit(0)).cast("long")).alias("data_lines"),
    )


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Files, bytes and CSV lines by (scope, source, extension) with subtotals and a grand total (one rollup)."""
    level = F.lit(3) - F.grouping("scope") - F.grouping("source") - F.grouping("extension")
    g = inventory.rollup("scope", "source", "extension").agg(
        F.count("*").alias("files"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("long").alias("csv_lines"),
        level.cast("int").alias("level"),
    )
    return g.select("scope", "source", "extension", "level", "files", "bytes", "csv_lines")


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per header field of each landed CSV: raw name and normalised name."""
    c = csv_files(files).filter(F.size("lines") > 0)
    z = c.select("file_id", F.posexplode(F.arrays_zip(F.col("fields").alias("raw"), F.col("names").alias("name"))).alias("pos", "f"))
    return z.select("file_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("f.raw").alias("raw_name"), F.col("f.name").alias("name"))


def csv_data_lines(c: DataFrame) -> DataFrame:
    """(file, 1-based data line number, line) for the non-empty lines after the header.

    The lines of large files go to other tasks in chunks; those of other files stay where they are read.
    """
    kept = [x for x in c.columns if x not in ("lines", "large")]
    body = c.select(*kept, "large", F.filter(F.slice("lines", F.col("h") + 2, 1 << 30), lambda l: l != "").alias("body"))
    small = body.where(~F.col("large")).select(*kept, F.lit(0).alias("first"), "body")
    starts = F.when(F.size("body") > 0, F.sequence(F.lit(0), F.size("body") - 1, F.lit(CHUNK_LINES)))
    chunks = body.where("large").select(*kept, "body", F.explode(starts).alias("first"))
    large = chunks.select(*kept, "first", F.slice("body", F.col("first") + 1, CHUNK_LINES).alias("body")).repartition("file_id", "first")
    lines = small.unionByName(large).select(*kept, "first", F.posexplode("body").alias("i", "line"))
    return lines.withColumn("row_number", (F.col("first") + F.col("i") + 1).cast("long")).drop("first")


def read_csv_mixed(files: DataFrame) -> DataFrame:
    """Every landed CSV as cells: (file, data line, normalised header column, field text)."""
    lines = csv_data_lines(csv_files(files))
    vals = lines.select(
        "file_id", "row_number", "names",
        split_fields(F.col("line"), F.col("delimiter")).alias("vals"),
    )
    cells = vals.select(
        "file_id", "row_number",
        F.inline(F.transform(
            F.sequence(F.lit(1), F.size("names")),
            lambda k: F.struct(
                F.get(F.col("names"), k - 1).alias("column"),
                F.coalesce(F.get(F.col("vals"), k - 1), F.lit("")).alias("value"),
            ),
        )),
    )
    return cells


def balanced_quotes(line: Column) -> Column:
    return (_count(line, '"') % 2) == 0


def staged_lines(files: DataFrame) -> DataFrame:
    """Lines of the newest landing of each CSV path, with provenance.

    record_json is an object of all header columns. A line whose quotes do not
    balance is ``skipped``: it has no record, and its text stands in ``line``.
    """
    newest = files.filter(is_csv(F.col("path"))).groupBy("path").agg(
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    )
    chosen = files.join(newest, ["path", "file_id"], "left_semi")
    lines = csv_data_lines(csv_files(chosen)).withColumn("skipped", ~balanced_quotes(F.col("line")))
    vals = split_fields(F.col("line"), F.col("delimiter"))
    record = F.to_json(
        F.map_from_arrays(F.col("names"), F.transform(F.sequence(F.lit(1), F.size("names")), lambda k: F.coalesce(F.get(vals, k - 1), F.lit("")))),
    )
    return lines.select("file_id", "path", "source", "landed_at", "row_number", F.when(~F.col("skipped"), record).alias("record_json"),
                        F.when(F.col("skipped"), F.col("line")).alias("line"), "skipped")


def stage_raw_records(files: DataFrame) -> DataFrame:
    """Rows of the newest landing of each CSV path as JSON objects of all header columns, with provenance."""
    return staged_lines(files).where(~F.col("skipped")).drop("line", "skipped")


#: Kind of landed CSV: where its files lie and the columns (normalised) that its cleaning needs.
FILE_KINDS = {
    "employment": ("/sepe/", ("codigo_mes", "codigo_municipio", "municipio")),
    "municipal_income": ("/municipal/", ("any", "nom_districte", "seccio_censal", "import_euros")),
    "bike_usage": ("/municipal/", ("datetime", "bikesinusage")),
}


def landed_load_report(files: DataFrame, kinds: dict[str, tuple[str, tuple[str, ...]]] = FILE_KINDS) -> DataFrame:
    """Per CSV path (newest landing): its kind, status, rows that can be loaded, and a note.

    ``SKIPPED_SCHEMA`` names the columns that the header lacks; a file counts
    as the kind of its folder that it lacks least of. ``ERROR`` is a file that
    is no CSV text: it holds zero bytes, or its header's quotes don't balance.
    ``EMPTY`` has no line behind the header. One bad file stops no other.
    """
    newest = files.groupBy("path").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    c = csv_files(files.join(newest, ["path", "file_id"], "left_semi"))

    def fit(kind: str, folder: str, needed: tuple[str, ...]) -> Column:
        missing = F.array_sort(F.array_except(F.array(*map(F.lit, needed)), "names"))
        return F.when(F.instr("path", folder) > 0, F.struct(F.size(missing).alias("lacks"), F.lit(kind).alias("kind"), missing.alias("missing")))

    fits = F.array_compact(F.array(*[fit(kind, *spec) for kind, spec in kinds.items()]))
    body = F.filter(F.slice("lines", F.col("h") + 2, 1 << 30), lambda line: line != "")
    zeros = F.exists("lines", lambda line: F.instr(line, "\0") > 0)
    c = c.select("path", F.coalesce("header", F.lit("")).alias("header"), F.array_min(fits).alias("fit"), zeros.alias("zeros"),
                 F.size(body).alias("read"), F.size(F.filter(body, balanced_quotes)).alias("kept"))
    status = (
        F.when(F.col("zeros") | ~balanced_quotes(F.col("header")), "ERROR").when(F.col("header") == "", "EMPTY")
        .when(F.col("fit.lacks") > 0, "SKIPPED_SCHEMA").when(F.col("kept") == 0, "EMPTY").otherwise("OK"))
    note = (
        F.when(F.col("status") == "ERROR", "not readable as CSV text")
        .when(F.col("status") == "SKIPPED_SCHEMA", F.concat(F.lit("missing columns: "), F.array_join("fit.missing", ", ")))
        .otherwise(F.format_string("%d lines read", "read")))
    return c.withColumn("status", status).select(
        F.coalesce("fit.kind", F.lit("other")).alias("table_name"), F.col("path").alias("source_file"), "status",
        F.when(F.col("status") == "OK", F.col("kept")).otherwise(0).cast("long").alias("rows_kept"), note.alias("note"))


SERIES_SCHEMA = "data ARRAY<STRUCT<COD: STRING, Nombre: STRING, Data: ARRAY<STRUCT<Fecha: STRING, Valor: DOUBLE>>>>"


def is_json(path: Column) -> Column:
    return F.lower(path).endswith(".json")


def flatten_series_json(files: DataFrame) -> DataFrame:
    """One observation row per data point of the statistical series JSON payloads."""
    j = files.filter(is_json(F.col("path"))).select(
        "file_id", F.from_json(decoded_text(F.col("content")), SERIES_SCHEMA).alias("j")
    )
    series = j.select("file_id", F.explode("j.data").alias("s"))
    points = series.select("file_id", "s.COD", "s.Nombre", F.explode("s.Data").alias("p"))
    ms = F.when(F.col("p.Fecha").rlike(r"^\s*-?[0-9]+\s*$"), F.trim("p.Fecha").try_cast("long"))
    return points.select(
        "file_id",
        F.col("COD").alias("series_code"),
        F.col("Nombre").alias("series_name"),
        F.when(F.instr(F.col("Nombre"), "Total Nacional") > 0, F.lit("Total Nacional")).otherwise(F.lit("España")).alias("geo"),
        F.timestamp_millis(ms).alias("period"),
        F.col("p.Valor").alias("value"),
    )


RECORD_KEYS = ("data", "result", "results", "items", "features")


def profile_json_shapes(files: DataFrame) -> DataFrame:
    """Per landed JSON file: parses, record count, nested observation count and first sorted keys."""
    text = decoded_text(F.col("content"))
    j = files.filter(is_json(F.col("path"))).select("file_id", text.alias("t"))
    parsed = F.try_parse_json("t").isNotNull() & (F.trim("t") != "")
    arrays = [F.get_json_object("t", f"$.{k}") for k in RECORD_KEYS]
    first_array = F.coalesce(*[F.when(F.json_array_length(a).isNotNull(), a) for a in arrays])
    records = F.coalesce(F.json_array_length(first_array), F.lit(0)).cast("long")
    recs = F.from_json(first_array, "ARRAY<STRUCT<Data: ARRAY<STRING>>>")
    observations = F.coalesce(
        F.aggregate(recs, F.lit(0).cast("long"), lambda acc, r: acc + F.coalesce(F.size(r["Data"]), F.lit(0)).cast("long")),
        F.lit(0).cast("long"),
    )
    keys = F.array_join(F.slice(F.array_sort(F.json_object_keys("t")), 1, 20), ",")
    return j.select(
        "file_id",
        parsed.alias("parsed"),
        F.when(parsed, records).alias("records"),
        F.when(parsed, observations).alias("observations"),
        F.when(parsed, F.coalesce(keys, F.lit(""))).alias("top_keys"),
    )


def changed_file_detection(files: DataFrame) -> DataFrame:
    """Per landing: content hash and whether it is new, unchanged or changed since the path's previous landing.

    Hashes are computed before the shuffle, so only (path, time, id, hash,
    bytes) rows move; the window then runs over one path's landing history.
    """
    h = files.select(
        "file_id", "path", "landed_at",
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.length("content").cast("long").alias("bytes"),
    )
    prev = F.lag("sha256").over(Window.partitionBy("path").orderBy("landed_at", "file_id"))
    status = F.when(prev.isNull(), F.lit("new")).when(prev == F.col("sha256"), F.lit("unchanged")).otherwise(F.lit("changed"))
    return h.select("file_id", "path", "sha256", status.alias("status"), "bytes")


# Dataset families by keyword, first match wins; words are matched in the
# folded path and header line of each landed municipal file. The last word of
# the income and mobility lists only occurs in headers (income and bike files).
FAMILY_KEYWORDS = (
    ("income", ("renda", "renta", "income", "import_eur")),
    ("demography", ("poblacion", "demografic", "demograf")),
    ("mobility", ("trafic", "transit", "bizi", "bicic", "acciden", "bikesinusage")),
    ("environment", ("sostenibilidad",)),
)


def classify_dataset_family(files: DataFrame) -> DataFrame:
    """Family of each landed municipal file from keywords in its path, then in its CSV header."""
    muni = files.filter(F.col("scope") == "municipal")
    text = decoded_text(F.col("content"))
    lines = split_lines(text)
    header = F.when(is_csv(F.col("path")), F.get(lines, header_index(lines)))
    d = muni.select("file_id", "path", fold(F.col("path")).alias("p"), fold(F.coalesce(header, F.lit(""))).alias("hd"))
    family = F.lit("other")
    matched_in = F.lit(None).cast("string")
    for where in ("hd", "p"):
        for name, words in reversed(FAMILY_KEYWORDS):
            hit = None
            for w in words:
                c = F.instr(F.col(where), w) > 0
                hit = c if hit is None else hit | c
            family = F.when(hit, F.lit(name)).otherwise(family)
            matched_in = F.when(hit, F.lit("path" if where == "p" else "header")).otherwise(matched_in)
    return d.select("file_id", "path", family.alias("family"), matched_in.alias("matched_in"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def bronze_inventory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_inventory(_files(spark, data_dir))


def inventory_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_summary(bronze_inventory(_files(spark, data_dir)))


def normalize_headers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_headers(_files(spark, data_dir))


def read_csv_mixed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_mixed(_files(spark, data_dir))


def flatten_series_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_series_json(_files(spark, data_dir))


def profile_json_shapes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_json_shapes(_files(spark, data_dir))


def classify_dataset_family_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_dataset_family(_files(spark, data_dir))


CHANGED_FILE_DETECTION_SQL = """
SELECT file_id, path, sha256(content) AS sha256,
       CASE WHEN lag(sha256(content)) OVER w IS NULL THEN 'new'
            WHEN lag(sha256(content)) OVER w = sha256(content) THEN 'unchanged' ELSE 'changed' END AS status,
       CAST(octet_length(content) AS BIGINT) AS bytes
FROM landed_files WINDOW w AS (PARTITION BY path ORDER BY landed_at, file_id)
"""

INVENTORY_SUMMARY_BASE_SQL = """
SELECT scope, source, lower(CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0
                                 THEN regexp_extract(path, '\\.([^./]*)$', 1) ELSE '' END) AS extension,
       CAST(octet_length(content) AS BIGINT) AS bytes
FROM landed_files
"""


def silver_municipal_union(files: DataFrame) -> DataFrame:
    """Every municipal CSV (newest landing of each path) as one sparse table: one row per distinct data line
    of a file, its fields as a map from normalised header name to text, with city and dataset family.

    Files of unrelated shapes share one schema through the map column, so hundreds of header layouts do
    not widen the table; repeated lines of a file are kept once.
    """
    muni = files.filter(F.col("scope") == "municipal")
    newest = muni.groupBy("path").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    chosen = muni.join(newest, ["path", "file_id"], "left_semi")
    lines = csv_data_lines(csv_files(chosen)).withColumn("vals", split_fields(F.col("line"), F.col("delimiter")))
    vals = F.transform(F.sequence(F.lit(1), F.size("names")), lambda k: F.coalesce(F.get(F.col("vals"), k - 1), F.lit("")))
    first = lines.select("file_id", "row_number", "names", vals.alias("vals")).groupBy("file_id", "names", "vals").agg(F.min("row_number").alias("row_number"))
    records = first.select("file_id", "row_number", F.map_from_arrays("names", "vals").alias("record"))
    meta = chosen.select("file_id", "path", F.initcap("source").alias("city"))
    family = classify_dataset_family(chosen).select("file_id", "family")
    return records.join(meta, "file_id").join(family, "file_id").select("file_id", "path", "city", "family", "row_number", "record")


def silver_municipal_union_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_municipal_union(_files(spark, data_dir))


FLATTEN_SERIES_JSON_SQL = """
WITH j AS (
  SELECT file_id,
         CASE WHEN json_valid(decode(content)) THEN
           json_transform(decode(content), '{"data":[{"COD":"VARCHAR","Nombre":"VARCHAR","Data":[{"Fecha":"VARCHAR","Valor":"DOUBLE"}]}]}')
         END AS v
  FROM landed_files WHERE lower(path) LIKE '%.json'),
s AS (SELECT file_id, unnest(v.data) AS s FROM j WHERE v IS NOT NULL),
p AS (SELECT file_id, s.COD AS series_code, s.Nombre AS series_name, unnest(s.Data) AS p FROM s)
SELECT file_id, series_code, series_name,
       CASE WHEN strpos(series_name, 'Total Nacional') > 0 THEN 'Total Nacional' ELSE 'España' END AS geo,
       make_timestamp(TRY_CAST(trim(p.Fecha) AS BIGINT) * 1000) AS period,
       p.Valor AS value
FROM p
"""


def _sql_records_path() -> str:
    whens = " ".join(f"WHEN json_type(t, '$.{k}') = 'ARRAY' THEN '$.{k}'" for k in RECORD_KEYS)
    return f"(CASE {whens} END)"


PROFILE_JSON_SHAPES_SQL = f"""
WITH j AS (SELECT file_id, decode(content) AS t FROM landed_files WHERE lower(path) LIKE '%.json'),
p AS (SELECT file_id, t, trim(t) <> '' AND json_valid(t) AS parsed FROM j),
r AS (SELECT file_id, t, parsed, CASE WHEN parsed THEN {_sql_records_path()} END AS rp FROM p)
SELECT file_id, parsed,
       CASE WHEN parsed THEN CAST(coalesce(json_array_length(t, rp), 0) AS BIGINT) END AS records,
       CASE WHEN parsed THEN CAST(coalesce(list_sum(list_transform(CAST(json_extract(t, rp) AS JSON[]),
                                              lambda x: coalesce(json_array_length(x, '$.Data'), 0))), 0) AS BIGINT) END AS observations,
       CASE WHEN parsed THEN coalesce(array_to_string(list_slice(list_sort(json_keys(t)), 1, 20), ','), '') END AS top_keys
FROM r
"""
