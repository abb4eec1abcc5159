"""Municipal rows, derived indicators, series checks and city rates, worked out by hand on small made-up rows."""

import datetime as dt
import tempfile

import pytest

from indicia.operators import living, manifest, municipal, profile, series
from indicia.plans import derived
from indicia.sources import landed

AT = dt.datetime(2025, 3, 1, 5)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/municipal_rows.parquet").schema

    def make(kind, *given):
        return spark.createDataFrame([{"source_file": f"municipal/barcelona/{kind}/x.csv", "extraido_en": AT} | g for g in given], schema)

    return make


def tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_counters_and_photos(rows):
    counter = {"resource_name": "2017 Aforaments", "dataset_title": "serie 2015", "id_aforament": " 7 ", "desc_tipus_aforament": "TrÃ¡nsit", "num_carrils": "2.0", "codi_districte": "3.0", "latitud": "41,407", "longitud": "2.15"}
    got = municipal.traffic_counters(rows("aforos", counter, counter, counter | {"num_carrils": "n.d."}, {"num_carrils": "3"}))
    assert tuples(got, "year", "counter_id", "counter_type", "lanes", "district_code", "latitude") == [(2017, "7", "Tránsit", 2.0, "03", 41.407), (2017, "7", "Tránsit", None, "03", 41.407)]
    photo = {"dc_identifier_uri": "u", "dc_date_issued": "2015-02-31", "dc_coverage_spatial": "Barcelona. DISTRICTE 8.  Ribera. Barri 56"}
    got = municipal.photo_archive(rows("fotografias", photo, photo | {"dc_date_issued": "2015-02-03T00:00", "dc_coverage_spatial": "Barcelona"}, {"dc_title": "nan"}))
    assert tuples(got, "uri", "title", "issued_date", "issued_year", "district_name") == [("u", "", None, None, "Ribera"), ("u", "", dt.date(2015, 2, 3), 2015, "Barcelona")]


def test_facilities_count_once(rows):
    school = {"register_id": "1", "id": "a", "secondary_filters_name": "Primaria", "addresses_district_name": " Sur "}
    got = municipal.facility_counts(rows("equipamientos", school, school | {"phone": "2"}, school | {"register_id": " ", "id": "1"}, school | {"secondary_filters_name": None}, {"name": "x"}))
    assert tuples(got, "variable", "district", "category", "period", "value", "unit") == [
        ("Acceso a educacion", "Sur", "Primaria", "2025-03-01", 2, "equipamientos"), ("Acceso a educacion", "Sur", "Tipo no informado", "2025-03-01", 1, "equipamientos")]


def test_property_sales_keep_every_figure(rows):
    sale = {"any": "2021", "mes": "03", "nombre": "15,0", "superficie_m2": "1.204,5 €", "nom_barri": "B"}
    got = municipal.property_sales(rows("compraventa", sale, sale, sale | {"nombre": "0", "superficie_m2": ".."}, sale | {"mes": "13"}, sale | {"any": None}))
    assert tuples(got, "district", "neighborhood", "use", "period", "value", "unit") == [
        ("Distrito no informado", "B", "Uso no informado", "2021-03", 0.0, "transacciones"), ("Distrito no informado", "B", "Uso no informado", "2021-03", 1204.5, "m2"),
        ("Distrito no informado", "B", "Uso no informado", "2021-03", 15.0, "transacciones")]


def test_municipal_details(rows):
    terrace = {"id": "1", "nom_barri": "B", "nom_districte": "D", "data_explo": "2024-07-01T00", "valor": "2,5"}
    given = [rows("terrazas", terrace, terrace, terrace | {"id": "2", "valor": ".."}, {"id": "3"}), rows("aire", {"id": "1"}, {"id": "2", "rang": "x"}),
             rows("ruido", {"font_soroll": "f", "periode_horari": "p", "rang": "r", "valor": "30.5"}, {"font_soroll": "f", "rang": "r", "valor": "1"}),
             rows("iae", {"descripcio_epigraf": "e", "valor": "7", "resource_name": "2021 iae"}), rows("transporte", {"id": "1", "valor": "0,5"}, {"id": "2", "valor": "0.50"}),
             rows("aforos", {"id": "1"})]
    union = given[0]
    for df in given[1:]:
        union = union.unionByName(df)
    assert tuples(municipal.municipal_details(union), "kind", "label", "period", "unit", "value") == sorted([
        ("terrazas", "B, D", "2024-07-01", "autorizaciones", 2.0), ("terrazas", "B, D", "2024-07-01", "m2", 2.5),
        ("terrazas", "Barrio no informado, Distrito no informado", "", "autorizaciones", 1.0), ("aire", "Rango no informado", "2025-03-01", "tramos", 1.0),
        ("aire", "x", "2025-03-01", "tramos", 1.0), ("ruido", "f | p | r", "2022", "%", 30.5), ("iae", "Seccion no informada | e", "2021", "EUR", 7.0),
        ("transporte", "Tarifa movilidad", "2025-03-01", "EUR/fraccion", 0.5)], key=str)


def test_derived_rows_stand_in_the_serving_table_once(spark):
    table, columns = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/serving", derived.SERVING_COLUMNS
    row = lambda source, dataset, value: {c: "x" for c in columns} | {"source": source, "dataset": dataset, "value": value}
    schema = ", ".join(f"{c} {'double' if c == 'value' else 'string'}" for c in columns)
    serving = spark.createDataFrame([row("SEPE", "employment", 1.0), row("SEPE", "employment", 2.0)], schema)
    for value in (3.0, 4.0):
        new = spark.createDataFrame([row("SEPE", "aforos", value), row("MITMA", "compraventa", value)] * 2, schema)
        serving, counts = derived.replace_derived(spark, serving, new, table)
        assert tuples(serving, "dataset", "value") == [("aforos", value), ("compraventa", value), ("employment", 1.0), ("employment", 2.0)]
        assert tuples(counts, "source", "rows", "derived_rows") == [("MITMA", 1, 1), ("SEPE", 3, 1)]


def test_swapped_names_and_keys_are_found_but_spellings_are_not(spark):
    names = {("tasa_paro_1", "A"): "Tasa de paro. Galicia. Serie 1", ("tasa_paro_2", "B"): "Tasa de paro. Murcia. Serie 2", ("tasa_paro_3", "C"): "Inactivos. La Rioja"}
    readings = [(k, c, f" {name.upper()}" if i % 3 else name, str(i * 86_400_000), f"{i},5", AT) for (k, c), name in names.items() for i in range(6)]
    readings += [("tasa_paro_1", "A", "Tasa de paro. Galizia. Serie 1", "0", "1", AT), ("tasa_paro_2", "B", "Tasa de paro. Galicia. Serie 1", "0", "1", AT)]
    got = series.series_snapshot_checks(spark.createDataFrame(readings, "clave_config string, cod string, nombre string, fecha string, valor string, extraido_en timestamp"))
    assert tuples(got, "clave_config", "latest_value", "misplaced", "warnings", "quality") == [
        ("tasa_paro_1", 5.5, 0, [], "media"), ("tasa_paro_2", 5.5, 1, ["1 readings of another series"], "baja"), ("tasa_paro_3", 5.5, 0, ["name lacks paro, tasa"], "baja")]


def test_series_revisions(spark):
    def file(i, *values):
        points = ",".join(f'{{"Fecha": "0", "Valor": {v}}}' for v in values)
        return i, "a.json", "ine", dt.datetime(2024, 1, i), f'{{"data": [{{"COD": "S", "Nombre": "n", "Data": [{points}]}}]}}'.encode()

    files = spark.createDataFrame([file(1, 1.0, 2.0), file(2, 2.0), file(3), file(4, "null"), file(5, "null"), file(6, 5.0), file(7, 4.0)], "file_id long, path string, source string, landed_at timestamp, content binary")
    day = lambda n: n and dt.datetime(2024, 1, n)
    assert [tuple(r) for r in series.series_revisions(files).select("version", "value", "valid_from", "valid_to", "change").orderBy("version").collect()] == [
        (1, 2.0, day(1), day(4), None), (2, None, day(4), day(6), None), (3, 5.0, day(6), day(7), None), (4, 4.0, day(7), None, -1.0)]


def test_failing_downloads(spark):
    time = lambda m: dt.datetime(2024, 1, 1, 0, m)
    attempts = [("a", 1, "ERROR", "e1", 1), ("a", 2, " ok", None, 2), ("a", 3, "timeout", "e3", 3), ("a", 4, "SKIPPED", "e4", 4), ("b", 5, "ERROR", "x", 1), ("b", 7, "ERROR", None, 2), ("b", 6, "ERROR", "y", 2), ("c", 8, "ERROR", "z", 1), ("c", 9, "OK_CACHED", None, 1)]
    df = spark.createDataFrame([("s", u, i, s, e, time(m)) for u, i, s, e, m in attempts], "source string, resource_url string, entry_id long, status string, error string, attempted_at timestamp")
    assert tuples(manifest.failing_downloads(df), "resource_url", "failures", "failing_since", "last_ok_at", "last_error", "alert") == [
        ("a", 1, time(3), time(2), "e3", False), ("b", 3, time(1), None, None, True)]


def test_city_rates(spark):
    income = spark.createDataFrame([("Madrid", "income_per_household", dt.date(y, 1, 1), v) for y, v in ((2020, 1000.0), (2021, 1500.0), (2023, 900.0))], "city string, variable string, date date, value double")
    prices = spark.createDataFrame([("M", " MADRID ", "2020-T1", 10.0), ("M", "Madrid", "2020-T2", 30.0), ("M", "Madrid", "2021-T1", 20.0), ("M", "Getafe", "2021-T1", 1.0)], "province string, municipality string, quarter string, price_m2 double")
    assert tuples(living.housing_affordability(prices, income), "year", "price_m2", "quarters", "affordable_m2", "change_pct") == [(2020, 20.0, 2, 50.0, None), (2021, 20.0, 1, 75.0, 50.0)]
    cpi = spark.createDataFrame([("28 Madrid", "Índice general", "Media anual", p, v) for p, v in (("2020", "100"), ("2021", "120"), ("2021", "130"), ("2021", "130"))] + [("28 Madrid", "Alimentos", "Media anual", "2020", "7")],
                                "provincias string, grupos_ecoicop string, tipo_de_dato string, periodo string, total string")
    assert tuples(living.real_income(income, living.consumer_prices(cpi)), "year", "cpi", "real_value", "real_change_pct") == [(2020, 100.0, 1000.0, None), (2021, 125.0, 1200.0, pytest.approx(20.0))]


def test_road_safety(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/accident_records.parquet").schema
    row = lambda line, incident, severity=None, city="28079", date="5/3/2023": {"source_file": "f", "line_no": line, "municipio": city, "fecha": date, "num_expediente": incident, "lesividad": severity, "extracted_at": AT}
    rows = spark.createDataFrame([row(1, "a"), row(1, "a"), row(2, " a ", "FALLECIDO 24 h"), row(3, " "), row(4, None), row(5, "b", date="x"), row(6, "c", city="Valencia/València")], schema)
    people = spark.createDataFrame([("Madrid", 2023, 2000.0)], "city string, year int, population double")
    assert tuples(living.road_safety_rates(rows, people), "city", "incidents", "persons", "killed", "incidents_per_thousand", "persons_per_thousand") == [("Madrid", 3, 4, 1, 1.5, 2.0), ("Valencia", 1, 1, 0, None, None)]


def test_load_report_has_all_statuses(spark):
    head = "Título\nCódigo mes;Código Municipio;Municipio;total\n"
    files = {"ok": head + '1;2;3;4\n"broken;1\n', "empty": head, "short": "Código mes;x\n1;2\n", "zero": head + "1;\0", "quote": '"Código mes;x\n1;2\n', "none": ""}
    rows = [(i, f"apis/sepe/{name}.csv", "s", AT, text.encode()) for i, (name, text) in enumerate(files.items())] + [(9, "x/municipal/b.csv", "s", AT, b"datetime;y\n1;2")]
    got = landed.landed_load_report(spark.createDataFrame(rows, "file_id long, path string, source string, landed_at timestamp, content binary"))
    assert {r.source_file.split("/")[-1]: (r.table_name, r.status, r.rows_kept, r.note) for r in got.collect()} == {
        "ok.csv": ("employment", "OK", 1, "2 lines read"), "empty.csv": ("employment", "EMPTY", 0, "0 lines read"),
        "short.csv": ("employment", "SKIPPED_SCHEMA", 0, "missing columns: codigo_municipio, municipio"), "zero.csv": ("employment", "ERROR", 0, "not readable as CSV text"),
        "quote.csv": ("employment", "ERROR", 0, "not readable as CSV text"), "none.csv": ("employment", "EMPTY", 0, "0 lines read"),
        "b.csv": ("bike_usage", "SKIPPED_SCHEMA", 0, "missing columns: bikesinusage")}


def test_profiles_of_new_files_are_merged(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read = lambda: tuples(profile.profile_new_files(spark, "t", f"{out}/t", f"{out}/state"), "column_name", "rows", "nulls", "blanks", "distinct")
    spark.range(3000).selectExpr("id", "IF(id < 10, NULL, ' ') AS s").write.parquet(f"{out}/t")
    first = read()
    spark.range(2000, 5000).selectExpr("id", "'x' AS s").write.mode("append").parquet(f"{out}/t")
    for _ in range(2):
        assert read() == [("id", 6000, 0, 0, pytest.approx(5000, rel=0.03)), ("s", 6000, 10, 2990, 2)]
    assert first == [("id", 3000, 0, 0, pytest.approx(3000, rel=0.03)), ("s", 3000, 10, 2990, 1)]
