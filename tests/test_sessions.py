"""State that outlives a session, tested in sessions of their own processes."""

import subprocess
import sys
import tempfile
from pathlib import Path

from indicia.plans import publish

RUN = """
import sys
from indicia.session import build_session
from indicia.plans import publish
from indicia.streaming.accidents import accident_counts_stream_query

data, shared = sys.argv[1:]
spark = build_session("local[4]", conf={"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "4"})
publish.refresh_steps = lambda: [("rows", lambda s, d, out: s.read.parquet(f"{d}/accident_records.parquet"))]
print("refresh", [(r.status, r.rows) for r in publish.monthly_refresh_query(spark, data).collect()])
print("accidents", accident_counts_stream_query(spark, data).groupBy().sum("accidents").first()[0])
"""


def run(data, shared):
    done = subprocess.run([sys.executable, "-c", RUN, data, shared], capture_output=True, text=True, timeout=600, cwd=Path(__file__).parent.parent, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
    return [line for line in done.stdout.splitlines() if line.startswith(("refresh", "accidents"))]


def test_a_new_session_goes_on_where_the_last_one_stopped(spark, sf001):
    data, shared = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{sf001}/accident_records.parquet").where("municipio = '28079' AND fecha RLIKE '^[0-9]+/[0-9]+/202[0-9]'").where("fecha NOT LIKE '3%/%2/%'").distinct().limit(60).collect()
    schema = spark.read.parquet(f"{sf001}/accident_records.parquet").schema
    for name in set(publish.REFRESH_INPUTS) - {"accident_records"}:
        spark.range(1).write.parquet(f"{data}/{name}.parquet")
    table = f"{data}/accident_records.parquet"
    spark.createDataFrame(rows[:40], schema).coalesce(1).write.parquet(table)
    assert run(data, shared) == ["refresh [('done', 40)]", "accidents 40"]
    assert run(data, shared) == ["refresh [('skipped', 40)]", "accidents 40"]
    spark.createDataFrame(rows[30:], schema).coalesce(1).write.mode("append").parquet(table)
    assert run(data, shared) == ["refresh [('done', 70)]", "accidents 60"]
