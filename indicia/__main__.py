"""Run one job from the command line and write its result.

    python -m indicia <job> <data_dir> --output <path> [--format parquet|csv|json]
    python -m indicia --list

The session's ``spark.checkpoint.dir`` (set with ``--conf`` or in
spark-defaults) must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import sys

from indicia.jobs import JOBS
from indicia.session import build_session


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m indicia", description="Run an indicia job over a folder of raw tables.")
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    ap.add_argument("--output", help="where to write the result")
    ap.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    ap.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    ap.add_argument("--list", action="store_true", help="list the jobs")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        ap.error(f"unknown job {args.job!r} or missing data_dir")
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(conf=conf)
    df = JOBS[args.job](spark, args.data_dir)
    if args.output:
        w = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            w = w.option("header", "true")
        w.save(args.output)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
