"""Command line: run one job over a data folder.

    python -m tessera list
    python -m tessera run <job> <data folder> [--out <folder>] [--show N]
    python -m tessera publish <data folder> <out folder>
    python -m tessera tick <data folder> <out folder>
    python -m tessera repair <data folder> <out folder>
    python -m tessera export <data folder> <out folder>

``run`` shows the first rows of a job's result, or writes it as Parquet to
``--out``.  The other commands write the fragments table, manifest, quarantine
and download plan (or the zipped exports) under the out folder.  The run clock
comes from ``--as-of`` and ``--now`` (UTC), defaulting to the settings module.
The session is taken from ``spark-submit`` when there is one, else a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tessera import jobs
from tessera.session import SESSION_DEFAULTS


def job_names() -> list[str]:
    """Jobs of (spark, data folder) that return a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def _session(args) -> SparkSession:
    builder = SparkSession.builder.appName("tessera")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.as_of:
        spark.conf.set("tessera.asOf", args.as_of)
    if args.now:
        spark.conf.set("tessera.now", args.now)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n")[0])
    parser.add_argument("--as-of", help="as-of day, YYYY-MM-DD")
    parser.add_argument("--now", help="wall clock of the run, YYYY-MM-DD HH:MM:SS (UTC)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("data")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20)
    for name in ("publish", "tick", "repair", "export"):
        writer = sub.add_parser(name)
        writer.add_argument("data")
        writer.add_argument("out")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            print(f"{name:32s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = _session(args)
    from tessera.plans import ingest, maintenance
    from tessera.plans.context import ArchiveRun

    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "publish":
        print(f"run {ingest.publish_ingest(ArchiveRun(spark, args.data), args.out)} published")
    elif args.command == "tick":
        maintenance.perform_refresh_tick(ArchiveRun(spark, args.data), args.out).show(truncate=False)
    elif args.command == "repair":
        maintenance.perform_repair(ArchiveRun(spark, args.data), args.out).show(truncate=False)
    elif args.command == "export":
        ingest.export_fragments(ArchiveRun(spark, args.data), args.out).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
