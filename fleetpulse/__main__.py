"""Command line: run a job over a table root.

    python -m fleetpulse list
    python -m fleetpulse query NAME --root DIR [--show 20] [--out PATH --format parquet|csv]
    python -m fleetpulse pass --root DIR --out DIR [--run-time 2025-12-01T00:00:00]
    python -m fleetpulse import --root DIR --files DIR [--replace]
    python -m fleetpulse stream NAME --root DIR --sink DIR --checkpoint DIR [--once]

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    """Read-only jobs ``job(spark, root) -> DataFrame`` by name."""
    from fleetpulse.plans import jobs
    from fleetpulse.streaming import drain

    found = {}
    for module in (jobs, drain):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


STREAMS = {
    "enrich": ("sensor_logs", "start_enrich"),
    "alerts": ("sensor_logs", "start_alerts"),
    "hysteresis": ("sensor_logs", "start_hysteresis"),
    "rollups": ("processed_logs", "start_rollups"),
    "live_status": ("processed_logs", "start_live_status"),
    "anomalies": ("processed_logs", "start_anomalies"),
    "transitions": ("processed_logs", "start_transitions"),
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--root", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out")
    q.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p = sub.add_parser("pass")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--run-time", default="2025-12-01T00:00:00")
    i = sub.add_parser("import")
    i.add_argument("--root", required=True)
    i.add_argument("--files", required=True)
    i.add_argument("--replace", action="store_true")
    s = sub.add_parser("stream")
    s.add_argument("name", choices=sorted(STREAMS))
    s.add_argument("--root", required=True)
    s.add_argument("--sink", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="drain what is there and stop")
    s.add_argument("--max-files", type=int, default=1)
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name in sorted(available_jobs()):
            print(name)
        return 0

    spark = SparkSession.builder.appName(f"fleetpulse-{args.cmd}").getOrCreate()
    from fleetpulse.session import ensure_utc

    ensure_utc(spark)
    if args.cmd == "query":
        df = available_jobs()[args.name](spark, args.root)
        if args.out:
            getattr(df.write.mode("overwrite").option("header", "true"), args.format)(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.cmd == "pass":
        from fleetpulse.plans.pipeline import run_incremental_pass

        result = run_incremental_pass(spark, args.root, args.out, dt.datetime.fromisoformat(args.run_time))
        print(json.dumps(result, default=str))
    elif args.cmd == "import":
        from fleetpulse.plans import pipeline
        from fleetpulse.sources.csv_import import read_text_lines

        lines = read_text_lines(spark, args.files)
        if args.replace:
            print(json.dumps({"rows": pipeline.replace_from_backups(spark, args.root, lines)}))
        else:
            print(json.dumps(pipeline.import_backups(spark, args.root, lines)))
    elif args.cmd == "stream":
        from fleetpulse.streaming import jobs as streams
        from fleetpulse.streaming.sources import stream_table

        table, starter = STREAMS[args.name]
        trigger = {"availableNow": True} if args.once else None
        source = stream_table(spark, args.root, table, args.max_files)
        getattr(streams, starter)(source, args.sink, args.checkpoint, trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
