"""Command-line entry points for scheduled runs (for example from cron or a
workflow scheduler through ``spark-submit``).

  python -m crowdlens.cli aggregate-hour --events E --region-cells R --target T [--hour H]
  python -m crowdlens.cli load-static --static-lines S --tables-folder F --target T
  python -m crowdlens.cli ingest --lines L --events E --target T
  python -m crowdlens.cli backfill --lines L --region-cells R --presence P [--processed-until H]

Paths are Parquet tables; each command prints one JSON line with what it did.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="crowdlens")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("aggregate-hour", help="presence of one hour, inserting only new rows")
    a.add_argument("--events", required=True)
    a.add_argument("--region-cells", required=True)
    a.add_argument("--target", required=True)
    a.add_argument("--hour", help="YYYY-MM-DD HH:MM:SS; default the previous full hour")
    s = sub.add_parser("load-static", help="load a delivery of static files, parents first")
    s.add_argument("--static-lines", required=True)
    s.add_argument("--tables-folder", required=True, help="folder of the stored <table>.parquet")
    s.add_argument("--target", required=True, help="folder receiving the inserted rows")
    i = sub.add_parser("ingest", help="append accepted signal lines to the sightings")
    i.add_argument("--lines", required=True)
    i.add_argument("--events", required=True, help="sightings stored before the first delivery")
    i.add_argument("--target", required=True, help="folder for appended sightings and logs")
    b = sub.add_parser("backfill", help="add presence rows revealed by late sightings")
    b.add_argument("--lines", required=True)
    b.add_argument("--region-cells", required=True)
    b.add_argument("--presence", required=True, help="stored presence table (partitioned by date)")
    b.add_argument("--processed-until", required=True)
    return p


def run(argv: list[str], spark: SparkSession) -> dict:
    """Run one command with an existing session; returns its report."""
    args = _parser().parse_args(argv)
    if args.command == "aggregate-hour":
        from crowdlens.plans.presence_jobs import aggregate_hour
        rows, inserted = aggregate_hour(spark, spark.read.parquet(args.events),
                                        spark.read.parquet(args.region_cells), args.target, args.hour)
        return {"command": args.command, "inserted": inserted, "rows": rows.count()}
    if args.command == "load-static":
        from crowdlens.sources import static
        stores = {t: static.TableStore(spark.read.parquet(f"{args.tables_folder}/{t}.parquet"),
                                       f"{args.target}/{t}") for t in static.KEYS}
        summary = static.load_static_files(spark, spark.read.parquet(args.static_lines), stores)
        return {"command": args.command, "files": [r.asDict() for r in summary.collect()]}
    if args.command == "ingest":
        from crowdlens.sources.ingest import ingest_signal_files
        _, n = ingest_signal_files(spark, spark.read.parquet(args.lines), spark.read.parquet(args.events),
                                   f"{args.target}/user_events", f"{args.target}/quarantine",
                                   f"{args.target}/ingested_files")
        return {"command": args.command, "appended": n}
    from crowdlens.functions.columns import parse_hour
    from crowdlens.operators import backfill
    from crowdlens.plans.presence_jobs import backfill_presence
    from crowdlens.session import checkpointed
    from crowdlens.sources.signal import parse_signal_lines
    until = parse_hour(args.processed_until)
    new_events = checkpointed(parse_signal_lines(spark.read.parquet(args.lines))
                              .select("imsi", "cell_id", "event_time"))
    hours = checkpointed(backfill.affected_hours(new_events, until))
    missing = backfill_presence(spark, new_events, spark.read.parquet(args.region_cells), args.presence, hours, until)
    return {"command": args.command, "affected_hours": hours.count(), "inserted": missing.count()}


def main(argv: list[str] | None = None) -> None:
    """Run with the session that ``spark-submit`` (or the environment) configures."""
    spark = SparkSession.builder.appName("crowdlens").getOrCreate()
    print(json.dumps(run(sys.argv[1:] if argv is None else argv, spark), default=str))


if __name__ == "__main__":
    main()
