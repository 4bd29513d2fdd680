"""Command line: ``compact`` days of the arrival-time log, or ``stream`` a landing feed into it.

    spark-submit -m tidelog compact --log /warehouse/log --out /warehouse/compacted --day 2026-03-03
    spark-submit -m tidelog compact --log /warehouse/log --out /warehouse/compacted   # yesterday (UTC)
    spark-submit -m tidelog stream --landing /landing/feed --runs /tables/logger_runs.parquet \\
        --worlds /tables/worlds.parquet --log /warehouse/log --work /warehouse/ingest

``compact`` reads only the folders of the requested days (each day plus hour
00 of the next), compacts all of them in one job and replaces only the
partitions it writes (``--append`` only adds files, keeping what was there).
``stream`` runs the streaming ingest over Parquet files landing in a folder;
``--live`` cuts batches by the wall clock and stops once every run's feed has
died.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid

from tidelog import session
from tidelog.plans import compaction


def _compact(args: argparse.Namespace) -> int:
    spark = session.builder("tidelog-compact").getOrCreate()
    days = args.day or [dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)]
    try:
        report = compaction.compact_days_from_folders(
            spark,
            args.log,
            days,
            args.out,
            mode="append" if args.append else "overwrite",
            accept_missing=args.accept_missing,
            layout=args.layout,
        )
    except compaction.MissingLogData as err:
        raise SystemExit(f"{err}; rerun later or pass --accept-missing") from err
    if not report.days:
        print("nothing to compact")
    else:
        print(f"compacted {', '.join(map(str, report.days))} into {args.out}")
    return 0


def _stream(args: argparse.Namespace) -> int:
    from tidelog.streaming.ingest import FeedIngest, ingest_live_feed, read_feed_stream, run_until_dead

    spark = session.builder("tidelog-stream").getOrCreate()
    worlds = spark.read.parquet(args.worlds) if args.worlds else None
    messages = read_feed_stream(spark, args.landing)
    if args.live:
        ingest, query = ingest_live_feed(spark, messages, worlds, args.log, f"{args.work}/{uuid.uuid4()}", args.interval)
        run_until_dead(ingest, query)
    else:
        ingest = FeedIngest(spark, spark.read.parquet(args.runs), worlds, args.log, f"{args.work}/checkpoint")
        ingest.start(messages).awaitTermination()
        if args.finish:
            ingest.finish()
    for row in ingest.trips().collect():
        print(f"run {row.log_source} stopped at batch {row.trip_batch} ({row.trip_time})")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidelog")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("compact", help="compact event days of the arrival-time log")
    c.add_argument("--log", required=True, help="root of the arrival-time log folders")
    c.add_argument("--out", required=True, help="root of the compacted table")
    c.add_argument("--day", action="append", default=[], help="event day yyyy-MM-dd; repeatable; default yesterday (UTC)")
    c.add_argument("--append", action="store_true", help="append instead of replacing the written partitions")
    c.add_argument("--accept-missing", action="store_true", help="compact days whose log or grace hour is incomplete")
    c.add_argument("--layout", choices=("cluster", "range"), default="cluster")
    c.set_defaults(func=_compact)
    s = sub.add_parser("stream", help="ingest feed messages landing as Parquet files")
    s.add_argument("--landing", required=True)
    s.add_argument("--runs", help="Parquet table of logger runs; a live ingest is a run of its own")
    s.add_argument("--worlds", help="Parquet table of worlds with an expected flag")
    s.add_argument("--log", required=True)
    s.add_argument("--work", required=True, help="folder for the checkpoint; a live ingest makes its own inside")
    s.add_argument("--live", action="store_true", help="log a feed as it arrives, until it dies")
    s.add_argument("--interval", type=int, default=60, help="seconds per batch in live mode")
    s.add_argument("--finish", action="store_true", help="close the last batches when the landing feed has ended")
    s.set_defaults(func=_stream)
    args = parser.parse_args(argv)
    if args.command == "stream" and not (args.live or args.runs):
        parser.error("a recorded feed needs --runs")
    return args.func(args)


if __name__ == "__main__":
    sys.exit(main())
