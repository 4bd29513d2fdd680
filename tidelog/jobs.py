"""Runnable jobs over a data folder holding the input tables as Parquet.

Every function here takes a ``SparkSession`` and the folder of input tables
(``event_log``, ``feed_messages``, ``logger_runs``, ``worlds``,
``compacted_history``, ``compaction_requests``), plus the job's own
parameters, and returns a DataFrame. Jobs that must leave files write them
to a fresh folder under ``spark.checkpoint.dir`` and return what they wrote,
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.casts import cast_text
from tidelog.functions.envelope import filter_service_events, parse_envelopes
from tidelog.functions.time import date_text_from_epoch, parse_day, utc_date_of, utc_hour_of
from tidelog.operators import admission, batches, health
from tidelog.operators.reconcile import REPEATED, per_source_counts, reconcile
from tidelog.plans import compaction, feed, merging
from tidelog.reports import activity, characters, files, loggers, territory
from tidelog.reports import feed as feed_reports
from tidelog.schema import DEFAULT_SPEC, EVENT_COLUMNS, LINEAGE_COLUMNS
from tidelog.session import new_work_dir
from tidelog.sources import logstore, tables

LOG_COLUMNS = [*EVENT_COLUMNS, *LINEAGE_COLUMNS]


# --- reconciliation -----------------------------------------------------------------


def reconcile_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted table for every day at once: each event admitted to its own day,
    clustered one task per (world_id, date) and sorted within it."""
    return compaction.compacted_days(tables.event_log(spark, folder), None, layout="cluster")


def _reconciled(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled events of all days, without the write layout (for reports)."""
    return compaction.compacted_days(tables.event_log(spark, folder), None, layout=None)


def per_source_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many times each distinct admitted event was logged by each run."""
    rows = admission.late_event_admission(tables.event_log(spark, folder))
    return per_source_counts(rows).select(*EVENT_COLUMNS, "log_source", REPEATED)


def reconcile_max_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct admitted event with the largest count any single run saw."""
    return reconcile(admission.late_event_admission(tables.event_log(spark, folder)))


def event_date_from_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time with its UTC calendar date as yyyy-MM-dd text."""
    ts = tables.event_log(spark, folder).select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return ts.select("timestamp", date_text_from_epoch(F.col("timestamp")).alias("date"))


# --- log scans and admission -------------------------------------------------------


def late_event_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows logged during their own event day or the next day's first hour."""
    return admission.late_event_admission(tables.event_log(spark, folder)).select(*LOG_COLUMNS)


def drop_log_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows without batch number, arrival date and hour; the run id stays."""
    return admission.drop_lineage(tables.event_log(spark, folder)).select(*EVENT_COLUMNS, "log_source")


def event_day_filter(spark: SparkSession, folder: str, day: str | dt.date) -> DataFrame:
    """Log rows whose event time falls in ``day`` (UTC, half open)."""
    return admission.event_day_filter(tables.event_log(spark, folder), day).select(*LOG_COLUMNS)


def log_day_grace_scan(spark: SparkSession, log_base: str, day: str | dt.date) -> DataFrame:
    """Rows of the log folders a compaction of ``day`` reads, read from those folders only."""
    paths = logstore.existing_paths(spark, logstore.grace_paths(log_base, day))
    if not paths:
        return spark.createDataFrame([], DEFAULT_SPEC.log_struct())
    return logstore.read_log(spark, log_base, paths).select(*LOG_COLUMNS)


def scan_log(spark: SparkSession, log_base: str) -> DataFrame:
    """The whole log read back with its declared schema and folder lineage."""
    return logstore.read_log(spark, log_base).select(*LOG_COLUMNS)


# --- compaction ---------------------------------------------------------------------


def compact_day(spark: SparkSession, folder: str, day: str | dt.date, accept_missing: bool = False) -> DataFrame:
    """Compact one event day into a new compacted table and return the written rows."""
    out = new_work_dir(spark, "compacted")
    compaction.compact_day(tables.event_log(spark, folder), day, out, accept_missing=accept_missing)
    return compaction.read_compacted(spark, out).select(*EVENT_COLUMNS, REPEATED, "date")


def compact_backfill_requests(spark: SparkSession, folder: str, today: dt.date | None = None) -> DataFrame:
    """Compact every distinct valid requested day in one job into a new table."""
    out = new_work_dir(spark, "backfill")
    _, report = compaction.backfill(
        tables.event_log(spark, folder), tables.compaction_requests(spark, folder), out, today=today
    )
    if not report.days:
        return spark.createDataFrame([], _compacted_struct()).select(*EVENT_COLUMNS, REPEATED, "date")
    return compaction.read_compacted(spark, out).select(*EVENT_COLUMNS, REPEATED, "date")


def _compacted_struct():
    from pyspark.sql import types as T

    fields = dict(DEFAULT_SPEC.fields)
    return T.StructType(
        [T.StructField(c, fields[c]) for c in EVENT_COLUMNS]
        + [T.StructField(REPEATED, T.LongType()), T.StructField("date", T.DateType())]
    )


def write_day_into_table(
    spark: SparkSession, folder: str, table_path: str, day: str | dt.date, mode: str
) -> DataFrame:
    """Write one compacted day into an existing compacted table and return the whole table."""
    compaction.compact_day(tables.event_log(spark, folder), day, table_path, mode=mode)
    return compaction.read_compacted(spark, table_path).select(*compaction.compacted_columns())


def backfill_into_table(spark: SparkSession, folder: str, table_path: str, today: dt.date | None = None) -> DataFrame:
    """Backfill all validly requested days into an existing compacted table."""
    compaction.backfill(
        tables.event_log(spark, folder), tables.compaction_requests(spark, folder), table_path, today=today
    )
    return compaction.read_compacted(spark, table_path).select(*compaction.compacted_columns())


def backfill_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each compaction request with its parsed day and status (valid, repeat, invalid)."""
    return compaction.validate_requests(tables.compaction_requests(spark, folder))


def compacted_history_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The existing compacted table with doubly appended days merged back to one row per event."""
    return compaction.dedupe_history(tables.compacted_history(spark, folder))


def compaction_diff_against_history(spark: SparkSession, folder: str, day: str | dt.date) -> DataFrame:
    """A fresh compaction of ``day`` compared with the compacted table's rows for it."""
    fresh = compaction.compacted_days(tables.event_log(spark, folder), [parse_day(day)], layout=None)
    diff = compaction.diff_against_history(fresh, tables.compacted_history(spark, folder), day)
    return diff.select(*EVENT_COLUMNS, "old_repeated", "new_repeated", "status")


def _written_all_days(spark: SparkSession, folder: str) -> str:
    out = new_work_dir(spark, "compacted")
    compaction.write_compacted(reconcile_all_days(spark, folder), out, mode="overwrite")
    return out


def compacted_partition_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows and events per partition of a freshly written compacted table."""
    return files.partition_layout(spark, _written_all_days(spark, folder)).select(
        "world_id", "date", "files", "rows", "events"
    )


def compacted_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per written compacted file: rows and out-of-order adjacent pairs."""
    return files.file_order(spark, _written_all_days(spark, folder)).select("world_id", "date", "rows", "out_of_order")


def compacted_parquet_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition folders of a freshly written compacted table with their codec."""
    return files.partition_folders(spark, _written_all_days(spark, folder))


def compaction_range_layout(spark: SparkSession, folder: str, day: str | dt.date) -> DataFrame:
    """Compact ``day`` into files of bounded size and report the files of each partition."""
    out = new_work_dir(spark, "compacted")
    compaction.compact_day(tables.event_log(spark, folder), day, out, layout="balanced")
    return files.file_ranges(spark, out)


def log_hour_merge(spark: SparkSession, log_base: str) -> DataFrame:
    """Merge a log's batch folders into one file per hour and run, and report the files of the new log."""
    out = new_work_dir(spark, "merged-log")
    merging.merge_hours(spark, log_base, out)
    return files.hour_files(spark, out)


# --- reports over reconciled events --------------------------------------------------


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_event_counts(_reconciled(spark, folder)).select(
        "date", "world_id", "event_name", "events", "distinct_events"
    )


def active_characters_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.active_characters(tables.event_log(spark, folder)).select("date", "world_id", "characters")


def active_characters_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    return activity.active_characters(tables.event_log(spark, folder), approximate=True).select(
        "date", "world_id", "characters_estimate"
    )


def hourly_world_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_world_activity(_reconciled(spark, folder)).select("hour", "world_id", "events")


def character_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.character_daily_activity(_reconciled(spark, folder)).select("character_id", "date", "events", "kinds")


def compacted_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.compacted_day_summary(_reconciled(spark, folder)).select(
        "world_id", "date", "rows", "events", "repeated_rows"
    )


# --- characters and territory over time ------------------------------------------------


def play_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each character's play sessions, rebuilt from logins and logouts of which some were lost."""
    return characters.play_sessions(_reconciled(spark, folder))


def character_combat_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each character's kills, headshots, deaths and longest killing spree."""
    return characters.combat_record(_reconciled(spark, folder))


def character_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of each day's newcomers, how many were active on every later day."""
    return characters.retention(tables.event_log(spark, folder), tables.compacted_history(spark, folder))


def facility_control_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Which faction held each facility from when to when."""
    return territory.control_spans(_reconciled(spark, folder))


# --- logger audits ---------------------------------------------------------------------


def logger_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.event_log(spark, folder)
    return loggers.logger_coverage(log, compaction.compacted_days(log, None, layout=None))


def within_source_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return loggers.within_source_repeats(tables.event_log(spark, folder)).select(
        "log_source", "repeated_values", "extra_copies", "same_batch_extra"
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return loggers.late_arrival_profile(tables.event_log(spark, folder)).select(
        "date", "early", "on_day", "grace_hour", "too_late"
    )


def grace_rule_losses(spark: SparkSession, folder: str) -> DataFrame:
    return loggers.grace_rule_losses(tables.event_log(spark, folder)).select(*EVENT_COLUMNS, "copies")


def logger_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loggers.logger_run_summary(
        tables.logger_runs(spark, folder), tables.event_log(spark, folder), tables.feed_messages(spark, folder)
    )


def suspect_replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return loggers.suspect_replayed_batches(tables.event_log(spark, folder))


def logger_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return loggers.logger_pair_overlap(tables.event_log(spark, folder))


def event_kind_column_fill(spark: SparkSession, folder: str) -> DataFrame:
    return loggers.event_kind_column_fill(tables.event_log(spark, folder))


def unseen_event_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """How many events of each hour no logger caught, estimated from which loggers caught the others."""
    return loggers.unseen_estimate(tables.event_log(spark, folder), tables.logger_runs(spark, folder))


# --- feed decoding and batches -----------------------------------------------------------


def _feed(spark: SparkSession, folder: str):
    """Feed messages, the checked run registry and the worlds table."""
    return (
        tables.feed_messages(spark, folder),
        batches.Registry(tables.logger_runs(spark, folder)),
        tables.worlds(spark, folder),
    )


def feed_batch_assignment(spark: SparkSession, folder: str) -> DataFrame:
    msgs, runs, _ = _feed(spark, folder)
    return batches.feed_batch_assignment(msgs, runs)


def feed_batch_calendar(spark: SparkSession, folder: str) -> DataFrame:
    msgs, runs, _ = _feed(spark, folder)
    return batches.batch_calendar(msgs, runs).select("log_source", "log_batch_id", "batch_time", "messages")


def typed_payload(spark: SparkSession, folder: str) -> DataFrame:
    return feed.typed_payload(tables.feed_messages(spark, folder))


def log_lineage_columns(spark: SparkSession, folder: str) -> DataFrame:
    msgs, runs, _ = _feed(spark, folder)
    rows = feed.log_rows(feed.batched_envelopes(msgs, runs), keep_ids=True)
    return rows.select("message_id", "position", *LINEAGE_COLUMNS)


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.cast_failures(tables.feed_messages(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return feed.payload_schema_drift(tables.feed_messages(spark, folder))


def feed_message_mix(spark: SparkSession, folder: str) -> DataFrame:
    return feed.message_mix(tables.feed_messages(spark, folder)).select(
        "log_source", "day", "type", "service", "envelopes"
    )


def heartbeat_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.heartbeat_gaps(feed.heartbeat_messages(tables.feed_messages(spark, folder)))


# --- feed health -------------------------------------------------------------------------


def _health(spark: SparkSession, folder: str) -> DataFrame:
    msgs, runs, worlds = _feed(spark, folder)
    return feed.health_table(msgs, runs, worlds)


def feed_health_table(spark: SparkSession, folder: str) -> DataFrame:
    return _health(spark, folder).select(*health.HEALTH_COLUMNS)


def batch_heartbeat_presence(spark: SparkSession, folder: str) -> DataFrame:
    return _health(spark, folder).select("log_source", "log_batch_id", "no_heartbeat")


def batch_worlds_seen(spark: SparkSession, folder: str) -> DataFrame:
    return _health(spark, folder).select("log_source", "log_batch_id", "worlds")


def batch_missing_worlds(spark: SparkSession, folder: str) -> DataFrame:
    return _health(spark, folder).select("log_source", "log_batch_id", "missing")


def batch_health_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return _health(spark, folder).select("log_source", "log_batch_id", "is_bad")


def bad_batch_streak(spark: SparkSession, folder: str) -> DataFrame:
    return _health(spark, folder).select("log_source", "log_batch_id", "streak")


def circuit_breaker_trip(spark: SparkSession, folder: str) -> DataFrame:
    return health.trips(_health(spark, folder)).select("log_source", "trip_batch", "trip_time")


def feed_outage_windows(spark: SparkSession, folder: str) -> DataFrame:
    return health.outage_windows(_health(spark, folder))


def world_silence_spans(spark: SparkSession, folder: str) -> DataFrame:
    return health.world_silence_spans(_health(spark, folder))


# --- ingest -------------------------------------------------------------------------------


def run_replay_ingest(spark: SparkSession, folder: str) -> str:
    """Write the log of the recorded feed in one batch job, in the same folders as the streaming ingest; returns the log folder.

    A batch without events has a folder with an empty file, up to the batch that ends its run.
    """
    msgs, runs, worlds = _feed(spark, folder)
    work = new_work_dir(spark, "replay")
    base = f"{work}/log"
    replayed = feed.replay_ingest(msgs, runs, worlds)
    logstore.write_log(replayed.log, base)
    silent = replayed.health.where(~F.coalesce("has_events", F.lit(False))).select("log_source", "log_batch_id", "batch_time")
    logstore.write_empty_batches(health.until_trip(silent, replayed.trips), base, f"{work}/empty")
    return base


def ingest_feed_replay_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log rebuilt from the recorded feed in one batch job, written as log folders."""
    return logstore.read_log(spark, run_replay_ingest(spark, folder)).select(*LOG_COLUMNS)


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that yield no logged row, with the reason, written as a table of their own."""
    msgs, runs, worlds = _feed(spark, folder)
    base = new_work_dir(spark, "ingest")
    quarantine = feed.decode_quarantine(msgs, runs, worlds)
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("message_id", "log_source", "reason")


def feed_to_compacted_day(spark: SparkSession, folder: str, day: str | dt.date) -> DataFrame:
    """The whole path: ingest the recorded feed into log folders, then compact ``day`` from them."""
    msgs, runs, worlds = _feed(spark, folder)
    base = new_work_dir(spark, "feed")
    log_base, out = f"{base}/log", f"{base}/compacted"
    logstore.write_log(feed.replay_ingest(msgs, runs, worlds).log, log_base)
    compaction.compact_day_from_folders(spark, log_base, day, out)
    return compaction.read_compacted(spark, out).select(*EVENT_COLUMNS, REPEATED, "date")


# --- streaming ingest ------------------------------------------------------------------------


def run_stream_ingest(spark: SparkSession, folder: str):
    """Run the streaming ingest over the recorded feed of ``folder`` to its end.

    Returns the finished ingest (health and trips) and the log folder.
    """
    from tidelog.streaming.ingest import ingest_recorded_feed, read_feed_stream

    work = new_work_dir(spark, "stream")
    feed_stream = read_feed_stream(spark, folder, "feed_messages.parquet")
    runs, worlds = tables.logger_runs(spark, folder), tables.worlds(spark, folder)
    return ingest_recorded_feed(spark, feed_stream, runs, worlds, f"{work}/log", f"{work}/checkpoint"), f"{work}/log"


def _stream_log(spark: SparkSession, log_base: str) -> DataFrame:
    if not logstore.existing_paths(spark, [log_base]):
        return spark.createDataFrame([], DEFAULT_SPEC.log_struct())
    return logstore.read_log(spark, log_base).select(*LOG_COLUMNS)


def ingest_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log written by the streaming ingest of the recorded feed, read back."""
    _, log_base = run_stream_ingest(spark, folder)
    return _stream_log(spark, log_base)


def stream_health_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Health rows the streaming ingest recorded, up to each run's trip."""
    ingest, _ = run_stream_ingest(spark, folder)
    return ingest.health().select(*health.HEALTH_COLUMNS)


def stream_circuit_breaker(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the streaming ingest stopped, with the tripping batch and its time."""
    ingest, _ = run_stream_ingest(spark, folder)
    return ingest.trips()


def log_batch_directories(spark: SparkSession, folder: str) -> DataFrame:
    """The batch folders the streaming ingest wrote, with rows and data files in each."""
    ingest, log_base = run_stream_ingest(spark, folder)
    processed = ingest.health().select(
        "log_source",
        "log_batch_id",
        utc_date_of(F.col("batch_time")).alias("log_date"),
        utc_hour_of(F.col("batch_time")).alias("log_hour"),
    )
    rows = _stream_log(spark, log_base).groupBy("log_source", "log_batch_id").agg(F.count(F.lit(1)).alias("rows"))
    listed = files.log_batch_folders(spark, log_base)
    lineage = [F.col("log_date"), F.col("log_hour"), F.col("log_source"), F.col("log_batch_id")]
    with_path = processed.withColumn("path", logstore.relative_batch_path(*lineage)).withColumn(
        "_stored", logstore.relative_batch_path(*lineage, escaped=True)
    )
    return (
        with_path.join(rows, ["log_source", "log_batch_id"], "left")
        .join(listed.withColumnRenamed("path", "_stored"), "_stored", "left")
        .select(
            "log_source",
            "log_batch_id",
            "log_date",
            "log_hour",
            "path",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("files", F.lit(0)).cast("int").alias("files"),
        )
    )


def feed_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and event day: quantiles of the delay between event time and arrival at the logger."""
    msgs = tables.feed_messages(spark, folder)
    env = parse_envelopes(msgs.select("log_source", "received_at", "value"))
    time_type = dict(DEFAULT_SPEC.fields)[DEFAULT_SPEC.time_column]
    events = filter_service_events(env).select(
        "log_source", "received_at", cast_text(f"payload.`{DEFAULT_SPEC.time_column}`", time_type).alias("timestamp")
    )
    return feed_reports.arrival_delay(events)
