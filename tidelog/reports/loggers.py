"""Audits of the logger runs: coverage, repeats, lateness, replays and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.time import date_from_epoch, epoch_day
from tidelog.operators.admission import admitted, late_event_admission
from tidelog.operators.reconcile import REPEATED, by_value
from tidelog.schema import DEFAULT_SPEC, EventSpec
from tidelog.session import cut_lineage


def logger_coverage(log: DataFrame, reconciled: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per event day and run: admitted rows seen, the day's reconciled events and their ratio."""
    seen = (
        late_event_admission(log, spec)
        .groupBy(date_from_epoch(F.col(spec.time_column)).alias("date"), "log_source")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    per_day = reconciled.groupBy("date").agg(F.sum(REPEATED).cast("bigint").alias("day_events"))
    return seen.join(per_day, "date", "left").select(
        "date", "log_source", "seen", "day_events", (F.col("seen") / F.col("day_events")).alias("coverage")
    )


def within_source_repeats(log: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per run: values logged more than once, extra copies, and extra copies within one batch."""
    rows = by_value(late_event_admission(log, spec), spec)
    per_batch = rows.groupBy(*spec.columns, "log_source", "log_batch_id").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_batch.groupBy(*spec.columns, "log_source").agg(
        F.sum("_n").alias("_copies"), F.sum(F.col("_n") - 1).alias("_same_batch")
    )
    return per_value.groupBy("log_source").agg(
        F.count(F.when(F.col("_copies") > 1, F.lit(1))).alias("repeated_values"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("extra_copies"),
        F.sum("_same_batch").cast("bigint").alias("same_batch_extra"),
    )


def late_arrival_profile(log: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per event day: rows logged early, on the day, in the grace hour, or too late."""
    ts = F.col(spec.time_column)
    event_day = epoch_day(ts)
    log_day = F.unix_date(F.col("log_date"))
    early = log_day < event_day
    on_day = log_day == event_day
    grace = (log_day == event_day + 1) & (F.col("log_hour") == 0)

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return (
        log.where(ts.isNotNull())
        .groupBy(date_from_epoch(ts).alias("date"))
        .agg(
            n(early).alias("early"),
            n(on_day).alias("on_day"),
            n(grace).alias("grace_hour"),
            n(~early & ~on_day & ~grace).alias("too_late"),
        )
    )


def grace_rule_losses(log: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct events none of whose copies any daily compaction admits, with their copy count."""
    return (
        by_value(log.where(F.col(spec.time_column).isNotNull()), spec)
        .groupBy(*spec.columns)
        .agg(F.count(F.lit(1)).alias("copies"), F.max(admitted(spec)).alias("_kept"))
        .where(~F.col("_kept"))
        .drop("_kept")
    )


def suspect_replayed_batches(log: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Batches sharing rows with the run's previous batch (multiset intersection).

    Each (run, batch, value) count is emitted twice from one pass: once for
    its own batch and once, as the "previous" count, for the next batch. One
    grouping then meets both sides, so no join on nullable event columns is
    needed and the counts are computed once.
    """
    counts = by_value(log, spec).groupBy(*spec.columns, "log_source", "log_batch_id").agg(F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast("bigint")
    roles = F.array(
        F.struct(F.col("log_batch_id").alias("k"), F.col("_n").alias("cur"), zero.alias("prev")),
        F.struct((F.col("log_batch_id") + 1).alias("k"), zero.alias("cur"), F.col("_n").alias("prev")),
    )
    both = counts.select(*spec.columns, "log_source", F.inline(roles))
    met = both.groupBy(*spec.columns, "log_source", F.col("k").alias("log_batch_id")).agg(
        F.sum("cur").alias("_cur"), F.sum("prev").alias("_prev")
    )
    per_batch = met.where(F.col("_cur") > 0).groupBy("log_source", "log_batch_id").agg(
        F.sum("_cur").cast("bigint").alias("rows"), F.sum(F.least("_cur", "_prev")).cast("bigint").alias("overlap")
    )
    return per_batch.where((F.col("log_batch_id") > 1) & (F.col("overlap") > 0)).select(
        "log_source", "log_batch_id", "rows", "overlap", (F.col("overlap") / F.col("rows")).alias("share")
    )


def logger_pair_overlap(log: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per event day and pair of runs a < b: values both admitted, only a, only b.

    Distinct values are first reduced to the set of runs that caught them;
    values sharing a set are counted together, and pairs are formed only
    from those few (day, run set) groups, never per value.
    """
    rows = by_value(late_event_admission(log, spec), spec).withColumn("date", date_from_epoch(F.col(spec.time_column)))
    per_value = (
        rows.select("date", *spec.columns, "log_source").distinct()
        .groupBy("date", *spec.columns)
        .agg(F.array_sort(F.collect_list("log_source")).alias("_runs"))
    )
    # The (day, run set) table is small and feeds two consumers: checkpoint it
    # so the per-value grouping over the log runs once.
    signatures = cut_lineage(per_value.groupBy("date", "_runs").agg(F.count(F.lit(1)).alias("_values")))
    per_run = (
        signatures.select("date", "_values", F.explode("_runs").alias("log_source"))
        .groupBy("date", "log_source")
        .agg(F.sum("_values").alias("_total"))
    )
    pairs = per_run.alias("a").join(per_run.alias("b"), "date").where(F.col("a.log_source") < F.col("b.log_source"))
    shared_pairs = (
        signatures.select("date", "_values", F.posexplode("_runs").alias("_i", "_a"), "_runs")
        .select("date", "_values", "_a", F.explode(F.slice("_runs", F.col("_i") + 2, F.size("_runs"))).alias("_b"))
        .groupBy("date", "_a", "_b")
        .agg(F.sum("_values").alias("shared"))
    )
    out = pairs.select(
        "date",
        F.col("a.log_source").alias("source_a"),
        F.col("b.log_source").alias("source_b"),
        F.col("a._total").alias("_ta"),
        F.col("b._total").alias("_tb"),
    ).join(
        shared_pairs.withColumnRenamed("_a", "source_a").withColumnRenamed("_b", "source_b"),
        ["date", "source_a", "source_b"],
        "left",
    )
    shared = F.coalesce(F.col("shared"), F.lit(0)).cast("bigint")
    return out.select(
        "date",
        "source_a",
        "source_b",
        shared.alias("shared"),
        (F.col("_ta") - shared).cast("bigint").alias("only_a"),
        (F.col("_tb") - shared).cast("bigint").alias("only_b"),
    )


def event_kind_column_fill(log: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per event kind and column: rows of the kind, and rows where the column is set."""
    counters = [F.count(F.col(c)).alias(f"f_{c}") for c in spec.columns]
    per_kind = log.groupBy("event_name").agg(F.count(F.lit(1)).alias("rows"), *counters)
    stack = ", ".join(f"'{c}', `f_{c}`" for c in spec.columns)
    return per_kind.selectExpr("event_name", "rows", f"stack({len(spec.columns)}, {stack}) as (column, filled)").select(
        "event_name", "column", F.col("rows").cast("bigint"), F.col("filled").cast("bigint")
    )


def logger_run_summary(runs: DataFrame, log: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per run found in the registry, the log or the feed."""
    registry = runs.select("log_source", "host", "started_at", "stopped_at").dropDuplicates(["log_source"])
    per_log = log.groupBy("log_source").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min("log_batch_id").alias("first_batch"),
        F.max("log_batch_id").alias("last_batch"),
        F.countDistinct("log_batch_id").alias("batches_with_rows"),
    )
    per_feed = messages.groupBy("log_source").agg(F.count(F.lit(1)).alias("messages"))
    ids = (
        registry.select("log_source")
        .union(per_log.select("log_source"))
        .union(per_feed.select("log_source"))
        .distinct()
    )
    return (
        ids.join(registry, "log_source", "left")
        .join(per_log, "log_source", "left")
        .join(per_feed, "log_source", "left")
        .select(
            "log_source",
            "host",
            "started_at",
            "stopped_at",
            F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
            F.col("first_batch").cast("bigint"),
            F.col("last_batch").cast("bigint"),
            F.coalesce("batches_with_rows", F.lit(0)).cast("bigint").alias("batches_with_rows"),
        )
    )


def unseen_estimate(log: DataFrame, runs: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per event hour: loggers, seen (distinct events) and unseen, the estimated number of events that no logger caught.

    A logger is a host with all its runs; an unregistered run is one of its
    own. The more of the events seen by two loggers only one of them caught,
    the more both will have missed: the products of what each two loggers alone
    caught, over the events that exactly two caught and one more. Each event is
    reduced to the set of its loggers, so only counts by hour and set go on.
    """
    hosts = runs.select("log_source", "host").distinct()
    logger = F.struct("host", F.when(F.col("host").isNull(), F.col("log_source")).alias("run")).alias("logger")
    caught = late_event_admission(log, spec).join(hosts, "log_source", "left").select(*spec.columns, logger)
    time = F.col(spec.time_column).cast("bigint")
    sets = (
        caught.groupBy(*spec.columns)
        .agg(F.array_sort(F.collect_set("logger")).alias("loggers"))
        .groupBy(F.timestamp_seconds(time - F.pmod(time, F.lit(3600))).alias("hour"), "loggers")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    events, alone = F.col("events"), F.when(F.size("loggers") == 1, F.col("events")).otherwise(0).cast("double")
    hours = sets.groupBy("hour").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("loggers")))).cast("bigint").alias("loggers"),
        F.sum(events).cast("bigint").alias("seen"),
        ((F.sum(alone) * F.sum(alone) - F.sum(alone * alone)) / 2).alias("products"),
        F.sum(F.when(F.size("loggers") == 2, events).otherwise(0)).alias("by_two"),
    )
    return hours.select("hour", "loggers", "seen", F.when(F.col("loggers") > 1, F.col("products") / (F.col("by_two") + 1)).alias("unseen"))
