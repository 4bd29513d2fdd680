"""Daily compaction of the arrival-time log into the compacted event table.

The compacted table holds one row per distinct event with ``_repeated``, its
reconciled count, under ``world_id=<n>/date=YYYY-MM-DD`` folders, gzip
Parquet, each file sorted by world, date, character and event time. A day D
is built from the rows logged on D or in hour 00 of D+1 whose event time
falls in D. Rewriting a day replaces only the partitions it fills, so a
rerun changes nothing; append mode only adds files and keeps whatever the table held.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.time import parse_day
from tidelog.operators.admission import ONE_DAY, admitted, day_rows
from tidelog.operators.bounded import collect_bounded
from tidelog.operators.layout import range_partitions, sort_within
from tidelog.operators.reconcile import REPEATED, reconcile_by_day
from tidelog.schema import DEFAULT_SPEC, EventSpec
from tidelog.session import cut_lineage
from tidelog.sources.logstore import AVRO, existing_paths, grace_paths, read_log

COMPRESSION = "gzip"


class MissingLogData(RuntimeError):
    """A day, or hour 00 of the day after, has no log data yet."""


def compacted_columns(spec: EventSpec = DEFAULT_SPEC) -> list[str]:
    """Column order of the compacted table as read back: event columns without the
    shard column, ``_repeated``, then the partition columns."""
    return [c for c in spec.columns if c != spec.shard_column] + [REPEATED, spec.shard_column, "date"]


def compacted_days(
    log: DataFrame,
    days: Sequence[dt.date] | None = None,
    spec: EventSpec = DEFAULT_SPEC,
    layout: str | None = "cluster",
    num_partitions: int | None = None,
) -> DataFrame:
    """Reconciled events of the given event days (all days when ``None``).

    One scan serves any number of days: partitions are pruned to the days and
    their grace hours, and every row is still judged against its own event
    day, so an event of D logged at noon of D+1 never slips in because D+1
    is also being compacted.
    """
    if days is not None:
        days = sorted({parse_day(d) for d in days})
        if not days:
            rows = log.where(F.lit(False))
        elif len(days) == 1:
            rows = day_rows(log, days[0], spec)
        else:
            grace = F.col("log_date").isin([d + ONE_DAY for d in days]) & (F.col("log_hour") == 0)
            numbers = [(d - dt.date(1970, 1, 1)).days for d in days]
            time = F.col(spec.time_column)
            # The plain range is redundant but can be pushed down to the files.
            in_range = (time >= numbers[0] * 86400) & (time < (numbers[-1] + 1) * 86400)
            in_days = F.floor(time / 86400).cast("int").isin(numbers)
            rows = log.where(F.col("log_date").isin(days) | grace).where(in_range & in_days & admitted(spec))
    else:
        rows = log.where(admitted(spec))
    return reconcile_by_day(rows, spec, layout=layout, num_partitions=num_partitions)


def log_presence(log: DataFrame, days: Iterable[dt.date]) -> dict[dt.date, tuple[bool, bool]]:
    """For each day: whether it has log rows, and whether hour 00 of the next day has.

    One small aggregation over the pruned partitions; its result has at most
    two rows per day.
    """
    days = sorted({parse_day(d) for d in days})
    if not days:
        return {}
    wanted = list({*days, *[d + ONE_DAY for d in days]})
    found = collect_bounded(
        log.where(F.col("log_date").isin(wanted))
        .select("log_date", (F.col("log_hour") == 0).alias("first_hour"))
        .distinct(),
        max_rows=4 * len(wanted) + 4,
    )
    present = {(r.log_date, bool(r.first_hour)) for r in found}
    dates = {d for d, _ in present}
    return {d: (d in dates, (d + ONE_DAY, True) in present) for d in days}


def write_compacted(df: DataFrame, out: str, mode: str = "overwrite", spec: EventSpec = DEFAULT_SPEC) -> None:
    """Write compacted rows partitioned by world and date.

    ``overwrite`` replaces only the partitions present in ``df`` (dynamic
    partition overwrite); ``append`` adds files and keeps whatever was there.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    writer = df.write.mode(mode).option("compression", COMPRESSION).partitionBy(*spec.compacted_partitions)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(out)


def read_compacted(spark: SparkSession, path: str, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Read the compacted table back with its declared schema (no inference)."""
    from pyspark.sql import types as T

    fields = dict(spec.fields)
    schema = T.StructType(
        [T.StructField(c, fields[c]) for c in spec.columns if c != spec.shard_column]
        + [
            T.StructField(REPEATED, T.LongType()),
            T.StructField(spec.shard_column, fields[spec.shard_column]),
            T.StructField("date", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(path)


def balanced_files(rows: DataFrame, spec: EventSpec = DEFAULT_SPEC, share: float = 1 / 8, ranges: int = 64) -> DataFrame:
    """Compacted rows, one task for each file to write, none with more than about ``share`` of all rows.

    A dominant world's rows are cut along the sort order. Possible cuts come
    from a sample, ``ranges`` of them; the rows between them are counted
    exactly, and neighbouring stretches are joined while they fit into a file.
    So files don't overlap, and there are at most about 1 / ``share`` more than
    partitions. Rows of one character and second stay together.
    """
    spark, partition = rows.sparkSession, list(spec.compacted_partitions)
    cut = cut_lineage(sort_within(range_partitions(rows, spec.sort_columns, ranges), spec.sort_columns).withColumn("_range", F.spark_partition_id()))
    # At most one stretch for each range and one more for each partition.
    stretches = cut.groupBy(*partition, "_range").count().collect()
    most = math.ceil(share * sum(s["count"] for s in stretches))
    placed, file, held, last = [], -1, 0, None
    for s in sorted(stretches, key=lambda s: (s["_range"], *[(s[c] is not None, s[c] or 0) for c in partition])):
        current = [s[c] for c in partition]
        if current != last or held + s["count"] > most:
            file, held, last = file + 1, 0, current
        held += s["count"]
        placed.append((*current, s["_range"], file))
    if not placed:
        return rows
    fields = {f.name: f.dataType for f in rows.schema}
    types = ", ".join(f"_{c} {fields[c].simpleString()}" for c in partition)
    files = F.broadcast(spark.createDataFrame(placed, f"{types}, _of_range int, _file int"))
    same = F.col("_range") == F.col("_of_range")
    for c in partition:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    numbered = cut.join(files, same).select(*rows.columns, "_file")
    return sort_within(numbered.repartitionById(file + 1, "_file"), spec.sort_columns).drop("_file")


@dataclass
class CompactionReport:
    """What a compaction run did: days written, and days skipped for missing data."""

    days: list[dt.date]
    skipped_days: list[dt.date] = field(default_factory=list)
    output: str | None = None


def compact_day(
    log: DataFrame,
    day: str | dt.date,
    out: str,
    mode: str = "overwrite",
    accept_missing: bool = False,
    spec: EventSpec = DEFAULT_SPEC,
    layout: str = "cluster",
) -> CompactionReport:
    """Compact one event day of ``log`` into the table at ``out``.

    Fails with :class:`MissingLogData` when the day or hour 00 of the next
    day has no log rows, since the day may not be finished, unless
    ``accept_missing`` is set. With ``layout="balanced"`` a large partition
    spans several files of bounded size (see ``balanced_files``).
    """
    d = parse_day(day)
    has_day, has_grace = log_presence(log, [d])[d]
    if not (has_day and has_grace) and not accept_missing:
        raise MissingLogData(f"no log data for {d}" if not has_day else f"no log data for hour 00 after {d}")
    rows = balanced_files(compacted_days(log, [d], spec, layout=None), spec) if layout == "balanced" else compacted_days(log, [d], spec, layout=layout)
    write_compacted(rows, out, mode, spec)
    return CompactionReport(days=[d], output=out)


def compact_day_from_folders(
    spark: SparkSession,
    log_base: str,
    day: str | dt.date,
    out: str,
    mode: str = "overwrite",
    accept_missing: bool = False,
    fmt: str = AVRO,
    spec: EventSpec = DEFAULT_SPEC,
    layout: str = "cluster",
) -> CompactionReport:
    """Compact one day reading only its folders (the day and the next day's hour 00)."""
    d = parse_day(day)
    wanted = grace_paths(log_base, d)
    found = existing_paths(spark, wanted)
    if len(found) < len(wanted) and not accept_missing:
        missing = sorted(set(wanted) - set(found))
        raise MissingLogData(f"missing log folders: {missing}")
    if not found:
        return CompactionReport(days=[], skipped_days=[d], output=out)
    log = read_log(spark, log_base, found, fmt, spec)
    write_compacted(compacted_days(log, [d], spec, layout=layout), out, mode, spec)
    return CompactionReport(days=[d], output=out)


def compact_days_from_folders(
    spark: SparkSession,
    log_base: str,
    days: Sequence[dt.date | str],
    out: str,
    mode: str = "overwrite",
    accept_missing: bool = False,
    fmt: str = AVRO,
    spec: EventSpec = DEFAULT_SPEC,
    layout: str = "cluster",
) -> CompactionReport:
    """Compact several event days in one job, listing only their folders.

    Each day needs its own folder and hour 00 of the next day. Without
    ``accept_missing`` any incomplete day stops the run before anything is
    written; with it, the folders that exist are used.
    """
    wanted_days = sorted({parse_day(d) for d in days})
    by_day = {d: grace_paths(log_base, d) for d in wanted_days}
    found = set(existing_paths(spark, [p for ps in by_day.values() for p in ps]))
    ready = [d for d, ps in by_day.items() if all(p in found for p in ps)]
    incomplete = [d for d in wanted_days if d not in ready]
    if incomplete and not accept_missing:
        raise MissingLogData(f"no complete log for {', '.join(map(str, incomplete))}")
    chosen = wanted_days if accept_missing else ready
    paths = [p for d in chosen for p in by_day[d] if p in found]
    if not paths:
        return CompactionReport(days=[], skipped_days=wanted_days, output=out)
    log = read_log(spark, log_base, paths, fmt, spec)
    write_compacted(compacted_days(log, chosen, spec, layout=layout), out, mode, spec)
    return CompactionReport(days=chosen, skipped_days=[d for d in wanted_days if d not in chosen], output=out)


# A requested day must be exactly yyyy-MM-dd: four-digit year, two-digit month and day.
_ISO_DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parsed_request_day(text: Column) -> Column:
    """The requested date when the text is exactly a real yyyy-MM-dd date, else null."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    # Round-tripping rejects dates a lenient parser would roll over, such as Feb 30.
    return F.when(
        text.rlike(_ISO_DAY) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: request_id, requested_day, day (or null) and status.

    status is ``invalid`` for null or malformed text, ``repeat`` when a request
    with a smaller id names the same valid day, and ``valid`` otherwise.
    """
    parsed = requests.select("request_id", "requested_day", parsed_request_day(F.col("requested_day")).alias("day"))
    first = parsed.where(F.col("day").isNotNull()).groupBy("day").agg(F.min("request_id").alias("_first_id"))
    return (
        parsed.join(first, "day", "left")
        .select(
            F.col("request_id").cast("bigint").alias("request_id"),
            "requested_day",
            "day",
            F.when(F.col("day").isNull(), "invalid")
            .when(F.col("request_id") == F.col("_first_id"), "valid")
            .otherwise("repeat")
            .alias("status"),
        )
    )


def requested_days(requests: DataFrame, today: dt.date | None = None) -> list[dt.date]:
    """Distinct valid requested days; yesterday (UTC) when none is valid.

    The calendar bounds their number, however many requests there are.
    """
    days = sorted(r.day for r in validate_requests(requests).where(F.col("status") == "valid").select("day").distinct().collect())
    return days or [(today or dt.datetime.now(dt.timezone.utc).date()) - ONE_DAY]


def request_outcomes(requests: DataFrame, report: CompactionReport) -> DataFrame:
    """One row per request: request_id, requested_day, day, status and outcome.

    outcome is ``compacted``, ``no_log`` for a day skipped for missing log
    data, or null for an invalid request. A day that ran without a request has
    a row with status ``default``.
    """
    ran = [(d, "compacted") for d in report.days] + [(d, "no_log") for d in report.skipped_days]
    outcomes = requests.sparkSession.createDataFrame(ran, "_ran date, outcome string")
    return (
        validate_requests(requests)
        .join(outcomes, F.col("day") == F.col("_ran"), "full")
        .select("request_id", "requested_day", F.coalesce("day", "_ran").alias("day"), F.coalesce("status", F.lit("default")).alias("status"), "outcome")
    )


def outcomes_path(out: str) -> str:
    """Where backfills into the table at ``out`` tell what became of each request."""
    return f"{out.rstrip('/')}_requests"


def backfill(
    log: DataFrame,
    requests: DataFrame,
    out: str | None = None,
    mode: str = "overwrite",
    today: dt.date | None = None,
    spec: EventSpec = DEFAULT_SPEC,
    layout: str = "cluster",
) -> tuple[DataFrame, CompactionReport]:
    """Compact every distinct valid requested day in one job.

    Days whose log, or whose next day's hour 00, has no rows are skipped and
    reported. Returns the compacted rows and the report. When ``out`` is given
    the rows are written there (only the partitions they fill are replaced),
    and every request's outcome is added, with the time of the run, to the
    table beside it (see ``outcomes_path``).
    """
    days = requested_days(requests, today)
    presence = log_presence(log, days)
    ready = [d for d in days if all(presence[d])]
    report = CompactionReport(days=ready, skipped_days=[d for d in days if not all(presence[d])], output=out)
    rows = compacted_days(log, ready, spec, layout=layout)
    if out is not None:
        write_compacted(rows, out, mode, spec)
        request_outcomes(requests, report).withColumn("ran_at", F.current_timestamp()).write.mode("append").parquet(outcomes_path(out))
    return rows, report


def dedupe_history(history: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Repair a compacted table where days were appended twice.

    One row per distinct event value (world included); the largest
    ``_repeated`` wins because every copy is a lower bound. ``date`` is
    recomputed from the event time.
    """
    from tidelog.functions.time import date_from_epoch

    merged = history.groupBy(*spec.columns).agg(F.max(REPEATED).cast("bigint").alias(REPEATED))
    return merged.withColumn("date", date_from_epoch(F.col(spec.time_column))).select(*compacted_columns(spec))


def diff_against_history(
    fresh: DataFrame, history: DataFrame, day: str | dt.date, spec: EventSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare a fresh compaction of ``day`` with what the table holds for it.

    Both sides are tagged and unioned, then grouped once on the event value,
    so no join on 42 nullable columns is needed. status is ``new``, ``gone``,
    ``changed`` or ``same``.
    """
    d = parse_day(day)
    old = history.where(F.col("date") == F.lit(d)).select(
        *spec.columns, F.col(REPEATED).alias("_old"), F.lit(None).cast("bigint").alias("_new")
    )
    new = fresh.select(*spec.columns, F.lit(None).cast("bigint").alias("_old"), F.col(REPEATED).alias("_new"))
    both = old.unionByName(new).groupBy(*spec.columns).agg(
        F.max("_old").cast("bigint").alias("old_repeated"), F.max("_new").cast("bigint").alias("new_repeated")
    )
    status = (
        F.when(F.col("old_repeated").isNull(), "new")
        .when(F.col("new_repeated").isNull(), "gone")
        .when(F.col("old_repeated") != F.col("new_repeated"), "changed")
        .otherwise("same")
    )
    return both.withColumn("status", status)
