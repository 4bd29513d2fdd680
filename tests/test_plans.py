"""Plan shapes that keep the jobs cheap at scale: shuffles, pushdown, pruning, join strategies."""

import re

import pytest

from frames import data_dir
from tidelog import jobs
from tidelog.plans import compaction
from tidelog.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", plan))


def test_compaction_merges_copies_before_clustering(spark):
    df = compaction.compacted_days(tables.event_log(spark, data_dir("sf0.01")), ["2026-03-03"])
    plan = _plan(df)
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert _shuffles(plan) == 3 and exchanges[0] == "world_id" and exchanges[1] != "world_id"
    assert "partial_count" in plan[plan.rfind("Exchange hashpartitioning") :]


def test_day_selection_reaches_the_scan(spark):
    df = compaction.compacted_days(tables.event_log(spark, data_dir("sf0.01")), ["2026-03-03"], layout=None)
    pushed = [line for line in _formatted(df).splitlines() if line.startswith("PushedFilters")]
    text = " ".join(pushed)
    assert "EqualTo(log_date,2026-03-03)" in text and "EqualTo(log_hour,0)" in text
    assert "GreaterThanOrEqual(timestamp,1772496000)" in text and "LessThan(timestamp,1772582400)" in text


def test_reports_read_only_the_columns_they_use(spark):
    plan = _formatted(jobs.late_arrival_profile(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"timestamp", "log_date", "log_hour"}


NO_PAIRS = [
    jobs.logger_pair_overlap,
    jobs.suspect_replayed_batches,
    jobs.logger_run_summary,
    jobs.logger_coverage_audit,
    jobs.feed_health_table,
    jobs.world_silence_spans,
    jobs.feed_batch_calendar,
    jobs.decode_quarantine,
]


@pytest.mark.parametrize("job", NO_PAIRS, ids=lambda j: j.__name__)
def test_no_nested_loop_or_cartesian_joins_and_no_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "InPandas" not in plan


def test_health_reads_the_feed_once(spark):
    plan = _plan(jobs.feed_health_table(spark, data_dir("sf0.01")))
    assert "feed_messages" not in plan


def test_quarantine_reads_the_feed_once_row_by_row(spark):
    from tidelog.plans import feed

    folder = data_dir("sf0.01")
    df = feed.decode_quarantine(tables.feed_messages(spark, folder), tables.logger_runs(spark, folder), tables.worlds(spark, folder))
    plan = _plan(df)
    assert plan.count("feed_messages.parquet") == 1
