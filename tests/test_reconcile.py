"""Multiset reconciliation: worked examples, odd values and properties against a brute-force count."""

import random
from collections import Counter

from pyspark.sql import functions as F

from frames import assert_same, spark_rows
from tidelog.operators import reconcile as grouping
from tidelog.operators.reconcile import reconcile, reconcile_by_day
from tidelog.reports import loggers
from tidelog.schema import DEFAULT_SPEC, EVENT_COLUMNS
from tidelog.session import cut_lineage

NAN = float("nan")


def _rows(spark, items):
    """items: (log_source, {column: value}); every other event column is null."""
    schema = DEFAULT_SPEC.event_struct().add("log_source", "string")
    data = [tuple(vals.get(c) for c in EVENT_COLUMNS) + (src,) for src, vals in items]
    return spark.createDataFrame(data, schema)


def _counts(df):
    out = {}
    for r in df.collect():
        key = (r["character_id"], r["timestamp"], None if r["faction_nc"] is None else ("nan" if r["faction_nc"] != r["faction_nc"] else r["faction_nc"]))
        out[key] = r["_repeated"]
    return out


def brute_force(items):
    per_source = Counter((src, tuple(sorted((k, x) for k, x in v.items() if x is not None))) for src, v in items)
    best = {}
    for (src, key), n in per_source.items():
        best[key] = max(best.get(key, 0), n)
    return best


def test_copy_examples(spark):
    a = {"character_id": 1, "timestamp": 10}
    b = {"character_id": 2, "timestamp": 10}
    c = {"character_id": 3, "timestamp": 10}
    d = {"character_id": 4, "timestamp": 10}
    items = [("A", a), ("B", a), ("A", b), ("A", c), ("A", c), ("B", c), ("A", d), ("A", d), ("B", d), ("B", d), ("B", d)]
    got = {k[0]: v for k, v in _counts(reconcile(_rows(spark, items))).items()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3}


def test_nulls_nans_and_signed_zero_group_but_null_differs_from_zero(spark):
    items = [
        ("A", {"timestamp": 5, "faction_nc": NAN}),
        ("A", {"timestamp": 5, "faction_nc": NAN}),
        ("A", {"timestamp": 6, "faction_nc": -0.0}),
        ("A", {"timestamp": 6, "faction_nc": 0.0}),
        ("A", {"timestamp": 7}),
        ("A", {"timestamp": 7, "faction_nc": 0.0}),
    ]
    got = _counts(reconcile(_rows(spark, items)))
    assert got == {(None, 5, "nan"): 2, (None, 6, 0.0): 2, (None, 7, None): 1, (None, 7, 0.0): 1}


def test_properties_against_brute_force(spark):
    rng = random.Random(7)
    items = []
    for _ in range(400):
        vals = {"character_id": rng.choice([None, 1, 2**62 + 1, 2**62 + 2]), "timestamp": rng.randrange(3), "amount": rng.choice([None, 0, 5])}
        for src in rng.sample(["r1", "r2", "r3"], rng.randrange(1, 4)):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                items.append((src, vals))
    want = brute_force(items)

    def as_keyed(df):
        return {tuple(sorted((k, r[k]) for k in ("amount", "character_id", "timestamp") if r[k] is not None)): r["_repeated"] for r in df.collect()}

    base = as_keyed(reconcile(_rows(spark, items)))
    assert base == want
    shuffled = items[:]
    rng.shuffle(shuffled)
    renamed = [({"r1": "zz", "r2": "r1", "r3": "q"}[s], v) for s, v in shuffled]
    cloned = renamed + [("clone-of-zz", v) for s, v in renamed if s == "zz"]
    assert as_keyed(reconcile(_rows(spark, cloned))) == want
    one_source = [("solo", v) for _, v in items]
    total = reconcile(_rows(spark, one_source)).agg(F.sum("_repeated")).collect()[0][0]
    assert total == len(one_source)


def test_by_day_layout_keeps_groups_and_sorts_each_task(spark):
    items = [("A", {"world_id": w, "character_id": c, "timestamp": t}) for w in (1, 13, None) for c in (None, 3, 1) for t in (86400 * 2 + 5, 86400 * 3 + 1, 86400 * 2)]
    df = reconcile_by_day(_rows(spark, items), layout="cluster", num_partitions=4)
    parts = df.select("world_id", "date", "character_id", "timestamp", F.spark_partition_id().alias("p")).collect()
    owners = {}
    for r in parts:
        owners.setdefault((r.world_id, r.date), set()).add(r.p)
    assert all(len(p) == 1 for p in owners.values())
    assert len(parts) == len(items)


def test_large_logs_are_grouped_by_tasks_of_bounded_size(spark, monkeypatch):
    n = F.col("id")
    made = {"character_id": n % 5000, "timestamp": 1772496000 + n % 50, "faction_nc": F.when(n % 3 == 0, -0.0).otherwise(0.0)}
    events = [made.get(c, F.lit(None)).cast(t).alias(c) for c, t in DEFAULT_SPEC.fields]
    batch = [F.lit("2026-03-03").cast("date").alias("log_date"), F.lit(1).alias("log_hour"), F.concat(F.lit("run"), n % 2).alias("log_source"), (n % 7).alias("log_batch_id")]
    log = cut_lineage(spark.range(20_000).select(*events, *batch))
    jobs = (reconcile, loggers.suspect_replayed_batches, loggers.grace_rule_losses, loggers.within_source_repeats, loggers.logger_pair_overlap)
    small = [spark_rows(job(log)) for job in jobs]
    monkeypatch.setattr(grouping, "TASK_ROWS", 2000)
    plan = reconcile(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan
    for job, rows in zip(jobs, small):
        assert_same(spark_rows(job(log)), rows, job.__name__)
