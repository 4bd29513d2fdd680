"""Every stage of the corpus pipeline does its work on what the one before it left."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tidelog.llm import decontamination, jobs, simhash
from tidelog.sources.tables import table


def test_stages_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = table(spark, folder, "documents").withColumn("_found", F.lit("f")).withColumn("_own", F.lit("o"))
    left, stages = [docs.cache()], dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        left.append(stages[name](spark, left[-1], folder).cache())
        assert left[-1].columns == docs.columns
        assert left[-1].join(left[-2], "doc_id", "left_anti").count() == 0
    _, good, fresh, single, clean = left
    labels = table(spark, folder, "labels").join(docs, "doc_id")
    kept = {tuple(r)[:2]: r["count"] for r in labels.join(good.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("quality", "kept").count().collect()}
    assert kept[1, 1] > 20 * kept.get((1, None), 0) and kept[0, None] > 20 * kept.get((0, 1), 0)
    assert fresh.agg(F.sum("n_chars")).first()[0] < good.agg(F.sum(F.length("text"))).first()[0]
    groups = simhash.near_duplicate_groups(fresh).select("component_id").distinct().count()
    assert single.count() == groups < fresh.count()
    benchmark = table(spark, folder, "benchmark")
    assert decontamination.find_benchmark_items(single, benchmark).count() > 0 == decontamination.find_benchmark_items(clean, benchmark).count()
    packed = jobs.packed_sequences(clean)
    assert packed.select("doc_id").distinct().count() == clean.count()


def test_written_stages_end_in_full_sequences(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    lengths = [r.total for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("total")).collect()]
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 2
