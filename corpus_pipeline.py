"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote. All but the last return the
columns of the documents table; ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import decontamination, jobs, line_dedup, quality, simhash
from tidelog.session import new_work_dir
from tidelog.sources.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, table(spark, folder, "labels"))
    return docs.filter(quality.score_udf(docs, model)("text") >= quality.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that stood in an earlier document."""
    left = line_dedup.remove_repeated_lines(docs).drop("lines_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_items(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.packed_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written under the shared work folder."""
    docs, out = table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for nth, (_, stage) in enumerate(STAGES):
        path = f"{out}/{nth}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
