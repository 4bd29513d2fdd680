"""Each operator applied to a folder of tables; every function takes (spark, folder) and returns a DataFrame.

Where a model is learned, it sees only part of the documents, chosen by a
stable hash of their ids, so that results on the others show its true accuracy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import alignment, decontamination, fingerprints, language, licenses, line_dedup, lm, packing, quality, simhash
from tidelog.llm.text import fold
from tidelog.session import cut_lineage
from tidelog.sources.tables import table


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of it is there."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of three lines or sentences or more that stood in an earlier one."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Fitted on labelled documents outside fold 2 of 4."""
    return quality.fit(docs, labels.filter(fold("doc_id", 4) != 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; ``held_out`` marks those whose labels were never learned."""
    docs = table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality_model(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; ``held_out`` marks those whose texts and languages were never learned."""
    docs = table(spark, folder, "documents")
    found = language.identify_languages(docs, language.fit(docs.filter(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return decontamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to an edited copy and to its neighbour."""
    return fingerprints.fingerprint_documents(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model learned outside fold 1 of 5."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 1
    model, known = lm.fit(docs.filter(~held_out))
    scored = lm.score_texts(docs, model, known)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The documents' pieces with their places in training sequences; ids are given by their checksum."""
    pieces = packing.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(cut_lineage(pieces))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer belong together in every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(table(spark, folder, "documents"), f"{vocabularies}/byte_bpe_50k", f"{vocabularies}/piece_bpe_32k.model")
