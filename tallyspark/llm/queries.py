"""The corpus operators applied to the stored tables, as ``query(spark, root)``.

``root`` is the folder with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
Tokenizer files are taken from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (collocations, decontamination, language_id, license_scan, line_dedup,
                            mixing, personal_data, quality, simhash, token_counts, toxicity)
from tallyspark.llm.common import read_table


def language_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the boilerplate lines that many sites share."""
    return line_dedup.remove_boilerplate(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix with set source weights takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"),
                                     token_counts.default_tokenizer_path())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from three of four folds."""
    docs = read_table(spark, root, "documents")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.where(~held_out), language_vocabulary())
    return language_id.identify(docs, model, "doc_id").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two of three folds."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = language_id.fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_by_language(spark: SparkSession, root: str) -> DataFrame:
    """How well toxicity is told in each language, to see which ones lack labelled examples."""
    return toxicity.recall_by_language(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and keep decision of each document."""
    return quality.score_quality(read_table(spark, root, "documents"),
                                 read_table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read_table(spark, root, "documents"),
                                      read_table(spark, root, "benchmark"))


def strongest_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return collocations.collocations(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, as counts, a hash and a text of spans."""
    return personal_data.digest_personal_data(
        personal_data.find_personal_data(read_table(spark, root, "documents")))
