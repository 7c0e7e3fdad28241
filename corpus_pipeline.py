"""From raw documents to a training mix, in five stages.

Each stage works on all that the one before it kept. ``run`` writes what a stage returns to the
shared scratch area and hands the reread table on, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, language_id, line_dedup, mixing, simhash
from tallyspark.llm.common import read_table, saved
from tallyspark.llm.queries import language_vocabulary

# Text in none of the learned languages fits the even background far better than any of them, so its
# score is next to nothing. Short texts full of names and codes still score above this.
MIN_LANGUAGE_SCORE = 0.001


def beside_other_columns(docs: DataFrame, used: list[str],
                         change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change``, which works on the columns ``used``, while all others have neutral names.

    So columns that ``change`` adds never replace those of ``docs``, which come back as they were.
    """
    names = {c: c if c in used else f"column_{i}" for i, c in enumerate(docs.columns)}
    changed = change(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return changed.select(*[F.col(name).alias(c) for c, name in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the corpus is labelled in."""
    model = language_id.train(docs, language_vocabulary())
    return beside_other_columns(docs, ["text"], lambda rows: language_id.identify(
        rows, model, *rows.columns).where((F.col("lang_pred") != language_id.UNDETERMINED)
                                          & (F.col("score") >= MIN_LANGUAGE_SCORE)))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sites share out of all documents but the first."""
    return beside_other_columns(docs, ["doc_id", "text", "source"], line_dedup.remove_boilerplate)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first_of_groups(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say how many words of each document the training mix takes."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
