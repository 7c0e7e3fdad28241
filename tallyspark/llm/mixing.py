"""Mixing sources to target weights.

Every document gets a random place within its source, fixed by a hash. Running totals of word
counts in that order tell where each source reaches its budget, and the cut is made exactly
there; a budget above the source's size repeats the source for another epoch.

The order is built in two levels so that no task sees a whole source: hash ranges hold about
the square root of all rows, and the running totals add up first over ranges, then inside each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, groups: Sequence[str], value: str, order: Sequence[str],
                  name: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the same group in the given order."""
    span = (Window.partitionBy(*groups).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn(name, F.coalesce(F.sum(value).over(span), F.lit(0)))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   max_epochs: int) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size``, one row per source.

    Sources in code point order, null last, take the weights in turn. They share
    ``share`` times the whole size by weight, none above ``max_epochs`` times its own size.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weighed = sources.select("source", "source_size", (F.col("source_size") * max_epochs)
                             .cast("double").alias("cap"),
                             F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                          (turn + 1).cast("int")).alias("weight"))
    # With the k sources of the lowest caps per weight full, the others share what is left.
    # The right k gives the highest level per weight.
    by_cap = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    full = weighed.select("weight", "cap", F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0))
                          .alias("full_cap"),
                          F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0)).alias("full_weight"))
    whole = weighed.agg(F.sum("weight").alias("all_weight"),
                        (F.sum("source_size") * share).alias("wanted"))
    level = full.crossJoin(F.broadcast(whole)).agg(F.max(
        (F.col("wanted") - F.col("full_cap")) / (F.col("all_weight") - F.col("full_weight")))
        .alias("level"))
    return weighed.crossJoin(F.broadcast(level)).select(
        "source", "source_size",
        F.least("cap", F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, size, source, source_size, target, taken`` with one row per input row.
    ``taken`` counts repeats: a source's whole epochs take every document fully, and the last
    epoch stops at the exact word where the budget, rounded to whole words, is used up. Null
    and blank texts have size 0 and are taken 0 times. Null sources form one source, the last.
    Reruns agree; equal repeated rows share their places in any order.
    """
    rows = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")), "sizes")
    ranges = max(1, math.isqrt(rows.count()))
    # The range is the place scaled to 0 .. ranges - 1; equal places share a range.
    scaled = F.shiftrightunsigned("place", 33).cast("long") * ranges
    rows = rows.withColumn("range", F.shiftright(scaled, 31)).withColumn(
        "order", F.shiftrightunsigned("place", 1))
    sums = saved(rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")),
                 "range-sizes")
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, max_epochs)
    before = running_total(sums, ["source"], "range_size", ["range"], "before_range")
    budgets = before.join(targets, before["source"].eqNullSafe(targets["source"])).select(
        before["source"].alias("range_source"), F.col("range").alias("range_no"), "before_range",
        "source_size", "target")
    placed = running_total(rows, ["source", "range"], "size", ["order", "doc_id"], "before_row")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before_range") - F.col("before_row")
    return placed.join(budgets, placed["source"].eqNullSafe(budgets["range_source"])
                       & (placed["range"] == budgets["range_no"])).select(
        "doc_id", "size", "source", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest)))
        .cast("long").alias("taken"))
