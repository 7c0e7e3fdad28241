"""License scans: fixed phrases, and an exact set-similarity join with license notices.

Text blocks are single lines and, as notices are often wrapped, also runs of words across line
breaks. Runs are twice as long as the notice they are compared with and overlap, so each place
of a notice lies in one as a whole, while words scattered over a page do not add up to a match.

A text block matches a notice if it holds at least a given share of the notice's distinct
words, among them those that tell it from other notices. Words are ordered by how rare they are in the whole corpus. A block that matches must
share one of the notice's few rarest words (prefix filter), have enough notice words (length
filter), and have enough of them left after the shared word (positional filter). Only blocks
that pass are compared in full, so the join finds every match without comparing all pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import saved
from tallyspark.llm.text_places import bound, running_sums

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases of whole words, and the label that each stands for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Short notices as their publishers recommend them, with the label of each and the words that tell it
# from notices of other licenses.
NOTICES = {
    "Released under the MIT License": ("mit", "mit"),
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software": ("mit", "permission granted"),
    "Licensed under the Apache License, Version 2.0": ("apache-2.0", "apache 2"),
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted": ("bsd", "redistribution binary"),
    "This work is licensed under the GNU General Public License": ("gpl", "gnu"),
    "This program is free software: you can redistribute it and/or modify it under the terms "
    "of the GNU General Public License": ("gpl", "gnu"),
    "This Source Code Form is subject to the terms of the Mozilla Public License":
        ("mpl-2.0", "mozilla"),
    "Licensed under the Mozilla Public License, Version 2.0": ("mpl-2.0", "mozilla 2"),
    "This work is licensed under a Creative Commons Attribution International License":
        ("creative-commons", "creative commons"),
    "Copyright, all rights reserved": ("reserved", "rights reserved"),
}
CONTAINMENT = 0.8


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text, each with a space before it, and a space at the end."""
    words = F.regexp_replace(F.lower(text), NOT_WORD, " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def words_of(phrase: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in phrase.lower()).split()


def count_of(text: Column, part: str) -> Column:
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit(""))))
                   / len(part)).cast("long")


def phrase_starts(line: Column, phrase: str) -> Column:
    """Word positions at which ``phrase`` stands in text made by ``spaced_words``."""
    # The words before each place are those of all earlier parts, phrases included.
    parts = F.split(line, f" (?={phrase} )", -1)
    counts = F.transform(parts, lambda p: F.size(F.filter(F.split(p, " "), lambda w: w != "")).cast("long"))
    return bound(running_sums(counts), lambda sums: F.slice(sums, F.lit(1), F.size(sums) - 1))


def notice_table(spark: SparkSession, notices: Mapping[str, tuple[str, str]],
                 containment: float) -> DataFrame:
    """``notice`` number, ``label``, ``length``, distinct ``words``, how many of them ``need`` to be in
    a block, and those that ``must`` be."""
    rows = []
    for i, (text, (label, telling)) in enumerate(notices.items()):
        words = words_of(text)
        need = math.ceil(len(set(words)) * containment - 1e-9)
        rows.append((i, label, len(words), sorted(set(words)), need, words_of(telling)))
    return spark.createDataFrame(rows, "notice int, label string, length int, words array<string>, "
                                       "need int, must array<string>")


def word_runs(words: Column, length: int) -> Column:
    """Runs of ``2 * length`` words that start every half ``length``, and so overlap."""
    step = max(length // 2, 1)
    # The lambda binds the words, so that they are not split again for each run.
    return F.flatten(F.transform(F.array(words), lambda all_words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_words), F.lit(1)), F.lit(step)),
        lambda at: F.slice(all_words, at, F.lit(2 * length)))))


def notice_blocks(text: Column, words: Column, held: Column, notices: list[Row]) -> Column:
    """Blocks with enough words for a notice, as ``length`` and distinct notice ``words``.

    Runs of words have the ``length`` of the notices they are for; lines have 0 and are for all.
    ``held`` has the notice words of the whole text. Without enough of them for a notice no
    block can match it, so most texts are not cut up at all.
    """
    array = lambda known: F.array(*[F.lit(w) for w in sorted(known)])
    none = F.array().cast("array<struct<length:int,words:array<string>>>")

    def blocks(parts: Column, length: int, some: list[Row]) -> Column:
        known, least = array({w for r in some for w in r["words"]}), min(r["need"] for r in some)
        found = F.array_distinct(F.filter(
            F.transform(parts, lambda part: F.array_intersect(part, known)),
            lambda block: F.size(block) >= least))
        possible = functools.reduce(Column.__or__, [
            F.size(F.array_intersect(held, array(r["words"]))) >= r["need"] for r in some])
        return F.when(possible & (F.lit(length == 0) | F.contains(text, F.lit("\n"))), F.transform(
            found, lambda block: F.struct(F.lit(length).alias("length"), block.alias("words")))
        ).otherwise(none)

    lines = F.transform(F.split(text, "\n"), lambda line: F.split(spaced_words(line), " "))
    return F.concat(blocks(lines, 0, notices), *[
        blocks(word_runs(words, length), length, [r for r in notices if r["length"] == length])
        for length in sorted({r["length"] for r in notices})])


def scanned_documents(docs: DataFrame, notices: list[Row]) -> DataFrame:
    """One pass over the texts: phrase places, and the blocks that may match a notice."""
    text = F.coalesce("text", F.lit(""))
    known = F.array(*[F.lit(w) for w in sorted({w for r in notices for w in r["words"]})])
    flat = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), text.alias("text"),
                       spaced_words(text).alias("flat"))
    starts = [F.when(F.contains("flat", F.lit(f" {p} ")), phrase_starts(F.col("flat"), p))
              .otherwise(F.array().cast("array<bigint>")) for p in PHRASES]
    words = F.split(F.trim("flat"), " ")
    cut = flat.select("*", F.array_intersect(words, known).alias("held"))
    return cut.select(
        "doc_id", "row",
        F.when(F.col("flat") == "  ", 0).otherwise(count_of(F.col("flat"), " ") - 1)
        .cast("long").alias("n_words"), F.array(*starts).alias("starts"),
        notice_blocks(F.col("text"), words, F.col("held"), notices).alias("blocks"))


def matching_notices(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    """``row, label, share`` for every block that has the words a notice needs.

    ``blocks`` has ``row``, ``block``, the ``length`` of the notices it is for (0 for all) and
    its distinct notice words. The notices must be
    few enough to broadcast, as a hand-made list is.
    """
    seen = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"))
    ranks = {r["word"]: r["n"] for r in seen.collect()}
    order = sorted({w for r in notices.collect() for w in r["words"]},
                   key=lambda w: (ranks.get(w, 0), w))
    rank = F.create_map(*[x for i, w in enumerate(order) for x in (F.lit(w), F.lit(i))])
    ranked = lambda words: F.array_sort(F.transform(words, lambda w: rank[w]))
    sides = notices.select("notice", "label", F.col("length").alias("their_length"),
                           ranked(F.col("words")).alias("theirs"), "need",
                           ranked(F.col("must")).alias("must"))
    index = sides.select("*", F.posexplode(F.slice("theirs", F.lit(1),
                                                   F.size("theirs") - F.col("need") + 1))
                         .alias("their_place", "token"))
    tokens = blocks.select("row", "block", "length", ranked(F.col("words")).alias("ours")).select(
        "*", F.posexplode("ours").alias("our_place", "token"))
    left = 1 + F.least(F.size("ours") - F.col("our_place") - 1,
                       F.size("theirs") - F.col("their_place") - 1)
    shared = F.size(F.array_intersect("ours", "theirs"))
    # The first shared word bounds the overlap, so later ones need no look of their own.
    first = F.element_at(F.array_intersect("ours", "theirs"), 1) == F.col("token")
    return (tokens.join(F.broadcast(index), "token").where("length in (0, their_length)")
            .where((F.size("ours") >= F.col("need")) & (left >= F.col("need")))
            .where(first & (shared >= F.col("need")))
            .where(F.size(F.array_except("must", "ours")) == 0)
            .select("row", "label", (shared / F.size("theirs")).alias("share")))


def scan_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, str]] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices in each document's whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` with
    one row per input row. ``n_base`` counts the places of all phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word position of their starts (null without
    any), ``base_labels`` names the phrases found, and ``labels`` adds those of notices found on
    a line or across line breaks. ``score`` is 1 with a phrase, else the largest share of a notice
    found, else 0. A null text counts as empty. Repeated rows get equal results.
    """
    table = notice_table(docs.sparkSession, notices, containment)
    scans = saved(scanned_documents(docs, table.collect()), "license-scans")
    blocks = scans.select("row", F.posexplode("blocks").alias("block", "it")).select(
        "row", "block", "it.*").distinct()
    found = matching_notices(blocks, table).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share"))
    labels = F.array(*[F.lit(label) for label in PHRASES.values()])
    base = F.array_sort(F.array_distinct(F.filter(
        labels, lambda label, i: F.size(F.get("starts", i)) > 0)))
    starts = F.flatten("starts")
    none = F.array().cast("array<string>")
    return scans.join(found, "row", "left").select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", none))), ",")
        .alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
