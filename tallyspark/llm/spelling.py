"""Spelling variants: words one letter apart, and the more frequent word that each stands for.

Letters are hashed to a few symbols, so that one changed letter can take few forms. All strings one
edit away from a reduced word are generated and joined with the reduced vocabulary; an edit of the
word itself is at most one edit of its reduced form, so no pair is missed. Pairs that meet are
verified on the words as they are written.

All joins are merge joins. Spark takes the generated strings to be as few as the words they come from,
and would otherwise send all of them through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import LOWER, REMEMBERED, bounded_batches, saved
from tallyspark.llm.hashing import BASE, INVERSE, hash_filter, may_hold, mixed, powers

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
SYMBOLS = 8
WORDS_AT_ONCE = 20_000
CELLS_AT_ONCE = 2_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all words of the texts that are long and frequent enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                               pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(LETTERS.findall(text.translate(LOWER).decode("utf-8", "replace")))
            if len(counts) >= REMEMBERED:
                yield rows()
                counts = Counter()
        yield rows()

    bounded_batches(docs.sparkSession)
    texts = docs.where("text is not null").select(F.col("text").cast("binary"))
    return (texts.mapInArrow(count, "word string, n bigint")
            .where(F.length("word") >= MIN_LETTERS)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def symbols_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length, and their symbols (from 1) as rows."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = max(CELLS_AT_ONCE // (2 * SYMBOLS * int(length)), 1)
        for at in range(0, len(places), rows):
            some = places[at:at + rows]
            text = "".join(words[i] for i in some).encode("utf-32-le")
            letters = np.frombuffer(text, "<u4").reshape(len(some), length).astype(np.uint64)
            yield some, mixed(letters * BASE) % np.uint64(SYMBOLS) + np.uint64(1)


def reduced_hashes(words: list[str]) -> np.ndarray:
    """The hash of each word's symbols."""
    out = np.zeros(len(words), np.uint64)
    for places, symbols in symbols_by_length(words):
        out[places] = mixed((symbols * powers(BASE, symbols.shape[1])).sum(axis=1))
    return out


def neighbourhoods(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``places, hashes``: per word a row with the hashes of its symbols after each possible edit.

    Hashes follow from those of the parts before and after the edit. A letter replaced by its own
    symbol gives the word's own hash. Rows are sorted and may repeat a hash.
    """
    for places, symbols in symbols_by_length(words):
        length = symbols.shape[1]
        scale = powers(BASE, length + 1)
        before = np.zeros((len(places), length + 1), np.uint64)
        np.cumsum(symbols * scale[:-1], axis=1, out=before[:, 1:])
        after = before[:, -1:] - before
        edited = [before[:, :-1] + after[:, 1:] * INVERSE]
        for symbol in range(1, SYMBOLS + 1):
            edited.append(before[:, :-1] + after[:, 1:] + np.uint64(symbol) * scale[:-1])
            edited.append(before + after * BASE + np.uint64(symbol) * scale)
        yield places, np.sort(mixed(np.concatenate(edited, axis=1)), axis=1)


def word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[int]]]:
    """Words and their counts in groups large enough to be worked on at once."""
    words, counts = [], []
    for batch in batches:
        words += batch.column(0).to_pylist()
        counts += batch.column(1).to_pylist()
        if len(words) >= WORDS_AT_ONCE:
            yield words, counts
            words, counts = [], []
    if words:
        yield words, counts


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: both orders of each two words that differ by one edit."""
    sc = words.sparkSession.sparkContext

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, counts in word_groups(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(group), pa.array(counts), pa.array(reduced_hashes(group).view(np.int64))],
                names=["near", "near_n", "reduced"])

    reduced = saved(words.select("word", "n").mapInArrow(
        reduce, "near string, near_n bigint, reduced bigint"), "reduced-words")
    sent = sc.broadcast(hash_filter(reduced.select("reduced")))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, _ in word_groups(batches):
            names = pa.array(group)
            for places, hashes in neighbourhoods(group):
                new = np.ones(hashes.shape, bool)
                new[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
                row, column = np.nonzero(new & may_hold(sent.value, hashes))
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(places[row])), pa.array(hashes[row, column].view(np.int64))],
                    names=["word", "reduced"])

    edited = words.select("word", "n").mapInArrow(generate, "word string, reduced bigint")
    return (edited.join(reduced.hint("merge"), "reduced")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where ``word, form`` lead in the end.

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so chains
    are short and never lead back.
    """
    chains = forms.select("word", F.col("form").alias("root"))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(chains.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        if moved.where("further is not null").isEmpty():
            return chains
        chains = moved.drop("further")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts, each with the spelling that it is probably a variant of.

    Words are runs of letters of the Latin-1 range, with ASCII letters in lower case, of five
    letters or more that occur three times or more. Null texts have none, and repeated rows count
    again. Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent word one
    edit away if it is at least twice as frequent, ``form_n`` its count, both else null; of equally
    frequent words it is the first in code point order. ``root`` is where forms lead in the end, or
    the word itself. ``n_near`` counts the words one edit away.
    """
    words = saved(word_counts(docs), "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    larger = -F.col("best.less") >= 2 * F.col("n")
    found = saved(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(larger, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(larger, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
