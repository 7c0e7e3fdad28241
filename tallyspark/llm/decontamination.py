"""Benchmark decontamination: finds training passages that contain test items.

Test items are indexed by their word pairs with BM25 weights. Every training passage is a query
against that index. Block-max WAND walks the posting lists and skips items, and whole blocks of
postings, that cannot reach the threshold; it returns every item above it. What is retrieved
counts as a leak once both the item's question and its answer overlap with the passage.

Items are searched by size classes, each with passages two to three times as long as its items. So
words scattered over a page never add up to a short item, however long other items are.

Weights are divided by the weight an item gives itself, so one threshold suits items of any
length: a score of 1 means that the passage holds every word pair of the item.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import bounded_batches, saved

K1, B = 1.2, 0.75
POSTING_BLOCK = 64
MIN_SCORE = 0.6
MIN_OVERLAP = 0.5
INDEX_CHARS = 20_000_000
#: Items of fewer words say nothing about a passage.
MIN_WORDS = 3
CLASS_GROWTH = 1.5
EPSILON = 1e-9
#: ASCII punctuation counts as white space, so quoting or reformatting does not hide a leak.
PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
# Ids travel as text, as nulls would turn whole batches of numbers into inexact ones.
SCHEMA = ("doc_id string, row bigint, item_id string, score double, "
          "question_overlap double, answer_overlap double, first_word bigint")


def passage_words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(PUNCTUATION).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's words, cut where its last line or else its last sentence begins.

    The answer has at least three words, as fewer say nothing about a passage.
    """
    body = text.strip()
    cut = body.rfind("\n") + 1 or max((m.end() for m in re.finditer(r"[.?!]\s+", body)), default=0)
    question, answer = passage_words(body[:cut]), passage_words(body[cut:])
    words = question + answer
    size = min(max(len(answer), 3), max(len(words) - 2, 1))
    return words[:len(words) - size], words[len(words) - size:]


def word_pairs(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:]))


@dataclass
class Postings:
    """The items of one word pair in ascending order, with the largest weight per block."""

    items: list[int]
    weights: list[float]

    def __post_init__(self) -> None:
        starts = range(0, len(self.items), POSTING_BLOCK)
        self.block_max = [max(self.weights[i:i + POSTING_BLOCK]) for i in starts]
        self.top = max(self.block_max)


class Cursor:
    """A position in one posting list."""

    def __init__(self, postings: Postings):
        self.list, self.at, self.item = postings, 0, postings.items[0]

    def seek(self, item: int) -> None:
        """Move to the first posting at or after ``item``; past the end the item is infinite."""
        items = self.list.items
        while self.at < len(items) and items[min(self.at | (POSTING_BLOCK - 1),
                                                 len(items) - 1)] < item:
            self.at = (self.at | (POSTING_BLOCK - 1)) + 1
        while self.at < len(items) and items[self.at] < item:
            self.at += 1
        self.item = items[self.at] if self.at < len(items) else math.inf

    def block(self, item: int) -> tuple[float, float]:
        """The largest weight and the last item of the block that would hold ``item``."""
        items, block = self.list.items, self.at // POSTING_BLOCK
        while block < len(self.list.block_max):
            last = items[min((block + 1) * POSTING_BLOCK, len(items)) - 1]
            if last >= item:
                return self.list.block_max[block], last
            block += 1
        return 0.0, math.inf


def block_max_wand(lists: list[Postings], threshold: float) -> dict[int, float]:
    """Every item whose weights over ``lists`` add up to the threshold, with that sum."""
    cursors, found = [Cursor(postings) for postings in lists], {}
    least = threshold - EPSILON
    while True:
        cursors = sorted((c for c in cursors if c.item != math.inf), key=lambda c: c.item)
        bound, pivot = 0.0, None
        for i, cursor in enumerate(cursors):
            bound += cursor.list.top
            if bound >= least:
                pivot = i
                break
        if pivot is None:
            return found
        item = cursors[pivot].item
        while pivot + 1 < len(cursors) and cursors[pivot + 1].item == item:
            pivot += 1
        blocks = [c.block(item) for c in cursors[:pivot + 1]]
        if sum(weight for weight, _ in blocks) >= least:
            for cursor in cursors[:pivot + 1]:
                cursor.seek(item)
            score = sum(c.list.weights[c.at] for c in cursors[:pivot + 1] if c.item == item)
            if score >= least:
                found[item] = score
            goal = item + 1
        else:
            goal = min(last for _, last in blocks) + 1
            if pivot + 1 < len(cursors):
                goal = min(goal, cursors[pivot + 1].item)
        for cursor in cursors[:pivot + 1]:
            cursor.seek(max(goal, item + 1) if goal != math.inf else goal)


def class_length(words: int) -> int:
    """The longest item, in words, of the size class that an item of ``words`` words is in."""
    length = MIN_WORDS
    while length < words:
        length = math.ceil(length * CLASS_GROWTH)
    return length


class ItemIndex:
    """BM25 index of test items over word pairs, with posting lists for each size class."""

    def __init__(self, items: pd.DataFrame, documents: int, mean_pairs: float):
        """``items``: ``item_id, text`` and ``found_in``, the items that hold each word pair."""
        self.ids = items["item_id"].tolist()
        self.parts, postings = [], {}
        for number, (text, found_in) in enumerate(zip(items["text"], items["found_in"])):
            question, answer = question_and_answer(text)
            self.parts.append((word_pairs(question), word_pairs(answer)))
            words = question + answer
            pairs, tf = word_pairs(words), {}
            for pair in zip(words, words[1:]):
                tf[pair] = tf.get(pair, 0) + 1
            norm = K1 * (1 - B + B * (len(words) - 1) / mean_pairs)
            weight = {p: math.log(1 + (documents - found_in[p] + 0.5) / (found_in[p] + 0.5))
                      * tf[p] * (K1 + 1) / (tf[p] + norm) for p in sorted(pairs)}
            own = sum(weight.values())
            length = class_length(len(words))
            for pair, w in weight.items():
                lists = postings.setdefault(pair, {}).setdefault(length, ([], []))
                lists[0].append(number)
                lists[1].append(w / own)
        self.postings = {pair: {length: Postings(*lists) for length, lists in classes.items()}
                         for pair, classes in postings.items()}

    def leaks(self, text: str, min_score: float, min_overlap: float) -> Iterator[tuple]:
        """``item_id, score, question and answer overlap, first word`` of each item found."""
        words = passage_words(text)
        places: dict[int, list[int]] = {}
        lists: dict[int, list[Postings]] = {}
        for at, classes in enumerate(map(self.postings.get, zip(words, words[1:]))):
            if classes is not None:
                for length, postings in classes.items():
                    places.setdefault(length, []).append(at)
                    lists.setdefault(length, []).append(postings)
        best: dict[int, tuple] = {}
        for length, hits in places.items():
            tops = np.fromiter((postings.top for postings in lists[length]), float, len(hits))
            if tops.sum() < min_score - EPSILON:
                continue
            for start, end in self.passages(np.array(hits), tops, length, min_score):
                inside = {(words[i], words[i + 1]) for i in hits[start:end]}
                found = block_max_wand([self.postings[p][length] for p in sorted(inside)], min_score)
                for number, score in found.items():
                    overlaps = tuple(len(part & inside) / len(part) if part else 1.0
                                     for part in self.parts[number])
                    if min(overlaps) >= min_overlap and (number not in best
                                                         or score > best[number][0]):
                        best[number] = (score, *overlaps, hits[start])
        for number, found in sorted(best.items()):
            yield self.ids[number], *found

    @staticmethod
    def passages(hits: np.ndarray, tops: np.ndarray, length: int,
                 min_score: float) -> Iterator[tuple[int, int]]:
        """Ranges of ``hits``, the places of known word pairs, that may hold an item.

        Passages are twice ``length`` long and start every ``length`` words, so each place of an
        item lies in some passage as a whole.
        """
        first = np.unique(np.concatenate((hits // length, np.maximum(hits // length - 1, 0))))
        starts = np.searchsorted(hits, first * length)
        ends = np.searchsorted(hits, (first + 2) * length)
        sums = np.concatenate(([0.0], np.cumsum(tops)))
        enough = sums[ends] - sums[starts] >= min_score - EPSILON
        yield from zip(starts[enough].tolist(), ends[enough].tolist())


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over blocks of items; together they cover all items, with shared statistics."""
    texts = items.where("text is not null").select(F.col("item_id").cast("string"),
                                                   "text").distinct()

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, key in zip(batch["text"], batch["key"]):
                question, answer = question_and_answer(text)
                words = question + answer
                found = sorted(word_pairs(words)) if len(words) >= MIN_WORDS else []
                yield pd.DataFrame({"key": key, "a": [a for a, _ in found],
                                    "b": [b for _, b in found]})

    keyed = texts.withColumn("key", F.xxhash64("item_id", "text"))
    rows = saved(keyed.mapInPandas(pairs, "key bigint, a binary, b binary"),
                 "item-pairs")
    total = rows.agg(F.countDistinct("key").alias("n"), F.count("*").alias("pairs")).first()
    if not total["n"]:
        return
    spread = rows.join(rows.groupBy("a", "b").agg(F.count("*").alias("n")), ["a", "b"])
    size = keyed.agg(F.sum(F.length("text"))).first()[0]
    blocks = max(1, math.ceil(size / INDEX_CHARS))
    block = F.pmod(F.col("key"), F.lit(blocks))
    for number in range(blocks):
        found = spread.where(block == number).select("key", "a", "b", "n").toPandas()
        found_in: dict[int, dict] = {}
        for key, a, b, n in found.itertuples(index=False):
            found_in.setdefault(key, {})[bytes(a), bytes(b)] = n
        part = keyed.where(block == number).orderBy("item_id", "text").toPandas()
        part = part[part["key"].isin(found_in)].reset_index(drop=True)
        part["found_in"] = part["key"].map(found_in)
        if len(part):
            yield ItemIndex(part, total["n"], total["pairs"] / total["n"])


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
               min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Test items found in training documents.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap, first_word``: one row
    for each document row and item found in it, from the passage with the highest score;
    ``first_word`` is the place of the passage's first word pair that a test item has. Whole
    texts are searched. Null and blank texts leak nothing; an item with a null text or
    of fewer than three words is never found. An item repeated under several ids is reported under each; repeated
    document rows are reported again.
    """
    return leaks_by_row(docs, items, min_score, min_overlap).drop("row")


def leaks_by_row(docs: DataFrame, items: DataFrame, min_score: float,
                 min_overlap: float) -> DataFrame:
    """What ``find_leaks`` returns, and as ``row`` the hash of the text that holds the item.

    The index is sent to the tasks in blocks of about ``INDEX_CHARS`` characters of items, and
    each block takes one pass over the documents.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    texts = docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("row"),
                        "text").where("text is not null")
    found = [texts.mapInPandas(searcher(spark.sparkContext.broadcast(index), min_score,
                                        min_overlap), SCHEMA) for index in item_blocks(items)]
    result = functools.reduce(DataFrame.unionByName, found, spark.createDataFrame([], SCHEMA))
    return result.withColumns({c: F.col(c).cast("long") for c in ("doc_id", "item_id")})


def searcher(sent, min_score: float, min_overlap: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, row, *leak)
                    for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"])
                    for leak in sent.value.leaks(text, min_score, min_overlap)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    return search


def without_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
                  min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``docs`` without the rows that contain a test item; all columns stay.

    Rows are told apart by their id, null or not, and a hash of their text, so clean rows that
    share an id with a leaking one stay.
    """
    leaked = leaks_by_row(docs, items, min_score, min_overlap).select("doc_id", "row").distinct()
    # All columns travel in one, so that none can clash with the names of the join.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("it"),
                       F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.join(leaked, rows["id"].eqNullSafe(leaked["doc_id"])
                     & (rows["hash"] == leaked["row"]), "left_anti").select("it.*")
