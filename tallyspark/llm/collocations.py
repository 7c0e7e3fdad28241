"""Collocations: phrases of two to four words that occur together more than their parts suggest.

Most phrases of a corpus are rare, and counting them all would shuffle more than the corpus
itself. So Misra-Gries summaries first find the hashes of those that may be frequent. Hashes are
dealt to partitions, each with one summary of more counters than the partition's occurrences
divided by the wanted count. Such a summary loses less than that count of any phrase, so every
frequent phrase survives, in bounded memory. A phrase is only looked at if its words, and then its
word pairs, have survived before it. A last pass over the texts counts the survivors exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import GROUP_CHARS, LOWER, bounded_batches, saved
from tallyspark.llm.hashing import BASE, INVERSE, hash_filter, may_hold, mixed, powers

MIN_COUNT = 30
PHRASES_PER_LANGUAGE = 2_000
#: A phrase is dropped if a longer one makes up this share of its occurrences.
COVERED_PERCENT = 80
LONGEST = 4
#: Counters of one summary, hashes and phrases a task gathers before it sends them on, hashes per row.
COUNTERS = 200_000
GATHERED = 3_000_000
HELD = 500_000
PACKED = 4_096

# What each byte is: 0 part of a word, 1 white space between words, 2 the end of a piece.
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[list(b" \t")] = 1
BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = 2
GrammedTexts = tuple[bytes, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]


class PhraseHasher:
    """Hashes the words and phrases of many texts at once."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def phrases(self, texts: list[bytes], languages: np.ndarray) -> GrammedTexts:
        """Texts joined, starts and ends of their words, and for one to four words: the hash of
        the phrase that starts at each word, and whether it lies within a piece.

        ``languages`` has a hash for each text; phrases of two languages never share theirs.
        """
        data = b"\n".join(texts).translate(LOWER) + b"\n"
        codes = np.frombuffer(data, np.uint8)
        if len(self.powers) <= len(codes):
            self.powers = powers(BASE, len(codes) + 1)
            self.inverses = powers(INVERSE, len(codes) + 1)
        kinds = BYTE_KINDS[codes]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * self.powers[:len(codes)], out=sums[1:])
        words = (sums[ends] - sums[starts]) * self.inverses[starts]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        text = np.searchsorted(np.cumsum(lengths), starts, side="right")
        words = mixed(words ^ languages[text])
        piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        hashes, whole = [words], [np.ones(len(words), bool)]
        for n in range(2, LONGEST + 1):
            count = max(len(words) - n + 1, 0)
            hashes.append(mixed(hashes[-1][:count] * BASE + words[n - 1:]))
            whole.append(piece[:count] == piece[n - 1:])
        return data, starts, ends, hashes, whole


def survivors(hashes: list[np.ndarray], whole: list[np.ndarray], table: np.ndarray | None,
              sizes: range) -> Iterator[tuple[int, np.ndarray]]:
    """For each phrase length in ``sizes``, where the phrases stand that may be frequent.

    These lie within a piece, and the table of survivors holds their words and word pairs.
    """
    good = None if table is None else [may_hold(table, h) & w for h, w in zip(hashes[:2], whole)]
    for n in sizes:
        ok = whole[n - 1].copy()
        parts = min(n - 1, 2)
        for at in range(n - parts + 1 if parts else 0):
            ok &= good[parts - 1][at:at + len(ok)]
        yield n, np.flatnonzero(ok)


def language_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[
        tuple[list[bytes], np.ndarray, list[str]]]:
    """Texts in groups of bounded size, with the hash and the name of each one's language."""
    texts, languages, names, size = [], [], [], 0
    for batch in batches:
        for lang, code, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            texts.append(text)
            languages.append(code)
            names.append(lang)
            size += len(text)
            if size >= GROUP_CHARS:
                yield texts, np.array(languages, np.int64).view(np.uint64), names
                texts, languages, names, size = [], [], [], 0
    if texts:
        yield texts, np.array(languages, np.int64).view(np.uint64), names


def counted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with their summed counts."""
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1)))
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """A Misra-Gries summary: the largest of many counts, each too small by at most ``lost``."""

    def __init__(self, counters: int):
        self.counters, self.lost = counters, 0
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary that has lost nothing."""
        self.waiting.append((hashes, counts))
        if sum(len(h) for h, _ in self.waiting) > self.counters:
            self.settle()

    def settle(self) -> None:
        parts = [(self.hashes, self.counts), *self.waiting]
        self.waiting = []
        self.hashes, self.counts = counted(*(np.concatenate(column) for column in zip(*parts)))
        if len(self.counts) > self.counters:
            at = len(self.counts) - self.counters - 1
            cut = np.partition(self.counts, at)[at]
            self.lost += int(cut)
            keep = self.counts > cut
            self.hashes, self.counts = self.hashes[keep], self.counts[keep] - cut

    def frequent(self, least: int) -> np.ndarray:
        """All hashes that may have been counted ``least`` times."""
        self.settle()
        return self.hashes[self.counts + self.lost >= least]


def packed_counts(table, sizes: range, partitions: int) -> Callable:
    """A task that counts the hashes of phrases and packs them by partition.

    Hashes of one partition are told apart by their lower halves; phrases that share one only
    count as more frequent than they are.
    """
    def pack(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.unique(np.concatenate(gathered), return_counts=True)
        parts = (hashes >> np.uint64(32)) % np.uint64(partitions)
        order = np.argsort(parts, kind="stable")
        parts, hashes, counts = parts[order], hashes[order].astype(np.uint32), counts[order]
        bounds = np.searchsorted(parts, np.arange(partitions + 1, dtype=np.uint64))
        for part, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            cuts = [(at, min(at + PACKED, end)) for at in range(start, end, PACKED)]
            if cuts:
                # The first row has only the number of occurrences, and is sorted to the front.
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * (len(cuts) + 1), pa.int32()),
                    pa.array([int(counts[start:end].sum())] + [0] * len(cuts), pa.int64()),
                    pa.array([b""] + [hashes[a:b].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([b""] + [counts[a:b].astype(np.int32).tobytes() for a, b in cuts],
                             pa.binary())], names=["part", "mass", "hashes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, gathered, size = PhraseHasher(), [], 0
        for texts, languages, _ in language_batches(batches):
            *_, hashes, whole = hasher.phrases(texts, languages)
            for n, at in survivors(hashes, whole, table and table.value, sizes):
                gathered.append(hashes[n - 1][at])
                size += len(at)
            if size >= GATHERED:
                yield from pack(gathered)
                gathered, size = [], 0
        if size:
            yield from pack(gathered)

    return count


def maybe_frequent(texts: DataFrame, table: np.ndarray | None, sizes: range, partitions: int,
                   least: int) -> np.ndarray:
    """A filter of all phrases of ``sizes`` words that occur ``least`` times or more."""
    sent = None if table is None else texts.sparkSession.sparkContext.broadcast(table)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, mass, summary = None, 0, None

        def finish() -> Iterator[pa.RecordBatch]:
            if summary is not None:
                found = summary.frequent(least).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["hash"])

        for batch in batches:
            for part, more, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now:
                    yield from finish()
                    now, mass, summary = part, 0, None
                if more:
                    mass += more
                    continue
                summary = summary or Summary(mass // least + 1)
                summary.add(np.frombuffer(hashes, np.uint32).astype(np.uint64),
                            np.frombuffer(counts, np.int32).astype(np.int64))
        yield from finish()

    rows = texts.mapInArrow(packed_counts(sent, sizes, partitions),
                            "part int, mass bigint, hashes binary, counts binary")
    return hash_filter(rows.repartition(partitions, "part")
                       .sortWithinPartitions("part", F.desc("mass"))
                       .mapInArrow(merge, "hash bigint"))


class PhraseTexts:
    """Counts phrases under their hashes and keeps the text of each once."""

    def __init__(self) -> None:
        self.counts: dict[int, int] = {}
        self.texts: dict[int, tuple[str, bytes]] = {}

    def add(self, hashes: np.ndarray, text_of: Callable[[int], tuple[str, bytes]]) -> None:
        """Count ``hashes``; ``text_of`` gives language and phrase at a place among them."""
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        for key, at, n in zip(found.tolist(), first.tolist(), counts.tolist()):
            if key in self.counts:
                self.counts[key] += n
            else:
                self.counts[key] = n
                self.texts[key] = text_of(at)

    def packed(self, partitions: int) -> Iterator[pa.RecordBatch]:
        """Rows of phrases joined by line ends, which no phrase holds, with their counts."""
        rows: dict[tuple[str, int], tuple[list[bytes], list[int]]] = {}
        for key, (lang, phrase) in self.texts.items():
            phrases, counts = rows.setdefault((lang, key % partitions), ([], []))
            phrases.append(phrase)
            counts.append(self.counts[key])
        for (lang, part), (phrases, counts) in rows.items():
            for at in range(0, len(phrases), PACKED):
                yield packed_row(lang, part, phrases[at:at + PACKED], counts[at:at + PACKED])


def packed_row(lang: str, part: int, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([lang]), pa.array([part], pa.int32()), pa.array([b"\n".join(phrases)], pa.binary()),
        pa.array([np.array(counts, np.int64).tobytes()])], names=["lang", "part", "phrases", "counts"])


def exact_counts(texts: DataFrame, table: np.ndarray, partitions: int, least: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of one to four words found ``least`` times or more.

    The row of each language with an empty phrase has the number of all its words.
    """
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = PhraseHasher(), PhraseTexts()
        totals: dict[str, int] = {}
        for group, languages, names in language_batches(batches):
            data, starts, ends, hashes, whole = hasher.phrases(group, languages)
            text = np.searchsorted(np.cumsum([len(t) + 1 for t in group]), starts, side="right")
            for number, words in enumerate(np.bincount(text, minlength=len(group)).tolist()):
                totals[names[number]] = totals.get(names[number], 0) + words
            for n, at in survivors(hashes, whole, sent.value, range(1, LONGEST + 1)):
                at = at[may_hold(sent.value, hashes[n - 1][at])]
                held.add(hashes[n - 1][at], lambda i: (
                    names[text[at[i]]],
                    b" ".join(data[starts[at[i]]:ends[at[i] + n - 1]].split())))
            if len(held.counts) >= HELD:
                yield from held.packed(partitions)
                held = PhraseTexts()
        yield from held.packed(partitions)
        for lang, words in totals.items():
            yield packed_row(lang, -1, [b""], [words])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, {}

        def finish() -> Iterator[pa.RecordBatch]:
            found = {phrase: n for phrase, n in sums.items() if n >= least or not phrase}
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([now[0]] * len(found)), pa.array(found, pa.binary()).cast(pa.string()),
                     pa.array(found.values(), pa.int64())], names=["lang", "phrase", "n"])

        for batch in batches:
            for lang, part, phrases, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if (lang, part) != now:
                    yield from finish()
                    now, sums = (lang, part), {}
                for phrase, n in zip(phrases.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
                    sums[phrase] = sums.get(phrase, 0) + n
        yield from finish()

    return (texts.mapInArrow(count, "lang string, part int, phrases binary, counts binary")
            .repartition(partitions, "lang", "part").sortWithinPartitions("lang", "part")
            .mapInArrow(add_up, "lang string, phrase string, n bigint"))


def with_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``l`` and ``r`` are the counts of the two parts."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(
        F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.size(words) - F.col("k")).alias("rest"))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name),
                                             F.col("n").alias(count))
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(cast(2000000 as decimal(8,0)) * cast(a as decimal(20,0))) div (l + r)")
    return (cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
            .groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def uncovered(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1),
        lambda at: F.array_join(F.slice(words, at, size), " "))))
    longer = (phrases.where(F.size(words) > 2)
              .select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))
    ).drop("longer")


def first_of_each(rows: DataFrame, count: int) -> DataFrame:
    """The best ``count`` phrases per language with their ``rank``; a language that holds most
    phrases is first thinned out in 64 parts."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = lambda df, *keys: df.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= count)
    return ranked(ranked(rows.withColumn("part", part), "lang", "part").drop("rank"), "lang")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT,
                 per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    Texts are lower-cased (ASCII letters) and cut into pieces at punctuation and line ends; a
    phrase lies within one piece. Phrases found ``min_count`` times or more are scored by how
    often their two parts occur together, at the weakest of their cuts. Phrases that mostly occur
    inside one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase and of its parts,
    and of all words of the language. A null language counts as ``und`` and a null text as empty.
    Repeated rows are counted again. Equal scores are ordered by count, then by the phrase.
    """
    bounded_batches(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("code"),
                        F.col("text").cast("binary").alias("text")).where("text is not null")
    # A word takes two bytes or more, which bounds the occurrences of any phrase length.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(math.ceil(size / 2 / min_count / COUNTERS),
                     docs.sparkSession.sparkContext.defaultParallelism)
    table = None
    for sizes in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        found = maybe_frequent(texts, table, sizes, partitions, min_count)
        table = found if table is None else table | found
    counts = saved(exact_counts(texts, table, partitions, min_count), "frequent-phrases")
    phrases = counts.where("phrase like '% %'").withColumnRenamed("n", "a")
    best = first_of_each(with_scores(uncovered(phrases), counts), per_language)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
