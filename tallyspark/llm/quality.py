"""Quality rules: plain text measures, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed word unigrams and bigrams are counted: one over every document of
the raw corpus, one over documents that people marked as good. A document's score is the mean
log ratio of the two over its n-grams. Text that looks like the trusted part scores near or
above zero; tables, lists and other junk that is common only in the raw corpus scores low.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import add_from_text, bounded_batches, hash_share

BUCKETS = 1 << 14
TRUSTED_SAMPLE = 20_000
MIN_RATIO = -0.1
MIN_WORDS = 50
REMEMBERED = 300_000
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, base_failed boolean, score double, kept boolean")


class WordHashes(dict):
    """CRC-32 of each word, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = zlib.crc32(word)
        return value


def split_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def hashed_ngrams(hashes: np.ndarray) -> np.ndarray:
    """Bucket numbers of all unigrams and bigrams, given the words' hashes."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate((hashes * np.uint64(0x9E3779B1) >> np.uint64(7),
                           pairs >> np.uint64(40))) & np.uint64(BUCKETS - 1)


def repeated_window_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of three words that occur at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    grams = codes[:n]
    for k in range(1, window):
        # Numbering the grams anew at each step keeps the keys exact for texts of any length.
        keys = grams * (codes.max() + 1) + codes[k:k + n]
        grams = pd.factorize(keys)[0].astype(np.int64)
    repeated = np.flatnonzero(np.bincount(grams)[grams] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[repeated + k] = True
    return int(covered.sum())


def measures(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words))


def ngram_counts(docs: DataFrame, labels: DataFrame, sample: int = TRUSTED_SAMPLE) -> np.ndarray:
    """Counts per bucket over all documents (row 0) and over trusted ones (row 1).

    About ``sample`` trusted documents are used at most, chosen by a hash of their id. All
    documents count for the raw corpus.
    """
    bounded_batches(docs.sparkSession)
    good = labels.where("quality = 1 and doc_id is not null").select(
        F.col("doc_id").cast("long")).distinct()
    share = sample / max(good.count(), 1)
    trusted = good.where(hash_share(F.col("doc_id")) < share).withColumn("trusted", F.lit(True))
    flagged = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(trusted), "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False))
                                                       .alias("trusted"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, totals = WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_trusted in zip(batch["text"], batch["trusted"]):
                words = split_words(text)
                grams = hashed_ngrams(np.fromiter(map(hashes.__getitem__, words), np.uint64,
                                                  len(words)))
                n = np.bincount(grams.astype(np.int64), minlength=BUCKETS)
                totals[0] += n
                if is_trusted:
                    totals[1] += n
        seen = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": seen, "raw": totals[0][seen], "good": totals[1][seen]})

    rows = (flagged.mapInPandas(count, "bucket bigint, raw bigint, good bigint")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect())
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, trusted_count in rows:
        counts[:, bucket] = raw, trusted_count
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """log p(bucket | trusted) - log p(bucket | raw), with one added to each count."""
    smooth = counts + 1.0
    raw, good = smooth / smooth.sum(axis=1, keepdims=True)
    return np.log(good) - np.log(raw)


def score_quality(docs: DataFrame, labels: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Text measures, n-gram score and the keep decision for each document.

    A document fails the base rules with under 50 words or with more than half of its words in
    repeated 3-word windows. It is kept if it passes them and its score is at least
    ``min_ratio``. A null or blank text has no words, scores 0 and fails. Without trusted
    documents every ratio is level, so the score decides nothing. Repeated rows are scored
    alike.
    """
    counts = ngram_counts(docs, labels)
    if not counts[1].any():
        counts[1] = counts[0]
    sent = docs.sparkSession.sparkContext.broadcast(log_ratios(counts))

    def start():
        hashes, ratios = WordHashes(), sent.value

        def score(text: str) -> tuple:
            words = split_words(text)
            found = measures(text, words)
            n, repeats = found[0], found[4]
            failed = n < MIN_WORDS or 100 * repeats > 50 * n
            grams = hashed_ngrams(np.fromiter(map(hashes.__getitem__, words), np.uint64, n))
            ratio = float(ratios[grams.astype(np.int64)].mean()) if n else 0.0
            return *found, failed, ratio, not failed and ratio >= min_ratio

        return lambda texts: list(map(score, texts))

    return add_from_text(docs, [F.col("doc_id").cast("long")], MEASURES, start)
