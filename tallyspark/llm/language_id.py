"""Language identification with unigram models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, which a forward
algorithm adds up in one sweep. Training uses the same sums: expected piece counts over all
segmentations are re-estimated a few times (expectation maximisation).

Beside the languages stands a background in which all pieces are equally likely. Text in none
of the learned languages fits it better than any of them and so gets a low score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import (WordTable, add_from_text, bounded_batches, hash_share,
                                   sums_by_text, text_groups)

WORD = re.compile(r"[^\W\d_]+")
START = "▁"
#: Longer words are learned from in parts; they are scored as a whole all the same.
LEARNED_LENGTH = 30
#: Letters after which sums over segmentations are scaled, so that long words never reach zero.
SCALED_AFTER = 32
SAMPLE_PER_LANGUAGE = 400
PASSES = 4
UNKNOWN = 1e-7
UNDETERMINED = "und"
BASE = np.uint64(0x100000001B3)


def letter_words(text: str) -> list[str]:
    """Lower-cased runs of letters. Numbers that are no digits, such as fractions, are no letters."""
    words = WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def word_parts(words: list[str]) -> list[str]:
    """Words as the model learns from them, long ones in parts."""
    return [w[i:i + LEARNED_LENGTH] for w in words for i in range(0, len(w), LEARNED_LENGTH)]


def vocabulary(model_path: str) -> list[str]:
    """The vocabulary's pieces of lower-case letters, with or without the word start mark."""
    with open(model_path, "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == START or p.removeprefix(START).isalpha())


class Pieces:
    """Finds vocabulary pieces inside many words at once by rolling hashes."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self.prefixes(np.array([list(map(ord, p))], np.uint64))[0, -1]
                           for p in pieces], np.uint64)
        self.longest = max(map(len, pieces))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    @staticmethod
    def prefixes(codes: np.ndarray) -> np.ndarray:
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
        return out

    def ending_at(self, prefixes: np.ndarray, end: int, size: int) -> np.ndarray:
        """The piece that each word has in its ``size`` characters before ``end``, or the
        number of pieces, which stands for none."""
        power = np.uint64(pow(int(BASE), size, 1 << 64))
        wanted = prefixes[:, end] - prefixes[:, end - size] * power
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, self.order[at], len(self.hashes))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of code points after a start mark, with their places."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        text = "".join(START + words[i] for i in places)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        yield places, codes.reshape(len(places), n + 1).astype(np.uint64)


def forward(pieces: Pieces, codes: np.ndarray, chances: np.ndarray, keep: bool = False):
    """Summed probability of all segmentations of each word, for each column of ``chances``.

    Returns its logarithm, or with ``keep`` all the sums on the way and the pieces found.

    ``chances`` has a last row for "no piece", which is zero. A single character that is no
    piece has the probability ``UNKNOWN`` everywhere.
    """
    prefixes, n = pieces.prefixes(codes), codes.shape[1]
    alpha = np.zeros((n + 1, len(codes), chances.shape[1]))
    alpha[0], found, scale = 1.0, {}, np.zeros((len(codes), chances.shape[1]))
    for end in range(1, n + 1):
        for size in range(1, min(end, pieces.longest) + 1):
            ids = pieces.ending_at(prefixes, end, size)
            some = np.flatnonzero(ids < len(pieces.hashes))
            if keep:
                found[end, size] = some, ids[some]
            alpha[end, some] += alpha[end - size, some] * chances[ids[some]]
            if size == 1:
                none = ids == len(pieces.hashes)
                alpha[end, none] += alpha[end - 1, none] * UNKNOWN
        if end % SCALED_AFTER == 0 and not keep:
            recent = alpha[max(end - pieces.longest, 0):end + 1]
            factor = np.maximum(recent.max(axis=0), 1e-300)
            recent /= factor
            scale += np.log(factor)
    return (alpha, found) if keep else np.log(np.maximum(alpha[n], 1e-300)) + scale


def learn_chances(pieces: Pieces, words: list[str], counts: np.ndarray) -> np.ndarray:
    """Piece probabilities per language from word counts, by expectation maximisation."""
    size = len(pieces.hashes)
    chances = np.vstack((np.full((size, counts.shape[1]), 1.0 / size),
                         np.zeros((1, counts.shape[1]))))
    groups = list(by_length(words))
    for _ in range(PASSES):
        expected = np.full(chances.shape, 0.01)
        for places, codes in groups:
            alpha, found = forward(pieces, codes, chances, keep=True)
            n = codes.shape[1]
            beta = np.zeros_like(alpha)
            beta[n] = counts[places] / np.maximum(alpha[n], 1e-290)
            used, shares = [], []
            for end in range(n, 0, -1):
                known = np.zeros(len(codes), bool)
                for length in range(1, min(end, pieces.longest) + 1):
                    some, ids = found[end, length]
                    if length == 1:
                        known[some] = True
                    part = beta[end, some] * chances[ids]
                    beta[end - length, some] += part
                    used.append(ids)
                    shares.append(alpha[end - length, some] * part)
                beta[end - 1, ~known] += beta[end, ~known] * UNKNOWN
            ids, weights = np.concatenate(used), np.concatenate(shares)
            for column in range(counts.shape[1]):
                expected[:, column] += np.bincount(ids, weights[:, column], size + 1)
        expected[-1] = 0
        chances = expected / expected.sum(axis=0)
    return chances


@dataclass
class LanguageModel:
    """Learned languages and their piece probabilities; the last column is the background."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages) + 1))
        for places, codes in by_length(words):
            out[places] = forward(self.pieces, codes, self.chances)
        return out


def train(docs: DataFrame, vocabulary_path: str,
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are passed over.

    About ``per_language`` documents of each language are used, chosen by a hash of text and
    id. Their word counts come to the driver, which fits the model.
    """
    bounded_batches(docs.sparkSession)
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = Pieces(vocabulary(vocabulary_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: dict[str, Counter] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                totals.setdefault(lang, Counter()).update(word_parts(letter_words(text)))
            for lang, words in totals.items():
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    if languages:
        share = F.create_map(*[x for lang in languages for x in
                               (F.lit(lang), F.lit(per_language / sizes[lang]))])[F.col("lang")]
        sample = known.where(hash_share(F.col("doc_id"), F.col("text")) < share).select("text", "lang")
        rows = (sample.mapInPandas(count, "lang string, word string, n bigint")
                .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas())
    else:
        rows = pd.DataFrame({"lang": [], "word": [], "n": []})
    words = sorted(set(rows["word"]))
    counts = np.zeros((len(words), len(languages)))
    place = {w: i for i, w in enumerate(words)}
    counts[rows["word"].map(place).to_numpy(int),
           rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)] = rows["n"]
    chances = learn_chances(pieces, words, counts) if words else np.zeros(
        (len(pieces.hashes) + 1, len(languages)))
    level = np.full((len(chances), 1), 1.0 / len(pieces.hashes))
    level[-1] = 0
    return LanguageModel(languages, pieces, np.hstack((chances, level)))


def identify(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns ``keep`` of ``docs``.

    ``score`` is the language's share against all others and the background, from 0 to 1. Text
    that is null or has no letter, or any text when nothing was learned, is ``und`` with score
    0. Equal scores go to the language first in code point order. Only ``text`` is looked at,
    and all of it. Input columns called ``lang_pred`` or ``score`` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        learned = sent.value
        table = WordTable(learned.word_scores)

        def label(texts: list[str]) -> list[tuple]:
            found = []
            for group in text_groups(texts):
                words = [letter_words(text) for text in group]
                counts = [len(w) for w in words]
                sums = sums_by_text(table.rows([w for ws in words for w in ws]), counts)
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                odds /= odds.sum(axis=1, keepdims=True)
                for n, row, share in zip(counts, sums, odds):
                    best = int(row[:-1].argmax()) if n and learned.languages else None
                    found.append((UNDETERMINED, 0.0) if best is None else
                                 (learned.languages[best], float(share[best])))
            return found

        return label

    kept = [F.col(f"`{c}`") for c in keep if c.lower() not in ("lang_pred", "score")]
    return add_from_text(docs, kept, "lang_pred string, score double", start)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold from 0, fixed by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
