"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares two sentences by the four-letter subsequences that their words share. Letters
of a subsequence may have gaps between them, which cost weight, so an insult with inserted or left
out characters stays close to its plain form. Landmark words, each a sentence of its own, span the
kernel's space (Nyström approximation), and a linear support vector machine separates the sentences
of toxic documents from those of others there.

Not every sentence of a toxic document is toxic, so documents, not sentences, weigh alike. The
machine's margin is a sum over words. A document's score comes from how many of its sentences, and
how many of its single words, lie beyond several distances from the border, and how dense they are:
one clear insult counts, and so do several weaker ones.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import (WordTable, add_from_text, bounded_batches, hash_share, saved,
                                   sums_by_text, text_groups)

# A word with the marks that join its letters when someone spaces or dots them out.
WORD = re.compile(r"\w+(?:[^\w\s]+\w+)*")
# Single letters with one other character, a space or an underscore in every gap.
SPELLED_OUT = re.compile(r"(?<![^\W_])[^\W_](?:(?:[^\w\s]|[ _])[^\W_](?![^\W_])){2,}")
# Sentences end at these marks and at line ends.
SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")
# Longer sentences, such as tables and lists, are cut into parts of this many words.
SENTENCE_WORDS = 50
SENTENCES_AT_ONCE = 256
# Each task of a training step sends a matrix of about 2 MB to the driver.
STEP_TASKS = 4
LETTERS = 32
SPAN = 6
DECAY = 0.4
# Words whose place in the kernel's space a task remembers.
PLACED_WORDS = 40_000
# Words that tell labels apart, and the most common words.
LANDMARKS = (400, 100)
SAMPLE_PER_LABEL = 1_000
# The sample is small but costly to learn from, so it is spread over this many files.
SAMPLE_FILES = 32
# How much all clean examples weigh against all toxic ones; common words then count as clean.
CLEAN_WEIGHT = 2.0
# Distances from the border, toxic side positive, beyond which sentences and words are summed up.
LEVELS = np.array([-0.7, -0.3, 0.1, 0.5])
THRESHOLD = 0.7
# Places of a subsequence's letters after its first one, and the weight of its gaps.
SHAPES = [(shape, DECAY ** (shape[-1] - 3))
          for shape in itertools.combinations(range(1, SPAN), 3)]


def text_sentences(text: str) -> list[list[str]]:
    """The lower-cased words of each sentence that has any.

    Single letters in a row are joined into the word they spell.
    """
    lowered = SPELLED_OUT.sub(lambda m: re.sub(r"[\W_]", "", m[0]), text.lower())
    for mark in SENTENCE_ENDS:
        lowered = lowered.replace(mark, "\n")
    return [words[at:at + SENTENCE_WORDS] for words in map(WORD.findall, lowered.split("\n"))
            for at in range(0, len(words), SENTENCE_WORDS)]


def text_words(text: str) -> list[str]:
    """The words of all sentences."""
    return list(itertools.chain.from_iterable(text_sentences(text)))


def letter_codes(words: list[str], length: int) -> np.ndarray:
    """Words of equal length as rows of small codes between a start and an end code."""
    text = "".join(words).encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(text, "<u4").reshape(len(words), length).astype(np.int64)
    plain = (points >= 97) & (points <= 122)
    codes = np.zeros((len(words), length + 2), np.int64)
    codes[:, 1:-1] = np.where(plain, points - 96, 27 + points % 4)
    codes[:, -1] = LETTERS - 1
    return codes


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """``places, features, weight`` of all subsequences; a row of features for each place."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        codes = letter_codes([words[i] for i in places], int(length))
        for (a, b, c), weight in SHAPES:
            n = codes.shape[1] - c
            if n > 0:
                yield places, ((codes[:, :n] * LETTERS + codes[:, a:a + n]) * LETTERS
                               + codes[:, b:b + n]) * LETTERS + codes[:, c:c + n], weight


def norms(words: list[str]) -> np.ndarray:
    """The length of each word's feature vector, were all its subsequences different."""
    out = np.zeros(len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    for (_, _, c), weight in SHAPES:
        out += np.maximum(lengths - c, 0) * weight ** 2
    return np.sqrt(np.maximum(out, 1.0))


class Landmarks:
    """Kernel values between words and a few landmark words."""

    def __init__(self, words: list[str]):
        self.words = words
        rows: dict[int, np.ndarray] = {}
        scale = norms(words)
        for places, features, weight in subsequences(words):
            for place, row in zip(places, features):
                for feature in row:
                    rows.setdefault(int(feature), np.zeros(len(words), np.float32))[place] += (
                        weight / scale[place])
        self.features = np.array(sorted(rows), np.int64)
        self.weights = np.array([rows[f] for f in self.features.tolist()],
                                np.float32).reshape(-1, len(words))

    def kernel(self, words: list[str]) -> np.ndarray:
        row_of = np.full(LETTERS ** 4, -1, np.int32)
        row_of[self.features] = np.arange(len(self.features))
        out = np.zeros((len(words), len(self.words)), np.float32)
        for places, features, weight in subsequences(words):
            rows = row_of[features]
            for column in range(rows.shape[1]):
                some = rows[:, column] >= 0
                out[places[some]] += weight * self.weights[rows[some, column]]
        return out / norms(words)[:, None]


def fit_svm(sentences: DataFrame, size: int, penalty: float = 1e-7, steps: int = 12) -> np.ndarray:
    """A linear SVM with squared hinge loss by Newton steps; the last weight is the offset.

    ``sentences`` has the columns ``place`` (``size`` 32-bit floats), ``side`` (1 or -1) and
    ``weight``. Tasks add up their part of each step, and only the sums come to the driver.
    """
    w = np.zeros(size + 1)
    for _ in range(steps):
        def sums(batches: Iterator[pd.DataFrame], w: np.ndarray = w) -> Iterator[pd.DataFrame]:
            left, right = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
            for batch in batches:
                x = np.frombuffer(b"".join(batch["place"]), np.float32).reshape(-1, size)
                x = np.hstack((x, np.ones((len(x), 1), np.float32)))
                side = batch["side"].to_numpy()
                weight = batch["weight"].to_numpy() * (side * (x @ w) < 1)
                left += (x * weight[:, None].astype(np.float32)).T @ x
                right += x.T @ (side * weight)
            yield pd.DataFrame({"left": [left.tobytes()], "right": [right.tobytes()]})

        left, right = penalty * np.eye(len(w)), np.zeros(len(w))
        for part in sentences.coalesce(STEP_TASKS).mapInPandas(sums, "left binary, right binary").collect():
            left += np.frombuffer(part["left"]).reshape(left.shape)
            right += np.frombuffer(part["right"])
        before, w = w, np.linalg.solve(left, right)
        if np.allclose(before, w, rtol=1e-3, atol=1e-3):
            break
    return w


@dataclass
class ToxicityModel:
    """The machine's weight of each subsequence, and how hits in a document become a score."""

    table: np.ndarray
    offset: float
    curve: np.ndarray

    def margins(self, words: list[str]) -> np.ndarray:
        """What each word adds to the margin of its sentence, and its own hits."""
        margin = np.zeros(len(words))
        for places, features, weight in subsequences(words):
            margin[places] += weight * self.table[features].sum(axis=1)
        margin = (margin / norms(words))[:, None]
        return np.hstack((margin, self.hits(margin)))

    def hits(self, margins: np.ndarray) -> np.ndarray:
        """How far each word or sentence lies beyond each of ``LEVELS``, at most 1."""
        return np.clip(margins + self.offset - LEVELS, 0, 1)

    def features(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per document: strength of its hits, strength per word, and an offset."""
        share = sums / np.maximum(counts, 20)[:, None]
        return np.column_stack((np.log1p(sums), np.log1p(100 * share), np.ones(len(sums))))

    def scores(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(sums, counts) @ self.curve, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression with a slight penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (weights * (p * (1 - p) + 1e-9))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (weights * (y - p)) - 0.05 * w)
    return w


def telling_words(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How surely each word is more frequent in toxic documents (log-likelihood ratio), else 0."""
    share = toxic.sum() / (toxic.sum() + clean.sum())
    expected = (toxic + clean) * share
    ratio = (toxic * np.log(np.maximum(toxic, 1e-9) / expected)
             + clean * np.log(np.maximum(clean, 1e-9) / (toxic + clean - expected)))
    return np.where(toxic > expected, ratio, 0.0)


def choose_landmarks(words: list[str], toxic: np.ndarray, clean: np.ndarray) -> list[str]:
    """Landmark words, from the numbers of toxic and clean documents that have each word."""
    telling = np.argsort(-telling_words(toxic, clean), kind="stable")
    common = np.argsort(-(toxic + clean), kind="stable")
    chosen = dict.fromkeys([*telling[:LANDMARKS[0]].tolist(), *common[:LANDMARKS[1]].tolist()])
    return [words[i] for i in chosen]


def fit_machine(sample: DataFrame, landmark_words: list[str]) -> tuple[np.ndarray, float]:
    """Subsequence weights and offset, from the sentences of documents with their label ``toxic``."""
    landmarks = Landmarks(landmark_words)
    among = landmarks.kernel(landmark_words)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = (vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])).astype(np.float32)
    documents = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    class_weight = {1: 1 / (1 + CLEAN_WEIGHT) / documents[1],
                    0: CLEAN_WEIGHT / (1 + CLEAN_WEIGHT) / documents[0]}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = Landmarks(landmark_words)
        table = WordTable(lambda words: marks.kernel(words) @ root, PLACED_WORDS)
        examples = ((sentence, 2.0 * toxic - 1, class_weight[toxic] / len(sentences))
                    for batch in batches for text, toxic in zip(batch["text"], batch["toxic"])
                    for sentences in [text_sentences(text)] for sentence in sentences)
        for some in itertools.batched(examples, SENTENCES_AT_ONCE):
            words, side, weight = zip(*some)
            rows = sums_by_text(table.rows(list(itertools.chain(*words))), list(map(len, words)))
            yield pd.DataFrame({"place": [r.tobytes() for r in rows.astype(np.float32)],
                                "side": side, "weight": weight})

    sentences = saved(sample.mapInPandas(place, "place binary, side double, weight double"),
                      "toxicity-sentences")
    w = fit_svm(sentences, root.shape[1])
    table = np.zeros(LETTERS ** 4, np.float32)
    table[landmarks.features] = landmarks.weights @ (root @ w[:-1])
    return table, float(w[-1])


def document_hits(model: ToxicityModel, table: WordTable,
                  texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Summed hits of words and of sentences, and the number of words of each text."""
    split = [text_sentences(text) for text in texts]
    sentences = list(itertools.chain.from_iterable(split))
    lengths = np.fromiter(map(len, sentences), np.int64, len(sentences))
    sums = np.zeros((0, 1 + len(LEVELS)))
    if sentences:
        rows = table.rows(list(itertools.chain.from_iterable(sentences)))
        sums = np.add.reduceat(rows, np.cumsum(lengths) - lengths, axis=0)
    per_sentence = np.column_stack((sums[:, 1:], model.hits(sums[:, :1]), lengths))
    totals = sums_by_text(per_sentence, list(map(len, split)))
    return totals[:, :-1], totals[:, -1]


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from documents whose ``labels.toxic`` is 0 or 1.

    About ``per_label`` documents of each label are used, chosen by a hash of their id. Their
    word counts come to the driver, which chooses the landmarks; their sentences stay in tasks.
    Without words in documents of both labels every text scores 0.5.
    """
    bounded_batches(docs.sparkSession)
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / sizes.get(1, 1)).otherwise(
        per_label / sizes.get(0, 1))
    chosen = marked.where(hash_share(F.col("doc_id")) < share)
    sample = saved(docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
                   .join(F.broadcast(chosen), "doc_id").repartition(SAMPLE_FILES, "doc_id"),
                   "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                totals[toxic].update(set(text_words(text)))
            words = sorted(totals[0].keys() | totals[1].keys())
            yield pd.DataFrame({"word": words, "toxic": [totals[1][w] for w in words],
                                "clean": [totals[0][w] for w in words]})

    rows = (sample.mapInPandas(count, "word string, toxic bigint, clean bigint").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas()
            .sort_values("word"))
    unfitted = np.zeros(4 * len(LEVELS) + 1)
    if not rows["toxic"].sum() or not rows["clean"].sum():
        return ToxicityModel(np.zeros(LETTERS ** 4, np.float32), 0.0, unfitted)
    landmarks = choose_landmarks(rows["word"].tolist(), rows["toxic"].to_numpy(float),
                                 rows["clean"].to_numpy(float))
    model = ToxicityModel(*fit_machine(sample, landmarks), unfitted)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(sent.value.margins)
        for batch in batches:
            sums, counts = document_hits(sent.value, table, batch["text"].tolist())
            yield pd.DataFrame({"toxic": batch["toxic"], "hits": list(sums), "words": counts.astype(int)})

    seen = sample.mapInPandas(hits, "toxic int, hits array<double>, words bigint").toPandas()
    # The sample holds the labels in equal parts; weights restore their real shares.
    weight = np.where(seen["toxic"] == 1, sizes[1] / (seen["toxic"] == 1).sum(),
                      sizes[0] / (seen["toxic"] == 0).sum())
    model.curve = fit_logistic(model.features(np.stack(seen["hits"]), seen["words"].to_numpy()),
                               seen["toxic"].to_numpy(float), weight / weight.mean())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
                   keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``score`` and ``predicted`` for each document row, from its
    whole text alone.

    ``score`` runs from 0 to 1, and ``predicted`` is 1 from ``threshold`` on. A null text counts
    as empty; an empty text has no toxic word and gets the score of harmless text. Repeated rows
    are scored alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        learned = sent.value
        table = WordTable(learned.margins)

        def score(texts: list[str]) -> list[tuple]:
            scores = [learned.scores(*document_hits(learned, table, group))
                      for group in text_groups(texts)]
            return [(s, int(s >= threshold)) for group in scores for s in group.tolist()]

        return score

    return add_from_text(docs, [F.col("doc_id").cast("long"), *map(F.col, keep)], "score double, predicted int", start)


def recall_by_language(docs: DataFrame, labels: DataFrame, folds: int = 3) -> DataFrame:
    """Recall and precision of the score on labelled documents, by language.

    Documents are dealt to ``folds``, and each is judged by a model that has learned from the others
    only. Returns ``lang, documents, labelled, toxic, flagged, hits, recall, precision`` with one row
    per language, null among them. A share of nothing is null. Labels other than 0 and 1 do not count;
    of two labels of one document the larger does.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(folds))
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    marked = saved(docs.select(F.col("doc_id").cast("long"), "lang", "text").join(known, "doc_id"),
                   "labelled-documents")
    judged = [score_toxicity(marked.where(part == fold), train(docs, known.where(part != fold)),
                             keep=["lang", "toxic"]) for fold in range(folds)]
    counts = functools.reduce(DataFrame.unionByName, judged).groupBy("lang").agg(
        F.count("*").alias("labelled"), F.sum("toxic").alias("toxic"), F.sum("predicted").alias("flagged"),
        F.sum(F.col("toxic") * F.col("predicted")).alias("hits"))
    every = docs.groupBy("lang").agg(F.count("*").alias("documents"))
    count = lambda name: F.coalesce(counts[name], F.lit(0)).alias(name)
    return every.join(counts, every["lang"].eqNullSafe(counts["lang"]), "left").select(
        every["lang"], "documents", *map(count, ("labelled", "toxic", "flagged", "hits"))).select(
        "*", F.try_divide("hits", "toxic").alias("recall"), F.try_divide("hits", "flagged").alias("precision"))
