"""Collocations against a count of every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import collocations

ROWS = "text string, lang string, phrase string, n string"


def slow_collocations(rows: list[tuple], least: int, per_language: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und", *words[i:i + n]] += 1
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    result = []
    for (lang, *words), a in found.items():
        inside = lambda p: p[0] == lang and len(p) > len(words) + 1 and any(
            list(p[i:i + len(words)]) == words for i in range(1, len(p)))
        if any(100 * b >= 80 * a for p, b in found.items() if inside(p)):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((2_000_000 * a // (x + y), k, (x, y))
                                      for k, (x, y) in enumerate(cuts))
        result.append((lang, " ".join(words), a, left, right, totals[lang], score))
    ranked = []
    for lang in totals:
        rows = sorted((r for r in result if r[0] == lang),
                      key=lambda r: (-r[6], -r[2], r[1].encode()))[:per_language]
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(rows)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    words = ["a", "The", "the", "of", "état", "ÉTAT", "x-1", "new", "york", "中", "(b)"]
    text = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n"])
                             for _ in range(n))
    made = [(text(rnd.randint(0, 60)), rnd.choice(["en", "en", "fr", None]), "x", "y")
            for _ in range(150)]
    made += [("in the city of new york today", "en", "x", "y")] * 20
    return made + [(None, "en", None, None), ("", None, None, None), (" \t.\n", "de", None, None)]


def test_collocations_equal_a_full_count(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, ROWS)
    got = collocations.collocations(docs, 6, 40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, 6, 40)
    # Small groups, summaries and sendings give the same phrases.
    monkeypatch.setattr(collocations, "GROUP_CHARS", 50)
    monkeypatch.setattr(collocations, "GATHERED", 100)
    monkeypatch.setattr(collocations, "COUNTERS", 20)
    monkeypatch.setattr(collocations, "HELD", 50)
    monkeypatch.setattr(collocations, "PACKED", 3)
    assert sorted(map(tuple, collocations.collocations(docs, 6, 40).collect())) == (
        slow_collocations(rows, 6, 40))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_hash():
    rnd = random.Random(2)
    for least in (5, 40):
        seen = [int(rnd.paretovariate(0.3)) % 3000 for _ in range(20_000)]
        summary = collocations.Summary(len(seen) // least + 1)
        for at in range(0, len(seen), 700):
            summary.add(*np.unique(np.array(seen[at:at + 700], np.uint64), return_counts=True))
        true = {h for h, n in Counter(seen).items() if n >= least}
        found = set(summary.frequent(least).tolist())
        assert true <= found and summary.lost < least
