"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyspark.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def slow_variants(texts: list[str | None]) -> set[tuple]:
    lowered = " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = {w: n for w, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", lowered)).items()
              if len(w) >= 5 and n >= 3}
    letters, form, near = "".join(sorted(set("".join(counts)))), {}, {}
    for word, n in counts.items():
        near[word] = sorted(edits(word, letters) & counts.keys(), key=lambda w: (-counts[w], w))
        if near[word] and counts[near[word][0]] >= 2 * n:
            form[word] = near[word][0]

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
            for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcÉéß", k=rnd.randint(4, 7))) for _ in range(400)]
    # A chain of spellings, each at least twice as frequent as the one before it.
    chain = [w for i in range(7) for w in ["Letter" + "s" * i] * (3 * 2 ** (6 - i))]
    texts = [" ".join(rnd.choices(words, [1 / (1 + i) for i in range(400)], k=60)) for _ in range(80)]
    texts += [" ".join(chain), None, "", "z" * 3000, "z" * 3000 + " " + "z" * 3000, "中文 12 - four"]
    docs = spark.createDataFrame([(t, "x", 1, "y") for t in texts], "text string, word string, n int, near string")
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == slow_variants(texts)
    monkeypatch.setattr(spelling, "SYMBOLS", 2)
    assert set(map(tuple, spelling.spelling_variants(docs).collect())) == set(rows)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_no_join_sends_words_through_the_driver(spark, capsys):
    docs = spark.createDataFrame([("house " * 9 + "houses " * 3,)], "text string")
    words = spelling.word_counts(docs)
    for rows in (spelling.near_words(words), spelling.spelling_variants(docs)):
        capsys.readouterr()
        rows.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
