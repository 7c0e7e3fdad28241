"""The corpus pipeline on a small corpus of which every decision is known. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LETTERS = {"aa": "etaoin shr", "bb": "uwkyzqj gm"}
COLUMNS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, score string, "
           "lang_pred string, removed_lines string, size string, leaked_id string")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Two invented languages, each with sentences of its own words, and documents for each stage."""
    rnd = random.Random(21)
    words = {lang: ["".join(rnd.choices(letters.replace(" ", ""), k=rnd.randint(2, 7))) for _ in range(400)]
             for lang, letters in LETTERS.items()}
    text = lambda lang, n: " ".join(rnd.choices(words[lang], k=n))
    rows, kept = [], {}

    def add(content, lang, keep=True, result=None):
        number = len(rows)
        rows.append((number, content, lang, f"site{number % 7}", 1, *"vwxyz"))
        if keep:
            kept[number] = content if result is None else result
        return number

    for i in range(80):
        add(text("ab"[i % 2] * 2, 60), "ab"[i % 2] * 2)
    # Text without letters, without text, and in a language that no label names.
    for content in (None, "", "12 34 ½", " ".join("".join(rnd.choices("дйлжпф", k=5)) for _ in range(60))):
        add(content, None, keep=False)
    menu = "home about contact imprint of all the sites"
    for i in range(14):
        own = text("aa", 60)
        add(f"{menu}\n{own}", "aa", result=None if i == 0 else own)
    copy = text("bb", 300)
    add(copy, "bb")
    for _ in range(3):  # on fewer sites than make a line boilerplate
        add(copy, "bb", keep=False)
    item = text("aa", 25)
    add(f"{text('aa', 80)} {item} {text('aa', 80)}", "aa", keep=False)
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, text("bb", 900)), (3, None)], "item_id bigint, text string").write.parquet(
        f"{root}/benchmark.parquet")
    return root, rows, kept


def test_each_stage_decides_as_planned(spark, corpus):
    root, rows, kept = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, root), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == [len(rows) - 4, len(rows) - 4, len(rows) - 7, len(kept)]
    got = docs.collect()
    assert {r.doc_id: r.text for r in got} == kept
    # Columns named like those that stages add keep their values.
    assert all(tuple(r)[4:] == rows[r.doc_id][4:] for r in got)


def test_mix_covers_what_the_stages_kept(spark, corpus):
    root, _, kept = corpus
    mix = corpus_pipeline.run(spark, root)
    rows = mix.collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(text.split()) for i, text in kept.items()}
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(len(t.split()) for t in kept.values()), rel=0.02)
    assert mix.where(F.col("taken") > 2 * F.col("size")).isEmpty()
