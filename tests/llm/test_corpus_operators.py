"""Each corpus operator against a brute-force version, a round trip or known answers.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import math
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import (chat_format, components, decontamination, language_id, license_scan,
                            line_dedup, mixing, quality, simhash, token_counts, toxicity)

DOCS = "doc_id bigint, text string, source string, lang string, score string, size string"
LONG = "word and another word. " * 3000
ODD_TEXTS = [None, "", " \n\t ", "a", "a b", "A a b c", LONG, "x" * 5000,
             "don't   stop <|endoftext|>\n\n 12½ 中文 \U0001F600 ՘",
             "same text here", "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, blank, very long and repeated texts, null ids and names that clash."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "en", "x", "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id at all", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(odd, nothing):
    path = token_counts.default_tokenizer_path()
    library = Tokenizer.from_file(path)
    expected = sorted((len((r.text or "").encode()), len(library.encode(
        r.text or "", add_special_tokens=False).ids)) for r in odd.collect())
    got = token_counts.count_tokens(odd, path, limit=3).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == expected
    assert all(r.over_limit == (r.n_tokens > 3) for r in got)
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_token_counts_of_random_strings():
    with open(token_counts.default_tokenizer_path(), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    rnd = random.Random(5)
    signs = "ab Z'slt re0²9!-\n\t\r  　éßЖ中​|<>"
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 40))) for _ in range(3000)]
    assert counter.count(texts) == [len(e.ids) for e in counter.tokenizer.encode_batch(texts)]


def slow_fingerprint(text: str, size: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    grams = [b" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, odd, nothing):
    rnd = random.Random(3)
    base = [f"w{rnd.randint(0, 400)}" for _ in range(600)]
    texts = []
    for _ in range(60):
        words = list(base)
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = odd.select("doc_id", "text").where("doc_id is not null").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    rows = docs.collect()
    prints = {r.doc_id: slow_fingerprint(r.text or "") for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(nothing).count() == 0
    kept = simhash.keep_first_of_groups(odd)
    assert kept.columns == odd.columns and 0 < kept.count() < odd.count()


def test_each_group_keeps_a_row_when_ids_are_missing_or_repeated(spark):
    rnd = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{rnd.randint(0, 10**6)}" for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (9, d), (None, e), (3, e), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.keep_first_of_groups(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (3, e)], key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 120)}, 200: 200}


def test_boilerplate_stays_in_the_first_document_only(spark, odd, nothing):
    rnd = random.Random(1)
    rows = [(i, "\n".join(rnd.choice(["menu", " menu ", "rare %d" % i, "", "two sites"][:4 + (i < 2)])
                          for _ in range(5)), f"s{i % 9}") for i in range(60)]
    sites, first = defaultdict(set), {}
    for i, text, source in rows:
        for at, line in enumerate(text.split("\n")):
            if line.strip(" "):
                sites[line.strip(" ")].add(source)
                first.setdefault(line.strip(" "), (i, at))
    keep = lambda i, at, x: not x or len(sites[x]) < 4 or first[x] == (i, at)
    expected = {i: "\n".join(x for at, x in enumerate(t.split("\n")) if keep(i, at, x.strip(" ")))
                for i, t, _ in rows}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs, 4).collect()} == expected
    cleaned = line_dedup.remove_boilerplate(odd)
    assert cleaned.count() == odd.count() and cleaned.columns == [*odd.columns, "removed_lines"]
    assert line_dedup.remove_boilerplate(nothing).count() == 0


def test_boilerplate_is_found_whatever_white_space_surrounds_it(spark):
    ends = ["\n", "\r\n", "\t\n", " \f\v\n"]
    rows = [(i, f"\tmenu{ends[i % 4]}\r\nown {i}", f"s{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    assert got == {i: text if i == 0 else f"\r\nown {i}" for i, text, _ in rows}


def test_mix_meets_the_targets(spark, odd, nothing):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 11 else None) for i in range(400)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    # Water level by bisection: each source gets level * weight, at most twice its size.
    weight = dict(zip(sorted((s for s in sizes if s), key=str) + [None], [3, 1, 2, 3, 1]))
    low, high = 0.0, 1e6
    for _ in range(100):
        level = (low + high) / 2
        total = sum(min(level * weight[s], 2 * n) for s, n in sizes.items())
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    for s, n in sizes.items():
        assert abs(target[s] - min(level * weight[s], 2 * n)) < 1e-3
        assert abs(taken[s] - target[s]) <= 0.5
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.mix_sources(nothing).count() == 0


def test_license_scan(spark, odd, nothing):
    texts = ["Cc-By, cc by! General PUBLIC license. all rights all rights reserved",
             "intro\nReleased under the MIT License.", "the license of the mit", "cc bye"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(docs).collect()}
    assert got[0] == (12, 4, 0, 9, "cc-by,gpl,reserved", "cc-by,gpl,reserved", 1.0)
    assert got[1] == (6, 0, None, None, "", "mit", 1.0)
    assert got[2][1:] == (0, None, None, "", "", 0.0) and got[3][1] == 0
    assert license_scan.scan_licenses(odd).count() == odd.count()
    assert license_scan.scan_licenses(nothing).count() == 0


def test_wrapped_license_notices_are_found(spark):
    filler = "plain words about the weather in spring and of nothing else\n" * 20
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that")
    narrow = "\n# ".join("Permission is hereby granted, free of charge, to any person obtaining "
                         "a copy of this software".split())
    scattered = "\n".join(f"{w} {filler}" for w in "licensed under the apache license version".split())
    texts = [filler + bsd, f"x {bsd}\n{filler}", f"{filler}Licensed under the Apache License,\r\nVersion 2.0",
             f"{filler}# {narrow}\n{filler}", scattered]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: "bsd", 1: "bsd", 2: "apache-2.0", 3: "mit", 4: ""}


def test_notices_get_their_own_license_only(spark):
    cases = {"Released under the Apache License.": "", "This work is licensed under the Mozilla Public License": "",
             "Licensed under the Mozilla Public License, Version 2.0": "mpl-2.0",
             "This work is licensed under the General Public License": "gpl",
             "This work is licensed under the License": "", "Licensed under the Apache License, Version 1.1": ""}
    cases |= {text: label for text, (label, _) in license_scan.NOTICES.items()}
    rnd = random.Random(2)
    tokens = sorted({w for text in cases for w in license_scan.words_of(text)})
    made = [" ".join(rnd.sample(license_scan.words_of(text), k=len(license_scan.words_of(text)) - rnd.randint(0, 2))
                     + rnd.sample(tokens, k=2)) for text in license_scan.NOTICES for _ in range(12)]
    texts = [*cases, *made]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {texts[r.doc_id]: set(filter(None, r.labels.split(","))) for r in license_scan.scan_licenses(docs).collect()}
    for text, label in cases.items():
        assert got[text] == ({label} if label else set()), text

    # Every line is compared with every notice.
    for text in made:
        words = set(license_scan.words_of(text))
        expected = {label for phrase, label in license_scan.PHRASES.items() if f" {phrase} " in f" {text} "}
        for notice, (label, telling) in license_scan.NOTICES.items():
            theirs = set(license_scan.words_of(notice))
            if len(words & theirs) >= 0.8 * len(theirs) and set(telling.split()) <= words:
                expected.add(label)
        assert got[text] == expected, text


def test_chat_round_trip(spark):
    hard = ["", "<|end|>", "<\\|end|>", "a <| b", "</s>[INST] ok [/INST]", "  \n", "é\U0001F600", None]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], hard[(c * 3 + t) % len(hard)])
            for c in range(8) for t in range(7)] + [(None, 0, "assistant", "x"), (3, None, "user", "first")]
    rows += [(50, t, "assistant", f"t{t}.") for t in range(1500)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(turns, token_counts.default_tokenizer_path())
    by_conversation = defaultdict(list)
    for r in sorted(formatted.collect(), key=lambda r: r.part):
        by_conversation[r.conv_id].append(r)
        assert len(r.token_ids) == len(r.loss_mask)
    expected = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected[c].append((role or "", text or ""))
    assert {c: [t for r in parts for t in chat_format.read_turns(r.formatted)]
            for c, parts in by_conversation.items()} == expected
    for c, parts in by_conversation.items():
        loss = "".join(chat_format.covered_text(r.formatted, r.loss_starts, r.loss_ends) for r in parts)
        assert loss == "".join(text for role, text in expected[c] if role == "assistant")
    assert len(by_conversation[50]) == 2
    assert chat_format.digest_conversations(formatted).count() == len(expected)
    empty = chat_format.format_conversations(turns.limit(0), token_counts.default_tokenizer_path())
    assert chat_format.digest_conversations(empty).count() == 0


def segmentations(word: str, chances: dict[str, float]) -> float:
    if not word:
        return 1.0
    return sum(chances[word[:n]] * segmentations(word[n:], chances)
               for n in range(1, len(word) + 1) if word[:n] in chances)


def test_forward_sums_all_segmentations():
    import numpy as np
    names = ["▁", "▁a", "a", "b", "ab", "ba", "aba"]
    chances = dict(zip(names, [.1, .2, .1, .15, .2, .05, .2]))
    table = np.array([[c] for c in chances.values()] + [[0.0]])
    for places, codes in language_id.by_length(["abab", "baba", "aaaa"]):
        got = np.exp(language_id.forward(language_id.Pieces(names), codes, table)[:, 0])
        assert got == pytest.approx([segmentations("▁" + w, chances) for w in ("abab", "baba", "aaaa")])


def test_long_pieces_count_in_the_sum():
    import numpy as np
    chances = {"▁": .1, "a": .1, "b": .2, "ab" * 6: .3}
    table = np.array([[c] for c in chances.values()] + [[0.0]])
    [(_, codes)] = language_id.by_length(["ab" * 6])
    got = np.exp(language_id.forward(language_id.Pieces(list(chances)), codes, table)[0, 0])
    assert got == pytest.approx(segmentations("▁" + "ab" * 6, chances))
    pieces = language_id.vocabulary(os.path.join(folder(), "piece_bpe_32k.model"))
    assert max(map(len, pieces)) > 10


def test_long_words_are_summed_up_as_a_whole():
    import numpy as np
    from fractions import Fraction
    chances = {"▁": Fraction(1, 10), "a": Fraction(1, 50), "b": Fraction(1, 90), "abbab": Fraction(1, 10 ** 6),
               "ba": Fraction(1, 700)}
    pieces = language_id.Pieces(list(chances))
    table = np.array([[float(c)] for c in chances.values()] + [[0.0]])
    word = "".join(random.Random(3).choices("ab", k=900))
    sums = [Fraction(1)]
    for end in range(1, len(word) + 2):
        whole = "▁" + word
        sums.append(sum(sums[end - len(p)] * c for p, c in chances.items() if whole[:end].endswith(p)))
    [(_, codes)] = language_id.by_length(language_id.letter_words(word))
    log = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
    assert language_id.forward(pieces, codes, table)[0, 0] == pytest.approx(log)
    assert language_id.letter_words("½ ² ① x² Ⅻa 7") == ["x", "a"]


def test_language_of_held_out_documents(spark, data_dir, odd, nothing):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    from pyspark.sql import functions as F
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.where(~held_out), os.path.join(folder(), "piece_bpe_32k.model"), 60)
    got = language_id.identify(docs.where(held_out), model, "doc_id", "lang").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    strange = language_id.identify(odd, model, *odd.columns).collect()
    assert len(strange) == odd.count()
    assert all(r.lang_pred == "und" for r in strange if r.doc_id in (0, 1, 2))
    unlearned = language_id.train(nothing, os.path.join(folder(), "piece_bpe_32k.model"))
    assert {r.lang_pred for r in language_id.identify(odd, unlearned, "doc_id").collect()} == {"und"}


def test_language_sample_is_bounded_without_ids(spark, monkeypatch):
    seen, learn = [], language_id.learn_chances
    monkeypatch.setattr(language_id, "learn_chances",
                        lambda pieces, words, counts: seen.extend(words) or learn(pieces, words, counts))
    letters = str.maketrans("0123456789", "abcdefghij")
    docs = spark.createDataFrame([(None, str(i).translate(letters), "en") for i in range(2000)], "doc_id bigint, text string, lang string")
    language_id.train(docs, os.path.join(folder(), "piece_bpe_32k.model"), 100)
    assert 50 < len(seen) < 200


def test_toxicity_of_held_out_documents(spark, data_dir, odd, nothing):
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = language_id.fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, labels.where(~held_out))
    got = toxicity.score_toxicity(docs.where(held_out), model).join(labels, "doc_id").collect()
    toxic = [r.predicted for r in got if r.toxic == 1]
    clean = [r.predicted for r in got if r.toxic == 0]
    assert sum(toxic) >= 0.7 * len(toxic) and sum(clean) <= 0.02 * len(clean)
    # A gap or an inserted character leaves an insult closer to itself than to other words.
    marks = toxicity.Landmarks(["idiot", "thereon"])
    for changed in ("id.iot", "idxiot", "idiiot"):
        near, far = marks.kernel([changed])[0]
        assert near > 3 * far
    assert toxicity.score_toxicity(odd, model).count() == odd.count()
    assert {r.score for r in toxicity.score_toxicity(odd, toxicity.train(docs, labels.limit(0))).collect()} == {0.5}
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_recall_by_language_adds_up(spark, data_dir, nothing):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    extra = spark.createDataFrame([(-1, "plain text", "xx"), (-2, None, None)], "doc_id bigint, text string, lang string")
    docs = docs.select("doc_id", "text", "lang").unionByName(extra)
    labels = labels.select("doc_id", "toxic").unionByName(spark.createDataFrame([(-2, 1), (-9, 1)], "doc_id bigint, toxic int"))
    got = toxicity.recall_by_language(docs, labels).collect()
    marked = docs.join(labels.where("toxic in (0, 1)"), "doc_id")
    expected = {r.lang: (r.n, r.t) for r in marked.groupBy("lang").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).collect()}
    assert {r.lang: r.documents for r in got} == {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    assert {r.lang: (r.labelled, r.toxic) for r in got} == {"xx": (0, 0), **expected}
    assert all(r.hits <= min(r.toxic, r.flagged) and r.recall == (r.hits / r.toxic if r.toxic else None) for r in got)
    assert sum(r.hits for r in got) >= 0.6 * sum(r.toxic for r in got)
    assert sum(r.hits for r in got) >= 0.8 * sum(r.flagged for r in got)
    assert toxicity.recall_by_language(nothing, labels).count() == 0


def test_spelled_out_words_are_joined():
    for gap in " _.-*/|+~":
        assert toxicity.text_words(f"You {gap.join('idiot')}, go") == ["you", "idiot", "go"]
    assert toxicity.text_words("snake_case a_b in-line\nx\ny\nz") == [
        "snake_case", "a_b", "in-line", "x", "y", "z"]


def test_quality_measures(spark, odd, nothing):
    text = "a b c a b c\n\n a|b #1\n a|b #1\nx"
    words = quality.split_words(text)
    assert quality.measures(text, words) == (11, 17, 4, 1, 6)
    rnd = random.Random(2)
    for _ in range(300):
        words = [rnd.choice([b"a", b"b", b"c"]) for _ in range(rnd.randint(0, 12))]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        assert quality.repeated_window_words(words) == len(covered)
    labels = spark.createDataFrame([(6, 1), (None, 1), (7, None)], "doc_id bigint, quality int")
    got = quality.score_quality(odd, labels).collect()
    assert len(got) == odd.count() and all(r.base_failed and not r.kept for r in got if r.n_words < 50)
    assert quality.score_quality(nothing, labels).count() == 0


def test_wand_finds_every_item_above_the_threshold():
    rnd = random.Random(4)
    for _ in range(300):
        lists = []
        for _ in range(rnd.randint(0, 8)):
            items = sorted(rnd.sample(range(400), rnd.randint(1, 200)))
            lists.append(decontamination.Postings(items, [rnd.random() for _ in items]))
        sums = defaultdict(float)
        for postings in lists:
            for item, weight in zip(postings.items, postings.weights):
                sums[item] += weight
        expected = {i: s for i, s in sums.items() if s >= 1.5}
        assert decontamination.block_max_wand(lists, 1.5) == pytest.approx(expected)


def test_leaks_are_found_and_clean_texts_kept(spark, odd, nothing):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    item = " ".join(word() for _ in range(30)) + ". " + " ".join(word() for _ in range(6)) + "."
    filler = lambda n: " ".join(word() for _ in range(n))
    half = item[:len(item) // 2]
    docs = spark.createDataFrame(
        [(1, f"{filler(900)} {item.upper().replace('.', ' -')} {filler(500)}", "s"), (2, filler(1500), "s"),
         (3, f"{filler(50)} {half} {filler(50)}", "s"), (4, None, None)], "doc_id bigint, text string, source string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "one"), (None, ""), (8, filler(40))],
                                  "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 5)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [2, 3, 4]
    assert decontamination.without_leaks(odd, items).count() == odd.count()
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(nothing, items).count() == 0


def test_exactly_the_leaking_rows_go_when_ids_are_missing_or_repeated(spark):
    rnd = random.Random(6)
    text = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=4)) for _ in range(n))
    item = f"{text(30)}. {text(6)}."
    clean = [(None, text(90)), (1, text(90)), (2, text(90)), (None, None), (1, None)]
    leaking = [(None, f"{text(40)} {item} {text(40)}"), (1, f"{item} {text(20)}")]
    docs = spark.createDataFrame(clean + leaking, "doc_id bigint, text string")
    items = spark.createDataFrame([(5, item)], "item_id bigint, text string")
    kept = [tuple(r) for r in decontamination.without_leaks(docs, items).collect()]
    assert sorted(kept, key=str) == sorted(clean, key=str)


def test_leaks_equal_a_search_for_the_words_of_short_and_long_items(spark):
    rnd = random.Random(12)
    known = ["".join(rnd.choices("abcdefgh", k=3)) for _ in range(3000)]
    text = lambda n: " ".join(rnd.choices(known, k=n))
    items = [text(n) for n in (3, 4, 6, 9, 15, 15, 40, 41, 120, 700)]
    docs = [f"{text(rnd.randint(0, 300))} {rnd.choice(items)} {text(rnd.randint(0, 300))}" for _ in range(60)]
    docs += [text(500) for _ in range(20)] + items
    # The word pairs of an item, far from each other, are no leak.
    for item in items[4:]:
        words = item.split()
        docs.append(" ".join(f"{a} {b} {text(10 * len(words))}" for a, b in zip(words, words[1:])))
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").withColumn(
        "leaked_id", F.lit(1)).withColumn("row", F.lit(2))
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if f" {item} " in f" {doc} "}
    find = lambda some: {(r.doc_id, r.item_id) for r in decontamination.find_leaks(
        table(docs), table(some).withColumnRenamed("doc_id", "item_id")).collect()}
    assert find(items) == expected
    assert find(items[:-1]) == {(d, i) for d, i in expected if i < len(items) - 1}
    clean = decontamination.without_leaks(table(docs), table(items).withColumnRenamed("doc_id", "item_id"))
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - {d for d, _ in expected}
    assert clean.columns == ["doc_id", "text", "leaked_id", "row"]


def test_sentences_have_bounded_length():
    assert toxicity.text_sentences("One two. 3.5 is a.b! \n\n...\nLast") == [
        ["one", "two"], ["3.5", "is", "a.b"], ["last"]]
    assert toxicity.text_sentences(" .\n") == []
    assert list(map(len, toxicity.text_sentences("word " * 120))) == [50, 50, 20]


def test_svm_separates_by_the_weighed_margin(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    points = rng.normal(size=(400, 3)).astype(np.float32)
    side = np.where(points @ [1.0, -2.0, 0.5] > 0.3, 1.0, -1.0)
    rows = [(p.tobytes(), float(s), 1 / 400) for p, s in zip(points, side)]
    w = toxicity.fit_svm(spark.createDataFrame(rows, "place binary, side double, weight double"), 3)
    assert (np.sign(points @ w[:3] + w[3]) == side).mean() > 0.97
    # At the optimum the examples inside the margin pull equally, but for the slight penalty.
    x = np.column_stack((points, np.ones(400)))
    slack = np.maximum(0, 1 - side * (x @ w)) * side / 400
    assert np.abs(x.T @ slack - 1e-7 * w).max() < 1e-3
