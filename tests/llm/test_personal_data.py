"""Personal data against a search in plain Python. All persons, numbers and texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tallyspark.llm import personal_data, text_places

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def slow_spans(text: str) -> list[tuple]:
    digits = lambda found: re.sub("[^0-9]", "", found)
    valid = {"email": lambda s: True, "ip": lambda s: max(map(int, s.split("."))) <= 255,
             "card": lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)),
             "phone": lambda s: 8 <= len(digits(s)) <= 15}
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text) if valid[kind](m[0])]


def test_strict_spans_equal_a_plain_search(spark):
    rnd = random.Random(3)
    parts = ["a@b.c", "_x", "@", ".", "..", "é", "\U0001F600", " ", " ", "-", "+", "+1 (234) 555-7713",
             "4111 1111 1111 1111", "4111111111111111", "10.0.0.255", "256", "1", "000255", "x.y", "(", ")",
             "99999999999999999999.1.1.1", "\n", "1234567", "user.name+tag@mail-1.example.com"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(700)]
    texts += [None, "", "a" * 200_000 + "@", "7 " * 50_000, "me@x.org " * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "call +1 (234) 555-7713"), (3, texts[3])],
                                 "doc_id bigint, text string").withColumn("spans", F.lit("x"))
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = texts[r.doc_id] or "" if r.doc_id is not None else "call +1 (234) 555-7713"
        expected = slow_spans(text)
        assert list(map(tuple, r.base_spans)) == expected, text[:300]
        assert set(r.base_spans) <= set(r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s[0] == kind for s in expected) for kind in PATTERNS]
    digest = personal_data.digest_personal_data(personal_data.find_personal_data(docs.limit(0)))
    assert digest.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert digest.count() == 0


def test_looser_spans_need_the_labelers_trust(spark):
    rnd = random.Random(5)
    number = lambda: f"({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}"
    texts = [f"please call +1 {number()} or write to ann{i}@mail.example.com today" for i in range(60)]
    texts += [f"see invoice 555 {rnd.randint(100, 999)} {rnd.randint(1000, 9999)} again" for _ in range(60)]
    cases = ["please call +1 (234) 555-7713 4111111111111111 now", "tel. (234) 555-7713",
             "invoice 555 123 4567 again", "contact ann (at) mail (dot) com", "on 2026-03-02 12:00"]
    docs = spark.createDataFrame(list(enumerate(cases + texts)), "doc_id bigint, text string")
    got = {r.doc_id: [cases[r.doc_id][s.start:s.end] for s in r.spans]
           for r in personal_data.find_personal_data(docs).where(F.col("doc_id") < len(cases)).collect()}
    assert got == {0: ["4111111111111111", "+1 (234) 555-7713"], 1: ["(234) 555-7713"], 2: [],
                   3: ["ann (at) mail (dot) com"], 4: []}


def test_running_sums_of_long_arrays(spark):
    rnd = random.Random(1)
    rows = [([rnd.randint(0, 9) for _ in range(n)],) for n in (0, 1, 63, 64, 65, 1000)]
    got = spark.createDataFrame(rows, "n array<bigint>").select(
        "n", text_places.running_sums(F.col("n")).alias("sums")).collect()
    assert all(r.sums == [sum(r.n[:i + 1]) for i in range(len(r.n))] for r in got)
