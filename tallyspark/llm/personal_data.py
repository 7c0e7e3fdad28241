"""Personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns find most of it. They miss numbers that run into each other, phone numbers without
a country code and e-mail addresses with words for their signs. Looser patterns propose such spans,
and weak supervision decides on them: a format, a gazetteer and a context labeler vote on every
span, strict ones included. Expectation maximisation estimates from the votes alone how reliable
each labeler is and how likely each span is personal data. These likelihoods train a classifier on
the look and the surroundings of spans, which has the last word on the looser ones.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import saved
from tallyspark.llm.text_places import pieces

KINDS = ["email", "ip", "card", "phone"]
# Possessive parts never give back what they took, so no text takes more than linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What every text with a span of a kind has, strict or not; it is quick to look for.
HINTS = {"email": r"@|at[)\]]", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}",
         "phone": r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}"}
# Looser spans, looked for outside the strict ones of their kind.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{2,63}+)+",
    "card": r"(?<![0-9])[0-9]{4}(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})(?![0-9])",
    "phone": r"(?<![0-9.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])"
             r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# Common ends of host names, calling codes of large countries, and first digits of card numbers.
HOST_ENDS = "com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|be|ch|at|pt|pl|se|uk|ie|us|ca|mx|br|ar|in|jp|cn|au"
CALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
CARD_STARTS = "4|5[1-5]|2[2-7]|3[47]|6"
PRIVATE_NETWORKS = r"0|10|127|192\.168|169\.254|22[4-9]|2[3-5][0-9]"
# Words before a span that announce it, and words that announce some other number.
CUES = {"email": "e-?mail|contact|contacto|kontakt|courriel|correo", "ip": "ip|host|address|from",
        "card": "card|visa|mastercard|karte|carte|tarjeta",
        "phone": "tel|phone|call|fax|mobile|telefon|téléphone|teléfono"}
OTHER_CUES = "version|order|invoice|isbn|id|page|section|total|token|hash|rechnung|facture|factura"
BEFORE = 24
#: Spans from this likelihood on are personal data.
THRESHOLD = 0.5
ROUNDS = 30
WORD_BUCKETS = 256
CANDIDATE = "struct<kind:string,start:bigint,end:bigint,found:string,before:string,strict:boolean>"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    value = lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda sum, i: sum + F.when(value(i) > 9, value(i) - 9).otherwise(value(i)))
    return total % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    """Whether a place of the strict pattern is what it looks like."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": ~F.exists(F.split(found, r"\."), lambda part: F.coalesce(
            F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int"), F.lit(256)) > 255),
        "card": F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def span(kind: str, start: Column, found: Column, before: Column, strict: bool) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"),
                    (start + F.length(found)).alias("end"), found.alias("found"),
                    F.lower(F.right(before, F.lit(BEFORE))).alias("before"),
                    F.lit(strict).alias("strict")).cast(CANDIDATE)


def loose_spans(kind: str, part: Column, start: Column, before: Column) -> Column:
    """Looser spans in a part of a text."""
    places = F.filter(pieces(part, LOOSE[kind]), lambda p: p["found"].isNotNull())
    return F.when(F.regexp_like(part, F.lit(LOOSE[kind])), F.transform(places, lambda p: span(
        kind, start + p["start"], p["found"], F.concat(before, p["gap"]), False))
        ).otherwise(F.array().cast(f"array<{CANDIDATE}>"))


def candidates(text: Column, kind: str) -> Column:
    """All strict and looser spans of one kind in a text."""
    def of_piece(p: Column) -> Column:
        none = F.array().cast(f"array<{CANDIDATE}>")
        valid = p["found"].isNotNull() & is_valid(kind, p["found"])
        strict = F.array(span(kind, p["start"], p["found"], p["gap"], True))
        if kind not in LOOSE:
            return F.when(valid, strict).otherwise(none)
        inside = F.when(p["found"].isNotNull(), loose_spans(kind, p["found"], p["start"], p["gap"]))
        outside = (none if kind == "card"
                   else loose_spans(kind, p["gap"], p["gap_start"], F.lit("")))
        return F.concat(outside, F.when(valid, strict).otherwise(F.coalesce(inside, none)))

    every = F.flatten(F.transform(pieces(text, STRICT[kind]), of_piece))
    return F.when(F.regexp_like(text, F.lit(HINTS[kind])), every).otherwise(F.array().cast(f"array<{CANDIDATE}>"))


def by_kind(it: Column, choices: Mapping[str, Column]) -> Column:
    return functools.reduce(lambda chain, kind: chain.when(it["kind"] == kind, choices[kind]),
                            KINDS[1:], F.when(it["kind"] == KINDS[0], choices[KINDS[0]]))


def vote(for_it: Column, against: Column) -> Column:
    return F.when(F.coalesce(for_it, F.lit(False)), "+").when(
        F.coalesce(against, F.lit(False)), "-").otherwise("0")


def votes(it: Column) -> Column:
    """The kind of a span and a sign from each labeler: for, against, or 0 for no opinion."""
    found, before = it["found"], it["before"]
    like = lambda text, pattern: F.regexp_like(text, F.lit(pattern))
    digits = F.regexp_replace(found, "[^0-9]", "")
    yes, no = F.lit(True), F.lit(False)
    form = vote(by_kind(it, {
        "email": like(found, "^[A-Za-z0-9]") & like(found, "@"), "ip": ~like(found, r"(^|\.)0[0-9]"),
        "card": F.length(digits).between(16, 19) & passes_luhn(digits),
        "phone": F.length(digits).between(10, 13)}), yes)
    known = by_kind(it, {
        "email": vote(like(found, rf"(?i)[^a-z0-9-]({HOST_ENDS})$"), yes),
        "ip": vote(no, like(found, rf"^({PRIVATE_NETWORKS})\.")),
        "card": vote(like(found, f"^({CARD_STARTS})"), yes),
        "phone": vote(like(found, rf"^\+({CALLING_CODES})"), like(found, r"^\+"))})
    cue = lambda words: like(before, rf"(?<!\pL)({words})(?!\pL)[^\pL]*(\pL+[^\pL]+)?$")
    context = vote(by_kind(it, {kind: cue(CUES[kind]) for kind in KINDS}), cue(OTHER_CUES))
    return F.concat(it["kind"], F.lit(":"), form, known, context)


def features(it: Column) -> Column:
    """What the classifier looks at: the span's shape, its length, and what stands around it."""
    shape = F.regexp_replace(F.regexp_replace(it["found"], "[0-9]+", "9"), r"\pL+", "a")
    last_word = F.regexp_extract(it["before"], r"(\pL*)[^\pL]*$", 1)
    named = [F.left(shape, F.lit(20)), F.least(F.length(it["found"]), F.lit(40)).cast("string"),
             F.right(it["before"], F.lit(1)),
             F.pmod(F.xxhash64(last_word), F.lit(WORD_BUCKETS)).cast("string")]
    return F.transform(F.array(*[F.concat(F.lit(f"{i}:"), it["kind"], F.lit(":"), name)
                                 for i, name in enumerate(named)]),
                       lambda name: F.pmod(F.xxhash64(name), F.lit(16 * WORD_BUCKETS)).cast("int"))


def estimate(patterns: Mapping[str, int]) -> dict[str, float]:
    """How likely spans with each pattern of votes are personal data.

    ``patterns`` counts the spans of each. Starting from trust in every labeler, expectation
    maximisation turns to what their agreement says about them.
    """
    likely = {p: (1 + p.count("+") * 2) / (2 + 2 * (p.count("+") + p.count("-"))) for p in patterns}
    for _ in range(ROUNDS):
        new = {}
        for kind in {p.split(":")[0] for p in patterns}:
            own = {p: n for p, n in patterns.items() if p.startswith(f"{kind}:")}
            weight = [{p: n * (likely[p] if good else 1 - likely[p]) for p, n in own.items()}
                      for good in (False, True)]
            total = [sum(w.values()) + 2 for w in weight]
            # A few imagined spans, on which the labelers are mostly right, steady rare votes.
            prior = ({"+": 0.5, "-": 2.0, "0": 1.5}, {"+": 2.0, "-": 0.5, "0": 1.5})
            rate = lambda good, at, sign: (prior[good][sign] + sum(
                n for p, n in weight[good].items() if p.split(":")[1][at] == sign)) / (total[good] + 2)
            for p in own:
                odds = math.log(total[True] / total[False]) + sum(
                    math.log(rate(True, at, sign) / rate(False, at, sign))
                    for at, sign in enumerate(p.split(":")[1]))
                new[p] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
        likely = new
    return likely


def literal_map(values: Mapping) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit([float(v) for v in values.values()]))


def train(spans: DataFrame) -> Column | None:
    """Learn from the spans in the column ``it``; returns a map from features to weights.

    Only counts come to the driver: of patterns of votes and of hashed features, both few.
    """
    voted = spans.select(votes(F.col("it")).alias("votes"), features(F.col("it")).alias("features"))
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    if not patterns:
        return None
    likely = literal_map(estimate(patterns))
    seen = voted.select(F.explode("features").alias("feature"), likely[F.col("votes")].alias("good"))
    rows = seen.groupBy("feature").agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect()
    good = sum(r["good"] for r in rows)
    share = good / max(sum(r["n"] for r in rows), 1)
    return literal_map({r["feature"]: math.log((r["good"] + 2 * share + 1e-6)
                                               / (r["n"] - r["good"] + 2 * (1 - share) + 1e-6))
                        for r in rows})


def is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda it: it["kind"] == kind


def likelihood(it: Column, weights: Column) -> Column:
    """The classifier's opinion: the mean weight of a span's features as a likelihood."""
    total = F.aggregate(features(it), F.lit(0.0), lambda sum, f: sum + F.coalesce(
        F.try_element_at(weights, f), F.lit(0.0)))
    return 1 / (1 + F.exp(-total / 4))


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Personal data in each document's whole text.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans`` with one row per input
    row. The counts and ``base_spans`` are of strict spans: addresses with all parts up to 255,
    card numbers of 16 to 19 digits with a valid check digit, phone numbers of 8 to 15 digits with a
    country code. ``spans`` adds the looser ones. Spans are arrays of ``kind, start, end`` in code
    points, ordered by kind as in ``KINDS``, then by start. Null and empty texts have none;
    repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    found = saved(docs.select("doc_id", F.concat(*[candidates(text, kind) for kind in KINDS])
                              .alias("candidates")), "personal-data")
    weights = train(found.select(F.explode("candidates").alias("it")))
    strict = F.filter("candidates", lambda it: it["strict"])
    every = strict if weights is None else F.filter("candidates", lambda it: F.when(
        it["strict"], True).otherwise(likelihood(it, weights) >= threshold))
    order = F.array(*[F.lit(kind) for kind in KINDS])
    sorted_spans = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda it: F.struct(
        F.array_position(order, it["kind"]).alias("place"), it["start"].alias("start"),
        it["end"].alias("end"), it["kind"].alias("kind")))), lambda it: F.struct(
            it["kind"].alias("kind"), it["start"].alias("start"), it["end"].alias("end")))
    return found.select("doc_id", *[
        F.size(F.filter(strict, is_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind in KINDS], sorted_spans(strict).alias("base_spans"), sorted_spans(every).alias("spans"))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda it: F.concat_ws(
        ":", it["kind"], it["start"], it["end"])), ",")


def digest_personal_data(found: DataFrame) -> DataFrame:
    """What ``find_personal_data`` returns in short: the strict spans as a hash, all as a text."""
    return found.withColumns({
        "base_sha256": F.sha2(spans_as_text(F.col("base_spans")), 256),
        "spans": spans_as_text(F.col("spans"))}).select(
            "doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans")
