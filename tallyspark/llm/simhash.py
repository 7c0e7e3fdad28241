"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of their
upper or of their lower half. So each half is a table: a fingerprint is filed under its half
and looked up under every value of the small Hamming ball around it. Only looked-up values
that some fingerprint is filed under are kept, and the full distance is verified there.

Copies share a fingerprint and are folded into one class before any search. Inside a crowded
table entry the search returns links that connect its fingerprints, not all pairs of them, so
the links grow with the number of different texts. Groups are then found by joining links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import add_from_text, saved
from tallyspark.llm.components import connected_components

SEED = 42
HALF = 32
HASHES_AT_ONCE = 65_536


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; zero for a text without words."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined, size = b" ".join(tokens), min(words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(tokens) - size + 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, *keep: Column) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the ``fingerprint`` (bigint) of each whole text."""
    return add_from_text(docs, [F.col("doc_id").cast("long"), *keep], "fingerprint bigint",
                         lambda: lambda texts: [(fingerprint(t, words),) for t in texts])


def ball(half: Column, radius: int) -> Column:
    """All 32-bit values at most ``radius`` (0 or 1) bits from ``half``."""
    flips = [0] + [1 << bit for bit in range(HALF)] * (radius > 0)
    return F.transform(F.array(*[F.lit(f).cast("long") for f in flips]),
                       lambda flip: half.bitwiseXOR(flip))


def links(classes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect fingerprints at most ``max_bits`` (0 to 3) bits apart.

    ``classes`` has each ``fingerprint`` once. Every returned link is a true one, and any two
    fingerprints within ``max_bits`` are connected by links, if not always by one of their own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two tables with balls of one bit find distances up to 3")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned(F.col("fingerprint"), HALF)
    halves = F.array(F.struct(F.lit(0).alias("side"), low.alias("half")),
                     F.struct(F.lit(1).alias("side"), high.alias("half")))
    filed = classes.select("fingerprint", F.inline(halves))
    looked_up = filed.select("fingerprint", "side",
                             F.explode(ball(F.col("half"), max_bits // 2)).alias("half"))
    found = looked_up.join(filed.select("side", "half").distinct(), ["side", "half"], "left_semi")

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for entry in entries(batches):
            a, b = spanning_links(entry, max_bits)
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})

    # Linked fingerprints that meet in one half differ in at most three bits of the other, so
    # they agree in at least one of its four bytes. Splitting by these keeps entries small.
    other = F.when(F.col("side") == 0, high).otherwise(low)
    byte = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.shiftright(other, 8 * i).bitwiseAND(255).alias("value"))
        for i in range(4)]))
    return (found.select("side", "half", "fingerprint", byte.alias("byte"))
            .select(F.xxhash64("side", "half", "byte").alias("entry"), "fingerprint")
            .repartition("entry").sortWithinPartitions("entry", "fingerprint")
            .mapInPandas(verified, "a bigint, b bigint").distinct())


def entries(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The fingerprints of each table entry that holds more than one, from sorted rows."""
    held_key, held = None, np.empty(0, np.int64)
    for batch in batches:
        keys, values = batch["entry"].to_numpy(), batch["fingerprint"].to_numpy()
        if held_key is not None:
            keys = np.concatenate((np.full(len(held), held_key), keys))
            values = np.concatenate((held, values))
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        edges = np.concatenate(([0], cuts))
        sizes = np.diff(np.append(edges, len(keys)))
        for i in np.flatnonzero(sizes[:-1] > 1):
            yield values[edges[i]:edges[i] + sizes[i]]
        held_key, held = keys[edges[-1]], values[edges[-1]:]
    if len(held) > 1:
        yield held


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints joined by steps of ``max_bits`` or fewer."""
    todo = np.unique(prints)
    a, b = [], []
    while len(todo) > 1:
        reached, todo = [todo[0]], todo[1:]
        while reached and len(todo):
            at = reached.pop()
            near = np.bitwise_count((todo ^ at).view(np.uint64)) <= max_bits
            if near.any():
                new = todo[near]
                a.append(np.full(len(new), at))
                b.append(new)
                reached.extend(new)
                todo = todo[~near]
    none = np.empty(0, np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def with_components(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes`` and the ``component`` of each fingerprint, null for one without any link."""
    groups = connected_components(links(classes.select("fingerprint"), max_bits))
    return classes.join(groups.select(F.col("node").alias("fingerprint"), "component"),
                        "fingerprint", "left")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of each document.

    Returns ``doc_id, fingerprint, component_id`` with one row per input row; ``fingerprint``
    has 16 hex digits and ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null, empty and blank texts have fingerprint zero and form a group like any other. Repeated
    rows stay and share their group. A group whose ids are all null has a null id.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                    "fingerprint-classes")
    joined = with_components(classes, max_bits)
    linked = joined.where("component is not null")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Most classes have no link and keep their own smallest id.
    ids = (linked.join(smallest, "component").select("fingerprint", "component_id")
           .unionByName(joined.where("component is null")
                        .select("fingerprint", F.col("first_id").alias("component_id"))))
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_first_of_groups(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    All columns stay. Rows without an id come last in their group. Rows of a group that share
    the smallest id are told apart by a hash of their text, and of equal ones any one stays.
    """
    text_hash = F.xxhash64("text")
    prints = saved(fingerprints(docs, words, text_hash.alias("row")), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    classes = saved(prints.groupBy("fingerprint").agg(F.min(place).alias("first")),
                    "fingerprint-classes")
    joined = with_components(classes, max_bits)
    first = (joined.where("component is not null").groupBy("component")
             .agg(F.min("first").alias("first")).select("first")
             .unionByName(joined.where("component is null").select("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("it"),
                       F.col("doc_id").cast("long").alias("id"), text_hash.alias("row"))
    kept = rows.join(first, rows["id"].eqNullSafe(first["first_id"])
                     & (rows["row"] == first["first_row"]), "left_semi")
    return kept.dropDuplicates(["id", "row"]).select("it.*")
