"""Where patterns stand in a text, worked out by SQL functions within the text's own row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(numbers: Column) -> Column:
    """The sum of each element of an array of whole numbers and all before it.

    Sums of blocks come first, so that long arrays take far less than quadratic time.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    count = lambda array: F.ceil(F.size(array) / BLOCK).cast("int")

    def with_blocks(all_numbers: Column) -> Column:
        block = lambda i: F.slice(all_numbers, i * BLOCK + 1, F.lit(BLOCK))
        numbered = F.sequence(F.lit(0), count(all_numbers) - 1)
        return bound(F.transform(numbered, lambda i: total(block(i))), lambda sums: F.flatten(
            F.transform(numbered, lambda i: bound(F.struct(
                total(F.slice(sums, F.lit(1), i)).alias("before"), block(i).alias("part")),
                lambda it: F.transform(it["part"], lambda _, at: it["before"] + total(
                    F.slice(it["part"], F.lit(1), at + 1)))))))

    return F.when(F.size(numbers) > 0, bound(numbers, with_blocks)).otherwise(
        F.array().cast("array<bigint>"))


def pieces(text: Column, pattern: str) -> Column:
    """The whole text as an array of ``gap_start, gap, start, found``.

    Each element is the text before a place of ``pattern`` and the place itself; the last one is
    the rest of the text, with ``found`` null. Starts count code points from 0.
    """
    cut = F.struct(F.split(text, pattern, -1).alias("gaps"),
                   F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def placed(it: Column) -> Column:
        steps = F.transform(it["gaps"], lambda gap, i: (F.length(gap) + F.coalesce(
            F.length(F.get(it["found"], i - 1)), F.lit(0))).cast("long"))
        return bound(running_sums(steps), lambda starts: F.transform(
            it["gaps"], lambda gap, i: F.struct(
                (F.get(starts, i) - F.length(gap)).alias("gap_start"), gap.alias("gap"),
                F.get(starts, i).alias("start"), F.get(it["found"], i).alias("found"))))

    return bound(cut, placed)
