"""Aggregates of the character snapshot.

The snapshot is one row per upper-cased character with the group's digit sum, plus two
table-wide values repeated on every row: the count of non-NULL digits and the maximum digit.

Plan shape: a single scan feeds a partial/final hash aggregate keyed by the character, so
only one row per group crosses the shuffle. The table-wide values are then folded from the
per-group partials (sum of counts, max of maxima) by a window over the groups. Only the
group rows (one per distinct character, a small domain) meet in one partition; no raw event
row does, and the table is scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.snapshot import as_of_literal, minute_stamp, upper_character


def character_groups(events: DataFrame, key: str = "random_character",
                     value: str = "random_digit") -> DataFrame:
    """Per upper-cased character: digit sum, count of non-NULL digits and maximum digit."""
    return (events
            .groupBy(upper_character(key).alias("character"))
            .agg(F.sum(value).alias("sum_digits"),
                 F.count(value).alias("group_count"),
                 F.max(value).alias("group_max")))


def sum_by_character(events: DataFrame, key: str = "random_character",
                     value: str = "random_digit") -> DataFrame:
    """Sum of non-NULL digits per upper-cased character (NULL characters form one group)."""
    return (events.groupBy(upper_character(key).alias("character"))
            .agg(F.sum(value).alias("sum_digits")))


def totals_by_character(events: DataFrame, key: str = "random_character",
                        value: str = "random_digit") -> DataFrame:
    """Per character: sum_digits, plus the table-wide count_all and max_digit on every row."""
    everything = Window.partitionBy()
    return character_groups(events, key, value).select(
        "character", "sum_digits",
        F.sum("group_count").over(everything).cast("bigint").alias("count_all"),
        F.max("group_max").over(everything).alias("max_digit"))


def character_snapshot(events: DataFrame, as_of: dt.datetime | None = None,
                       rounding: str = "nearest", key: str = "random_character",
                       value: str = "random_digit") -> DataFrame:
    """The stamped snapshot in history-table column order."""
    stamp = minute_stamp(as_of_literal(as_of), rounding)
    return totals_by_character(events, key, value).select(
        stamp.alias("current_timestamp"), "character", "sum_digits", "count_all", "max_digit")


def global_max(events: DataFrame, value: str = "random_digit") -> DataFrame:
    """Every row with the table-wide maximum digit attached (a one-value scalar subquery)."""
    return events.withColumn("max_digit", events.agg(F.max(value)).scalar())


def global_count(events: DataFrame, value: str = "random_digit") -> DataFrame:
    """Every row with the table-wide count of non-NULL digits attached."""
    return events.withColumn("count_all", events.agg(F.count(value)).scalar())
