"""Structured Streaming form of Job A: a running per-character aggregate that appends a
stamped snapshot to the history on every trigger that brings new rows.

State is the per-character (sum, count, max) in complete output mode, kept in the query's
checkpoint; it grows with distinct characters only and needs no watermark. Totals and the
stamp are added per micro-batch in ``foreachBatch``. Each batch's stamp is recorded in a
small ledger table before the history is written.

The history is a published table: a trigger writes the stamp's day anew, beside the old files, and
then switches the view that readers use, in one step. So a replayed trigger, or a second one within
a minute, replaces its own snapshot, and a stop at any time leaves all earlier history as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.snapshot import minute_stamp, upper_character
from tallyspark.plans.snapshot_jobs import replace_tick
from tallyspark.sources import published, sinks
from tallyspark.sources.published import PublishedTable

LEDGER = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("stamp", T.TimestampType()),
])


def running_groups(events: DataFrame, key: str = "random_character",
                   value: str = "random_digit") -> DataFrame:
    return (events.groupBy(upper_character(key).alias("character"))
            .agg(F.sum(value).alias("sum_digits"), F.count(value).alias("group_count"),
                 F.max(value).alias("group_max")))


def _clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _batch_stamp(spark: SparkSession, ledger_path: str, batch_id: int, rounding: str) -> dt.datetime:
    sinks.ensure_table(spark, ledger_path, LEDGER)
    seen = (sinks.read_table(spark, ledger_path, LEDGER)
            .where(F.col("batch_id") == batch_id).select("stamp").first())
    if seen is not None:
        return seen.stamp
    stamp = spark.range(1).select(minute_stamp(F.lit(_clock()).cast("timestamp"), rounding)).first()[0]
    sinks.append_by_name(spark.createDataFrame([(batch_id, stamp)], LEDGER), ledger_path, LEDGER)
    return stamp


def snapshot_writer(history: PublishedTable, ledger_path: str, rounding: str = "nearest"):
    """The foreachBatch function: stamps the complete aggregate and publishes it."""

    def write(groups: DataFrame, batch_id: int) -> None:
        if groups.isEmpty():
            return
        spark = groups.sparkSession
        stamp = _batch_stamp(spark, ledger_path, batch_id, rounding)
        everything = Window.partitionBy()
        snap = groups.select(
            F.lit(stamp).cast("timestamp").alias("current_timestamp"), "character", "sum_digits",
            F.sum("group_count").over(everything).cast("bigint").alias("count_all"),
            F.max("group_max").over(everything).alias("max_digit"))
        replace_tick(spark, history, snap, stamp.replace(tzinfo=stamp.tzinfo or dt.timezone.utc))

    return write


def start_snapshot_stream(events: DataFrame, history: PublishedTable, checkpoint_path: str,
                          ledger_path: str | None = None, trigger: dict | None = None,
                          rounding: str = "nearest") -> StreamingQuery:
    """Start the running snapshot over a streaming frame of char events.

    ``history`` is made by ``snapshot_jobs.published_history``, and is created empty if its view
    does not exist. ``load_published_history`` brings in rows from elsewhere beforehand.

    ``trigger`` defaults to a 5-minute processing-time trigger; pass
    ``{"availableNow": True}`` to drain what has landed and stop.
    """
    spark = events.sparkSession
    if not spark.catalog.tableExists(history.view):
        published.publish(spark, history, {})
    ledger_path = ledger_path or checkpoint_path.rstrip("/") + "_stamps"
    trigger = trigger or {"processingTime": "5 minutes"}
    return (running_groups(events).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(snapshot_writer(history, ledger_path, rounding))
            .trigger(**trigger).start())
