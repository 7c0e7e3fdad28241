"""Job A: cumulative character snapshots and the history table they are appended to.

A new history table is plain Parquet with the five declared columns. A table that already
exists keeps its own layout, plain or partitioned by ``run_date`` (the stamp's UTC day), so its
rows always stay visible beside the new ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.snapshot import as_of_literal, minute_stamp, upper_character
from tallyspark.operators import snapshots as S
from tallyspark.session import apply_required_conf, checkpoint_root, scratch_path
from tallyspark.sources import sinks
from tallyspark.sources.published import PublishedTable, day_number, read_days, replace_days
from tallyspark.sources.tables import (ACCESS_LOG, EVENTS_TABLE, SNAPSHOT_HISTORY,
                                       char_events, read_input, snapshot_history)

RUN_PARTITION = "run_date"
TICK_SECONDS = 300


def with_run_partition(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn(RUN_PARTITION, F.date_format("current_timestamp", "yyyy-MM-dd"))


def ensure_history(spark: SparkSession, path: str) -> bool:
    """Create the empty five-column history table at ``path`` unless it exists."""
    return sinks.ensure_table(spark, path, SNAPSHOT_HISTORY)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, SNAPSHOT_HISTORY)


def load_history(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write existing history rows (any column order) into a history table at ``path``."""
    append_snapshot(spark, path, rows)


def history_partitions(spark: SparkSession, path: str) -> list[str]:
    """The column that an existing history table is partitioned by, if it is."""
    return [RUN_PARTITION] if RUN_PARTITION in sinks.stored(spark, path).columns else []


def append_snapshot(spark: SparkSession, history_path: str, snapshot: DataFrame) -> None:
    """Append snapshot rows to the history, matching columns by name."""
    ensure_history(spark, history_path)
    sinks.append_by_name(with_run_partition(snapshot), history_path, SNAPSHOT_HISTORY,
                         partition_by=history_partitions(spark, history_path))


def upsert_snapshot_tick(spark: SparkSession, history_path: str, snapshot: DataFrame,
                         stamp: dt.datetime | None = None) -> None:
    """Replace the rows of one stamp in the history by ``snapshot``.

    The stamp is read from ``snapshot``, or given as ``stamp``, so that an empty snapshot can
    remove the stamp's rows. A stamp that the history lacks is simply appended in one commit.
    Otherwise a partitioned table has that day rewritten, and a plain one is rewritten as a
    whole. Spark deletes the replaced files before the new ones appear, so a stop in between
    can lose them from the table; the complete replacement then lies in the shared scratch
    folder, as ``history-upsert-*``.
    """
    if isinstance(history_path, sinks.NamedTable):
        raise ValueError("a tick upsert takes the history's folder, not its name")
    ensure_history(spark, history_path)
    checkpoint_root(spark)
    fresh = sinks.conform(snapshot, SNAPSHOT_HISTORY).checkpoint()
    stamps = {r[0] for r in fresh.select("current_timestamp").distinct().collect()}
    stamps |= {stamp} if stamp is not None and not stamps else set()
    if len(stamps) != 1:
        raise ValueError(f"a tick upsert takes exactly one stamp, got {len(stamps)}")
    same = F.col("current_timestamp") == F.lit(stamps.pop()).cast("timestamp")
    history = read_history(spark, history_path)
    if history.where(same).isEmpty():
        if not fresh.isEmpty():
            append_snapshot(spark, history_path, fresh)
        return
    parts = history_partitions(spark, history_path)
    if parts and not fresh.isEmpty():
        day = F.date_format("current_timestamp", "yyyy-MM-dd")
        days = [r[0] for r in fresh.select(day).distinct().collect()]
        history = history.where(day.isin(days))
    copy = scratch_path(spark, "history-upsert")
    history.where(~F.coalesce(same, F.lit(False))).unionByName(fresh).write.parquet(copy)
    merged = spark.read.schema(SNAPSHOT_HISTORY).parquet(copy)
    if parts and not fresh.isEmpty():
        sinks.replace_partitions(with_run_partition(merged), history_path, parts)
    elif parts:
        with_run_partition(merged).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(*parts).parquet(history_path)
    else:
        merged.write.mode("overwrite").parquet(history_path)


def published_history(view: str, folder: str) -> PublishedTable:
    """A history table that readers see through ``view``, so that a tick is replaced in one step."""
    return PublishedTable(view, folder, SNAPSHOT_HISTORY)


def replace_tick(spark: SparkSession, history: PublishedTable, snapshot: DataFrame,
                 stamp: dt.datetime) -> None:
    """Replace the rows of one stamp by ``snapshot``, in one step; an empty one removes them.

    Only the stamp's day is written again, and the rows of its other stamps stay as they are.
    """
    apply_required_conf(spark)
    at = F.lit(stamp).cast("timestamp")
    fresh = sinks.conform(snapshot, SNAPSHOT_HISTORY).withColumn("current_timestamp", at)
    day = int(stamp.timestamp()) // 86_400
    others = read_days(spark, history, [day]).where(~F.col("current_timestamp").eqNullSafe(at))
    replace_days(spark, history, others.unionByName(fresh), day_number("current_timestamp"), [day])


def load_published_history(spark: SparkSession, history: PublishedTable, rows: DataFrame) -> None:
    """Store existing history rows; days that ``rows`` has are replaced."""
    day = day_number("current_timestamp")
    replace_days(spark, history, rows, day, [r[0] for r in rows.select(day).distinct().collect()])


def run_character_snapshot(spark: SparkSession, events: DataFrame, history_path: str,
                           as_of: dt.datetime | None = None, rounding: str = "nearest") -> DataFrame:
    """Compute the snapshot once (checkpointed), append it to the history and return it.

    An empty input appends nothing.
    """
    apply_required_conf(spark)
    checkpoint_root(spark)
    ensure_history(spark, history_path)
    snap = S.character_snapshot(events, as_of=as_of, rounding=rounding).checkpoint()
    if not snap.isEmpty():
        append_snapshot(spark, history_path, snap)
    return snap


def character_snapshot(spark: SparkSession, root: str, history_path: str | None = None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Job A over ``{root}/char_events.parquet``; appends to ``history_path`` (default: fresh)."""
    history_path = history_path or scratch_path(spark, "snapshot_history")
    return run_character_snapshot(spark, char_events(spark, root), history_path, as_of)


def scan_events(spark: SparkSession, root: str) -> DataFrame:
    """The digit and character of every event row, unfiltered."""
    return char_events(spark, root).select("random_digit", "random_character")


def sum_by_character(spark: SparkSession, root: str) -> DataFrame:
    return S.sum_by_character(char_events(spark, root))


def totals_by_character(spark: SparkSession, root: str) -> DataFrame:
    return S.totals_by_character(char_events(spark, root))


def global_max(spark: SparkSession, root: str) -> DataFrame:
    return S.global_max(char_events(spark, root).select("random_character", "random_digit"))


def global_count(spark: SparkSession, root: str) -> DataFrame:
    return S.global_count(char_events(spark, root).select("random_character", "random_digit"))


def upper_characters(spark: SparkSession, root: str) -> DataFrame:
    return char_events(spark, root).select(
        "random_character", upper_character("random_character").alias("character"))


def minute_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct insert time with the whole minute nearest to it."""
    return (char_events(spark, root).select(F.col("inserted_at").alias("clock_time")).distinct()
            .select("clock_time", minute_stamp("clock_time").alias("stamp")))


def append_events(spark: SparkSession, target_path: str, rows: DataFrame) -> None:
    """Append rows to an events table by the names random_character and random_digit."""
    sinks.ensure_table(spark, target_path, EVENTS_TABLE)
    sinks.append_by_name(rows, target_path, EVENTS_TABLE)


def ensure_tables(spark: SparkSession, history_path: str, access_log_path: str) -> None:
    """Create the history and access-log tables when absent; existing ones are left alone."""
    ensure_history(spark, history_path)
    sinks.ensure_table(spark, access_log_path, ACCESS_LOG)


# ---- history reports -------------------------------------------------------------------

def _tick_floor(ts: str) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_micros(F.col(ts)) / (TICK_SECONDS * 1_000_000))
                               * TICK_SECONDS)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """History rows at the greatest stamp, as stored."""
    return latest_of(snapshot_history(spark, root))


def latest_of(history: DataFrame) -> DataFrame:
    latest = history.agg(F.max("current_timestamp")).scalar()
    return history.where(F.col("current_timestamp") == latest)


def missed_ticks(spark: SparkSession, root: str) -> DataFrame:
    return missed_ticks_of(snapshot_history(spark, root))


def missed_ticks_of(history: DataFrame) -> DataFrame:
    """5-minute ticks between the first and last run that have no run.

    The tick series is generated from the history's time span (one row per 5 minutes), then
    anti-joined with the ticks that have runs; both sides are keyed by tick.
    """
    runs = history.select(_tick_floor("current_timestamp").alias("tick")).distinct()
    span = runs.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"))
    ticks = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 5 MINUTES"))).alias("tick"))
    return ticks.join(runs, "tick", "left_anti")


def duplicate_runs(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_runs_of(snapshot_history(spark, root))


def duplicate_runs_of(history: DataFrame) -> DataFrame:
    """Ticks with two or more distinct stamps, or a repeated (stamp, character) pair."""
    per_pair = (history.groupBy(_tick_floor("current_timestamp").alias("tick"),
                                "current_timestamp", "character")
                .agg(F.count(F.lit(1)).alias("n")))
    per_tick = (per_pair.groupBy("tick")
                .agg(F.countDistinct("current_timestamp").alias("runs"),
                     F.sum("n").alias("rows"), F.max("n").alias("worst")))
    return (per_tick.where((F.col("runs") >= 2) | (F.col("worst") > 1))
            .select("tick", F.col("runs").cast("bigint"), F.col("rows").cast("bigint")))


def snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_deltas_of(snapshot_history(spark, root))


def snapshot_deltas_of(history: DataFrame) -> DataFrame:
    """Per character, the change of sum_digits since its previous stamp."""
    per_stamp = (history.groupBy("character", "current_timestamp")
                 .agg(F.max("sum_digits").alias("sum_digits")))
    w = Window.partitionBy("character").orderBy("current_timestamp")
    return per_stamp.select(
        "character", "current_timestamp", "sum_digits",
        F.lag("current_timestamp").over(w).alias("prev_timestamp"),
        (F.col("sum_digits") - F.lag("sum_digits").over(w)).alias("delta"))


def snapshot_consistency(spark: SparkSession, root: str) -> DataFrame:
    return inconsistent_rows(read_input(spark, root, "feed_snapshots"), read_input(spark, root, "feed_events"))


def totals_before(events: DataFrame, times: DataFrame) -> DataFrame:
    """Per row of ``times`` (at, microseconds), the count and maximum of digits inserted before it.

    Whole minutes are summed up in advance. Only the minute that ``at`` lies in is looked at in
    detail, so the running totals are ordered over one small row per minute.
    """
    minute = 60_000_000
    digits = (events.where(F.col("random_digit").isNotNull())
              .groupBy(F.unix_micros("inserted_at").alias("t"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("random_digit").alias("m"))
              .withColumn("minute", F.floor(F.col("t") / minute)))
    asked = times.select("at").distinct().withColumn("minute", F.floor(F.col("at") / minute))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    running = (digits.select("minute", "n", "m")
               .unionByName(asked.select("minute"), allowMissingColumns=True)
               .groupBy("minute").agg(F.sum("n").alias("n"), F.max("m").alias("m"))
               .select("minute", F.sum("n").over(earlier).alias("n0"), F.max("m").over(earlier).alias("m0")))
    within = (asked.join(digits, "minute").where(F.col("t") < F.col("at"))
              .groupBy("at").agg(F.sum("n").alias("n1"), F.max("m").alias("m1")))
    return (asked.join(running, "minute").join(within, "at", "left")
            .select("at", (F.coalesce("n0", F.lit(0)) + F.coalesce("n1", F.lit(0))).alias("n"),
                    F.greatest("m0", "m1").alias("m")))


def inconsistent_rows(history: DataFrame, events: DataFrame) -> DataFrame:
    """History rows whose count_all or max_digit no run at their stamp can have seen."""
    return judged_rows(history, events).where(F.col("problem").isNotNull())


def judged_rows(history: DataFrame, events: DataFrame) -> DataFrame:
    """All history rows with what a run at their stamp can have seen, and their ``problem`` if any.

    A stamp is a clock time rounded to the nearest minute, so a run saw at least the events up to
    30 seconds before it and at most those less than 30 seconds after it. problem says whether
    the row fits with both columns exchanged (swapped), misses events (partial), or neither.
    """
    stamp = F.unix_micros("current_timestamp")
    sides = (history.select("current_timestamp").distinct().select("current_timestamp", F.inline(F.array(
        F.struct(F.lit("least").alias("side"), (stamp - 29_999_999).alias("at")),
        F.struct(F.lit("most").alias("side"), (stamp + 30_000_000).alias("at"))))))
    limits = (sides.join(totals_before(events, sides), "at").groupBy("current_timestamp").agg(
        *[F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{name}")
          for c, name in (("n", "count"), ("m", "max")) for side in ("least", "most")]))

    def agrees(count: str, top: str) -> F.Column:
        return F.expr(f"""coalesce({count} BETWEEN least_count AND most_count, false) AND coalesce(
            CASE WHEN least_max IS NULL THEN {top} IS NULL OR {top} <= most_max
                 ELSE {top} BETWEEN least_max AND most_max END, false)""")

    problem = (F.when(F.col("current_timestamp").isNull() | agrees("count_all", "max_digit"), None)
               .when(agrees("max_digit", "count_all"), "swapped")
               .when(F.col("count_all") < F.col("least_count"), "partial").otherwise("other"))
    return history.join(limits, "current_timestamp", "left").select(
        *SNAPSHOT_HISTORY.names, "least_count", "most_count", "least_max", "most_max",
        problem.alias("problem"))


# ---- backfill ----------------------------------------------------------------------------

def backfill_history(events: DataFrame) -> DataFrame:
    """The snapshot as it stood at every 5-minute tick, judged by each row's insert time.

    Plan: rows are pre-aggregated to (first tick at or after insert, character). A character's
    sum changes only at these ticks, so running sums come from a window over these rows alone,
    and each row is then repeated for the ticks up to the character's next one, without another
    shuffle. The table-wide running count and maximum come from a window over the per-tick totals
    (one row per tick), broadcast to the repeated rows. The pre-aggregated rows are checkpointed,
    so the events are read once.
    """
    checkpoint_root(events.sparkSession)
    step = TICK_SECONDS * 1_000_000
    tick = F.timestamp_seconds(F.ceil(F.unix_micros("inserted_at") / step) * TICK_SECONDS)
    per_tick_char = (events.groupBy(tick.alias("tick"),
                                    upper_character("random_character").alias("character"))
                     .agg(F.sum("random_digit").alias("s"), F.count("random_digit").alias("n"),
                          F.max("random_digit").alias("m"))
                     .checkpoint())
    last_tick = per_tick_char.agg(F.max("tick")).scalar()
    apart = F.expr("INTERVAL 5 MINUTES")
    by_char = Window.partitionBy("character").orderBy("tick")
    sums = per_tick_char.where(F.col("tick").isNotNull()).select(
        "character", "tick", F.lead("tick").over(by_char).alias("next_tick"),
        F.sum("s").over(by_char.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("sum_digits"))
    last_same = F.coalesce(F.col("next_tick") - apart, last_tick)
    running = sums.select("character", "sum_digits", F.explode(F.sequence("tick", last_same, apart)).alias("tick"))
    totals = per_tick_char.groupBy("tick").agg(F.sum("n").alias("n"), F.max("m").alias("m"))
    by_tick = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tick_totals = totals.select("tick", F.sum("n").over(by_tick).alias("count_all"),
                                F.max("m").over(by_tick).alias("max_digit"))
    # Ticks with no new rows carry the previous totals forward.
    ticks = per_tick_char.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", apart)).alias("tick"))
    carried = (ticks.join(tick_totals, "tick", "left")
               .select("tick",
                       F.last("count_all", ignorenulls=True).over(by_tick).alias("count_all"),
                       F.last("max_digit", ignorenulls=True).over(by_tick).alias("max_digit")))
    return (running.join(F.broadcast(carried), "tick")
            .select(F.col("tick").alias("current_timestamp"), "character", "sum_digits",
                    F.col("count_all").cast("bigint"), "max_digit"))


def snapshot_backfill(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the history from char_events and write it as a history table."""
    out_path = out_path or scratch_path(spark, "snapshot_backfill")
    ensure_history(spark, out_path)
    append_snapshot(spark, out_path, backfill_history(char_events(spark, root)))
    return read_history(spark, out_path)


# ---- the same results stated in SQL (DuckDB, over views named as the input tables) ----

SCAN_EVENTS_SQL = "SELECT random_digit, random_character FROM char_events"

GLOBAL_MAX_SQL = """
SELECT random_character, random_digit, max(random_digit) OVER () AS max_digit FROM char_events
"""

GLOBAL_COUNT_SQL = """
SELECT random_character, random_digit, count(random_digit) OVER () AS count_all FROM char_events
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM snapshot_history
WHERE current_timestamp = (SELECT max(current_timestamp) FROM snapshot_history)
"""

MISSED_TICKS_SQL = """
WITH runs AS (
    SELECT DISTINCT to_timestamp(floor(epoch(current_timestamp) / 300) * 300) AS tick
    FROM snapshot_history
), span AS (SELECT min(tick) AS lo, max(tick) AS hi FROM runs)
SELECT t.tick FROM span, unnest(generate_series(span.lo, span.hi, INTERVAL 5 MINUTE)) AS t(tick)
WHERE t.tick NOT IN (SELECT tick FROM runs)
"""

DUPLICATE_RUNS_SQL = """
WITH pairs AS (
    SELECT to_timestamp(floor(epoch(current_timestamp) / 300) * 300) AS tick,
           current_timestamp, character, count(*) AS n
    FROM snapshot_history GROUP BY ALL
)
SELECT tick, count(DISTINCT current_timestamp) AS runs, CAST(sum(n) AS BIGINT) AS rows
FROM pairs GROUP BY tick
HAVING count(DISTINCT current_timestamp) >= 2 OR max(n) > 1
"""

SNAPSHOT_DELTAS_SQL = """
WITH per_stamp AS (
    SELECT character, current_timestamp, max(sum_digits) AS sum_digits
    FROM snapshot_history GROUP BY character, current_timestamp
)
SELECT character, current_timestamp, sum_digits,
       lag(current_timestamp) OVER w AS prev_timestamp,
       sum_digits - lag(sum_digits) OVER w AS delta
FROM per_stamp
WINDOW w AS (PARTITION BY character ORDER BY current_timestamp)
"""

MINUTE_STAMP_SQL = """
SELECT DISTINCT inserted_at AS clock_time,
       date_trunc('minute', inserted_at + INTERVAL 30 SECOND) AS stamp
FROM char_events
"""
