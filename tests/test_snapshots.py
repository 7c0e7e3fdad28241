from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.snapshot import minute_stamp
from tallyspark.operators import snapshots as S
from tallyspark.plans import snapshot_jobs as SJ
from tallyspark.sources.tables import EVENTS_TABLE, SNAPSHOT_HISTORY

UTC = dt.timezone.utc

SMALL = [("a", 1), ("A", 2), ("b", 9), ("b", None), ("c", None), (None, 4)]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_small_case(spark):
    ev = spark.createDataFrame(SMALL, EVENTS_TABLE)
    got = rows_of(S.totals_by_character(ev))
    assert got == [("A", 3, 4, 9), ("B", 9, 4, 9), ("C", None, 4, 9), (None, 4, 4, 9)]


def test_matches_plain_sums(spark):
    events = SMALL + [("ß", 3), ("ﬁ", 1), (" a", 2), ("", None)]
    digits = [d for _, d in events if d is not None]
    sums = {}
    for character, digit in events:
        key = character.upper() if character is not None else None
        sums.setdefault(key, []).extend([digit] if digit is not None else [])
    expected = {(k, sum(v) if v else None, len(digits), max(digits)) for k, v in sums.items()}
    got = S.totals_by_character(spark.createDataFrame(events, EVENTS_TABLE)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_empty_input_gives_no_rows(spark, scratch):
    ev = spark.createDataFrame([], EVENTS_TABLE)
    assert S.character_snapshot(ev, as_of=dt.datetime(2026, 1, 1, tzinfo=UTC)).count() == 0
    snap = SJ.run_character_snapshot(spark, ev, f"{scratch}/h")
    assert snap.count() == 0
    assert SJ.read_history(spark, f"{scratch}/h").count() == 0


def test_minute_rounding(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 4, 29, 999999),),
                                (dt.datetime(2026, 1, 1, 0, 4, 30),)], "t timestamp")
    got = [r[0] for r in df.select(minute_stamp("t")).collect()]
    assert got == [dt.datetime(2026, 1, 1, 0, 4), dt.datetime(2026, 1, 1, 0, 5)]
    floor = [r[0] for r in df.select(minute_stamp("t", "floor")).collect()]
    assert floor == [dt.datetime(2026, 1, 1, 0, 4), dt.datetime(2026, 1, 1, 0, 4)]


def test_recipe_totals(spark, data_dir):
    # Derived from the generic events table: digit range depends on the key.
    ev = spark.read.parquet(f"{data_dir}/sf0.001/events.parquet").select(
        F.expr("""CASE WHEN event_id % 97 = 0 THEN NULL
                   WHEN event_id % 5 = 0 THEN chr(CAST(65 + user_id % 26 AS INT))
                   ELSE chr(CAST(97 + user_id % 26 AS INT)) END""").alias("random_character"),
        F.expr("""CASE WHEN event_id % 89 = 0 THEN NULL
                   ELSE 1 + event_id % (1 + user_id % 26 % 9) END""").cast("bigint").alias("random_digit"))
    out = S.totals_by_character(ev).collect()
    assert len(out) == 16
    assert {r.count_all for r in out} == {988}
    assert {r.max_digit for r in out} == {9}
    assert sum(r.sum_digits or 0 for r in out) == 2728


def test_snapshot_job_appends_by_name(spark, scratch):
    history = f"{scratch}/history"
    # Existing history rows given in a different column order.
    old = spark.createDataFrame([(5, 7, dt.datetime(2026, 1, 1, 0, 5), "X", 9)],
                                "max_digit bigint, count_all bigint, current_timestamp timestamp, "
                                "character string, sum_digits bigint")
    SJ.load_history(spark, old, history)
    ev = spark.createDataFrame(SMALL, EVENTS_TABLE)
    SJ.run_character_snapshot(spark, ev, history, as_of=dt.datetime(2026, 1, 1, 0, 10, tzinfo=UTC))
    rows = rows_of(SJ.read_history(spark, history))
    assert (dt.datetime(2026, 1, 1, 0, 5), "X", 9, 7, 5) in rows
    assert (dt.datetime(2026, 1, 1, 0, 10), "A", 3, 4, 9) in rows
    assert len(rows) == 5


def test_tick_upsert_is_idempotent(spark, scratch):
    history = f"{scratch}/history"
    old = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 5), "A", 1, 1, 1), (dt.datetime(2026, 1, 1, 0, 10), "A", 2, 2, 2),
         (dt.datetime(2026, 1, 1, 0, 10), "Z", 2, 2, 2), (dt.datetime(2026, 1, 2, 0, 10), "A", 3, 3, 3)],
        "current_timestamp timestamp, character string, sum_digits bigint, count_all bigint, max_digit bigint")
    SJ.load_history(spark, old, history)
    ev = spark.createDataFrame(SMALL, EVENTS_TABLE)
    snap = S.character_snapshot(ev, as_of=dt.datetime(2026, 1, 1, 0, 10, tzinfo=UTC))
    SJ.upsert_snapshot_tick(spark, history, snap)
    once = rows_of(SJ.read_history(spark, history))
    SJ.upsert_snapshot_tick(spark, history, snap)
    assert rows_of(SJ.read_history(spark, history)) == once
    assert len(once) == 2 + 4
    assert (dt.datetime(2026, 1, 1, 0, 10), "Z", 2, 2, 2) not in once


def test_plain_history_keeps_its_rows(spark, scratch):
    history = f"{scratch}/plain"
    at = [dt.datetime(2026, 1, 1, 0, 5 * i) for i in range(4)]
    columns = ("current_timestamp timestamp, character string, sum_digits bigint, "
               "count_all bigint, max_digit bigint")
    spark.createDataFrame([(at[0], "A", 1, 1, 1), (at[1], "B", 2, 1, 2)], columns).write.parquet(history)
    SJ.append_snapshot(spark, history, spark.createDataFrame([(at[2], "C", 3, 1, 3)], columns))
    SJ.upsert_snapshot_tick(spark, history, spark.createDataFrame([(at[1], "D", 4, 1, 4)], columns))
    assert rows_of(spark.read.parquet(history)) == [
        (at[0], "A", 1, 1, 1), (at[1], "D", 4, 1, 4), (at[2], "C", 3, 1, 3)]
    SJ.upsert_snapshot_tick(spark, history, spark.createDataFrame([], columns), stamp=at[1])
    assert rows_of(spark.read.parquet(history)) == [(at[0], "A", 1, 1, 1), (at[2], "C", 3, 1, 3)]


def test_partitioned_history_keeps_its_layout(spark, scratch):
    history = f"{scratch}/by_day"
    day = dt.datetime(2026, 1, 1, 0, 5)
    columns = ("current_timestamp timestamp, character string, sum_digits bigint, "
               "count_all bigint, max_digit bigint")
    old = spark.createDataFrame([(day, "A", 1, 1, 1)], columns)
    SJ.with_run_partition(old).write.partitionBy("run_date").parquet(history)
    new = spark.createDataFrame([(day + dt.timedelta(days=1), "B", 2, 1, 2)], columns)
    SJ.append_snapshot(spark, history, new)
    SJ.upsert_snapshot_tick(spark, history, new)
    assert SJ.read_history(spark, history).count() == 2
    assert spark.read.parquet(history).where("run_date is null").isEmpty()


def test_new_history_has_the_declared_columns(spark, scratch):
    SJ.ensure_history(spark, f"{scratch}/new")
    assert spark.read.parquet(f"{scratch}/new").columns == SNAPSHOT_HISTORY.names


def test_backfill_matches_snapshots_at_each_tick(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 10)
    rows = [("a", 1, 1, t0), ("b", 2, 1, t0), ("a", 5, 2, t0 + dt.timedelta(minutes=12)),
            (None, None, 3, t0 + dt.timedelta(minutes=3))]
    ev = spark.createDataFrame(rows, "random_character string, random_digit bigint, batch_id bigint, inserted_at timestamp")
    got = rows_of(SJ.backfill_history(ev))
    ticks = [dt.datetime(2026, 3, 2, 0, 5) + dt.timedelta(minutes=5 * i) for i in range(3)]
    expected = []
    for tick in ticks:
        upto = ev.where(F.col("inserted_at") <= F.lit(tick))
        expected += [(tick, *r) for r in (tuple(x) for x in S.totals_by_character(upto).collect())]
    assert got == sorted(expected, key=lambda t: tuple((x is None, x) for x in t))


def test_missed_and_duplicate_ticks(spark):
    base = dt.datetime(2026, 3, 2)
    stamps = [base, base + dt.timedelta(minutes=5), base + dt.timedelta(minutes=6),
              base + dt.timedelta(minutes=20)]
    hist = spark.createDataFrame([(s, "A", 1, 1, 1) for s in stamps],
                                 "current_timestamp timestamp, character string, sum_digits bigint, "
                                 "count_all bigint, max_digit bigint")
    missed = sorted(r.tick for r in SJ.missed_ticks_of(hist).collect())
    assert missed == [base + dt.timedelta(minutes=10), base + dt.timedelta(minutes=15)]
    dup = SJ.duplicate_runs_of(hist).collect()
    assert [(r.tick, r.runs, r.rows) for r in dup] == [(base + dt.timedelta(minutes=5), 2, 2)]


def test_backfill_repeats_rows_after_its_windows_only(spark, capsys):
    rows = [("a", 1, dt.datetime(2026, 3, 2)), ("b", 2, dt.datetime(2026, 3, 9))]
    ev = spark.createDataFrame(rows, "random_character string, random_digit bigint, inserted_at timestamp")
    history = SJ.backfill_history(ev)
    capsys.readouterr()
    history.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate explode") < plan.index("Window ")
