"""The running snapshot: replays, triggers within one minute, and stops leave the history whole."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import snapshots as S
from tallyspark.plans import snapshot_jobs
from tallyspark.sources import published
from tallyspark.sources.tables import EVENTS_TABLE, SNAPSHOT_HISTORY
from tallyspark.streaming import snapshot_stream

EVENTS = [("a", 1), ("A", 2), ("ß", 9), ("b", None), (None, 4), ("b", 7)]


@pytest.fixture()
def history(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS snapshot_stream_tests")
    table = snapshot_jobs.published_history(f"snapshot_stream_tests.h{uuid.uuid4().hex[:12]}", f"{scratch}/history")
    old = [(dt.datetime(2026, 3, day, 0, 5), "A", day, day, day) for day in range(2, 6)]
    snapshot_jobs.load_published_history(spark, table, spark.createDataFrame(old, SNAPSHOT_HISTORY))
    return table


def files(folder: str) -> dict[str, float]:
    return {path: os.path.getmtime(path) for parent, _, names in os.walk(folder)
            for path in (os.path.join(parent, name) for name in names if "_SUCCESS" not in name)}


def rows(df):
    return sorted(map(str, df.collect()))


def totals(spark, count: int):
    return S.totals_by_character(spark.createDataFrame(EVENTS[:count], EVENTS_TABLE))


def test_triggers_within_a_minute_and_replays_keep_older_history(spark, scratch, history, monkeypatch):
    before, old = files(history.folder), rows(published.read_days(spark, history))
    write = snapshot_stream.snapshot_writer(history, f"{scratch}/stamps")
    groups = lambda n: snapshot_stream.running_groups(spark.createDataFrame(EVENTS[:n], EVENTS_TABLE))
    for batch, second, count in ((0, 1, 3), (1, 20, 4), (1, 59, 4), (2, 25, 6)):
        clock = dt.datetime(2026, 3, 5, 11, 59, 30, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
        monkeypatch.setattr(snapshot_stream, "_clock", lambda: clock)
        write(groups(count), batch)
        now = published.read_days(spark, history)
        new = now.where(F.col("count_all") == totals(spark, count).first().count_all)
        assert rows(new.where("current_timestamp = '2026-03-05 12:00:00'").drop("current_timestamp")) == rows(
            totals(spark, count))
        assert now.count() == len(old) + totals(spark, count).count()
        assert set(old) <= set(rows(now))
        assert before.items() <= files(history.folder).items()

    def stop(*args):
        raise InterruptedError

    seen = rows(published.read_days(spark, history))
    with monkeypatch.context() as patch:
        patch.setattr(published, "publish", stop)
        with pytest.raises(InterruptedError):
            write(groups(5), 3)
    assert rows(published.read_days(spark, history)) == seen


def test_stream_resumes_from_its_checkpoint(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS snapshot_stream_tests")
    history = snapshot_jobs.published_history(f"snapshot_stream_tests.h{uuid.uuid4().hex[:12]}", f"{scratch}/new")
    landing = f"{scratch}/landing"
    for at in (0, 3):
        spark.createDataFrame(EVENTS[at:at + 3], EVENTS_TABLE).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(EVENTS_TABLE).parquet(landing)
        snapshot_stream.start_snapshot_stream(stream, history, f"{scratch}/checkpoint",
                                              trigger={"availableNow": True}).awaitTermination()
        latest = snapshot_jobs.latest_of(published.read_days(spark, history))
        assert rows(latest.drop("current_timestamp")) == rows(totals(spark, at + 3))
