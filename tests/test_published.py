"""Merges that readers see in one step, also when a run stops before its end."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import log_jobs, snapshot_jobs
from tallyspark.sources import published
from tallyspark.sources.tables import log_objects, snapshot_history

UTC = dt.timezone.utc
HISTORY = ("current_timestamp timestamp, character string, sum_digits bigint, count_all bigint, "
           "max_digit bigint")


@pytest.fixture()
def view(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS published_tests")
    return f"published_tests.t{uuid.uuid4().hex[:12]}"


def test_tick_is_replaced_and_other_rows_stay(spark, data_dir, scratch, view):
    old = snapshot_history(spark, f"{data_dir}/sf0.001")
    history = snapshot_jobs.published_history(view, f"{scratch}/history")
    snapshot_jobs.load_published_history(spark, history, old)
    stamp = old.agg(F.percentile_approx(F.unix_seconds("current_timestamp"), 0.5)).first()[0]
    at = dt.datetime.fromtimestamp(stamp, UTC)
    same = F.unix_seconds("current_timestamp") == stamp
    fresh = spark.createDataFrame([(at, "A", 1, 2, 3), (at, None, None, 2, 3)], HISTORY)
    before = published.live_days(spark, history)
    for _ in range(2):
        snapshot_jobs.replace_tick(spark, history, fresh, at)
        now = published.read_days(spark, history)
        expected = old.select(*now.columns).where(~same).unionByName(fresh)
        assert now.exceptAll(expected).isEmpty() and expected.exceptAll(now).isEmpty()
    after = published.live_days(spark, history)
    assert [d for d in before if before[d] != after[d]] == [stamp // 86_400]
    snapshot_jobs.replace_tick(spark, history, fresh.limit(0), at)
    assert published.read_days(spark, history).where(same).isEmpty()


def test_merge_updates_adds_and_keeps(spark, data_dir, scratch, view, monkeypatch):
    root = f"{data_dir}/sf0.001"
    objects = log_objects(spark, root)
    rows = log_jobs.accepted_stdout_rows(spark, root, keyed=True).checkpoint()
    target = log_jobs.keyed_access_log(view, f"{scratch}/rows")
    even = F.col("line_no") % 2 == 0
    log_jobs.merge_access_logs(spark, target, rows.where(even).withColumn("status", F.lit(1)), objects)
    log_jobs.merge_access_logs(spark, target, rows.where(F.col("line_no") % 3 == 0), objects)
    expected = rows.where(even | (F.col("line_no") % 3 == 0)).withColumn(
        "status", F.when(F.col("line_no") % 3 == 0, F.col("status")).otherwise(1).cast("bigint"))

    def as_expected():
        now = log_jobs.read_keyed_access_log(spark, target)
        return now.exceptAll(expected).isEmpty() and expected.exceptAll(now).isEmpty()

    assert as_expected()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(published, "publish", stop)
        with pytest.raises(InterruptedError):
            log_jobs.merge_access_logs(spark, target, rows, objects)
    assert as_expected()

    one_day = objects.orderBy("created_at").where("object_name like 'stdout/%.json'").limit(1).select("object_name")
    before = published.live_days(spark, target)
    log_jobs.merge_access_logs(spark, target, rows.join(one_day, "object_name", "left_semi"), objects)
    after = published.live_days(spark, target)
    assert sum(before.get(d) != v for d, v in after.items()) <= 1


def test_merge_of_nothing_leaves_a_readable_table(spark, data_dir, scratch, view):
    root = f"{data_dir}/sf0.001"
    target = log_jobs.keyed_access_log(view, f"{scratch}/none")
    nothing = log_jobs.accepted_stdout_rows(spark, root, keyed=True).limit(0)
    log_jobs.merge_access_logs(spark, target, nothing, log_objects(spark, root))
    assert log_jobs.read_keyed_access_log(spark, target).count() == 0
