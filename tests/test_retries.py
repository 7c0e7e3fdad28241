"""Incremental runs that stop before they record their progress, and are then retried."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import log_jobs, spec_jobs
from tallyspark.sources import sinks
from tallyspark.sources.tables import api_specs, log_lines, log_objects


class Stopped(Exception):
    pass


def stop_before_progress(monkeypatch, schema):
    """Fail the append to the progress table, as a lost driver would."""
    append = sinks.append_by_name

    def fail(df, path, to, *args, **kwargs):
        if to == schema:
            raise Stopped
        append(df, path, to, *args, **kwargs)

    monkeypatch.setattr(sinks, "append_by_name", fail)


def test_log_ingest_retry_with_newer_objects(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    objects, lines = log_objects(spark, root), log_lines(spark, root)
    middle = objects.select(F.percentile_approx(F.unix_micros("created_at"), 0.5)).first()[0]
    early = objects.where(F.unix_micros("created_at") <= middle)
    paths = [f"{scratch}/{name}" for name in ("rows", "rejects", "progress")]
    with monkeypatch.context() as patch:
        stop_before_progress(patch, log_jobs.PROGRESS)
        with pytest.raises(Stopped):
            log_jobs.incremental_ingest(spark, early, lines, *paths)
    log_jobs.incremental_ingest(spark, objects, lines, *paths)
    expected = log_jobs.accepted_stdout_rows(spark, root)
    stored = log_jobs.read_access_log(spark, paths[0])
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).isEmpty()


def test_spec_examples_retry_with_newer_uploads(spark, data_dir, scratch, monkeypatch):
    specs = api_specs(spark, f"{data_dir}/sf0.001").orderBy("uploaded_at", "spec_id").limit(6)
    specs = specs.select("spec_id", "source_path", "uploaded_at",
                         F.lit('{"paths": {}}').alias("doc")).cache()
    latest = specs.agg(F.max("uploaded_at")).first()[0]
    with monkeypatch.context() as patch:
        stop_before_progress(patch, spec_jobs.PROGRESS)
        with pytest.raises(Stopped):
            spec_jobs.incremental_spec_examples(
                spark, specs.where(F.col("uploaded_at") < F.lit(latest)), f"{scratch}/out",
                f"{scratch}/progress")
    spec_jobs.incremental_spec_examples(spark, specs, f"{scratch}/out", f"{scratch}/progress")
    assert sorted(r.spec_id for r in spark.read.parquet(f"{scratch}/out").collect()) == sorted(
        r.spec_id for r in specs.collect())
