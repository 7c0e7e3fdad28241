from __future__ import annotations

import datetime as dt

from tallyspark.operators import access_logs as A
from tallyspark.operators import snapshots as S
from tallyspark.plans import log_jobs, report_jobs, spec_jobs
from tallyspark.sources.tables import char_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", previous)


def test_snapshot_scans_once_without_python(spark, data_dir):
    df = S.character_snapshot(char_events(spark, f"{data_dir}/sf0.01"),
                              as_of=dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))
    plan = plan_of(df)
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<random_character:string,random_digit:bigint>" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_ingest_has_no_exchange_and_pushes_prefix(spark, data_dir):
    rows = log_jobs.accepted_stdout_rows(spark, f"{data_dir}/sf0.01")
    plan = plan_of(rows)
    assert "Exchange" not in plan
    assert "StringStartsWith(object_name,stdout/)" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_parse_evaluates_json_once(spark, data_dir):
    plan = plan_of(A.accepted_rows(A.parse_lines(log_jobs.stdout_lines(spark, f"{data_dir}/sf0.01"))))
    assert plan.count("parseJson") == 1


def test_reports_and_specs_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (report_jobs.client_sessions(spark, root), report_jobs.top_clients(spark, root),
               spec_jobs.spec_parameters(spark, root), spec_jobs.duplicate_specs(spark, root)):
        plan = plan_of(df)
        assert not any(p in plan for p in PYTHON_NODES)
