"""Audits and further ingests, each against an independent statement of its result."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

from tallyspark.functions import spec_json as J
from tallyspark.operators import access_logs as A
from tallyspark.operators import error_logs as E
from tallyspark.plans import log_jobs, snapshot_jobs, spec_jobs
from tallyspark.sources.tables import API_SPECS, LOG_LINES

CONSISTENCY_SQL = """
WITH limits AS (
    SELECT s.t, count(random_digit) FILTER (inserted_at <= s.t - INTERVAL 30 SECOND) AS lc,
           count(random_digit) FILTER (inserted_at < s.t + INTERVAL 30 SECOND) AS mc,
           max(random_digit) FILTER (inserted_at <= s.t - INTERVAL 30 SECOND) AS lm,
           max(random_digit) FILTER (inserted_at < s.t + INTERVAL 30 SECOND) AS mm
    FROM (SELECT DISTINCT current_timestamp AS t FROM '{0}/feed_snapshots.parquet') s,
         '{0}/feed_events.parquet' GROUP BY s.t)
SELECT count(*), sum(lc), sum(mc), sum(lm), sum(mm), sum(count_all), sum(sum_digits)
FROM '{0}/feed_snapshots.parquet' h JOIN limits ON h.current_timestamp = limits.t
WHERE NOT (coalesce(count_all BETWEEN lc AND mc, false) AND coalesce(
    CASE WHEN lm IS NULL THEN max_digit IS NULL OR max_digit <= mm ELSE max_digit BETWEEN lm AND mm END, false))
"""


def test_history_audit_matches_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = snapshot_jobs.snapshot_consistency(spark, root).selectExpr(
        "count(*)", "sum(least_count)", "sum(most_count)", "sum(least_max)", "sum(most_max)",
        "sum(count_all)", "sum(sum_digits)").first()
    assert tuple(got) == duckdb.sql(CONSISTENCY_SQL.format(root)).fetchall()[0]
    assert got[0] > 0


def test_history_audit_names_the_problem(spark):
    def at(minute, second=0):
        return dt.datetime(2026, 3, 2, 0, minute, second)
    events = spark.createDataFrame([(5, at(1)), (9, at(1)), (None, at(1)), (7, at(2, 30))],
                                   "random_digit long, inserted_at timestamp")
    rows = [(at(0), None, None, 0, None), (at(2), "A", 1, 2, 9), (at(2), "B", 1, 9, 2), (at(2), "C", 1, 1, 9),
            (at(2), "D", 1, 8, 8), (at(3), "E", 1, 2, 9), (at(3), "F", 1, 3, 9), (at(2), "G", 1, 3, 9)]
    history = spark.createDataFrame(
        rows, "current_timestamp timestamp, character string, sum_digits long, count_all long, max_digit long")
    got = {r.character: r.problem for r in snapshot_jobs.inconsistent_rows(history, events).collect()}
    # The event at 02:30 counts for the run of minute 3 at the latest, and never for minute 2.
    assert got == {"B": "swapped", "C": "partial", "D": "other", "E": "partial", "G": "other"}


def _lines(spark, rows):
    return spark.createDataFrame([(o, n, bytearray(t.encode())) for o, n, t in rows], LOG_LINES)


def test_entries_are_kept_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    created = {r.object_name: r.created_at for r in log_jobs.log_objects(spark, root).collect()}
    text = {(r.object_name, r.line_no): bytes(r.line) for r in log_jobs.log_lines(spark, root).collect()}
    best, alone = {}, set()
    for r in log_jobs.accepted_stdout_rows(spark, root, keyed=True).collect():
        key = (r.object_name, r.line_no)
        entry = json.loads(text[key]).get("insertId")
        place = (created[r.object_name], r.object_name.encode(), r.line_no, key)
        if isinstance(entry, str):
            best[entry] = min(best.get(entry, place), place)
        else:
            alone.add(key)
    got = log_jobs.deduplicated_ingest(spark, root).collect()
    assert len(got) == len(best) + len(alone)
    assert {(r.object_name, r.line_no) for r in got} == {p[3] for p in best.values()} | alone


def test_rejects_by_hour_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = log_jobs.reject_reasons_by_hour(spark, root).collect()
    assert sum(r.rejected for r in rows) == log_jobs.rejected_lines(spark, root).count()
    hours = {}
    for r in rows:
        hours.setdefault((r.hour, r.lines), []).append(r.rejected)
    assert all(sum(v) <= lines for (_, lines), v in hours.items())


def test_error_log_lines(spark):
    # Payloads made up for the test.
    payloads = ["2026/03/02 01:02:03 [error] 12#7: *45 open() failed, client: 10.0.0.1, server: x\nmore",
                "2026/03/02 01:02:03 [warn] 12#7: *x text", "2026/02/30 01:02:03 [warn] 12#7: text",
                "2026/03/02 01:02:03  [warn] 12#7: text", "2026/03/02 01:02:03 [warn] 1#2: a, client: "]
    lines = [("stderr/a", i, json.dumps({"textPayload": p})) for i, p in enumerate(payloads)]
    parsed = E.parse_lines(_lines(spark, lines + [("stderr/a", 9, ""), ("stderr/a", 10, "{")]))
    got = {r.line_no: (r.level, r.pid, r.tid, r.connection, r.message, r.client)
           for r in E.accepted_rows(parsed).collect()}
    assert got == {
        0: ("error", 12, 7, 45, "open() failed, client: 10.0.0.1, server: x\nmore", "10.0.0.1"),
        1: ("warn", 12, 7, None, "*x text", None), 4: ("warn", 1, 2, None, "a, client: ", "")}
    assert {r.line_no: r.reason for r in A.rejected_rows(parsed).collect()} == {
        2: "bad_time", 3: "no_match", 10: "bad_envelope"}


def test_numbers_are_keyed_by_value(spark):
    texts = ['[100]', '[1e2]', '[100.0]', '["100"]', '["1e2"]', '{"a": "q\\" 1.0", "b": -0.50}',
             '{"b": -5e-1, "a": "q\\" 1.0"}', '{"a": "q\\" 1.00", "b": -0.5}']
    rows = spark.createDataFrame(enumerate(texts), "i int, t string").selectExpr("i", "to_json(parse_json(t)) AS t")
    key = {r.i: r.k for r in rows.selectExpr("i", J.value_key("t") + " AS k").collect()}
    assert key[0] == key[1] == key[2] and key[5] == key[6]
    assert len(set(key.values())) == 5


def test_changed_examples(spark):
    def doc(*schemas):
        return json.dumps({"paths": {"/a": {"get": {"parameters": [
            {"name": "x", "in": "query", "schema": s} for s in schemas]}}}})
    integer = {"type": "integer", "minimum": 1, "maximum": 9}
    versions = [doc(integer, {"type": "string"}), doc(integer, {"type": "string", "enum": ["b"]}), "{",
                doc(integer | {"maximum": 8}, {"type": "string", "enum": ["b"]}, {"type": "boolean"}),
                doc(integer | {"maximum": 8}, {"$ref": "#/x"})]
    day = dt.datetime(2026, 3, 2)
    specs = spark.createDataFrame([(i, "p", day, v) for i, v in enumerate(versions)], API_SPECS)
    got = {(r.old_spec_id, r.new_spec_id, r.occurrence, r.old_example, r.new_example)
           for r in spec_jobs.example_diff(specs).collect()}
    assert got == {(0, 1, 2, '"I\'m string"', '"b"'), (1, 3, 1, "1", "1"), (1, 3, 3, None, "true"),
                   (3, 4, 2, '"b"', None), (3, 4, 3, "true", None)}
