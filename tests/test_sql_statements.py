from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tallyspark.plans import log_jobs, snapshot_jobs, spec_jobs

CASES = [
    (snapshot_jobs.scan_events, snapshot_jobs.SCAN_EVENTS_SQL),
    (snapshot_jobs.global_max, snapshot_jobs.GLOBAL_MAX_SQL),
    (snapshot_jobs.global_count, snapshot_jobs.GLOBAL_COUNT_SQL),
    (snapshot_jobs.latest_snapshot, snapshot_jobs.LATEST_SNAPSHOT_SQL),
    (snapshot_jobs.missed_ticks, snapshot_jobs.MISSED_TICKS_SQL),
    (snapshot_jobs.duplicate_runs, snapshot_jobs.DUPLICATE_RUNS_SQL),
    (snapshot_jobs.snapshot_deltas, snapshot_jobs.SNAPSHOT_DELTAS_SQL),
    (snapshot_jobs.minute_stamps, snapshot_jobs.MINUTE_STAMP_SQL),
    (log_jobs.scan_log_files, log_jobs.SCAN_LOG_FILES_SQL),
    (log_jobs.drop_blank_lines, log_jobs.DROP_BLANK_LINES_SQL),
    (spec_jobs.latest_specs, spec_jobs.LATEST_SPECS_SQL),
]
TABLES = ["char_events", "snapshot_history", "log_objects", "log_lines", "api_specs"]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, data_dir, scale, query, sql):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = _multiset(con.execute(sql).fetchall())
    got = _multiset(query(spark, root).collect())
    assert got == expected
