from __future__ import annotations

import collections
import datetime as dt

import pytest

from tallyspark.operators import traffic as TR
from tallyspark.plans import log_jobs, report_jobs


@pytest.fixture(scope="module")
def accepted(spark, data_dir):
    return log_jobs.accepted_stdout_rows(spark, f"{data_dir}/sf0.01").collect()


def test_top_clients_and_heavy_hitters(spark, data_dir, accepted):
    counts = collections.Counter(r.remote_addr for r in accepted)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.rank, r.remote_addr, r.requests, r.share)
           for r in report_jobs.top_clients(spark, f"{data_dir}/sf0.01").orderBy("rank").collect()]
    assert got == [(i + 1, a, n, n / len(accepted)) for i, (a, n) in enumerate(ranked)]
    heavy = {r.remote_addr: r.requests_est for r in report_jobs.heavy_hitter_clients(spark, f"{data_dir}/sf0.01").collect()}
    assert heavy == {a: float(n) for a, n in counts.items() if n >= 0.01 * len(accepted)}


def test_top_urls(spark, data_dir, accepted):
    counts = collections.Counter(r.request_url for r in accepted)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r.rank, r.request_url, r.requests)
           for r in report_jobs.top_request_urls(spark, f"{data_dir}/sf0.01").orderBy("rank").collect()]
    assert got == [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]


def test_hourly_traffic(spark, data_dir, accepted):
    by_hour = collections.defaultdict(list)
    for r in accepted:
        by_hour[r.time_local.replace(minute=0, second=0, microsecond=0)].append(r)
    expected = {h: (len(rs), sum(r.body_bytes_sent for r in rs), len({r.remote_addr for r in rs}),
                    sum(1 for r in rs if 500 <= r.status <= 599)) for h, rs in by_hour.items()}
    got = {r.hour: (r.requests, r.bytes, r.clients, r.errors)
           for r in report_jobs.hourly_traffic(spark, f"{data_dir}/sf0.01").collect()}
    assert got == expected


def _sessions(times_bytes, gap):
    out, cur = [], None
    for t, b in sorted(times_bytes):
        if cur is None or (t - cur[1]).total_seconds() > gap:
            cur = [t, t, 0, 0]
            out.append(cur)
        cur[1] = t
        cur[2] += 1
        cur[3] += b
    return out


def test_client_sessions(spark, data_dir, accepted):
    per_client = collections.defaultdict(list)
    for r in accepted:
        per_client[r.remote_addr].append((r.time_local, r.body_bytes_sent))
    expected = sorted((a, *s) for a, tb in per_client.items() for s in _sessions(tb, TR.SESSION_GAP_SECONDS))
    got = sorted(tuple(r) for r in report_jobs.client_sessions(spark, f"{data_dir}/sf0.01").collect())
    assert got == [tuple(e) for e in expected]


def test_sessions_across_hour_boundaries(spark):
    # Clients and times made up for the test.
    t0 = dt.datetime(2026, 3, 2, 9, 50)
    rows = [("a", t0, 1), ("a", t0 + dt.timedelta(minutes=25), 2), ("a", t0 + dt.timedelta(minutes=55), 3),
            ("a", t0 + dt.timedelta(minutes=85, seconds=1), 4), ("b", t0, 5), ("b", t0, 6)]
    df = spark.createDataFrame(rows, "remote_addr string, time_local timestamp, body_bytes_sent bigint")
    got = sorted(tuple(r) for r in TR.client_sessions(df).collect())
    assert got == [("a", t0, t0 + dt.timedelta(minutes=55), 3, 6),
                   ("a", t0 + dt.timedelta(minutes=85, seconds=1), t0 + dt.timedelta(minutes=85, seconds=1), 1, 4),
                   ("b", t0, t0, 2, 11)]


def test_quantiles_and_distinct_within_tolerance(spark, data_dir, accepted):
    per_class = collections.defaultdict(list)
    for r in accepted:
        per_class[r.status // 100].append(r.body_bytes_sent)
    for r in report_jobs.approx_bytes_quantiles(spark, f"{data_dir}/sf0.01").collect():
        values = sorted(per_class[r.status_class])
        assert r.requests == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * len(values)
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
    per_day = collections.defaultdict(set)
    for r in accepted:
        per_day[r.time_local.date()].add(r.remote_addr)
    for r in report_jobs.approx_distinct_clients(spark, f"{data_dir}/sf0.01").collect():
        exact = len(per_day[r.day])
        assert abs(r.clients_est - exact) <= 0.05 * exact


def test_status_class_of_large_and_negative_statuses(spark):
    rows = spark.createDataFrame([(9007199254740999,), (404,), (-1,), (None,)], "status bigint")
    got = [r[0] for r in rows.select(TR.status_class()).collect()]
    assert got == [90071992547409, 4, -1, None]


def test_method_bytes(spark):
    rows = spark.createDataFrame([("get", 5), ("GET", 7), ("PUT", None), (None, 1)],
                                 "http_method string, body_bytes_sent bigint")
    got = {tuple(r) for r in TR.method_bytes_snapshot(rows).collect()}
    assert got == {("GET", 12, 4, 7), ("PUT", None, 4, 7), (None, 1, 4, 7)}
