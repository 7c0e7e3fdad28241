"""Single steps of the log and event jobs on small made-up inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import json

from tallyspark.functions import access_log as AL
from tallyspark.operators import access_logs as A
from tallyspark.operators import snapshots as S
from tallyspark.plans import log_jobs, report_jobs
from tallyspark.sources.tables import EVENTS_TABLE
from tallyspark.streaming import log_stream

LINES = "object_name string, line_no bigint, line binary"
NIGHT = dt.datetime(2026, 3, 2)


def envelope(payload) -> bytes:
    return json.dumps({"textPayload": payload}).encode()


def request(url: str = "/a", agent: str = "ua", status: int = 200, time: str = "02/Mar/2026:10:00:00 +0000") -> str:
    return f'10.0.0.1 - - [{time}] "GET {url} HTTP/1.1" {status} 12 "it\'s" "{agent}" "-"'


def store(spark, root: str, lines: list[tuple], created: dt.datetime = NIGHT) -> None:
    """Write the two log tables for lines of (object, number, bytes)."""
    spark.createDataFrame(lines, LINES).write.parquet(f"{root}/log_lines.parquet")
    objects = [(name, 1, created, "application/json") for name in sorted({line[0] for line in lines})]
    spark.createDataFrame(objects, "object_name string, size_bytes bigint, created_at timestamp, content_type string"
                          ).write.parquet(f"{root}/log_objects.parquet")


def test_lines_are_text_only_if_they_are_strict_utf8(spark):
    lines = [b"plain", b"", b"\r", b" ", b"caf\xc3\xa9", b"\xff\xfe", b"\xc3", b"\xed\xa0\x80", b"\xf0\x9f\x98\x80", b"a\rb"]
    rows = spark.createDataFrame([("stdout/a", i, line) for i, line in enumerate(lines)], LINES)
    got = {r.line_no: (r.bytes, r.text, r.utf8_ok) for r in A.decode_lines(rows).collect()}

    def expected(line: bytes):
        try:
            return len(line), line.decode("utf-8"), True
        except UnicodeDecodeError:
            return len(line), None, False

    assert got == {i: expected(line) for i, line in enumerate(lines)}
    assert sorted(r.line_no for r in A.drop_blank_lines(rows).collect()) == [0, *range(2, len(lines))]


def test_one_pass_tests_and_splits_payloads(spark):
    """Made-up payloads, two of them with the character that separates fields during the split."""
    payloads = [request(), request(agent="a\u0001b"), "no request", "no\u0001request", None]
    rows = spark.createDataFrame(list(enumerate(payloads)), "line_no bigint, payload string")
    joined = rows.select("line_no", "payload", AL.joined_fields("payload").alias("joined"))
    assert [r.joined is None for r in joined.orderBy("line_no").collect()] == [False, True, False, True, True]
    got = {r.line_no: (r.matched, r.status_text, r.http_user_agent) for r in A.extract_fields(rows).collect()}
    assert got == {0: (True, "200", "ua"), 1: (True, "200", "a\u0001b"), 2: (False, None, None),
                   3: (False, None, None), 4: (None, None, None)}


def test_union_keeps_every_copy_of_a_repeated_line(spark, scratch):
    same, other = envelope(request()), envelope(request("/b"))
    store(spark, scratch, [("stdout/a", 1, same), ("stdout/a", 2, same), ("stdout/b", 1, same), ("stdout/b", 2, other),
                           ("stdout/b", 3, b"{"), ("stderr/c", 1, same), ("archive/stdout/d", 1, same)])
    got = sorted((r.object_name, r.payload) for r in log_jobs.union_log_files(spark, scratch).collect())
    assert got == sorted([("stdout/a", request())] * 2 + [("stdout/b", request()), ("stdout/b", request("/b"))])
    repeated = [tuple(r) for r in log_jobs.duplicate_payloads(spark, scratch).collect()]
    assert repeated == [(request(), 3, 2)]


def test_quotes_are_escaped_in_four_columns_only(spark):
    line = ('o\'x - l\'ee - [02/Mar/2026:10:00:00 +0000] "G\'ET /it\'s\\\' H\'TTP" 200 12 "re\'f" "a\'g\'" "z\'"')
    rows = spark.createDataFrame([("stdout/a", 1, envelope(line))], LINES)
    keyed = A.accepted_rows(A.parse_lines(rows), keyed=True)
    before, after = keyed.first().asDict(), A.escaped_rows(keyed).first().asDict()
    changed = ["http_method", "request_url", "http_protocol", "http_user_agent"]
    assert {c: after[c] for c in changed} == {c: before[c].replace("'", "\\'") for c in changed}
    assert all(after[c] == before[c] for c in after if c not in changed)
    assert before["remote_user"] == "l'ee" and after["http_user_agent"] == "a\\'g\\'"


def test_sums_by_character_equal_a_plain_sum(spark):
    events = [("a", 1), ("A", 2), ("ß", 3), ("ss", 4), ("", 5), (" ", 6), (None, 7), (None, None), ("b", None),
              ("a", None), ("é", -3), ("a", 2 ** 40)]
    sums: dict = {}
    for character, digit in events:
        key = character.upper() if character is not None else None
        sums[key] = sums.get(key) if digit is None else (sums.get(key) or 0) + digit
    got = S.sum_by_character(spark.createDataFrame(events, EVENTS_TABLE)).collect()
    assert {tuple(r) for r in got} == set(sums.items()) and len(got) == len(sums)


def test_lateness_counts_whole_hours(spark, scratch):
    times = ["01/Mar/2026:23:59:59 +0000", "01/Mar/2026:22:59:59 +0000", "01/Mar/2026:23:00:01 +0000",
             "02/Mar/2026:05:30:00 +0530", "02/Mar/2026:00:30:00 +0000"]
    store(spark, scratch, [("stdout/a", i, envelope(request(time=t))) for i, t in enumerate(times)])
    got = sorted(tuple(r) for r in report_jobs.lateness_profile(spark, scratch).collect())
    assert got == [(-1, 1, 1), (0, 3, 1), (1, 1, 1)]


def test_hourly_counts_of_late_lines_rewrite_their_day_only(spark, scratch):
    out, checkpoint, landing = f"{scratch}/out", f"{scratch}/checkpoint", f"{scratch}/landing"
    at = lambda day, hour: f"{day:02}/Mar/2026:{hour:02}:10:00 +0000"
    batches = [[(2, 10, 200), (2, 11, 200), (3, 9, 404)], [(2, 10, 204), (2, 10, 500)], [(3, 9, 404), (4, 1, 200)]]
    expected: dict = {}
    for number, batch in enumerate(batches):
        lines = [("stdout/a", i, envelope(request(status=s, time=at(d, h)))) for i, (d, h, s) in enumerate(batch)]
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(landing)
        log_stream.start_hourly_status_stream(spark.readStream.schema(LINES).parquet(landing), out, checkpoint,
                                              {"availableNow": True}).awaitTermination()
        for day, hour, status in batch:
            key = dt.datetime(2026, 3, day, hour), status // 100
            requests, size = expected.get(key, (0, 0))
            expected[key] = requests + 1, size + 12
        rows = spark.read.parquet(out).collect()
        assert {(r.hour, r.status_class): (r.requests, r.bytes) for r in rows} == expected
        assert len(rows) == len(expected)


def test_finished_hours_leave_out_lines_that_come_too_late(spark, scratch):
    out, landing = f"{scratch}/out", f"{scratch}/landing"
    at = lambda hour: f"02/Mar/2026:{hour:02}:10:00 +0000"
    for hours in ([1, 1, 2], [9], [1, 9], [20]):
        lines = [("stdout/a", i, envelope(request(time=at(h)))) for i, h in enumerate(hours)]
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(landing)
        log_stream.start_watermarked_hourly_counts(
            spark.readStream.schema(LINES).parquet(landing), out, f"{scratch}/checkpoint",
            trigger={"availableNow": True}).awaitTermination()
    got = {r.hour.hour: (r.requests, r.bytes) for r in spark.read.parquet(out).collect()}
    assert got == {1: (2, 24), 2: (1, 12), 9: (2, 24)}
