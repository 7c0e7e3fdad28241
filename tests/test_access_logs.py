from __future__ import annotations

import calendar
import datetime as dt
import json
import random
import re
from http import HTTPMethod

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import access_logs as A
from tallyspark.plans import log_jobs as LJ
from tallyspark.sources.tables import LOG_LINES, log_lines

BASE = '10.0.0.1 - - [05/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 12 "-" "ua" "-"'


def envelope(payload) -> bytes:
    return json.dumps({"insertId": "x", "textPayload": payload}).encode()


def parse(spark, payloads):
    rows = [("stdout/t.json", i + 1, p if isinstance(p, bytes) else envelope(p))
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, LOG_LINES)
    return {r.line_no: r for r in A.parse_lines(df).collect()}


# (change, expected reason, expected epoch or user); lines are made up for the test.
LINE_CASES = [
    (BASE, None, 1704448800),
    (BASE.replace(" - - [", " - ann - ["), None, 1704448800),
    (BASE.replace(" - - [", " - ann ["), "no_match", None),
    (BASE.replace("+0000", "+0530"), None, 1704429000),
    (BASE.replace("05/Jan/2024:10:00:00 +0000", "5/jan/2024:10:00:00 Z"), None, 1704448800),
    (BASE.replace("05/Jan/2024", "31/Feb/2024"), "bad_time", None),
    (BASE.replace(" 200 12 ", " 200 - "), "bad_bytes", None),
    (BASE.replace(" 200 12 ", " OK 12 "), "bad_status", None),
    (BASE[: BASE.rindex(' "-"')], "no_match", None),
    (BASE.replace('"GET /a HTTP/1.1"', '"\\x16\\x03 \\x01"'), "no_match", None),
    (BASE.replace('"GET /a HTTP/1.1"', '"\\x16 \\x03 \\x01"'), None, 1704448800),
    (BASE.replace('"-" "ua"', '"/o\'x" "it\'s"'), None, 1704448800),
    (BASE + "\n", None, 1704448800),
    (BASE + "\r\n", "no_match", None),
    ("10.0.0.1 - -", "no_match", None),
    (BASE.replace("[05/Jan/2024:10:00:00 +0000]", "[123"), "no_match", None),
    (BASE.replace("10.0.0.1", "::1"), None, 1704448800),
    (BASE.replace("+0000", "+01:00"), None, 1704445200),
    (BASE.replace("10:00:00 +0000", "10:00:60 +0000"), "bad_time", None),
    (BASE.replace("+0000", "+2400"), "bad_time", None),
    (BASE.replace(" 200 12 ", " 200 1_000 "), "bad_bytes", None),
    (BASE.replace(" 200 12 ", " 200 99999999999999999999 "), "bad_bytes", None),
    (BASE.replace(" 200 12 ", " -1 +012 "), None, 1704448800),
]


def test_line_cases(spark):
    got = parse(spark, [c[0] for c in LINE_CASES])
    for i, (line, reason, epoch) in enumerate(LINE_CASES, start=1):
        row = got[i]
        assert row.reason == reason, line
        if reason is None:
            assert row.epoch == epoch, line
            assert row.time_local == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)
    assert got[1].remote_user == ""
    assert got[2].remote_user == "ann"
    assert got[11].http_method == "\\x16"
    assert got[12].http_referer == "/o'x" and got[12].http_user_agent == "it's"
    assert got[23].status == -1 and got[23].body_bytes_sent == 12


def test_envelope_cases(spark):
    # Broken envelopes (truncated JSON, invalid UTF-8 bytes, wrong keys) made up for the test.
    lines = [b"   ", b'{"textPayload": "a"', b"\xff\xfe", b'{"jsonPayload": {}}', b'{"textPayload": null}',
             b'{"textPayload": 5}', b'{"textPayload": "a"} trailing', b'[1]', b'\t{"textPayload":"x","textPayload":"' +
             BASE.replace('"', '\\"').encode() + b'"}\r']
    df = spark.createDataFrame([("stdout/e.json", i + 1, b) for i, b in enumerate(lines)], LOG_LINES)
    got = {r.line_no: r.problem for r in A.envelope_problems(df).collect()}
    assert got == {1: "invalid_json", 2: "invalid_json", 3: "invalid_utf8", 4: "no_payload",
                   5: "payload_not_string", 6: "payload_not_string", 7: "invalid_json", 8: "invalid_json"}
    parsed = {r.line_no: r for r in A.parse_lines(df).collect()}
    assert parsed[9].reason is None and parsed[9].payload == BASE


def test_blank_lines_dropped_but_whitespace_kept(spark):
    df = spark.createDataFrame([("stdout/a", 1, b""), ("stdout/a", 2, b" "), ("stdout/a", 3, b"\r")], LOG_LINES)
    assert sorted(r.line_no for r in A.drop_blank_lines(df).collect()) == [2, 3]


def test_round_trip_ten_thousand_lines(spark):
    rnd = random.Random(7)
    methods = [str(m) for m in HTTPMethod]
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    expected, rows = {}, []
    for i in range(10_000):
        t = start + dt.timedelta(seconds=97 * i)
        offset = rnd.choice([0, 330, -420, 60])
        local = t + dt.timedelta(minutes=offset)
        sign = "+" if offset >= 0 else "-"
        off = f"{sign}{abs(offset) // 60:02d}{abs(offset) % 60:02d}"
        addr = ".".join(str(rnd.randint(0, 255)) for _ in range(4))
        user = rnd.choice(["", "ann"])
        fields = (addr, user, local.strftime("%d/%b/%Y:%H:%M:%S") + " " + off, methods[i % len(methods)],
                  f"/p/{i}?q={rnd.randint(0, 99)}", "HTTP/1.1", str(rnd.choice([200, 404, 500])),
                  str(rnd.randint(1, 10_000)), "-", "Mozilla/5.0 (x; y) 'z'", rnd.choice(["-", "1.5"]))
        user_part = " - - [" if user == "" else f" - {user} - ["
        line = (f'{fields[0]}{user_part}{fields[2]}] "{fields[3]} {fields[4]} {fields[5]}" '
                f'{fields[6]} {fields[7]} "{fields[8]}" "{fields[9]}" "{fields[10]}"')
        rows.append(("stdout/r.json", i + 1, envelope(line)))
        expected[i + 1] = (fields, int(t.timestamp()))
    df = spark.createDataFrame(rows, LOG_LINES)
    got = A.accepted_rows(A.parse_lines(df), keyed=True).collect()
    assert len(got) == 10_000
    for r in got:
        fields, epoch = expected[r.line_no]
        assert (r.remote_addr, r.remote_user, r.http_method, r.request_url, r.http_protocol,
                r.http_referer, r.http_user_agent, r.gzip_ratio) == (
            fields[0], fields[1], fields[3], fields[4], fields[5], fields[8], fields[9], fields[10])
        assert r.status == int(fields[6]) and r.body_bytes_sent == int(fields[7])
        assert calendar.timegm(r.time_local.timetuple()) == epoch


# ---- brute-force check over the bucket tables -------------------------------------------
# Unicode White_Space characters, the \s of the line grammar.

_WS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_S, _NS = f"[{_WS}]", f"[^{_WS}]"
_LINE = re.compile(
    rf'({_NS}*) - ({_NS}*){_S}?- \[([^\]]*)\] "({_NS}*) ({_NS}*) ({_NS}*)" ({_NS}*) ({_NS}*) '
    r'"([^"]*)" "([^"]*)" "([^"]*)"\n?\Z', re.DOTALL)
_TIME = re.compile(r"([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) "
                   r"(Z|([+-])([0-9]{2}):?([0-5][0-9]))\Z")
_MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _int(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


def _epoch(text):
    m = _TIME.match(text)
    if not m or m.group(2).upper() not in _MONTHS:
        return None
    try:
        local = dt.datetime(int(m.group(3)), _MONTHS.index(m.group(2).upper()) + 1, int(m.group(1)),
                            int(m.group(4)), int(m.group(5)), int(m.group(6)))
    except ValueError:
        return None
    off = 0
    if m.group(7) != "Z":
        if int(m.group(9)) >= 24:
            return None
        off = (1 if m.group(8) == "+" else -1) * (int(m.group(9)) * 3600 + int(m.group(10)) * 60)
    return calendar.timegm(local.timetuple()) - off


def brute_reason(raw: bytes):
    try:
        text = raw.decode("utf-8")
        value = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "bad_envelope", None
    if not isinstance(value, dict) or not isinstance(value.get("textPayload"), str):
        return "bad_envelope", None
    m = _LINE.match(value["textPayload"])
    if not m:
        return "no_match", None
    g = m.groups()
    if _int(g[6]) is None:
        return "bad_status", None
    if _int(g[7]) is None:
        return "bad_bytes", None
    epoch = _epoch(g[2])
    if epoch is None:
        return "bad_time", None
    return None, (g[0], g[1], epoch, g[3], g[4], g[5], _int(g[6]), _int(g[7]), g[8], g[9], g[10])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_dir, scale):
    lines = A.select_lines(log_lines(spark, f"{data_dir}/{scale}"))
    parsed = {(r.object_name, r.line_no): r for r in A.parse_lines(lines).collect()}
    raw = lines.where(F.length("line") > 0).collect()
    assert len(parsed) == len(raw)
    for r in raw:
        reason, fields = brute_reason(bytes(r.line))
        got = parsed[(r.object_name, r.line_no)]
        assert got.reason == reason, (r.object_name, r.line_no)
        if fields:
            assert (got.remote_addr, got.remote_user, got.epoch, got.http_method, got.request_url,
                    got.http_protocol, got.status, got.body_bytes_sent, got.http_referer,
                    got.http_user_agent, got.gzip_ratio) == fields


def test_conservation(spark, data_dir):
    cons = LJ.ingest_conservation(spark, f"{data_dir}/sf0.01").collect()
    for r in cons:
        assert r.lines == r.blank + r.accepted + r.bad_envelope + r.no_match + r.bad_status + r.bad_bytes + r.bad_time
    accepted = sum(r.accepted for r in cons)
    assert accepted == LJ.accepted_stdout_rows(spark, f"{data_dir}/sf0.01").count()


def test_ingest_twice_doubles_and_strict_mode(spark, data_dir, scratch):
    lines = LJ.stdout_lines(spark, f"{data_dir}/sf0.001")
    table, rejects = f"{scratch}/t", f"{scratch}/r"
    LJ.ingest_lines(spark, lines, table, rejects)
    first = LJ.read_access_log(spark, table).count()
    LJ.ingest_lines(spark, lines, table, rejects)
    assert LJ.read_access_log(spark, table).count() == 2 * first
    with pytest.raises(LJ.BadEnvelopeError):
        LJ.ingest_lines(spark, lines, f"{scratch}/t2", f"{scratch}/r2", strict=True)
    assert LJ.read_access_log(spark, f"{scratch}/t2").count() == 0


def test_no_valid_lines_appends_nothing(spark, scratch):
    df = spark.createDataFrame([("stdout/a", 1, envelope("junk"))], LOG_LINES)
    LJ.ingest_lines(spark, df, f"{scratch}/t", f"{scratch}/r")
    assert LJ.read_access_log(spark, f"{scratch}/t").count() == 0
