from __future__ import annotations

import json
import os

from tallyspark.operators import access_logs as A
from tallyspark.plans import spec_jobs
from tallyspark.sources import sinks
from tallyspark.sources.log_files import read_log_folder
from tallyspark.sources.tables import ACCESS_LOG, EVENTS_TABLE

# An access-log line made up for the test.
LINE = '10.0.0.1 - - [05/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 12 "-" "ua" "-"'


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"\n".join(lines))


def test_log_folder_reads_stdout_only(spark, scratch):
    env = json.dumps({"textPayload": LINE}).encode()
    _write(f"{scratch}/stdout/a.json", [env, env, b""])
    _write(f"{scratch}/stdout/x/y/b.json", [env + b"\r"])
    _write(f"{scratch}/stderr/c.json", [env])
    lines = read_log_folder(spark, scratch)
    names = sorted(r.object_name for r in lines.collect())
    assert names == ["stdout/a.json", "stdout/a.json", "stdout/x/y/b.json"]
    parsed = A.parse_lines(lines)
    assert A.accepted_rows(parsed).count() == 3


def test_ensure_table_is_a_no_op_when_present(spark, scratch):
    path = f"{scratch}/t"
    assert sinks.ensure_table(spark, path, ACCESS_LOG) is True
    assert sinks.ensure_table(spark, path, ACCESS_LOG) is False
    df = sinks.read_table(spark, path, ACCESS_LOG)
    assert df.count() == 0 and df.schema == ACCESS_LOG


def test_append_matches_names_not_positions(spark, scratch):
    path = f"{scratch}/e"
    sinks.ensure_table(spark, path, EVENTS_TABLE)
    sinks.append_by_name(spark.createDataFrame([(3, "a")], "random_digit bigint, random_character string"),
                         path, EVENTS_TABLE)
    assert [tuple(r) for r in sinks.read_table(spark, path, EVENTS_TABLE).collect()] == [("a", 3)]


def test_spec_files_round_trip(spark, scratch):
    doc = {"paths": {"/a": {"get": {"parameters": [{"name": "q", "schema": {"type": "boolean"}}]}}}}
    os.makedirs(f"{scratch}/specs/x")
    with open(f"{scratch}/specs/x/api.json", "w") as fh:
        json.dump(doc, fh, indent=4)
    specs = spec_jobs.read_spec_files(spark, f"{scratch}/specs")
    out = spec_jobs.SpecRun(specs).annotated().collect()
    assert len(out) == 1 and out[0].error is None
    got = json.loads(out[0].doc)
    assert got["paths"]["/a"]["get"]["parameters"][0]["schema"] == {"type": "boolean", "example": True}
    spec_jobs.write_documents(spec_jobs.SpecRun(specs).annotated(), f"{scratch}/out", as_text=True)
    text = spark.read.text(f"{scratch}/out").collect()
    assert json.loads(text[0].value) == got
