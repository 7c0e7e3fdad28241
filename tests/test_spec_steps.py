"""Reading, writing, comparing and counting API documents. All documents are made up."""

from __future__ import annotations

import json

from tallyspark.plans import spec_jobs
from tallyspark.sources.tables import API_SPECS

ODD = [None, "", " ", "{", '{"paths": {}} x', "[]", "7", '"text"', "null", "{}", '{"paths": null}', '{"paths": []}',
       '{"paths": {}}', ' {"paths": {"/a": {}}}\n', '{"paths": [], "paths": {}}', '{"paths": {}, "paths": 1}',
       '{"a": {"b": 1, "b": 2}, "é\\u0000\\"\\\\": [1.50, -0, 1e3, true, null, "\\ud83d\\ude00"]}']


def store(spark, root: str, documents: list[str | None]) -> None:
    rows = [(i, f"p{i}", None, doc) for i, doc in enumerate(documents)]
    spark.createDataFrame(rows, API_SPECS).write.parquet(f"{root}/api_specs.parquet")


def parsed(text: str | None):
    try:
        return True, json.loads(text)
    except (TypeError, ValueError):
        return False, None


def test_flags_of_odd_documents(spark, scratch):
    store(spark, scratch, ODD)
    got = {r.spec_id: (r.parsed, r.is_object, r.has_paths) for r in spec_jobs.read_specs(spark, scratch).collect()}
    expected = {}
    for i, text in enumerate(ODD):
        good, value = parsed(text)
        is_object = isinstance(value, dict)
        expected[i] = good, is_object, is_object and isinstance(value.get("paths"), dict)
    assert got == expected


def test_written_documents_equal_their_input(spark, scratch):
    store(spark, scratch, ODD)
    got = {r.spec_id: json.loads(r.json) for r in spec_jobs.write_specs(spark, scratch).collect()}
    assert got == {i: value for i, (good, value) in enumerate(map(parsed, ODD)) if good}


def test_documents_are_equal_if_all_their_numbers_are(spark, scratch):
    long = "123456789012345678901234"
    groups = [["100", "1e2", "100.0", "1.00E+2"], [f"{long}"], [f"{long[:-1]}5"], ["0", "-0", "0.0", "0e7"],
              ["-0.5", "-5e-1"], ["0.05", "5e-2"], ['"100"'], ['"1e2"'], ["10"], ["[1, 0]", "[1.0,0]"], ["[10]"],
              ['{"a": 1, "b": "2"}', '{ "b":"2", "a": 1.0 }']]
    texts = [(number, text) for number, group in enumerate(groups) for text in group]
    store(spark, scratch, [text for _, text in texts])
    got = {r.spec_id: (r.first_spec_id, r.copies) for r in spec_jobs.duplicate_specs(spark, scratch).collect()}
    members = [[i for i, (number, _) in enumerate(texts) if number == wanted] for wanted in range(len(groups))]
    assert got == {i: (ids[0], len(ids)) for ids in members if len(ids) > 1 for i in ids}


def test_parameters_are_counted_by_place_and_type(spark, scratch):
    parameter = lambda place, schema: {"name": "q", "in": place, "schema": schema}
    first = [parameter("query", {"type": "string"}), parameter("query", {"type": "string"}),
             parameter(None, {"type": ["string", "null"]}), parameter("Query", {"$ref": "#/x"}), parameter("path", {}),
             parameter("query", {"enum": [1]})]
    second = [parameter("query", {"type": "string"}), {"name": "no schema"}]
    store(spark, scratch, [json.dumps({"paths": {"/a": {"parameters": p}}}) for p in (first, second)] + [None, "{"])
    got = {tuple(r) for r in spec_jobs.parameter_profile(spark, scratch).collect()}
    assert got == {("query", "string", 3, 2), (None, '["string","null"]', 1, 1), ("Query", "$ref", 1, 1),
                   ("query", None, 1, 1)}


def test_request_bodies_get_examples(spark, scratch):
    schema = {"type": "object", "properties": {
        "on": {"type": "boolean"}, "n": {"type": "integer", "minimum": 5, "maximum": 5},
        "days": {"type": "array", "items": {"type": "string", "format": "date"}}}}
    body = {"content": {"application/json": {"schema": schema}, "text/plain": {"schema": {"type": "file"}}, "x": {}}}
    store(spark, scratch, [json.dumps({"paths": {"/a/{id}": {"post": {"requestBody": body}, "parameters": []}}}), "{"])
    got = {r.pointer: (r.type, r.example and json.loads(r.example))
           for r in spec_jobs.request_body_examples(spark, scratch).collect()}
    root = "/paths/~1a~1{id}/post/requestBody/content"
    top = f"{root}/application~1json/schema"
    assert got == {
        top: ("object", {"on": True, "n": 5, "days": ["2017-07-21"]}), f"{top}/properties/on": ("boolean", True),
        f"{top}/properties/n": ("integer", 5), f"{top}/properties/days": ("array", ["2017-07-21"]),
        f"{top}/properties/days/items": ("string", "2017-07-21"), f"{root}/text~1plain/schema": ("file", None)}
