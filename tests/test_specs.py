from __future__ import annotations

import copy
import json

import pytest

from tallyspark.operators import specs as SP
from tallyspark.plans import spec_jobs as SJ
from tallyspark.sources.tables import API_SPECS, api_specs

KNOWN = ("object", "array", "string", "integer", "number", "boolean")
DEFAULTS = {"integer": 777, "string": "I'm string", "number": 0.198, "boolean": True,
            "array": [1, 2, 3, "str", 5], "object": {"root": {"child": 10}, "name": "I'm name"}}
FORMATS = {"date": "2017-07-21", "date-time": "2017-07-21T17:32:28Z",
           "byte": "U3dhZ2dlciByb2Nrcw==", "binary": "\u00de\u00ad\u00be\u00ef" * 2}


def esc(token: str) -> str:
    return token.replace("~", "~0").replace("/", "~1")


def visited(node) -> bool:
    return isinstance(node, dict) and "type" in node and node["type"] not in (None, "", [])


def is_object_list(v) -> bool:
    return isinstance(v, list) and all(isinstance(e, dict) for e in v)


class Walk:
    """Plain-Python statement of the example rules, used as the expected result."""

    def __init__(self, ints):
        self.ints = ints
        self.unknown = False
        self.bad_bounds = False

    def example(self, node, ptr):
        t = node["type"]
        name = t if isinstance(t, str) else json.dumps(t)
        if name not in KNOWN:
            self.unknown = True
            return None
        if t == "string":
            enum, fmt = node.get("enum"), node.get("format")
            if isinstance(enum, list) and enum:
                ex = enum[0]
            elif isinstance(fmt, str) and fmt in FORMATS:
                ex = FORMATS[fmt]
            else:
                ex = DEFAULTS["string"]
        elif t == "integer":
            lo, hi = node.get("minimum"), node.get("maximum")
            if lo is None and hi is None:
                ex = 777
            else:
                lo = hi - 100 if lo is None else lo
                hi = lo + 100 if hi is None else hi
                if lo > hi:
                    self.bad_bounds = True
                    return None
                ex = self.ints[ptr]
                assert lo <= ex <= hi, ptr
        elif t == "array":
            items = node.get("items")
            ex = [self.example(items, ptr + "/items")] if visited(items) else DEFAULTS["array"]
        elif t == "object":
            props = node.get("properties")
            if isinstance(props, dict) and props:
                ex = {k: (self.example(v, f"{ptr}/properties/{esc(k)}") if visited(v) else None)
                      for k, v in props.items()}
            else:
                ex = DEFAULTS["object"]
        else:
            ex = DEFAULTS[t]
        node["example"] = ex
        return ex


def expected(doc_text, ints):
    """(error, annotated document) by the rules, for one document."""
    try:
        doc = json.loads(doc_text) if doc_text is not None else None
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "invalid_json", None
    paths = doc.get("paths")
    if not isinstance(paths, dict):
        return "no_paths", None
    for item in paths.values():
        if not isinstance(item, dict):
            return "bad_path_item", None
        for k, v in item.items():
            if k == "parameters":
                if not is_object_list(v):
                    return "bad_path_item", None
            elif not isinstance(v, dict) or ("parameters" in v and not is_object_list(v["parameters"])):
                return "bad_path_item", None
    out = copy.deepcopy(doc)
    walk = Walk(ints)
    for p, item in out["paths"].items():
        for k, v in item.items():
            lst, base = (v, f"/paths/{esc(p)}/parameters") if k == "parameters" else \
                (v.get("parameters", []), f"/paths/{esc(p)}/{esc(k)}/parameters")
            for i, param in enumerate(lst):
                schema = param.get("schema")
                if isinstance(schema, dict) and schema and visited(schema):
                    walk.example(schema, f"{base}/{i}/schema")
    if walk.unknown:
        return "unknown_type", None
    if walk.bad_bounds:
        return "bad_bounds", None
    return None, out


def check_against_rules(spark, specs):
    run = SJ.SpecRun(specs)
    ints = {(r.spec_id, r.pointer): r.int_example for r in run.nodes.where("type = 'integer'").collect()}
    got = {r.spec_id: r for r in run.annotated().collect()}
    rows = specs.collect()
    assert len(got) == len(rows)
    for r in rows:
        per_doc = {p: v for (s, p), v in ints.items() if s == r.spec_id}
        err, doc = expected(r.doc, per_doc)
        assert got[r.spec_id].error == err, r.spec_id
        if err is None:
            assert json.loads(got[r.spec_id].doc) == doc, r.spec_id
        else:
            assert got[r.spec_id].doc is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_rules(spark, data_dir, scale):
    check_against_rules(spark, api_specs(spark, f"{data_dir}/{scale}"))


def _docs(spark, docs):
    return spark.createDataFrame([(i + 1, f"p{i}", None, d) for i, d in enumerate(docs)], API_SPECS)


def _doc(params, path_params=None, extra=None):
    """A small OpenAPI document made up for the test."""
    item = {"get": {"parameters": params, "responses": {"200": {"description": "OK"}}}}
    if path_params is not None:
        item["parameters"] = path_params
    d = {"openapi": "3.0.1", "paths": {"/a/{id}": item},
         "components": {"schemas": {"U": {"type": "object"}}}}
    d.update(extra or {})
    return json.dumps(d)


def test_branches(spark):
    def p(schema, name="x"):
        return {"name": name, "in": "query", "schema": schema}
    docs = [
        _doc([p({"type": "string", "format": f}) for f in ["date", "date-time", "byte", "binary", "uuid"]]
             + [p({"type": "string", "enum": [], "format": "date"}), p({"type": "string", "enum": [3, "a"]})]),
        _doc([p({"type": "integer", "minimum": 0}), p({"type": "integer", "minimum": 5, "maximum": 5}),
              p({"type": "integer", "maximum": -100}), p({"type": "integer", "minimum": None, "enum": [1]})]),
        _doc([p({"type": "object"}), p({"type": "object", "properties": {}}),
              p({"type": "number", "example": "old"}), p({"type": "array", "items": {"$ref": "#/x"}}),
              p({"type": "object", "properties": {"a/b": {"$ref": "#/U"}, "c": {"type": "boolean"}}})],
             path_params=[p({"type": "integer"}, "id")]),
        _doc([p({"type": "integer", "minimum": 3, "maximum": 1})]),
        _doc([p({"type": "String"})]),
        _doc([p({"type": ["string", "null"]})]),
        json.dumps({"openapi": "3.0.1"}),
        json.dumps({"paths": {"/a": {"summary": "text"}}}),
        '{"paths": {}',
        None,
        json.dumps({"paths": {"/a": {"get": {"parameters": [p({"type": ""}), p({"type": None})]}}}}),
    ]
    specs = _docs(spark, docs)
    check_against_rules(spark, specs)
    errors = {r.spec_id: r.error for r in SP.spec_errors(SJ.SpecRun(specs).results).collect()}
    assert errors == {1: None, 2: None, 3: None, 4: "bad_bounds", 5: "unknown_type", 6: "unknown_type",
                      7: "no_paths", 8: "bad_path_item", 9: "invalid_json", 10: "invalid_json", 11: None}


def test_deep_chain_and_unicode_names(spark):
    node = {"type": "string"}
    for i in range(30):
        node = {"type": "object", "properties": {f"é{i}~": node}} if i % 2 else {"type": "array", "items": node}
    specs = _docs(spark, [_doc([{"name": "deep", "in": "query", "schema": node}])])
    check_against_rules(spark, specs)
    assert SJ.SpecRun(specs).nodes.count() == 31


def test_very_deep_document_beside_a_flat_one(spark):
    text = '{"type": "string"}'
    for _ in range(600):
        text = '{"type": "array", "items": ' + text + "}"
    deep = _doc([{"name": "deep", "in": "query", "schema": "HERE"}]).replace('"HERE"', text)
    flat = _doc([{"name": "flat", "in": "query", "schema": {"type": "boolean"}}])
    run = SJ.SpecRun(_docs(spark, [deep, flat]))
    got = {r.spec_id: r for r in run.annotated().collect()}
    assert got[1].error is None and got[1].doc.count('"example"') == 601
    assert json.loads(got[2].doc)["paths"]["/a/{id}"]["get"]["parameters"][0]["schema"]["example"] is True
    assert {r.spec_id: r["count"] for r in run.nodes.groupBy("spec_id").count().collect()} == {1: 601, 2: 1}


def test_large_and_fractional_bounds(spark):
    def p(schema):
        return {"name": "x", "in": "query", "schema": {"type": "integer"} | schema}
    specs = _docs(spark, [_doc([p({"minimum": 10 ** 20, "maximum": 5})]),
                          _doc([p({"minimum": 1.5, "maximum": 2.5})]),
                          _doc([p({"minimum": 10 ** 20, "maximum": 10 ** 20})])])
    run = SJ.SpecRun(specs)
    assert {r.spec_id: r.error for r in SP.spec_errors(run.results).collect()} == {1: "bad_bounds", 2: None, 3: None}
    assert {r.spec_id: r.example for r in run.nodes.collect()} == {1: None, 2: "2", 3: str(10 ** 20)}


def test_job_stays_inside_each_document(spark, data_dir):
    plan = SJ.spec_examples(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and plan.count("FileScan") == 1


def test_parameters_flatten(spark):
    doc = json.dumps({"paths": {"/x/{a}": {
        "parameters": [{"name": "a", "in": "path", "schema": {"type": "integer"}}],
        "post": {"parameters": [{"$ref": "#/p"}, {"name": 5, "in": "query", "schema": {"type": "string"}},
                                {"name": "e", "in": "query", "schema": {}}]}}}})
    rows = SP.parameters(SP.documents(_docs(spark, [doc]))).collect()
    got = sorted(((r.method, r.position, r.name, r.location, r.pointer) for r in rows),
                 key=lambda t: tuple((x is None, x) for x in t))
    assert got == sorted([(None, 0, "a", "path", "/paths/~1x~1{a}/parameters/0/schema"),
                          ("post", 1, None, "query", "/paths/~1x~1{a}/post/parameters/1/schema")],
                         key=lambda t: tuple((x is None, x) for x in t))


def test_duplicate_and_latest_specs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    dups = SJ.duplicate_specs(spark, root).collect()
    specs = {r.spec_id: r for r in api_specs(spark, root).collect()}
    for r in dups:
        assert json.loads(specs[r.spec_id].doc) == json.loads(specs[r.first_spec_id].doc)
        assert r.first_spec_id <= r.spec_id and r.copies >= 2
    latest = {r.source_path: r.spec_id for r in SJ.latest_specs(spark, root).collect()}
    best = {}
    for r in specs.values():
        key = (r.uploaded_at, r.spec_id)
        if r.source_path not in best or key > best[r.source_path][0]:
            best[r.source_path] = (key, r.spec_id)
    assert latest == {k: v[1] for k, v in best.items()}
