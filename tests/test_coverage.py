"""Repaired histories, export coverage and endpoint usage against plain Python. All inputs are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspark.operators import endpoints, traffic
from tallyspark.operators import snapshots as S
from tallyspark.plans import history_repair, report_jobs, snapshot_jobs
from tallyspark.sources import published
from tallyspark.sources.tables import ACCESS_LOG, API_SPECS, SNAPSHOT_HISTORY, read_input

NIGHT = dt.datetime(2026, 3, 2)


def rows_of(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


def test_history_is_repaired_in_one_step(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    old, events = read_input(spark, root, "feed_snapshots"), read_input(spark, root, "feed_events")
    spark.sql("CREATE DATABASE IF NOT EXISTS repair_tests")
    history = snapshot_jobs.published_history(f"repair_tests.h{uuid.uuid4().hex[:12]}", f"{scratch}/history")
    snapshot_jobs.load_published_history(spark, history, old)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(published, "publish", stop)
        try:
            history_repair.repair_history(spark, history, events)
        except InterruptedError:
            pass
    assert rows_of(published.read_days(spark, history)) == rows_of(old.select(*SNAPSHOT_HISTORY.names))

    history_repair.repair_history(spark, history, events)
    now = published.read_days(spark, history)
    assert snapshot_jobs.inconsistent_rows(now, events).isEmpty()
    problems = {}
    for r in snapshot_jobs.inconsistent_rows(old, events).collect():
        problems.setdefault(r.current_timestamp, set()).add(r.problem)
    broken = [s for s, found in problems.items() if found & {"partial", "other"}]
    assert broken and len(broken) < len(problems)
    for stamp in random.Random(4).sample(sorted(broken), 3):
        seen = events.where(F.col("inserted_at") <= F.lit(stamp))
        same = now.where(F.col("current_timestamp") == F.lit(stamp)).drop("current_timestamp")
        assert rows_of(same) == rows_of(S.totals_by_character(seen))
    untouched = lambda df: df.select(*SNAPSHOT_HISTORY.names).where(~F.col("current_timestamp").isin(list(problems)))
    assert rows_of(untouched(now)) == rows_of(untouched(old))
    before = published.live_days(spark, history)
    history_repair.repair_history(spark, history, events)
    assert published.live_days(spark, history) == before


def test_coverage_of_hours(spark):
    names = {"stdout/2026/03/02/10:00:00_10:59:59_S0.json": 10, "stdout/2026/03/02/10:00:00_10:59:59_S1.json": 10,
             "stdout/backfill/2026/03/02/13:00:00_x/13:00:00_13:59:59_S0.json": 13, "stdout/2026/02/30/10:00:00_a": None,
             "stdout/2026/03/02/24:00:00_a": None, "stdout/2026/03/02/1:00:00_a": None, "stdout/a/10:00:00_b": None,
             "stdout/2026/03/02/": None}
    objects = [(name, NIGHT + dt.timedelta(minutes=i)) for i, name in enumerate(names)]
    lines = [(name, NIGHT + dt.timedelta(hours=h, minutes=59)) for name, h in
             [(objects[0][0], 10), (objects[0][0], 10), (objects[0][0], 9), (objects[2][0], 12), (objects[3][0], 5)]]
    got = traffic.export_coverage(spark.createDataFrame(lines, "object_name string, time_local timestamp"),
                                  spark.createDataFrame(objects, "object_name string, created_at timestamp"))
    at = lambda hour: NIGHT + dt.timedelta(hours=hour)
    assert {r.hour: tuple(r)[1:] for r in got.collect()} == {
        at(10): (2, 3, 1, objects[1][1]), at(11): (0, 0, 0, None), at(12): (0, 0, 0, None),
        at(13): (1, 1, 1, objects[2][1]), None: (5, 1, 0, objects[7][1])}
    assert traffic.export_coverage(spark.createDataFrame([], "object_name string, time_local timestamp"),
                                   spark.createDataFrame([], "object_name string, created_at timestamp")).isEmpty()


def test_coverage_counts_every_accepted_line(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    total = report_jobs.export_coverage(spark, root).agg(F.sum("lines")).first()[0]
    assert total == report_jobs.accepted_stdout_rows(spark, root).count()


def slow_usage(requests: list[tuple], documents: dict[str, dict]) -> set[tuple]:
    known = defaultdict(set)
    for source, document in documents.items():
        for path, item in document["paths"].items():
            for method in set(item) & set(endpoints.METHODS):
                known[method.upper(), re.sub(r"\{[^{}]*\}", "{}", path)].add(source)
    used = defaultdict(lambda: [0, 0])
    for method, url, status in requests:
        path = re.sub("^/api/v1/", "/api/", re.split("[?#]", url)[0])
        fits = [(p.count("{}"), p.encode(), p) for m, p in known if m == method.upper() and re.fullmatch(
            "[^/]+".join(map(re.escape, p.split("{}"))), path)]
        count = used[method.upper(), min(fits)[2] if fits else None]
        count[0] += 1
        count[1] += 500 <= status <= 599
    return {(m, p, len(known.get((m, p), ())), *used.get((m, p), (0, 0))) for m, p in {*known, *used}}


def test_usage_equals_a_comparison_of_all_endpoints(spark):
    rnd = random.Random(9)
    parts = ["a", "b.c", "{id}", "{x}.json", "v{n}", "", "é", "a{b}c{d}", "$", "api"]
    path = lambda: "/" + "/".join(rnd.choices(parts, k=rnd.randint(1, 3)))
    documents = {f"s{i}": {"paths": {path(): {rnd.choice(["get", "post", "GET", "parameters"]): {}} for _ in range(9)}}
                 for i in range(6)}
    documents["served"] = {"paths": {"/api/{id}": {"get": {}, "put": {}}, "/api/a": {"get": {}}}}
    texts = ["a", "b.c", "bxc", "7", "7.json", "v2", "v", "", "é", "a1c2", "$", "{id}", "api", "v1"]
    url = lambda: "/" + "/".join(rnd.choices(texts, k=rnd.randint(1, 3))) + rnd.choice(["", "", "?a=/b", "#x?"])
    requests = [(rnd.choice(["GET", "get", "POST"]), url(), rnd.choice([200, 500, 600])) for _ in range(600)]
    requests += [("GET", "/api/v1/a", 200), ("GET", "/api/v1/b?x", 503), ("-", "*", 400)]
    rows = [("c", "", NIGHT, method, target, "HTTP/1.1", status, 1, "", "", "") for method, target, status in requests]
    specs = [(i, source, NIGHT, json.dumps(doc)) for i, (source, doc) in enumerate(documents.items())]
    specs += [(90, "bad", NIGHT, "{"), (91, "none", NIGHT, None), (92, "list", NIGHT, '{"paths": []}')]
    got = endpoints.endpoint_usage(spark.createDataFrame(rows, ACCESS_LOG), spark.createDataFrame(specs, API_SPECS))
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == slow_usage(requests, documents)
