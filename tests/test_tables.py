"""Log folders with unusual file names, tables addressed by name, and compaction of batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyspark.plans import snapshot_jobs
from tallyspark.sources import sinks
from tallyspark.sources.log_files import read_log_folder
from tallyspark.sources.tables import ACCESS_LOG
from tallyspark.streaming import compaction
from tallyspark.streaming.log_stream import BATCH_COLUMN


@pytest.fixture()
def database(spark, scratch):
    name = f"tables_{os.getpid()}_{abs(hash(scratch))}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/database'")
    return name


@pytest.mark.parametrize("block_bytes", [3, 7, 1 << 20])
def test_every_file_is_read_under_its_own_name(spark, scratch, block_bytes):
    # File names and contents made up for the test.
    files = {"stdout/_c.json": b"a\nbb\r\n\nccc", "stdout/.d/a b%20:\u00e9.json": b"\xff\n",
             "stdout/x/y/empty": b"", "stderr/e.json": b"no", "archive/stdout/z": b"no"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(content)
    got = sorted((r.object_name, bytes(r.line)) for r in read_log_folder(spark, scratch, block_bytes=block_bytes).collect())
    assert got == sorted([("stdout/_c.json", b"a"), ("stdout/_c.json", b"bb\r"), ("stdout/_c.json", b""),
                          ("stdout/_c.json", b"ccc"), ("stdout/.d/a b%20:\u00e9.json", b"\xff")])


def test_snapshots_of_a_named_table(spark, database):
    history = sinks.NamedTable(f"{database}.history")
    events = spark.createDataFrame([("a", 2), ("A", 3), (None, None)], "random_character string, random_digit long")
    snapshot_jobs.run_character_snapshot(spark, events.limit(0), history)
    assert spark.read.table(history).count() == 0
    for minute in (0, 5):
        snapshot_jobs.run_character_snapshot(spark, events, history, as_of=dt.datetime(2026, 3, 16, 0, minute))
    rows = sorted(map(tuple, spark.read.table(history).collect()), key=str)
    assert rows == sorted([(dt.datetime(2026, 3, 16, 0, m), c, s, 2, 3) for m in (0, 5)
                           for c, s in (("A", 5), (None, None))], key=str)


def test_compaction_keeps_rows_and_later_files(spark, scratch, database):
    table, compacted, view = f"{scratch}/stream", f"{scratch}/compacted", f"{database}.logs"
    fields = ", ".join(f"CAST({'id' if f.name == 'status' else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
                       for f in ACCESS_LOG.fields)

    def add(first, last):
        rows = spark.range(first * 10, last * 10).selectExpr(*[f"id div 10 AS {BATCH_COLUMN}"], "id")
        (rows.selectExpr(BATCH_COLUMN, "id").selectExpr(BATCH_COLUMN, *fields.split(", "))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(table))

    def statuses():
        return sorted(r.status for r in spark.read.table(view).collect())

    def files():
        return {r[0] for r in spark.read.table(view).selectExpr("input_file_name()").distinct().collect()}

    add(0, 12)
    before = {os.path.join(d, f) for d, _, names in os.walk(table) for f in names}
    compaction.publish(spark, view, table, compacted, [])
    many = len(files())
    compaction.compact_batches(spark, view, table, compacted, before=8)
    assert statuses() == list(range(120)) and len(files()) < many
    add(12, 15)
    for point in (8, 13, 13, 5):
        compaction.compact_batches(spark, view, table, compacted, before=point)
        assert statuses() == list(range(150))
    # A run that stopped before it changed the view leaves files that nobody reads.
    sinks.replace_partitions(spark.read.parquet(table).selectExpr(*ACCESS_LOG.names, "15 AS until_batch"),
                             compacted, ["until_batch"])
    assert statuses() == list(range(150))
    compaction.compact_batches(spark, view, table, compacted, before=15)
    assert statuses() == list(range(150))
    assert before <= {os.path.join(d, f) for d, _, names in os.walk(table) for f in names}
