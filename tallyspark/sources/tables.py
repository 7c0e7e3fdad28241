"""Schemas of the input and output tables, and readers that always pass an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.session import apply_required_conf

CHAR_EVENTS = T.StructType([
    T.StructField("random_character", T.StringType()),
    T.StructField("random_digit", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("inserted_at", T.TimestampType()),
])

# The two-column events table that feeders append to; the target of append_events.
EVENTS_TABLE = T.StructType([
    T.StructField("random_character", T.StringType()),
    T.StructField("random_digit", T.LongType()),
])

SNAPSHOT_HISTORY = T.StructType([
    T.StructField("current_timestamp", T.TimestampType()),
    T.StructField("character", T.StringType()),
    T.StructField("sum_digits", T.LongType()),
    T.StructField("count_all", T.LongType()),
    T.StructField("max_digit", T.LongType()),
])

LOG_OBJECTS = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

API_SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

# The access-log table, in declared column order.
ACCESS_LOG = T.StructType([
    T.StructField("remote_addr", T.StringType()),
    T.StructField("remote_user", T.StringType()),
    T.StructField("time_local", T.TimestampType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("http_protocol", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("body_bytes_sent", T.LongType()),
    T.StructField("http_referer", T.StringType()),
    T.StructField("http_user_agent", T.StringType()),
    T.StructField("gzip_ratio", T.StringType()),
])

# Access-log rows keyed by their source line, for upserts.
KEYED_ACCESS_LOG = T.StructType(
    [T.StructField("object_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(ACCESS_LOG.fields))

# Access-log rows that name the file they come from.
FILE_ACCESS_LOG = T.StructType([T.StructField("object_name", T.StringType())] + list(ACCESS_LOG.fields))

# Access-log rows that keep the id of their export entry.
ENTRY_ACCESS_LOG = T.StructType(
    list(KEYED_ACCESS_LOG.fields[:2]) + [T.StructField("insert_id", T.StringType())]
    + list(ACCESS_LOG.fields))

ERROR_LOG = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("tid", T.LongType()),
    T.StructField("connection", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("client", T.StringType()),
])

# Lines that the ingest does not accept.
REJECTED_LINES = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])

INPUT_SCHEMAS = {
    "char_events": CHAR_EVENTS,
    "snapshot_history": SNAPSHOT_HISTORY,
    "log_objects": LOG_OBJECTS,
    "log_lines": LOG_LINES,
    "api_specs": API_SPECS,
    "feed_events": T.StructType([f for f in CHAR_EVENTS.fields if f.name != "batch_id"]),
    "feed_snapshots": SNAPSHOT_HISTORY,
    "spec_revisions": API_SPECS,
}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``{root}/{name}.parquet``.

    Also pins the session settings the jobs' time and JSON semantics rely on (UTC, last
    duplicate key wins).
    """
    apply_required_conf(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def char_events(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "char_events")


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "snapshot_history")


def log_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "log_objects")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "log_lines")


def api_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "api_specs")


def spec_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "spec_revisions")
