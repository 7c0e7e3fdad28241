"""Job B: access-log ingest from the log bucket tables, with rejects, and its variants.

Inputs are the bucket listing ``log_objects`` and the line table ``log_lines``. The object
selection is a prefix filter on ``object_name`` applied directly to the line scan (pushed to
Parquet), so the plain ingest needs no join and no shuffle. Variants that need object
metadata (creation time) join the listing by name; the listing is far smaller than the lines,
and adaptive execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import access_log as AL
from tallyspark.operators import access_logs as A
from tallyspark.operators import error_logs as E
from tallyspark.session import apply_required_conf, checkpoint_root, scratch_path
from tallyspark.sources import sinks
from tallyspark.sources.log_files import read_log_folder
from tallyspark.sources.published import DAY, PublishedTable, day_number, live_days, read_days, replace_days
from tallyspark.sources.tables import (ACCESS_LOG, ENTRY_ACCESS_LOG, ERROR_LOG, FILE_ACCESS_LOG, KEYED_ACCESS_LOG,
                                       REJECTED_LINES, log_lines, log_objects)


class BadEnvelopeError(RuntimeError):
    """Raised by a strict ingest when some line's export envelope is unusable."""


def stdout_lines(spark: SparkSession, root: str) -> DataFrame:
    return A.select_lines(log_lines(spark, root))


def parsed_stdout_lines(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return A.parse_lines(stdout_lines(spark, root))


def accepted_stdout_rows(spark: SparkSession, root: str, keyed: bool = False) -> DataFrame:
    """The rows the ingest accepts from every stdout/ object (repeats kept)."""
    return A.accepted_rows(parsed_stdout_lines(spark, root), keyed=keyed)


# ---- the ingest --------------------------------------------------------------------------

def ingest_lines(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str,
                 strict: bool = False, partition: tuple[str, str] | None = None,
                 schema: T.StructType = ACCESS_LOG) -> None:
    """Parse ``lines``, append accepted rows to ``table_path`` in one write and the other
    nonblank lines to ``rejects_path``. ``schema`` may add object_name and line_no to the rows.

    ``strict`` fails before anything is written when any envelope is bad. ``partition``
    ``(column, value)`` writes both outputs into that partition by dynamic overwrite instead
    of appending, which makes a retried run replace its own output.
    """
    apply_required_conf(spark)
    extra = [T.StructField(partition[0], T.StringType())] if partition else []
    parts = [partition[0]] if partition else []
    sinks.ensure_table(spark, table_path, T.StructType(list(schema.fields) + extra), parts)
    sinks.ensure_table(spark, rejects_path, T.StructType(list(REJECTED_LINES.fields) + extra), parts)
    parsed = A.outcomes(A.parse_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if strict:
            bad = parsed.where(F.col("problem").isNotNull()).select("object_name", "line_no", "problem")
            if not bad.isEmpty():
                first = bad.first()
                raise BadEnvelopeError(
                    f"bad envelope ({first.problem}) at {first.object_name}:{first.line_no}")
        accepted = A.accepted_rows(parsed, keyed=True).select(*schema.names)
        rejected = A.rejected_rows(parsed)
        if partition:
            col, value = partition
            sinks.replace_partitions(accepted.withColumn(col, F.lit(value)), table_path, [col])
            sinks.replace_partitions(rejected.withColumn(col, F.lit(value)), rejects_path, [col])
        else:
            sinks.append_by_name(accepted, table_path, schema)
            sinks.append_by_name(rejected, rejects_path, REJECTED_LINES)
    finally:
        parsed.unpersist()


def access_log_ingest(spark: SparkSession, root: str, table_path: str | None = None,
                      rejects_path: str | None = None, strict: bool = False) -> DataFrame:
    """Job B over every stdout/ object; returns the access-log table after the append."""
    table_path = table_path or scratch_path(spark, "access_logs")
    rejects_path = rejects_path or scratch_path(spark, "access_log_rejects")
    ingest_lines(spark, stdout_lines(spark, root), table_path, rejects_path, strict=strict)
    return sinks.read_table(spark, table_path, ACCESS_LOG)


def log_folder_ingest(spark: SparkSession, folder: str, table_path: str | None = None,
                      rejects_path: str | None = None) -> DataFrame:
    """Job B over a folder of raw log files; returns the table, whose rows name their file."""
    table_path = table_path or scratch_path(spark, "access_logs_by_file")
    rejects_path = rejects_path or scratch_path(spark, "access_log_rejects")
    ingest_lines(spark, read_log_folder(spark, folder), table_path, rejects_path, schema=FILE_ACCESS_LOG)
    return sinks.read_table(spark, table_path, FILE_ACCESS_LOG)


def read_access_log(spark: SparkSession, table_path: str) -> DataFrame:
    return sinks.read_table(spark, table_path, ACCESS_LOG)


# ---- incremental ingest --------------------------------------------------------------------

PROGRESS = T.StructType([
    T.StructField("processed_until", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
])
BATCH_COLUMN = "ingest_batch"


def last_processed(spark: SparkSession, progress_path: str) -> dt.datetime | None:
    if not sinks.table_exists(spark, progress_path):
        return None
    row = sinks.read_table(spark, progress_path, PROGRESS).agg(F.max("processed_until")).first()
    return row[0] if row else None


def incremental_ingest(spark: SparkSession, objects: DataFrame, lines: DataFrame,
                       table_path: str, rejects_path: str, progress_path: str,
                       since: dt.datetime | None = None) -> DataFrame:
    """Ingest only stdout/ objects created after the recorded point (or ``since``).

    The run's output goes to partition ``ingest_batch=<point the run started from>`` by dynamic
    overwrite, and the new point is recorded afterwards. A run that dies in between is retried
    from the same point into the same partition, whatever has arrived since, so no line is ever
    appended twice. Returns the rows this run appended.
    """
    apply_required_conf(spark)
    checkpoint_root(spark)
    point = last_processed(spark, progress_path) or since
    selected = A.select_objects(objects)
    if point is not None:
        selected = selected.where(F.col("created_at") > F.lit(point).cast("timestamp"))
    selected = selected.select("object_name", "created_at").checkpoint()
    new_point = selected.agg(F.max("created_at")).first()[0]
    if new_point is None:
        return spark.createDataFrame([], ACCESS_LOG)
    batch = point.strftime("%Y%m%dT%H%M%S%f") if point else "start"
    todo = A.select_lines(lines).join(selected.select("object_name"), "object_name", "left_semi")
    ingest_lines(spark, todo, table_path, rejects_path, partition=(BATCH_COLUMN, batch))
    sinks.ensure_table(spark, progress_path, PROGRESS)
    sinks.append_by_name(
        spark.createDataFrame([(new_point, dt.datetime.now(dt.timezone.utc))], PROGRESS),
        progress_path, PROGRESS)
    stored = T.StructType(list(ACCESS_LOG.fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
    return (spark.read.schema(stored).parquet(table_path).where(F.col(BATCH_COLUMN) == batch)
            .select(*ACCESS_LOG.names))


# ---- keyed merge ---------------------------------------------------------------------------

def keyed_access_log(view: str, folder: str) -> PublishedTable:
    """An access-log table keyed by object_name and line_no: its view, and where its files go."""
    return PublishedTable(view, folder, KEYED_ACCESS_LOG)


def merge_access_logs(spark: SparkSession, target: PublishedTable, rows: DataFrame,
                      objects: DataFrame) -> None:
    """Upsert keyed rows ``(object_name, line_no, 11 columns)`` into the target, in one step.

    A key that is present gets the new values, a new key is added, and nothing is deleted. The
    table is stored by the day on which a row's object was created, as the listing ``objects``
    says, and only days that the new rows touch are written again. Objects are written once, so
    an object's day does not change. Rows of unlisted objects share one day.
    """
    apply_required_conf(spark)
    checkpoint_root(spark)
    created = objects.select("object_name", day_number("created_at").alias(DAY))
    incoming = (sinks.conform(rows, KEYED_ACCESS_LOG).join(created, "object_name", "left")
                .withColumn(DAY, F.coalesce(DAY, F.lit(0))).checkpoint())
    touched = [r[0] for r in incoming.select(DAY).distinct().collect()]
    known = sorted(live_days(spark, target).keys() & set(touched))
    merged = incoming
    if known:
        keys = ["object_name", "line_no"]
        kept = (read_days(spark, target, known).join(incoming.select(*keys), keys, "left_anti")
                .join(created, "object_name", "left").withColumn(DAY, F.coalesce(DAY, F.lit(0))))
        merged = incoming.unionByName(kept)
    replace_days(spark, target, merged, F.col(DAY), touched)


def read_keyed_access_log(spark: SparkSession, target: PublishedTable) -> DataFrame:
    return read_days(spark, target)


# ---- per-step views of the parse -------------------------------------------------------------

def scan_log_files(spark: SparkSession, root: str) -> DataFrame:
    return A.select_objects(log_objects(spark, root)).select("object_name", "size_bytes", "created_at")


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return A.decode_lines(stdout_lines(spark, root))


def drop_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    return (A.drop_blank_lines(stdout_lines(spark, root))
            .select("object_name", "line_no", F.length("line").cast("bigint").alias("bytes")))


def unwrap_payload(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return A.unwrap_payload(stdout_lines(spark, root))


def union_log_files(spark: SparkSession, root: str) -> DataFrame:
    return (unwrap_payload(spark, root).where("good")
            .select("object_name", "line_no", "payload"))


def envelope_check(spark: SparkSession, root: str) -> DataFrame:
    apply_required_conf(spark)
    return A.envelope_problems(stdout_lines(spark, root))


def _payload_rows(spark: SparkSession, root: str) -> DataFrame:
    return parsed_stdout_lines(spark, root).where(F.col("payload").isNotNull())


def extract_log_fields(spark: SparkSession, root: str) -> DataFrame:
    return _payload_rows(spark, root).select("object_name", "line_no", "matched", *AL.FIELD_NAMES)


def cast_log_integers(spark: SparkSession, root: str) -> DataFrame:
    return (_payload_rows(spark, root).where("matched")
            .select("object_name", "line_no", "status_text", "status", "bytes_text",
                    "body_bytes_sent"))


def parse_log_time(spark: SparkSession, root: str) -> DataFrame:
    return (_payload_rows(spark, root).where("matched")
            .select("object_name", "line_no", "time_text", "epoch"))


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return (_payload_rows(spark, root).where(F.col("matched") & F.col("epoch").isNotNull())
            .select("object_name", "line_no", "epoch", "time_local"))


def filter_valid_logs(spark: SparkSession, root: str) -> DataFrame:
    return _payload_rows(spark, root).select("object_name", "line_no", "reason")


def project_access_log(spark: SparkSession, root: str) -> DataFrame:
    return accepted_stdout_rows(spark, root, keyed=True)


def escape_quotes(spark: SparkSession, root: str) -> DataFrame:
    return A.escaped_rows(accepted_stdout_rows(spark, root, keyed=True))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return A.rejected_rows(parsed_stdout_lines(spark, root))


def ingest_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Per stdout/ object: every line counted once as blank, accepted or a reject reason."""
    apply_required_conf(spark)
    outcome = (F.when(F.col("raw") == "", "blank")
               .otherwise(F.coalesce("reason", F.lit("accepted"))))
    outcomes = (A.parse_lines(stdout_lines(spark, root), with_blank=True)
                .select("object_name", outcome.alias("outcome")))
    labels = ["blank", "accepted", *AL.REJECT_REASONS]
    counts = outcomes.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("outcome") == lab, 1)).alias(lab) for lab in labels])
    objects = A.select_objects(log_objects(spark, root)).select("object_name", "size_bytes")
    return objects.join(counts, "object_name", "left").select(
        "object_name", "size_bytes",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["lines", *labels]])


def reject_reasons_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.rejects_by_hour(parsed_stdout_lines(spark, root), log_objects(spark, root))


def deduplicated_ingest(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Ingest each export entry once, though retried exports repeat it in later objects; returns
    the table written to ``table_path`` (default: fresh)."""
    apply_required_conf(spark)
    table_path = table_path or scratch_path(spark, "access_log_entries")
    parsed = A.parse_lines(stdout_lines(spark, root), with_id=True)
    rows = (parsed.where(F.col("reason").isNull())
            .select(*ENTRY_ACCESS_LOG.names)
            .join(log_objects(spark, root).select("object_name", "created_at"), "object_name", "left"))
    sinks.append_by_name(A.first_of_entries(rows), table_path, ENTRY_ACCESS_LOG)
    return sinks.read_table(spark, table_path, ENTRY_ACCESS_LOG)


def error_log_ingest(spark: SparkSession, root: str, table_path: str | None = None,
                     rejects_path: str | None = None) -> DataFrame:
    """Ingest the error logs under stderr/; returns the table written to ``table_path``."""
    apply_required_conf(spark)
    table_path = table_path or scratch_path(spark, "error_logs")
    rejects_path = rejects_path or scratch_path(spark, "error_log_rejects")
    parsed = E.parse_lines(A.select_lines(log_lines(spark, root), E.STDERR_PREFIX))
    sinks.append_by_name(E.accepted_rows(parsed), table_path, ERROR_LOG)
    sinks.append_by_name(A.rejected_rows(parsed), rejects_path, REJECTED_LINES)
    return sinks.read_table(spark, table_path, ERROR_LOG)


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads (exact strings) on two or more lines, with line and object counts."""
    return (union_log_files(spark, root)
            .groupBy("payload")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("object_name").alias("objects"))
            .where(F.col("copies") >= 2)
            .select("payload", F.col("copies").cast("bigint"), F.col("objects").cast("bigint")))


# ---- the same results stated in SQL (DuckDB, over views named as the input tables) ----

SCAN_LOG_FILES_SQL = """
SELECT object_name, size_bytes, created_at FROM log_objects WHERE starts_with(object_name, 'stdout/')
"""

DROP_BLANK_LINES_SQL = """
SELECT object_name, line_no, CAST(octet_length(line) AS BIGINT) AS bytes FROM log_lines
WHERE starts_with(object_name, 'stdout/') AND octet_length(line) > 0
"""
