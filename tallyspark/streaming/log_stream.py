"""Structured Streaming forms of Job B: ingest lines as objects land, and hourly counts.

The input is a streaming frame of lines ``(object_name, line_no, line)`` (for example a
file source over a landing folder). Parsing is the same column expressions as the batch
ingest, so a stream and a batch over the same lines give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators import access_logs as A
from tallyspark.operators import traffic as TR
from tallyspark.session import apply_required_conf, checkpoint_root
from tallyspark.sources import sinks
from tallyspark.sources.tables import ACCESS_LOG, REJECTED_LINES

BATCH_COLUMN = "stream_batch"
HOURLY_STATUS = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("status_class", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("bytes", T.LongType()),
])
HOURLY_DAYS = T.StructType([*HOURLY_STATUS.fields, T.StructField("day", T.StringType())])


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def ingest_writer(table_path: str, rejects_path: str):
    """foreachBatch function: parse one micro-batch and write accepted rows and rejects into
    the batch's own partition (dynamic overwrite), so a replayed batch replaces itself."""

    def write(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        apply_required_conf(spark)
        parsed = A.outcomes(A.parse_lines(A.select_lines(lines))).persist()
        try:
            tag = F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
            sinks.replace_partitions(A.accepted_rows(parsed).select("*", tag), table_path, [BATCH_COLUMN])
            sinks.replace_partitions(A.rejected_rows(parsed).select("*", tag), rejects_path, [BATCH_COLUMN])
        finally:
            parsed.unpersist()

    return write


def start_ingest_stream(lines: DataFrame, table_path: str, rejects_path: str,
                        checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming ingest; progress lives in ``checkpoint_path``."""
    spark = lines.sparkSession
    sinks.ensure_table(spark, table_path, _stored(ACCESS_LOG), [BATCH_COLUMN])
    sinks.ensure_table(spark, rejects_path, _stored(REJECTED_LINES), [BATCH_COLUMN])
    return (lines.writeStream.option("checkpointLocation", checkpoint_path)
            .foreachBatch(ingest_writer(table_path, rejects_path))
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_stream_table(spark, table_path: str) -> DataFrame:
    return sinks.read_table(spark, table_path, ACCESS_LOG)


def hourly_status_writer(results_path: str):
    """foreachBatch function for the changed hourly counts of a batch: writes only their days
    again. Counts are running totals, so a replayed batch changes nothing."""

    def write(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        checkpoint_root(spark)
        changed = counts.select(*HOURLY_STATUS.names, F.date_format("hour", "yyyy-MM-dd").alias("day")).checkpoint()
        days = [r.day for r in changed.select("day").distinct().collect()]
        stored = sinks.read_table(spark, results_path, HOURLY_DAYS).where(F.col("day").isin(days))
        same = stored.join(changed, ["hour", "status_class"], "left_anti")
        # The days' files are replaced, so their other rows are set aside first.
        sinks.replace_partitions(changed.unionByName(same.checkpoint()), results_path, ["day"])

    return write


def start_hourly_status_stream(lines: DataFrame, results_path: str, checkpoint_path: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Running hourly counts by status class; every accepted line counts, late ones too."""
    apply_required_conf(lines.sparkSession)
    rows = A.accepted_rows(A.parse_lines(A.select_lines(lines)))
    sinks.ensure_table(lines.sparkSession, results_path, HOURLY_DAYS, ["day"])
    return (TR.hourly_status(rows).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(hourly_status_writer(results_path))
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def start_watermarked_hourly_counts(lines: DataFrame, output_path: str, checkpoint_path: str,
                                    delay: str = "2 hours",
                                    trigger: dict | None = None) -> StreamingQuery:
    """Hourly request counts finalized by an event-time watermark; lines later than
    ``delay`` behind the latest event time seen are dropped. Finalized hours are appended
    once to a Parquet sink (exactly-once via the sink's commit log)."""
    apply_required_conf(lines.sparkSession)
    rows = A.accepted_rows(A.parse_lines(A.select_lines(lines)))
    counts = (rows.withWatermark("time_local", delay)
              .groupBy(F.window("time_local", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"), F.sum("body_bytes_sent").alias("bytes"))
              .select(F.col("w.start").alias("hour"), F.col("requests").cast("bigint"),
                      F.col("bytes").cast("bigint")))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())
