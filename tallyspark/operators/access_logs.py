"""Relational steps of the access-log ingest, from raw lines to typed rows and rejects.

Input is a frame of lines ``(object_name, line_no, line binary)``. All steps are narrow
(no shuffle): the object selection is a prefix filter that Parquet pushes into the scan,
and each line is parsed independently by JVM-side expressions.

The full parse is emitted through ``inline(array(struct(...)))`` so that the optimizer
cannot push the accept/reject filter below the parse and evaluate the JSON and regex
expressions twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import access_log as AL
from tallyspark.operators.stages import staged
from tallyspark.sources.tables import ACCESS_LOG

STDOUT_PREFIX = "stdout/"


def select_objects(objects: DataFrame, prefix: str = STDOUT_PREFIX) -> DataFrame:
    """Objects whose name starts with the exact, case-sensitive prefix, at any depth."""
    return objects.where(F.col("object_name").startswith(prefix))


def select_lines(lines: DataFrame, prefix: str = STDOUT_PREFIX) -> DataFrame:
    """Lines of the selected objects; the prefix filter reaches the Parquet scan."""
    return lines.where(F.col("object_name").startswith(prefix))


def decode_lines(lines: DataFrame) -> DataFrame:
    """object_name, line_no, bytes, text (strict UTF-8, else NULL) and utf8_ok."""
    return lines.select(
        "object_name", "line_no",
        F.length("line").cast("bigint").alias("bytes"),
        AL.decoded_text("line").alias("text"),
        AL.utf8_ok("line").alias("utf8_ok"))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines; lines of white space or a lone '\\r' are kept."""
    return lines.where(F.length("line") > 0)


def envelopes(lines: DataFrame, with_id: bool = False, with_blank: bool = False) -> DataFrame:
    """Nonblank lines with raw text, payload and envelope problem (NULL when good), and on request
    the envelope's ``insert_id`` (NULL unless it is a JSON string). ``with_blank`` keeps blank
    lines too; no other line has an empty raw text."""
    keys = ["object_name", "line_no"]
    decoded = staged(lines if with_blank else drop_blank_lines(lines), keys, text=AL.decoded_text("line"))
    wrapped = staged(decoded, keys + ["text"], wrapped=AL.envelope_array("text"))
    opened = staged(wrapped, keys + ["text", "wrapped"], payload=AL.envelope_payload("text", "wrapped"))
    verdict = {"payload": F.col("payload"), "problem": AL.envelope_problem("text", "wrapped", "payload")}
    if with_id:
        verdict["insert_id"] = AL.insert_id("wrapped")
    return staged(opened, keys, raw=F.col("text"), **verdict)


def unwrap_payload(lines: DataFrame) -> DataFrame:
    """Per nonblank line: the textPayload string (NULL for a bad envelope) and whether it is good."""
    return envelopes(lines).select("object_name", "line_no", "payload",
                                   F.col("problem").isNull().alias("good"))


def envelope_problems(lines: DataFrame) -> DataFrame:
    """Nonblank lines whose envelope is bad, with the first problem found."""
    return (envelopes(lines).where(F.col("problem").isNotNull())
            .select("object_name", "line_no", "problem"))


def extract_fields(payloads: DataFrame) -> DataFrame:
    """Adds ``matched`` and the 11 captured texts (NULL when not matched) to payload rows."""
    keep = [c for c in payloads.columns]
    joined = staged(payloads, keep, joined=AL.joined_fields("payload"))
    tested = joined.withColumn("matched", AL.joined_matches("payload", "joined"))
    split = staged(tested, keep + ["matched"],
                   groups=F.when(F.col("matched"), AL.grammar_fields("payload", "joined")))
    return split.select(*keep, "matched",
                        *[F.col("groups")[i].alias(n) for i, n in enumerate(AL.FIELD_NAMES)])


def parse_lines(lines: DataFrame, with_id: bool = False, with_blank: bool = False) -> DataFrame:
    """Classify every nonblank line, and on request keep blank ones (their raw text is empty).

    Columns: object_name, line_no, raw (strict UTF-8 text), payload, problem, matched, the
    11 captured texts, status, body_bytes_sent, epoch, time_local and reason (NULL when the
    line is accepted; otherwise bad_envelope, no_match, bad_status, bad_bytes or bad_time). On
    request also ``insert_id``, the id of the export entry.
    """
    fields = extract_fields(envelopes(lines, with_id, with_blank))
    keep = fields.columns
    split = staged(fields, keep,
                     status=AL.parse_integer("status_text"),
                     body_bytes_sent=AL.parse_integer("bytes_text"),
                     time_parts=AL.time_parts("time_text"))
    typed = staged(split, keep + ["status", "body_bytes_sent"],
                     epoch=AL.epoch_from_parts("time_parts"))
    reason = (F.when(F.col("problem").isNotNull(), F.lit("bad_envelope"))
              .when(~F.col("matched"), F.lit("no_match"))
              .when(F.col("status").isNull(), F.lit("bad_status"))
              .when(F.col("body_bytes_sent").isNull(), F.lit("bad_bytes"))
              .when(F.col("epoch").isNull(), F.lit("bad_time")))
    return staged(typed, keep + ["status", "body_bytes_sent", "epoch"],
                    time_local=AL.epoch_to_timestamp("epoch"), reason=reason)


def accepted_rows(parsed: DataFrame, keyed: bool = False) -> DataFrame:
    """The typed access-log columns of accepted lines, in table order."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ACCESS_LOG.fields]
    if keyed:
        cols = [F.col("object_name"), F.col("line_no")] + cols
    return parsed.where(F.col("reason").isNull()).select(*cols)


def outcomes(parsed: DataFrame) -> DataFrame:
    """What both output tables need, for keeping: texts stay with rejected lines only."""
    rejected = F.col("reason").isNotNull()
    return parsed.select("object_name", "line_no", "problem", "reason", *ACCESS_LOG.names,
                         *[F.when(rejected, F.col(c)).alias(c) for c in ("raw", "payload")])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Nonblank lines that are not accepted: object_name, line_no, raw, payload, reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("object_name", "line_no", "raw", "payload", "reason"))


def escaped_rows(accepted_keyed: DataFrame) -> DataFrame:
    """Accepted rows with ' escaped in method, URL, protocol and user agent only."""
    return accepted_keyed.select(
        "object_name", "line_no", "remote_addr", "remote_user",
        AL.escape_quotes("http_method").alias("http_method"),
        AL.escape_quotes("request_url").alias("request_url"),
        AL.escape_quotes("http_protocol").alias("http_protocol"),
        "http_referer",
        AL.escape_quotes("http_user_agent").alias("http_user_agent"),
        "gzip_ratio")


def first_of_entries(rows: DataFrame) -> DataFrame:
    """One row per export entry of keyed rows with ``insert_id`` and ``created_at``.

    Of the rows that share an insert_id, the one of the earliest object stays (then the smaller
    object_name, then the smaller line_no). Rows without an id all stay. Rows are reduced before
    the shuffle, so an id with very many copies is no hot spot.
    """
    place = F.struct(F.col("created_at").isNull(), "created_at", "object_name", "line_no")
    alone = F.when(F.col("insert_id").isNull(), F.struct("object_name", "line_no"))
    return (rows.groupBy("insert_id", alone.alias("alone"))
            .agg(F.min_by(F.struct(*[c for c in rows.columns if c != "insert_id"]), place).alias("row"))
            .select("insert_id", "row.*"))


def rejects_by_hour(parsed: DataFrame, objects: DataFrame) -> DataFrame:
    """Rejected lines per hour of object creation and reason, beside all nonblank lines of the hour.

    Lines are counted per object before the listing is joined.
    """
    counts = parsed.groupBy("object_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    hourly = (counts.join(objects.select("object_name", "created_at"), "object_name")
              .groupBy(F.date_trunc("hour", "created_at").alias("hour"), "reason")
              .agg(F.sum("n").alias("rejected")))
    return (hourly.withColumn("lines", F.sum("rejected").over(Window.partitionBy("hour")))
            .where(F.col("reason").isNotNull()).select("hour", "reason", "rejected", "lines"))
