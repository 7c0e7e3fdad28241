"""Reports over accepted access-log rows (the 11-column table, repeats kept).

Hot keys are expected: one client may send a large share of all requests. Every report
therefore aggregates with map-side partial aggregation before any shuffle, and the
sessionization never puts one client's raw rows into a single window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.snapshot import upper_character

SESSION_GAP_SECONDS = 30 * 60


def status_class(col: str = "status") -> F.Column:
    # Integer arithmetic, as a double cannot hold every large status.
    return F.expr(f"({col} - pmod({col}, 100)) div 100")


def hourly_traffic(rows: DataFrame) -> DataFrame:
    """Per UTC hour: requests, bytes, distinct clients, 5xx errors and their share."""
    per_hour = (rows.groupBy(F.date_trunc("hour", "time_local").alias("hour"))
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.sum("body_bytes_sent").alias("bytes"),
                     F.countDistinct("remote_addr").alias("clients"),
                     F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors")))
    return per_hour.select(
        "hour", F.col("requests").cast("bigint"), F.col("bytes").cast("bigint"),
        F.col("clients").cast("bigint"), F.col("errors").cast("bigint"),
        (F.col("errors") / F.col("requests")).cast("double").alias("error_share"))


def method_bytes_snapshot(rows: DataFrame) -> DataFrame:
    """The snapshot pattern on access logs: bytes per upper-cased method, table-wide row
    count and largest response on every row (from the per-method partials, as one-value
    subqueries, since clients can send any number of distinct methods)."""
    groups = (rows.groupBy(upper_character("http_method").alias("method"))
              .agg(F.sum("body_bytes_sent").alias("bytes"), F.count(F.lit(1)).alias("n"),
                   F.max("body_bytes_sent").alias("m")))
    return groups.select("method", F.col("bytes").cast("bigint"),
                         groups.agg(F.sum("n").cast("bigint")).scalar().alias("requests_all"),
                         groups.agg(F.max("m")).scalar().alias("max_bytes"))


def _ranked(counts: DataFrame, key: str, k: int, extra: list[str]) -> DataFrame:
    """Top ``k`` keys by requests desc, key asc; the limit runs as per-partition top-k."""
    top = counts.orderBy(F.col("requests").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "requests", *extra)


def top_request_urls(rows: DataFrame, k: int = 20) -> DataFrame:
    counts = (rows.groupBy("request_url")
              .agg(F.count(F.lit(1)).alias("requests"), F.sum("body_bytes_sent").alias("bytes")))
    return _ranked(counts.select("request_url", F.col("requests").cast("bigint"),
                                 F.col("bytes").cast("bigint")), "request_url", k, ["bytes"])


def top_clients(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top clients with their share; the total is summed from the per-client counts, so the
    rows are parsed and aggregated once (the subquery reuses the aggregate's exchange)."""
    counts = rows.groupBy("remote_addr").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    total = counts.agg(F.sum("requests")).scalar()
    ranked = _ranked(counts, "remote_addr", k, [])
    return ranked.select("rank", "remote_addr", "requests",
                         (F.col("requests") / total).cast("double").alias("share"))


def heavy_hitters(rows: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Clients with at least ``fraction`` of all rows; counts are exact (partial aggregation
    absorbs the hot keys), which is within any estimate tolerance."""
    counts = rows.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= total * F.lit(fraction))
            .select("remote_addr", F.col("n").cast("double").alias("requests_est")))


def approx_distinct_clients(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact requests and a HyperLogLog++ estimate of distinct clients."""
    return (rows.groupBy(F.to_date("time_local").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.approx_count_distinct("remote_addr", rsd).cast("double").alias("clients_est")))


def approx_bytes_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per status class: exact requests and approximate p50, p95, p99 of body bytes."""
    q = F.percentile_approx("body_bytes_sent", [0.5, 0.95, 0.99], accuracy)
    per = (rows.groupBy(status_class().alias("status_class"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("requests"), q.alias("q")))
    return per.select("status_class", "requests",
                      F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p95"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def hourly_status(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.date_trunc("hour", "time_local").alias("hour"),
                         status_class().alias("status_class"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.sum("body_bytes_sent").cast("bigint").alias("bytes")))


def lateness_profile(keyed_rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Accepted lines by whole hours between line time and object creation."""
    lag = F.floor((F.unix_micros("created_at") - F.unix_micros("time_local")) / 3_600_000_000)
    joined = keyed_rows.select("object_name", "time_local").join(
        objects.select("object_name", "created_at"), "object_name")
    return (joined.groupBy(lag.cast("bigint").alias("lag_hours"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.countDistinct("object_name").cast("bigint").alias("objects")))


def client_sessions(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per client: a gap of more than ``gap_seconds`` starts a new one.

    Skew-safe plan: rows are first pre-aggregated to (client, second), which bounds every
    (client, hour) group at 3,600 rows. Sessions are cut inside each (client, hour) with a
    lag window; the fragments (at most a few per client-hour) are then stitched across hour
    boundaries by the same gap rule in a window over fragments, and summed.
    """
    per_second = (rows.groupBy("remote_addr", F.unix_seconds("time_local").alias("t"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("body_bytes_sent").alias("b")))
    in_hour = Window.partitionBy("remote_addr", "hour").orderBy("t")
    cut = (per_second.withColumn("hour", F.floor(F.col("t") / 3600))
           .withColumn("prev", F.lag("t").over(in_hour))
           .withColumn("new", (F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap_seconds))
                       .cast("int"))
           .withColumn("frag", F.sum("new").over(in_hour.rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow))))
    fragments = (cut.groupBy("remote_addr", "hour", "frag")
                 .agg(F.min("t").alias("start"), F.max("t").alias("end"),
                      F.sum("n").alias("n"), F.sum("b").alias("b")))
    by_client = Window.partitionBy("remote_addr").orderBy("start")
    stitched = (fragments
                .withColumn("prev_end", F.lag("end").over(by_client))
                .withColumn("new", (F.col("prev_end").isNull()
                                    | (F.col("start") - F.col("prev_end") > gap_seconds)).cast("int"))
                .withColumn("session", F.sum("new").over(
                    by_client.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (stitched.groupBy("remote_addr", "session")
            .agg(F.timestamp_seconds(F.min("start")).alias("session_start"),
                 F.timestamp_seconds(F.max("end")).alias("session_end"),
                 F.sum("n").cast("bigint").alias("requests"),
                 F.sum("b").cast("bigint").alias("bytes"))
            .select("remote_addr", "session_start", "session_end", "requests", "bytes"))


def named_hour(object_name: Column) -> Column:
    """The UTC hour in an object's name, as in ``stdout/2026/03/02/10:00:00_10:59:59_S0.json``; null
    without a real date and hour."""
    day = F.regexp_extract(object_name, "/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    hour = F.regexp_extract(F.substring_index(F.substring_index(object_name, "/", -1), ":00:00_", 1),
                            "([0-9]{2})$", 1)
    dated = F.contains(F.substring_index(object_name, "/", -1), F.lit(":00:00_"))
    return F.when(dated, F.try_to_timestamp(F.concat_ws(" ", day, hour), F.lit("yyyy/MM/dd HH")))


def export_coverage(keyed_rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Per hour, the log objects named for it and their accepted lines.

    One row per hour from the first to the last that an object is named for, hours without objects
    included: ``hour, objects, lines, misfiled`` (lines of another hour) and ``last_created_at``.
    Objects without an hour in their name form one more row, with a null hour. Lines are counted per
    object and hour before the listing is joined.
    """
    counts = keyed_rows.groupBy("object_name", F.date_trunc("hour", "time_local").alias("line_hour")).agg(
        F.count(F.lit(1)).alias("n"))
    named = objects.select("object_name", "created_at", named_hour(F.col("object_name")).alias("hour"))
    per_object = (named.join(counts, "object_name", "left").groupBy("object_name", "created_at", "hour")
                  .agg(F.sum("n").alias("lines"),
                       F.sum(F.when(F.col("line_hour") != F.col("hour"), F.col("n"))).alias("misfiled")))
    per_hour = per_object.groupBy("hour").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("lines").alias("lines"), F.sum("misfiled").alias("misfiled"),
        F.max("created_at").alias("last_created_at"))
    hours = named.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    every = hours.unionByName(named.where("hour is null").select("hour").distinct())
    count = lambda name: F.coalesce(per_hour[name], F.lit(0)).cast("bigint").alias(name)
    return every.join(per_hour, every["hour"].eqNullSafe(per_hour["hour"]), "left").select(
        every["hour"], count("objects"), count("lines"), count("misfiled"), "last_created_at")
