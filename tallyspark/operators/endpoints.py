"""Access logs beside API documents: which documented endpoints are called, and what else is.

An endpoint's path may have placeholders, as in ``/orders/{id}``, which stand for any text without a
slash. Requests are joined by equality, not pattern by pattern: the documents use few different
layouts of placeholders, and a request's path is looked up once for each layout of its length, with
those segments masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import spec_json as J

METHODS = ["get", "put", "post", "delete", "options", "head", "patch", "trace"]
#: Where the API is served, and how its documents write the same paths.
SERVED, DOCUMENTED = "/api/v1/", "/api/"
MASK = "{}"


def ascii_upper(text: str | Column) -> Column:
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def documented_endpoints(specs: DataFrame) -> DataFrame:
    """``method, path, documents``: each endpoint of the documents, placeholders written as ``{}``."""
    methods = ", ".join(f"'{m}'" for m in METHODS)
    endpoints = f"""flatten(transform(map_entries(paths), p -> transform(
        filter(map_keys({J.obj('p.value')}), k -> k IN ({methods})),
        k -> named_struct('method', upper(k), 'path', p.key))))"""
    paths = specs.select("source_path", J.parse_document("doc").alias("v")).select(
        "source_path", F.expr(J.obj("try_variant_get(v, '$.paths')")).alias("paths"))
    return (paths.where("paths is not null").select("source_path", F.inline(F.expr(endpoints)))
            .groupBy("method", F.regexp_replace("path", r"\{[^{}]*\}", MASK).alias("path"))
            .agg(F.countDistinct("source_path").alias("documents")))


def masked(path: Column, places: Column) -> Column:
    """``path`` with the segments at ``places`` replaced by a mask."""
    return F.array_join(F.transform(F.split(path, "/"), lambda segment, i: F.when(
        F.array_contains(places, i), MASK).otherwise(segment)), "/")


def endpoint_usage(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Requests per documented endpoint, called or not.

    Returns ``method, path, documents, requests, errors`` (status 500 to 599). A request counts for one
    endpoint: of several that fit, the one with the fewest placeholders, then the first path in byte
    order. Requests that fit none form one row per method, with a null path. ``rows`` are access-log
    rows, and ``specs`` has one document per ``source_path``.
    """
    segments = F.split("path", "/")
    endpoints = documented_endpoints(specs).select(
        "*", F.size(segments).alias("length"),
        F.filter(F.transform(segments, lambda s, i: F.when(F.contains(s, F.lit(MASK)), i)),
                 lambda i: i.isNotNull()).alias("places")).select(
        "*", masked(F.col("path"), F.col("places")).alias("masked"))
    url = F.regexp_extract("request_url", r"(?s)\A[^?#]*", 0)
    served = F.when(F.startswith(url, F.lit(SERVED)),
                    F.concat(F.lit(DOCUMENTED), F.substring(url, len(SERVED) + 1, 1 << 30))).otherwise(url)
    requests = (rows.groupBy(ascii_upper("http_method").alias("method"), served.alias("called"))
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors")))
    layouts = endpoints.select("length", "places").distinct()
    looked_up = (requests.withColumn("length", F.size(F.split("called", "/"))).join(layouts, "length")
                 .select("method", "called", masked(F.col("called"), F.col("places")).alias("masked"), "places"))
    # Placeholders may be parts of a segment, so what meets is compared in full.
    literal = F.regexp_replace(F.col("path"), r"([^A-Za-z0-9/{}])", r"\\$1")
    pattern = F.concat(F.lit(r"(?s)\A"), F.replace(literal, F.lit(MASK), F.lit("[^/]+")), F.lit(r"\z"))
    marks = F.size(F.split("path", r"\{\}")) - 1
    best = (looked_up.join(endpoints, ["method", "masked", "places"]).where(F.regexp_like("called", pattern))
            .groupBy("method", "called").agg(F.min(F.struct(marks.alias("marks"), "path")).alias("best")))
    used = (requests.join(best, ["method", "called"], "left").groupBy("method", F.col("best.path").alias("path"))
            .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")))
    known = endpoints.select("method", "path", "documents").join(used, ["method", "path"], "left")
    return known.unionByName(used.where("path is null").withColumn("documents", F.lit(0))).select(
        "method", "path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                            for c in ("documents", "requests", "errors")])
