"""Traffic reports over the rows the access-log ingest accepts from ``{root}``'s bucket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import access_logs as A
from tallyspark.operators import endpoints
from tallyspark.operators import traffic as TR
from tallyspark.plans.log_jobs import accepted_stdout_rows
from tallyspark.plans.spec_jobs import latest_specs
from tallyspark.sources.tables import log_objects


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return TR.hourly_traffic(accepted_stdout_rows(spark, root))


def method_bytes_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return TR.method_bytes_snapshot(accepted_stdout_rows(spark, root))


def top_request_urls(spark: SparkSession, root: str) -> DataFrame:
    return TR.top_request_urls(accepted_stdout_rows(spark, root))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    return TR.top_clients(accepted_stdout_rows(spark, root))


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    return TR.client_sessions(accepted_stdout_rows(spark, root))


def heavy_hitter_clients(spark: SparkSession, root: str) -> DataFrame:
    return TR.heavy_hitters(accepted_stdout_rows(spark, root))


def approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    return TR.approx_distinct_clients(accepted_stdout_rows(spark, root))


def approx_bytes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return TR.approx_bytes_quantiles(accepted_stdout_rows(spark, root))


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    return TR.lateness_profile(accepted_stdout_rows(spark, root, keyed=True),
                               A.select_objects(log_objects(spark, root)))


def hourly_status(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the streaming hourly status counts."""
    return TR.hourly_status(accepted_stdout_rows(spark, root))


def export_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which hours the exported access logs cover, by the times in their names."""
    return TR.export_coverage(accepted_stdout_rows(spark, root, keyed=True),
                              A.select_objects(log_objects(spark, root)))


def endpoint_usage(spark: SparkSession, root: str) -> DataFrame:
    """Requests per documented endpoint, and those that no document describes."""
    return endpoints.endpoint_usage(accepted_stdout_rows(spark, root), latest_specs(spark, root))
