"""Compact the many small batches that a streaming ingest leaves behind.

Readers use a view. It joins compacted batches, in few large files, with the later ones, as the
stream wrote them. Replacing the view is one step in the catalog, so readers see every row exactly
once at any moment, and a run that stops before it changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources import sinks
from tallyspark.sources.tables import ACCESS_LOG
from tallyspark.streaming.log_stream import BATCH_COLUMN

UNTIL = "until_batch"


def compacted_points(spark: SparkSession, view: str) -> list[int]:
    """Where earlier compactions ended, in order."""
    if not spark.catalog.tableExists(view):
        return []
    points = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}.get(UNTIL, "")
    return [int(p) for p in points.split(",") if p]


def publish(spark: SparkSession, view: str, table_path: str, compacted_path: str, points: list[int]) -> None:
    """Point the view at the compacted batches and at all later ones of the stream."""
    columns = ", ".join(ACCESS_LOG.names)
    later = f"SELECT {columns} FROM parquet.`{table_path}`"
    if points:
        listed = ", ".join(map(str, points))
        later = (f"SELECT {columns} FROM parquet.`{compacted_path}` WHERE {UNTIL} IN ({listed}) UNION ALL "
                 f"{later} WHERE {BATCH_COLUMN} >= {points[-1]}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{UNTIL}' = '{','.join(map(str, points))}') AS {later}")


def compact_batches(spark: SparkSession, view: str, table_path: str, compacted_path: str,
                    before: int) -> DataFrame:
    """Compact the stream's batches with ids below ``before`` and return the view.

    Only batches that no earlier run compacted are read. A repeated run writes the same partition
    again, or nothing if the first one came to its end. The stream's own files stay where they are:
    the view no longer reads those of compacted batches, and their owner may delete them.
    """
    points = compacted_points(spark, view)
    if not points or before > points[-1]:
        batch = F.col(BATCH_COLUMN)
        todo = spark.read.parquet(table_path).where(batch < before)
        if points:
            todo = todo.where(batch >= points[-1])
        if not todo.isEmpty():
            rows = todo.select(*ACCESS_LOG.names, F.lit(before).alias(UNTIL)).hint("rebalance")
            sinks.replace_partitions(rows, compacted_path, [UNTIL])
            points = [*points, before]
    publish(spark, view, table_path, compacted_path, points)
    return spark.read.table(view)
