"""Tables of which single days are replaced in one step, so that readers never see half a change.

Readers use a catalog view. A change writes new files for the days that it touches, beside the old
ones, and then points the view at them. Replacing the view is one step in the catalog: before it
readers see the old rows, after it the new ones, and a run that stops earlier changes nothing.
Files that no view needs any longer stay on disk until their owner deletes them. One writer at a
time may change a table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "stored_day"
VERSION = "stored_version"
LIVE = "live_days"


@dataclass(frozen=True)
class PublishedTable:
    """The view that readers use, the folder that holds its files, and its columns."""

    view: str
    folder: str
    schema: T.StructType


def day_number(time: str | Column) -> Column:
    """The UTC day of a timestamp, as days since 1970; a null time counts as day 0."""
    return F.coalesce(F.unix_date(F.to_date(time)), F.lit(0))


def live_days(spark: SparkSession, table: PublishedTable) -> dict[int, str]:
    """The version that each stored day is read from."""
    if not spark.catalog.tableExists(table.view):
        return {}
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table.view}").collect()}
    pairs = (entry.split("=") for entry in properties.get(LIVE, "").split(",") if entry)
    return {int(day): version for day, version in pairs}


def publish(spark: SparkSession, table: PublishedTable, live: dict[int, str]) -> None:
    """Point the view at exactly the given version of each day."""
    by_version = defaultdict(list)
    for day, version in sorted(live.items()):
        by_version[version].append(str(day))
    if live:
        chosen = " OR ".join(f"({VERSION} = '{version}' AND {DAY} IN ({', '.join(days)}))"
                             for version, days in by_version.items())
        columns = ", ".join(f"`{c}`" for c in table.schema.names)
        body = f"SELECT {columns}, {DAY} FROM parquet.`{table.folder}` WHERE {chosen}"
    else:
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema)
        body = f"SELECT {columns}, 0 AS {DAY} WHERE false"
    listed = ",".join(f"{day}={version}" for day, version in sorted(live.items()))
    spark.sql(f"CREATE OR REPLACE VIEW {table.view} TBLPROPERTIES ('{LIVE}' = '{listed}') AS {body}")


def read_days(spark: SparkSession, table: PublishedTable, days: Iterable[int] | None = None) -> DataFrame:
    """The table's rows, or those of some days only; other days' files are not read."""
    if not spark.catalog.tableExists(table.view):
        return spark.createDataFrame([], table.schema)
    rows = spark.read.table(table.view)
    if days is not None:
        rows = rows.where(F.col(DAY).isin(list(days)))
    return rows.select(*table.schema.names)


def replace_days(spark: SparkSession, table: PublishedTable, rows: DataFrame, day: Column,
                 days: Iterable[int]) -> None:
    """Replace the given ``days`` by ``rows``, whose ``day`` must be among them.

    A day without rows becomes empty. ``rows`` may read the table itself, as no file is replaced.
    """
    days, version = set(days), f"v{uuid.uuid4().hex[:12]}"
    placed = rows.select(*table.schema.names, day.cast("int").alias(DAY))
    (placed.hint("rebalance", DAY).withColumn(VERSION, F.lit(version))
     .write.mode("append").partitionBy(VERSION, DAY).parquet(table.folder))
    stored = T.StructType([*table.schema.fields, T.StructField(VERSION, T.StringType()),
                           T.StructField(DAY, T.IntegerType())])
    new = spark.read.schema(stored).parquet(table.folder).where(F.col(VERSION) == version)
    written = {r[0] for r in new.select(DAY).distinct().collect()}
    if not written <= days:
        raise ValueError(f"rows of other days than those to replace: {sorted(written - days)}")
    kept = {d: v for d, v in live_days(spark, table).items() if d not in days}
    publish(spark, table, kept | dict.fromkeys(written, version))
