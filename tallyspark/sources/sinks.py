"""Parquet tables, given by folder or by name: create when absent, append by column name, replace
partitions.

A table is a folder of Parquet files. Writes go through Spark's file commit protocol, so a
failed append leaves the table as it was. Partition replacement uses dynamic partition
overwrite: when the job commits, each partition present in the written frame is deleted and its
replacement is moved into place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NamedTable(str):
    """The name of a catalog table, such as ``NamedTable("logs.access")``.

    The functions below and the jobs that use them take it in place of a folder path.
    """


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (possibly with zero rows)."""
    if isinstance(path, NamedTable):
        return spark.catalog.tableExists(path)
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            # The folder exists but holds no data file yet (an empty partitioned table).
            return True
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists.

    Returns True when the table was created. An existing table, its rows and its column
    order are left alone, so repeated calls are no-ops.
    """
    if table_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _save(writer, path)
    return True


def _save(writer: DataFrameWriter, path: str) -> None:
    """Write to a named table (Spark matches its columns by name) or to a folder."""
    if isinstance(path, NamedTable):
        writer.format("parquet").saveAsTable(path)
    else:
        writer.parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame:
    """The table as it is stored, partition columns included."""
    return spark.read.table(path) if isinstance(path, NamedTable) else spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema; hidden partition columns are dropped."""
    rows = stored(spark, path) if isinstance(path, NamedTable) else spark.read.schema(schema).parquet(path)
    return rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns from ``df`` by name, in the target's order."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"frame lacks target columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_by_name(df: DataFrame, path: str, schema: T.StructType,
                   partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path``, matching columns by name in one write."""
    conform(df, schema)
    extra = [F.col(c) for c in partition_by if c not in schema.names]
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                    *extra)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _save(writer, path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay untouched.

    The frame must not read the partitions it replaces (checkpoint it first if it does).
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
