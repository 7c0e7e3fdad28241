"""Repairs a snapshot history from the events it was computed from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.snapshot import upper_character
from tallyspark.plans.snapshot_jobs import judged_rows
from tallyspark.session import apply_required_conf, checkpoint_root
from tallyspark.sources.published import PublishedTable, day_number, read_days, replace_days
from tallyspark.sources.tables import SNAPSHOT_HISTORY

MINUTE = 60_000_000


def snapshots_at(events: DataFrame, stamps: DataFrame) -> DataFrame:
    """The snapshot of the events inserted up to each ``current_timestamp`` of ``stamps``, all of them
    whole minutes.

    Events are summed up per minute and character first, so the running sums only order those.
    """
    minutes = (events.groupBy(F.ceil(F.unix_micros("inserted_at") / MINUTE).alias("minute"),
                              upper_character("random_character").alias("character"))
               .agg(F.sum("random_digit").alias("s"), F.count("random_digit").alias("n"),
                    F.max("random_digit").alias("m")).checkpoint())
    asked = stamps.select("current_timestamp", F.floor(F.unix_micros("current_timestamp") / MINUTE).alias("minute"))
    until = lambda *keys: Window.partitionBy(*keys).orderBy("minute").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    firsts = minutes.groupBy("character").agg(F.min("minute").alias("first"))
    # Every pair of a stamp and a character seen by then is a row of the result.
    grid = asked.join(firsts, F.col("minute") >= F.col("first")).drop("first")
    sums = (minutes.select("minute", "character", "s").unionByName(grid, allowMissingColumns=True)
            .select("current_timestamp", "character", F.sum("s").over(until("character")).alias("sum_digits"))
            .where("current_timestamp is not null"))
    totals = (minutes.groupBy("minute").agg(F.sum("n").alias("n"), F.max("m").alias("m"))
              .unionByName(asked, allowMissingColumns=True)
              .select("current_timestamp", F.sum("n").over(until()).alias("count_all"),
                      F.max("m").over(until()).alias("max_digit")).where("current_timestamp is not null"))
    return sums.join(totals, "current_timestamp").select(*SNAPSHOT_HISTORY.names)


def repaired_rows(judged: DataFrame, events: DataFrame) -> DataFrame:
    """The history of ``judged_rows`` with its problems mended.

    Rows that only have ``count_all`` and ``max_digit`` exchanged get them back. A run with any other
    problem is replaced by the snapshot of its time.
    """
    broken = judged.where("problem in ('partial', 'other')").select("current_timestamp").distinct()
    swapped = F.coalesce(F.col("problem") == "swapped", F.lit(False))
    kept = judged.join(broken, "current_timestamp", "left_anti").select(
        "current_timestamp", "character", "sum_digits",
        F.when(swapped, F.col("max_digit")).otherwise(F.col("count_all")).alias("count_all"),
        F.when(swapped, F.col("count_all")).otherwise(F.col("max_digit")).alias("max_digit"))
    return kept.unionByName(snapshots_at(events, broken))


def repair_history(spark: SparkSession, history: PublishedTable, events: DataFrame) -> None:
    """Mend a published history in one step; only days with a problem are written again.

    A run that stops before its end changes nothing, and a second repair finds nothing to do.
    """
    apply_required_conf(spark)
    checkpoint_root(spark)
    judged = judged_rows(read_days(spark, history), events).checkpoint()
    day = day_number("current_timestamp")
    days = [r[0] for r in judged.where("problem is not null").select(day).distinct().collect()]
    if days:
        replace_days(spark, history, repaired_rows(judged.where(day.isin(days)), events), day, days)
