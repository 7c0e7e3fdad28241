"""Removal of boilerplate lines that spread over many sites.

How widely a line is spread is the number of distinct sites (`source`) that carry it. A
HyperLogLog sketch per line hash estimates that number, and sketches merge in the aggregation,
so a line on every page costs no more than others. Only lines whose estimate lies near the
threshold are counted exactly. A boilerplate line stays where it occurs first and is removed
everywhere else, so no text is lost from the corpus as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import saved

MIN_SITES = 5
WHITE_SPACE = " \t\r\v\f"
SKETCH_BITS = 10
# The relative standard error of a sketch is about 1.04 / sqrt(2 ** SKETCH_BITS), 3 %. Five
# times that, and at least one site, counts as near the threshold.
NEAR = 0.17


def row_hash(docs: DataFrame) -> Column:
    """Tells rows apart that share a document id."""
    return F.xxhash64(docs["source"], docs["text"])


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Every line that has more than white space, as two hashes, with its place and site."""
    line = F.btrim("line", F.lit(WHITE_SPACE))
    return (docs.select(F.col("doc_id").alias("doc"), row_hash(docs).alias("row"),
                        F.coalesce("source", F.lit("")).alias("site"),
                        F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
            .where(line != "")
            .select("doc", "row", "site", "at", F.struct(F.xxhash64(line).alias("h"),
                                                          F.hash(line).alias("g")).alias("key")))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``key`` and ``first`` place of each line found on at least ``min_sites`` sites."""
    margin = max(1.0, NEAR * min_sites)
    spread = saved(
        lines.groupBy("key").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
            F.min(F.struct("doc", "row", "at")).alias("first"))
        .where(F.col("sites") >= min_sites - margin), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + margin)
    exact = (lines.join(near.select("key"), "key", "left_semi").select("key", "site").distinct()
             .groupBy("key").agg(F.count("*").alias("exact")).where(F.col("exact") >= min_sites))
    return (spread.where(F.col("sites") > min_sites + margin).select("key", "first")
            .unionByName(near.join(exact, "key").select("key", "first")))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus a ``removed_lines`` count.

    Lines are compared without surrounding white space. A line found on ``min_sites`` or more sites
    stays in the document with the smallest id that has it (there, at its first place) and is
    removed from all others. All rows and other columns stay; a text whose lines all go becomes
    empty, and a null text stays null. A null source counts as one site. Equal repeated rows
    get equal results. A column called ``removed_lines`` in the input is replaced.
    """
    names = [c for c in docs.columns if c.lower() != "removed_lines"]
    lines = saved(hashed_lines(docs), "lines")
    wide = widespread_lines(lines, min_sites)
    removed = (lines.join(wide, "key")
               .where(~F.struct("doc", "row", "at").eqNullSafe(F.col("first")))
               .groupBy("doc", "row").agg(F.sort_array(F.collect_set("at")).alias("gone")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("it"),
                       F.col("doc_id").alias("id"), row_hash(docs).alias("hash"))
    joined = rows.join(removed, rows["id"].eqNullSafe(removed["doc"])
                       & (rows["hash"] == removed["row"]), "left")
    kept = F.array_join(F.filter(F.split("it.text", "\n", -1),
                                 lambda line, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("it.text")).otherwise(kept)
    return joined.select(*[(text if c.lower() == "text" else F.col(f"it.`{c}`")).alias(c)
                           for c in names],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
