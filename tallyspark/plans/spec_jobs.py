"""Job C: fill in an ``example`` on every typed parameter schema of each OpenAPI document.

Documents come from the ``api_specs`` table (or a folder of JSON files, one per file).
A bad document yields an error row and never stops the others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import spec_json as J
from tallyspark.operators import specs as SP
from tallyspark.session import apply_required_conf, checkpoint_root, scratch_path
from tallyspark.sources import sinks
from tallyspark.sources.tables import api_specs, spec_revisions

SPEC_OUTPUT = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("doc", T.StringType()),
    T.StructField("error", T.StringType()),
])


@dataclass
class SpecRun:
    """The stages of one example run over a frame of ``(spec_id, doc, ...)`` rows."""

    specs: DataFrame
    seed: int = SP.SEED
    _cache: dict = field(default_factory=dict)

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def docs(self) -> DataFrame:
        return self._get("docs", lambda: SP.documents(self.specs))

    @property
    def parameters(self) -> DataFrame:
        return self._get("parameters", lambda: SP.parameters(self.docs))

    @property
    def results(self) -> DataFrame:
        return self._get("results", lambda: SP.with_results(self.docs, SP.parameter_schemas(), self.seed))

    @property
    def nodes(self) -> DataFrame:
        return SP.node_rows(self.results)

    def annotated(self) -> DataFrame:
        return SP.annotate(self.results)


def _run(spark: SparkSession, root: str) -> SpecRun:
    apply_required_conf(spark)
    return SpecRun(api_specs(spark, root))


def read_spec_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per JSON file under ``folder`` (any depth): spec_id (hash of the path),
    source_path and doc."""
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("source_path"),
                                  F.col("value").alias("doc")))
    return files.select(F.xxhash64("source_path").alias("spec_id"), "source_path",
                        F.lit(None).cast("timestamp").alias("uploaded_at"), "doc")


def write_documents(docs: DataFrame, path: str, as_text: bool = False) -> None:
    """Write ``(spec_id, doc)`` rows as a Parquet table, or as JSON text files (one
    document per line)."""
    if as_text:
        docs.select("doc").where(F.col("doc").isNotNull()).write.mode("errorifexists").text(path)
    else:
        docs.write.mode("errorifexists").parquet(path)


# ---- registered queries ------------------------------------------------------------------

def read_specs(spark: SparkSession, root: str) -> DataFrame:
    return SP.read_flags(_run(spark, root).docs)


def write_specs(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Each parseable document re-serialized; written to ``out_path`` and read back."""
    run = _run(spark, root)
    out = (run.docs.where(F.col("v").isNotNull())
           .select("spec_id", F.to_json("v").alias("json")))
    out_path = out_path or scratch_path(spark, "specs_json")
    out.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema("spec_id bigint, json string").parquet(out_path)


def spec_parameters(spark: SparkSession, root: str) -> DataFrame:
    return (_run(spark, root).parameters
            .select("spec_id", "path", "method", "position", "name", "location", "pointer",
                    F.to_json("node").alias("schema")))


def schema_nodes(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).nodes.select("spec_id", "pointer", "parent", "depth", "type")


def spec_errors(spark: SparkSession, root: str) -> DataFrame:
    return SP.spec_errors(_run(spark, root).results)


def _examples_of(run: SpecRun, types: tuple[str, ...]) -> DataFrame:
    return run.nodes.where(F.col("type").isin(*types))


def default_examples(spark: SparkSession, root: str) -> DataFrame:
    return _examples_of(_run(spark, root), ("number", "boolean")).select(
        "spec_id", "pointer", "type", "example")


def string_examples(spark: SparkSession, root: str) -> DataFrame:
    return _examples_of(_run(spark, root), ("string",)).select("spec_id", "pointer", "example")


def integer_examples(spark: SparkSession, root: str) -> DataFrame:
    return _examples_of(_run(spark, root), ("integer",)).select(
        "spec_id", "pointer", *[F.col(c).try_cast("bigint").alias(name) for c, name in
                               (("lo", "lo"), ("hi", "hi"), ("int_example", "example"))])


def array_examples(spark: SparkSession, root: str) -> DataFrame:
    return _examples_of(_run(spark, root), ("array",)).select("spec_id", "pointer", "example")


def object_examples(spark: SparkSession, root: str) -> DataFrame:
    return _examples_of(_run(spark, root), ("object",)).select("spec_id", "pointer", "example")


def spec_examples(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).annotated()


def attach_examples(spark: SparkSession, root: str) -> DataFrame:
    return spec_examples(spark, root).where(F.col("error").isNull()).select("spec_id", "doc")


def request_body_examples(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    results = SP.with_results(run.docs, SP.request_body_schemas(), run.seed)
    return SP.node_rows(results).select("spec_id", "pointer", "type", "example")


def parameter_profile(spark: SparkSession, root: str) -> DataFrame:
    params = _run(spark, root).parameters
    t = J.field("node", "type")
    typ = F.expr(f"""CASE WHEN {t} IS NOT NULL AND NOT is_variant_null({t}) THEN
            CASE WHEN {J.is_str(t)} THEN {J.str_value(t)} ELSE to_json({t}) END
        WHEN {J.field('node', '$ref')} IS NOT NULL THEN '$ref' END""")
    return (params.groupBy("location", typ.alias("type"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("parameters"),
                 F.countDistinct("spec_id").cast("bigint").alias("documents")))


def duplicate_specs(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose documents are the same JSON value, grouped."""
    docs = _run(spark, root).docs.where(F.col("v").isNotNull())
    keyed = docs.select("spec_id", F.to_json("v").alias("text")).select(
        "spec_id", F.expr(J.value_key("text")).alias("value_key"))
    # Partial aggregation per value (a hot value never lands whole in one task), then the
    # small per-value result is joined back to the ids.
    groups = (keyed.groupBy("value_key")
              .agg(F.min("spec_id").alias("first_spec_id"), F.count(F.lit(1)).cast("bigint").alias("copies"))
              .where(F.col("copies") > 1))
    return keyed.join(groups, "value_key").select("spec_id", "first_spec_id", "copies")


def spec_example_diff(spark: SparkSession, root: str) -> DataFrame:
    """Parameters whose allowed examples changed between consecutive uploads of a document."""
    apply_required_conf(spark)
    return example_diff(spec_revisions(spark, root))


def example_diff(specs: DataFrame) -> DataFrame:
    """``SP.example_changes`` over documents; what the examples need is computed once and kept."""
    checkpoint_root(specs.sparkSession)
    results = SP.with_results(SP.documents(specs), SP.parameter_schemas(), ranges=True)
    return SP.example_changes(SP.parameter_examples(results).checkpoint())


def latest_specs(spark: SparkSession, root: str) -> DataFrame:
    """Latest upload per source path (ties: greatest spec_id); only ids are shuffled."""
    specs = api_specs(spark, root)
    winners = (specs.groupBy("source_path")
               .agg(F.max_by("spec_id", F.struct("uploaded_at", "spec_id")).alias("spec_id")))
    return (specs.join(winners.select("spec_id"), "spec_id", "left_semi")
            .select("source_path", "spec_id", "uploaded_at", "doc"))


# ---- restartable run -------------------------------------------------------------------

PROGRESS = T.StructType([
    T.StructField("processed_until", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
])
BATCH_COLUMN = "upload_batch"


def incremental_spec_examples(spark: SparkSession, specs: DataFrame, out_path: str,
                              progress_path: str, since: dt.datetime | None = None) -> DataFrame:
    """Annotate only documents uploaded after the recorded point (or ``since``).

    Output goes to partition ``upload_batch=<point the run started from>`` by dynamic overwrite
    before the new point is recorded, so a retried run replaces its own output, whatever has
    arrived since. Returns this run's rows.
    """
    apply_required_conf(spark)
    checkpoint_root(spark)
    stored = T.StructType(list(SPEC_OUTPUT.fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
    sinks.ensure_table(spark, out_path, stored, partition_by=[BATCH_COLUMN])
    point = None
    if sinks.table_exists(spark, progress_path):
        point = sinks.read_table(spark, progress_path, PROGRESS).agg(F.max("processed_until")).first()[0]
    point = point or since
    todo = specs if point is None else specs.where(F.col("uploaded_at") > F.lit(point).cast("timestamp"))
    todo = todo.checkpoint()
    new_point = todo.agg(F.max("uploaded_at")).first()[0]
    if new_point is None:
        return spark.createDataFrame([], SPEC_OUTPUT)
    batch = point.strftime("%Y%m%dT%H%M%S%f") if point else "start"
    out = SpecRun(todo).annotated().withColumn(BATCH_COLUMN, F.lit(batch))
    sinks.replace_partitions(out, out_path, [BATCH_COLUMN])
    sinks.ensure_table(spark, progress_path, PROGRESS)
    sinks.append_by_name(
        spark.createDataFrame([(new_point, dt.datetime.now(dt.timezone.utc))], PROGRESS),
        progress_path, PROGRESS)
    return (spark.read.schema(stored).parquet(out_path).where(F.col(BATCH_COLUMN) == batch)
            .select(*SPEC_OUTPUT.names))


# ---- the same results stated in SQL (DuckDB, over views named as the input tables) ----

LATEST_SPECS_SQL = """
SELECT source_path, spec_id, uploaded_at, doc FROM (
    SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY uploaded_at DESC, spec_id DESC) AS rn
    FROM api_specs)
WHERE rn = 1
"""
