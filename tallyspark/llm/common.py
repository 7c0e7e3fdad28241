"""Helpers shared by the corpus operators: saved intermediate tables and Arrow batch bounds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.session import scratch_path

BATCH_ROWS = 500
GROUP_CHARS = 2_000_000
REMEMBERED = 300_000
#: Lower-cases the ASCII letters of encoded text.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch area and read it back.

    The written table cuts the lineage: it survives the loss of any executor, and its rows
    stay the same however often later steps read them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Keep each Arrow batch sent to Python small, as single texts can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def add_from_text(docs: DataFrame, keep: list[Column], added: str,
                  start: Callable[[], Callable[[list[str]], list[tuple]]]) -> DataFrame:
    """The columns ``keep`` of ``docs`` as they are, and columns worked out from ``text``.

    In each task ``start`` returns a function that takes a batch of whole texts, nulls as empty
    ones, and gives a row of the columns ``added`` (``name type, ...``) for each.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(*keep, F.coalesce("text", F.lit("")))
    new = T.StructType.fromDDL(added)
    schema = T.StructType(rows.schema.fields[:-1] + new.fields)
    arrow = to_arrow_schema(schema)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            found = work(batch.column(batch.num_columns - 1).to_pylist())
            columns = list(zip(*found)) or [()] * len(new)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[-len(new):])]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=arrow.names)

    return rows.mapInArrow(each, schema)


def hash_share(*cols: Column) -> Column:
    """A number in [0, 1) fixed by the given columns, for repeatable random choices."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def text_groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts in groups of about two million characters, each text whole."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class WordTable:
    """Remembers a row of numbers for each word, as most words in a corpus come again."""

    def __init__(self, measure: Callable[[list[str]], np.ndarray], remembered: int = REMEMBERED):
        """``measure`` gives the rows of new words, one per word; ``remembered`` words are kept."""
        self.measure = measure
        self.remembered = remembered
        self.places: dict[str, int] = {}
        self.values: np.ndarray | None = None

    def rows(self, words: list[str]) -> np.ndarray:
        """The rows of ``words``, in their order."""
        if len(self.places) > self.remembered:
            self.places, self.values = {}, None
        new = sorted(set(words) - self.places.keys())
        if new or self.values is None:
            rows = self.measure(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.values = rows if self.values is None else np.concatenate((self.values, rows))
        return self.values[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]


def sums_by_text(rows: np.ndarray, counts: list[int]) -> np.ndarray:
    """Sums of consecutive ``rows``, ``counts[i]`` of them for text ``i``."""
    totals = np.concatenate((np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0, dtype=float)))
    ends = np.cumsum(counts, dtype=np.int64)
    return totals[ends] - totals[ends - np.asarray(counts, np.int64)]
