"""A barrier between costly expressions and the filters that read their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def staged(df: DataFrame, keep: list[str], **cols: Column) -> DataFrame:
    """Columns ``keep`` and ``cols``, computed in a Generate node, so that later filters and
    projections cannot be merged with the (costly) expressions and evaluate them again."""
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
