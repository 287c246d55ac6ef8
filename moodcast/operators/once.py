"""Evaluate expensive derived columns exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting each column by its defining expression. For cheap
expressions that is what we want; for JSON parsing it means the parse is
repeated inside the filter once per reference. Producing the columns
through a one-element ``inline`` generator keeps them as real outputs of an
operator: a filter on them stays above it, and the projection below it
still computes each parse once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``df[keep]`` plus ``columns``, computed once per row and opaque to filter pushdown."""
    derived = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*keep, F.inline(F.array(derived)))
