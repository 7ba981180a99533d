"""Column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Costly values such as a parsed JSON document are produced by a one-row
    generator; later filters and projections reference the generated columns
    instead of copying the expression into every predicate that the optimizer
    pushes down.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
