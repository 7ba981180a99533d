"""Exact top-N per key that survives a hot key.

A plain `row_number()` over `partitionBy(key)` sends every row of a key to one
task. Here each key is first split over `salts` sub-groups, the top N of every
sub-group is kept, and only those N x salts survivors per key meet in the final
window. The answer is the same; the largest task shrinks by the salt factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  salt_by: Sequence[str], salts: int = 64, position: str = "position") -> DataFrame:
    """Keep the first `n` rows per key by `order`; adds a 0-based `position`.

    `salt_by` must identify rows (it spreads one key's rows across sub-groups).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return stage1.withColumn(position, (F.row_number().over(w2) - 1).cast("int")).filter(F.col(position) < n)
