"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrelay.streaming.workspace import cut_lineage


def _distinct_links(df: DataFrame) -> DataFrame:
    return df.filter("high != low").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; component is its smallest reachable node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest of them, until only stars are left; the number of passes grows
    with the logarithm of the longest chain. Minima are combined before the
    shuffle. Rows with a null end and links of a node with itself are ignored.
    """
    links = cut_lineage(_distinct_links(
        links.filter("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))))
    before, state = None, _state(links)
    while state != before:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        links = _distinct_links(both.join(lowest, "high").filter("low > high")
                                .select(F.col("low").alias("high"), F.col("least").alias("low")))
        lowest = links.groupBy("high").agg(F.min("low").alias("least"))
        links = cut_lineage(_distinct_links(
            links.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(lowest.withColumnRenamed("least", "low"))))
        before, state = state, _state(links)
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
