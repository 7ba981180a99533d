"""Rows side by side with the row that follows them in order of id."""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS = 400
MOST_BUCKETS = 16_384


def id_bucket(docs: DataFrame, id_col: str) -> Column:
    """Number of the range an id falls in: ranges hold about `ROWS` ids each, and there are at most `MOST_BUCKETS`."""
    count = docs.count()
    buckets = max(1, min(MOST_BUCKETS, ceil(count / ROWS)))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = docs.agg(F.percentile_approx(id_col, cuts, 10 * buckets)).first()[0] if cuts and count else None
    if not bounds:
        return F.lit(0)
    table = F.lit(np.array(bounds))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) < F.col(id_col), at + step).otherwise(at))


def with_next_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows in descending order of id, each beside the next: bucket, place, carried, doc_id, text, next_text.

    After the smallest id comes the largest. Rows are partitioned by bucket and
    sorted inside it; the first row of a bucket is also carried into the bucket
    before it, where it closes the order (`carried`; such a row is a second copy).
    Null ids come last, equal ids are ordered by text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bucket = id_bucket(rows.select("doc_id"), "doc_id")
    order = Window.orderBy("bucket")
    firsts = rows.select("doc_id", bucket.alias("bucket")).groupBy("bucket").agg(F.max("doc_id").alias("first_id"))
    firsts = firsts.select("first_id", F.coalesce(
        F.lead("bucket").over(order), F.min("bucket").over(Window.partitionBy(F.lit(0)))).alias("to"))
    inside = Window.partitionBy("bucket").orderBy("carried", F.col("doc_id").desc_nulls_last(), "text")
    return (rows.withColumn("bucket", bucket)
            .join(F.broadcast(firsts), F.col("doc_id") == F.col("first_id"), "left")
            .withColumn("at", F.explode(F.array_compact(F.array(
                F.struct(F.col("bucket"), F.lit(False).alias("carried")),
                F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("bucket"), F.lit(True).alias("carried")))))))
            .select("at.bucket", "at.carried", "doc_id", "text")
            .withColumn("place", F.row_number().over(inside))
            .withColumn("next_text", F.coalesce(F.lead("text").over(inside), F.lit(""))))
