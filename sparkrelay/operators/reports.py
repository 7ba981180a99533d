"""Run reports over offset samples and metric tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION = ["group_id", "topic", "partition"]


def latest_offsets(samples: DataFrame) -> DataFrame:
    """Latest sample per (group, topic, partition) by sampled_at (a partial aggregate)."""
    cols = [c for c in samples.columns if c not in PARTITION]
    agg = samples.groupBy(*PARTITION).agg(F.max_by(F.struct(*cols), "sampled_at").alias("s"))
    return agg.select(*PARTITION, *[F.col(f"s.{c}").alias(c) for c in cols])


def floored_gap(a: Column, b: Column) -> Column:
    """max(a - b, 0), null when either is null (bare `greatest` would skip nulls)."""
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a - b, F.lit(0)))


def partition_lag_rows(latest: DataFrame) -> DataFrame:
    lagged = latest.withColumns({
        "lag": floored_gap(F.col("end_offset"), F.col("position")),
        "commit_lag": floored_gap(F.col("end_offset"), F.col("committed_offset")),
    })
    parts = lagged.select(
        *PARTITION, F.col("lag").alias("total_lag"), F.col("commit_lag").alias("total_commit_lag"),
        F.col("lag").alias("max_lag"), F.when(F.col("lag") > 0, 1).otherwise(0).cast("bigint").alias("lagging"))
    totals = lagged.groupBy("group_id").agg(
        F.sum("lag").alias("total_lag"), F.sum("commit_lag").alias("total_commit_lag"),
        F.max("lag").alias("max_lag"), F.count_if(F.col("lag") > 0).alias("lagging"),
    ).select("group_id", F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
             "total_lag", "total_commit_lag", "max_lag", "lagging")
    return parts.unionByName(totals)


def acceptance(metrics: DataFrame, keys: list[str], thresholds: dict[str, float | None]) -> DataFrame:
    """One finding per (key, metric) whose value exceeds its maximum; nulls are skipped."""
    names = list(thresholds)
    long = metrics.unpivot(keys, names, "metric", "value")
    spark = metrics.sparkSession
    limits = spark.createDataFrame([(m, t) for m, t in thresholds.items()], "metric string, threshold double")
    out = long.join(F.broadcast(limits), "metric")
    out = out.filter(F.col("value").isNotNull() & F.col("threshold").isNotNull() & (F.col("value") > F.col("threshold")))
    return out.select(*keys, "metric", F.col("value").cast("double").alias("value"), "threshold")
