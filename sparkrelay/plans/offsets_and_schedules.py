"""Consumer lag, acceptance checks and cron catch-up reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..operators import cron
from ..operators.reports import acceptance, latest_offsets, partition_lag_rows
from .customers import table

ACCEPTANCE_AT = "2026-06-08T01:00:00Z"
# Default health thresholds of the topic-to-table acceptance gate (metric: maximum).
THRESHOLDS = {"total_lag": 0.0, "commit_age_s": 10.0, "uncommitted": 0.0}


def read_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table(sf_dir, "consumer_offsets"))


def partition_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lag and commit lag per partition from its latest sample, plus a total row per group."""
    return partition_lag_rows(latest_offsets(read_offsets(spark, sf_dir)))


def acceptance_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups whose lag, commit age or uncommitted partitions exceed the thresholds."""
    latest = latest_offsets(read_offsets(spark, sf_dir))
    now = fr.utc_instant(ACCEPTANCE_AT)
    metrics = latest.groupBy("group_id").agg(
        F.sum(F.greatest(F.col("end_offset") - F.col("position"), F.lit(0))).cast("double").alias("total_lag"),
        ((F.unix_micros(now) - F.unix_micros(F.max("sampled_at"))) / F.lit(1e6)).alias("commit_age_s"),
        F.count_if(F.col("committed_offset").isNull()).cast("double").alias("uncommitted"),
    )
    return acceptance(metrics, ["group_id"], THRESHOLDS)


def read_schedules(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table(sf_dir, "schedules"))


def cron_missed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missed fire times per schedule in its catch-up window, capped with a truncation flag."""
    return cron.missed_runs(read_schedules(spark, sf_dir))


def cron_next_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seconds from each schedule's check time to its next fire time."""
    return cron.next_runs(read_schedules(spark, sf_dir))
