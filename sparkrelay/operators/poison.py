"""Poison-record handling: routing policies, batch quarantine and DLQ records."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..sinks.dead_letter import DeadLetterTable

POLICIES = ("fail_closed", "log_and_continue", "dlq_and_continue", "dlq_and_fail_closed")


class PoisonRecordError(RuntimeError):
    pass


def check_policy(policy: str) -> None:
    if policy not in POLICIES:
        raise ValueError(f"unknown poison policy {policy!r}; expected one of {POLICIES}")


def route(decoded: DataFrame, policy: str, ok_col: str = "ok") -> DataFrame:
    """Label each record 'target', 'dlq' or 'skipped' under a poison policy.

    Under `fail_closed` any poison row raises before anything is written.
    """
    check_policy(policy)
    if policy == "fail_closed" and decoded.filter(~F.col(ok_col)).limit(1).count():
        raise PoisonRecordError("poison record under fail_closed policy")
    bad = "skipped" if policy == "log_and_continue" else "dlq"
    return decoded.withColumn("route", F.when(F.col(ok_col), F.lit("target")).otherwise(F.lit(bad)))


def log_lost(error: Exception) -> None:
    logging.getLogger(__name__).error("poison records were not stored: %r", error)


def write_poison(decoded: DataFrame, policy: str, write_dlq, ok_col: str = "ok",
                 report: Callable[[Exception], None] = log_lost) -> DataFrame:
    """Route, send poison to the dead-letter writer when the policy says so, return the good rows.

    A failed dead-letter write is fatal under `dlq_and_fail_closed`; under
    `dlq_and_continue` it goes to `report`, which logs it as an error by default.
    """
    routed = route(decoded, policy, ok_col)
    if policy in ("dlq_and_continue", "dlq_and_fail_closed"):
        try:
            write_dlq(routed.filter(F.col("route") == "dlq"))
        except Exception as e:
            if policy == "dlq_and_fail_closed":
                raise
            report(e)
    return routed.filter(F.col("route") == "target")


def quarantine(decoded: DataFrame, batch_cols: list[str], ok_col: str = "ok") -> DataFrame:
    """One failing record rejects its whole batch: adds `quarantined`."""
    w = Window.partitionBy(*batch_cols)
    return decoded.withColumn("quarantined", F.max((~F.col(ok_col)).cast("int")).over(w) == 1)


def store_poison(decoded: DataFrame, table: DeadLetterTable, pipeline_id: str, source: str,
                 policy: str = "dlq_and_continue", ok_col: str = "ok") -> DataFrame:
    """`write_poison` into a dead-letter table, as records of failed decoding; returns the good rows."""
    return write_poison(decoded, policy, lambda bad: table.append(to_dlq_records(bad, pipeline_id, "deserialize", source)),
                        ok_col)


def value_encoding(value):
    text = value.cast("string")
    clean = F.is_valid_utf8(text) & (F.instr(text, "\u0000") == 0)
    enc = F.when(value.isNull(), F.lit(None).cast("string")).when(clean, "utf-8").otherwise("base64")
    data = F.when(value.isNull(), F.lit(None).cast("string")).when(clean, text).otherwise(fr.std_base64(value))
    return enc, data


def to_dlq_records(poison: DataFrame, pipeline_id: str, stage: str | Column, source: str) -> DataFrame:
    """Dead-letter rows with coordinates, checkpoint and a safe encoding of the raw value."""
    enc, data = value_encoding(F.col("value"))
    return poison.select(
        fr.delivery_key(F.col("topic"), F.col("partition"), F.col("offset")).alias("delivery_key"),
        F.lit(pipeline_id).alias("pipeline_id"),
        F.lit(stage).alias("stage"),
        F.lit(source).alias("source"),
        F.col("offset").alias("checkpoint_offset"),
        enc.alias("value_encoding"),
        data.alias("value_data"),
        F.lit(0).alias("attempt"),
        F.col("timestamp").alias("created_at"),
        F.col("error_type"),
        F.col("error_message"),
    )
