"""Keyed state with expiry folded from an operation log.

Ops per key, in (issued_at, op_id) order: `set` (an already expired set
deletes), `set_if_absent`, `compare_and_set` (value and expiry must match; an
expected null value means set-if-absent) and `delete`. `set` and `delete` do
not depend on the prior state, so only ops from each key's last such op on
can change the outcome; that pruning runs in the JVM before the ordered fold.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .folds import sorted_fold

ORDER = ["issued_at", "op_id"]


def _live(state, t) -> bool:
    return state is not None and (state["expires_at"] is None or t < state["expires_at"])


def _nat(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NaT else x


def _step(state, row):
    op = row["op"]
    t = row["issued_at"]
    exp = _nat(row["expires_at"])
    new = {"value": row["value"], "expires_at": exp, "op_id": row["op_id"]}
    if op == "delete":
        return None, None
    if op == "set":
        if exp is not None and exp <= t:
            return None, None
        return new, None
    if op == "set_if_absent" or (op == "compare_and_set" and row["expected_value"] is None):
        if _live(state, t) or (exp is not None and exp <= t):
            return state, None
        return new, None
    if op == "compare_and_set":
        want_exp = _nat(row["expected_expires_at"])
        if _live(state, t) and state["value"] == row["expected_value"] and state["expires_at"] == want_exp:
            if exp is not None and exp <= t:
                return None, None
            return new, None
        return state, None
    return state, None


def relevant_ops(ops: DataFrame) -> DataFrame:
    """Ops at or after each key's last unconditional op (set or delete)."""
    w = Window.partitionBy("key")
    uncond = F.when(F.col("op").isin("set", "delete"), F.struct(*ORDER))
    last = ops.withColumn("_reset", F.max(uncond).over(w))
    return last.filter(F.col("_reset").isNull() | (F.struct(*ORDER) >= F.col("_reset"))).drop("_reset")


def fold_state(ops: DataFrame) -> DataFrame:
    """Final entry per key: (key, value, expires_at, last_op_id); absent keys give no row."""
    def emit(key, state):
        if state is None:
            return None
        return (key[0], state["value"], state["expires_at"], state["op_id"])

    cols = ["op", "op_id", "value", "expected_value", "expected_expires_at", "expires_at", "issued_at"]
    return sorted_fold(relevant_ops(ops), ["key"], ORDER, _step, lambda: None, emit,
                       "key string, value string, expires_at timestamp, last_op_id bigint",
                       per_row=False, columns=cols)


def live_at(state: DataFrame, now) -> DataFrame:
    """Entries alive at `now` (dead from their expiry instant on)."""
    return state.filter(F.col("expires_at").isNull() | (now < F.col("expires_at")))


def lookup(ops: DataFrame, now) -> DataFrame:
    """Live value per key from the latest `set` issued at or before `now`."""
    sets = ops.filter((F.col("op") == "set") & (F.col("issued_at") <= now))
    latest = sets.groupBy("key").agg(F.max_by(F.struct("value", "expires_at"), F.struct(*ORDER)).alias("s"))
    keys = ops.select("key").distinct()
    out = keys.join(latest, "key", "left")
    alive = F.col("s").isNotNull() & (F.col("s.expires_at").isNull() | (now < F.col("s.expires_at")))
    value = F.when(alive, F.col("s.value"))
    return out.select("key", value.alias("value"), value.isNotNull().alias("found"))


def count_prefixes(live: DataFrame, prefixes: list[str]) -> DataFrame:
    """Live keys under each literal, case-sensitive prefix (all prefixes in one pass)."""
    counts = live.agg(*[F.count_if(F.col("key").startswith(p)).alias(f"p{i}") for i, p in enumerate(prefixes)]).first()
    spark = live.sparkSession
    return spark.createDataFrame([(p, int(counts[f"p{i}"])) for i, p in enumerate(prefixes)], "prefix string, live_keys bigint")


def delete_prefix(live: DataFrame, prefix: str) -> DataFrame:
    return live.filter(~F.col("key").startswith(prefix))
