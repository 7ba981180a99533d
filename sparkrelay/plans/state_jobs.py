"""Jobs over the key-value operation log: folded state, lookups, prefixes, sets, keyset reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..operators import state
from ..operators.kv import last_write_wins
from ..sources.cursors import read_after_keyset as keyset_read
from ..sources.identity import CheckpointStore, deliver_new
from ..streaming.workspace import job_dir
from .customers import table

STATE_AT = "2026-06-08T00:00:00Z"
FIRST_OPS = dt.datetime(2026, 6, 4, tzinfo=dt.timezone.utc)
LOOKUP_AT = "2026-06-04T12:00:00Z"
PREFIXES = ["session:", "lock:", "rate:acme-01:", "rate:borealis:", "cache:llm:"]


def read_ops(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table(sf_dir, "state_ops"))


def live_state(spark: SparkSession, sf_dir: str, at: str = STATE_AT) -> DataFrame:
    return state.live_at(state.fold_state(read_ops(spark, sf_dir)), fr.utc_instant(at))


def state_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys live at the end of the log after applying every operation in order."""
    return live_state(spark, sf_dir).select("key", "value", "expires_at", "last_op_id")


def state_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live value of every key at a given time from its latest set."""
    return state.lookup(read_ops(spark, sf_dir), fr.utc_instant(LOOKUP_AT))


def state_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live keys per prefix."""
    return state.count_prefixes(live_state(spark, sf_dir), PREFIXES)


def kv_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last set per key wins; expiry kept as written."""
    sets = read_ops(spark, sf_dir).filter(F.col("op") == "set")
    return last_write_wins(sets, "key", ["value", "expires_at"], ["issued_at", "op_id"])


def new_ops(ops: DataFrame, store: CheckpointStore, path: str) -> int:
    """Append the operations after the saved (issued_at, op_id), numbered in that order, to the table at `path`; returns how many."""
    def read(issued_at: dt.datetime, op_id: int) -> tuple[DataFrame, tuple | None]:
        rows, following = keyset_read(ops, ["issued_at", "op_id"], [F.lit(issued_at), F.lit(op_id)], bucket_col="issued_at")
        return rows.select("position", "op_id", "key", "op", "issued_at"), following

    return deliver_new(store, (FIRST_OPS, 0), read, lambda rows: rows.write.mode("append").parquet(path))


def read_after_keyset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Operations after the composite cursor (issued_at, op_id), numbered in cursor order."""
    work = job_dir(spark, "new-operations")
    store = CheckpointStore(spark, f"{work}/cursor", identity={"source": "state_ops", "cursor": ["issued_at", "op_id"]})
    found = new_ops(read_ops(spark, sf_dir), store, f"{work}/rows")
    empty = spark.createDataFrame([], "position long, op_id long, key string, op string, issued_at timestamp")
    return spark.read.parquet(f"{work}/rows") if found else empty
