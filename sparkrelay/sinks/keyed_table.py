"""Keyed tables on Parquet with atomic version switches.

Each merge writes a complete new version directory and then appends one row to
the table's version log; readers take the latest logged version. A crash before
the log row leaves an unreferenced directory and the old version current, so
replacement is atomic and a retried batch simply writes another version. The
key is unique by construction (every merge collapses to one row per key).

On a lakehouse format the same merges map to `MERGE INTO`; the semantics here
(presence-aware partial updates, ordered last-wins, insert-ignore) are what
the merge statement has to express.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrelay.sources.existing import read_if_there


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] | None = None):
        if not keys:
            raise ValueError("a keyed table needs at least one key column")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order or [])

    # ------------------------------------------------------------ versions
    def _log(self) -> DataFrame | None:
        return read_if_there(self.spark, f"{self.path}/_versions")

    def current_version(self) -> tuple[int, str] | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max_by(F.struct("version", "dir"), "version").alias("v")).first().v
        return None if row is None else (row.version, row.dir)

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame | None:
        cur = self.current_version()
        if cur is None:
            return None
        return self.spark.read.parquet(cur[1])

    def create(self, schema: str | object) -> None:
        """Create an empty table if absent."""
        if not self.exists():
            self._commit(self.spark.createDataFrame([], schema))

    def _commit(self, df: DataFrame) -> None:
        cur = self.current_version()
        version = 1 if cur is None else cur[0] + 1
        target = f"{self.path}/v-{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        self.spark.createDataFrame([(version, target)], "version long, dir string") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the whole content (truncate and load)."""
        self._commit(df)

    # ------------------------------------------------------------ merges
    def _collapse(self, batch: DataFrame, order: Sequence[str], last: bool = True) -> DataFrame:
        """One row per key: the last (or first) by `order`.

        `max_by` is a partial aggregate, so a hot key is combined map-side
        before the shuffle instead of landing whole in one task.
        """
        others = [c for c in batch.columns if c not in self.keys]
        if not others:
            return batch.dropDuplicates(self.keys)
        pick = F.max_by if last else F.min_by
        ordering = F.struct(*[F.col(c) for c in order])
        agg = batch.groupBy(*self.keys).agg(pick(F.struct(*[F.col(c) for c in others]), ordering).alias("_row"))
        return agg.select(*self.keys, *[F.col("_row")[c].alias(c) for c in others])

    def upsert(self, batch: DataFrame, *, present: dict[str, str] | None = None,
               seq: Sequence[str] | None = None, keep_newer: bool = False) -> DataFrame:
        """Insert new keys; on conflict overwrite the non-key columns supplied.

        `present` maps a value column to a boolean column telling whether the row
        supplied it; absent columns keep the stored value (null for a new key),
        while a supplied null overwrites. `seq` orders rows inside the batch (the
        last row per key wins). With `keep_newer`, a stored row whose `order`
        columns are greater than the incoming row's is kept, which makes replays
        and out-of-order batches converge.
        """
        present = present or {}
        seq = list(seq or self.order)
        if seq:
            batch = self._collapse(batch, seq, last=True)
        flags = set(present.values())
        value_cols = [c for c in batch.columns if c not in self.keys and c not in flags]
        target = self.read()
        if target is None:
            merged = batch.select(*self.keys, *[
                (F.when(F.col(present[c]), F.col(c)) if c in present else F.col(c)).alias(c) for c in value_cols
            ])
            self._commit(merged)
            return merged
        b = batch.alias("b")
        t = target.alias("t")
        cond = [F.col(f"b.{k}") == F.col(f"t.{k}") for k in self.keys]
        joined = b.join(t, cond, "full_outer")
        in_batch = F.col(f"b.{self.keys[0]}").isNotNull()
        in_target = F.col(f"t.{self.keys[0]}").isNotNull()
        wins = in_batch
        if keep_newer and self.order:
            newer = F.struct(*[F.col(f"b.{c}") for c in self.order]) >= F.struct(*[F.col(f"t.{c}") for c in self.order])
            wins = in_batch & (~in_target | newer)
        out = [F.coalesce(F.col(f"b.{k}"), F.col(f"t.{k}")).alias(k) for k in self.keys]
        for c in value_cols:
            tcol = F.col(f"t.{c}") if c in target.columns else F.lit(None)
            take: Column = wins & F.col(f"b.{present[c]}") if c in present else wins
            out.append(F.when(take, F.col(f"b.{c}")).otherwise(tcol).alias(c))
        for c in target.columns:
            if c not in self.keys and c not in value_cols:
                out.append(F.col(f"t.{c}").alias(c))
        merged = joined.select(*out)
        self._commit(merged)
        return merged

    def insert_ignore(self, batch: DataFrame, seq: Sequence[str] | None = None) -> DataFrame:
        """Insert rows whose key is not stored yet; the first write wins."""
        seq = list(seq or self.order)
        if seq:
            batch = self._collapse(batch, seq, last=False)
        else:
            batch = batch.dropDuplicates(self.keys)
        target = self.read()
        if target is None:
            self._commit(batch)
            return batch
        fresh = batch.join(target.select(*self.keys), self.keys, "left_anti")
        merged = target.unionByName(fresh, allowMissingColumns=True)
        self._commit(merged)
        return merged


def require_key_constraint(table_keys: Sequence[str], conflict_key: Sequence[str]) -> None:
    """An upsert needs a unique constraint exactly on its conflict key."""
    if sorted(table_keys) != sorted(conflict_key):
        raise ValueError(f"no unique constraint exactly on {list(conflict_key)}; table is keyed on {list(table_keys)}")
