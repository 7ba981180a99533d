"""Append-only dead-letter tables that are idempotent on a record key.

The target table and the dead-letter table of one micro-batch do not commit
together, so both must absorb a replay: rows whose key is already stored are
skipped (`left_anti`), and the batch itself is collapsed to one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrelay.sources.existing import read_if_there


class DeadLetterTable:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)

    def read(self) -> DataFrame | None:
        return read_if_there(self.spark, self.path)

    def append(self, records: DataFrame) -> dict:
        """Store records not yet present; returns inserted and repeated counts."""
        incoming = records.withColumn("_n", F.lit(1))
        batch = records.dropDuplicates(self.key)
        stored = self.read()
        if stored is not None:
            fresh = batch.join(stored.select(*self.key), self.key, "left_anti")
        else:
            fresh = batch
        fresh = fresh.persist()
        try:
            inserted = fresh.count()
            if inserted:
                fresh.write.mode("append").parquet(self.path)
        finally:
            fresh.unpersist()
        total = incoming.count()
        return {"inserted": inserted, "repeated": total - inserted}
