"""Runs over a dead-letter changelog that append to it: processing dead letters again, and replaying with acknowledgement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json_values as jv
from ..operators import dlq
from ..sinks.keyed_table import KeyedTable
from ..sources.existing import read_if_there
from ..streaming.workspace import job_dir
from .customers import table


class Changelog:
    """A changelog table together with the events that runs appended to it."""

    def __init__(self, spark: SparkSession, path: str, added_path: str):
        self.spark, self.path, self.added_path = spark, path, added_path

    def read(self) -> DataFrame:
        log = self.spark.read.parquet(self.path).select("partition", "offset", "key", "value", "headers", "timestamp")
        added = read_if_there(self.spark, self.added_path)
        return log if added is None else log.unionByName(added)

    def live(self) -> DataFrame:
        """The last record of each key that was not deleted, with `opened`: its content, deciphered if need be."""
        live = dlq.compact(dlq.decode_changelog(self.read()))
        clear = jv.parse(dlq.reverse_cipher_decrypt(F.try_variant_get("payload", "$.payload_ciphertext", "string")))
        live = live.withColumn("opened", F.when(F.col("encrypted"), clear).otherwise(F.col("payload")))
        return live.withColumns({n: F.coalesce(F.col(n), F.try_variant_get("opened", f"$.{n}", "int")) for n in ("attempt", "max_attempts")})

    def append(self, events: DataFrame, op: str) -> None:
        """Append one event per row of `events(partition, storage_key, pipeline_id, stage, value)` after its partition's last offset."""
        last = self.read().groupBy("partition").agg(F.max("offset").alias("last"))
        place = F.row_number().over(Window.partitionBy("partition").orderBy("storage_key"))
        (events.withColumn("place", place).join(F.broadcast(last), "partition")  # one row per partition of the topic
         .select("partition", (F.col("last") + F.col("place")).alias("offset"), F.col("storage_key").alias("key"), "value",
                 dlq.routing_headers(op, F.col("pipeline_id"), F.col("stage")).alias("headers"), F.current_timestamp().alias("timestamp"))
         .write.mode("append").parquet(self.added_path))


def put_again() -> Column:
    """A put of the whole record with one more attempt."""
    return dlq.envelope_json("put", F.col("storage_key"), dlq.with_attempt(F.col("payload"), F.col("attempt") + 1))


def redrive(log: Changelog, target: KeyedTable, outcomes_path: str) -> dict:
    """Process every live dead letter again; returns how many were delivered, failed and exhausted.

    Records with a usable name are delivered to `target` and only then removed
    from the changelog; the others count one more attempt. Those without any
    attempt left stay as they are. The outcomes are kept at `outcomes_path`.
    """
    name = F.try_variant_get("opened", "$.record.name", "string")
    usable = (jv.kind(F.col("opened"), "$.record.name") == "string") & (name != "reject-me")
    live = log.live()
    outcome = F.when(~dlq.replayable(live), "exhausted").when(usable, "delivered").otherwise("failed")
    live = live.withColumn("outcome", outcome)
    (live.select("partition", "storage_key", "pipeline_id", "stage", "outcome",
                 (F.col("attempt") + F.when(F.col("outcome") == "failed", 1).otherwise(0)).alias("attempt"),
                 F.when(F.col("outcome") == "delivered", F.upper(name)).alias("display_name"),
                 F.when(F.col("outcome") == "failed", put_again()).alias("value")).write.parquet(outcomes_path))
    done = log.spark.read.parquet(outcomes_path)
    delivered = done.filter("outcome = 'delivered'")
    target.upsert(delivered.select("storage_key", "display_name"))
    log.append(delivered.withColumn("value", dlq.envelope_json("delete", F.col("storage_key"))), "delete")
    log.append(done.filter("outcome = 'failed'"), "put")
    counts = {r.outcome: r["count"] for r in done.groupBy("outcome").count().collect()}
    return {name: counts.get(name, 0) for name in ("delivered", "failed", "exhausted")}


def dlq_redrive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of each dead letter that was live before the run."""
    work = job_dir(spark, "dlq-redrive")
    log = Changelog(spark, table(sf_dir, "dlq_changelog"), f"{work}/added")
    redrive(log, KeyedTable(spark, f"{work}/target", keys=["storage_key"]), f"{work}/outcomes")
    return spark.read.parquet(f"{work}/outcomes").select("storage_key", "outcome", "attempt", "display_name")


def replay_and_acknowledge(log: Changelog, pipeline_id: str, handled_path: str) -> int:
    """Put the live records of a pipeline that have attempts left once more, then delete them; returns how many there were."""
    live = log.live()
    (live.filter((F.col("pipeline_id") == pipeline_id) & dlq.replayable(live))
     .select("partition", "storage_key", "pipeline_id", "stage", put_again().alias("value")).write.parquet(handled_path))
    handled = log.spark.read.parquet(handled_path)
    count = handled.count()
    if count:
        log.append(handled, "put")
        log.append(handled.withColumn("value", dlq.envelope_json("delete", F.col("storage_key"))), "delete")
    return count


def dlq_replay_ack_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The live set after the records of one pipeline were replayed and acknowledged."""
    work = job_dir(spark, "dlq-roundtrip")
    log = Changelog(spark, table(sf_dir, "dlq_changelog"), f"{work}/added")
    replay_and_acknowledge(log, "orders-mirror", f"{work}/handled")
    return log.live().select("storage_key", "pipeline_id", "stage", "attempt", F.col("partition").alias("last_partition"),
                             F.col("offset").alias("last_offset"))
