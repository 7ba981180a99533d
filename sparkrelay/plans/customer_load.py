"""Customer topic into a keyed table: decode, divert poison, transform, upsert.

`load_topic_to_table` is the streaming job (file or Kafka stream in,
`foreachBatch` out). Per micro-batch it decodes against the registry, writes
poison and transform failures to the dead-letter table, then upserts the
rest. Both sinks are idempotent, so a restart that replays a batch changes
nothing; Spark records progress only after the batch function returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..operators.failures import classify_decode_error
from ..operators.messages import decode_json_messages
from ..operators.poison import log_lost, to_dlq_records, write_poison
from ..sinks.dead_letter import DeadLetterTable
from ..sinks.keyed_table import KeyedTable, require_key_constraint
from ..sources.log import distinct_records, read_log, read_log_stream
from ..sources.registry import Registry
from ..streaming.runner import drain
from ..streaming.workspace import job_dir
from .customers import PAYLOAD_FIELDS, SUBJECT, TOPIC, customer_transform, table, with_payload

PIPELINE_ID = "crm-to-sql"
ORDER = ["_ts", "kafka_partition", "kafka_offset"]


@dataclass
class PoisonReport:
    """What a run did with the rows it could not load."""

    written: int = 0
    failed_writes: int = 0
    logged_only: int = 0
    failed_closed: int = 0

    def store(self, rows: DataFrame, policy: str, table: DeadLetterTable) -> DataFrame:
        """Apply the poison policy to decoded rows and count its effects; returns the rows to load."""
        bad = rows.filter(~F.col("loadable")).count()

        def lost(error: Exception) -> None:
            self.failed_writes += bad
            log_lost(error)

        def write(dead: DataFrame) -> None:
            self.written += table.append(_dlq_rows(dead))["inserted"]

        try:
            good = write_poison(rows, policy, write, ok_col="loadable", report=lost)
        except Exception:
            self.failed_closed += bad
            raise
        if policy == "log_and_continue":
            self.logged_only += bad
        return good


def _decode_and_split(batch: DataFrame, registry: Registry) -> DataFrame:
    records = distinct_records(batch)
    dec = customer_transform(with_payload(decode_json_messages(records, registry, SUBJECT, fields=PAYLOAD_FIELDS)))
    return dec.withColumns({
        "loadable": F.col("ok") & F.col("transform_error").isNull(),
        "stage": F.when(F.col("ok"), F.lit("transform")).otherwise(F.lit("deserialize")),
        "error_type": F.coalesce(F.col("error_type"), F.when(F.col("transform_error").isNotNull(), F.lit("TransformError"))),
        "error_message": F.coalesce(F.col("error_message"), F.col("transform_error")),
    })


def _dlq_rows(bad: DataFrame) -> DataFrame:
    return to_dlq_records(bad, PIPELINE_ID, F.col("stage"), f"kafka:{TOPIC}")


def load_topic_to_table(spark: SparkSession, log_path: str, registry_path: str, target_path: str,
                        dlq_path: str, checkpoint: str, *, conflict_key: str = "event_id",
                        policy: str = "dlq_and_continue", upsert: bool = True,
                        report: PoisonReport | None = None) -> KeyedTable:
    """Run the customer load until the stream is drained; returns the target table.

    `conflict_key` is `event_id` (one row per payload id; the latest message by
    timestamp, partition, offset wins) or `kafka_delivery_key` (one row per
    delivered message, so replays are no-ops by construction). `report` counts
    what became of rows that could not be loaded.
    """
    if conflict_key not in ("event_id", "kafka_delivery_key"):
        raise ValueError("conflict key must be event_id or kafka_delivery_key")
    if not upsert:
        raise ValueError("the topic load needs upsert mode so that a replay changes nothing")
    registry = Registry.load(spark, registry_path)
    target = KeyedTable(spark, target_path, keys=[conflict_key], order=ORDER)
    require_key_constraint(target.keys, [conflict_key])
    dlq = DeadLetterTable(spark, dlq_path, "delivery_key")
    report = report or PoisonReport()
    stream = read_log_stream(spark, log_path).filter(F.col("topic") == TOPIC)

    def process(batch: DataFrame, batch_id: int) -> None:
        dec = _decode_and_split(batch, registry).persist()
        try:
            _load(dec)
        finally:
            dec.unpersist()

    def _load(dec: DataFrame) -> None:
        good = report.store(dec, policy, dlq)
        rows = good.select(
            F.col("delivery_key").alias("kafka_delivery_key"),
            F.col("p_id").alias("event_id"),
            F.col("display_name"),
            F.col("tenant"),
            F.col("event_type"),
            F.col("topic").alias("kafka_topic"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("_ts"),
        )
        if conflict_key == "event_id":
            rows = rows.drop("kafka_delivery_key")
        target.upsert(rows, keep_newer=True)

    drain(stream, process, checkpoint, name=None)
    return target


def _run(spark: SparkSession, sf_dir: str, conflict_key: str) -> tuple[KeyedTable, str]:
    work = job_dir(spark, f"topic-load-{conflict_key}")
    target = load_topic_to_table(
        spark, table(sf_dir, "topic_log"), table(sf_dir, "registry"),
        f"{work}/target", f"{work}/dlq", f"{work}/checkpoint", conflict_key=conflict_key,
    )
    return target, work


def topic_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer events upserted on event_id; poison and rejects in the dead-letter table."""
    target, _ = _run(spark, sf_dir, "event_id")
    return target.read().select("event_id", "display_name", "tenant", "event_type",
                                "kafka_topic", "kafka_partition", "kafka_offset")


def topic_to_table_by_delivery_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer events upserted on the delivery key: one row per delivered message."""
    target, _ = _run(spark, sf_dir, "kafka_delivery_key")
    return target.read().select("kafka_delivery_key", "event_id", "display_name", "tenant", "event_type",
                                "kafka_partition", "kafka_offset")


def reconcile(received: DataFrame, target: DataFrame, dead: DataFrame) -> DataFrame:
    """What became of every received offset, per partition; an offset without a trace is an error.

    `received` has partition, offset and event_id, `target` the table loaded
    from it, `dead` the delivery keys of its dead letters.
    """
    final = target.select("event_id", F.struct("kafka_partition", "kafka_offset").alias("final"))
    traced = (received.withColumn("delivery_key", fr.delivery_key(F.lit(TOPIC), F.col("partition"), F.col("offset")))
              .join(dead.select("delivery_key", F.lit(True).alias("dead")), "delivery_key", "left")
              .join(final, "event_id", "left"))
    own = F.struct(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))
    fate = F.when(F.col("dead"), "dead_lettered").when(F.col("final") == own, "loaded").when(
        F.col("final").isNotNull(), "superseded").otherwise("lost")
    counts = traced.withColumn("fate", fate).groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("received"),
        *[F.count_if(F.col("fate") == name).alias(name) for name in ("loaded", "superseded", "dead_lettered", "lost")])
    return counts.select(
        "partition", "first_offset", "last_offset",
        F.when(F.col("lost") == 0, F.col("received")).otherwise(
            F.raise_error(F.format_string("partition %d: %d offsets left no trace", "partition", "lost"))).alias("received"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("received")).alias("missing"),
        "loaded", "superseded", "dead_lettered")


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs the customer load, then accounts for every offset of the topic from the written tables."""
    target, work = _run(spark, sf_dir, "event_id")
    log = read_log(spark, table(sf_dir, "topic_log")).filter(F.col("topic") == TOPIC)
    received = _decode_and_split(log, Registry.load(spark, table(sf_dir, "registry"))).select(
        "partition", "offset", F.col("p_id").alias("event_id"))
    dead = DeadLetterTable(spark, f"{work}/dlq", "delivery_key").read()
    return reconcile(received, target.read(), spark.createDataFrame([], "delivery_key string") if dead is None else dead)


def customer_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dead letters of the customer load, each with its class and how many share it.

    Rows that decoded but were refused by the transform have no class.
    """
    _, work = _run(spark, sf_dir, "event_id")
    dead = DeadLetterTable(spark, f"{work}/dlq", "delivery_key").read()
    if dead is None:
        return spark.createDataFrame([], "delivery_key string, stage string, classification string, policy string, class_count long")
    found = F.when(F.col("stage") == "deserialize", classify_decode_error(F.col("error_type"), F.col("error_message")))
    dead = dead.select("delivery_key", "stage", found.alias("classification"))
    counts = dead.groupBy(F.col("stage").alias("s"), F.col("classification").alias("c")).agg(F.count("*").alias("class_count"))
    same = (F.col("stage") == F.col("s")) & F.col("classification").eqNullSafe(F.col("c"))
    return dead.join(F.broadcast(counts), same).select(  # one row per stage and class
        "delivery_key", "stage", "classification", F.lit("dlq_and_continue").alias("policy"), "class_count")
