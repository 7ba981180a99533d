"""Jobs over a field-map stream (`stream, message_id 'ms-seq', fields`).

Ids compare as (ms, seq) pairs of longs, never as text. A message can be
delivered several times (reclaims); every job collapses deliveries to one
message where the contract is per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..operators.kv import capped_lists, stream_append
from ..operators.rows import map_rows as apply_mapper
from ..sinks.dead_letter import DeadLetterTable
from ..sinks.keyed_table import KeyedTable, require_key_constraint
from ..sources.identity import CheckpointStore, deliver_new
from ..sources.log import read_table_stream
from ..streaming.runner import drain
from ..streaming.workspace import job_dir
from .customers import table

STREAM_SCHEMA = ("stream string, message_id string, fields map<string,string>, consumer string, "
                 "delivered_at timestamp, delivery_count int, outcome string")


def read_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table(sf_dir, "stream_reads"))


def with_id_parts(df: DataFrame) -> DataFrame:
    ms, seq = fr.stream_id_parts(F.col("message_id"))
    return df.withColumns({"id_ms": ms, "id_seq": seq})


def messages(deliveries: DataFrame) -> DataFrame:
    """One row per (stream, message_id); all deliveries of a message carry the same fields."""
    return with_id_parts(deliveries.dropDuplicates(["stream", "message_id"]))


def after_id(df: DataFrame, saved_id: str) -> DataFrame:
    """Rows whose id is greater than the saved id as an (ms, seq) pair."""
    ms, seq = (int(x) for x in saved_id.split("-"))
    return df.filter((F.col("id_ms") > ms) | ((F.col("id_ms") == ms) & (F.col("id_seq") > seq)))


def last_id(df: DataFrame) -> str | None:
    row = df.agg(F.max(F.struct("id_ms", "id_seq")).alias("m")).first().m
    return None if row is None else f"{row.id_ms}-{row.id_seq}"


def new_messages(deliveries: DataFrame, stream: str, store: CheckpointStore, start: str, path: str) -> int:
    """Append the messages of `stream` after the saved id to the table at `path`; returns how many."""
    def read(saved: str) -> tuple[DataFrame, tuple]:
        rows = after_id(messages(deliveries.filter(F.col("stream") == stream)), saved)
        return rows.select("message_id", "id_ms", "id_seq", F.col("fields")["value"].alias("value"),
                           F.col("fields")["tenant"].alias("tenant")), (last_id(rows) or saved,)

    return deliver_new(store, (start,), read, lambda rows: rows.write.mode("append").parquet(path))


def read_field_stream(spark: SparkSession, sf_dir: str, stream: str = "orders:events",
                      saved_id: str = "1780488000000-0") -> DataFrame:
    """Messages of one stream after a saved id, with their value and tenant fields."""
    work = job_dir(spark, "new-messages")
    store = CheckpointStore(spark, f"{work}/cursor", identity={"stream": stream})
    found = new_messages(read_deliveries(spark, sf_dir), stream, store, saved_id, f"{work}/rows")
    empty = spark.createDataFrame([], "message_id string, id_ms long, id_seq long, value string, tenant string")
    return spark.read.parquet(f"{work}/rows") if found else empty


def load_stream_to_table(spark: SparkSession, path: str, target_path: str, dlq_path: str, checkpoint: str,
                         *, conflict_key: str = "delivery_key", upsert: bool = True) -> KeyedTable:
    """Field stream into a table keyed on the stream delivery key; bad values to the DLQ."""
    if not upsert:
        raise ValueError("the stream load needs upsert mode")
    if conflict_key != "delivery_key":
        raise ValueError("the delivery key must be among the conflict keys")
    target = KeyedTable(spark, target_path, keys=["delivery_key"])
    require_key_constraint(target.keys, [conflict_key])
    dlq = DeadLetterTable(spark, dlq_path, "delivery_key")
    stream = read_table_stream(spark, path, STREAM_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        msgs = batch.dropDuplicates(["stream", "message_id"]).withColumns({
            "delivery_key": fr.delivery_key(F.col("stream"), F.col("message_id")),
            "value": fr.decimal_long(F.col("fields")["value"]),
            "tenant": F.col("fields")["tenant"],
        })
        bad = msgs.filter(F.col("value").isNull()).select(
            "delivery_key", "stream", "message_id", F.lit("stream-to-sql").alias("pipeline_id"),
            F.lit("deserialize").alias("stage"), F.lit("DeserializationError").alias("error_type"),
            F.lit("value field is not a base-10 integer").alias("error_message"),
            F.col("fields")["value"].alias("raw_value"), F.col("delivered_at").alias("created_at"))
        dlq.append(bad)
        good = msgs.filter(F.col("value").isNotNull()).select("delivery_key", "stream", "message_id", "value", "tenant")
        target.upsert(good)

    drain(stream, process, checkpoint)
    return target


def stream_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid field-stream messages upserted on the delivery key stream:message_id."""
    work = job_dir(spark, "stream-to-table")
    target = load_stream_to_table(spark, table(sf_dir, "stream_reads"), f"{work}/target", f"{work}/dlq",
                                  f"{work}/checkpoint")
    return target.read().select("delivery_key", "stream", "message_id", "value", "tenant")


def store_undecodable(spark: SparkSession, path: str, dlq_path: str, checkpoint: str) -> KeyedTable:
    """Field-stream messages whose value is no integer, each with its latest delivery, in a keyed dead-letter table."""
    latest = ["delivery_count", "delivered_at"]
    dlq = KeyedTable(spark, dlq_path, keys=["delivery_key"], order=latest)

    def process(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy("stream", "message_id").agg(F.max_by(
            F.struct("fields", "consumer", "delivery_count", "delivered_at"), F.struct(*latest)).alias("d"))
        raw = F.col("d.fields")["value"]
        dlq.upsert(last.filter(fr.decimal_long(raw).isNull()).select(
            fr.delivery_key(F.col("stream"), F.col("message_id")).alias("delivery_key"), "stream", "message_id",
            F.lit("stream-to-sql").alias("pipeline_id"), F.lit("deserialize").alias("stage"), raw.alias("raw_value"),
            "d.*"), keep_newer=True)

    drain(read_table_stream(spark, path, STREAM_SCHEMA), process, checkpoint)
    return dlq


def stream_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dead letters of the field stream, with the raw value and the coordinates of the latest delivery."""
    work = job_dir(spark, "stream-dead-letters")
    dlq = store_undecodable(spark, table(sf_dir, "stream_reads"), f"{work}/dlq", f"{work}/checkpoint")
    return dlq.read().select("delivery_key", "stream", "message_id", "stage", "raw_value", "consumer", "delivery_count",
                             "delivered_at")


def dedup_stream_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First delivery of each message passes; the seen set survives restarts."""
    work = job_dir(spark, "stream-dedup")
    seen = KeyedTable(spark, f"{work}/seen", keys=["stream", "message_id"])
    stream = read_table_stream(spark, table(sf_dir, "stream_reads"), STREAM_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("stream", "message_id", "consumer", "delivered_at", "delivery_count")
        seen.insert_ignore(rows, seq=["delivered_at", "delivery_count"])

    drain(stream, process, f"{work}/checkpoint")
    return seen.read().select("stream", "message_id", "consumer", "delivered_at")


def map_rows(spark: SparkSession, sf_dir: str, on_record_error: str = "skip") -> DataFrame:
    """A mapper that drops tenant-less messages and fails on non-integer values, errors skipped."""
    msgs = messages(read_deliveries(spark, sf_dir))
    value = fr.decimal_long(F.col("fields")["value"])
    out, _ = apply_mapper(
        msgs,
        drop=F.col("fields")["tenant"].isNull(),
        error=value.isNull(),
        outputs={"stream": F.col("stream"), "message_id": F.col("message_id"), "value": value,
                 "tenant": F.col("fields")["tenant"]},
        on_record_error=on_record_error,
    )
    return out


def _tenant_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return messages(read_deliveries(spark, sf_dir)).filter(F.col("fields")["tenant"].isNotNull())


def kv_capped_list(spark: SparkSession, sf_dir: str, maxlen: int = 10) -> DataFrame:
    """Newest message ids per tenant list, newest first."""
    msgs = _tenant_messages(spark, sf_dir).withColumn("kv_key", F.concat(F.lit("recent:"), F.col("fields")["tenant"]))
    kept = capped_lists(msgs, "kv_key", ["id_ms", "id_seq", "stream"], maxlen, "lpush", identity=["stream", "message_id"])
    return kept.select("kv_key", "position", "stream", "message_id")


def kv_stream_append(spark: SparkSession, sf_dir: str, maxlen: int = 50) -> DataFrame:
    """Per tenant audit stream of field maps, trimmed to the newest entries."""
    msgs = _tenant_messages(spark, sf_dir).withColumn("kv_key", F.concat(F.lit("audit:"), F.col("fields")["tenant"]))
    kept = stream_append(msgs, "kv_key", ["id_ms", "id_seq", "stream"], maxlen, identity=["stream", "message_id"])
    return kept.select("kv_key", "position", "message_id", F.col("fields")["value"].alias("value"))


def loop_failures(deliveries: DataFrame) -> DataFrame:
    """Per stream, how often reclaimed messages failed again: deliveries, messages and the last of them.

    A failure of the first delivery is no loop; acknowledged and pending
    deliveries are none either, whatever happens to their message later.
    """
    failed = with_id_parts(deliveries.filter((F.col("delivery_count") >= 2) & (F.col("outcome") == "failed"))
                           .dropDuplicates(["stream", "message_id", "delivery_count"]))
    return failed.groupBy("stream").agg(
        F.count("*").alias("at_risk_deliveries"), F.countDistinct("message_id").alias("at_risk_messages"),
        F.max_by("message_id", F.struct("delivered_at", "id_ms", "id_seq")).alias("last_message_id"))


def poison_loop_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streams whose reclaimed messages keep failing."""
    return loop_failures(read_deliveries(spark, sf_dir))
