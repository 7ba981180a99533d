"""Batch jobs over the customer topic and the whole log: framing, decoding,
poison routing, envelopes, schema checks and delivery counts.

Every job reads the log table, collapses redeliveries on (topic, partition,
offset) and works per record with JVM-side expressions; the registry is a
bounded snapshot turned into literal lookups, so no job joins against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..functions import json_values as jv
from ..operators import schema_ops
from ..operators.messages import decode_json_messages
from ..operators.typed_rows import Field, typed_rows
from ..operators.poison import quarantine, route, store_poison, to_dlq_records
from ..sinks.dead_letter import DeadLetterTable
from ..sinks.evolving_table import EvolvingTable, exact_names
from ..sources.log import distinct_records, read_log
from ..streaming.workspace import job_dir
from .customers import (
    PAYLOAD_FIELDS, SUBJECT, TOPIC, customer_records, load_registry, table, with_payload,
)

# Minimal record contract of customer payloads used by the poison checks:
# an object with an integer id and a string name.
RECORD_CONTRACT = {"type": "object", "required": ["id", "name"],
                   "properties": {"id": {"type": "integer"}, "name": {"type": "string"}}}


def _records_with_payload(spark: SparkSession, sf_dir: str, contract: dict | None = None) -> DataFrame:
    registry = load_registry(spark, sf_dir)
    dec = decode_json_messages(customer_records(spark, sf_dir), registry, SUBJECT,
                               reader_schema=contract, fields=PAYLOAD_FIELDS)
    return with_payload(dec).withColumn("body_text", fr.utf8_text(fr.frame_body(F.col("value"))))


def _all_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return distinct_records(read_log(spark, table(sf_dir, "topic_log")))


def unframe_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schema id and body length of every framed value; unframed values flagged."""
    recs = _all_records(spark, sf_dir).filter(F.col("value").isNotNull())
    v = F.col("value")
    return recs.select(
        "topic", "partition", "offset",
        fr.framed(v).alias("framed"),
        fr.frame_schema_id(v).alias("schema_id"),
        F.when(fr.framed(v), F.octet_length(v) - 5).cast("int").alias("body_length"),
    )


def resolve_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writer schema of each framed record by id, and whether its subject fits the topic."""
    registry = load_registry(spark, sf_dir)
    recs = _all_records(spark, sf_dir).filter(fr.framed(F.col("value")))
    sid = fr.frame_schema_id(F.col("value"))
    out = recs.select("topic", "partition", "offset", sid.alias("schema_id"))
    out = out.withColumns({
        "subject": registry.subject_of(F.col("schema_id")),
        "version": registry.version_col(F.col("schema_id")),
        "schema_type": registry.type_of(F.col("schema_id")),
    })
    return out.withColumn("expected", F.coalesce(F.col("subject") == F.concat(F.col("topic"), F.lit("-value")), F.lit(False)))


def latest_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest registered schema per subject (greatest version)."""
    return load_registry(spark, sf_dir).latest()


def _dead_letters(spark: SparkSession, path: str | None) -> DeadLetterTable:
    return DeadLetterTable(spark, path or f"{job_dir(spark, 'customer-decode')}/dlq", "delivery_key")


def json_messages(spark: SparkSession, sf_dir: str, dlq_path: str | None = None) -> DataFrame:
    """Customer messages validated against the subject's version-2 reader schema; invalid ones are dead-lettered."""
    registry = load_registry(spark, sf_dir)
    reader_id = [i for i in registry.ids(SUBJECT, "JSON") if registry.version_of(i) == 2][0]
    reader = registry.json_schemas(SUBJECT)[reader_id]
    recs = customer_records(spark, sf_dir).filter(F.col("value").isNotNull())
    dec = with_payload(decode_json_messages(recs, registry, SUBJECT, reader_schema=reader, fields=PAYLOAD_FIELDS))
    store_poison(dec, _dead_letters(spark, dlq_path), "crm-decode", f"kafka:{TOPIC}")
    return dec.select(
        "delivery_key", "ok",
        F.col("p_id").alias("id"), F.col("p_customer_id").alias("customer_id"),
        F.col("p_name").alias("name"), F.col("p_tier").alias("tier"),
    )


def route_poison(spark: SparkSession, sf_dir: str, policy: str = "dlq_and_continue",
                 dlq_path: str | None = None) -> DataFrame:
    """Route of every customer record under a poison policy (target, dlq or skipped), once `dlq` rows are stored."""
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT)
    store_poison(dec, _dead_letters(spark, dlq_path), "crm-route", f"kafka:{TOPIC}", policy)
    return route(dec, policy).select("delivery_key", "route")


def quarantine_batch(spark: SparkSession, sf_dir: str, dlq_path: str | None = None) -> DataFrame:
    """Per partition and UTC hour, one poison record sends the whole batch to the dead-letter table."""
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT).withColumn("batch_hour", fr.utc_hour_start(F.col("timestamp")))
    found = quarantine(dec, ["partition", "batch_hour"])
    rejected = found.withColumns({
        "passes": ~F.col("quarantined"),
        "error_type": F.coalesce("error_type", F.lit("QuarantinedBatch")),
        "error_message": F.coalesce("error_message", F.lit("another record of the batch failed"))})
    store_poison(rejected, _dead_letters(spark, dlq_path), "crm-quarantine", f"kafka:{TOPIC}", ok_col="passes")
    return found.select("delivery_key", "partition", "batch_hour", "quarantined")


def to_dlq_records_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dead-letter records for poison customer messages."""
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT)
    return to_dlq_records(dec.filter(~F.col("ok")), "crm-to-sql", "deserialize", f"kafka:{TOPIC}")


def envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded payload paired with its log metadata."""
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT).filter(F.col("ok"))
    return dec.select(
        F.col("partition").alias("meta_partition"),
        F.col("offset").alias("meta_offset"),
        F.col("p_id").alias("payload_id"),
        F.col("p_name").alias("payload_name"),
        F.col("topic").alias("meta_topic"),
        F.col("key").alias("meta_key"),
        F.col("timestamp").alias("meta_timestamp"),
        fr.first_header_text(F.col("headers"), "tenant").alias("meta_tenant"),
        fr.header_count(F.col("headers")).cast("int").alias("meta_header_count"),
    )


def with_delivery_fields(df: DataFrame) -> DataFrame:
    """Add the delivery key and coordinates, keeping any value a mapper already set."""
    fields = {
        "delivery_key": fr.delivery_key(F.col("topic"), F.col("partition"), F.col("offset")),
    }
    out = df
    for name, expr in fields.items():
        out = out.withColumn(name, F.coalesce(F.col(name), expr) if name in df.columns else expr)
    return out


def delivery_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay-safe delivery key of every record, poison and tombstones included."""
    recs = _all_records(spark, sf_dir).select("topic", "partition", "offset")
    return with_delivery_fields(recs).select("delivery_key", "topic", "partition", "offset")


def require_uniform_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches (partition x UTC hour) whose rows all carry the first row's field set."""
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT).filter(F.col("ok"))
    dec = dec.withColumn("batch_hour", fr.utc_hour_start(F.col("timestamp")))
    return schema_ops.uniform_batches(dec, ["partition", "batch_hour"], "body_text", "offset") \
        .select("partition", "batch_hour", "row_count", "accepted")


CUSTOMER_TARGET_WRITABLE = ["customer_id", "name", "tenant", "email", "tier"]


def align_to_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of customer payloads to the customers table."""
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT).filter(F.col("ok"))
    out = schema_ops.align(dec, "body_text", conflict_keys=["customer_id"], required=["name", "tenant"],
                           writable=CUSTOMER_TARGET_WRITABLE)
    return out.select("delivery_key", "status", "dropped_columns", "drifted")


def load_by_day(payloads: DataFrame, table_: EvolvingTable, rejected: DeadLetterTable) -> None:
    """Append payloads (day, body_text) day by day, creating the table from the first day and widening it by the others."""
    votes: dict = {}
    for r in schema_ops.field_types(payloads, "body_text", "day").collect():  # as many rows as days have fields
        votes.setdefault(r.day, []).append(r)
    with exact_names(payloads.sparkSession):
        for r in payloads.groupBy("day").count().orderBy("day").collect():
            table_.widen([(v.field, *schema_ops.new_columns(v.types, v.non_null, r["count"])) for v in votes.get(r.day, [])])
            table_.append(payloads.filter(F.col("day") == F.lit(r.day)), "body_text", rejected)


def evolve_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer payloads loaded day by day into a table that grows with their fields; returns its columns."""
    work = job_dir(spark, "customer-evolution")
    needs_customer = [i for i, schema in load_registry(spark, sf_dir).json_schemas(SUBJECT).items() if "customer_id" in schema["required"]]
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT).filter(
        F.col("ok") & (~F.col("schema_id").isin(needs_customer) | F.col("p_customer_id").isNotNull()))
    dec.select(fr.utc_day(F.col("timestamp")).alias("day"), "body_text").write.partitionBy("day").parquet(f"{work}/payloads")
    customers = EvolvingTable(spark, work.rsplit("/", 1)[1].replace("-", "_"), f"{work}/customers", ["customer_id"])
    load_by_day(spark.read.parquet(f"{work}/payloads"), customers, DeadLetterTable(spark, f"{work}/rejected", "record_key"))
    with exact_names(spark):
        columns = customers.columns()
    return spark.createDataFrame(columns, "column_name string, data_type string, nullable boolean")


CUSTOMER_FIELDS = (
    Field("id", "INT64", "REQUIRED"), Field("customer_id", "INT64"), Field("name", "STRING", "REQUIRED"),
    Field("tenant", "STRING"), Field("email", "STRING"), Field("tier", "STRING"))


def coerce_to_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict typing of customer bodies; every failing field listed."""
    recs = customer_records(spark, sf_dir)
    text = fr.utf8_text(fr.frame_body(F.col("value")))
    rows = recs.withColumn("body_text", text).filter(jv.kind(jv.parse(F.col("body_text"))) == "object")
    rows = rows.withColumn("delivery_key", fr.delivery_key(F.col("topic"), F.col("partition"), F.col("offset")))
    return typed_rows(rows.select("delivery_key", "body_text"), "body_text", CUSTOMER_FIELDS).select("delivery_key", "ok", "error_fields")


def kv_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key-value pairs of decoded records: key from redis_key or the message key."""
    dec = _records_with_payload(spark, sf_dir, RECORD_CONTRACT).filter(F.col("ok"))
    from ..operators.kv import project_kv
    out = project_kv(dec, "body_text", F.col("key"))
    return out.select("delivery_key", "kv_key", "kv_value")


def delivery_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic: deliveries, distinct records, redeliveries, tombstones, unframed, unknown schema."""
    registry = load_registry(spark, sf_dir)
    log = read_log(spark, table(sf_dir, "topic_log"))
    per_record = log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.first("value").alias("value"))
    v = F.col("value")
    subject = registry.subject_of(fr.frame_schema_id(v))
    unknown = fr.framed(v) & (subject.isNull() | (subject != F.concat(F.col("topic"), F.lit("-value"))))
    out = per_record.groupBy("topic").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(v.isNull()).alias("tombstones"),
        F.count_if(v.isNotNull() & ~fr.framed(v)).alias("unframed"),
        F.count_if(unknown).alias("unknown_schema"),
    )
    return out.select("topic", "deliveries", "records", (F.col("deliveries") - F.col("records")).alias("redeliveries"),
                      "tombstones", "unframed", "unknown_schema")


def offset_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last processed offset per partition and the commit position after it."""
    log = read_log(spark, table(sf_dir, "topic_log"))
    return log.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset")) \
        .withColumn("commit_offset", F.col("last_offset") + 1)
