"""Dead-letter jobs: changelog decoding, compaction, replay, acknowledgement,
backlog, redaction, encryption and idempotent storage.

The changelog is scanned up to its high-water mark (the whole table read at
start) and compacted with one aggregation on the storage key. Replays and
acknowledgements append events to the changelog rather than editing it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json_values as jv
from ..operators import dlq
from ..operators.ranking import global_position, time_bucket
from ..operators.redaction import redact_json
from ..sinks.dead_letter import DeadLetterTable
from ..sources.log import read_table_stream
from ..streaming.runner import drain
from ..streaming.workspace import job_dir
from .customers import table

EVENT_ORDER = ("timestamp", "partition", "offset")


def _order():
    return [F.col(c) for c in EVENT_ORDER]


def read_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table(sf_dir, "dlq_changelog"))


def decoded_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dlq.decode_changelog(read_changelog(spark, sf_dir))


def dlq_changelog_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """put and delete events with routing fields; bare legacy records are puts."""
    ev = decoded_changelog(spark, sf_dir)
    return ev.select("partition", "offset", "op", "storage_key", "legacy",
                     F.when(F.col("op").isNotNull(), F.col("pipeline_id")).alias("pipeline_id"),
                     F.when(F.col("op").isNotNull(), F.col("stage")).alias("stage"),
                     "attempt", "max_attempts",
                     F.when(F.col("op").isNotNull(), F.col("encrypted")).alias("encrypted"))


def compacted(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dlq.compact(decoded_changelog(spark, sf_dir))


def dlq_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surviving storage keys ordered by their last event."""
    live = compacted(spark, sf_dir)
    return live.select("storage_key", F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset"),
                       "attempt", "pipeline_id", "stage", "position")


def compaction_counts(spark: SparkSession, sf_dir: str) -> dict:
    ev = decoded_changelog(spark, sf_dir)
    return dlq.changelog_counts(ev, dlq.compact(ev))


def dlq_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records stored by key: first and last write sequence, fields of the last put."""
    puts = decoded_changelog(spark, sf_dir).filter((F.col("op") == "put") & ~F.col("legacy"))
    seq = global_position(puts, _order(), time_bucket(F.col("timestamp")), name="seq")
    out = seq.groupBy("storage_key").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct("attempt", F.col("header_pipeline_id").alias("pipeline_id"),
                          F.col("header_stage").alias("stage")), "seq").alias("last"),
    )
    return out.select("storage_key", "first_seq", "last_seq", "last.attempt", "last.pipeline_id", "last.stage")


def dlq_replayable(spark: SparkSession, sf_dir: str, pipeline_id: str = "crm-to-sql", stage: str = "transform",
                   limit: int = 50) -> DataFrame:
    """Replay candidates of a SQL dead-letter store in stored order, budget applied after the limit."""
    rows = spark.read.parquet(table(sf_dir, "dlq_rows")).dropDuplicates()
    order = [F.col("created_at"), F.col("run_id"), F.col("error_message")]
    out = dlq.select_for_replay(rows, order, pipeline_id, stage, limit)
    return out.select("position", "run_id", "error_message", "created_at", "attempt", "max_attempts")


def _replay(live: DataFrame, selected_filter, changelog_out: str | None = None) -> DataFrame:
    picked = live.withColumn("replayed", F.coalesce(selected_filter, F.lit(False)))
    out = picked.withColumn("attempt", F.when(F.col("replayed"), F.col("attempt") + 1).otherwise(F.col("attempt")))
    if changelog_out:
        puts = out.filter("replayed").select(
            F.col("storage_key").alias("key"),
            dlq.envelope_json("put", F.col("storage_key"),
                              dlq.with_attempt(F.col("payload"), F.col("attempt"))).alias("value"),
            dlq.routing_headers("put", F.col("pipeline_id"), F.col("stage")).alias("headers"))
        puts.write.mode("append").parquet(changelog_out)
    return out


def dlq_replay(spark: SparkSession, sf_dir: str, pipeline_id: str = "orders-mirror") -> DataFrame:
    """Live records of one pipeline with budget left get one more attempt and a new put."""
    live = compacted(spark, sf_dir)
    sel = (F.col("pipeline_id") == pipeline_id) & dlq.replayable(live)
    out = _replay(live, sel, f"{job_dir(spark, 'dlq-replay')}/appended")
    return out.select("storage_key", "attempt", "replayed")


def dlq_acknowledge(spark: SparkSession, sf_dir: str, stage: str = "sink") -> DataFrame:
    """Handled records (one stage) get tombstones; the compacted state keeps the rest."""
    log = read_changelog(spark, sf_dir)
    live = dlq.compact(dlq.decode_changelog(log))
    handled = live.filter(F.col("stage") == stage)
    top = log.agg(F.max("offset").alias("o")).first().o or 0
    tombs = handled.select(
        "partition",
        (F.lit(top) + F.row_number().over(Window.partitionBy("partition").orderBy("storage_key")))
        .cast("bigint").alias("offset"),
        F.col("storage_key").alias("key"),
        dlq.envelope_json("delete", F.col("storage_key")).alias("value"),
        dlq.routing_headers("delete", F.col("pipeline_id"), F.col("stage")).alias("headers"),
        F.current_timestamp().alias("timestamp"),
    )
    path = f"{job_dir(spark, 'dlq-ack')}/changelog"
    log.unionByName(tombs).write.parquet(path)
    after = dlq.compact(dlq.decode_changelog(spark.read.parquet(path)))
    return after.select("storage_key", "pipeline_id", "stage")


def dlq_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backlog counts per pipeline of live records, plus a total row."""
    ev = decoded_changelog(spark, sf_dir)
    live = dlq.compact(ev)
    per_pipe_ev = ev.filter(F.col("op").isNotNull()).groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("op") == "put").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    )
    per_pipe_live = live.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(dlq.replayable(live)).alias("replayable"),
    )
    total_live = live.agg(F.count(F.lit(1)).alias("live"))
    rows = per_pipe_live.filter(F.col("pipeline_id").isNotNull()).join(per_pipe_ev, "pipeline_id", "left")
    total = ev.filter(F.col("op").isNotNull()).agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("op") == "put").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    ).crossJoin(live.agg(F.count(F.lit(1)).alias("matched"), F.count_if(dlq.replayable(live)).alias("replayable")))
    total = total.withColumn("pipeline_id", F.lit(None).cast("string"))
    both = rows.unionByName(total).crossJoin(F.broadcast(total_live))
    return both.select("pipeline_id", "scanned", "upserts", "deletes", "live", "matched", "replayable",
                       (F.col("matched") - F.col("replayable")).alias("exhausted"))


def dlq_replay_run(spark: SparkSession, sf_dir: str, pipeline_id: str = "crm-to-sql", limit: int = 100) -> DataFrame:
    """Scan, compact, decrypt, pick the first replayable records of a pipeline and re-put them."""
    live = compacted(spark, sf_dir)
    clear = live.withColumn("_plain", F.when(F.col("encrypted"), jv.parse(dlq.reverse_cipher_decrypt(
        F.variant_get(F.col("payload"), "$.payload_ciphertext", "string")))))
    clear = clear.withColumns({
        "attempt": F.coalesce(F.col("attempt"), F.variant_get(F.col("_plain"), "$.attempt", "int")),
        "max_attempts": F.when(F.col("max_attempts").isNotNull() | F.col("_plain").isNull(), F.col("max_attempts"))
                         .otherwise(F.try_variant_get(F.col("_plain"), "$.max_attempts", "int")),
    })
    sel = dlq.select_for_replay(clear, _order(), pipeline_id=pipeline_id, limit=limit)
    out = sel.withColumn("new_attempt", F.col("attempt") + 1)
    path = f"{job_dir(spark, 'dlq-replay-run')}/appended"
    out.select(F.col("storage_key").alias("key"),
               dlq.envelope_json("put", F.col("storage_key"), dlq.with_attempt(
                   F.col("payload"), F.col("new_attempt"))).alias("value"),
               dlq.routing_headers("put", F.col("pipeline_id"), F.col("stage")).alias("headers")) \
        .write.mode("append").parquet(path)
    return spark.read.parquet(path).select(F.col("key").alias("storage_key")).join(
        out.select("storage_key", "attempt", "new_attempt"), "storage_key")


# ---------------------------------------------------------------- SQL-store rows

def read_dlq_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table(sf_dir, "dlq_rows"))


def redact_rows(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return rows.withColumns({c: redact_json(F.col(c), spark) for c in dlq.JSON_FIELDS})


def redact_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dead-letter rows with sensitive keys and headers redacted at any depth."""
    out = redact_rows(read_dlq_rows(spark, sf_dir))
    return out.select("pipeline_id", "run_id", "created_at", "record", "original_record", "processed_record", "details")


def encrypt_payloads(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """Rows with the sorted-key record encrypted (AES-256-GCM) and clear JSON blanked."""
    key = key or os.urandom(32)
    out = dlq.encrypt_records(read_dlq_rows(spark, sf_dir), F.unhex(F.lit(key.hex())))
    return out.select("pipeline_id", "stage", "created_at", "attempt", "payload_encoding", "payload_algorithm",
                      "payload_key_id", "payload_ciphertext", "record", "details")


def hashed_redacted(rows: DataFrame) -> DataFrame:
    red = redact_rows(rows)
    return red.withColumn("record_hash", dlq.record_hash(red))


def append_redacted(rows: DataFrame, store: DeadLetterTable) -> dict:
    """Redact dead letters and store those not there yet; returns the numbers of inserted and repeated rows."""
    return store.append(hashed_redacted(rows))


def dlq_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct redacted records with their content hash and number of copies, stored once."""
    rows = read_dlq_rows(spark, sf_dir)
    store = DeadLetterTable(spark, f"{job_dir(spark, 'dlq-append')}/store", "record_hash")
    append_redacted(rows, store)
    copies = hashed_redacted(rows).groupBy("record_hash").agg(F.count(F.lit(1)).alias("copies"))
    return store.read().join(copies, "record_hash").select(
        "record_hash", "pipeline_id", "run_id", "stage", "error_type", "created_at", "attempt", "copies")


def redact_and_store_dlq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streaming dead-letter sink: redact, dedup on the content hash, append durably."""
    work = job_dir(spark, "dlq-sink")
    store = DeadLetterTable(spark, f"{work}/store", "record_hash")
    schema = read_dlq_rows(spark, sf_dir).schema
    stream = read_table_stream(spark, table(sf_dir, "dlq_rows"), schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        append_redacted(batch, store)

    drain(stream, process, f"{work}/checkpoint")
    return store.read().select("pipeline_id", "stage", "error_type", "created_at", "attempt", "record")
