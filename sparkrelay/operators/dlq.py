"""Dead-letter data as tables: changelog envelopes, compaction, replay selection,
acknowledgement, backlog counts, content hashing and payload encryption.

A changelog value is `{"op":"put","storage_key":K,"payload":RECORD}`,
`{"op":"delete","storage_key":K}` or a bare legacy RECORD (a put keyed by the
SHA-256 of its bytes). Compaction is one aggregation on the storage key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..functions import json_values as jv
from ..functions.columns import materialize
from .ranking import global_position, time_bucket

RECORD_FIELDS = (
    "pipeline_id", "run_id", "stage", "error_type", "error_message", "record", "original_record",
    "processed_record", "source", "checkpoint", "details", "middleware", "sink", "created_at", "attempt",
    "max_attempts",
)
JSON_FIELDS = ("record", "original_record", "processed_record", "checkpoint", "details")
EVENT_ORDER = ("timestamp", "partition", "offset")


def _payload_get(payload: Column, name: str, sql_type: str, want: str) -> Column:
    path = jv.field_path(name)
    return F.when(jv.kind(payload, path) == want, F.variant_get(payload, path, sql_type))


def with_attempt(payload: Column, attempt: Column) -> Column:
    """The stored record (VARIANT) with another attempt count and every other field as it was."""
    others = F.map_filter(payload.cast("map<string,variant>"), lambda name, _: name != "attempt")
    return F.to_variant_object(F.map_concat(others, F.create_map(F.lit("attempt"), attempt.cast("variant"))))


def decode_changelog(log: DataFrame) -> DataFrame:
    """One event per changelog record: op, storage_key, legacy, routing fields, attempt, encrypted.

    Adds `payload` (VARIANT of the stored record, null for deletes). Values that
    are not JSON objects get a null op.
    """
    df = materialize(log, _doc=jv.parse(fr.utf8_text(F.col("value"))))
    doc = F.col("_doc")
    root = jv.kind(doc)
    op = _payload_get(doc, "op", "string", "string")
    key = _payload_get(doc, "storage_key", "string", "string")
    is_obj = root == "object"
    envelope = is_obj & op.isin("put", "delete") & key.isNotNull()
    legacy = is_obj & F.variant_get(doc, "$.op", "variant").isNull()
    df = df.withColumns({
        "op": F.when(envelope, op).when(legacy, F.lit("put")),
        "storage_key": F.when(envelope, key).when(legacy, F.sha2(F.col("value"), 256)),
        "legacy": F.when(envelope | legacy, legacy),
    })
    df = materialize(df, payload=F.when(F.col("op") == "put",
                                        F.when(F.col("legacy"), doc).otherwise(F.variant_get(doc, "$.payload", "variant"))))
    p = F.col("payload")
    return df.withColumns({
        "pipeline_id": F.coalesce(_payload_get(p, "pipeline_id", "string", "string"),
                                  fr.first_header_text(F.col("headers"), "pipeline_id")),
        "stage": F.coalesce(_payload_get(p, "stage", "string", "string"),
                            fr.first_header_text(F.col("headers"), "stage")),
        "attempt": _payload_get(p, "attempt", "int", "integer"),
        "max_attempts": _payload_get(p, "max_attempts", "int", "integer"),
        "encrypted": F.coalesce(jv.kind(p, "$.payload_ciphertext").isNotNull(), F.lit(False)),
        "header_pipeline_id": fr.first_header_text(F.col("headers"), "pipeline_id"),
        "header_stage": fr.first_header_text(F.col("headers"), "stage"),
    }).drop("_doc")


def compact(events: DataFrame) -> DataFrame:
    """Surviving keys: the event with the greatest (partition, offset) per key wins; deletes remove.

    `max_by` is a partial aggregate, so a key rewritten very often is combined
    map-side. Adds `position`, the rank of each survivor's last event by
    (timestamp, partition, offset).
    """
    ev = events.filter(F.col("op").isNotNull())
    cols = [c for c in ev.columns if c != "storage_key"]
    last = ev.groupBy("storage_key").agg(F.max_by(F.struct(*cols), F.struct("partition", "offset")).alias("e"))
    live = last.filter(F.col("e.op") == "put").select("storage_key", *[F.col(f"e.{c}").alias(c) for c in cols])
    order = [F.col(c) for c in EVENT_ORDER]
    return global_position(live, order, time_bucket(F.col("timestamp")))


def changelog_counts(events: DataFrame, live: DataFrame) -> dict:
    c = events.agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("op") == "put").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    ).first().asDict()
    c["live"] = live.count()
    return c


def replayable(records: DataFrame) -> Column:
    """Retry budget left: max_attempts null (unlimited) or attempt below it."""
    return F.col("max_attempts").isNull() | (F.col("attempt") < F.col("max_attempts"))


def select_for_replay(records: DataFrame, order: list[Column], pipeline_id: str | None = None,
                      stage: str | None = None, limit: int | None = None) -> DataFrame:
    """Filter by pipeline and stage, order, limit, and only then drop spent retry budgets.

    With a limit, adds the 1-based `position` in that order (before the budget
    filter); the limit is a distributed top-k, so numbering it is cheap.
    """
    df = records
    if pipeline_id is not None:
        df = df.filter(F.col("pipeline_id") == pipeline_id)
    if stage is not None:
        df = df.filter(F.col("stage") == stage)
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
        df = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return df.filter(replayable(df))


def envelope_json(op: str, storage_key: Column, payload: Column | None = None) -> Column:
    """`{"op":..,"storage_key":..[,"payload":..]}` as UTF-8 bytes."""
    parts = [F.lit(op).alias("op"), storage_key.alias("storage_key")]
    if payload is not None:
        parts.append(payload.alias("payload"))
    return F.encode(F.to_json(F.struct(*parts)), "UTF-8")


def routing_headers(op: str, pipeline_id: Column, stage: Column) -> Column:
    def h(name, v):
        return F.struct(F.lit(name).alias("key"), v.cast("binary").alias("value"))
    return F.array(h("dlq-op", F.lit(op)), h("pipeline_id", pipeline_id), h("stage", stage))


def canonical_record(df: DataFrame) -> Column:
    """Canonical JSON of the 16 DLQ fields: JSON fields parsed, keys sorted, nulls kept."""
    fields = []
    for name in RECORD_FIELDS:
        if name in JSON_FIELDS:
            fields.append(jv.parse(F.col(name)).alias(name))
        elif name == "created_at":
            fields.append(F.unix_micros(F.col(name)).cast("string").alias(name))
        else:
            fields.append(F.col(name).alias(name))
    return F.to_json(jv.parse(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})))


def record_hash(df: DataFrame) -> Column:
    return F.sha2(canonical_record(df), 256)


def reverse_bytes(b: Column) -> Column:
    return F.unhex(F.array_join(F.reverse(F.regexp_extract_all(F.hex(b), F.lit("(..)"), 1)), ""))


def reverse_cipher_decrypt(ciphertext: Column) -> Column:
    """The byte-reversing test cipher: base64 of the reversed UTF-8 record."""
    return reverse_bytes(F.unbase64(ciphertext)).cast("string")


class PolicyError(RuntimeError):
    pass


def encrypt_records(df: DataFrame, key: Column, algorithm: str = "aes-256-gcm", key_id: str = "key-2026-a") -> DataFrame:
    """Encrypt the sorted-key JSON record with AES-GCM and blank the clear JSON fields.

    pipeline_id, stage, created_at and attempt stay in clear for routing.
    """
    if algorithm != "aes-256-gcm":
        raise PolicyError("only aes-256-gcm is built in; pass a user cipher for others")
    plain = canonical_record(df)
    cipher = fr.std_base64(F.aes_encrypt(F.encode(plain, "UTF-8"), key, F.lit("GCM"), F.lit("DEFAULT")))
    out = df.withColumns({
        "payload_encoding": F.lit("base64"),
        "payload_algorithm": F.lit(algorithm),
        "payload_key_id": F.lit(key_id),
        "payload_ciphertext": cipher,
    })
    return out.withColumns({c: F.lit(None).cast("string") for c in JSON_FIELDS})


def decrypt_records(df: DataFrame, key: Column | None) -> DataFrame:
    """Restore the sorted-key JSON record; reading encrypted rows without a key is an error."""
    if key is None:
        raise PolicyError("encrypted dead-letter payloads need a decryption policy")
    plain = F.try_aes_decrypt(F.unbase64(F.col("payload_ciphertext")), key, F.lit("GCM"), F.lit("DEFAULT"))
    return df.withColumn("payload_json", plain.cast("string"))
