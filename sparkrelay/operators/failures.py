"""Failure classification as ordered `when` chains over error tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQLSTATE codes of write errors mapped to (classification, reason).
WRITE_SQLSTATES = {
    "42P01": ("schema_drift", "undefined_table"),
    "42703": ("schema_drift", "undefined_column"),
    "23502": ("constraint_violation", "not_null_violation"),
    "23505": ("constraint_violation", "unique_violation"),
    "23503": ("constraint_violation", "foreign_key_violation"),
    "23514": ("constraint_violation", "check_violation"),
    "22P02": ("type_mismatch", "invalid_text_representation"),
    "42804": ("type_mismatch", "datatype_mismatch"),
}


# Words in messages that mark the class of a decode error.
RESOLUTION_MARKERS = ("mismatch", "reader", "writer", "union")
VALIDATION_MARKERS = ("is not of type", "is a required property", "failed validating", "oneof", "anyof", "allof")
DECODING_MARKERS = ("payload", "deserialize", "magic byte", "varint", "utf-8", "tombstone")


def _any(text: Column, markers) -> Column:
    return F.array_contains(F.array(*[text.contains(m) for m in markers]), True)


def classify_decode_error(error_type: Column, message: Column) -> Column:
    """Class of a decode error; `unknown` when nothing marks it, as for messages that name no registered schema."""
    kind, text = F.lower(F.coalesce(error_type, F.lit(""))), F.lower(F.coalesce(message, F.lit("")))
    validation = kind.contains("validationerror") | kind.contains("jsonschema") | _any(text, VALIDATION_MARKERS)
    evolution = kind.contains("schemaresolutionerror") | (text.contains("schema") & _any(text, RESOLUTION_MARKERS))
    return (F.when(text.contains("binding mismatch") & text.contains("protobuf"), "schema_registry_binding_mismatch")
            .when(evolution, "schema_evolution").when(validation, "schema_validation")
            .when(_any(text, DECODING_MARKERS), "deserialization").otherwise("unknown"))


def classify_write_error(sqlstate: Column, error_type: Column) -> Column:
    """Struct (classification, reason) by SQLSTATE; any other error is `unknown`, with its type as reason."""
    found = F.struct(F.lit("unknown").alias("classification"), error_type.alias("reason"))
    for code, (classification, reason) in WRITE_SQLSTATES.items():
        found = F.when(sqlstate == code, F.struct(F.lit(classification).alias("classification"),
                                                  F.lit(reason).alias("reason"))).otherwise(found)
    return found


def triage(sqlstate: Column, error_type: Column, message: Column) -> Column:
    """Struct (failure_class, retryable, dlq_eligible, severity); rules apply in order."""
    text = F.lower(F.concat_ws(" ", F.coalesce(error_type, F.lit("")), F.coalesce(message, F.lit(""))))
    state = F.coalesce(sqlstate, F.lit(""))

    def out(cls, retry, dlq, sev):
        return F.struct(F.lit(cls).alias("failure_class"), F.lit(retry).alias("retryable"),
                        F.lit(dlq).alias("dlq_eligible"), F.lit(sev).alias("severity"))

    auth = state.startswith("28") | _any(text, ("auth", "password", "not authorized", "access denied", "forbidden"))
    timeout = (state == "57014") | _any(text, ("timeout", "timed out"))
    connect = state.startswith("08") | _any(text, ("connect", "endpoint"))
    data = state.startswith("22") | state.startswith("23") | _any(text, ("serializ", "invalid value", "invalid input"))
    return (
        F.when(auth, out("auth", False, False, "critical"))
        .when(timeout, out("timeout", True, False, "warning"))
        .when(connect, out("connectivity", True, False, "warning"))
        .when(data, out("data", False, True, "error"))
        .otherwise(out("unknown", False, False, "error"))
    )
