"""Rules for failing messages, model answers and dead letters, each on a small made-up case."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkrelay.operators import failures
from sparkrelay.plans import customer_load, field_streams

SCHEMA = {"type": "object", "required": ["summary", "sentiment"],
          "properties": {"summary": {"type": "string"}, "sentiment": {"type": "string"}}}
GOOD = '{"summary": " S ", "sentiment": "ok", "more": 1}'


def test_loop_failures(spark):
    at = dt.datetime(2026, 6, 1)
    rows = [("s", "9-1", 1, "failed", at), ("s", "9-1", 2, "failed", at), ("s", "9-1", 2, "failed", at), ("s", "9-1", 3, "acked", at),
            ("s", "10-1", 2, "failed", at), ("s", "10-1", 3, "pending", at), ("t", "1-1", 1, "failed", at), ("t", "1-1", 2, "pending", at)]
    table = spark.createDataFrame(rows, "stream string, message_id string, delivery_count int, outcome string, delivered_at timestamp")
    assert [tuple(r) for r in field_streams.loop_failures(table).collect()] == [("s", 2, 2, "10-1")]


@pytest.mark.parametrize("kind, message, name", [
    ("ValueError", "Protobuf Binding Mismatch: index 3", "schema_registry_binding_mismatch"),
    ("SchemaResolutionError", "no such field", "schema_evolution"),
    ("DecodeError", "writer schema differs", "schema_evolution"),
    ("SchemaValidationError", "payload failed", "schema_validation"),
    ("ValueError", "'x' is not of type 'integer'", "schema_validation"),
    ("ValueError", "bad magic byte", "deserialization"),
    ("UnknownSchemaError", "schema id 9 is not registered", "unknown"),
    (None, None, "unknown")])
def test_decode_error_classes(spark, kind, message, name):
    row = spark.createDataFrame([(kind, message)], "kind string, message string")
    assert row.select(failures.classify_decode_error(F.col("kind"), F.col("message"))).first()[0] == name


def expected_dead_letters(folder):
    registry = {r["schema_id"]: r for r in pq.read_table(os.path.join(folder, "registry.parquet")).to_pylist()}
    out = {}
    for r in pq.read_table(os.path.join(folder, "topic_log.parquet")).to_pylist():
        if r["topic"] != "crm.customers":
            continue
        value, found = r["value"], ("deserialize", "deserialization")
        if value is not None and len(value) >= 5 and value[0] == 0:
            schema = registry.get(int.from_bytes(value[1:5], "big"))
            if not schema or (schema["subject"], schema["schema_type"]) != ("crm.customers-value", "JSON"):
                found = ("deserialize", "unknown")
            else:
                found = body_fault(value[5:], json.loads(schema["schema"]), r["headers"] or [])
        if found:
            out[f"crm.customers:{r['partition']}:{r['offset']}"] = found
    size = Counter(out.values())
    return sorted((k, *v, "dlq_and_continue", size[v]) for k, v in out.items())


def body_fault(body, schema, headers):
    try:
        doc = json.loads(body.decode())
    except ValueError:
        return "deserialize", "deserialization"

    def whole(name):
        return type(doc.get(name)) is int and -2**63 <= doc[name] < 2**63

    if not isinstance(doc, dict) or not whole("id") or not isinstance(doc.get("name"), str) or (
            "customer_id" in schema["required"] and not whole("customer_id")):
        return "deserialize", "schema_validation"
    first = {h["key"]: h["value"] for h in reversed(headers)}
    if doc["name"] == "reject-me" or "event_type" not in first or not ("tenant" in first or isinstance(doc.get("tenant"), str)):
        return "transform", None
    return None


def test_customer_dead_letters(spark, sf):
    assert sorted(map(tuple, customer_load.customer_dead_letters(spark, sf).collect())) == expected_dead_letters(sf)


def test_poison_report(spark, tmp_path):
    from sparkrelay.sinks.dead_letter import DeadLetterTable

    rows = spark.createDataFrame(
        [("t", 0, i, b"x", dt.datetime(2026, 6, 1), i > 1, "deserialize", None, None) for i in range(5)],
        "topic string, partition int, offset long, value binary, timestamp timestamp, loadable boolean, stage string, "
        "error_type string, error_message string")
    table, report = DeadLetterTable(spark, f"{tmp_path}/dlq", "delivery_key"), customer_load.PoisonReport()
    assert report.store(rows, "dlq_and_continue", table).count() == 3
    report.store(rows, "dlq_and_continue", table)
    report.store(rows, "log_and_continue", table)
    with pytest.raises(RuntimeError):
        report.store(rows, "fail_closed", table)
    assert report == customer_load.PoisonReport(written=2, logged_only=2, failed_closed=2)
