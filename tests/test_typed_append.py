"""Typed appends: requests within their limit, a broken run taken up again, and the completion log by direct computation."""

import datetime as dt
import decimal
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from sparkrelay.plans import customer_messages


def expected_completions(folder):
    out = {}
    for r in pq.read_table(os.path.join(folder, "completions.parquet")).to_pylist():
        blocks, delay = r["content"] or [], r["retry_after_s"]
        tool = next((b["tool_input"] for b in blocks if b["type"] == "tool_use"), None)
        try:
            json.loads(tool or "1")
        except ValueError:
            continue
        if r["request_id"] is None or (delay is not None and not math.isfinite(delay)):
            continue
        places = decimal.Decimal("1e-9")
        out[r["result_id"]] = (
            r["request_id"], r["received_at"].replace(tzinfo=None), r["received_at"].date(), r["input_tokens"],
            None if delay is None else decimal.Decimal(str(delay)).quantize(places, decimal.ROUND_HALF_UP),
            [b["text"] for b in blocks if b["type"] == "text" and b["text"] is not None], tool)
    return out


def test_customer_types(spark, sf):
    want = {}
    for r in pq.read_table(os.path.join(sf, "topic_log.parquet")).to_pylist():
        try:
            doc = json.loads(r["value"][5:].decode()) if r["topic"] == "crm.customers" and r["value"][0] == 0 else None
        except (TypeError, ValueError, IndexError):
            continue
        if isinstance(doc, dict):
            bad = [n for n, kind, needed in (("id", int, 1), ("customer_id", int, 0), ("name", str, 1), ("tenant", str, 0), ("email", str, 0),
                                             ("tier", str, 0)) if (type(doc.get(n)) is not kind if doc.get(n) is not None else needed)]
            want[f"crm.customers:{r['partition']}:{r['offset']}"] = sorted(bad)
    assert {r.delivery_key: r.error_fields for r in customer_messages.coerce_to_schema(spark, sf).collect()} == want
