"""The customer topic load: replays change nothing, and the result matches a direct computation."""

import json
import os
import tempfile

import pyarrow.parquet as pq

from sparkrelay.plans.customer_load import load_topic_to_table


def expected_rows(folder):
    reg = {r["schema_id"]: r for r in pq.read_table(os.path.join(folder, "registry.parquet")).to_pylist()}
    seen = {}
    for r in pq.read_table(os.path.join(folder, "topic_log.parquet")).to_pylist():
        if r["topic"] == "crm.customers":
            seen[(r["partition"], r["offset"])] = r

    def typed(v, t):
        kinds = t if isinstance(t, list) else [t]
        return any((k == "integer" and isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63)
                   or (k == "string" and isinstance(v, str)) or (k == "null" and v is None) for k in kinds)

    best = {}
    for (p, o), r in seen.items():
        v = r["value"]
        if v is None or len(v) < 5 or v[0] != 0:
            continue
        s = reg.get(int.from_bytes(v[1:5], "big"))
        if not s or s["subject"] != "crm.customers-value" or s["schema_type"] != "JSON":
            continue
        try:
            d = json.loads(v[5:].decode("utf-8"))
        except ValueError:
            continue
        sc = json.loads(s["schema"])
        if not isinstance(d, dict) or any(k not in d for k in sc["required"]) or any(
                k in d and not typed(d[k], pt["type"]) for k, pt in sc["properties"].items()):
            continue

        def header(name):
            for h in r["headers"] or []:
                if h["key"] == name:
                    try:
                        return h["value"].decode("utf-8")
                    except UnicodeDecodeError:
                        return None
            return None

        tenant = header("tenant") or (d.get("tenant") if isinstance(d.get("tenant"), str) else None)
        event_type = header("event_type")
        if d["name"] == "reject-me" or tenant is None or event_type is None:
            continue
        key = (r["timestamp"], p, o)
        if d["id"] not in best or key > best[d["id"]][0]:
            best[d["id"]] = (key, (d["id"], d["name"].upper(), tenant, event_type, "crm.customers", p, o))
    return sorted(v[1] for v in best.values())


def test_load_matches_direct_computation_and_replay_is_a_no_op(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    work = tempfile.mkdtemp(prefix="load-")
    args = (spark, os.path.join(folder, "topic_log.parquet"), os.path.join(folder, "registry.parquet"),
            f"{work}/target", f"{work}/dlq", f"{work}/ckpt")
    target = load_topic_to_table(*args)
    cols = ["event_id", "display_name", "tenant", "event_type", "kafka_topic", "kafka_partition", "kafka_offset"]
    first = sorted(tuple(r) for r in target.read().select(*cols).collect())
    assert first == expected_rows(folder)
    dlq_rows = spark.read.parquet(f"{work}/dlq").count()
    load_topic_to_table(*args)
    fresh = load_topic_to_table(*args[:5], f"{work}/ckpt2")
    assert sorted(tuple(r) for r in fresh.read().select(*cols).collect()) == first
    assert spark.read.parquet(f"{work}/dlq").count() == dlq_rows
