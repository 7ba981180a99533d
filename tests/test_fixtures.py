"""Small hand-built cases of cursors, dead letters, redaction, LLM output, cron, streams and upserts."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from sparkrelay.functions import frames as fr
from sparkrelay.operators import cron, dlq, state
from sparkrelay.operators.redaction import SENSITIVE_HEADERS, SENSITIVE_KEYS, redact_text
from sparkrelay.plans import field_streams
from sparkrelay.sinks.keyed_table import KeyedTable

UTC = dt.timezone.utc


def _changelog(spark, events):
    rows = []
    for i, (op, key, payload) in enumerate(events):
        body = {"op": op, "storage_key": key}
        if payload is not None:
            body["payload"] = payload
        rows.append((0, i, key, json.dumps(body).encode(), [], dt.datetime(2026, 6, 1, 0, i, tzinfo=UTC)))
    return spark.createDataFrame(rows, "partition int, offset long, key string, value binary, "
                                       "headers array<struct<key:string,value:binary>>, timestamp timestamp")


def test_compaction_last_event_wins_and_delete_removes(spark):
    rec = {"pipeline_id": "p", "stage": "s", "attempt": 0, "max_attempts": 3}
    ev = dlq.decode_changelog(_changelog(spark, [
        ("put", "r1", rec), ("put", "r2", rec), ("put", "r1", {**rec, "attempt": 1}), ("delete", "r2", None)]))
    live = dlq.compact(ev)
    rows = live.select("storage_key", "attempt").collect()
    assert [(r.storage_key, r.attempt) for r in rows] == [("r1", 1)]
    assert dlq.changelog_counts(ev, live) == {"scanned": 4, "upserts": 3, "deletes": 1, "live": 1}


def test_retry_budget_applies_after_limit(spark):
    df = spark.createDataFrame([("a", 5, 5, 1), ("b", 2, 5, 2)], "k string, attempt int, max_attempts int, t int")
    out = dlq.select_for_replay(df.withColumn("pipeline_id", F.lit("p")), [F.col("t")], "p", None, 10)
    assert [r.k for r in out.collect()] == ["b"]


def test_redaction_by_name_at_any_depth_and_idempotent():
    keys, headers = frozenset(SENSITIVE_KEYS), frozenset(SENSITIVE_HEADERS)
    # Made-up secrets for the test.
    doc = {"password": "pw", "public": "ok", "profile": {"ssn": "1", "name": "n", " Token ": "t"},
           "details": {"client_secret": "cs"}, "headers": [["authorization", "b"], ["tenant", "acme"]],
           "note": "password in text stays"}
    once = redact_text(json.dumps(doc), keys, headers)
    twice = redact_text(once, keys, headers)
    got = json.loads(once)
    assert got["password"] == "[REDACTED]" and got["profile"][" Token "] == "[REDACTED]"
    assert got["details"]["client_secret"] == "[REDACTED]"
    assert got["headers"] == [["authorization", "[REDACTED]"], ["tenant", "acme"]]
    assert got["public"] == "ok" and got["profile"]["name"] == "n" and got["note"] == doc["note"]
    assert json.loads(twice) == got


def _schedules(spark, rows):
    return spark.createDataFrame(rows, "schedule_id long, expression string, timezone string, timezone_mode string, "
                                       "since timestamp, until timestamp, include_until boolean, max_runs int, "
                                       "checked_at timestamp")


def test_cron_next_run_and_catch_up_with_dst(spark):
    t = dt.datetime
    s = _schedules(spark, [
        (1, "0 9 * * *", "UTC", "utc", t(2026, 6, 22, 8, tzinfo=UTC), t(2026, 6, 22, 8, tzinfo=UTC), True, 10,
         t(2026, 6, 22, 8, 30, tzinfo=UTC)),
        (2, "0 * * * *", "UTC", "utc", t(2026, 6, 22, 8, tzinfo=UTC), t(2026, 6, 22, 11, tzinfo=UTC), True, 2,
         t(2026, 6, 22, 8, tzinfo=UTC)),
        (3, "0 * * * *", "America/New_York", "utc", t(2026, 3, 8, 6, 30, tzinfo=UTC), t(2026, 3, 8, 8, 30, tzinfo=UTC),
         True, 10, t(2026, 3, 8, 6, 30, tzinfo=UTC)),
        (4, "0 2 * * *", "America/New_York", "wall-clock", t(2026, 3, 8, 3, tzinfo=UTC),
         t(2026, 3, 9, 10, tzinfo=UTC), True, 10, t(2026, 3, 8, 3, tzinfo=UTC)),
    ])
    nxt = {r.schedule_id: r.seconds for r in cron.next_runs(s).collect()}
    assert nxt[1] == 1800.0
    runs = cron.missed_runs(s).collect()
    by = {}
    for r in runs:
        by.setdefault(r.schedule_id, []).append((r.run_no, r.run_at.hour, r.truncated))
    assert sorted(by[2]) == [(1, 9, True), (2, 10, True)]
    assert sorted(x[1] for x in by[3]) == [7, 8]
    assert [x[1] for x in sorted(by[4])] == [6]  # 02:00 on the spring-forward day does not exist


def test_field_stream_poison_goes_to_dlq(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    rows = [("s", "1-0", {"value": "1"}, "c", dt.datetime(2026, 6, 1, tzinfo=UTC), 1, "acked"),
            ("s", "2-0", {"value": "bad"}, "c", dt.datetime(2026, 6, 1, tzinfo=UTC), 1, "failed"),
            ("s", "2-0", {"value": "bad"}, "c", dt.datetime(2026, 6, 2, tzinfo=UTC), 2, "failed")]
    spark.createDataFrame(rows, field_streams.STREAM_SCHEMA).write.parquet(os.path.join(folder, "in"))
    work = os.path.join(folder, "work")
    target = field_streams.load_stream_to_table(spark, os.path.join(folder, "in"), f"{work}/t", f"{work}/d",
                                                f"{work}/c")
    assert [(r.delivery_key, r.value) for r in target.read().collect()] == [("s:1-0", 1)]
    assert [r.delivery_key for r in spark.read.parquet(f"{work}/d").collect()] == ["s:2-0"]
    again = field_streams.load_stream_to_table(spark, os.path.join(folder, "in"), f"{work}/t", f"{work}/d",
                                               f"{work}/c")
    assert again.read().count() == 1


def test_upsert_overwrites_only_supplied_columns(spark):
    path = tempfile.mkdtemp(prefix="kt-") + "/t"
    t = KeyedTable(spark, path, keys=["id"])
    schema = "id long, a string, b string, a__present boolean, b__present boolean, seq int"
    present = {"a": "a__present", "b": "b__present"}
    t.upsert(spark.createDataFrame([(1, "x", "y", True, True, 1)], schema), present=present, seq=["seq"])
    batch = spark.createDataFrame([(1, None, None, True, False, 2), (2, "n", None, True, False, 3)], schema)
    t.upsert(batch, present=present, seq=["seq"])
    t.upsert(batch, present=present, seq=["seq"])
    got = sorted((r.id, r.a, r.b) for r in t.read().collect())
    assert got == [(1, None, "y"), (2, "n", None)]


def test_compare_and_set_checks_value_and_expiry(spark):
    t = dt.datetime
    ops = spark.createDataFrame([
        (1, "k", "set", "v1", None, None, t(2026, 6, 1, 2, tzinfo=UTC), t(2026, 6, 1, tzinfo=UTC)),
        (2, "k", "compare_and_set", "v2", "v1", None, None, t(2026, 6, 1, 0, 1, tzinfo=UTC)),
        (3, "k", "compare_and_set", "v3", "v1", t(2026, 6, 1, 2, tzinfo=UTC), None, t(2026, 6, 1, 0, 2, tzinfo=UTC)),
        (4, "j", "set_if_absent", "a", None, None, None, t(2026, 6, 1, tzinfo=UTC)),
        (5, "j", "set_if_absent", "b", None, None, None, t(2026, 6, 1, 0, 1, tzinfo=UTC)),
    ], "op_id long, key string, op string, value string, expected_value string, expected_expires_at timestamp, "
       "expires_at timestamp, issued_at timestamp")
    got = {r.key: (r.value, r.last_op_id) for r in state.fold_state(ops).collect()}
    assert got == {"k": ("v3", 3), "j": ("a", 4)}


def test_delivery_key_format(spark):
    df = spark.createDataFrame([("crm.customers", 3, 17)], "topic string, partition int, offset long")
    assert df.select(fr.delivery_key(F.col("topic"), F.col("partition"), F.col("offset"))).first()[0] == \
        "crm.customers:3:17"
