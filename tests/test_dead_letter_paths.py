"""Every message that fails decoding can be read back from the dead-letter table."""

import datetime as dt
import json

import pytest

from sparkrelay.plans import customer_load, customer_messages, field_streams, order_messages


@pytest.mark.parametrize("job, bad", [
    (customer_messages.json_messages, "not ok"),
    (customer_messages.route_poison, "route = 'dlq'"),
    (customer_messages.quarantine_batch, "quarantined"),
    (order_messages.avro_messages, "not ok"),
])
def test_failed_messages_are_stored(spark, sf, tmp_path, job, bad):
    found = {r.delivery_key for r in job(spark, sf, dlq_path=f"{tmp_path}/dlq").filter(bad).collect()}
    stored = spark.read.parquet(f"{tmp_path}/dlq").collect()
    assert found and {r.delivery_key for r in stored} == found and len(stored) == len(found)
    assert all(r.error_type for r in stored)


def test_reconciliation_names_a_lost_offset(spark):
    received = spark.createDataFrame([(0, 5, 1), (0, 6, 1), (0, 9, None)], "partition int, offset long, event_id long")
    target = spark.createDataFrame([(1, 0, 6)], "event_id long, kafka_partition int, kafka_offset long")
    dead = spark.createDataFrame([(f"{customer_load.TOPIC}:0:9",)], "delivery_key string")
    assert [tuple(r) for r in customer_load.reconcile(received, target, dead).collect()] == [(0, 5, 9, 3, 2, 1, 1, 1)]
    with pytest.raises(Exception, match="left no trace"):
        customer_load.reconcile(received, target, dead.limit(0)).collect()


def test_orders_with_odd_values(spark, tmp_path):
    day = dt.datetime(1969, 12, 31, 23, 59, 59, 999_500)
    rows = [(1, -5, "", float("nan"), day, "é"), (1, None, None, 2.345, None, None), (2, 13, "F", 0.0, day, '"')]
    schema = ("o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
              "o_orderpriority string")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/orders.parquet")
    got = sorted(order_messages.orders_to_topic(spark, str(tmp_path)).collect(), key=lambda r: (r.order_key, r.key or ""))
    assert [(r.topic, r.key, r.partition, r.timestamp_ms) for r in got] == [
        ("shop.orders.other", None, None, None), ("shop.orders.other", "cust--5", 7, -1), ("shop.orders.F", "cust-13", 1, -1)]
    assert got[1].value == '{"order_id":1,"total":null,"priority":"é"}'
    assert json.loads(got[0].value) == {"order_id": 1, "total": "2.35", "priority": None}
    assert json.loads(got[2].value)["total"] == "0.00"


def test_stream_dead_letters_and_table_share_no_message(spark, sf):
    dead = {r.delivery_key for r in field_streams.stream_dead_letters(spark, sf).collect()}
    loaded = {r.delivery_key for r in field_streams.stream_to_table(spark, sf).collect()}
    every = {(r.stream, r.message_id) for r in field_streams.read_deliveries(spark, sf).select("stream", "message_id").collect()}
    assert dead and not dead & loaded and len(dead) + len(loaded) == len(every)
