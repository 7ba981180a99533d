"""Order streams on keyed streaming state: trimmed, idempotent, and continued by a restart."""

import datetime as dt
import struct

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from sparkrelay.plans import order_messages
from sparkrelay.sources.log import LOG_SCHEMA
from sparkrelay.sources.registry import Registry
from sparkrelay.streaming.entry_streams import newest_entries

SCHEMA = """{"type": "record", "name": "Order", "fields": [{"name": "order_id", "type": "string"}, {"name": "amount", "type": "int"},
             {"name": "currency", "type": ["null", "string"], "default": null}]}"""


def message(offset, key, body=None):
    name = f"o{offset}".encode()
    body = bytes([2 * len(name)]) + name + bytes([2 * (offset % 60)]) + b"\x00" if body is None else body
    value = b"\x00" + struct.pack(">I", 2) + body
    return ("shop.orders", 0, offset, key, value, None, dt.datetime(2026, 6, 1) + dt.timedelta(seconds=offset), 0)


def write(spark, path, rows):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_order_streams_continue_after_a_restart(spark, tmp_path):
    # Messages and the registry entry are made up for this test.
    spark.createDataFrame(
        [(2, "shop.orders-value", 2, "AVRO", SCHEMA, dt.datetime(2026, 1, 1))],
        "schema_id int, subject string, version int, schema_type string, schema string, registered_at timestamp").write.parquet(f"{tmp_path}/registry")
    registry = Registry.load(spark, f"{tmp_path}/registry")
    log = f"{tmp_path}/log"

    def run():
        got = order_messages.load_order_streams(spark, log, registry, f"{tmp_path}/dlq", f"{tmp_path}/checkpoint", size=5)
        streams = {}
        for r in got.orderBy("kv_key", "position").collect():
            streams.setdefault(r.kv_key, []).append(r.order_id)
        return streams

    write(spark, log, [message(i, "hot") for i in range(40)] * 3 + [message(50, "rare"), message(51, None), message(52, "bad", b"\x01")])
    assert run() == {"hot": [f"o{i}" for i in range(39, 34, -1)], "rare": ["o50"]}
    assert run() == {"hot": [f"o{i}" for i in range(39, 34, -1)], "rare": ["o50"]}
    write(spark, log, [message(2, "hot"), message(39, "hot"), message(60, "hot"), message(49, "rare"), message(52, "bad", b"\x01")])
    assert run() == {"hot": ["o60", "o39", "o38", "o37", "o36"], "rare": ["o50", "o49"]}
    dead = spark.read.parquet(f"{tmp_path}/dlq").select("checkpoint_offset", F.col("stage")).collect()
    assert [tuple(r) for r in dead] == [(52, "deserialize")]


def test_state_of_a_key_is_read_and_written_once_a_batch():
    calls, stored = [], []

    class Value:
        def get(self):
            calls.append("get")
            return stored[-1] if stored else None

        def update(self, value):
            calls.append("update")
            stored.append(value)

    class Handle:
        def getValueState(self, name, schema):
            return Value()

    processor = newest_entries(StructType().add("at", LongType()).add("text", StringType()), 1, 3)
    processor.init(Handle())
    for batch in ([4, 1, None, 3], [2, 5, 4]):
        lengths = list(processor.handleInputRows(("k",), iter([Row(key="k", at=at, text=f"made up {at}") for at in batch]), None))
        assert lengths == [Row(key="k", length=3)]
    assert calls == ["get", "update"] * 2
    assert stored[-1] == ([(3, "made up 3"), (4, "made up 4"), (5, "made up 5")],)
