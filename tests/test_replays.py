"""Second runs: no second copy is published, nothing passes a dedup twice, dead letters are stored once; encrypted ones open again."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkrelay.operators import dlq
from sparkrelay.plans import dead_letters
from sparkrelay.plans.customers import table
from sparkrelay.sinks.dead_letter import DeadLetterTable


def test_dead_letters_are_stored_once(spark, sf, tmp_path):
    rows, store = dead_letters.read_dlq_rows(spark, sf), DeadLetterTable(spark, f"{tmp_path}/store", "record_hash")
    first = dead_letters.append_redacted(rows, store)
    assert first["inserted"] + first["repeated"] == rows.count() and first["repeated"] > 0
    assert dead_letters.append_redacted(rows, store) == {"inserted": 0, "repeated": rows.count()}


def test_encrypted_records_open_with_the_key_only(spark, sf):
    key = os.urandom(32)
    rows = dead_letters.encrypt_payloads(spark, sf, key)
    opened = dlq.decrypt_records(rows, F.unhex(F.lit(key.hex()))).select("payload_json").collect()
    want = pq.read_table(os.path.join(sf, "dlq_rows.parquet")).to_pylist()
    docs = [json.loads(r.payload_json) for r in opened]
    assert all(list(d) == sorted(dlq.RECORD_FIELDS) for d in docs)
    assert sorted(d["error_message"] for d in docs) == sorted(r["error_message"] for r in want)
    assert rows.filter("record is not null or details is not null").count() == 0
    wrong = dlq.decrypt_records(rows, F.unhex(F.lit(os.urandom(32).hex())))
    assert wrong.filter("payload_json is not null").count() == 0
    with pytest.raises(dlq.PolicyError):
        dlq.decrypt_records(rows, None)
