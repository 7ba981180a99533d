"""Tables that grow with the fields of their rows."""

import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq

from sparkrelay.plans import customer_messages
from sparkrelay.sinks.dead_letter import DeadLetterTable
from sparkrelay.sinks.evolving_table import EvolvingTable, exact_names


def test_old_and_new_rows_read_back_under_the_widened_schema(spark, tmp_path):
    days = [dt.date(2026, 6, 1), dt.date(2026, 6, 2)]
    docs = [(days[0], {"id": 1, "name": "a", "mixed": 1, "none": None}), (days[0], {"id": 2, "name": "b", "mixed": "x", "none": None}),
            (days[1], {"id": 3, "name": "c", "mixed": [2], "Name": 2.5, "tags": [1]}),
            (days[1], {"id": "4", "name": "d", "mixed": 1}), (days[1], {"id": 5, "name": "e"})]
    table = EvolvingTable(spark, f"t_{uuid.uuid4().hex}", str(tmp_path / "t"), ["id"])
    rejected = DeadLetterTable(spark, str(tmp_path / "rejected"), "record_key")
    customer_messages.load_by_day(spark.createDataFrame([(d, json.dumps(x)) for d, x in docs], "day date, body_text string"), table, rejected)
    with exact_names(spark):
        assert table.columns() == [("id", "bigint", False), ("mixed", "json", False), ("name", "string", False), ("none", "string", True),
                                   ("Name", "double", True), ("tags", "json", True)]
        assert sorted(map(tuple, table.read().collect())) == [
            (1, "1", "a", None, None, None), (2, '"x"', "b", None, None, None), (3, "[2]", "c", None, 2.5, "[1]")]
    assert sorted(r.error_fields for r in rejected.read().collect()) == [["id"], ["mixed"]]


def test_customer_columns(spark, sf):
    kinds = {bool: "boolean", int: "bigint", float: "double", str: "string", dict: "json", list: "json"}
    seen, days = set(), {}
    for r in pq.read_table(os.path.join(sf, "topic_log.parquet")).to_pylist():
        value = r["value"]
        if r["topic"] != "crm.customers" or (r["partition"], r["offset"]) in seen or not value or value[:4] != bytes(4) or value[4] not in (1, 2, 7):
            continue
        try:
            doc = json.loads(value[5:].decode())
        except ValueError:
            continue
        if isinstance(doc, dict) and type(doc.get("id")) is int and isinstance(doc.get("name"), str) and (
                value[4] == 1 or type(doc.get("customer_id")) is int):
            seen.add((r["partition"], r["offset"]))
            days.setdefault(r["timestamp"].date(), []).append(doc)
    want = {}
    for i, day in enumerate(sorted(days)):
        for name in {n for d in days[day] for n in d} - want.keys():
            found = {kinds[type(d[name])] for d in days[day] if d.get(name) is not None}
            want[name] = (found.pop() if len(found) == 1 else "json" if found else "string",
                          i > 0 or any(d.get(name) is None for d in days[day]))
    assert {r.column_name: (r.data_type, r.nullable) for r in customer_messages.evolve_table(spark, sf).collect()} == want


def test_rows_are_typed_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(json.dumps({"id": i if i else "x"}),) for i in range(10)], "body_text string")
    table = EvolvingTable(spark, f"t_{uuid.uuid4().hex}", str(tmp_path / "t"), ["id"])
    rejected = DeadLetterTable(spark, str(tmp_path / "rejected"), "record_key")
    with exact_names(spark):
        table.widen([("id", "bigint", True)])
        table.append(rows.mapInArrow(count, rows.schema), "body_text", rejected)
        assert (table.read().count(), rejected.read().count(), read.value) == (9, 1, 10)
