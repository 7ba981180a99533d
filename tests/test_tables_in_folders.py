"""Streaming jobs over tables that are stored as folders of files."""

import pytest
from pyspark.sql import functions as F

from sparkrelay.plans import customer_load, dead_letters, field_streams, order_messages
from sparkrelay.plans.customers import table
from sparkrelay.sources.log import read_table_stream
from sparkrelay.streaming.runner import drain_to_files


@pytest.fixture(scope="module")
def folder(spark, sf, tmp_path_factory) -> str:
    found = str(tmp_path_factory.mktemp("tables"))
    for name, few in (("topic_log", "offset % 50 = 1"), ("registry", "true"), ("stream_reads", "true"), ("dlq_rows", "true")):
        spark.read.parquet(table(sf, name)).filter(few).repartition(2).write.parquet(table(found, name))
    return found


def test_file_and_folder_stream_the_same_rows(spark, tmp_path):
    rows = spark.range(10).select("id", F.lit("made up").alias("text"))
    rows.repartition(3).write.parquet(f"{tmp_path}/many.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_path}/one")
    [part] = (tmp_path / "one").glob("part-*.parquet")
    for name, path in (("many", f"{tmp_path}/many.parquet"), ("one", str(part))):
        drain_to_files(read_table_stream(spark, path, rows.schema), f"{tmp_path}/{name}-out", f"{tmp_path}/{name}-progress")
        assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/{name}-out").collect()) == list(range(10))


@pytest.mark.parametrize("job", [
    field_streams.dedup_stream_messages,
    customer_load.load_reconciliation,
    dead_letters.redact_and_store_dlq,
    field_streams.stream_dead_letters,
    field_streams.stream_to_table,
    order_messages.topic_to_kv_streams,
    customer_load.topic_to_table,
    customer_load.topic_to_table_by_delivery_key,
])
def test_job_reads_a_table_of_several_files(spark, folder, job):
    assert job(spark, folder).count() > 0
