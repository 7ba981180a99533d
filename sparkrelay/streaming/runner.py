"""Run a streaming source to completion through `foreachBatch`.

The sinks of a batch are written inside the batch function, before Spark
records the batch in its commit log, so a crash replays the micro-batch and the
idempotent sinks absorb it (at-least-once delivery, exactly-once effect).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, which is not bound by an executor's memory."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


def drain(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          name: str | None = None, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop (a bounded run)."""

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            process(df, batch_id)
        finally:
            df.unpersist()

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def drain_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=None) -> None:
    """Exactly-once append into a file sink (its own log records committed files)."""
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", path) \
        .outputMode("append").trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
