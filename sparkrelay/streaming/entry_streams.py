"""Capped entry streams per key, kept in the state store of a streaming query."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructField, StructType

from .runner import state_on_disk
from .workspace import ship_package

ENTRIES = "entries"


def newest_entries(entry: StructType, places: int, size: int) -> StatefulProcessor:
    """The state of `keep_newest`; the first `places` columns of an entry are its place in the order.

    Spark also starts the processor in a worker that gets no shipped packages,
    so its class is defined here and travels with the query.
    """

    class NewestEntries(StatefulProcessor):
        """Keeps the `size` newest entries of each key in one value, which is read and written once a batch.

        An entry that arrives again takes its own place, and one that was trimmed is
        older than all that stayed, so redeliveries and replayed batches change nothing.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.entries = handle.getValueState(ENTRIES, StructType([StructField(ENTRIES, ArrayType(entry))]))

        def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
            stored = self.entries.get()
            found = {tuple(e[:places]): tuple(e) for e in (stored[0] if stored else ())}
            found.update((tuple(r[1:places + 1]), tuple(r[1:])) for r in rows)
            kept = sorted(found, key=lambda at: [(v is not None, v) for v in at])[-size:]
            self.entries.update(([found[at] for at in kept],))
            yield Row(key=key[0], length=len(kept))

        def close(self) -> None:
            pass

    return NewestEntries()


def keep_newest(stream: DataFrame, key: str, place: Sequence[str], fields: Sequence[str], size: int, checkpoint: str) -> None:
    """Drain a stream into entry streams: per `key` the `size` rows that are last by `place`, with their `fields`.

    The entries live in the query's state store under `checkpoint`; a later run
    with the same checkpoint goes on from there. Each task first trims the rows
    it read, so a key that holds much of a batch sends few of them. Places are
    numbers or text; a missing one comes before all others.
    """
    spark = stream.sparkSession
    ship_package(spark)
    rows = stream.select(key, *place, *fields)

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop_duplicates([key, *place]).sort_values(list(place), na_position="first").groupby(key, sort=False).tail(size)

    processor = newest_entries(rows.drop(key).schema, len(place), size)
    lengths = (rows.mapInPandas(trim, rows.schema).groupBy(key)
               .transformWithState(processor, "key string, length long", "Update", "None"))
    with state_on_disk(spark):
        query = (lengths.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def read_entries(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The entries in the state store: key, the columns of their place, and their fields."""
    state = spark.read.format("statestore").option("stateVarName", ENTRIES).load(checkpoint)
    return state.select("key.*", F.explode(f"value.{ENTRIES}").alias("entry")).select("*", "entry.*").drop("entry")
