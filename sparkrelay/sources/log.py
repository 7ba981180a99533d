"""Partitioned message logs with Kafka's reader columns.

Offline, a log is a Parquet dataset with the columns Spark's Kafka source
produces (`topic, partition, offset, key, value, headers, timestamp,
timestamp_type`). Online, `kafka_stream_options` gives the same frame from a
broker via `spark.readStream.format("kafka")`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

HEADER_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))

LOG_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", BinaryType()),
    StructField("headers", HEADER_TYPE),
    StructField("timestamp", TimestampType()),
    StructField("timestamp_type", IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a file stream; progress is tracked in the query's checkpoint."""
    return read_table_stream(spark, path, LOG_SCHEMA, max_files_per_trigger)


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a file stream.

    File streams watch folders, but a pattern may match a single file too, so a
    `.parquet` table is named by one: it can be a file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        path = path.removesuffix(".parquet") + "[.]parquet"
    return reader.parquet(path)


def kafka_stream_options(bootstrap: str, *, topics=None, pattern=None, assignments=None,
                         starting_offsets: str | None = None, max_offsets_per_trigger: int | None = None) -> dict:
    """Options for `readStream.format("kafka")` equivalent to a subscription."""
    choose_subscription(topics, pattern, assignments)
    opts = {"kafka.bootstrap.servers": bootstrap, "includeHeaders": "true",
            "startingOffsets": starting_offsets or "earliest", "failOnDataLoss": "true"}
    if topics:
        opts["subscribe"] = ",".join(topics)
    elif pattern:
        opts["subscribePattern"] = pattern
    else:
        import json
        grouped: dict[str, list[int]] = {}
        for t, p in assignments:
            grouped.setdefault(t, []).append(int(p))
        opts["assign"] = json.dumps(grouped)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def choose_subscription(topics=None, pattern=None, assignments=None) -> str:
    given = [name for name, v in (("topics", topics), ("pattern", pattern), ("assignments", assignments)) if v]
    if len(given) != 1:
        raise ValueError("exactly one of topics, pattern or assignments must be given, got %s" % (given or "none"))
    return given[0]


def subscribe(log: DataFrame, *, topics=None, pattern: str | None = None, assignments=None) -> DataFrame:
    """Filter a log to a subscription: a topic list, a name pattern, or (topic, partition) pairs."""
    which = choose_subscription(topics, pattern, assignments)
    if which == "topics":
        return log.filter(F.col("topic").isin(list(topics)))
    if which == "pattern":
        re.compile(pattern)
        return log.filter(F.col("topic").rlike(pattern))
    cond = None
    for t, p in assignments:
        c = (F.col("topic") == t) & (F.col("partition") == int(p))
        cond = c if cond is None else cond | c
    return log.filter(cond)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redeliveries carry the same bytes."""
    return log.dropDuplicates(RECORD_ID)


def start_positions(spark: SparkSession, positions: Mapping[tuple[str, int], int | str],
                    checkpoint: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Start offset per partition from explicit positions and a checkpoint.

    Explicit offsets are inclusive and beat the checkpoint; a checkpointed offset
    resumes at offset + 1. 'earliest' and 'latest' seek to the beginning or the
    end. Returns (topic, partition, start, seek) with seek in {offset, earliest, latest}.
    """
    rows = {}
    for (t, p), off in (checkpoint or {}).items():
        rows[(t, int(p))] = (int(off) + 1, "offset")
    for (t, p), pos in positions.items():
        if pos in ("earliest", "latest"):
            rows[(t, int(p))] = (None, pos)
        else:
            rows[(t, int(p))] = (int(pos), "offset")
    data = [(t, p, s, k) for (t, p), (s, k) in sorted(rows.items())]
    return spark.createDataFrame(data, "topic string, partition int, start long, seek string")


def read_from_positions(log: DataFrame, starts: DataFrame, default: str = "earliest") -> DataFrame:
    """Rows at or after each partition's start; 'latest' yields nothing from that partition.

    `starts` has one row per named partition, so it is bounded by the partition
    count and broadcast.
    """
    joined = log.join(F.broadcast(starts), ["topic", "partition"], "left")
    seek = F.coalesce(F.col("seek"), F.lit(default))
    keep = (
        F.when(seek == "earliest", F.lit(True))
        .when(seek == "latest", F.lit(False))
        .otherwise(F.col("offset") >= F.col("start"))
    )
    return joined.filter(keep).drop("start", "seek")
