"""Key-value materialisation: projection, last-write-wins sets, capped lists and entry streams.

The live store is reached with `foreachPartition` and a user-supplied client;
the data work (collapsing writes per key, trimming lists) is done here as
DataFrame operations so that a store receives one final write per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json_values as jv
from ..functions.columns import materialize
from .topn import top_n_per_key


def project_kv(rows: DataFrame, text_col: str, message_key: Column, key_field: str = "redis_key",
               value_field: str = "value") -> DataFrame:
    """kv_key from the record's `redis_key` (else the message key); kv_value from `value`
    when it is text, else sorted-key compact JSON of every field but the key field.
    Rows with no key are skipped."""
    rows = materialize(materialize(rows, _doc=jv.parse(F.col(text_col))), _k=jv.kinds(F.col("_doc")))
    doc, k = F.col("_doc"), F.col("_k")
    key = F.when(jv.kind_of(k, key_field) == "string", F.variant_get(doc, jv.field_path(key_field), "string")).otherwise(message_key)
    fields = F.from_json(F.col(text_col), "map<string,variant>")
    rest = F.map_filter(fields, lambda name, _: name != F.lit(key_field))
    as_json = F.to_json(F.expr("to_variant_object(_kv_rest)"))
    value = F.when(jv.kind_of(k, value_field) == "string", F.variant_get(doc, jv.field_path(value_field), "string")).otherwise(as_json)
    out = rows.withColumns({"kv_key": key, "_kv_rest": rest}).filter(F.col("kv_key").isNotNull())
    return out.withColumn("kv_value", value).drop("_kv_rest", "_doc", "_k")


def last_write_wins(writes: DataFrame, key: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key holding the values of its greatest `order` write (partial aggregate)."""
    agg = writes.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_w"))
    return agg.select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def capped_lists(pushes: DataFrame, key: str, order: Sequence[str], maxlen: int, mode: str = "lpush",
                 identity: Sequence[str] | None = None) -> DataFrame:
    """Elements kept per list after pushes in `order`, with a 0-based `position`.

    `lpush` keeps the newest `maxlen` with position 0 the newest; `rpush` keeps the
    newest `maxlen` with position 0 the oldest kept. A retried push (same
    `identity`) is applied once.
    """
    if identity:
        pushes = pushes.dropDuplicates(list(identity))
    newest_first = [F.col(c).desc() for c in order]
    kept = top_n_per_key(pushes, [key], newest_first, maxlen, salt_by=list(identity or order))
    if mode == "lpush":
        return kept
    if mode != "rpush":
        raise ValueError("mode must be lpush or rpush")
    size = F.count(F.lit(1)).over(Window.partitionBy(key))
    return kept.withColumn("position", (size - 1 - F.col("position")).cast("int"))


def stream_append(entries: DataFrame, key: str, order: Sequence[str], maxlen: int,
                  identity: Sequence[str]) -> DataFrame:
    """Append-only entry streams trimmed exactly to the newest `maxlen` entries."""
    return capped_lists(entries, key, order, maxlen, "lpush", identity)


def write_to_store(df: DataFrame, write_partition: Callable) -> None:
    """Push final entries to a live store, one client per task."""
    df.foreachPartition(write_partition)
