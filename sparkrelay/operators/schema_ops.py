"""Schema work on dynamic JSON rows: uniform columns, alignment, evolution.

Rows arrive as JSON objects, so field presence (absent vs. present-with-null) is
read from the object's keys, which a fixed DataFrame schema would lose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_values as jv
from ..functions.columns import materialize


def field_names(text: Column) -> Column:
    """Top-level field names of a JSON object text."""
    return F.json_object_keys(text)


def field_set_signature(text: Column) -> Column:
    """Order-free, case-sensitive signature of an object's top-level field names."""
    return F.array_join(F.array_sort(F.array_distinct(field_names(text))), "\u0001")


def uniform_batches(rows: DataFrame, batch_cols: Sequence[str], text_col: str, order_col: str) -> DataFrame:
    """One row per batch: row_count and `accepted` when every row has the first row's field set.

    All signatures equal the first row's exactly when the smallest and the
    largest signature agree, so this is one partial aggregation per batch.
    """
    sig = field_set_signature(F.col(text_col))
    return rows.withColumn("_sig", sig).groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.min("_sig") == F.max("_sig")).alias("accepted"),
        F.min_by("_sig", order_col).alias("_first"),
    ).drop("_first")


def align(rows: DataFrame, text_col: str, conflict_keys: Sequence[str], required: Sequence[str],
          writable: Sequence[str]) -> DataFrame:
    """Status of each row against a target table, checked in the target's order.

    missing_conflict_keys, then missing_required_columns, then no_writable_columns;
    `dropped_columns` lists fields the target cannot take, `drifted` if any.
    """
    names = field_names(F.col(text_col))

    def has(c: str) -> Column:
        return F.array_contains(names, F.lit(c))

    miss_key = F.lit(False)
    for k in conflict_keys:
        miss_key = miss_key | ~has(k)
    miss_req = F.lit(False)
    for c in required:
        miss_req = miss_req | ~has(c)
    any_writable = F.lit(False)
    for c in writable:
        any_writable = any_writable | has(c)
    dropped = F.array_sort(F.array_except(names, F.array(*[F.lit(c) for c in writable])))
    status = (
        F.when(miss_key, "missing_conflict_keys")
        .when(miss_req, "missing_required_columns")
        .when(~any_writable, "no_writable_columns")
        .otherwise("ok")
    )
    return rows.withColumns({"status": status, "dropped_columns": dropped, "drifted": F.size(dropped) > 0})


def projected_values(rows: DataFrame, text_col: str, columns: dict[str, str]) -> DataFrame:
    """Typed target columns plus `<name>__present` flags from a JSON object text."""
    rows = materialize(materialize(rows, _doc=jv.parse(F.col(text_col))), _k=jv.kinds(F.col("_doc")))
    doc, k = F.col("_doc"), F.col("_k")
    out = {}
    for name, sql_type in columns.items():
        want = {"bigint": "integer", "string": "string", "boolean": "boolean", "double": None}[sql_type]
        val = F.variant_get(doc, jv.field_path(name), sql_type)
        out[name] = F.when(jv.kind_of(k, name) == want, val) if want else F.when(jv.kind_of(k, name).isin("integer", "number"), val)
        out[f"{name}__present"] = jv.kind_of(k, name).isNotNull()
    return rows.withColumns(out).drop("_doc", "_k")


_LOGICAL_TYPES = {"integer": "bigint", "string": "string", "boolean": "boolean", "number": "double",
                  "object": "json", "array": "json"}


def _logical() -> Column:
    return F.create_map(*[F.lit(x) for kv in _LOGICAL_TYPES.items() for x in kv])


def field_types(rows: DataFrame, text_col: str, day_col: str) -> DataFrame:
    """One row per (day, field): logical type votes and how often it is non-null."""
    fields = F.from_json(F.col(text_col), "map<string,variant>")
    exploded = rows.select(F.col(day_col).alias("day"), F.explode(fields).alias("field", "v"))
    kind = jv.kind(F.col("v"))
    return exploded.groupBy("day", "field").agg(
        F.collect_set(F.when(kind != "null", F.try_element_at(_logical(), kind))).alias("types"),
        F.count_if(kind != "null").alias("non_null"),
    )


def new_columns(types: Sequence[str], non_null: int, rows: int) -> tuple[str, bool]:
    """(type, nullable) of a field that appears in `rows` payloads with these logical types.

    Several types make it json, nothing but nulls string; it is required only if every payload has a value.
    """
    return (types[0] if len(types) == 1 else "json" if types else "string"), non_null < rows
