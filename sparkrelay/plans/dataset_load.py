"""Delivered datasets into keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from ..sinks.keyed_table import KeyedTable
from ..sources.identity import CheckpointStore
from ..sources.objects import ReadReport, read_objects


def import_objects(spark: SparkSession, prefixes: Mapping[str, tuple[str, str]], schema: Sequence[tuple[str, str]], target: KeyedTable,
                   order: Sequence[str], progress: str, on_record_error: str = "skip") -> dict[str, ReadReport]:
    """Upsert the new objects of several prefixes, each name: (path, format), into one table.

    Per prefix the last object read is saved under `progress` once its rows are
    in the table; importing the same objects again changes nothing. Of rows that
    share a key, the last by `order` stays.
    """
    reports = {}
    for name, (path, fmt) in prefixes.items():
        store = CheckpointStore(spark, f"{progress}/{name}", identity={"path": path, "format": fmt})
        saved = store.load((None,))[0]
        rows, reports[name] = read_objects(spark, path, fmt, schema, on_record_error=on_record_error, after_key=saved)
        if reports[name].checkpoint != saved:
            target.upsert(rows, seq=order)
            store.save((reports[name].checkpoint,))
    return reports
