"""Ordered folds per key that never hold a whole key group in memory.

Rows are hash-partitioned by key and sorted by (key, order) inside each
partition; a `mapInPandas` iterator then walks the sorted stream and carries
only the current key's state across Arrow batches. A hot key still goes to one
task, but it is streamed through in constant memory instead of collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..streaming.workspace import ship_package


def sorted_fold(df: DataFrame, key: Sequence[str], order: Sequence[str], step: Callable, init: Callable,
                emit: Callable, out_schema: str, per_row: bool, columns: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Fold rows of each key in `order`.

    `init()` makes a fresh state, `step(state, row) -> (state, out_row | None)`
    consumes one row (a dict of `columns`), and `emit(key_values, state)`
    gives the final row of a key (or None). With `per_row`, the outputs of
    `step` are returned; otherwise the outputs of `emit`.
    """
    ship_package(df.sparkSession)
    keys = list(key)
    cols = list(dict.fromkeys(keys + list(order) + list(columns)))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ready = df.select(*cols).repartition(n, *[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    out_names = [f.split()[0] for f in out_schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key = None
        state = None
        out: list = []
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != cur_key:
                    if cur_key is not None and not per_row:
                        r = emit(cur_key, state)
                        if r is not None:
                            out.append(r)
                    cur_key, state = k, init()
                state, r = step(state, row)
                if per_row and r is not None:
                    out.append(r)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=out_names)
                out = []
        if cur_key is not None and not per_row:
            r = emit(cur_key, state)
            if r is not None:
                out.append(r)
        if out:
            yield pd.DataFrame(out, columns=out_names)

    return ready.mapInPandas(run, out_schema)


def ttl_passes(df: DataFrame, key: Sequence[str], order: Sequence[str], time_col: str, id_col: str,
               ttl_seconds: float) -> DataFrame:
    """A row passes when its key has no live mark; passing sets a mark living `ttl_seconds`.

    Rows seen while the mark lives do not extend it. Returns (id_col, passed).
    """
    ttl = pd.Timedelta(seconds=ttl_seconds)

    def step(state, row):
        t = row[time_col]
        if state is None or not (t < state + ttl):
            return t, (row[id_col], True)
        return state, (row[id_col], False)

    id_type = dict(df.dtypes)[id_col]
    return sorted_fold(df, key, order, step, lambda: None, None, f"{id_col} {id_type}, passed boolean",
                       per_row=True, columns=[time_col, id_col])
