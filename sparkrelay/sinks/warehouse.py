"""Table loads: parallel copy append and truncate-on-first-flush loads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def copy_append(df: DataFrame, path: str) -> None:
    """Parallel append with no conflict handling.

    Each task writes its own files and the job commit makes them visible
    together, so a failed copy leaves no partial batch. Over JDBC the same is
    `df.write.jdbc(url, table, mode="append")` with one connection per task.
    """
    df.write.mode("append").parquet(path)


def load_batches(batches: Iterable[DataFrame], path: str, write_disposition: str = "truncate",
                 create_if_needed: bool = True, table_exists: bool = True) -> int:
    """Load flushes in order; with `truncate`, only the first non-empty flush replaces the table.

    Returns the number of non-empty flushes written.
    """
    if write_disposition not in ("truncate", "append"):
        raise ValueError("write_disposition must be truncate or append")
    if not table_exists and not create_if_needed:
        raise FileNotFoundError("target table does not exist and may not be created")
    written = 0
    for batch in batches:
        if batch.isEmpty():
            continue
        mode = "overwrite" if (write_disposition == "truncate" and written == 0) else "append"
        batch.write.mode(mode).parquet(path)
        written += 1
    return written
