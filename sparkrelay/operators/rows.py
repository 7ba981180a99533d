"""Row mapping with drop and error outcomes, and the run counters it reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RecordMappingError(RuntimeError):
    pass


def map_rows(df: DataFrame, *, drop: Column, error: Column, outputs: dict[str, Column],
             on_record_error: str = "skip") -> tuple[DataFrame, dict]:
    """Apply a column-expressed mapper: `drop` maps a row to nothing, `error` marks a failure.

    Under `skip` a failed row is dropped and counts as an error and a drop;
    under `fail` any failure raises. Returns the mapped rows and the counts
    (emitted, dropped, errored), computed in one aggregation.
    """
    if on_record_error not in ("skip", "fail"):
        raise ValueError("on_record_error must be skip or fail")
    flagged = df.withColumns({"_drop": F.coalesce(drop, F.lit(False)), "_err": F.coalesce(error, F.lit(False))})
    flagged = flagged.withColumn("_err", ~F.col("_drop") & F.col("_err"))
    counts_row = flagged.agg(
        F.count_if(~F.col("_drop") & ~F.col("_err")).alias("emitted"),
        F.count_if(F.col("_drop") | F.col("_err")).alias("dropped"),
        F.count_if(F.col("_err")).alias("errored"),
    ).first()
    counts = counts_row.asDict()
    if on_record_error == "fail" and counts["errored"]:
        raise RecordMappingError(f"{counts['errored']} rows failed the mapper")
    out = flagged.filter(~F.col("_drop") & ~F.col("_err")).select(*[c.alias(n) for n, c in outputs.items()])
    return out, counts
