"""Parameterised SQL reads.

Against a relational database the query runs through Spark's JDBC source
(`jdbc_read_options`): fetch size, query timeout and a read-only session
statement are connection options. Against tables registered in the session,
`run_query` binds named parameters as values with `spark.sql(query, args=...)`,
so a quote inside a value is matched literally and never spliced into SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, query: str, params: dict | None = None) -> DataFrame:
    return spark.sql(query, args=params or {})


def jdbc_read_options(url: str, query: str, *, fetch_size: int = 500, timeout_s: int | None = None,
                      read_only: bool = True, partition_column: str | None = None, lower: int | None = None,
                      upper: int | None = None, num_partitions: int | None = None) -> dict:
    """Options for `spark.read.format("jdbc")`; the query becomes a subquery table."""
    opts = {"url": url, "dbtable": f"({query}) AS q", "fetchsize": str(fetch_size)}
    if timeout_s:
        opts["queryTimeout"] = str(timeout_s)
    if read_only:
        opts["sessionInitStatement"] = "SET SESSION CHARACTERISTICS AS TRANSACTION READ ONLY"
    if partition_column:
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower), "upperBound": str(upper),
                     "numPartitions": str(num_partitions or 8)})
    return opts
