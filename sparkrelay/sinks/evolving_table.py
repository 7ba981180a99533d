"""Catalog tables that are created from the rows they get and widened when rows bring new fields."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.typed_rows import Field, typed_rows
from .dead_letter import DeadLetterTable

# Types of evolving columns: how the catalog stores them and how values are read.
STORED = {"bigint": "bigint", "double": "double", "string": "string", "boolean": "boolean", "json": "string"}
READ_AS = {"bigint": "INT64", "double": "FLOAT64", "string": "STRING", "boolean": "BOOL", "json": "ANY"}
REQUIRED = "required"
BODY = "__row__"


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Column names that differ by case only are different columns."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class EvolvingTable:
    """A table at `location`, known to the catalog as `name`, unique on `keys`.

    Columns are only ever added. A column's comment holds its logical type and
    whether it is required; only the rows that create the table can require one,
    because rows stored before a column came lack it.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, keys: Sequence[str]):
        self.spark, self.name, self.location, self.keys = spark, _quoted(name), location, list(keys)

    def columns(self) -> list[tuple[str, str, bool]]:
        """(name, type, nullable) of every column, in the order of the table; empty if there is no table."""
        if not self.spark.catalog.tableExists(self.name):
            return []
        notes = [(f.name, f.metadata["comment"].split()) for f in self.spark.table(self.name).schema]
        return [(name, words[0], REQUIRED not in words[1:]) for name, words in notes]

    def widen(self, incoming: Sequence[tuple[str, str, bool]]) -> None:
        """Create the table from (name, type, nullable) columns, sorted by name, or add those it lacks as nullable ones."""
        known = {name for name, _, _ in self.columns()}
        added = [f"{_quoted(n)} {STORED[t]} COMMENT '{t if nullable or known else f'{t} {REQUIRED}'}'"
                 for n, t, nullable in sorted(incoming) if n not in known]
        if not known:
            keys = ",".join(self.keys)
            self.spark.sql(f"CREATE TABLE {self.name} ({', '.join(added)}) USING parquet LOCATION '{self.location}' "
                           f"TBLPROPERTIES ('unique_key' = '{keys}')")
        elif added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(added)})")

    def append(self, rows: DataFrame, text_col: str, rejected: DeadLetterTable) -> None:
        """Append JSON objects; rows with a value that its column can't take go to `rejected` with the failing fields."""
        fields = [Field(name, READ_AS[t], "NULLABLE" if nullable else "REQUIRED") for name, t, nullable in self.columns()]
        typed = typed_rows(rows.select(F.col(text_col).alias(BODY)), BODY, fields).persist()  # typing costs most, and three jobs read its rows
        try:
            rejected.append(typed.filter(~F.col("ok")).select(F.sha2(BODY, 256).alias("record_key"), F.col(BODY).alias("body"), "error_fields"))
            typed.filter("ok").select(*[_quoted(f.name) for f in fields]).write.insertInto(self.name)
        finally:
            typed.unpersist()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
