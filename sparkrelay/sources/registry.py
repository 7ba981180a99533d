"""Schema registry snapshots.

A registry is a small table (schema_id, subject, version, schema_type, schema,
registered_at). Lookups by id become literal maps in the plan, so decoding a
log never joins against it. It grows with the number of schema versions, not
with the messages.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    schema_type: str
    schema: str


class Registry:
    def __init__(self, table: DataFrame, entries: list[RegisteredSchema]):
        self.table = table
        self.entries = {e.schema_id: e for e in entries}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Registry":
        return cls.from_table(spark.read.parquet(path))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Registry":
        rows = table.select("schema_id", "subject", "version", "schema_type", "schema").collect()
        entries = [RegisteredSchema(int(r.schema_id), r.subject, int(r.version), r.schema_type, r.schema) for r in rows]
        return cls(table, entries)

    def ids(self, subject: str | None = None, schema_type: str | None = None) -> list[int]:
        return sorted(
            e.schema_id for e in self.entries.values()
            if (subject is None or e.subject == subject) and (schema_type is None or e.schema_type == schema_type)
        )

    def json_schemas(self, subject: str) -> dict[int, dict]:
        return {i: json.loads(self.entries[i].schema) for i in self.ids(subject, "JSON")}

    def texts(self, subject: str, schema_type: str) -> dict[int, str]:
        return {i: self.entries[i].schema for i in self.ids(subject, schema_type)}

    def version_of(self, schema_id: int) -> int:
        return self.entries[schema_id].version

    def _lookup(self, schema_id: Column, attr: str, sql_type: str) -> Column:
        if not self.entries:
            return F.lit(None).cast(sql_type)
        ids = sorted(self.entries)
        m = F.map_from_arrays(
            F.array(*[F.lit(i).cast("bigint") for i in ids]),
            F.array(*[F.lit(getattr(self.entries[i], attr)).cast(sql_type) for i in ids]),
        )
        return F.try_element_at(m, schema_id.cast("bigint"))

    def subject_of(self, schema_id: Column) -> Column:
        return self._lookup(schema_id, "subject", "string")

    def type_of(self, schema_id: Column) -> Column:
        return self._lookup(schema_id, "schema_type", "string")

    def version_col(self, schema_id: Column) -> Column:
        return self._lookup(schema_id, "version", "int")

    def latest(self) -> DataFrame:
        """Latest registered schema per subject: the greatest version wins."""
        t = self.table
        return t.groupBy("subject").agg(
            F.max("version").alias("version"),
            F.max_by("schema_id", "version").alias("schema_id"),
            F.max_by("schema_type", "version").alias("schema_type"),
            F.max_by("schema", "version").alias("schema"),
        )

    def resolve_for_write(self, subject: str, schema_text: str, schema_type: str, auto_register: str = "disabled") -> int | None:
        """Id to write with: an equal registered schema, after normalising layout.

        `always` and `missing_subject` describe whether a writer may register;
        with no registration possible offline, a missing schema is an error.
        """
        target = _normalise(schema_text, schema_type)
        ids = self.ids(subject, schema_type)
        if ids:
            latest = max(ids, key=lambda i: self.entries[i].version)
            if _normalise(self.entries[latest].schema, schema_type) == target:
                return latest
            for i in sorted(ids, key=lambda i: -self.entries[i].version):
                if _normalise(self.entries[i].schema, schema_type) == target:
                    if auto_register == "disabled":
                        return i
        if auto_register in ("always", "missing_subject") and (auto_register == "always" or not ids):
            raise LookupError("schema registration needs a live registry client")
        raise LookupError(f"no registered {schema_type} schema of {subject} equals the writer schema")


def _normalise(text: str, schema_type: str):
    if schema_type in ("JSON", "AVRO"):
        return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))
    return " ".join(text.split())
