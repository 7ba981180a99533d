"""Delivered datasets: objects of delimited text, JSON lines or Parquet under a prefix, read with one declared schema.

The format makes no difference to a value. Delimited text is read with quoted
fields that may hold line breaks, quotes and delimiters. Objects are chosen by
key before anything in them is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import BadRecordError

FORMATS = ("csv", "json", "parquet")
CORRUPT = "__corrupt__"
KEY = "__key__"
# Quotes inside a quoted field are doubled; white space and empty fields are part of the data.
CSV = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "encoding": "UTF-8"}
WHOLE = r"^[+-]?\d+$"


@dataclass
class ReadReport:
    """What a read left out, and the last object it covers."""

    dropped: int
    checkpoint: str | None


def write_objects(rows: DataFrame, path: str, fmt: str, delimiter: str = ",") -> None:
    """Write rows so that `read_objects` gives the same values back, except that empty strings become null."""
    writer = rows.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV, sep=delimiter, quoteAll="true", nullValue="", emptyValue="")
    writer.save(path)


def _typed(name: str, sql_type: str, fmt: str) -> tuple[Column, Column]:
    """A field's value, and whether what was delivered fits its type."""
    value = F.col(f"`{name}`")
    if sql_type == "string":
        return F.when(value != "", value), F.lit(True)
    if fmt == "csv":
        fits = value.isNull() | (value == "") | (value.rlike(WHOLE) if sql_type in ("int", "bigint") else F.lit(True))
        typed = F.when(fits, value.try_cast(sql_type))
        return typed, fits & (typed.isNotNull() | value.isNull() | (value == ""))
    return value.cast(sql_type), F.lit(True)


def read_objects(spark: SparkSession, path: str, fmt: str, schema: Sequence[tuple[str, str]], *, delimiter: str = ",",
                 on_record_error: str = "skip", after_key: str | None = None) -> tuple[DataFrame, ReadReport]:
    """Rows of all objects under `path` whose name is greater than `after_key`, with the fields of `schema` (name, SQL type).

    Records that break the schema are dropped and counted, or fail the read
    (`on_record_error`). An empty string counts as null in every format. The
    report's checkpoint is the last object read; rows come from whole objects only.
    """
    if fmt not in FORMATS or on_record_error not in ("skip", "fail"):
        raise ValueError(f"format must be one of {FORMATS} and on_record_error skip or fail")
    names = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    keys = names.filter(F.substring_index("path", "/", -1) > F.lit(after_key)) if after_key is not None else names
    files = [r.path for r in keys.collect()]  # names of objects, not their content
    last = max((f.rsplit("/", 1)[1] for f in files), default=after_key)
    declared = ", ".join(f"`{n}` {t}" for n, t in schema)
    if not files:
        return spark.createDataFrame([], declared), ReadReport(0, last)
    if fmt == "parquet":
        rows = spark.read.parquet(*files)
        rows = rows.select(*[F.col(f"`{n}`") if n in rows.columns else F.lit(None).alias(n) for n, _ in schema], F.lit(None).alias(CORRUPT))
    else:
        text = fmt == "csv"
        reader = spark.read.schema(", ".join(f"`{n}` {'string' if text else t}" for n, t in schema) + f", {CORRUPT} string")
        options = CSV | {"sep": delimiter, "enforceSchema": "false"} if text else {}
        rows = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, **options).format(fmt).load(files)
    parts = {n: _typed(n, t, fmt) for n, t in schema}
    good = F.col(CORRUPT).isNull()
    for _, fits in parts.values():
        good = good & F.coalesce(fits, F.lit(False))
    rows = rows.select(*[value.alias(n) for n, (value, _) in parts.items()], good.alias(CORRUPT))
    # Counting every field keeps them all in the scan; a parser that skips a field can't find it broken.
    dropped = rows.agg(F.count_if(~F.col(CORRUPT)), *[F.count(f"`{n}`") for n, _ in schema]).first()[0]
    if dropped and on_record_error == "fail":
        raise BadRecordError(f"{dropped} bad records")
    return rows.filter(CORRUPT).drop(CORRUPT), ReadReport(dropped, last)
