"""Column expressions for framed message values and Kafka-style record metadata.

A framed value is one magic byte (0), a big-endian unsigned 32-bit schema id and
the body. Everything here is a JVM-side expression, so it stays inside
whole-stage code generation and scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE_HEX = "00"
FRAME_HEADER_BYTES = 5


def framed(value: Column) -> Column:
    """True when the value is at least 5 bytes long and starts with byte 0."""
    return (
        value.isNotNull()
        & (F.octet_length(value) >= FRAME_HEADER_BYTES)
        & (F.hex(F.substring(value, 1, 1)) == F.lit(MAGIC_BYTE_HEX))
    )


def frame_schema_id(value: Column) -> Column:
    """Big-endian uint32 in bytes 2-5, or null when the value is not framed."""
    return F.when(framed(value), F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"))


def frame_body(value: Column) -> Column:
    """Bytes after the 5-byte frame header, or null when not framed."""
    return F.when(framed(value), F.substring(value, F.lit(6), F.octet_length(value) - F.lit(5)))


def build_frame(schema_id: Column, body: Column) -> Column:
    """Inverse of the split: magic byte, 4-byte big-endian id, body."""
    id_hex = F.lpad(F.hex(schema_id.cast("bigint")), 8, "0")
    return F.concat(F.unhex(F.concat(F.lit(MAGIC_BYTE_HEX), id_hex)), body)


def utf8_text(data: Column) -> Column:
    """Decode binary as UTF-8 text, or null when the bytes are not valid UTF-8."""
    as_text = data.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def std_base64(data: Column) -> Column:
    """Standard padded base64 on one line (Spark's base64 may wrap lines)."""
    return F.regexp_replace(F.base64(data), r"[\r\n]", "")


def first_header(headers: Column, name: str) -> Column:
    """Value bytes of the first header whose name equals `name` exactly."""
    return F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(name)), F.lit(1))["value"]


def first_header_text(headers: Column, name: str) -> Column:
    """First header with that exact name, decoded as UTF-8 (null if absent or invalid)."""
    return utf8_text(first_header(headers, name))


def header_count(headers: Column) -> Column:
    return F.coalesce(F.size(headers), F.lit(0))


def replace_header(headers: Column, name: str, value: Column) -> Column:
    """Drop every header called `name` and append one with the given text value."""
    kept = F.filter(F.coalesce(headers, F.array().cast("array<struct<key:string,value:binary>>")),
                    lambda h: h["key"] != F.lit(name))
    added = F.array(F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value")))
    return F.concat(kept, added)


def delivery_key(*parts: Column) -> Column:
    """Replay-safe identity of a delivery, e.g. topic:partition:offset."""
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_text(ts: Column) -> Column:
    return utc_day(ts).cast("string")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding the instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_instant(text: str) -> Column:
    """A literal instant given in ISO form with a Z suffix, read as UTC."""
    return F.to_timestamp(F.lit(text.replace("Z", "+00:00")), "yyyy-MM-dd'T'HH:mm:ssXXX")


def stream_id_parts(message_id: Column) -> tuple[Column, Column]:
    """A field-stream id 'ms-seq' as a pair of longs (null when malformed)."""
    ms = F.regexp_extract(message_id, r"^(\d+)-(\d+)$", 1)
    seq = F.regexp_extract(message_id, r"^(\d+)-(\d+)$", 2)
    return (
        F.when(ms != "", ms.try_cast("bigint")),
        F.when(seq != "", seq.try_cast("bigint")),
    )


def decimal_long(text: Column) -> Column:
    """Strict base-10 64-bit integer: optional '-', digits only; else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))

