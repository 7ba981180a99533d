"""Per-value Avro and Protobuf codecs used inside Arrow-batched pandas UDFs.

Spark's `from_avro`/`from_protobuf` need connector jars that are not always on
the classpath; these helpers cover record schemas of primitive fields, nullable
unions and proto3 scalar messages, which is what framed topic payloads carry.
They run per value inside executor tasks; Spark partitions the work.
"""

from __future__ import annotations

import json
import re
import struct


class DecodeError(ValueError):
    pass


# ---------------------------------------------------------------- varints

def read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    out = 0
    while True:
        if pos >= len(buf):
            raise DecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        out |= (b & 0x7F) << shift
        if not b & 0x80:
            return out, pos
        shift += 7
        if shift >= 70:
            raise DecodeError("varint too long")


def zigzag_decode(n: int) -> int:
    return (n >> 1) ^ -(n & 1)


def zigzag_encode(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def write_varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


# ---------------------------------------------------------------- Avro

def avro_parse(text: str) -> dict:
    schema = json.loads(text)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    return schema


def _avro_read(t, buf: bytes, pos: int):
    if isinstance(t, list):
        idx, pos = read_varint(buf, pos)
        idx = zigzag_decode(idx)
        if not 0 <= idx < len(t):
            raise DecodeError("union branch out of range")
        return _avro_read(t[idx], buf, pos)
    if isinstance(t, dict):
        t = t.get("type")
        return _avro_read(t, buf, pos)
    if t == "null":
        return None, pos
    if t == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise DecodeError("bad boolean")
        return bool(buf[pos]), pos + 1
    if t in ("int", "long"):
        raw, pos = read_varint(buf, pos)
        v = zigzag_decode(raw)
        if t == "int" and not -(1 << 31) <= v < (1 << 31):
            raise DecodeError("int out of range")
        return v, pos
    if t == "float":
        if pos + 4 > len(buf):
            raise DecodeError("truncated float")
        return struct.unpack("<f", buf[pos:pos + 4])[0], pos + 4
    if t == "double":
        if pos + 8 > len(buf):
            raise DecodeError("truncated double")
        return struct.unpack("<d", buf[pos:pos + 8])[0], pos + 8
    if t in ("string", "bytes"):
        raw, pos = read_varint(buf, pos)
        n = zigzag_decode(raw)
        if n < 0 or pos + n > len(buf):
            raise DecodeError("truncated string")
        chunk = buf[pos:pos + n]
        if t == "bytes":
            return bytes(chunk), pos + n
        try:
            return chunk.decode("utf-8"), pos + n
        except UnicodeDecodeError as e:
            raise DecodeError("string is not utf-8") from e
    raise DecodeError(f"unsupported avro type {t!r}")


def avro_decode(writer: dict, reader: dict, body: bytes) -> dict:
    """Decode exactly one record with the writer schema and resolve it to the reader's fields."""
    pos = 0
    values = {}
    for f in writer["fields"]:
        values[f["name"]], pos = _avro_read(f["type"], body, pos)
    if pos != len(body):
        raise DecodeError("bytes left over after the record")
    out = {}
    for f in reader["fields"]:
        if f["name"] in values:
            out[f["name"]] = values[f["name"]]
        elif "default" in f:
            out[f["name"]] = f["default"]
        else:
            raise DecodeError(f"schema resolution: reader field {f['name']} has no default")
    return out


def _avro_write(t, v) -> bytes:
    if isinstance(t, list):
        for i, branch in enumerate(t):
            if (v is None) == (branch == "null"):
                return write_varint(zigzag_encode(i)) + _avro_write(branch, v)
        raise ValueError("no union branch for value")
    if isinstance(t, dict):
        return _avro_write(t.get("type"), v)
    if t == "null":
        return b""
    if t == "boolean":
        return b"\x01" if v else b"\x00"
    if t in ("int", "long"):
        return write_varint(zigzag_encode(int(v)))
    if t == "float":
        return struct.pack("<f", v)
    if t == "double":
        return struct.pack("<d", v)
    if t == "string":
        data = v.encode("utf-8")
        return write_varint(zigzag_encode(len(data))) + data
    if t == "bytes":
        return write_varint(zigzag_encode(len(v))) + bytes(v)
    raise ValueError(f"unsupported avro type {t!r}")


def avro_encode(writer: dict, record: dict) -> bytes:
    return b"".join(_avro_write(f["type"], record.get(f["name"], f.get("default"))) for f in writer["fields"])


# ---------------------------------------------------------------- Protobuf

_MESSAGE = re.compile(r"\bmessage\s+(\w+)\s*\{")
_FIELD = re.compile(r"^\s*(?:(optional|repeated)\s+)?(\w+)\s+(\w+)\s*=\s*(\d+)\s*;")

PROTO_SCALARS = {"string", "bytes", "bool", "int32", "int64", "uint32", "uint64", "sint32", "sint64"}


def proto_messages(text: str) -> list[tuple[str, dict[int, tuple[str, str]]]]:
    """Top-level messages of a flat proto3 file in declaration order.

    Each is (name, {field_number: (field_name, type)}). Only the declarations a
    message-index path needs are read; nested messages are not supported.
    """
    out = []
    for m in _MESSAGE.finditer(text):
        depth, i = 1, m.end()
        while i < len(text) and depth:
            depth += {"{": 1, "}": -1}.get(text[i], 0)
            i += 1
        body = text[m.end():i - 1]
        fields = {}
        for stmt in body.split(";"):
            fm = _FIELD.match(stmt + ";")
            if fm:
                fields[int(fm.group(4))] = (fm.group(3), fm.group(2))
        out.append((m.group(1), fields))
    return out


def proto_message_indexes(buf: bytes) -> tuple[list[int], int]:
    """Zigzag varint path after the frame; a lone 0 means [0]."""
    count, pos = read_varint(buf, 0)
    count = zigzag_decode(count)
    if count == 0:
        return [0], pos
    if count < 0:
        raise DecodeError("negative message index count")
    path = []
    for _ in range(count):
        raw, pos = read_varint(buf, pos)
        path.append(zigzag_decode(raw))
    return path, pos


def _proto_default(t: str):
    return "" if t == "string" else b"" if t == "bytes" else False if t == "bool" else 0


def proto_decode(fields: dict[int, tuple[str, str]], buf: bytes, pos: int = 0) -> dict:
    out = {name: _proto_default(t) for name, t in fields.values()}
    while pos < len(buf):
        tag, pos = read_varint(buf, pos)
        number, wire = tag >> 3, tag & 7
        if number == 0:
            raise DecodeError("field number 0")
        decl = fields.get(number)
        if wire == 0:
            v, pos = read_varint(buf, pos)
        elif wire == 1:
            if pos + 8 > len(buf):
                raise DecodeError("truncated fixed64")
            v, pos = buf[pos:pos + 8], pos + 8
        elif wire == 5:
            if pos + 4 > len(buf):
                raise DecodeError("truncated fixed32")
            v, pos = buf[pos:pos + 4], pos + 4
        elif wire == 2:
            n, pos = read_varint(buf, pos)
            if pos + n > len(buf):
                raise DecodeError("truncated length-delimited field")
            v, pos = buf[pos:pos + n], pos + n
        else:
            raise DecodeError(f"unsupported wire type {wire}")
        if decl is None:
            continue
        name, t = decl
        if t in ("string", "bytes"):
            if wire != 2:
                raise DecodeError(f"wire type mismatch for {name}")
            if t == "string":
                try:
                    v = bytes(v).decode("utf-8")
                except UnicodeDecodeError as e:
                    raise DecodeError(f"{name} is not utf-8") from e
            else:
                v = bytes(v)
        elif t in ("int32", "int64", "uint32", "uint64", "sint32", "sint64", "bool"):
            if wire != 0:
                raise DecodeError(f"wire type mismatch for {name}")
            if t in ("sint32", "sint64"):
                v = zigzag_decode(v)
            elif t == "int32":
                v &= 0xFFFFFFFF
                v = v - (1 << 32) if v >= (1 << 31) else v
            elif t == "int64":
                v = v - (1 << 64) if v >= (1 << 63) else v
            elif t == "uint32":
                v &= 0xFFFFFFFF
            elif t == "bool":
                v = bool(v)
        else:
            raise DecodeError(f"unsupported field type {t}")
        out[name] = v
    return out


def proto_encode(fields: dict[int, tuple[str, str]], record: dict, indexes: tuple[int, ...] = (0,)) -> bytes:
    out = bytearray()
    if list(indexes) == [0]:
        out += b"\x00"
    else:
        out += write_varint(zigzag_encode(len(indexes)))
        for i in indexes:
            out += write_varint(zigzag_encode(i))
    for number in sorted(fields):
        name, t = fields[number]
        v = record.get(name)
        if v is None or v == _proto_default(t):
            continue
        if t in ("string", "bytes"):
            data = v.encode("utf-8") if t == "string" else bytes(v)
            out += write_varint((number << 3) | 2) + write_varint(len(data)) + data
        else:
            if t in ("sint32", "sint64"):
                v = zigzag_encode(v)
            out += write_varint((number << 3) | 0) + write_varint(int(v))
    return bytes(out)
