"""Decode and encode whole columns of framed messages.

Each decoder adds typed payload columns plus `ok`, `error_type` and
`error_message`, so poison rows can be routed without failing the job. The
JSON decoder is entirely JVM-side; Avro and Protobuf bodies are decoded in
Arrow-batched pandas UDFs (see `sparkrelay.functions.codecs`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions import codecs
from ..functions.columns import materialize
from ..functions import frames as fr
from ..functions import json_values as jv
from ..sources.registry import Registry
from ..streaming.workspace import ship_package

ERROR_TOMBSTONE = "TombstoneRecord"
ERROR_FRAME = "DeserializationError"
ERROR_SCHEMA = "UnknownSchemaError"
ERROR_VALIDATION = "SchemaValidationError"
ERROR_BINDING = "BindingMismatchError"


def decode_json_messages(records: DataFrame, registry: Registry, subject: str,
                         reader_schema: dict | None = None, fields=()) -> DataFrame:
    """Add `schema_id`, `doc` (VARIANT of the body), `kinds`, `ok` and error columns.

    A message is ok when framed, its id names a JSON schema of `subject`, the
    body is UTF-8 JSON, an object, and it satisfies the reader schema if one is
    given, else the writer schema the id names. `kinds` holds the JSON kind of
    every schema field and of `fields`, computed once per row.
    """
    value = F.col("value")
    ids = registry.ids(subject, "JSON")
    writers = registry.json_schemas(subject)
    checked = [reader_schema] if reader_schema is not None else list(writers.values())
    names = sorted(set(jv.schema_fields(checked)) | set(fields))
    df = records.withColumns({
        "schema_id": fr.frame_schema_id(value),
        "_framed": fr.framed(value),
        "_text": fr.utf8_text(fr.frame_body(value)),
    })
    df = materialize(df, doc=jv.parse(F.col("_text")))
    df = materialize(df, kinds=jv.kinds(F.col("doc"), names))
    known = F.col("schema_id").isin(ids) if ids else F.lit(False)
    if reader_schema is not None:
        valid = jv.schema_check(F.col("kinds"), reader_schema)
    else:
        valid = jv.schema_check_by_id(F.col("kinds"), F.col("schema_id"), writers)
    df = df.withColumn("_err", _error_struct([
        (value.isNull(), ERROR_TOMBSTONE, "tombstone: null value"),
        (~F.col("_framed"), ERROR_FRAME, "invalid magic byte or frame under 5 bytes"),
        (~known, ERROR_SCHEMA, f"schema id is not a JSON schema of {subject}"),
        (F.col("_text").isNull(), ERROR_FRAME, "payload is not valid utf-8"),
        (F.col("doc").isNull(), ERROR_FRAME, "invalid JSON payload"),
        (jv.kind_of(F.col("kinds"), "_root") != "object", ERROR_VALIDATION, "payload is not a JSON object"),
        (~valid, ERROR_VALIDATION, "payload failed schema validation"),
    ]))
    return df.withColumns({
        "error_type": F.col("_err.t"),
        "error_message": F.col("_err.m"),
        "ok": F.col("_err").isNull(),
    }).drop("_text", "_framed", "_err")


def _error_struct(cond_msgs: list[tuple[Column, str, str]]) -> Column:
    """First matching (type, message) pair as one struct, or null when none matches."""
    expr = None
    for cond, t, m in cond_msgs:
        val = F.struct(F.lit(t).alias("t"), F.lit(m).alias("m"))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def encode_json_messages(df: DataFrame, payload: Column, schema_id: int, schema: dict | None = None) -> DataFrame:
    """Frame compact JSON bodies; with a schema, rows that fail it get `ok = false`."""
    doc = jv.parse(F.to_json(payload))
    ok = jv.schema_check(jv.kinds(doc, jv.schema_fields([schema])), schema) if schema else F.lit(True)
    body = F.encode(F.to_json(payload), "UTF-8")
    return df.withColumns({
        "ok": ok,
        "value": F.when(ok, fr.build_frame(F.lit(schema_id), body)),
    })


# ---------------------------------------------------------------- Avro

_AVRO_SPARK = {"string": "string", "int": "int", "long": "bigint", "boolean": "boolean",
               "float": "float", "double": "double", "bytes": "binary"}


def _avro_field_type(t) -> str:
    if isinstance(t, list):
        branches = [b for b in t if b != "null"]
        if len(branches) != 1:
            raise ValueError("only nullable unions of one type are supported")
        return _avro_field_type(branches[0])
    if isinstance(t, dict):
        return _avro_field_type(t["type"])
    return _AVRO_SPARK[t]


def avro_struct_type(reader: dict) -> str:
    cols = ", ".join(f"{f['name']} {_avro_field_type(f['type'])}" for f in reader["fields"])
    return f"ok boolean, error string, {cols}"


def decode_avro_messages(records: DataFrame, registry: Registry, subject: str, reader_text: str) -> DataFrame:
    """Decode framed Avro bodies written with any registered writer schema of `subject`.

    Each body must hold exactly one record of its writer schema; the record is
    resolved to the reader schema (missing reader fields take their defaults).
    Adds the reader's fields, `schema_id`, `ok`, `error_type` and `error_message`.
    """
    ship_package(records.sparkSession)
    reader = codecs.avro_parse(reader_text)
    writers = {i: codecs.avro_parse(t) for i, t in registry.texts(subject, "AVRO").items()}
    names = [f["name"] for f in reader["fields"]]
    out_type = avro_struct_type(reader)

    @pandas_udf(out_type)
    def decode(sid: pd.Series, body: pd.Series) -> pd.DataFrame:
        rows = []
        for s, b in zip(sid, body):
            rec = {"ok": False, "error": None, **{n: None for n in names}}
            if b is None or pd.isna(s):
                rows.append(rec)
                continue
            w = writers.get(int(s))
            if w is None:
                rec["error"] = "unknown schema id"
                rows.append(rec)
                continue
            try:
                rec.update(codecs.avro_decode(w, reader, bytes(b)))
                rec["ok"] = True
            except codecs.DecodeError as e:
                rec["error"] = str(e)
            rows.append(rec)
        return pd.DataFrame(rows, columns=["ok", "error", *names])

    value = F.col("value")
    ids = list(writers)
    df = records.withColumn("schema_id", fr.frame_schema_id(value))
    known = F.col("schema_id").isin(ids) if ids else F.lit(False)
    df = df.withColumn("_dec", F.when(known, decode(F.col("schema_id"), fr.frame_body(value))))
    df = df.withColumn("_err", _error_struct([
        (value.isNull(), ERROR_TOMBSTONE, "tombstone: null value"),
        (~fr.framed(value), ERROR_FRAME, "invalid magic byte or frame under 5 bytes"),
        (~known, ERROR_SCHEMA, f"schema id is not an AVRO schema of {subject}"),
        (~F.col("_dec.ok"), ERROR_FRAME, "avro payload does not match the writer schema"),
    ]))
    df = df.withColumns({"error_type": F.col("_err.t"), "error_message": F.col("_err.m"),
                         "ok": F.col("_err").isNull()}).drop("_err")
    return df.withColumns({n: F.when(F.col("ok"), F.col(f"_dec.{n}")) for n in names}).drop("_dec")


def encode_avro_messages(df: DataFrame, writer_text: str, schema_id: int) -> DataFrame:
    """Frame Avro bodies of the writer schema's fields taken from same-named columns."""
    ship_package(df.sparkSession)
    writer = codecs.avro_parse(writer_text)
    names = [f["name"] for f in writer["fields"]]

    @pandas_udf("binary")
    def encode(*cols: pd.Series) -> pd.Series:
        out = []
        for vals in zip(*cols):
            rec = {n: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v) for n, v in zip(names, vals)}
            out.append(codecs.avro_encode(writer, rec))
        return pd.Series(out)

    return df.withColumn("value", fr.build_frame(F.lit(schema_id), encode(*[F.col(n) for n in names])))


# ---------------------------------------------------------------- Protobuf

_PROTO_SPARK = {"string": "string", "bytes": "binary", "bool": "boolean", "int32": "int", "sint32": "int",
                "uint32": "bigint", "int64": "bigint", "sint64": "bigint", "uint64": "bigint"}


def decode_protobuf_messages(records: DataFrame, registry: Registry, subject: str, message_type: str) -> DataFrame:
    """Decode framed Protobuf bodies after their message-index path.

    The path must resolve, in the schema the id names, to `message_type`; the
    rest must parse as that message. Absent fields take proto3 defaults.
    """
    ship_package(records.sparkSession)
    schemas = {i: codecs.proto_messages(t) for i, t in registry.texts(subject, "PROTOBUF").items()}
    layout = None
    for msgs in schemas.values():
        for name, fields in msgs:
            if name == message_type:
                layout = fields
    if layout is None:
        raise ValueError(f"no registered message {message_type} under {subject}")
    names = [n for _, (n, _) in sorted(layout.items())]
    cols = ", ".join(f"{n} {_PROTO_SPARK[t]}" for _, (n, t) in sorted(layout.items()))
    out_type = f"ok boolean, error string, {cols}"

    @pandas_udf(out_type)
    def decode(sid: pd.Series, body: pd.Series) -> pd.DataFrame:
        rows = []
        for s, b in zip(sid, body):
            rec = {"ok": False, "error": None, **{n: None for n in names}}
            msgs = schemas.get(int(s)) if b is not None and not pd.isna(s) else None
            if msgs is None:
                rec["error"] = "unknown schema id"
                rows.append(rec)
                continue
            buf = bytes(b)
            try:
                path, pos = codecs.proto_message_indexes(buf)
                if len(path) != 1 or not 0 <= path[0] < len(msgs) or msgs[path[0]][0] != message_type:
                    raise codecs.DecodeError(f"binding mismatch: protobuf message index {path} is not {message_type}")
                rec.update(codecs.proto_decode(msgs[path[0]][1], buf, pos))
                rec["ok"] = True
            except codecs.DecodeError as e:
                rec["error"] = str(e)
            rows.append(rec)
        return pd.DataFrame(rows, columns=["ok", "error", *names])

    value = F.col("value")
    ids = list(schemas)
    df = records.withColumn("schema_id", fr.frame_schema_id(value))
    known = F.col("schema_id").isin(ids) if ids else F.lit(False)
    df = df.withColumn("_dec", F.when(known, decode(F.col("schema_id"), fr.frame_body(value))))
    df = df.withColumn("_err", _error_struct([
        (value.isNull(), ERROR_TOMBSTONE, "tombstone: null value"),
        (~fr.framed(value), ERROR_FRAME, "invalid magic byte or frame under 5 bytes"),
        (~known, ERROR_SCHEMA, f"schema id is not a PROTOBUF schema of {subject}"),
        (F.col("_dec.error").startswith("binding mismatch"), ERROR_BINDING, "binding mismatch: protobuf message index"),
        (~F.col("_dec.ok"), ERROR_FRAME, "protobuf payload does not parse (varint or length)"),
    ]))
    df = df.withColumns({"error_type": F.col("_err.t"), "error_message": F.col("_err.m"),
                         "ok": F.col("_err").isNull()}).drop("_err")
    return df.withColumns({n: F.when(F.col("ok"), F.col(f"_dec.{n}")) for n in names}).drop("_dec")


def encode_protobuf_messages(df: DataFrame, registry: Registry, schema_id: int, message_type: str,
                             message_indexes: tuple[int, ...] = (0,)) -> DataFrame:
    ship_package(df.sparkSession)
    msgs = codecs.proto_messages(registry.entries[schema_id].schema)
    fields = dict(msgs)[message_type]
    names = [n for _, (n, _) in sorted(fields.items())]

    @pandas_udf("binary")
    def encode(*cols: pd.Series) -> pd.Series:
        return pd.Series([codecs.proto_encode(fields, dict(zip(names, vals)), message_indexes) for vals in zip(*cols)])

    return df.withColumn("value", fr.build_frame(F.lit(schema_id), encode(*[F.col(n) for n in names])))
