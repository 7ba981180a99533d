"""JSON typing and validation as column expressions over Spark's VARIANT type.

`try_parse_json` keeps the exact JSON kind of every value (64-bit integers stay
BIGINT, fractions become DECIMAL or DOUBLE), which is what strict validation
needs; plain casts and `from_json` would accept "12" as a number or 1.5 as a long.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of a JSON text, or null when the text is not JSON."""
    return F.try_parse_json(text)


_KIND_BY_TYPE = {
    "BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
    "OBJECT": "object", "ARRAY": "array", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
}


def kind(doc: Column, path: str = "$") -> Column:
    """JSON kind at a path: integer, number, string, boolean, null, object, array.

    Null when the path does not exist. `integer` means a JSON integer that fits
    in 64 bits. The variant type is looked up once, through a literal map.
    """
    sub = doc if path == "$" else F.variant_get(doc, path, "variant")
    head = F.regexp_extract(F.schema_of_variant(sub), r"^([A-Z]+)", 1)
    table = F.create_map(*[F.lit(x) for kv in _KIND_BY_TYPE.items() for x in kv])
    return F.try_element_at(table, head)


ROOT = "\u0000root"


def kinds(doc: Column, names=()) -> Column:
    """Map from every top-level field name to its JSON kind, plus the document's own kind.

    Computed once per row from the parsed VARIANT; a map (unlike a struct) is
    not re-expanded into each consumer by the optimizer, which keeps generated
    code small. Look entries up with `kind_of`.
    """
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    field_kinds = F.transform_values(fields, lambda _, v: kind(v))
    root = F.create_map(F.lit(ROOT), kind(doc))
    return F.when(fields.isNull(), root).otherwise(F.map_concat(root, field_kinds))


def kind_of(k: Column, name: str) -> Column:
    """Kind of a top-level field from a `kinds` map (null when absent)."""
    return F.try_element_at(k, F.lit(ROOT if name == "_root" else name))


def field_path(name: str) -> str:
    """Variant path for a top-level field, quoting names that need it."""
    if name.replace("_", "").isalnum():
        return f"$.{name}"
    return "$[" + json.dumps(name) + "]"


def get_long(doc: Column, name: str) -> Column:
    """Field value when it is a JSON integer within 64 bits, else null."""
    p = field_path(name)
    return F.when(kind(doc, p) == "integer", F.variant_get(doc, p, "bigint"))


def get_string(doc: Column, name: str) -> Column:
    """Field value when it is a JSON string, else null."""
    p = field_path(name)
    return F.when(kind(doc, p) == "string", F.variant_get(doc, p, "string"))


def has_field(doc: Column, name: str) -> Column:
    """True when the object has the field, even with a JSON null value."""
    return kind(doc, field_path(name)).isNotNull()


def canonical(doc: Column) -> Column:
    """Compact JSON with object keys sorted by code point, non-ASCII unescaped."""
    return F.to_json(doc)


def canonical_text(text: Column) -> Column:
    return canonical(parse(text))


_TYPE_KINDS = {
    "integer": ("integer",),
    "number": ("integer", "number"),
    "string": ("string",),
    "boolean": ("boolean",),
    "null": ("null",),
    "object": ("object",),
    "array": ("array",),
}


def _type_check(k: Column, declared) -> Column:
    names = declared if isinstance(declared, list) else [declared]
    kinds = sorted({x for n in names for x in _TYPE_KINDS.get(n, ())})
    return k.isin(*kinds) if kinds else F.lit(True)


def schema_fields(schemas) -> list[str]:
    """Every property or required name of the given schemas, sorted."""
    names = set()
    for sc in schemas:
        names.update(sc.get("required", []))
        names.update(sc.get("properties", {}).keys())
    return sorted(names)


def schema_check(k: Column, schema: Mapping) -> Column:
    """True when a document satisfies a JSON Schema's type, required and properties.

    `k` is the struct built by `kinds` for at least the schema's fields. The
    keywords covered are those registry schemas of record payloads use: `type`,
    `required` and per-property `type`; extra properties are allowed.
    """
    cond = F.lit(True)
    if "type" in schema:
        cond = cond & _type_check(kind_of(k, "_root"), schema["type"])
    for name in schema.get("required", []):
        cond = cond & kind_of(k, name).isNotNull()
    for name, prop in schema.get("properties", {}).items():
        if "type" in prop:
            kn = kind_of(k, name)
            cond = cond & (kn.isNull() | _type_check(kn, prop["type"]))
    return F.coalesce(cond, F.lit(False))


def schema_check_by_id(k: Column, schema_id: Column, schemas: Mapping[int, Mapping]) -> Column:
    """Validate against the schema chosen per row by id; unknown ids fail."""
    expr = None
    for sid, schema in sorted(schemas.items()):
        branch = schema_check(k, schema)
        expr = F.when(schema_id == F.lit(sid), branch) if expr is None else expr.when(schema_id == F.lit(sid), branch)
    if expr is None:
        return F.lit(False)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))
