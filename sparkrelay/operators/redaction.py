"""Redaction of sensitive values in free-form JSON columns.

Keys are matched by name only (trimmed, lower-cased), at any depth; string
values are never searched. Header lists under a key named `headers` hold
`[name, value]` pairs or `{key, value}` objects, and the value of a sensitive
header is replaced. Free-form JSON has no fixed schema, so the rewrite runs in
an Arrow-batched pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from ..streaming.workspace import ship_package

REDACTED = "[REDACTED]"

# Built-in sensitive JSON key names (compared after trimming and lower-casing).
SENSITIVE_KEYS = (
    "access_token", "api_key", "authorization", "client_secret", "cookie", "password", "private_key",
    "refresh_token", "secret", "set-cookie", "token", "x-api-key", "x_api_key",
)

# Built-in sensitive header names (compared lower-cased).
SENSITIVE_HEADERS = (
    "api-key", "authorization", "cookie", "proxy-authorization", "set-cookie", "x-api-key", "x-auth-token",
)


def _redact_header(item, keys: frozenset, headers: frozenset):
    if isinstance(item, list) and len(item) == 2 and isinstance(item[0], str):
        if item[0].lower() in headers:
            return [item[0], REDACTED]
        return [item[0], redact_value(item[1], keys, headers)]
    out = redact_value(item, keys, headers)
    if isinstance(out, dict) and isinstance(out.get("key"), str) and "value" in out and out["key"].lower() in headers:
        out["value"] = REDACTED
    return out


def redact_value(value, keys: frozenset, headers: frozenset):
    """Return a copy with sensitive keys and header values replaced."""
    if isinstance(value, dict):
        out = {}
        for k, v in value.items():
            if k.strip().lower() in keys:
                out[k] = REDACTED
            elif k == "headers" and isinstance(v, list):
                out[k] = [_redact_header(x, keys, headers) for x in v]
            else:
                out[k] = redact_value(v, keys, headers)
        return out
    if isinstance(value, list):
        return [redact_value(x, keys, headers) for x in value]
    return value


def redact_text(text: str | None, keys: frozenset, headers: frozenset) -> str | None:
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return text
    return json.dumps(redact_value(doc, keys, headers), ensure_ascii=False, separators=(",", ":"))


def redact_json(col: Column, spark, extra_keys=(), extra_headers=(), include_common: bool = True) -> Column:
    """Column of JSON text with sensitive keys and headers redacted."""
    ship_package(spark)
    keys = frozenset((SENSITIVE_KEYS if include_common else ()) + tuple(k.strip().lower() for k in extra_keys))
    headers = frozenset((SENSITIVE_HEADERS if include_common else ()) + tuple(h.lower() for h in extra_headers))

    @pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([redact_text(t, keys, headers) if isinstance(t, str) else None for t in texts])

    return redact(col)
