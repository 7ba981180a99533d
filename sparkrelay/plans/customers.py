"""Shared reading and decoding of the customer topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..functions import json_values as jv
from ..operators.messages import decode_json_messages
from ..sources.log import distinct_records, read_log
from ..sources.registry import Registry

TOPIC = "crm.customers"
SUBJECT = "crm.customers-value"
PAYLOAD_FIELDS = ("id", "name", "customer_id", "tenant", "email", "tier")


def table(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def load_registry(spark: SparkSession, sf_dir: str) -> Registry:
    return Registry.load(spark, table(sf_dir, "registry"))


def customer_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct records of the customer topic (redeliveries collapsed)."""
    log = read_log(spark, table(sf_dir, "topic_log")).filter(F.col("topic") == TOPIC)
    return distinct_records(log)


def with_payload(decoded: DataFrame) -> DataFrame:
    """Typed top-level payload fields of ok messages (null when absent or mistyped)."""
    doc = F.col("doc")
    ok = F.col("ok")

    def typed(name: str, want: str, sql_type: str):
        return F.when(ok & (jv.kind_of(F.col("kinds"), name) == want), F.variant_get(doc, jv.field_path(name), sql_type))

    return decoded.withColumns({
        "delivery_key": fr.delivery_key(F.col("topic"), F.col("partition"), F.col("offset")),
        "p_id": typed("id", "integer", "bigint"),
        "p_name": typed("name", "string", "string"),
        "p_customer_id": typed("customer_id", "integer", "bigint"),
        "p_tenant": typed("tenant", "string", "string"),
        "p_email": typed("email", "string", "string"),
        "p_tier": typed("tier", "string", "string"),
    })


def decoded_customers(spark: SparkSession, sf_dir: str, records: DataFrame | None = None,
                      registry: Registry | None = None) -> DataFrame:
    registry = registry or load_registry(spark, sf_dir)
    records = records if records is not None else customer_records(spark, sf_dir)
    return with_payload(decode_json_messages(records, registry, SUBJECT, fields=PAYLOAD_FIELDS))


def customer_transform(decoded: DataFrame) -> DataFrame:
    """Display row of a customer event; `transform_error` is set when it must not load.

    Tenant is the first `tenant` header as UTF-8, else the payload's tenant; the
    event type is the first `event_type` header. The name `reject-me` is refused.
    """
    tenant = F.coalesce(fr.first_header_text(F.col("headers"), "tenant"), F.col("p_tenant"))
    event_type = fr.first_header_text(F.col("headers"), "event_type")
    err = (
        F.when(F.col("p_name") == "reject-me", F.lit("name rejected by transform"))
        .when(tenant.isNull(), F.lit("no tenant header or payload tenant"))
        .when(event_type.isNull(), F.lit("no event_type header"))
    )
    return decoded.withColumns({
        "tenant": tenant,
        "event_type": event_type,
        "display_name": F.upper(F.col("p_name")),
        "transform_error": F.when(F.col("ok"), err),
    })
