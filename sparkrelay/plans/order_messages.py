"""Jobs over the Avro order topic and the Protobuf invoice topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import frames as fr
from ..operators.messages import decode_avro_messages, decode_protobuf_messages
from ..operators.poison import store_poison, to_dlq_records
from ..sinks.dataset import write_dataset as write_dataset_files
from ..sinks.dead_letter import DeadLetterTable
from ..sinks.topic import choose_topic, topic_rows
from ..sources.log import distinct_records, read_log, read_log_stream
from ..sources.registry import Registry
from ..streaming.entry_streams import keep_newest, read_entries
from ..streaming.runner import drain
from ..streaming.workspace import job_dir
from .customers import load_registry, table

ORDERS = "shop.orders"
ORDERS_SUBJECT = "shop.orders-value"
INVOICES = "billing.invoices"
INVOICES_SUBJECT = "billing.invoices-value"


def _records(spark: SparkSession, sf_dir: str, topic: str) -> DataFrame:
    log = read_log(spark, table(sf_dir, "topic_log")).filter(F.col("topic") == topic)
    return distinct_records(log).filter(F.col("value").isNotNull())


def decode_orders(records: DataFrame, registry: Registry) -> DataFrame:
    """Order messages resolved to the subject's version-2 reader schema."""
    reader_id = [i for i in registry.ids(ORDERS_SUBJECT, "AVRO") if registry.version_of(i) == 2][0]
    dec = decode_avro_messages(records, registry, ORDERS_SUBJECT, registry.entries[reader_id].schema)
    return dec.withColumn("delivery_key", fr.delivery_key(F.col("topic"), F.col("partition"), F.col("offset")))


def decoded_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode_orders(_records(spark, sf_dir, ORDERS), load_registry(spark, sf_dir))


def avro_messages(spark: SparkSession, sf_dir: str, dlq_path: str | None = None) -> DataFrame:
    """Decoded orders; undecodable messages are flagged and dead-lettered."""
    dec = decoded_orders(spark, sf_dir)
    dlq = DeadLetterTable(spark, dlq_path or f"{job_dir(spark, 'order-decode')}/dlq", "delivery_key")
    store_poison(dec, dlq, "orders-decode", f"kafka:{ORDERS}")
    return dec.select("delivery_key", "ok", "order_id", "amount", "currency")


def protobuf_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoices decoded after a message-index path that must name InvoiceIssued."""
    registry = load_registry(spark, sf_dir)
    dec = decode_protobuf_messages(_records(spark, sf_dir, INVOICES), registry, INVOICES_SUBJECT, "InvoiceIssued")
    dec = dec.withColumn("delivery_key", fr.delivery_key(F.col("topic"), F.col("partition"), F.col("offset")))
    return dec.select("delivery_key", "ok", "invoice_id", "amount_cents", "customer_id")


def load_order_streams(spark: SparkSession, log_path: str, registry: Registry, dlq_path: str, checkpoint: str,
                       size: int = 100) -> DataFrame:
    """Order topic into one entry stream per customer key, each trimmed to its `size` newest orders.

    Returns the streams as they stand after the run: kv_key, position (0 is the
    newest) and the order. Undecodable messages go to the dead-letter table.
    """
    dlq = DeadLetterTable(spark, dlq_path, "delivery_key")

    def orders() -> DataFrame:
        return decode_orders(read_log_stream(spark, log_path).filter(F.col("topic") == ORDERS), registry)

    def store(batch: DataFrame, batch_id: int) -> None:
        dlq.append(to_dlq_records(batch, "orders-to-kv", "deserialize", f"kafka:{ORDERS}"))

    drain(orders().filter(~F.col("ok")), store, f"{checkpoint}/poison")
    order = ["micros", "partition", "offset"]
    valid = orders().filter(F.col("ok") & F.col("key").isNotNull()).withColumn("micros", F.unix_micros("timestamp"))
    keep_newest(valid, "key", order, ["order_id", "amount", "currency"],
                size, f"{checkpoint}/entries")
    newest = Window.partitionBy("key").orderBy(*[F.desc(c) for c in order])
    return read_entries(spark, f"{checkpoint}/entries").select(
        F.col("key").alias("kv_key"), (F.row_number().over(newest) - 1).alias("position"), "order_id", "amount", "currency")


def topic_to_kv_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer key, the newest 100 decoded orders as an entry stream."""
    work = job_dir(spark, "order-streams")
    return load_order_streams(spark, table(sf_dir, "topic_log"), load_registry(spark, sf_dir), f"{work}/dlq", f"{work}/checkpoint")


def write_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded orders written as day-partitioned JSON lines under a fresh run, read back."""
    dec = decoded_orders(spark, sf_dir).filter(F.col("ok"))
    rows = dec.select("order_id", "amount", "currency", fr.utc_day_text(F.col("timestamp")).alias("dt"))
    root = f"{job_dir(spark, 'order-export')}/exports"
    run_path = write_dataset_files(rows, root, run_id="run-1", fmt="json", partition_by=["dt"],
                                   max_records_per_file=10_000)
    back = spark.read.schema("order_id string, amount int, currency string").json(run_path)
    return back.withColumn("dt", F.regexp_extract(F.input_file_name(), r"dt=(\d{4}-\d{2}-\d{2})", 1))


def orders_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the order table published to a topic per status, one partition per customer; read back from the log."""
    orders = spark.read.parquet(table(sf_dir, "orders"))
    total = F.col("o_totalprice").try_cast("decimal(38,2)").cast("string")
    rows = topic_rows(
        orders,
        topic=choose_topic(F.concat(F.lit("shop.orders."), F.when(F.col("o_orderstatus") != "", F.col("o_orderstatus"))),
                           "shop.orders.other"),
        key=F.concat(F.lit("cust-"), F.col("o_custkey").cast("string")),
        value=F.to_json(F.struct(F.col("o_orderkey").alias("order_id"), total.alias("total"),
                                 F.col("o_orderpriority").alias("priority")), {"ignoreNullFields": "false"}),
        headers=F.array().cast("array<struct<key string, value binary>>"),
        source_key=F.col("o_orderkey"),
        partition=F.pmod(F.col("o_custkey"), F.lit(12)).cast("int"),
        timestamp=F.col("o_orderdate").cast("timestamp_ntz"))
    path = f"{job_dir(spark, 'orders-publish')}/log"
    rows.write.parquet(path)
    since = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return spark.read.parquet(path).select(
        F.col("source_delivery_key").cast("bigint").alias("order_key"), "topic", "key", "partition",
        F.floor(F.timestamp_diff("MICROSECOND", since, F.col("timestamp")) / 1000).cast("bigint").alias("timestamp_ms"),
        "value")
