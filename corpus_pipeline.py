"""Corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's docs. `folder` holds the raw
tables; `labels` there trains the toxicity model.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrelay.llm import bpe, exact_dedup, mixing, simhash, toxicity
from sparkrelay.streaming.workspace import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = f"score_{uuid.uuid4().hex}"
    return (docs.withColumn(score, toxicity.toxicity(docs, model)).filter(F.col(score) < toxicity.THRESHOLD)
            .select(docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash: four-word shingles, at most four bits apart."""
    return simhash.keep_one_of_each_group(docs, words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training stream: documents repeated by source weight, in order of training."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the stream, and whether they decode to the text again."""
    found = docs.select("doc_id", "source", "text", bpe.encode_and_decode(spark, F.col("text")).alias("t"))
    return found.select("doc_id", "source", "t.ids", F.size("t.ids").cast("long").alias("n_tokens"),
                        (F.col("t.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents` in `folder`; each result is written to the session's shared folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
