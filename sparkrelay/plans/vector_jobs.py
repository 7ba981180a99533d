"""Dedup jobs over the vector table: TTL marks, semantic existence, greedy dedup, nearest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import semantic
from ..operators.folds import ttl_passes
from .customers import table

THRESHOLD = 0.92
DIM = 32


def read_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table(sf_dir, "vectors"))


def dedup_ttl(spark: SparkSession, sf_dir: str, ttl_seconds: int = 3600) -> DataFrame:
    """Per item key, a row passes when the key's mark has expired; duplicates don't extend it."""
    vecs = read_vectors(spark, sf_dir)
    passed = ttl_passes(vecs, ["item_key"], ["seen_at", "vec_id"], "seen_at", "vec_id", ttl_seconds)
    return vecs.select("vec_id", "item_key").join(passed, "vec_id")


def _usable(spark: SparkSession, sf_dir: str) -> DataFrame:
    return semantic.usable(read_vectors(spark, sf_dir), "embedding", DIM)


def semantic_exists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether any earlier unexpired vector is at least THRESHOLD similar."""
    vecs = _usable(spark, sf_dir)
    edges = semantic.similar_edges(vecs, "vec_id", DIM, THRESHOLD, "seen_at", "expires_at")
    return semantic.exists_earlier(vecs, "vec_id", edges)


def semantic_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedy arrival-order dedup: kept unless similar to an earlier kept, unexpired vector."""
    vecs = _usable(spark, sf_dir)
    edges = semantic.similar_edges(vecs, "vec_id", DIM, THRESHOLD, "seen_at", "expires_at")
    return semantic.greedy_keep(vecs, "vec_id", edges)


def semantic_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate nearest earlier vector and whether it is a duplicate."""
    return semantic.nearest_earlier(_usable(spark, sf_dir), "vec_id", DIM, THRESHOLD)
