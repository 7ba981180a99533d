"""Exact duplicate groups by 128-bit content hash, with the bytes compared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrelay.llm.survivors import ROW, keep_one, row_keys
from sparkrelay.streaming.workspace import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_hash(sha256_hex: Column) -> Column:
    return F.unhex(F.substring(sha256_hex, 1, 32))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are equal after `normal_text`. The row with
    the smallest id of a group stays. Null and empty texts form one group; rows
    that share an id share its decision; a null id never wins over another and
    keeps its row only when its whole group has no id. An empty table gives an
    empty result. Other columns of `docs` are not read.

    Grouping by hash and text is the byte comparison: copies within a partition
    collapse before the shuffle, so a text that fills a third of the table sends
    one row per partition. Rows then find their group by the hash alone; only
    hashes that stand for several texts (none, in practice) are looked up again
    by hash and text. `hash_of` maps the SHA-256 in hex to the group key.
    """
    rows = (docs.select(F.col(id_col).alias("doc_id"), normal_text(F.col(text_col)).alias("body"))
            .withColumn("text_sha256", F.sha2("body", 256))
            .withColumn("content", hash_of(F.col("text_sha256"))))
    texts = rows.groupBy("content", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = cut_lineage(texts.groupBy("content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts")))

    found = rows.drop("body").join(groups.filter("texts = 1").drop("texts"), "content")
    shared = groups.filter("texts > 1").select("content")
    if not shared.isEmpty():
        found = found.unionByName(
            rows.join(shared, "content", "left_semi").join(texts, ["content", "body"]).drop("body"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of `docs` per text, with all its columns: the one with the smallest id.

    Rows with other texts stay even if they share that id. Null ids come last;
    null and empty texts are one text. Only texts whose hash occurs more than
    once are shuffled, to compare their bytes.
    """
    body = normal_text(F.col(text_col))
    marks = cut_lineage(docs.select(F.sha2(body, 256).alias("sha"), F.col(id_col).alias("id"), *row_keys(docs)))
    often = marks.groupBy(content_hash(F.col("sha")).alias("content")).count().filter("count > 1").select("content")
    texts = docs.select(content_hash(F.sha2(body, 256)).alias("content"), body.alias("body")).join(often, "content", "left_semi")
    collided = texts.distinct().groupBy("content").count().filter("count > 1").select("content")
    group = content_hash(F.col("sha"))
    if not collided.isEmpty():  # tell texts of one 128-bit hash apart by the other half
        group = F.unhex("sha")
    return keep_one(docs, marks.select(group.alias("group"), "id", *ROW))
