"""Dedup stages keep exactly one row per text or group, whatever the ids; fingerprints hold on long texts."""

import random

from pyspark.sql import functions as F

from sparkrelay.llm import exact_dedup, simhash
from sparkrelay.llm.weighted_fingerprints import fingerprints, likeness

SCHEMA = "doc_id long, text string, row string, tags map<string,int>"
LONG = " ".join(f"word{i}" for i in range(300))


def rows(spark, *pairs):
    return spark.createDataFrame([(i, t, "x", {"a": 1}) for i, t in pairs], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_exact_dedup_keeps_one_row_per_text(spark):
    docs = rows(spark, (1, "a"), (2, "a"), (2, "b"), (3, "c  c"), (3, "c c"), (None, "a"), (None, "d"), (None, "d"), (5, None), (4, ""),
                (7, "e"), (7, "e"))
    got = exact_dedup.drop_copies(docs)
    assert got.columns == docs.columns
    texts = kept(got)
    assert [(i, t.replace("  ", " ")) for i, t in texts] == [(1, "a"), (2, "b"), (3, "c c"), (4, ""), (7, "e"), (None, "d")]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_near_dedup_keeps_one_row_per_group(spark):
    docs = rows(spark, (4, LONG), (6, LONG + " end"), (6, "something else entirely here"), (None, LONG), (None, "alone without an id"),
                (None, "alone without an id"), (8, "twice the same row"), (8, "twice the same row"))
    assert kept(simhash.keep_one_of_each_group(docs)) == sorted([
        (4, LONG), (6, "something else entirely here"), (None, "alone without an id"), (8, "twice the same row")], key=str)


def test_fingerprints_of_texts_with_many_words(spark):
    rng = random.Random(1)
    texts = []
    for i in range(16):
        words = [f"{rng.getrandbits(60):x}" for _ in range(20_000)]
        texts += [(i, 0, " ".join(words)), (i, 1, " ".join(words * 2))]
    prints = fingerprints(spark.createDataFrame(texts, "pair int, side int, text string").repartition(8), ["pair", "side"])
    sides = prints.groupBy("pair").pivot("side", [0, 1]).agg(F.first("fingerprint"))
    share = sides.select(F.avg(likeness(F.col("0"), F.col("1")))).first()[0]
    assert abs(share - 0.5) < 0.05
