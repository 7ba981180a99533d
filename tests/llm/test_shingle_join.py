"""Groups of alike texts against a comparison of all pairs, over small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrelay.llm import shingle_join

SCHEMA = "doc_id long, text string, node long, size string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct(rows):
    sets = [shingles(t) for _, t in rows]
    label = [i for i, _ in rows]
    while True:
        new = [min(label[j] for j, b in enumerate(sets) if i == j or a and b and 100 * len(a & b) >= 80 * len(a | b))
               for i, a in enumerate(sets)]
        if new == label:
            return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label)}
        label = new


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    passage = rng.choices(words, k=60)
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(3, 120))
        for _ in range(rng.randint(1, 12)):  # a chain of edits: its ends are less alike than its neighbours
            texts.append(" ".join(text))
            at = rng.randrange(len(text))
            text = text[:at] + rng.choices(words, k=rng.randint(0, 3)) + text[at + rng.randint(0, 3):] or ["x"]
    texts += [" ".join(passage + rng.choices(words, k=rng.choice([4, 9, 12, 14, 17, 40]))) for _ in range(60)]
    texts += ["one two", "One\x0btwo", "two one", None, "", " \n", "\u00a0", "y" * 100_000, "one two three four five", texts[0].upper()]
    return list(enumerate(texts, 100))


def test_groups_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch):
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    want = direct(rows)
    assert len(set(c for _, c in want.values())) < len(want) - 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.alike_groups(table).collect()} == want
    monkeypatch.setattr(shingle_join, "STARS", 1)
    monkeypatch.setattr(shingle_join, "COMMON", 3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.alike_groups(table).collect()} == want


def test_repeated_and_missing_ids(spark):
    long = " ".join(map(str, range(50)))
    table = spark.createDataFrame([(7, long, 0, "x"), (7, "other words", 0, "x"), (3, long + " z", 0, "x"), (None, long, 0, "x"),
                                   (None, "alone", 0, "x"), (7, long, 0, "x")], SCHEMA)
    got = sorted(map(tuple, shingle_join.alike_groups(table).collect()), key=str)
    assert got == sorted([(7, 46, 3), (7, 46, 3), (7, 1, 7), (3, 47, 3), (None, 46, 3), (None, 1, None)], key=str)
    assert shingle_join.alike_groups(table.limit(0)).count() == 0


def test_a_set_travels_once_for_all_its_pairs(spark, tmp_path):
    long = " ".join(map(str, range(60)))
    texts = spark.createDataFrame([(i or None, f"{long} made up {i}") for i in range(30)], "doc_id long, text string")
    marks = shingle_join._marks(texts.coalesce(1), 5, 80, np.empty(0, np.uint64), np.empty(0, np.uint64))
    nodes = marks.select("node", "doc_id").localCheckpoint()
    middle, unnamed = nodes.filter("doc_id = 1").first().node, nodes.filter("doc_id is null").first().node
    pairs = nodes.filter(F.col("node") != middle).select(F.lit(middle).alias("a"), F.col("node").alias("b"), F.lit(120).alias("size"),
                                                             F.lit(1).alias("block"))
    for name, most, blocks in (("one", 10_000, 1), ("many", 1000, 4)):
        compare = shingle_join.Comparison(texts, marks, nodes, shingle_join.Folder(f"{tmp_path}/{name}"), 5, 80)
        placed = compare._split(pairs, most)
        assert placed.select("block").distinct().count() == blocks
        assert compare._within_reach(placed).count() == 29
        assert {r.b for r in compare._compared(placed).collect()} == {r.node for r in nodes.collect()} - {middle, unnamed}


def test_alike_sets_share_a_prefix_under_every_order():
    rng = np.random.default_rng(2)
    none = np.empty(0, np.uint64)
    for size in (1, 4, 5, 9, 10, 57, 300):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = a[: -(-80 * size // 100)]
        for order in shingle_join.ORDERS:
            assert np.intersect1d(shingle_join.prefix(a, order, none, none), shingle_join.prefix(b, order, none, none)).size


def test_fine_counts_bound_what_sets_share():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (4500, 4500))
    for shared in (0, 2500, 4300):
        other = np.concatenate([a[:shared], b[shared:]])
        most = shingle_join.most_shared(shingle_join.fine_counts(a), shingle_join.fine_counts(other))
        assert shared <= most <= len(other)
        assert (180 * most >= 80 * (len(a) + len(other))) == (shared == 4300)  # long sets that share half are told apart
