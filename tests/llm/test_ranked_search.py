"""Ranked search against a direct computation over small made-up texts."""

import math
import random
import re
from collections import Counter

from sparkrelay.llm import ranked_search

DOCS = "doc_id long, text string, item long, score string"
ITEMS = "item_id string, text string, doc_id long"


def direct(docs, items, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    held = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in held:
            m = 100 - 50 + 50 * c.total() * n_docs // max(1, words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, d is None, d))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top])]
    return sorted(out, key=str)


def test_search_equals_a_direct_computation(spark, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdé漢1", k=rng.randint(1, 3))) for _ in range(80)] + ["the"] * 40
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 50)))) for i in range(300)]
    docs += [(1000 + i, "The a_b THE! copied-text") for i in range(60)] + [(5, "the é"), (5, "the é"), (None, "the É é"), (7, None), (8, " \n")]
    docs.append((9, "the " * 30_000 + "x" * 100_000))
    items = [(str(i), " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(20)]
    items += [("copied", "copied text text"), ("none", None), ("blank", "!"), ("absent", "nowhere"), ("the", "the"), ("the", "the")]
    rows = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], DOCS)
    asked = spark.createDataFrame([(i, t, 3) for i, t in items], ITEMS)
    want = direct(docs, items, 10)
    assert sorted(map(tuple, ranked_search.search(rows, asked, top=10).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK", 16)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 7)
    assert sorted(map(tuple, ranked_search.search(rows, asked, top=10).collect()), key=str) == want


def test_search_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, "the end", 1, "x")], DOCS)
    asked = spark.createDataFrame([("a", "end", 3)], ITEMS)
    assert ranked_search.search(rows.limit(0), asked).count() == 0
    assert ranked_search.search(rows, asked.limit(0)).count() == 0
    assert [r.doc_id for r in ranked_search.search(rows, asked).collect()] == [1]
