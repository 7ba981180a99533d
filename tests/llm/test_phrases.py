"""Phrase mining against a direct count over small made-up texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sparkrelay.llm import phrases

SCHEMA = "doc_id long, text string, lang string, prefix string, n long"


def direct(rows, least, share, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, size, out = {}, Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(100 * b >= share * a for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, size[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return set(out)


def test_phrases_equal_a_direct_count(spark, monkeypatch):
    rng = random.Random(8)
    words = ["New", "york", "city", "é", "the", "\x1cof", "of", "\u00a0", "x" * 3000]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)]
    texts = [t.replace("of the", "of. the", 1).replace("city é", "city\n\té") for t in texts] + [None, "", " .\n", "New York City! " * 30]
    rows = [(i, t, rng.choice(["en", "fr", None]), "x", 7) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    want = direct([(r[1], r[2]) for r in rows], 10, 50, 40)
    assert {tuple(r) for r in phrases.collocations(docs, top=40).collect()} == want and len(want) > 60
    monkeypatch.setattr(phrases, "HOT_SHARE", 1 / 50)
    assert phrases._common_prefixes(docs.select(F.lit("en").alias("lang"), F.col("text").cast("binary").alias("text")))
    assert {tuple(r) for r in phrases.collocations(docs, top=40).collect()} == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    row = spark.createDataFrame([(3_000_000_001, 4_000_000_000, 5_000_000_003)], "a long, l long, r long")
    assert row.select(F.expr(phrases.SCORE)).first()[0] == 10**6 * 3_000_000_001**2 // (4_000_000_000 * 5_000_000_003)


def test_stripes_are_split_into_chunks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "one two three. " * 40, "en", "x", 7) for i in range(30)], SCHEMA)
    monkeypatch.setattr(phrases, "CHUNK", 100)
    assert [tuple(r)[2:] for r in phrases.collocations(docs).collect()] == [("one two three", 1200, 1200, 1200, 3600, 1_000_000)]
