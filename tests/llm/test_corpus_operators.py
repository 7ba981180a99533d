"""Corpus operators against brute force, round trips and held-out rows, on small made-up tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrelay.llm import (
    bpe, exact_dedup, language_id, licenses, mixing, personal_data, queries, simhash, token_counts, toxicity,
)
from sparkrelay.llm.components import components
from sparkrelay.llm.gray_index import linked_groups
from sparkrelay.llm.pretokens import CHUNK

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id long"
WORDS = "river stone window garden the a of and letter morning paper silver bridge under over".split()


def docs(spark, texts, sources=("a", "b", None)):
    """Documents with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], len(t or ""), "x", 0)
                                  for i, t in enumerate(texts)], SCHEMA)


def sentences(n, seed=1, size=40):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(5, size))) for _ in range(n)]


ODD = [None, "", " \n\t", "é漢字 ½", "a" * 50_000, "same  text", "same text", "same text", "x<|endoftext|>y", "<b>1.2.3.4</b>"]


@pytest.fixture(scope="module")
def odd(spark):
    return docs(spark, ODD)


def test_exact_groups(spark, odd):
    got = {r.doc_id: r for r in exact_dedup.exact_groups(odd).collect()}
    assert [got[i].keep_id for i in range(8)] == [0, 0, 2, 3, 4, 5, 5, 5]
    assert got[6].group_size == 3 and not got[6].kept
    assert got[5].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    collide = exact_dedup.exact_groups(odd, hash_of=lambda sha: F.substring(sha, 1, 0)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in collide} == {(i, r.keep_id, r.group_size) for i, r in got.items()}
    assert exact_dedup.exact_groups(odd.limit(0)).count() == 0
    assert exact_dedup.drop_copies(odd).columns == odd.columns and exact_dedup.drop_copies(odd).count() == 7


def test_gray_index_finds_every_group():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    x = base[rng.integers(0, 60, 900)]
    for _ in range(6):
        x = x ^ np.where(rng.random(900) < 0.5, np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64), np.uint64(0))
    x = np.unique(x)
    near = np.bitwise_count(x[:, None] ^ x[None, :]) <= 4
    label = np.arange(len(x))
    while ((new := np.where(near, label, len(x)).min(1)) != label).any():
        label = new
    found = linked_groups(x, 4)
    assert len(set(zip(label, found))) == len(set(label)) == len(set(found))


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(40)}


def test_near_copies(spark, odd, monkeypatch):
    text = " ".join(sentences(8, size=60))
    rows = docs(spark, [text, text + " end", *sentences(30), None, ""])
    monkeypatch.setattr(simhash, "CELL_SIZE", 4)
    monkeypatch.setattr(simhash, "CELL_LIMIT", 3)
    got = simhash.near_copies(rows).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in got}
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in got} == label
    assert label[1] == 0 and prints[32] == 0 and label[33] == 32
    assert simhash.keep_one_of_each_group(odd).columns == odd.columns
    assert simhash.near_copies(odd.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rows = docs(spark, sentences(300) + [None, ""], sources=("b", "a", "a", None, "c"))
    got = mixing.mix(rows, ["doc_id", "source"]).collect()
    total = sum(r["size"] for r in got)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.row.source] += r["size"]
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
        assert r.taken <= 2 * r["size"] and all(0 <= p.position <= 1 for p in r.passes)
    names = ["a", "b", "c", None]
    weight, want, free, left = dict(zip(names, (3, 1, 2, 3))), {}, set(names), 1.5 * total
    while True:
        level = left / sum(weight[n] for n in free)
        full = {n for n in free if level * weight[n] > 2 * sizes[n]}
        if not full:
            break
        want |= {n: 2 * sizes[n] for n in full}
        left -= sum(2 * sizes[n] for n in full)
        free -= full
    want |= {n: level * weight[n] for n in free}
    assert all(abs(target[n] - want[n]) < 1e-6 * total and abs(taken[n] - want[n]) <= 1 for n in names)
    stream = mixing.mixed_documents(rows)
    assert stream.columns == rows.columns
    assert sum(len((r.text or "").split()) for r in stream.collect()) == sum(taken.values())


def test_training_time_inverts_the_schedule(spark):
    schedule = (0.5, 1.0, 1.5)
    for share in (0.0, 0.1, 0.5, 0.9, 1.0):
        time = spark.range(1).select(mixing.training_time(F.lit(share), schedule).alias("t")).first().t
        steps = (np.arange(100_000) + 0.5) / 100_000
        weight = np.interp(steps, (0, 0.5, 1), schedule)
        assert abs(weight[steps < time].sum() / weight.sum() - share) < 1e-4


def test_bpe_equals_the_tokenizers_library(spark, odd):
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("ab 'st\n\t\x1f\x85é1½_.漢　  ") for _ in range(rng.randint(1, 90))) for _ in range(200)]
    got = docs(spark, texts).select("doc_id", bpe.encode(spark, F.col("text")).alias("ids"))
    both = docs(spark, texts).select("doc_id", bpe.encode_and_decode(spark, F.col("text")).alias("t"))
    together = {r.doc_id: r.t for r in both.collect()}
    for r in got.select("*", bpe.decode(spark, F.col("ids")).alias("back")).collect():
        assert (together[r.doc_id].ids, together[r.doc_id].decoded) == (r.ids, r.back)
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids and r.back == text


def test_token_counts_equal_a_direct_search():
    scores = {b"a": -1.0, b"b": -1.5, b"c": -2.0, b"ab": -1.2, b"abc": -4.0, b"bc": -1.1, b" ": -1.0, b" a": -1.6}
    trie = token_counts.PrefixTrie(scores)

    def best(word):
        return max(((s + r[0], r[1] - 1) for p, s in scores.items() if word.startswith(p) for r in [best(word[len(p):])]),
                   default=(0.0, 0) if not word else (-1e9, 0))

    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 9)))
        assert trie.text(text) == sum(-best(w.encode())[1] for c in CHUNK.findall(text) for w in trie.split(c))


def test_language_on_held_out_texts(spark, odd):
    rng = random.Random(4)
    parts = {"xx": "tha ing ou er st".split(), "yy": "quo zar mi lel ux".split()}
    made = [(name, " ".join("".join(rng.choices(p, k=2)) for _ in range(60))) for _ in range(60) for name, p in parts.items()]
    model = language_id.train([t for _, t in made[:80]], [n for n, _ in made[:80]])
    assert [x for x, _ in model.predict([t for _, t in made[80:]])] == [n for n, _ in made[80:]]
    got = odd.select("doc_id", language_id.identify(odd, model).alias("f")).select("doc_id", "f.*").collect()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {0, 1, 2} and all(0 <= r.score <= 1 for r in got)
    assert language_id.fit(odd.limit(0)) is None


def test_toxicity_on_held_out_texts(spark, odd):
    insults = ["blorgan", "blorgish", "blorgum", "blorgette", "blorgy"]  # invented for this test
    rng = random.Random(6)
    clean = ["".join(rng.choices("ka lo mi ren sut vel dor pan".split(), k=3)) for _ in range(300)]
    texts, labels = [], []
    for i in range(240):
        words = rng.choices(clean, k=40)
        if i % 3 == 0:
            words[5:7] = rng.sample(insults, 2)
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(texts[:180], labels[:180])
    found = [int(s >= toxicity.THRESHOLD) for s in model.scores(texts[180:])]
    assert sum(a == b for a, b in zip(found, labels[180:])) >= 57
    scores = [r.s for r in odd.select(toxicity.toxicity(odd, model).alias("s")).collect()]
    assert all(0 <= s < toxicity.THRESHOLD for s in scores)


def test_personal_data(spark):
    # Addresses and numbers are invented.
    text = ["mail a.b@x.example.com_c@d.org or 1.2.3.4.5 and 300.1.1.1", "card 4111 1111-1111 1111 call +1 (202) 555-0100.",
            "é zorblat q@w.example now", "ü the zorblat q@w.example again", None, "plain text", "9" * 4000, "a@" * 3000]
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, text)).collect()}
    shown = {i: [(s.kind, (text[i] or "")[s.start:s.end]) for s in r.spans] for i, r in got.items()}
    assert shown[0] == [("email", "a.b@x.example.com"), ("email", "_c@d.org"), ("ip", "1.2.3.4")]
    assert shown[1] == [("card", "4111 1111-1111 1111"), ("phone", "+1 (202) 555-0100")]
    assert shown[2] == [("term", "zorblat"), ("email", "q@w.example")] and len(shown[3]) == 2
    assert not any(shown[i] for i in (4, 5, 6, 7))
    rows = docs(spark, text).join(personal_data.find_personal_data(docs(spark, text)), "doc_id")
    clean = {r.doc_id: r.c for r in rows.select("doc_id", personal_data.sanitised(F.col("text"), F.col("spans")).alias("c")).collect()}
    assert clean[1] == "card [CARD] call [PHONE]." and clean[2] == "é  [EMAIL] now"


def terms_of(spark, text):
    got = personal_data.find_personal_data(docs(spark, text)).collect()
    return {r.doc_id: [text[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"] for r in got}


def test_revealing_words_anywhere_in_the_text(spark):
    # Names and addresses are invented.
    far = " ".join(WORDS * 5)
    got = terms_of(spark, [f"Zorblat {far} q@w.example {far} zorblat", f"{far} zorblat {far} q@w.example", *sentences(40), far])
    assert got[0] == ["Zorblat", "zorblat"] and got[1] == ["zorblat"] and not any(got[i] for i in range(2, 43))


def test_copies_do_not_hide_revealing_words(spark):
    # Names and addresses are invented.
    got = terms_of(spark, ["the zorblat q@w.example", *["a zorblat q@w.example"] * 50, *sentences(100)])
    assert all(got[i] == ["zorblat"] for i in range(51)) and not any(got[i] for i in range(51, 151))


def test_revealing_words_of_any_form(spark):
    # Names, numbers and addresses are invented.
    names = ["Kim", "Ana-Lena", "O'Brel", "zor_7", "48213"]
    text = [f'the ({names[0]}) "{names[1]}" [{names[2]}], {names[3]}: {names[4]}. q@w.example {end}' for end in ("over", "under")]
    got = terms_of(spark, text + sentences(60))
    assert got[0] == got[1] == names


def test_license_scan(spark):
    text = ["Under the MIT License; mit\nlicense", "Licensed under the Apache License, Version 2.0.", None, "LICENSE",
            "Licensed under CC BY-NC 4.0", "İ general public license"] + sentences(40)
    got = {r.doc_id: r for r in licenses.scan(docs(spark, text)).collect()}
    assert [(p.start, p.label) for p in got[0].places] == [(2, "mit"), (4, "mit")]
    assert [n.label for n in got[1].notices] == ["apache-2.0"] and [n.label for n in got[4].notices] == ["cc-by-nc-4.0"]
    assert [(p.start, p.label) for p in got[5].places] == [(1, "gpl")]
    assert got[2].n_words == 0 and not got[3].places
    for i, t in enumerate(text):
        assert got[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").replace("LICENSE", "license").lower()))


def test_common_notices_are_found(spark):
    names = ["mit-text", "isc", "bsd"]
    text = [f"{t} {licenses.NOTICES[names[i % 3]][0]}" for i, t in enumerate(sentences(30))]
    got = {r.doc_id: r for r in licenses.scan(docs(spark, text)).collect()}
    assert all([n.label for n in got[i].notices] == [names[i % 3]] for i in range(30))


def test_every_notice_of_a_text_is_found(spark):
    notices = {name: text for name, (text, _) in licenses.NOTICES.items()}
    prose = "domain charge person copy binary software unencumbered mozilla redistribution obtaining"
    shortened = notices["isc"].replace("any purpose", "any")
    text = [" ".join(notices.values()), f"{prose} {notices['cc-by-nc-4.0']} {prose}", f"{prose} {shortened}"] + sentences(40)
    got = {r.doc_id: {n.label: n for n in r.notices} for r in licenses.scan(docs(spark, text)).collect()}
    assert set(got[0]) == set(notices) and all(n.share == 1 for n in got[0].values())
    assert set(got[1]) == {"cc-by-nc-4.0"} and got[1]["cc-by-nc-4.0"].start == 10
    assert set(got[2]) == {"isc"} and (got[2]["isc"].start, got[2]["isc"].share) == (10, 0.6)


def test_fingerprint_likeness(spark, tmp_path):
    texts = sentences(40, size=120) + [None, "", "é"]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.fingerprint_edits(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    error = []
    for i, t in enumerate(texts):
        t, after = t or "", texts[i - 1] or ""
        half = len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(t)
        a, b = Counter(t.split()), Counter(edited.split())
        if t:
            error.append(sum((a & b).values()) / sum((a | b).values()) - got[i].near_edited)
    assert abs(np.mean(error)) < 0.03 and np.abs(error).max() < 0.3
    assert got[40].fingerprint == got[41].fingerprint
