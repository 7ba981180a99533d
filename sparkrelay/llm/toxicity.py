"""Toxicity scores from a support vector machine on a subsequence string kernel."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrelay.streaming.workspace import ship_package

SPAN = 6
DECAY = 0.5
#: Places of the second to fourth letter after the first, for each subsequence within `SPAN` letters.
GAPS = list(combinations(range(1, SPAN), 3))
THRESHOLD = 0.3
STEMS = (5, 6, 7, 9)
CLEAR_GAIN = 5.0
NEAR_WORDS = 10_000
CHARS_AT_ONCE = 100_000
ACCENTS = str.maketrans("áàâäãåçéèêëíìîïñóòôöõúùûüýÿßœæ", "aaaaaaceeeeiiiinooooouuuuyysoa")
BEGIN, SPACE = 31, 32


def _letter_codes() -> np.ndarray:
    """Code of every UTF-16 unit: a-z 1 to 26, further letters 27 to 30, white space 32, all else 0."""
    codes = np.zeros(1 << 16, np.uint8)
    for i in range(1 << 16):
        c = chr(i)
        if c.isspace():
            codes[i] = SPACE
        elif c.isalpha():
            plain = c.lower().translate(ACCENTS)[0]
            codes[i] = ord(plain) - 96 if "a" <= plain <= "z" else 27 + i % 4
    return codes


CODES = _letter_codes()


def letters_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of a text, and where each word starts among them; a word starts with `BEGIN`.

    White space ends a word; marks inside it are dropped, and single letters
    in a row form one word, so `i-d.i o t` and `i d i o t` read as `idiot`.
    """
    codes = CODES[np.frombuffer(text.encode("utf-16-le", "replace"), np.uint16)]
    word = np.cumsum(codes == SPACE)
    letter = (codes > 0) & (codes < SPACE)
    codes, word = codes[letter].astype(np.int32), word[letter]
    if not len(codes):
        return codes, np.empty(0, np.int64)
    starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    single = np.diff(np.append(starts, len(codes))) == 1
    starts = starts[~np.append(False, single[1:] & single[:-1])]
    return np.insert(codes, starts, BEGIN), starts + np.arange(len(starts))


def subsequences(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: first letters, number of the subsequence, weight; all within words."""
    ends = np.append(starts[1:], len(codes))
    room = np.repeat(ends, ends - starts) - np.arange(len(codes))
    first = np.arange(len(codes))
    for last in range(3, SPAN):
        first = first[room[first] > last]
        for a, b, c in GAPS:
            if c == last:
                yield (first, codes[first] << 15 | codes[first + a] << 10 | codes[first + b] << 5 | codes[first + c],
                       DECAY ** (last - 3))


def self_norm(lengths: np.ndarray) -> np.ndarray:
    """Norm of a word's subsequence weights if all differ; the kernel is divided by it on both sides."""
    return np.sqrt(sum(DECAY ** (2 * (c - 3)) * np.maximum(lengths - c, 0) for _, _, c in GAPS) + 1e-9)


@dataclass
class InsultModel:
    """Word margins folded into one weight per subsequence, and the document layer on top."""

    weights: np.ndarray
    bias: float
    layer: np.ndarray

    def margins(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes), np.float32)
        lengths = np.diff(np.append(starts, len(codes)))
        room = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
        shifted = [codes << bits for bits in (15, 10, 5, 0)]
        for last in range(3, min(SPAN, len(codes))):
            size = len(codes) - last
            part = sum(self.weights.take(shifted[0][:size] | shifted[1][a:a + size] | shifted[2][b:b + size]
                                         | shifted[3][last:]) for a, b, c in GAPS if c == last)
            total[:size] += np.float32(DECAY ** (last - 3)) * part * (room[:size] > last)
        return np.where(lengths > 3, np.add.reduceat(total, starts) / self_norm(lengths), 0) + self.bias

    def evidence(self, text: str | None) -> np.ndarray:
        """Highest word margin, number of insulting words (up to 5), and 1; over the whole text."""
        best, count, text = -1.0, 0.0, text or ""
        at = 0
        while at < len(text):
            to = at + CHARS_AT_ONCE
            while to < len(text) and not text[to].isspace():
                to += 1
            codes, starts = letters_of(text[at:to])
            if len(starts):
                m = self.margins(codes, starts)
                best, count = max(best, float(m.max())), count + float(np.clip(m + 0.5, 0, 1).sum())
            at = to
        return np.array([min(best, 1.0), min(count, 5.0), 1.0])

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        for text in texts:
            yield float(1 / (1 + np.exp(-self.evidence(text) @ self.layer)))


def _ridge_steps(x: np.ndarray, gradient, weights: np.ndarray, steps: int = 30) -> np.ndarray:
    for _ in range(steps):
        g, h = gradient(x, weights)
        step = np.linalg.solve(h, g)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton's method; the last column of x is 1."""
    def gradient(x, w):
        slack = 1 - y * (x @ w)
        on = slack > 0
        part = x[on] * cost[on, None]
        return w - part.T @ (y[on] * slack[on]), np.eye(len(w)) + part.T @ x[on]
    return _ridge_steps(x, gradient, np.zeros(x.shape[1]))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    def gradient(x, w):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        return 0.05 * w + x.T @ (p - y), 0.05 * np.eye(len(w)) + (x * (p * (1 - p))[:, None]).T @ x
    return _ridge_steps(x, gradient, np.zeros(x.shape[1]))


class _Words:
    """The distinct words of labelled texts, with their subsequences."""

    def __init__(self, texts: list[str]):
        number: dict[bytes, int] = {}
        self.of_text = []
        for text in texts:
            codes, starts = letters_of(text)
            data, edges = codes.astype(np.uint8).tobytes(), [*starts.tolist(), len(codes)]
            own = {data[a:b] for a, b in zip(edges, edges[1:]) if b - a > 3}
            self.of_text.append(np.array([number.setdefault(w, len(number)) for w in sorted(own)], np.int64))
        self.words = list(number)
        self.size = len(number)
        self.codes = np.frombuffer(b"".join(number), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, number), np.int64, self.size)
        self.starts = np.cumsum(lengths) - lengths
        self.norm = self_norm(lengths)
        self.word = np.repeat(np.arange(self.size), lengths)

    def evidence(self, toxic: np.ndarray) -> np.ndarray:
        """How clearly the beginning of each word marks toxic texts: its best log-likelihood ratio."""
        hits, misses = Counter(), Counter()
        for own in (own for bad, own in zip(toxic, self.of_text) if bad):
            hits.update({self.words[w][:size] for w in own for size in STEMS})
        for own in (own for bad, own in zip(toxic, self.of_text) if not bad):
            misses.update({stem for w in own for size in STEMS if (stem := self.words[w][:size]) in hits})
        share = (toxic.sum() + 1) / (len(toxic) + 2)

        def gain(stem: bytes) -> float:
            a, b = hits[stem], misses[stem]
            rate = a / (a + b)
            if rate <= share:
                return 0.0
            return a * log(rate / share) + (b * log((1 - rate) / (1 - share)) if b else 0)

        gains = {stem: gain(stem) for stem in hits}
        return np.array([max(gains.get(w[:size], 0.0) for size in STEMS) for w in self.words])

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for first, number, weight in subsequences(self.codes, self.starts):
            yield self.word[first], number, weight

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """For every word the sum of the weights of its subsequences, over its norm."""
        return sum(np.bincount(word, weight * weights[number], self.size) for word, number, weight in self.parts()) / self.norm

    def profile(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subsequences of the words `marks`, and their weight in each."""
        place = np.full(self.size, -1)
        place[marks] = np.arange(len(marks))
        own = [(place[word], number, weight) for word, number, weight in self.parts() for on in [place[word] >= 0]
               for word, number in [(word[on], number[on])]]
        used = np.unique(np.concatenate([number for _, number, _ in own]))
        table = np.zeros((len(used), len(marks)))
        for at, number, weight in own:
            np.add.at(table, (np.searchsorted(used, number), at), weight)
        return used, table / self.norm[marks]

    def kernel(self, some: np.ndarray, used: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Kernel of the words `some` with the words a profile was made of."""
        rows = np.full(1 << 20, -1, np.int32)
        rows[used] = np.arange(len(used))
        place = np.full(self.size, -1)
        place[some] = np.arange(len(some))
        out = np.zeros((len(some), table.shape[1]))
        for word, number, weight in self.parts():
            on = np.flatnonzero((place[word] >= 0) & (rows[number] >= 0))
            for at in range(0, len(on), 50_000):
                part = on[at:at + 50_000]
                edges = np.flatnonzero(np.append(True, word[part][1:] != word[part][:-1]))
                out[place[word[part][edges]]] += weight * np.add.reduceat(table[rows[number[part]]], edges)
        return out / self.norm[some, None]


def _insults(texts: list[str], toxic: np.ndarray, landmarks: int, rounds: int, seed: int) -> InsultModel:
    """Find the insulting words of texts labelled as a whole, and a machine that tells them from others.

    The words that stand out most in each toxic text start as insults. The
    machine learns them against words of clean texts, then picks again.
    """
    words = _Words(texts)
    rng = np.random.default_rng(seed)
    found = words.evidence(toxic)
    seen = np.zeros((2, words.size))
    for bad, own in zip(toxic, words.of_text):
        seen[int(bad), own] += 1
    clean = seen[0] > 0
    found[(seen[1] <= 3 * seen[0]) | (found < CLEAR_GAIN)] = 0
    insult = np.zeros(words.size, bool)
    for bad, own in zip(toxic, words.of_text):
        if bad and len(own):
            insult[own[found[own] >= max(found[own].max() / 3, CLEAR_GAIN)]] = True
    weights = np.zeros(1 << 20, np.float32)
    bias = -1.0
    for _ in range(rounds):
        others = np.flatnonzero(clean & ~insult)
        if not insult.any() or not len(others):
            break
        bad = np.flatnonzero(insult)
        top = bad[np.argsort(-found[bad], kind="stable")][:4 * landmarks]
        marks = np.concatenate([rng.permutation(top)[:landmarks * 3 // 4], rng.permutation(others)[:landmarks // 4]])
        used, table = words.profile(marks)
        alike = np.zeros(1 << 20)
        alike[used] = table[:, np.isin(marks, bad)].sum(1)
        near = np.unique(np.concatenate([others[np.argsort(-words.margins(by)[others], kind="stable")[:NEAR_WORDS]]
                                         for by in (alike, weights)]))
        some = np.concatenate([bad, near])
        kernel = words.kernel(marks, used, table)
        value, vector = np.linalg.eigh((kernel + kernel.T) / 2 + 1e-6 * np.eye(len(marks)))
        root = vector / np.sqrt(np.maximum(value, 1e-3))
        x = np.column_stack([words.kernel(some, used, table) @ root, np.ones(len(some))])
        y = np.where(insult[some], 1.0, -1.0)
        w = _svm(x, y, np.where(y > 0, 10 * max(1.0, len(near) / len(bad) / 20), 10.0))
        weights[:] = 0
        weights[used] = table @ (root @ w[:-1])
        bias = float(w[-1])
        insult = (words.margins(weights) + bias > 0) & (seen[1] > 3 * seen[0])
    return InsultModel(weights, bias, np.zeros(3))


def train(texts: list[str], toxic: list[int], share: float | None = None, landmarks: int = 120, rounds: int = 3, seed: int = 5) -> InsultModel:
    """Fit word machine and document layer; the layer learns from texts its machine has not seen.

    `share` is the share of toxic texts to expect, if not that of the sample.
    """
    y = np.array(toxic, bool)
    fold = np.arange(len(y)) % 2
    x = np.zeros((len(y), 3))
    for part in (0, 1):
        learn, rest = np.flatnonzero(fold != part), np.flatnonzero(fold == part)
        half = _insults([texts[i] for i in learn], y[learn], landmarks, rounds, seed)
        for i in rest:
            x[i] = half.evidence(texts[i])
    model = _insults(texts, y, landmarks, rounds, seed)
    model.layer = _logistic(x, y.astype(float))
    if share:
        model.layer[2] += log(share / (1 - share)) - log(y.mean() / (1 - y.mean()))
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample_rows: int = 1200, sample_chars: int = 20_000) -> InsultModel | None:
    """Train on a bounded sample: of each label up to `sample_rows` rows, by hash of the id.

    Texts longer than `sample_chars` characters are not learned from. Rows
    without text or label are left out; None when a label has no row.
    """
    chosen = None
    for label in (0, 1):
        part = (labels.filter(F.col(label_col) == label).select(F.col(id_col).alias("key"), F.lit(label).alias("label"))
                .orderBy(F.xxhash64("key"), "key").limit(sample_rows))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
            .filter(F.length("text") <= sample_chars).join(F.broadcast(chosen.distinct()), "key")
            .select("key", "text", "label").collect())
    rows.sort(key=lambda r: (hashlib.md5(f"{r.key}".encode()).digest(), r.text, r.label))
    if len({r.label for r in rows}) < 2:
        return None
    share = labels.filter(F.col(label_col).isin(0, 1)).agg(F.avg(label_col)).first()[0]
    return train([r.text for r in rows], [r.label for r in rows], share)


def toxicity(docs: DataFrame, model: InsultModel | None, text_col: str = "text") -> Column:
    """Chance, from 0 to 1, that the whole text is toxic; null and empty texts are scored as empty, 0 without a model."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([0.0] * len(texts) if shared.value is None else list(shared.value.scores(texts)),
                            dtype="float64")

    return scores(F.col(text_col))
