"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrelay.streaming.workspace import ship_package

WINDOW = 256
WINDOWS_AT_ONCE = 64
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The whole lower-cased text as rows of `WINDOW` bytes, the last one padded with zeros."""
    data = text.lower().encode()
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Filters of several widths, each pooled to its maximum, under a softmax layer.

    `filters[w]` has one table per byte of the filter: (w, 256, filters).
    """

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        for tables in self.filters:
            width = len(tables)
            size = WINDOW - width + 1
            out = tables[0][rows[:, :size]]
            for at in range(1, width):
                out += tables[at][rows[:, at:at + size]]
            yield out

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.weights + self.offset
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def pairs(self) -> list[list[np.ndarray]]:
        """Each filter as tables over two bytes (and one single), which halves the look-ups."""
        return [[(t[i][:, None] + t[i + 1]).reshape(65536, -1) if i + 1 < len(t) else t[i]
                 for i in range(0, len(t), 2)] for t in self.filters]

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its mean probability over the windows, weighted by their bytes."""
        pairs = self.pairs()
        for text in texts:
            if next(filter(str.isalpha, text or ""), None) is None:
                yield UNKNOWN, 0.0
                continue
            rows = windows(text)
            total = np.zeros(len(self.languages))
            for at in range(0, len(rows), WINDOWS_AT_ONCE):
                part = np.ascontiguousarray(rows[at:at + WINDOWS_AT_ONCE].T)
                double = part[:-1].astype(np.int64) << 8 | part[1:]
                pooled = []
                for tables, single in zip(pairs, self.filters):
                    size = WINDOW - len(single) + 1
                    out = tables[0].take(double[:size], 0)
                    for i, table in enumerate(tables[1:], 1):
                        source = double if len(table) > 256 else part
                        out += table.take(source[2 * i:2 * i + size], 0)
                    pooled.append(out.max(0))
                total += (part > 0).sum(0) @ self.probabilities(np.concatenate(pooled, 1))
            best = int(total.argmax())
            yield self.languages[best], float(min(1.0, total[best] / total.sum()))


def train(texts: list[str], languages: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 8,
          passes: int = 8, batch: int = 32, rate: float = 0.05, seed: int = 7) -> ByteNetwork:
    """Fit the network to the windows of labelled texts by AdaGrad on cross-entropy."""
    names = sorted(set(languages))
    parts = [windows(t) for t in texts]
    rows = np.concatenate(parts)
    truth = np.repeat([names.index(x) for x in languages], [len(p) for p in parts])
    rng = np.random.default_rng(seed)
    tables = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in widths]
    for t in tables:
        t[:, 0] = 0
    total = filters * len(widths)
    net = ByteNetwork(names, tables, np.zeros(total, np.float32),
                      rng.normal(0, 0.1, (total, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    state = [np.full_like(x, 1e-3) for x in (*net.filters, net.bias, net.weights, net.offset)]
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            x = rows[some]
            found = list(net.responses(x))
            pooled = np.concatenate([r.max(1) for r in found], 1)
            hidden = np.maximum(pooled + net.bias, 0)
            error = net.probabilities(pooled)
            error[np.arange(len(x)), truth[some]] -= 1
            error /= len(x)
            back = (error @ net.weights.T) * (hidden > 0)
            steps = []
            for i, response in enumerate(found):
                step = np.zeros_like(net.filters[i])
                peak = response.argmax(1)
                own = back[:, i * filters:(i + 1) * filters]
                for k in range(widths[i]):
                    np.add.at(step[k], (x[np.arange(len(x))[:, None], peak + k], np.arange(filters)), own)
                steps.append(step)
            for value, step, seen in zip((*net.filters, net.bias, net.weights, net.offset),
                                         (*steps, back.sum(0), hidden.T @ error, error.sum(0)), state):
                seen += step * step
                value -= (rate * step / np.sqrt(seen)).astype(np.float32)
    return net


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
        sample_rows: int = 2000, sample_chars: int = 768) -> ByteNetwork | None:
    """Train on a bounded sample: `sample_rows` rows by hash of the id, `sample_chars` characters of each.

    Rows without text or label are left out; None when no row is left.
    """
    spread = F.xxhash64(F.col(id_col), F.lit(1))
    start = F.pmod(spread, F.greatest(F.length(text_col) - sample_chars, F.lit(1))) + 1
    rows = (labelled.filter(F.col(text_col).rlike(r"\p{L}") & F.col(label_col).isNotNull())
            .select(F.col(text_col).substr(start.cast("int"), F.lit(sample_chars)).alias("text"),
                    F.col(label_col).alias("label"), spread.alias("spread"))
            .orderBy("spread", "text", "label").limit(sample_rows).collect())
    return train([r.text for r in rows], [r.label for r in rows]) if rows else None


def identify(docs: DataFrame, model: ByteNetwork | None, text_col: str = "text") -> Column:
    """A struct (lang_pred, score) for the whole text.

    A text that is null or has no letter is `und` with score 0, as is every text without a model.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = model.predict(texts) if model else [(UNKNOWN, 0.0)] * len(texts)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return languages(F.col(text_col))
