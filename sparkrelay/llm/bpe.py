"""Byte-pair encoding and decoding of text columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparkrelay.llm.merge_trees import MergeTrees
from sparkrelay.llm.pretokens import byte_of_symbol, piece_bytes, pretokens, tokenizer_file
from sparkrelay.streaming.workspace import ship_package

KEPT_WORDS = 500_000
KEPT_IDS = 4_000_000
CHARS_AT_ONCE = 500_000
ROWS_AT_ONCE = 500


class Runs:
    """Runs of numbers kept end to end; a run is taken by its place."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, which: np.ndarray) -> np.ndarray:
        """The runs `which`, end to end."""
        sizes = self.sizes.take(which)
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts.take(which) - ends + sizes, sizes)
        at += np.arange(len(at))
        return self.flat.take(at)


class _Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts as the tokenizer file says; a bounded table keeps the ids of words seen."""

    def __init__(self, path: str | None):
        spec = tokenizer_file(path)
        vocab, byte = spec["model"]["vocab"], byte_of_symbol()
        first = [vocab[symbol] for symbol, _ in sorted(byte.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.trees = MergeTrees(first, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers((word, i) for i, word in enumerate(self.special))
        self.ids = Runs(np.array(list(self.special.values()), np.int32), np.ones(len(self.special), np.int64))

    def _words(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return pretokens(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.special else pretokens(part))]

    def _learn(self, words: list[bytes]) -> None:
        places, sizes, ids = zip(*self.trees.encode(words))
        sizes, ids = np.concatenate(sizes), np.concatenate(ids)
        in_order = np.argsort(np.concatenate(places))
        self.ids = Runs(np.concatenate([self.ids.flat, Runs(ids, sizes).take(in_order)]),
                        np.concatenate([self.ids.sizes, sizes[in_order]]))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; texts are taken together until they hold `CHARS_AT_ONCE` characters."""
        some, chars = [], 0
        for text in texts:
            some.append(text or "")
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE:
                yield from self._together(some)
                some, chars = [], 0
        yield from self._together(some)

    def _together(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.numbers) > KEPT_WORDS or len(self.ids.flat) > KEPT_IDS:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        found = [np.fromiter(map(number, words), np.int64, len(words)) for words in map(self._words, texts)]
        if len(self.numbers) > known:
            self._learn([w.encode() for w in islice(self.numbers, known, None)])
        yield from map(self.ids.take, found)


@lru_cache(maxsize=1)
def encoder(path: str | None) -> Encoder:
    return Encoder(path)


def encode(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Token ids (array of int) of whole texts; null and empty texts give an empty array.

    Equals the tokenizers library without added special tokens: their strings
    in a text do become special ids. `path` names the tokenizer file on every
    executor; the default is looked up in TOKENIZER_DIR there.
    """
    ship_package(spark)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(encoder(path).encode(texts)), dtype=object)

    return ids(text)


@lru_cache(maxsize=1)
def _pieces(path: str | None) -> Runs:
    pieces = piece_bytes(path)
    in_order = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
    return Runs(np.frombuffer(b"".join(in_order), np.uint8), np.array([len(p) for p in in_order]))


def text_of(ids: np.ndarray, path: str | None) -> str:
    return _pieces(path).take(ids).tobytes().decode("utf-8", "replace")


def encode_and_decode(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """A struct (ids, decoded) of whole texts, as `encode` and `decode` give, made by one Python worker instead of two."""
    ship_package(spark)

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                ids = list(encoder(path).encode(texts.iloc[at:at + ROWS_AT_ONCE]))
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series([text_of(row, path) for row in ids], dtype=object)})

    return both(text)


def decode(spark: SparkSession, ids: Column, path: str | None = None) -> Column:
    """Text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD, null gives ''."""
    ship_package(spark)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(["" if row is None else text_of(row, path) for row in rows], dtype=object)

    return texts(ids)
