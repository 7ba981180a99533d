"""Byte-level tokenizer files and the split of text into pre-tokens."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

FILE = "byte_bpe_50k.json"
SPACE = "\t-\r \x85\xa0  -     　"
# A chunk is white space with the word after it; no pre-token crosses the start of white space.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
PRETOKEN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
            rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


#: Characters for which `re` and Unicode differ on what a letter or number is; all others up to U+206F are alike.
UNLIKE = re.compile("[²³¹¼½¾\u0250-\u1fff\u2070-\U0010ffff]")
QUICK = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^{SPACE}\w]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def pretokens(text: str) -> list[str]:
    """The pre-tokens of a whole text, by the quick pattern where it gives the same."""
    return _exact().findall(text) if UNLIKE.search(text) else QUICK.findall(text)


@lru_cache(maxsize=1)
def _exact():
    import regex

    return regex.compile(PRETOKEN)


def byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, inverted."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def tokenizer_file(path: str | None) -> dict:
    """The parsed file; without a path, the one of this name in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as f:
        return json.load(f)


@lru_cache(maxsize=2)
def piece_bytes(path: str | None) -> dict[int, bytes]:
    """The bytes each token id stands for, special tokens included."""
    spec, byte = tokenizer_file(path), byte_of_symbol()
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in spec["model"]["vocab"].items()
              if all(c in byte for c in piece)}
    return pieces | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
