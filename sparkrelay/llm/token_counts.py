"""Token counts of a unigram model, with one forward score per shared prefix."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrelay.llm.pretokens import CHUNK, PRETOKEN, piece_bytes
from sparkrelay.streaming.workspace import ship_package

KEPT_NODES = 800_000
KEPT_CHUNKS = 400_000


def rank_scores(path: str | None) -> dict[bytes, float]:
    """Log-probabilities of the file's pieces by Zipf's law: a piece's chance falls with its id."""
    pieces = piece_bytes(path)
    total = sum(1 / (i + 1) for i in pieces)
    return {piece: -log((i + 1) * total) for i, piece in sorted(pieces.items(), reverse=True)}


class PrefixTrie:
    """Best segmentation of every prefix of the pre-tokens seen.

    A node is a prefix. Its forward score is the best, over the pieces that end
    there, of the score where the piece starts plus the piece's own; it is
    worked out once, when the node is made, and every pre-token that shares
    the prefix uses it. The node a pre-token ends at holds its token count.
    """

    def __init__(self, scores: dict[bytes, float]):
        import regex

        self.scores = scores
        self.longest = max(map(len, scores))
        self.split = regex.compile(PRETOKEN).findall
        self.chunks: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.child: dict[int, int] = {}
        self.score, self.tokens = [0.0], [0]

    def count(self, word: bytes) -> int:
        """Number of pieces in the likeliest segmentation; of equals, the one with fewer pieces."""
        if len(self.score) > KEPT_NODES:
            self.clear()
        child, score, tokens, scores = self.child, self.score, self.tokens, self.scores
        path = [0]
        for end, byte in enumerate(word, 1):
            step = path[-1] << 8 | byte
            node = child.get(step)
            if node is None:
                best = None
                for start in range(max(0, end - self.longest), end):
                    own = scores.get(word[start:end])
                    if own is not None:
                        at = path[start]
                        found = (score[at] + own, -tokens[at] - 1)
                        if best is None or found > best:
                            best = found
                node = child[step] = len(score)
                score.append(best[0])
                tokens.append(-best[1])
            path.append(node)
        return tokens[path[-1]]

    def chunk(self, chunk: str) -> int:
        n = sum(self.count(word.encode()) for word in self.split(chunk))
        if len(chunk) < 40:
            if len(self.chunks) >= KEPT_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = n
        return n

    def text(self, text: str | None) -> int:
        known, new = self.chunks.get, self.chunk
        return sum(known(c) or new(c) for c in CHUNK.findall(text or ""))


@lru_cache(maxsize=1)
def _trie(path: str | None) -> PrefixTrie:
    return PrefixTrie(rank_scores(path))


def token_count(text: Column, path: str | None = None) -> Column:
    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = _trie(path)
        for texts in batches:
            yield pd.Series([trie.text(t) for t in texts], dtype="int64")

    return counts(text)


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) per row of `docs`; null and empty texts have no tokens, repeated rows stay.

    `path` names the tokenizer file whose pieces are used; the default is
    looked up in TOKENIZER_DIR on each executor. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), token_count(F.col(text_col), path).alias("n_tokens"))
