"""SimHash fingerprints of word shingles and groups of near copies."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrelay.llm.components import components
from sparkrelay.llm.gray_index import linked_groups
from sparkrelay.llm.survivors import ROW, keep_one, row_keys
from sparkrelay.streaming.workspace import cut_lineage, ship_package

SEED = 42
CELL_SIZE = 250
CELL_LIMIT = 200_000


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of each run of `words` words, A-Z lower-cased; a shorter text is one shingle."""
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    ends = list(accumulate(map((1).__add__, map(len, parts))))
    starts = [0, *ends]
    return np.fromiter((xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[words - 1:] or ends[-1:])),
                       np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """64 bits, each set when it is set in over half of the hashes."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def simhash(text: Column, words: int = 4) -> Column:
    """The fingerprint of a text column as a long; null and blank texts give 0."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((majority_bits(shingle_hashes(t, words)) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return prints(text)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all `prints(print, node)` within `distance` bits of each other.

    Two fingerprints that differ in at most `distance` bits agree on one of
    `distance + 1` bands, so each goes to one cell per band, keyed by leading
    bits of the band; the number of bits follows the row count and keeps cells
    near `CELL_SIZE`. Each cell is joined by a Gray-order index and returns a
    star per linked group, never its pairs. A cell above `CELL_LIMIT` is cut
    into chunks, and every pair of chunks is one smaller cell.
    """
    count = prints.count()
    bands = distance + 1
    width = 64 // bands
    bits = min(width, max(0, ceil(log2(max(1, count) / CELL_SIZE))))
    keys = [F.shiftrightunsigned("print", 64 - width * band - bits).bitwiseAND(F.lit((1 << bits) - 1))
            for band in range(bands if bits else 1)]
    cells = prints.select("print", "node", F.posexplode(F.array(*keys) if bits else F.array(F.lit(0).cast("long")))
                          .alias("band", "key"))
    large = cells.groupBy("band", "key").count().filter(F.col("count") > CELL_LIMIT)
    if large.isEmpty():
        cells = cells.withColumn("chunks", F.lit("0"))
    else:
        parts = F.coalesce(F.ceil(F.col("count") / CELL_LIMIT), F.lit(1)).cast("long")
        own = F.pmod(F.xxhash64("print"), F.col("parts"))
        cells = (cells.join(large, ["band", "key"], "left").withColumn("parts", parts).withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                 .withColumn("chunks", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other"))))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        node = cell["node"].to_numpy()
        other = node[linked_groups(cell["print"].to_numpy().view(np.uint64), distance)]
        return pd.DataFrame({"a": node, "b": other})[node != other]

    return (cells.select("band", "key", "chunks", "print", "node").groupBy("band", "key", "chunks")
            .applyInPandas(link, "a long, b long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                distance: int = 4, keep: tuple[Column, ...] = ()) -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (long), group, component_id, and the columns in `keep`.

    Documents link when their fingerprints differ in at most `distance` bits;
    component_id is the smallest id reachable over links, group the smallest
    fingerprint, which tells groups without any id apart. Equal fingerprints
    collapse to one node first, so copies cost nothing; null, empty and blank
    texts have fingerprint 0. Ids must be whole numbers; a row without an id
    takes part only by its fingerprint and gets that group's id. An empty table
    gives an empty result; other columns are not read.
    """
    ship_package(docs.sparkSession)
    marks = cut_lineage(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                    simhash(F.col(text_col), words).alias("fingerprint"), *keep))
    nodes = cut_lineage(marks.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("least")))
    groups = components(near_links(nodes.select(F.col("node").alias("print"), "node"), distance))
    labelled = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    lowest = labelled.groupBy("group").agg(F.min("least").alias("component_id"))
    named = labelled.select(F.col("node").alias("fingerprint"), "group").join(lowest, "group")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "group", "component_id", *marks.columns[2:])


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                           distance: int = 4) -> DataFrame:
    """One row of `docs` per group of near copies: the one with the smallest id, null ids last.

    Rows of other groups stay even if they share an id with a dropped one.
    """
    found = near_copies(docs, id_col, text_col, words, distance, tuple(row_keys(docs)))
    return keep_one(docs, found.select("group", F.col("doc_id").alias("id"), *ROW))
