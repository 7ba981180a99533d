"""Ranked search of many items over all documents, pipelined over owners of terms.

Documents are indexed in blocks. A bundle of items visits one term owner after
the other: at each stage its accumulators, one sparse set per block, meet the
owner's postings in a cogroup and take up their whole-number contributions. The
rarest terms come first. An accumulator that can no longer reach the best
documents of its own block is dropped, so bundles stay small on their way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrelay.streaming.workspace import job_dir, ship_package

TOP = 50
OWNERS = 4
BLOCK = 8192
#: A bundle closes at this many items or terms, which bounds what travels to tasks; more items take more bundles.
BUNDLE_ITEMS, BUNDLE_TERMS = 256, 100_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
INDEX = "block long, ids array<long>, sizes array<long>, doc array<int>, term array<int>, tf array<int>"
BUNDLE = "block long, item array<int>, doc array<int>, score array<long>"


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased."""
    return (text or b"").translate(_LOWER).split()


class Bundle:
    """Items that are searched together, and their distinct terms by number."""

    def __init__(self):
        self.ids: list = []
        self.numbers: dict[bytes, int] = {}
        self.items: list[list[int]] = []

    def add(self, item_id, terms: set[bytes]) -> None:
        self.ids.append(item_id)
        self.items.append([self.numbers.setdefault(t, len(self.numbers)) for t in sorted(terms)])

    def full(self) -> bool:
        return len(self.ids) >= BUNDLE_ITEMS or len(self.numbers) >= BUNDLE_TERMS

    def asked_by(self) -> list[np.ndarray]:
        """For each term the items that ask for it."""
        items: list[list[int]] = [[] for _ in self.numbers]
        for i, terms in enumerate(self.items):
            for t in terms:
                items[t].append(i)
        return [np.array(i) for i in items]


def bundles(items: DataFrame, id_col: str, text_col: str) -> Iterator[Bundle]:
    bundle = Bundle()
    for row in items.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        bundle.add(row[0], set(terms_of(row[1])))
        if bundle.full():
            yield bundle
            bundle = Bundle()
    if bundle.ids:
        yield bundle


def index_blocks(docs: DataFrame, bundle: Bundle) -> DataFrame:
    """Rows of `INDEX`: ids and sizes of a block's documents, and how often each holds each term of the bundle."""
    numbers = bundle.numbers

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = (TaskContext.get().partitionId()) << 32
        ids, sizes, found = [], [], []

        def row() -> pa.RecordBatch:
            doc = np.repeat(np.arange(len(found), dtype=np.int64), [len(f) for f in found])
            term = np.concatenate(found) if found else np.empty(0, np.int64)
            each, tf = np.unique(doc * max(1, len(numbers)) + term, return_counts=True)
            doc, term = np.divmod(each, max(1, len(numbers)))
            columns = [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64()))]
            columns += [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (doc, term, tf)]
            return pa.RecordBatch.from_arrays(columns, names=["block", "ids", "sizes", "doc", "term", "tf"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                ids.append(doc_id)
                sizes.append(len(terms))
                found.append(np.fromiter((n for n in map(numbers.get, terms) if n is not None), np.int64))
                if len(ids) == BLOCK:
                    yield row()
                    block, ids, sizes, found = block + 1, [], [], []
        if ids:
            yield row()

    return docs.mapInArrow(index, INDEX)


def term_weights(df: np.ndarray, documents: int) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2 df + 1))) for terms held by df of N documents."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)


def owners(df: np.ndarray, count: int = OWNERS) -> np.ndarray:
    """Owner of each term: rare terms first, about the same number of postings each."""
    order = np.argsort(df, kind="stable")
    before = np.cumsum(df[order]) - df[order]
    owner = np.empty(len(df), np.int64)
    owner[order] = before * count // max(1, int(df.sum()))
    return owner


def contributions(tf: np.ndarray, size: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What one unit of weight adds to a score: grows with tf below 1000000, shrinks with the size of the document."""
    # 50 * size * documents can pass 64 bits on large tables, so distinct sizes are computed as Python integers.
    sizes, at = np.unique(size, return_inverse=True)
    length = np.array([50 + 50 * int(n) * documents // max(1, words) for n in sizes], np.int64)[at]
    return 1_000_000_000 * tf // (1000 * tf + 20 * length)


def _best(scores: np.ndarray, top: int) -> np.ndarray:
    """The score of rank `top` in each row, 0 if there are fewer columns."""
    return np.partition(scores, -top, axis=1)[:, -top] if scores.shape[1] >= top else np.zeros(len(scores), np.int64)


def search_bundle(docs: DataFrame, bundle: Bundle, path: str, top: int) -> DataFrame:
    """item (its place in the bundle), doc_id, score of the best documents of every block."""
    spark = docs.sparkSession
    index_blocks(docs, bundle).write.parquet(path)
    index = spark.read.parquet(path)
    total = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    documents, words = total.documents, int(total.words or 0)
    asked_by, terms = bundle.asked_by(), len(bundle.numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = sum((np.bincount(t, minlength=terms) for b in batches for t in b["term"]), np.zeros(terms, np.int64))
        yield pd.DataFrame({"term": np.flatnonzero(held), "n": held[held > 0]})

    df = np.zeros(terms, np.int64)
    for r in index.select("term").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        df[r.term] = r.n
    weight, owner = term_weights(df, documents), owners(df)
    most = np.array([[sum(int(weight[t]) for t in item if owner[t] >= stage) for item in bundle.items]
                     for stage in range(OWNERS + 1)], np.int64).reshape(OWNERS + 1, -1) * 1_000_000

    def stage(at: int):
        def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for block, sizes, doc, term, tf in batch.itertuples(index=False, name=None):
                    own = owner[term] == at
                    doc, term, tf = doc[own].astype(np.int64), term[own].astype(np.int64), tf[own].astype(np.int64)
                    order = np.argsort(term, kind="stable")
                    add = weight[term] * contributions(tf, sizes[doc], documents, words)
                    rows.append((block, len(sizes), term[order], doc[order], add[order]))
                yield pd.DataFrame(rows, columns=["block", "size", "term", "doc", "score"])

        def visit(carried: pd.DataFrame, owned: pd.DataFrame) -> pd.DataFrame:
            size, term, doc, add = owned.iloc[0][["size", "term", "doc", "score"]]
            scores = np.zeros((len(bundle.items), size), np.int64)
            for item, before, score in carried[["item", "doc", "score"]].itertuples(index=False, name=None):
                scores[item, before] = score
            ends = np.append(np.flatnonzero(np.diff(term)) + 1, len(term)) if len(term) else []
            start = 0
            for end in ends:
                scores[np.ix_(asked_by[term[start]], doc[start:end])] += add[start:end]
                start = end
            kept = (scores > 0) & (scores + most[at + 1][:, None] >= _best(scores, top)[:, None])
            item, doc = np.nonzero(kept)
            return pd.DataFrame([(owned["block"].iloc[0], item, doc, scores[item, doc])], columns=["block", "item", "doc", "score"])

        own = index.select("block", "sizes", "doc", "term", "tf").mapInPandas(
            postings, "block long, size int, term array<int>, doc array<int>, score array<long>")
        return own, visit

    none = F.array().cast("array<int>")
    carried = index.select("block", none.alias("item"), none.alias("doc"), F.array().cast("array<long>").alias("score"))
    for at in range(OWNERS):
        own, visit = stage(at)
        carried = carried.groupBy("block").cogroup(own.groupBy("block")).applyInPandas(visit, BUNDLE)
    found = carried.join(index.select("block", "ids"), "block").select(F.explode(F.transform(
        F.arrays_zip("item", "doc", "score"), lambda s: F.struct(
            s["item"].alias("item"), F.get("ids", s["doc"]).alias("doc_id"), s["score"].alias("score")))).alias("s"))
    return found.select("s.*")


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id",
           item_text: str = "text", top: int = TOP) -> DataFrame:
    """The `top` documents of highest score above 0 for each item: item_id, rank, doc_id, score.

    A term weighs the more, the fewer documents hold it; its part of a score
    grows with its share of the document. All scores are whole numbers, so they
    do not depend on the order of adding. Equal scores are ordered by id, rows
    without an id last.

    Null and blank texts hold no terms: such documents are never found, such
    items find nothing. Repeated rows are documents, or items, of their own.
    Empty tables give an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = job_dir(spark, "ranked-search")
    rows = docs.select(F.col(doc_id).cast("long"), F.col(doc_text).cast("binary"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    id_type = items.schema[item_id].dataType.simpleString()
    schema = f"item_id {id_type}, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for number, bundle in enumerate(bundles(items, item_id, item_text)):
        named = spark.createDataFrame(list(zip(range(len(bundle.ids)), bundle.ids)), f"item int, item_id {id_type}")
        (search_bundle(rows, bundle, f"{folder}/index-{number}", top)
         .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
         .join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
         .write.mode("append").parquet(f"{folder}/found"))
    return spark.read.schema(schema).parquet(f"{folder}/found")
