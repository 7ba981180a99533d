"""Jaccard self-join of word shingles, filtered by prefixes under several global token orders.

Two sets that share 80 % of their shingles agree on a shingle among the first
fifth of each, whatever order all shingles are put in. Sets meet by such a
prefix under one order, must also agree under every other one, and only then are
compared: first by counts of shingles per slot, few and then many, which bound
what they can share, then in full. Shingles that many documents hold come last in all orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrelay.llm.components import components
from sparkrelay.llm.simhash import shingle_hashes
from sparkrelay.streaming.workspace import job_dir, ship_package

WORDS = 5
LIKE = 80
#: Odd multipliers; each puts hashes into an order of its own.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SLOTS = 64
#: Each task samples `SAMPLE` documents. Shingles found in more than `OFTEN` of all are put last; at most `COMMON` of them travel to tasks.
SAMPLE, OFTEN, COMMON = 500, 5, 50_000
#: Members of each bucket that all its sets are compared with before the remaining pairs are listed.
STARS = 2
#: Tables of ids up to this many rows (16 bytes each) are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Shingles of the pairs that one group compares, counted once for each pair.
BLOCK = 10_000_000
#: Fine counts take so many times less room than texts.
COUNTS = 16


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    return np.unique(shingle_hashes(text, words))


def set_key(shingles: np.ndarray) -> int:
    from xxhash import xxh64_intdigest

    return int(np.uint64(xxh64_intdigest(shingles.tobytes())).view(np.int64))


def prefix(shingles: np.ndarray, order: int, common: np.ndarray, levels: np.ndarray, like: int = LIKE) -> np.ndarray:
    """The first shingles of a set under an order: so many that sets of `like` percent must share one.

    A shingle is named by its place in the order: how common it is above, its
    scrambled hash below.
    """
    size = len(shingles)
    count = size + 1 + -like * size // 100
    place = (shingles * np.uint64(order)) >> np.uint64(6)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        place |= np.where(common[at] == shingles, levels[at], np.uint64(0)) << np.uint64(58)
    return np.partition(place, count - 1)[:count].view(np.int64)


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand in many documents of a sample, and how common each is. They shape the orders, not the result."""
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, left = [np.empty(0, np.uint64)], SAMPLE
        for batch in batches:
            chosen = batch.slice(0, left)
            left -= len(chosen)
            sets += [shingle_set(text, words) for text in chosen.column(1).to_pylist()]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingles[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], names=["shingle", "n"])

    rows = (texts.mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .filter(F.col("n") > OFTEN).orderBy(F.desc("n"), "shingle").limit(COMMON).collect())
    shingles = np.array([r.shingle for r in rows], np.int64).view(np.uint64)
    levels = np.array([r.n.bit_length() for r in rows], np.uint64)
    order = np.argsort(shingles)
    return shingles[order], levels[order]


MARKS = "doc_id long, node long, size long, first array<long>, others array<array<int>>, slots array<int>, fine binary"


def fine_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of so many slots that one holds two to four; a power of two, so that counts can be folded."""
    slots = max(SLOTS, 1 << (len(shingles) // 4).bit_length())
    return np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots).clip(max=255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> int:
    """The most shingles that two sets with these fine counts can share."""
    slots = min(len(a), len(b))
    a, b = (np.frombuffer(c, np.uint8).reshape(-1, slots).sum(axis=0) for c in (a, b))
    return int(np.minimum(a, b).sum())


def _marks(texts: DataFrame, words: int, like: int, common: np.ndarray, levels: np.ndarray) -> DataFrame:
    """Rows of `MARKS`: the key and size of each row's set and, unless the task gave them before, its prefixes and slot counts.

    Prefixes under further orders are kept as 32 bits: they only rule pairs out.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                node = set_key(shingles) if len(shingles) else None
                if node is None or node in seen:
                    rows.append((node, len(shingles), None, None, None, None))
                    continue
                first, *others = (prefix(shingles, order, common, levels, like) for order in ORDERS)
                slots = np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
                rows.append((node, len(shingles), first, [o.astype(np.int32) for o in others], slots.astype(np.int32),
                             fine_counts(shingles)))
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(node)
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int32())), pa.list_(pa.int32()), pa.binary()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             names=["doc_id", "node", "size", "first", "others", "slots", "fine"])

    return texts.mapInArrow(mark, MARKS)


def _buckets(marks: DataFrame, like: int) -> DataFrame:
    """token, node, size for sets that meet another one of a fitting size under the first order."""
    by_size = Window.partitionBy("token").orderBy("size", "node")
    fits = (100 * F.col("size") >= like * F.lead("size").over(by_size)) | (100 * F.lag("size").over(by_size) >= like * F.col("size"))
    return (marks.select("node", "size", F.explode("first").alias("token")).repartition("token").distinct()
            .withColumn("fits", fits).filter("fits").drop("fits"))


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _in_blocks(pairs: DataFrame) -> DataFrame:
    return pairs.select("block", F.explode(F.array("a", "b")).alias("node")).distinct()


def _side(table: DataFrame, name: str, *columns: str) -> DataFrame:
    return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])


class Folder:
    """Intermediate tables of one run, as Parquet in the shared folder."""

    def __init__(self, path: str):
        self.path, self.tables = path, 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        table.write.parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    def keep_small(self, table: DataFrame) -> DataFrame:
        """As `keep`, and marked for broadcast if the table is short enough."""
        table = self.keep(table)
        return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


class Comparison:
    """Confirms candidate pairs of sets: by their marks first, then by the texts of those that are left."""

    def __init__(self, texts: DataFrame, marks: DataFrame, nodes: DataFrame, folder: Folder, words: int, like: int):
        self.texts, self.nodes, self.folder, self.words, self.like = texts, nodes, folder, words, like
        self.marks = marks.filter("first is not null")  # several rows of a set only repeat its pairs

    def _split(self, pairs: DataFrame, most: int) -> DataFrame:
        """`pairs(a, b, size, block)` with blocks of more than `most` shingles dealt over smaller ones."""
        parts = pairs.groupBy("block").agg(F.ceil(F.sum("size") / most).alias("parts"))
        return self.folder.keep(pairs.join(parts, "block").select(
            "a", "b", "size", F.xxhash64("block", F.pmod(F.xxhash64("a", "b"), "parts")).alias("block")))

    def _within_reach(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, size, block) that can be alike enough by their fine counts."""
        like = self.like

        def compare(pairs: pa.Table, counts: pa.Table) -> pa.Table:
            fine = dict(zip(counts.column("node").to_pylist(), counts.column("fine").to_pylist()))
            columns = [pairs.column(c).to_pylist() for c in ("a", "b", "size")]
            return pairs.filter(pa.array([(100 + like) * most_shared(fine[a], fine[b]) >= like * size for a, b, size in zip(*columns)], pa.bool_()))

        counts = self.marks.select("node", "fine").join(self.folder.keep_small(_in_blocks(pairs)), "node")
        return pairs.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(compare, pairs.schema)

    def _compared(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of `pairs(a, b, block)` whose sets are alike enough in full. A text travels once for each block."""
        words, like, none = self.words, self.like, np.empty(0, np.uint64)

        def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
            sets = {}
            for node, text in zip(texts.column("node").to_pylist(), texts.column("text")):
                if node not in sets:
                    shingles = shingle_set(text.as_py(), words)
                    if len(shingles) and set_key(shingles) == node:  # an id can stand for other texts too
                        sets[node] = shingles
            found = []
            for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
                a, b = sets.get(a, none), sets.get(b, none)  # rows without an id are not looked up
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(both > 0 and 100 * both >= like * (len(a) + len(b) - both))
            return pairs.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

        wanted = self.folder.keep_small(_in_blocks(pairs).join(self.nodes, "node"))
        texts = self.texts.join(wanted, "doc_id").select("block", "node", "text")
        return pairs.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(compare, "a long, b long")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that share a prefix under every order and are alike enough in full."""
        pairs = self.folder.keep(pairs)
        marks = self.marks.join(self.folder.keep_small(_members(pairs)), "node")
        most = F.aggregate(F.zip_with("a_slots", "b_slots", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
        size = F.col("a_size") + F.col("b_size")
        near = (
            pairs.join(_side(marks, "a", "size", "slots"), "a").join(_side(marks, "b", "size", "slots"), "b")
            .filter((100 + self.like) * most >= self.like * size).select("a", "b", size.alias("size")).distinct())
        near = self.folder.keep(near)
        groups = components(near).select(F.col("node").alias("a"), F.col("component").alias("block"))
        near = self._within_reach(self._split(self.folder.keep(near.join(groups, "a")), COUNTS * BLOCK))
        near = self._split(self.folder.keep(near), BLOCK)
        marks = self.marks.join(self.folder.keep_small(_members(near)), "node")
        near = near.join(_side(marks, "a", "others"), "a").join(_side(marks, "b", "others"), "b")
        for i in range(len(ORDERS) - 1):
            near = near.filter(F.arrays_overlap(F.col("a_others")[i], F.col("b_others")[i]))
        return self._compared(self.folder.keep(near.select("a", "b", "block").distinct()))


def _links(shared: DataFrame, compare: Comparison) -> DataFrame:
    """Links (a, b) that connect all sets of `shared(token, node, size)` that are alike enough.

    Sets of a bucket are first compared with a few of them, so that a large group
    of near copies joins up without its pairs. What is left apart is then
    compared in full: every set outside the largest group of its bucket with
    all sets of other groups there.
    """
    alike = 100 * F.least("size", "other_size") >= compare.like * F.greatest("size", "other_size")
    middles = shared.groupBy("token").agg(F.array(*[F.min(F.struct(
        F.xxhash64("node", F.lit(star)), F.col("node").alias("other"), F.col("size").alias("other_size"))) for star in range(STARS)]).alias("m"))
    pairs = (shared.join(middles.select("token", F.explode("m").alias("m")).select("token", "m.other", "m.other_size"), "token")
             .filter((F.col("node") != F.col("other")) & alike)
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    links = compare.folder.keep(compare.confirmed(pairs))
    grouped = compare.folder.keep(shared.join(components(links), "node", "left")
                          .select("token", "node", "size", F.coalesce("component", "node").alias("component")))
    largest = (grouped.groupBy("token", "component").count().groupBy("token")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .filter("groups > 1"))
    apart = grouped.join(largest, "token")
    outside = apart.filter("component != largest").select(
        "token", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("component").alias("other_component"))
    pairs = (apart.join(outside, "token")
             .filter((F.col("component") != F.col("other_component")) & alike
                     & ((F.col("component") == F.col("largest")) | (F.col("node") < F.col("other"))))
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    return links.unionByName(compare.confirmed(pairs))


def alike_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, like: int = LIKE) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id.

    Documents link when `like` percent of the different shingles of both stand
    in both; component_id is the smallest id reachable over links. A text of
    fewer than `words` words is one shingle. Null and blank texts have none and
    link with nothing. Equal sets collapse to one first, so copies cost nothing.

    Ids must be whole numbers. Rows that share an id are judged each by its own
    text. A row without an id joins only documents of an equal set, and has no
    component if there are none. An empty table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    common, levels = _common_shingles(texts, words)
    folder = Folder(job_dir(spark, "shingle-join"))
    marks = folder.keep(_marks(texts, words, like, common, levels))
    nodes = marks.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    compare = Comparison(texts, marks, nodes, folder, words, like)
    groups = components(_links(folder.keep(_buckets(marks, like)), compare)).join(nodes, "node")
    lowest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(groups.select("node", "component").join(lowest, "component"), "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return marks.join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
