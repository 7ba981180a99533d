"""Phrases that stand together more often than their parts suggest, mined with stripes.

A stripe is the counter of next words behind one prefix. Tasks build stripes for
every pair of words they read; Spark merges the stripes of a prefix element by
element. One merged stripe gives the count of the pair (its total), the counts
of all three-word phrases that start with it (its entries) and the largest of
these, which decides whether the pair is only a part of something longer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrelay.streaming.workspace import cut_lineage, ship_package

LEAST = 10
SHARE = 50
TOP = 2000
#: Words a task counts before it hands its stripes on; bounds the memory of a Python worker.
CHUNK = 1 << 21
ROWS = 1 << 16
#: Prefixes above this share of a sample are spread over `SLICES` tasks by next word: at most 1 / HOT_SHARE of them.
HOT_SHARE, SAMPLE, SLICES = 1 / 500, 200, 64

STOP = b"\xff"  # never part of UTF-8
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + STOP * 10)
#: `entries` packs a counter: words joined by spaces, each followed by a tab and its count unless that is 1.
STRIPE = "lang string, prefix string, entries string"


def words_and_stops(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased, with `STOP` wherever a piece ends."""
    return (text or b"").translate(_LETTERS).replace(STOP, b" \xff ").split() + [STOP, STOP]


class Stripes:
    """Next-word counters of the texts added so far, by language."""

    def __init__(self):
        self.ids = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[STOP]
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, text: bytes | None) -> None:
        words = words_and_stops(text)
        self.texts[lang].append(np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Rows of `STRIPE`. A word alone has a single entry without a word, and so has "", which counts all words."""
        words = pa.array([b"", *list(self.ids)[1:]], pa.binary()).view(pa.string())
        for lang, texts in self.texts.items():
            ids = np.concatenate(texts)
            single = np.bincount(ids)
            single[0] = single[1:].sum()
            seen = np.flatnonzero(single)
            yield from _rows(lang, words.take(pa.array(seen)), np.arange(len(seen) + 1), words.take(pa.array(seen * 0)), single[seen])
            first, second, third = ids[:-2], ids[1:-1], ids[2:]
            there = (first > 0) & (second > 0)
            pairs, pair = np.unique(first[there] * len(words) + second[there], return_inverse=True)
            entries, n = np.unique(pair * len(words) + third[there], return_counts=True)
            starts = np.searchsorted(entries, np.arange(len(pairs) + 1) * len(words))
            del ids, there, pair
            for at in range(0, len(pairs), ROWS):  # text takes far more room than numbers, so it is made in parts
                ends = starts[at:at + ROWS + 1]
                part = slice(ends[0], ends[-1])
                first, second = np.divmod(pairs[at:at + ROWS], len(words))
                prefix = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second)), " ")
                yield from _rows(lang, prefix, ends - ends[0], words.take(pa.array(entries[part] % len(words))), n[part])


def _rows(lang: str, prefix: pa.Array, starts: np.ndarray, following: pa.Array, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    counted = pc.binary_join_element_wise(following, pa.array(n).cast(pa.string()), "\t")
    entries = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pc.if_else(pa.array(n > 1), counted, following))
    table = pa.table({"lang": pa.array([lang]).take(pa.array(np.zeros(len(prefix), np.int64))), "prefix": prefix,
                      "entries": pc.binary_join(entries, " ")})
    return iter(table.to_batches(max_chunksize=ROWS))


def _task_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes = Stripes()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            stripes.add(lang, text.as_py())
            if stripes.size > CHUNK:
                yield from stripes.batches()
                stripes = Stripes()
    yield from stripes.batches()


def _entries(stripes: DataFrame, *kept: str) -> DataFrame:
    """One row per next word of every stripe: the `kept` columns, next, n."""
    entry = F.split("entry", "\t")
    return (stripes.select(*kept, F.explode(F.split("entries", " ")).alias("entry"))
            .select(*kept, entry[0].alias("next"), F.coalesce(F.get(entry, F.lit(1)).cast("long"), F.lit(1)).alias("n")))


def _common_prefixes(rows: DataFrame) -> list[str]:
    """Word pairs that fill more than `HOT_SHARE` of a sample. They decide where counts are added, never the counts."""
    found = (_entries(rows.limit(SAMPLE).mapInArrow(_task_stripes, STRIPE), "prefix")
             .filter((F.instr("prefix", " ") > 0) | (F.col("prefix") == "")).groupBy("prefix").agg(F.sum("n").alias("n")))
    total = F.max(F.when(F.col("prefix") == "", F.col("n"))).over(Window.partitionBy())
    common = found.withColumn("total", total).filter((F.col("prefix") != "") & (F.col("n") > F.col("total") * HOT_SHARE))
    return [r.prefix for r in common.select("prefix").collect()]


def _slices() -> Column:
    """The entries of a stripe dealt over `SLICES` parts by next word."""
    def part(p: Column) -> Column:
        own = F.filter(F.split("entries", " "), lambda e: F.pmod(F.xxhash64(F.substring_index(e, "\t", 1)), F.lit(SLICES)) == p)
        return F.struct(p.alias("part"), F.when(F.size(own) > 0, F.array_join(own, " ")).alias("entries"))

    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(SLICES - 1)), part), lambda s: s["entries"].isNotNull())


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST) -> DataFrame:
    """lang, phrase, n for every phrase of one to three words that occurs at least `least` times in its language.

    The phrase "" counts all words of a language. Occurrences lie within pieces
    of text without `.,;:!?` or line breaks and may overlap.

    Stripes are shuffled once, by prefix; the stripes of very common prefixes
    are dealt over several tasks by next word and their totals added up at the end.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    stripes, keys, spread = rows.mapInArrow(_task_stripes, STRIPE), ["lang", "prefix"], F.lit(False)
    common = _common_prefixes(rows)
    if common:
        spread = F.col("prefix").isin(common)
        whole = F.array(F.struct(F.lit(0).alias("part"), F.col("entries")))
        stripes = (stripes.select("lang", "prefix", F.explode(F.when(spread, _slices()).otherwise(whole)).alias("s"))
                   .select("lang", "prefix", "s.*"))
        keys.append("part")
    merged = _entries(stripes.repartition(*keys), *keys).groupBy(*keys, "next").agg(F.sum("n").alias("n"))
    frequent = F.when((F.col("n") >= least) & (F.col("next") != ""), F.struct("next", "n"))
    found = cut_lineage(
        merged.groupBy(*keys).agg(F.sum("n").alias("total"), F.collect_list(frequent).alias("longer"))
        .filter((F.col("total") >= least) | (F.col("prefix") == "") | spread))
    totals = (found.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("total").alias("n"))
              .filter((F.col("n") >= least) | (F.col("phrase") == "")))
    longer = (found.select("lang", "prefix", F.explode("longer").alias("e"))
              .select("lang", F.concat_ws(" ", "prefix", "e.next").alias("phrase"), "e.n"))
    return totals.unionByName(longer)


def _cuts(phrase: Column) -> Column:
    """Both parts of a phrase for each number k of words before the cut."""
    words = F.split(phrase, " ")
    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right")))


#: floor(1000000 a² / (l r)) in whole numbers, for counts of up to 15 digits.
SCORE = """cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) * cast(1000000 as decimal(7, 0))
           div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"""


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 share: int = SHARE, top: int = TOP) -> DataFrame:
    """The `top` strongest phrases of two or three words per language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs `a` times is cut where its parts, `l` and `r` times in
    the text, explain it best; score = floor(1000000 a² / (l r)). It is left out
    when a longer phrase of at least `least` occurrences contains it and accounts
    for `share` percent of them. n counts the words of the language. Equal scores
    are ordered by a, then by phrase, so ranks do not depend on the order of rows.

    A null language counts as "und"; null, empty and blank texts add nothing, and
    a table without phrases gives no rows. Repeated rows count each time. Other
    columns of `docs` are not read.
    """
    counts = phrase_counts(docs, text_col, lang_col, least)
    found = counts.filter(F.instr("phrase", " ") > 0).withColumnRenamed("n", "a")
    parts = counts.filter("phrase != ''")
    scored = (found.select("lang", "phrase", "a", F.explode(_cuts(F.col("phrase"))).alias("cut"))
              .select("lang", "phrase", "a", "cut.*")
              .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(SCORE))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    pair = F.filter(_cuts(F.col("phrase")), lambda c: (c["k"] > 1) | (F.instr(c["right"], " ") > 0))
    whole = (found.withColumn("cut", F.explode(pair))
             .select("lang", "a", F.explode(F.filter(F.array("cut.left", "cut.right"), lambda p: F.instr(p, " ") > 0)).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(whole, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {share} * a")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    sizes = counts.filter("phrase = ''").select("lang", "n")
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
