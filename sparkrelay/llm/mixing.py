"""Mixing sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrelay.streaming.workspace import cut_lineage

WEIGHTS = (3.0, 1.0, 2.0)
#: Relative weight of a source at the start, the middle and the end of training, repeated like `WEIGHTS`.
SCHEDULES = ((1.0, 1.0, 1.0), (0.5, 1.0, 1.5), (1.5, 1.0, 0.5))
SHARE = 1.5
MOST_PASSES = 2
BUCKET_DOCS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def training_time(share: Column, schedule: Sequence[float]) -> Column:
    """When, from 0 to 1, a source has delivered `share` of its words.

    The schedule is linear between equally spaced weights. Its integral is the
    cumulative demand; each piece of that is a quadratic, solved for the time.
    """
    width = 1 / (len(schedule) - 1)
    areas = [(a + b) / 2 * width for a, b in zip(schedule, schedule[1:])]
    demand = share * sum(areas)
    out, before = F.lit(1.0), sum(areas)
    for i in reversed(range(len(areas))):
        a, b = schedule[i], schedule[i + 1]
        before -= areas[i]
        rest = F.greatest(demand - before, F.lit(0.0))
        root = F.sqrt(F.greatest(a * a + rest * (2 * (b - a) / width), F.lit(0.0)))
        time = i * width + F.when(rest == 0, 0.0).otherwise(rest * 2 / (a + root))
        out = time if i == len(areas) - 1 else F.when(demand < before + areas[i], time).otherwise(out)
    return F.least(out, F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_PASSES) -> DataFrame:
    """Adds `place` and `target` to `sizes(source, source_size)`, one row per source.

    Sources take the weights in order of code point, null last. Targets share
    `share` times all words by weight; none passes `most` times its source, and
    what that leaves is shared again. Sorted by the ratio of limit to weight,
    the sources at their limit come first, so running sums find the level at
    which all targets meet the total. The table has one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    rising = Window.orderBy("ratio", "place")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * float(most)
    return (sizes.withColumn("place", F.row_number().over(ordered) - 1)
            .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights)))
            .withColumn("ratio", limit / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(every) * float(share)
                                  - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            .withColumn("level", F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level")))
                        .over(every)["level"])
            .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
            .select("source", "source_size", "place", "target"))


def mix(docs: DataFrame, keep: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """How often and when each row of `docs` is trained on.

    Returns row (a struct of the columns `keep`), size (words), source_size,
    target, taken (words taken, repeats counted) and passes: for each time the
    row is taken its position in training, from 0 to 1, and its words.

    A source's rows stand in a fixed random order and are taken in turn until
    the target is met, at most twice; the row that meets it gives only the words
    still missing. A row's place is the sum of the sizes before it: buckets of
    the order are summed first, so no source is ordered in one task. Null and
    blank texts have no words and are taken once, with none, if their turn
    comes; equal ids are ordered by size, and repeated rows are separate rows.
    """
    order = F.xxhash64(F.col(id_col), F.lit(11))
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       order.alias("order"))
    buckets = 1 << max(4, ceil(docs.count() / BUCKET_DOCS).bit_length())
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sums = cut_lineage(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (sums.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
              .withColumnRenamed("source", "of").withColumnRenamed("bucket", "part")
              .join(targets.withColumnRenamed("source", "name"), F.col("of").eqNullSafe(F.col("name"))))
    within = Window.partitionBy("of", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
              .withColumn("start", F.col("ahead") + F.sum("size").over(within) - F.col("size")))
    goal = F.round("target").cast("long")
    passes = []
    for turn in range(MOST_PASSES):
        start = F.col("start") + turn * F.col("source_size")
        at = start / F.greatest(goal, F.lit(1))
        time = F.lit(None).cast("double")
        for i, schedule in enumerate(schedules):
            time = F.when(F.col("place") % len(schedules) == i, training_time(at, schedule)).otherwise(time)
        taken = (start < goal) & ((F.col("size") > 0) if turn else F.lit(True))
        passes.append(F.when(taken, F.struct(time.alias("position"),
                                             F.least("size", goal - start).alias("words"))))
    return (placed.withColumn("passes", F.array_compact(F.array(*passes)))
            .select("row", "size", "source_size", "target",
                    F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"]).alias("taken"), "passes"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The training stream: rows of `docs` repeated as the mix takes them, sorted by position.

    The one row per source that overshoots its target is cut after the words still missing.
    """
    taken = (mix(docs, docs.columns, text_col=text_col, **options)
             .select("row", "size", F.explode("passes").alias("pass"))
             .repartitionByRange("pass.position").sortWithinPartitions("pass.position"))
    head = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("pass.words"), F.lit("}+"))
    text = F.when(F.col("pass.words") == F.col("size"), F.col("row")[text_col]).otherwise(
        F.regexp_substr(F.col("row")[text_col], head))
    return taken.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
