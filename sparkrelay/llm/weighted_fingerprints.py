"""Document fingerprints by consistent weighted sampling of words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
#: Samples are drawn in groups of this size, so that the generated code of one aggregate stays small enough to be compiled.
GROUP = 2
DIGITS = 4
EXACT_STEPS = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def weighted_terms(text: Column) -> Column:
    """Sorted word hashes of a text; null and blank texts have none."""
    return F.sort_array(F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), ""),
                                    lambda word: F.xxhash64(word)))


def run_ends(terms: str) -> Column:
    """1-based places in a sorted array column after which the value changes."""
    place = F.sequence(F.lit(1), F.size(terms))
    return F.when(F.size(terms) > 0, F.filter(
        place, lambda i: ~F.get(F.col(terms), i).eqNullSafe(F.get(F.col(terms), i - 1)))).otherwise(
        F.array().cast("array<int>"))


def gamma_quantiles(count: int = 1024) -> np.ndarray:
    """Middle quantiles of the gamma distribution with shape 2 and scale 1."""
    share, low, high = (np.arange(count) + 0.5) / count, np.zeros(count), np.full(count, 40.0)
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - (1 + x) * np.exp(-x) < share
        low, high = np.where(below, x, low), np.where(below, high, x)
    return low


def _share(step: Column, bits: Column, steps: int) -> Column:
    """A uniform value within the given step of a table, from further bits."""
    return (step + F.shiftrightunsigned(F.xxhash64(bits), 11) * F.lit(2.0 ** -53)) / F.lit(float(steps))


def _step(table: np.ndarray, bits: Column, shift: int) -> Column:
    return F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(len(table) - 1)).cast("int")


def _gamma(quantiles: np.ndarray, bits: Column) -> Column:
    """A Gamma(2, 1) value from a table of quantiles; the open upper end follows from further bits."""
    step = _step(quantiles, bits, 0)
    tail = -F.log(_share(F.lit(len(quantiles) - 1) - step, bits, len(quantiles)))
    return F.when(step >= len(quantiles) - EXACT_STEPS, tail + F.log1p(tail + F.log1p(tail))).otherwise(F.get(F.lit(quantiles), step))


def _log_gamma(quantiles: np.ndarray, bits: Column) -> Column:
    """Logarithm of a Gamma(2, 1) value.

    The smallest draws of a long text all come from the first steps of the
    table, where they would tie; there the value follows from further bits by
    the series of the distribution near zero.
    """
    step = _step(quantiles, bits, 10)
    root = F.sqrt(2 * _share(step, bits + 1, len(quantiles)))
    return F.when(step < EXACT_STEPS, F.log(root) + F.log1p(root / 3)).otherwise(F.get(F.lit(np.log(quantiles)), step))


def _smallest_draws(terms: DataFrame, keys: list[str]) -> DataFrame:
    """For each sample of a group the smallest draw over a document's terms, as one long: draw above, identity below.

    A term of weight s gets, from its hash, r and c of Gamma(2, 1) and b of
    U(0, 1). With t = floor(ln s / r + b) its draw is ln c - r (t - b + 1); term
    and t of the smallest draw agree between two documents with a chance equal
    to the generalised Jaccard similarity of their weights.
    """
    each, kept, quantiles = range(GROUP), [*keys, "log_weight"], gamma_quantiles()
    bits = terms.select(*kept, *[F.xxhash64("term", F.col("group") + i).alias(f"h{i}") for i in each])
    drawn = bits.select(*kept, *[c for i in each for c in (
        F.col(f"h{i}"), _gamma(quantiles, F.col(f"h{i}")).alias(f"r{i}"),
        (F.shiftrightunsigned(f"h{i}", 20).bitwiseAND(F.lit((1 << 24) - 1)) * F.lit(2.0 ** -24)).alias(f"b{i}"))])
    timed = drawn.withColumns({f"t{i}": F.floor(F.col("log_weight") / F.col(f"r{i}") + F.col(f"b{i}")) for i in each})
    return timed.groupBy(*keys).agg(*[F.min(
        F.shiftleft(((_log_gamma(quantiles, F.col(f"h{i}")) - F.col(f"r{i}") * (F.col(f"t{i}") - F.col(f"b{i}") + 1))
                     * float(1 << 24)).cast("long"), 16)
        + (F.shiftrightunsigned(f"h{i}", 44) + F.col(f"t{i}") * 40503).bitwiseAND(F.lit(0xFFFF))).alias(f"s{i}") for i in each])


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """`keys` and fingerprint (hex digits, four per sample) per row of `texts`; keys name a row.

    Weights are word counts. Texts without words share one fingerprint that
    agrees with no other. If `texts` is already partitioned by a key, nothing is shuffled.
    """
    counted = (texts.select(*keys, weighted_terms(F.col(text_col)).alias("terms"))
               .withColumn("ends", run_ends("terms"))
               .select(*keys, F.explode_outer(F.transform("ends", lambda end, i: F.struct(
                   F.get(F.col("terms"), end - 1).alias("term"),
                   (end - F.when(i == 0, 0).otherwise(F.get(F.col("ends"), i - 1))).alias("weight")))).alias("t"))
               .select(*keys, F.col("t.term").alias("term"), F.log(F.col("t.weight").cast("double")).alias("log_weight"),
                       F.explode(F.array(*[F.lit(g) for g in range(0, SAMPLES, GROUP)])).alias("group")))
    digits = [F.lpad(F.hex(F.col(f"s{i}").bitwiseAND(F.lit(0xFFFF))), DIGITS, "0") for i in range(GROUP)]
    parts = (_smallest_draws(counted, [*keys, "group"])
             .select(*keys, "group", F.when(F.col("s0").isNull(), F.repeat(F.lit("-"), GROUP * DIGITS))
                     .otherwise(F.lower(F.concat(*digits))).alias("part")))
    return parts.groupBy(*keys).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("group", "part"))), lambda p: p["part"]), "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the generalised Jaccard similarity."""
    same = sum(F.when(F.substring(a, 1 + i * DIGITS, DIGITS) == F.substring(b, 1 + i * DIGITS, DIGITS), 1).otherwise(0)
               for i in range(SAMPLES))
    return same / F.lit(float(SAMPLES))
