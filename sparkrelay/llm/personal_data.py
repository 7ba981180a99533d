"""Personal data, and the words of the same texts that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrelay.streaming.workspace import cut_lineage

#: A match can only start where a run of its characters does, and runs are never given back, so each search is linear.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9]++(?:[\x20-][0-9]++)*+", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
KINDS = [*PATTERNS, "term"]
#: Letters and digits, joined by single hyphens, apostrophes and the signs of user names and addresses.
WORD = r"[\p{L}\p{M}\p{N}]++(?:[-'._@\u2010\u2011\u2019][\p{L}\p{M}\p{N}]++)*+"
#: So many text keys at most are sent to every executor.
FEW_TEXTS = 500_000
IP_VALUE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    luhn = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0
    return (F.when(kind == "ip", value.rlike(IP_VALUE))
            .when(kind == "card", F.when(count.between(14, 19), luhn).otherwise(False))
            .when(kind == "phone", count.between(10, 15)).otherwise(True))


def _matches(kind: str) -> Column:
    """The matches of a kind in order, each with the length of the text since the one before."""
    return F.transform(f"{kind}_values", lambda value, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), value.alias("value"),
        F.length(F.get(F.col(f"{kind}_gaps"), i)).alias("gap")))


def base_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every match: doc_id, text_key, kind, start, end (exclusive, code points), value.

    Starts are sums of the lengths before them, taken over the matches alone, so no text is shuffled.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    has_digit = F.col("text").rlike("[0-9]")
    rows = rows.withColumn("text_key", F.xxhash64("text")).withColumn("digit", has_digit)
    found = []
    for kind, (pattern, mark) in PATTERNS.items():
        there = F.contains("text", F.lit(mark)) if kind == "email" else F.col("digit") & F.contains("text", F.lit(mark))
        rows = (rows.withColumn(f"{kind}_values", F.when(there, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
                .withColumn(f"{kind}_gaps", F.when(F.size(f"{kind}_values") > 0, F.split("text", pattern, -1))))
        found.append(F.coalesce(_matches(kind), F.array()))
    one = Window.partitionBy("doc_id", "text_key", "kind").orderBy("nth")
    spans = (rows.select("doc_id", "text_key", F.explode_outer(F.concat(*found)).alias("m"))
             .select("doc_id", "text_key", "m.*"))
    hits = (spans.filter("kind is not null").dropDuplicates(["doc_id", "text_key", "kind", "nth"])
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(one))
            .filter(_is_valid(F.col("kind"), F.col("value"))))
    return hits.select("doc_id", "text_key", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _name(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _names(text: str) -> Column:
    """The different words of a text, as hashes."""
    return F.explode(F.array_distinct(F.transform(_words(text), _name))).alias("name")


def revealing_terms(spans: DataFrame, texts: DataFrame, threshold: float, support: int) -> tuple[DataFrame, DataFrame]:
    """The different texts that hold a repeated value (text_key, text), and their revealing words (text_key, name, disclosure).

    `texts` has text_key and text; copies count once. Disclosure is the pointwise
    mutual information of word and value over the corpus, as a share of the
    information in the value: 1 when the word stands in no other text. A word in
    more texts than `most` cannot reach the threshold even if it stands beside
    the value each time, so it is left out before words and values are paired.
    """
    total = float(texts.select("text_key").distinct().count())
    holders = cut_lineage(spans.select("text_key", "kind", "value").distinct())
    values = cut_lineage(holders.groupBy("kind", "value").agg(F.count("*").alias("own")).filter(F.col("own") >= support))
    most = F.col("own") * F.pow(total / F.col("own"), F.lit(1 - threshold)) * 1.001
    holders = cut_lineage(holders.join(values, ["kind", "value"]).withColumn("most", most))
    highest = holders.agg(F.max("most")).first()[0] or 0.0

    keys = cut_lineage(holders.select("text_key").distinct())
    held = cut_lineage(texts.join(F.broadcast(keys) if keys.count() <= FEW_TEXTS else keys, "text_key", "left_semi").distinct())
    spread = cut_lineage(texts.distinct().select(_names("text")).groupBy("name").agg(F.count("*").alias("texts"))
                         .filter(F.col("texts").between(support, highest)))
    words = held.select("text_key", _names("text")).join(spread, "name")
    pairs = cut_lineage(words.join(holders, "text_key").filter("texts <= most"))

    information = F.log(total / F.col("own"))
    shared = F.log(F.col("both") * total / (F.col("own") * F.col("texts")))
    terms = cut_lineage(pairs.groupBy("kind", "value", "name", "own", "texts").agg(F.count("*").alias("both"))
                        .filter(F.col("both") >= support)
                        .withColumn("disclosure", F.when(information > 0, shared / information).otherwise(0.0))
                        .filter(F.col("disclosure") >= threshold).select("kind", "value", "name", "disclosure"))
    return held, (pairs.join(terms, ["kind", "value", "name"]).groupBy("text_key", "name")
                  .agg(F.max("disclosure").alias("disclosure")))


def term_places(held: DataFrame, terms: DataFrame, spans: DataFrame) -> DataFrame:
    """Every place of a text's revealing words outside its matches: text_key, start, end, value, disclosure."""
    known = terms.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("name", "disclosure"))).alias("known"))
    before = Window.partitionBy("text_key").orderBy("nth")
    words = (held.join(known, "text_key").withColumn("gaps", F.split("text", WORD, -1))
             .select("text_key", F.posexplode(F.transform(_words("text"), lambda w, i: F.struct(
                 F.length(F.get("gaps", i)).alias("gap"), F.length(w).alias("length"),
                 F.element_at("known", _name(w)).alias("disclosure"),
                 F.when(F.element_at("known", _name(w)).isNotNull(), F.lower(w)).alias("value")))).alias("nth", "w"))
             .select("text_key", "nth", "w.*").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
             .filter("disclosure is not null")
             .select("text_key", (F.col("end") - F.col("length")).alias("start"), "end", "value", "disclosure"))
    matches = (spans.select("text_key", "start", "end").distinct()
               .join(terms.select("text_key").distinct(), "text_key", "left_semi"))
    by_start = Window.partitionBy("text_key").orderBy("start")
    is_match = F.col("value").isNull()
    return (words.unionByName(matches, allowMissingColumns=True)
            .withColumn("last", F.max(F.when(is_match, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("next", F.min(F.when(is_match, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing)))
            .filter(~is_match & (F.coalesce("last", F.lit(0)) <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end")))
            .drop("last", "next"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9,
                       support: int = 2) -> DataFrame:
    """One row per row of `docs`: doc_id, text_key and spans, an array of (start, rank, kind, end, value, disclosure).

    E-mail and IP addresses, card and phone numbers are found by pattern and
    check digits. Every place of a word in the same text is added as `term` when
    the corpus shows, in at least `support` different texts, that the word gives
    the value away by `threshold` or more. Null texts are empty; repeated rows get the same spans each.
    """
    spans = cut_lineage(base_spans(docs, id_col, text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    held, terms = revealing_terms(spans, docs.select(F.xxhash64(text).alias("text_key"), text.alias("text")), threshold, support)
    places = cut_lineage(term_places(held, cut_lineage(terms), spans))
    added = spans.select("doc_id", "text_key").distinct().join(places, "text_key").withColumn("kind", F.lit("term"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    every = (spans.select("doc_id", "text_key", "start", "end", F.lit(1.0).alias("disclosure"), "value", "kind")
             .unionByName(added)
             .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
             .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end", "value", "disclosure")))
                  .alias("spans")))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"))
    return (rows.join(every, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "text_key", F.coalesce("spans", F.array()).alias("spans")))


def sanitised(text: Column, spans: Column, remove_from: float = 0.99) -> Column:
    """The text with values and revealing words replaced by their kind; words that give everything away are removed."""
    def step(state: Column, s: Column) -> Column:
        start = F.greatest(state["at"], s["start"].cast("int"))
        label = F.when((s["kind"] == "term") & (s["disclosure"] >= remove_from), "").otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        new = F.when(s["end"] <= state["at"], "").otherwise(
            F.concat(F.substring(text, state["at"] + 1, start - state["at"]), label))
        return F.struct(F.greatest(state["at"], s["end"].cast("int")).alias("at"), F.concat(state["out"], new).alias("out"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))
