"""Ready jobs over a folder of tables; each reads `documents` whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrelay.llm import (
    bpe, exact_dedup, language_id, licenses, mixing, personal_data, phrases, ranked_search,
    shingle_join, simhash, token_counts, toxicity,
)
from sparkrelay.llm.neighbours import with_next_by_id
from sparkrelay.llm.weighted_fingerprints import fingerprints, likeness


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_remainder(by: int) -> Column:
    """CRC-32 of the document id as text, modulo `by`: a stable way to hold rows out."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited one, and their likeness.

    The edit replaces the second half of a text by the beginning of the next
    document in descending order of id.
    """
    rows = with_next_by_id(documents(spark, folder), "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next_text").substr(F.lit(1), half))
    texts = rows.select("bucket", "place", F.explode(F.array_compact(F.array(
        F.struct(F.lit(0).alias("edit"), F.col("text")),
        F.when(~F.col("carried"), F.struct(F.lit(1).alias("edit"), edited.alias("text")))))).alias("t"))
    prints = fingerprints(texts.select("bucket", "place", "t.edit", "t.text"), ["bucket", "place", "edit"])
    inside = Window.partitionBy("bucket").orderBy("place")
    prints = (prints.groupBy("bucket", "place")
              .agg(F.max(F.when(F.col("edit") == 0, F.col("fingerprint"))).alias("fingerprint"),
                   F.max(F.when(F.col("edit") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
              .withColumn("next", F.lead("fingerprint").over(inside)))
    return (rows.filter("not carried")
            .select("bucket", "place", "doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2(edited, 256).alias("edited_sha256"))
            .join(prints, ["bucket", "place"])
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next")).alias("near_next")))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of half as many words again, in order of training."""
    return (mixing.mix(documents(spark, folder), ["doc_id"])
            .select("row.doc_id", "size", "source_size", "target", "taken",
                    F.get("passes", F.lit(0))["position"].alias("position"))
            .repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    docs = documents(spark, folder)
    model = language_id.fit(docs.filter(id_remainder(3) != 1))
    return (docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"),
                        language_id.identify(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    found = simhash.near_copies(documents(spark, folder), words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays."""
    return exact_dedup.exact_groups(documents(spark, folder))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = documents(spark, folder).select("doc_id", bpe.encode_and_decode(spark, F.col("text")).alias("t"))
    return found.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("t.decoded", 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of every document."""
    return token_counts.count_tokens(documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels.filter(id_remainder(4) != 2))
    return (docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data, and of the words that give it away, in every document."""
    found = personal_data.find_personal_data(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan(documents(spark, folder))
    starts, named = F.transform("places", lambda p: p["start"]), F.transform("places", lambda p: p["label"])
    noticed = F.transform("notices", lambda n: n["label"])
    share = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, noticed)).alias("labels"),
        F.greatest(share, F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(documents(spark, folder))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return ranked_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def group_alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return shingle_join.alike_groups(documents(spark, folder))
