"""Licence notices found by their rare words and confirmed in place."""

from __future__ import annotations

import re
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence outright.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Well-known notices and, for each, the phrase without which it is not that licence.
NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
            "redistribution and use in source and binary forms"),
    "cc-by-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "creative commons attribution 4 0"),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    "gpl-2.0": ("licensed under the GNU General Public License, version 2", "general public license version 2"),
    "gpl-3.0": ("licensed under the GNU General Public License, version 3", "general public license version 3"),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", "with or without fee is hereby granted"),
    "mit-text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
                 "permission is hereby granted free of charge"),
    "mpl-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
    "unlicense": ("This is free and unencumbered software released into the public domain",
                  "free and unencumbered software"),
}
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of letters and digits, A-Z lower-cased; any other character beyond ASCII counts as a letter."""
    text = F.coalesce(text, F.lit(""))
    plain = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(plain, NOT_WORD), "")


def notice_words() -> dict[str, list[str]]:
    return {label: [w for w in re.split(NOT_WORD, text.lower()) if w] for label, (text, _) in NOTICES.items()}


def rarity_of_words(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each notice word.

    `words` has one array column, words. The result is no larger than the notices.
    """
    every = sorted({w for notice in notice_words().values() for w in notice})
    found = (words.select(F.explode(F.array_append(F.array_intersect("words", F.array(*map(F.lit, every))), F.lit("")))
                          .alias("word")).groupBy("word").agg(F.count("*").alias("texts")))
    seen = {r.word: r.texts for r in found.collect()}
    total = seen.pop("", 0)
    return {w: log((total + 1) / (seen.get(w, 0) + 1)) for w in every}


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.6) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, places, notices.

    `places` lists (start, label) wherever the words of a phrase stand side by
    side. `notices` lists (label, start, share) of known notices: a notice counts
    when at least the share `least` of its words stand in place from the start
    on, and so does its key phrase, however common the notice is. Each notice has
    its rarest words in an index from word to place, one more than may be
    missing, so every notice that counts has one of them in place and is found
    by looking up the words of the texts with its key phrase. Null and empty
    texts have no words; repeated rows stay.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    rarity = rarity_of_words(rows.select("words"))
    notices = notice_words()
    names = list(notices)
    index: dict[str, list[tuple[int, int]]] = {}
    for n, name in enumerate(names):
        words = notices[name]
        missing = sum(count / len(words) >= least for count in range(len(words)))
        for place in sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:missing + 1]:
            index.setdefault(words[place], []).append((n, place))
    postings = F.create_map(*[x for w in index for x in (F.lit(w), F.array(*[
        F.struct(F.lit(n).alias("notice"), F.lit(p).alias("place")) for n, p in index[w]]))])

    license_at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get(F.col("words"), i) == "license")
    parts = {label: phrase.split(" ")[:-1] for label, phrase in PHRASES.items()}
    places = F.array_compact(F.flatten(F.transform("license_at", lambda i: F.array(*[
        F.when(F.array_join(F.slice(F.col("words"), F.greatest(i - len(p), F.lit(0)) + 1, F.least(i, F.lit(len(p)))), " ") == " ".join(p),
               F.struct((i - len(p)).alias("start"), F.lit(label).alias("label"))) for label, p in parts.items()]))))

    def standing(name: str, at: Column) -> Column:
        """The notice with the share of its words that stand from `at` on; null if it is not there."""
        words = notices[name]
        same = [F.coalesce(F.when(at + i >= 0, F.get(F.col("words"), at + i)) == w, F.lit(False)).cast("int")
                for i, w in enumerate(words)]
        share = sum(same) / F.lit(float(len(words)))
        near = F.array_join(F.slice(F.col("words"), F.greatest(at, F.lit(0)) + 1, len(words)), " ")
        return F.when(near.contains(NOTICES[name][1]) & (share >= least),
                      F.struct(F.lit(name).alias("label"), at.alias("start"), share.alias("share")))

    def confirm(c: Column) -> Column:
        at = F.floor(c / len(names)).cast("int")
        return F.coalesce(*[F.when(F.pmod(c, F.lit(len(names))) == n, standing(name, at)) for n, name in enumerate(names)])

    rows = rows.withColumn("license_at", F.when(F.array_contains("words", "license"), license_at))
    rows = rows.withColumn("plain", F.array_join("words", " ")).withColumn("named", F.array_compact(F.array(*[
        F.when(F.col("plain").contains(NOTICES[name][1]), F.lit(n)) for n, name in enumerate(names)])))
    # A start and its notice as one number, which array_distinct can hash.
    rows = rows.withColumn("starts", F.when(F.size("named") > 0, F.array_distinct(F.flatten(F.transform(
        F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("i"))),
                 lambda x: F.array_contains(F.array(*map(F.lit, index)), x["word"])),
        lambda x: F.transform(
            F.filter(F.element_at(postings, x["word"]), lambda p: F.array_contains(F.col("named"), p["notice"])),
            lambda p: (x["i"] - p["place"]).cast("long") * len(names) + p["notice"]))))))
    found = F.coalesce(F.array_compact(F.transform("starts", confirm)),
                       F.array().cast("array<struct<label:string,start:int,share:double>>"))
    return rows.select("doc_id", F.size("words").cast("long").alias("n_words"),
                       F.coalesce(places, F.array().cast("array<struct<start:int,label:string>>")).alias("places"),
                       found.alias("notices"))
