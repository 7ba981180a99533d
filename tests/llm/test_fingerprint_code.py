"""Fingerprints are drawn by compiled code."""

import re

from sparkrelay.llm.weighted_fingerprints import fingerprints

LARGEST_COMPILED = 8000  # bytes; the Java virtual machine interprets longer methods


def test_generated_methods_are_small_enough_to_compile(spark, capsys):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fingerprints(spark.createDataFrame([(1, "one two two")], "id int, text string"), ["id"]).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LARGEST_COMPILED
