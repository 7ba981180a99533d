"""Readers that go on where they stopped, and datasets that are the same in every format."""

import pytest
from sparkrelay.sources.objects import FORMATS, read_objects, write_objects

SCHEMA = [("id", "bigint"), ("text", "string"), ("size", "int")]
TEXTS = ["plain", " padded \t", 'say "hi", twice', "line\nbreak\r\nand\rmore", "back\\slash\\", "漢字 é", '"', "\\\"", "null", None, "", "#", "1e5"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, None if i == 3 else i) for i, t in enumerate(TEXTS)], "id long, text string, size int")


@pytest.mark.parametrize("fmt", FORMATS)
def test_formats_give_the_same_values(spark, rows, tmp_path, fmt):
    write_objects(rows, f"{tmp_path}/in", fmt)
    got, report = read_objects(spark, f"{tmp_path}/in", fmt, SCHEMA)
    assert sorted(map(tuple, got.collect())) == [(i, t or None, None if i == 3 else i) for i, t in enumerate(TEXTS)]
    assert report.dropped == 0
