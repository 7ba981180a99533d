"""Keeping one row of each group, told apart by the whole row instead of by an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

ROW = ["row_a", "row_b"]


def row_keys(docs: DataFrame) -> list[Column]:
    """128 bits that name a row by all its columns, as `ROW`. Only rows that are equal throughout share them."""
    columns = [F.to_json(f"`{f.name}`") if isinstance(f.dataType, (MapType, VariantType)) else F.col(f"`{f.name}`") for f in docs.schema]
    nulls = F.concat(*[c.isNull().cast("string") for c in columns])  # hashing alone skips nulls
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(name) for seed, name in enumerate(ROW)]


def keep_one(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of `docs` without all but one of each group.

    `marks` has group, id and `ROW` per row of `docs`. The row with the smallest
    id of a group stays, a null id comes last, equal ids are told apart by their
    row; of rows that are equal throughout one stays. Rows whose group is null all stay.
    """
    rows = marks.filter("group is not null").groupBy("group", "id", *ROW).agg(F.count("*").alias("copies"))
    order = F.struct(F.col("id").isNull(), "id", *ROW)
    first = rows.groupBy("group").agg(F.min_by(F.struct(*ROW, "copies"), order).alias("first")).select("group", "first.*")
    repeated = first.filter("copies > 1").select(*ROW)
    dropped = rows.join(first.drop("copies"), ["group", *ROW], "left_anti").select(*ROW).distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_keys(docs))
    kept = keyed.join(dropped, ROW, "left_anti")
    if not repeated.isEmpty():
        once = keyed.join(repeated, ROW, "left_semi").groupBy(*ROW).agg(F.any_value("row").alias("row"))
        kept = kept.join(repeated, ROW, "left_anti").unionByName(once)
    return kept.select("row.*")
