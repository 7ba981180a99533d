"""Small hand-built cases in which data could be lost or a rule misread."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkrelay.functions import frames
from sparkrelay.operators import cron, dlq, poison
from sparkrelay.sources.existing import read_if_there


def decoded(spark):
    return spark.createDataFrame([(1, True), (2, False)], "id long, ok boolean")


def test_poison_policies(spark):
    stored, lost = [], []

    def store(bad):
        stored.extend(r.id for r in bad.collect())

    def broken(bad):
        raise OSError("dead-letter store is away")

    with pytest.raises(poison.PoisonRecordError):
        poison.write_poison(decoded(spark), "fail_closed", store)
    assert [r.id for r in poison.write_poison(decoded(spark), "log_and_continue", store).collect()] == [1]
    assert stored == []
    assert [r.id for r in poison.write_poison(decoded(spark), "dlq_and_continue", store).collect()] == [1]
    assert stored == [2]
    poison.write_poison(decoded(spark), "dlq_and_continue", broken, report=lost.append)
    assert len(lost) == 1
    with pytest.raises(OSError):
        poison.write_poison(decoded(spark), "dlq_and_fail_closed", broken)


def test_replayed_record_keeps_its_fields(spark):
    row = spark.sql("""select parse_json('{"attempt": 1, "record": {"a": [1, null]}, "error_type": "x"}') as p""")
    out = row.select(dlq.with_attempt(F.col("p"), F.lit(2)).cast("string").alias("j"))
    want = spark.sql("""select parse_json('{"attempt": 2, "record": {"a": [1, null]}, "error_type": "x"}')::string as j""")
    assert out.first().j == want.first().j


def test_step_in_a_day_field(spark):
    start = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    leap = dt.datetime(2097, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, "0 0 */10 * *", "UTC", "utc", start), (2, "0 0 29 2 *", "UTC", "utc", leap)],
                                 "schedule_id long, expression string, timezone string, timezone_mode string, "
                                 "checked_at timestamp")
    found = {r.schedule_id: r.d for r in cron.next_runs(rows).select(
        "schedule_id", F.date_format("next_run_at", "yyyy-MM-dd").alias("d")).collect()}
    assert found == {1: "2026-06-11", 2: "2104-02-29"}


def test_number_with_a_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1.5",)], "v string")
    assert [r.n for r in rows.select(frames.decimal_long(F.col("v")).alias("n")).collect()] == [12, None, None]


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_there(spark, str(tmp_path / "broken")).count()
