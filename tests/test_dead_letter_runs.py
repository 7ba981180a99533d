"""Runs that append to the dead-letter changelog keep its laws."""

from sparkrelay.plans.customers import table
from sparkrelay.plans.dead_letter_runs import Changelog, redrive, replay_and_acknowledge
from sparkrelay.sinks.keyed_table import KeyedTable


def state(log):
    """attempt and everything else of each live record."""
    out = {}
    for r in log.live().selectExpr("storage_key", "attempt", "cast(opened as map<string,variant>) as m").selectExpr(
            "storage_key", "attempt", "to_json(map_filter(m, (k, v) -> k != 'attempt')) as rest").collect():
        out[r.storage_key] = (r.attempt, r.rest)
    return out


def test_redrive(spark, sf, tmp_path):
    log = Changelog(spark, table(sf, "dlq_changelog"), f"{tmp_path}/added")
    target = KeyedTable(spark, f"{tmp_path}/target", keys=["storage_key"])
    before = state(log)
    counts = redrive(log, target, f"{tmp_path}/first")
    outcome = {r.storage_key: r.outcome for r in spark.read.parquet(f"{tmp_path}/first").collect()}
    after = state(log)
    assert outcome.keys() == before.keys() and min(counts["delivered"], counts["failed"] + counts["exhausted"]) > 0
    assert after == {k: (before[k][0] + (o == "failed"), before[k][1]) for k, o in outcome.items() if o != "delivered"}
    assert {r.storage_key for r in target.read().collect()} == {k for k, o in outcome.items() if o == "delivered"}
    assert redrive(log, target, f"{tmp_path}/second")["delivered"] == 0


def test_replay_and_acknowledge(spark, sf, tmp_path):
    log = Changelog(spark, table(sf, "dlq_changelog"), f"{tmp_path}/added")
    before = state(log)
    count = replay_and_acknowledge(log, "orders-mirror", f"{tmp_path}/first")
    handled = {r.storage_key for r in spark.read.parquet(f"{tmp_path}/first").collect()}
    assert count == len(handled) > 0
    assert state(log) == {k: v for k, v in before.items() if k not in handled}
    assert replay_and_acknowledge(log, "orders-mirror", f"{tmp_path}/second") == 0
