"""Five-field cron schedules evaluated over a schedules table with column expressions.

Each field (minute, hour, day of month, month, day of week 0-7 with 0 and 7
Sunday) is a list of `*`, `a`, `a-b`, with an optional `/step`; anything else
makes the expression invalid. When both day fields are restricted a day
matches either. Wall-clock mode evaluates local times in the schedule's time
zone: nonexistent local times are skipped and repeated ones fire once. All
time-zone work uses TIMESTAMP_NTZ values and `convert_timezone`, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (name, lowest, highest) of the five fields in order.
FIELDS = (("minute", 0, 59), ("hour", 0, 23), ("dom", 1, 31), ("month", 1, 12), ("dow", 0, 7))
_ITEM = r"^(\*|([0-9]+)(-([0-9]+))?)(/([0-9]+))?$"


def _expand_item(item: Column, lo: int, hi: int) -> Column:
    """Allowed values of one list item, or null when the item is invalid."""
    star = F.regexp_extract(item, _ITEM, 1) == "*"
    a = F.regexp_extract(item, _ITEM, 2)
    b = F.regexp_extract(item, _ITEM, 4)
    s = F.regexp_extract(item, _ITEM, 6)
    has_step = s != ""
    step = F.when(has_step, s.try_cast("int")).otherwise(F.lit(1))
    start = F.when(star, F.lit(lo)).otherwise(a.try_cast("int"))
    end = F.when(star, F.lit(hi)).when(b != "", b.try_cast("int")).when(has_step, F.lit(hi)).otherwise(a.try_cast("int"))
    ok = item.rlike(_ITEM) & (step > 0) & (start >= lo) & (end <= hi) & (start <= end)
    return F.when(ok, F.sequence(start, end, step))


def _expand_field(text: Column, lo: int, hi: int) -> Column:
    parts = F.transform(F.split(text, ","), lambda it: _expand_item(it, lo, hi))
    valid = F.forall(parts, lambda p: p.isNotNull())
    return F.when(valid, F.array_sort(F.array_distinct(F.flatten(parts))))


def parse(expression: Column) -> Column:
    """Struct of allowed values per field plus `valid` and the day-restriction flags."""
    fields = F.split(F.trim(expression), r"\s+")
    n_ok = F.size(fields) == 5
    out = {}
    for i, (name, lo, hi) in enumerate(FIELDS):
        out[name] = F.when(n_ok, _expand_field(fields[i], lo, hi))
    dow = F.transform(out["dow"], lambda d: F.when(d == 7, F.lit(0)).otherwise(d))
    valid = n_ok & F.forall(F.array(*[out[n].isNotNull() for n, _, _ in FIELDS]), lambda x: x)
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        out["minute"].alias("minute"), out["hour"].alias("hour"), out["dom"].alias("dom"),
        out["month"].alias("month"), F.array_distinct(dow).alias("dow"),
        (~F.when(n_ok, fields[2]).startswith("*")).alias("dom_restricted"),
        (~F.when(n_ok, fields[4]).startswith("*")).alias("dow_restricted"),
    )


def _instant_from_utc_ntz(ntz: Column) -> Column:
    text = F.concat(F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ssXXX")


def fire_times(schedules: DataFrame, zone: Column, start: Column, end_day_offset: Column | None = None,
               end: Column | None = None) -> DataFrame:
    """Explode each valid schedule into candidate fire instants `run_at` from the local day of `start`.

    The local days run to the local day of `end`, or `end_day_offset` days past
    the start day. Adds `run_at`; other columns are kept.
    """
    df = schedules.withColumns({"_c": parse(F.col("expression")), "_zone": zone})
    df = df.filter(F.col("_c.valid"))
    first_day = F.to_date(F.convert_timezone(None, F.col("_zone"), start))
    last_day = F.to_date(F.convert_timezone(None, F.col("_zone"), end)) if end is not None else F.date_add(first_day, end_day_offset)
    days = df.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    dom_ok = F.array_contains(F.col("_c.dom"), F.dayofmonth("_day"))
    dow_ok = F.array_contains(F.col("_c.dow"), F.dayofweek("_day") - 1)
    day_ok = F.when(F.col("_c.dom_restricted") & F.col("_c.dow_restricted"), dom_ok | dow_ok) \
        .otherwise(dom_ok & dow_ok)
    days = days.filter(F.array_contains(F.col("_c.month"), F.month("_day")) & day_ok)
    return days


def expand_times(days: DataFrame) -> DataFrame:
    t = days.withColumn("_h", F.explode(F.col("_c.hour"))).withColumn("_m", F.explode(F.col("_c.minute")))
    local = F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"), F.col("_h"), F.col("_m"), F.lit(0))
    t = t.withColumn("_local", local)
    t = t.withColumn("_utc", F.convert_timezone(F.col("_zone"), F.lit("UTC"), F.col("_local")))
    exists = F.convert_timezone(F.lit("UTC"), F.col("_zone"), F.col("_utc")) == F.col("_local")
    t = t.filter(exists).withColumn("run_at", _instant_from_utc_ntz(F.col("_utc")))
    return t.drop("_h", "_m", "_local", "_utc")


def zone_of(mode: Column, tz: Column) -> Column:
    return F.when(mode == "utc", F.lit("UTC")).otherwise(tz)


def missed_runs(schedules: DataFrame) -> DataFrame:
    """Fire times in (since, until] (or (since, until)), ordered, capped at max_runs with a flag."""
    zone = zone_of(F.col("timezone_mode"), F.col("timezone"))
    days = fire_times(schedules, zone, F.col("since"), end=F.col("until"))
    t = expand_times(days)
    upper = F.when(F.col("include_until"), F.col("run_at") <= F.col("until")).otherwise(F.col("run_at") < F.col("until"))
    t = t.filter((F.col("run_at") > F.col("since")) & upper).dropDuplicates(["schedule_id", "run_at"])
    w = Window.partitionBy("schedule_id").orderBy("run_at")
    t = t.withColumn("run_no", F.row_number().over(w).cast("int")) \
        .withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy("schedule_id")))
    t = t.filter(F.col("run_no") <= F.col("max_runs"))
    return t.select("schedule_id", "run_no", "run_at", (F.col("_total") > F.col("max_runs")).alias("truncated"))


def next_runs(schedules: DataFrame, horizon_days: int = 14_980, candidate_days: int = 8) -> DataFrame:
    """First fire strictly after checked_at and seconds to it; null for invalid expressions.

    Days are searched over a horizon of 41 years (a leap day on a given
    weekday can be 40 years away) and only the first few matching days are
    expanded into times.
    """
    zone = zone_of(F.col("timezone_mode"), F.col("timezone"))
    days = fire_times(schedules, zone, F.col("checked_at"), end_day_offset=F.lit(horizon_days))
    first = days.withColumn("_r", F.row_number().over(Window.partitionBy("schedule_id").orderBy("_day")))
    t = expand_times(first.filter(F.col("_r") <= candidate_days))
    nxt = t.filter(F.col("run_at") > F.col("checked_at")).groupBy("schedule_id").agg(F.min("run_at").alias("next_run_at"))
    base = schedules.select("schedule_id", "checked_at", parse(F.col("expression"))["valid"].alias("valid"))
    out = base.join(nxt, "schedule_id", "left")
    secs = F.greatest((F.unix_micros("next_run_at") - F.unix_micros("checked_at")) / F.lit(1e6), F.lit(0.0))
    return out.select("schedule_id", "valid", F.when(F.col("valid"), F.col("next_run_at")).alias("next_run_at"),
                      F.when(F.col("valid") & F.col("next_run_at").isNotNull(), secs).alias("seconds"))
