"""Facts, date lists, activity bitmasks and array-packed monthly facts.

Raw events are first reduced to one row per (key, day), so every later step works
on at most one row per key and day however hot a key is. Date lists and monthly
arrays are advanced one day at a time from the previous day's snapshot; bitmasks
and flags are shuffle-free expressions on a snapshot row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.arrays import set_slot
from dimforge.functions.bits import (PREVIOUS_WEEK_MASK, WEEK_MASK, datelist_bits,
                                     masked_bits, set_bits)
from dimforge.operators._cols import names


def dedup_by_key(df: DataFrame, key, order: Sequence[str] | None = None,
                 drop_null_keys: bool = True) -> DataFrame:
    """One whole row per key: the greatest by ``order`` (default every other column in
    table order), NULL lowest, text by code point.

    A ``max(struct)`` aggregate rather than a window, so duplicates are merged
    map-side before the shuffle and a hot key never lands whole in one task.
    """
    keys = names(key)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return src.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def daily_counts(events: DataFrame, key, ts: str, start=None, end=None,
                 date_col: str = "event_date", count_col: str = "event_count") -> DataFrame:
    """Events per (key, calendar day); rows with a NULL key or time are dropped.

    ``start``/``end`` bound the days as a half-open range on the raw timestamp,
    which Parquet can push down.
    """
    keys = names(key)
    src = events.where(F.col(ts).isNotNull())
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    if start is not None:
        src = src.where(F.col(ts) >= F.lit(_as_ts(start)))
    if end is not None:
        src = src.where(F.col(ts) < F.lit(_as_ts(end)))
    return src.groupBy(*keys, F.to_date(ts).alias(date_col)).agg(F.count("*").alias(count_col))


def _as_ts(d) -> _dt.datetime:
    return d if isinstance(d, _dt.datetime) else _dt.datetime(d.year, d.month, d.day)


def datelist_step(prev: DataFrame | None, active: DataFrame, key, day: _dt.date,
                  dates_col: str = "dates_active", snapshot_col: str = "snapshot_date") -> DataFrame:
    """Date-list snapshot of ``day``: append ``day`` for keys active that day, carry the rest.

    ``active`` holds the keys active on ``day``, each once (as ``active_days`` stages them).
    """
    keys = names(key)
    d = F.lit(day).cast("date")
    c = active.select(*keys).withColumn("_c", F.lit(True))
    today = F.when(F.col("_c").isNotNull(), F.array(d)).otherwise(F.array().cast("array<date>"))
    if prev is None:
        return c.select(*keys, today.alias(dates_col), d.alias(snapshot_col))
    j = prev.select(*keys, dates_col).join(c, keys, "full")
    dates = F.concat(F.coalesce(F.col(dates_col), F.array().cast("array<date>")), today)
    return j.select(*keys, dates.alias(dates_col), d.alias(snapshot_col))


def datelist_snapshot(active_days: DataFrame, key, day_col: str, as_of: _dt.date,
                      dates_col: str = "dates_active") -> DataFrame:
    """The date-list snapshot at ``as_of`` built directly: sorted distinct active days per key."""
    keys = names(key)
    src = active_days.where(F.col(day_col) <= F.lit(as_of))
    return src.groupBy(*keys).agg(F.sort_array(F.collect_set(day_col)).alias(dates_col))


def map_datelist_step(prev: DataFrame | None, active: DataFrame, key, map_key: str,
                      day: _dt.date, map_col: str, snapshot_col: str = "snapshot_date") -> DataFrame:
    """Date lists per (key, map_key) kept as one map per key, advanced by one day.

    ``active`` holds the (key, map_key) pairs active on ``day``, each once.
    """
    keys = names(key)
    d = F.lit(day).cast("date")
    today = (active.select(*keys, map_key).where(F.col(map_key).isNotNull())
             .groupBy(*keys).agg(F.map_from_entries(F.sort_array(F.collect_list(
                 F.struct(F.col(map_key), F.array(d))))).alias("_today")))
    if prev is None:
        return today.select(*keys, F.col("_today").alias(map_col), d.alias(snapshot_col))
    j = prev.select(*keys, map_col).join(today, keys, "full")
    merged = F.map_zip_with(
        F.coalesce(F.col(map_col), F.create_map().cast("map<string,array<date>>")),
        F.coalesce(F.col("_today"), F.create_map().cast("map<string,array<date>>")),
        lambda k, a, b: F.concat(F.coalesce(a, F.array().cast("array<date>")),
                                 F.coalesce(b, F.array().cast("array<date>"))))
    ordered = F.map_from_entries(F.array_sort(F.map_entries(merged)))
    return j.select(*keys, ordered.alias(map_col), d.alias(snapshot_col))


def datelist_to_bits(snapshot: DataFrame, dates: str, as_of, include_today: bool = True,
                     bits_col: str = "datelist_int") -> DataFrame:
    """Pack the last 32 days of a date list into an integer, newest day in bit 31."""
    return snapshot.withColumn(bits_col, datelist_bits(F.col(dates), F.lit(as_of).cast("date"),
                                                       include_today))


def map_datelist_bits(snapshot: DataFrame, map_col: str, as_of, bits_col: str) -> DataFrame:
    """The 32-day bitmask of every date list in a map column."""
    a = F.lit(as_of).cast("date")
    return snapshot.withColumn(bits_col, F.transform_values(map_col, lambda k, v: datelist_bits(v, a)))


def activity_flags(df: DataFrame, bits: str) -> DataFrame:
    """Monthly and weekly activity counts and flags from a 32-day bitmask."""
    b = F.col(bits)
    return df.withColumns({
        "l32": set_bits(b),
        "monthly_active": set_bits(b) > 0,
        "l7": masked_bits(b, WEEK_MASK),
        "weekly_active": masked_bits(b, WEEK_MASK) > 0,
        "weekly_active_previous_week": masked_bits(b, PREVIOUS_WEEK_MASK) > 0,
    })


def month_start(day: _dt.date) -> _dt.date:
    return day.replace(day=1)


def month_array_step(prev: DataFrame | None, counts: DataFrame, key, day: _dt.date,
                     count_col: str = "hits", array_col: str = "hit_array",
                     first_col: str = "first_found_date", partition_col: str = "date_partition",
                     idle: Column | None = None) -> DataFrame:
    """Month-to-date array snapshot of ``day`` from the previous day's snapshot of the same month.

    Slot ``day.day`` holds the day's count, or ``idle`` (NULL by default) where the key
    had none; slots before a key's first hit are idle too. ``first_col`` is the first
    day of the month with a hit. Setting a slot replaces it, so a rerun never appends.
    ``prev`` is None on the first day of a month.
    """
    keys = names(key)
    slot = day.day
    d = F.lit(day).cast("date")
    c = counts.select(*keys, F.col(count_col).cast("bigint").alias("_n"))
    idle_value = idle if idle is not None else F.lit(None).cast("bigint")
    if prev is None:
        j = c.withColumn(array_col, F.lit(None).cast("array<bigint>")).withColumn(first_col, F.lit(None).cast("date"))
    else:
        j = prev.select(*keys, array_col, first_col).join(c, keys, "full")
    value = F.coalesce(F.col("_n"), idle_value)
    arr = set_slot(F.col(array_col), slot, value, idle if idle is not None else None)
    first = F.least(F.col(first_col), F.when(F.col("_n").isNotNull(), d))
    return j.select(*keys, F.lit(month_start(day)).cast("date").alias("month_start"),
                    arr.alias(array_col), first.alias(first_col), d.alias(partition_col))


def metric_array_upsert(state: DataFrame | None, counts: DataFrame, key, day: _dt.date,
                        metric_name: str, count_col: str = "value",
                        array_col: str = "metric_array") -> DataFrame:
    """One array per (key, month, metric) with the day's slot set; idle days are 0.

    ``state`` holds the month's rows before ``day`` (None on the first day of a month,
    which starts fresh arrays). Keys are joined on key, month and metric together.
    """
    keys = names(key)
    m = F.lit(month_start(day)).cast("date")
    c = counts.select(*keys, F.col(count_col).cast("float").alias("_n"))
    if state is None:
        j = c.withColumn(array_col, F.lit(None).cast("array<float>"))
    else:
        # the state is narrowed to this month and metric, so the key alone completes the match
        s = state.where((F.col("month_start") == m) & (F.col("metric_name") == F.lit(metric_name)))
        j = s.select(*keys, array_col).join(c, keys, "full")
    zero = F.lit(0.0).cast("float")
    arr = set_slot(F.col(array_col), day.day, F.coalesce(F.col("_n"), zero), zero)
    return j.select(*keys, m.alias("month_start"), F.lit(metric_name).alias("metric_name"), arr.alias(array_col))


def reduced_arrays_step(state: DataFrame | None, day_values: DataFrame, key, day: _dt.date,
                        value_cols: Sequence[str], array_cols: Sequence[str]) -> DataFrame:
    """Several monthly arrays per key advanced by one day: slot ``day.day`` of each array
    takes the day's value, 0 where the key had none (the reduced-fact layout)."""
    keys = names(key)
    m = F.lit(month_start(day)).cast("date")
    c = day_values.select(*keys, *[F.col(v).cast("bigint").alias(f"_{v}") for v in value_cols])
    zero = F.lit(0).cast("bigint")
    if state is None:
        j = c
        for a in array_cols:
            j = j.withColumn(a, F.lit(None).cast("array<bigint>"))
    else:
        s = state.where(F.col("month_start") == m).select(*keys, *array_cols)
        j = s.join(c, keys, "full")
    arrays = [set_slot(F.col(a), day.day, F.coalesce(F.col(f"_{v}"), zero), zero).alias(a)
              for v, a in zip(value_cols, array_cols)]
    return j.select(m.alias("month_start"), *keys, *arrays)


def sum_array_positions(df: DataFrame, group, array: str, positions: Sequence[int],
                        null_as_zero: bool = False, out: Sequence[str] | None = None) -> DataFrame:
    """Per group, the sum of chosen 1-based slots across rows.

    By default a slot that is NULL or missing on every row sums to NULL;
    ``null_as_zero`` counts such slots as 0.
    """
    out = list(out) if out else [f"slot_{p}" for p in positions]
    aggs = []
    for p, name in zip(positions, out):
        v = F.get(F.col(array), p - 1)
        if null_as_zero:
            v = F.coalesce(v, F.lit(0))
        aggs.append(F.sum(v).cast("bigint").alias(name))
    return df.groupBy(*names(group)).agg(*aggs)


def metric_array_to_daily(state: DataFrame, group, array: str, month_col: str = "month_start",
                          date_col: str = "metric_date", value_col: str = "value") -> DataFrame:
    """Element-wise sum of monthly arrays across keys, unpacked to one row per day."""
    keys = names(group)
    slots = state.select(*keys, month_col, F.posexplode(array).alias("_pos", "_v"))
    return (slots.groupBy(*keys, month_col, "_pos").agg(F.sum("_v").cast("double").alias(value_col))
            .select(*keys, F.date_add(F.col(month_col), F.col("_pos")).alias(date_col), value_col))


def array_length_audit(df: DataFrame, group, array: str, length_col: str = "array_length",
                       count_col: str = "rows") -> DataFrame:
    """Histogram of array lengths per group; a sound month shows one length."""
    return (df.groupBy(*names(group), F.size(array).cast("int").alias(length_col))
            .agg(F.count("*").alias(count_col)))


#: What a user can be on a day, by activity on it, on the day before and earlier.
GROWTH_STATES = ["new", "retained", "resurrected", "churned", "stale"]


def growth_state_step(prev: DataFrame | None, today: DataFrame, key, state_col: str = "state") -> DataFrame:
    """The state of every key seen so far on one day, from the state of the day before and the day's active keys.

    New: first active today. Retained: active today and the day before. Resurrected: active
    today and earlier, but not the day before. Churned: active the day before only. Stale:
    active earlier only.
    """
    keys = names(key)
    active = today.select(*keys).distinct()
    if prev is None:
        return active.withColumn(state_col, F.lit("new"))
    before = prev.select(*keys, F.col(state_col).isin("new", "retained", "resurrected").alias("_before"))
    now, was = F.col("_now").isNotNull(), F.col("_before")
    state = (F.when(was.isNull(), "new").when(now & was, "retained").when(now, "resurrected")
             .when(was, "churned").otherwise("stale"))
    return before.join(active.withColumn("_now", F.lit(True)), keys, "full").select(*keys, state.alias(state_col))
