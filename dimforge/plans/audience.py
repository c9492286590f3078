"""Audience reports that are kept up day by day: growth, unique visitors and restated activity.

``web_events`` holds page hits without an arrival time; ``web_loads`` is a second feed whose
rows name the nightly load that brought them, some of them days late.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators import facts as fa
from dimforge.operators.graph import rollup_additive
from dimforge.plans._common import bounds, days, table
from dimforge.plans.web import EVENT_COLUMNS, active_days, events, load_daily_snapshots
from dimforge.session import ID_FILTER, NO_BROADCAST, new_table_path, session_settings
from dimforge.sources import writers as w

# ---------------------------------------------------------------- growth accounting


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users are new, retained, resurrected, churned or stale on each day.

    One stored state per day, built from the stored state of the day before.
    """
    active = active_days(events(spark, data_dir), "user_id")
    first, last = bounds(active, "event_date")
    target = new_table_path(spark, "user_growth")
    counts = [F.count_if(F.col("state") == s).alias(f"{s}_users") for s in fa.GROWTH_STATES]
    if first is None:
        return active.withColumn("state", F.lit("")).groupBy("event_date").agg(*counts)
    load_daily_snapshots(spark, active, target, days(first, last), lambda prev, today, d: fa.growth_state_step(prev, today, "user_id"),
                         period_col="event_date", key="user_id")
    return w.read_written(spark, target).groupBy("event_date").agg(*counts)


USER_GROWTH_ACCOUNTING_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
u AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM a),
s AS (SELECT d.event_date, u.first_day = d.event_date AS fresh, t.user_id IS NOT NULL AS today, y.user_id IS NOT NULL AS before
      FROM d JOIN u ON u.first_day <= d.event_date
      LEFT JOIN a t ON t.user_id = u.user_id AND t.day = d.event_date
      LEFT JOIN a y ON y.user_id = u.user_id AND y.day = d.event_date - 1)
SELECT event_date, count(*) FILTER (fresh) AS new_users, count(*) FILTER (today AND before) AS retained_users,
       count(*) FILTER (today AND NOT before AND NOT fresh) AS resurrected_users,
       count(*) FILTER (before AND NOT today) AS churned_users, count(*) FILTER (NOT today AND NOT before) AS stale_users
FROM s GROUP BY 1
"""


# ---------------------------------------------------------------- unique visitors

#: Sketches have 2**14 registers: a standard error of 0.8 per cent, and nearly exact for small groups.
SKETCH_BITS = 14


def store_visitor_summaries(hits: DataFrame, target: str) -> None:
    """Write hits and a visitor sketch for each day and host; only the days of ``hits`` are replaced."""
    daily = hits.where("event_time is not null").groupBy(F.to_date("event_time").alias("event_date"), "host").agg(
        F.count("*").alias("hits"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitor_sketch"))
    w.overwrite_partitions(daily, target, ["event_date"])


def visitors_by_period(summaries: DataFrame) -> DataFrame:
    """Weekly and monthly hits and unique visitors of each host, and of all together (host NULL), from daily summaries alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.date_trunc(p, "event_date").cast("date").alias("period_start"))
                        for p in ("week", "month")])
    dated = summaries.select(F.inline(periods), "host", "hits", "visitor_sketch")
    dims, counts = ["period_type", "period_start"], {"visitors": "visitor_sketch"}
    overall = rollup_additive(dated, dims, ["hits"], counts).withColumn("host", F.lit(None).cast("string"))
    return rollup_additive(dated, [*dims, "host"], ["hits"], counts).unionByName(overall)


def unique_visitors_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly unique visitors for each host and for all hosts together."""
    target = new_table_path(spark, "visitor_summaries")
    store_visitor_summaries(events(spark, data_dir), target)
    return visitors_by_period(w.read_written(spark, target))


# ---------------------------------------------------------------- restated activity

ARRIVALS = "url string, referrer string, user_id long, device_id long, host string, event_time timestamp_ntz, event_date date, load_date date"


def _met(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """The ``rows`` whose hash of ``columns`` some row of ``others`` has too; most others are left out as they are read."""
    key = F.xxhash64(*columns).alias("_key")
    return rows.select("*", key).join(others.select(key), "_key", "left_semi").drop("_key")


def load_restated_activity(load: DataFrame, load_date: _dt.date, event_days: list[_dt.date], earlier: list[_dt.date],
                           arrivals: str, activity: str) -> None:
    """Take in one load of page hits, which may bring rows for ``event_days`` long past.

    Hits that a load of the dates ``earlier`` has brought are left out; the rest is stored in
    ``arrivals``, partitioned by load date. ``activity`` gets one row for each event day with new
    hits: their number and that of users not seen on that day before. Rows of other event days
    are neither read nor written, and taking the same load again replaces its own rows by equal
    ones. A hit cannot arrive before it happens, so loads before the first event day are passed over.
    """
    spark = load.sparkSession

    def arrived(dates: list[_dt.date]) -> DataFrame:
        paths = [w.partition_path(arrivals, "load_date", d) for d in dates]
        rows = spark.read.schema(ARRIVALS).option("basePath", arrivals).parquet(*paths) if paths else spark.createDataFrame([], ARRIVALS)
        return rows.where(F.col("event_date").isin(event_days))

    known = arrived([d for d in earlier if min(event_days) <= d < load_date])
    load = load.where(F.to_date("event_time").isin(event_days)).select(*EVENT_COLUMNS)
    # a few late rows are compared with the few stored ones that may equal them, not with all of their days
    again, new = _met(known, load, EVENT_COLUMNS), load.distinct()
    same = [new[c].eqNullSafe(again[c]) for c in EVENT_COLUMNS]
    new = new.join(again, same, "left_anti").withColumn("event_date", F.to_date("event_time"))
    with session_settings(spark, NO_BROADCAST | ID_FILTER):
        w.overwrite_period(new.withColumn("load_date", F.lit(load_date)), arrivals, "load_date", load_date)
        came, user = arrived([load_date]), ["event_date", "user_id"]
        counted = came.select(*user, F.lit(1).alias("hit")).unionAll(_met(known.select(*user), came, user).select(*user, F.lit(0))).groupBy(
            *user).agg(F.sum("hit").alias("hits"), F.min("hit").alias("fresh"))
        changed = counted.groupBy("event_date").agg(
            F.sum("hits").alias("new_hits"), F.count_if(F.expr("user_id is not null and fresh = 1")).alias("new_users")).where("new_hits > 0")
        w.overwrite_period(changed.withColumn("load_date", F.lit(load_date)), activity, "load_date", load_date)


def restated_activity(activity: DataFrame) -> DataFrame:
    """Each event day's hits and users as known after every load that changed it."""
    to_date = Window.partitionBy("event_date").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return activity.select("event_date", "load_date", "new_hits", F.sum("new_hits").over(to_date).alias("hits_to_date"),
                           F.sum("new_users").over(to_date).alias("users_to_date"),
                           F.date_diff("load_date", "event_date").alias("days_late"))


def daily_activity_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and users of each event day as known after every load, taking the nightly loads one after another."""
    feed = table(spark, data_dir, "web_loads").where("event_time is not null").withColumn("load_date", F.to_date("loaded_at"))
    staged, arrivals, activity = (new_table_path(spark, name) for name in ("loads_staged", "arrivals", "activity"))
    w.overwrite_table(feed, staged, ["load_date"])
    loads = w.read_written(spark, staged)
    nights = loads.groupBy("load_date").agg(F.collect_set(F.to_date("event_time")).alias("event_days")).orderBy("load_date").collect()
    for i, night in enumerate(nights):
        load = w.read_partition(spark, staged, "load_date", night.load_date, loads.drop("load_date").schema)
        load_restated_activity(load, night.load_date, night.event_days, [n.load_date for n in nights[:i]], arrivals, activity)
    rows = "new_hits long, new_users long, event_date date, load_date date"
    return restated_activity(spark.read.schema(rows).parquet(activity) if nights else spark.createDataFrame([], rows))


DAILY_ACTIVITY_RESTATED_SQL = """
WITH e AS (SELECT CAST(event_time AS DATE) AS event_date, CAST(min(loaded_at) AS DATE) AS load_date, user_id FROM web_loads
           WHERE event_time IS NOT NULL GROUP BY url, referrer, user_id, device_id, host, event_time),
p AS (SELECT event_date, load_date, count(*) AS new_hits FROM e GROUP BY 1, 2)
SELECT p.event_date, p.load_date, p.new_hits, count(*) AS hits_to_date, count(DISTINCT e.user_id) AS users_to_date,
       CAST(p.load_date - p.event_date AS INTEGER) AS days_late
FROM p JOIN e ON e.event_date = p.event_date AND e.load_date <= p.load_date GROUP BY 1, 2, 3
"""
