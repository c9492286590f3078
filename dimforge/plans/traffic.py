"""Reports for the people who run the site: the sign-up funnel and each host's traffic against the days before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.funnels import funnel
from dimforge.plans.web import events, ingest_web_events
from dimforge.session import new_table_path
from dimforge.sources import writers as w

STEPS = ("/signup", "/login", "/lessons")


def signup_funnel(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """How many users get from sign-up over login to the lessons, and how long each step takes them."""
    hits = events(spark, data_dir).select("user_id", "event_time", F.substring_index("url", "?", 1).alias("path"))
    return funnel(hits, steps, "user_id", "event_time", "path")


SIGNUP_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_time, split_part(url, '?', 1) AS path FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
a AS (SELECT user_id, min(event_time) AS t FROM e WHERE path = '/signup' OR starts_with(path, '/signup/') GROUP BY 1),
b AS (SELECT user_id, min(event_time) AS t, any_value(a.t) AS since FROM e JOIN a USING (user_id)
      WHERE (path = '/login' OR starts_with(path, '/login/')) AND event_time > a.t GROUP BY 1),
c AS (SELECT user_id, min(event_time) AS t, any_value(b.t) AS since FROM e JOIN b USING (user_id)
      WHERE (path = '/lessons' OR starts_with(path, '/lessons/')) AND event_time > b.t GROUP BY 1),
s AS (SELECT 1 AS step, '/signup' AS path, count(*) AS users, NULL::DOUBLE AS median_seconds FROM a
      UNION ALL SELECT 2, '/login', count(*), median(epoch(t) - epoch(since)) FROM b
      UNION ALL SELECT 3, '/lessons', count(*), median(epoch(t) - epoch(since)) FROM c)
SELECT step, path, users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion, median_seconds FROM s
"""


def compare_periods(stored: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Each host's hits and visitors from ``start`` to ``end`` against as many days before.

    ``stored`` is partitioned by event_date, and only the partitions of both ranges are read.
    """
    if start > end:
        raise ValueError(f"the range begins on {start}, after its end on {end}")
    before = start - (end - start) - _dt.timedelta(days=1)
    now = F.col("event_date") >= F.lit(start)
    # a visitor's hits are counted first, so no host's visitors are gathered in one place
    visitors = stored.where(F.col("event_date").between(F.lit(before), F.lit(end))).groupBy("host", "user_id").agg(
        F.count_if(now).alias("hits"), F.count_if(~now).alias("previous_hits"))
    seen = lambda c: F.count_if(F.col("user_id").isNotNull() & (F.col(c) > 0))
    hosts = visitors.groupBy("host").agg(F.sum("hits").alias("hits"), F.sum("previous_hits").alias("previous_hits"),
                                         seen("hits").alias("visitors"), seen("previous_hits").alias("previous_visitors"))
    change = lambda c: F.when(F.col(f"previous_{c}") > 0, (F.col(c) - F.col(f"previous_{c}")) / F.col(f"previous_{c}")).alias(f"{c}_change")
    return hosts.select("host", "hits", "previous_hits", change("hits"), "visitors", "previous_visitors", change("visitors"))


def host_traffic_period_compare(spark: SparkSession, data_dir: str, start: _dt.date | None = None,
                                end: _dt.date | None = None) -> DataFrame:
    """Weekly traffic report by host, from the stored events; by default of the last seven days that have any."""
    target = new_table_path(spark, "web_events_ingested")
    ingest_web_events(events(spark, data_dir), target, new_table_path(spark, "web_events_quarantine"))
    stored = w.read_written(spark, target) if w.table_exists(spark, target) else events(spark, data_dir).limit(0).withColumn(
        "event_date", F.to_date("event_time"))
    # the names of the partitions tell the latest day
    end = end or max(map(_dt.date.fromisoformat, w.written_periods(spark, target, "event_date")), default=_dt.date.min + _dt.timedelta(days=14))
    return compare_periods(stored, start or end - _dt.timedelta(days=6), end)


HOST_TRAFFIC_PERIOD_COMPARE_SQL = """
WITH e AS (SELECT DISTINCT *, CAST(event_time AS DATE) AS day FROM web_events
           WHERE url IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT *, day > (SELECT max(day) FROM e) - 7 AS now FROM e WHERE day > (SELECT max(day) FROM e) - 14),
h AS (SELECT host, count(*) FILTER (now) AS hits, count(*) FILTER (NOT now) AS previous_hits,
             count(DISTINCT user_id) FILTER (now) AS visitors, count(DISTINCT user_id) FILTER (NOT now) AS previous_visitors
      FROM r GROUP BY 1)
SELECT host, hits, previous_hits, (hits - previous_hits) / nullif(previous_hits, 0) AS hits_change,
       visitors, previous_visitors, (visitors - previous_visitors) / nullif(previous_visitors, 0) AS visitors_change FROM h
"""
