"""Visit analytics over the raw page hits: sessions, retention curves and a traffic cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.plans.web import devices, events

CUBE = ["host", "browser_type", "os_type"]


def sessionize(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's hits of which none comes more than the gap after the one before.

    Hits are ordered within a user's day only, so an account with a large share of all hits
    is spread over many tasks. A short table of days then tells which visits go on past midnight.
    """
    def late(at: str, before: str) -> F.Column:
        return F.col(before).isNull() | (F.col(at) > F.col(before) + F.make_dt_interval(mins=F.lit(gap_minutes)))

    hits = hits.where("user_id is not null and event_time is not null").withColumn("day", F.to_date("event_time"))
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time")
    hits = hits.withColumn("before", F.lag("event_time").over(in_day)).withColumn(
        "opened", F.max(F.when(F.col("before").isNotNull() & late("event_time", "before"), F.col("event_time"))).over(in_day))
    by_day = Window.partitionBy("user_id").orderBy("day")
    daily = hits.groupBy("user_id", "day").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("opened").alias("latest"))
    daily = daily.withColumn("before", F.lag("last").over(by_day)).withColumn("own", F.when(late("first", "before"), F.col("first")))
    running = F.max(F.coalesce("latest", "own")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    entered = daily.select("user_id", "day", F.coalesce("own", running).alias("entered"))
    return hits.join(entered, ["user_id", "day"]).groupBy("user_id", F.coalesce("opened", "entered").alias("session_start")).agg(
        F.max("event_time").alias("session_end"), F.count("*").alias("hits"),
        F.count_distinct("host").alias("hosts"), F.count_distinct("device_id").alias("devices"))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, separated by more than 30 minutes without a hit."""
    return sessionize(events(spark, data_dir).select("user_id", "event_time", "host", "device_id"))


WEB_SESSIONS_SQL = """
WITH hits AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM hits)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits,
       count(DISTINCT host) AS hosts, count(DISTINCT device_id) AS devices
FROM numbered GROUP BY user_id, visit"""


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users first seen on a day, how many are active each number of days later."""
    active = events(spark, data_dir).where("user_id is not null and event_time is not null").select(
        "user_id", F.to_date("event_time").alias("day")).distinct()
    since = active.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id"))).groupBy(
        "cohort_date", F.date_diff("day", "cohort_date").alias("days_since")).agg(F.count("*").alias("active"))
    # one row for each cohort and day from here on
    sizes = since.where("days_since = 0").select("cohort_date", F.col("active").alias("cohort_size"))
    last = since.agg(F.max(F.date_add("cohort_date", F.col("days_since"))).alias("last"))
    spine = sizes.join(F.broadcast(last)).withColumn("days_since", F.explode(F.sequence(F.lit(0), F.date_diff("last", "cohort_date"))))
    found = F.coalesce("active", F.lit(0).cast("long"))
    return spine.join(since, ["cohort_date", "days_since"], "left").select(
        "cohort_date", "days_since", "cohort_size", found.alias("active_users"), (found / F.col("cohort_size")).alias("retention"))


USER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
cohorts AS (SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date),
spine AS (
  SELECT cohort_date, cohort_size, CAST(unnest(range(0, (SELECT max(day) FROM active) - cohort_date + 1)) AS INT) AS days_since
  FROM sizes),
seen AS (
  SELECT cohort_date, day - cohort_date AS days_since, count(*) AS n FROM active JOIN cohorts USING (user_id) GROUP BY ALL)
SELECT cohort_date, days_since, cohort_size, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_size AS retention
FROM spine LEFT JOIN seen USING (cohort_date, days_since)"""


def web_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct visitors for every combination of host, browser and operating system.

    Hits are added up per host, device and user before the registry is joined, so neither a
    busy device nor a busy user makes a large join key.
    """
    hits = events(spark, data_dir).groupBy("host", "device_id", "user_id").agg(F.count("*").alias("n"))
    kinds = devices(spark, data_dir).where("device_id is not null").groupBy("device_id").agg(
        F.max(F.struct("browser_type", "os_type")).alias("kind")).select("device_id", "kind.*")
    known = hits.join(kinds, "device_id", "left").groupBy(*CUBE, "user_id").agg(F.sum("n").alias("n"))
    return known.cube(*CUBE).agg(F.grouping_id().cast("int").alias("level"), F.sum("n").alias("hits"),
                                 F.count_distinct("user_id").alias("visitors")).select("level", *CUBE, "hits", "visitors")


WEB_TRAFFIC_CUBE_SQL = """
WITH kinds AS (
  SELECT device_id, browser_type, os_type FROM devices WHERE device_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY browser_type DESC NULLS LAST, os_type DESC NULLS LAST) = 1)
SELECT CAST(grouping(host, browser_type, os_type) AS INT) AS level, host, browser_type, os_type,
       count(*) AS hits, count(DISTINCT user_id) AS visitors
FROM web_events LEFT JOIN kinds USING (device_id) GROUP BY CUBE (host, browser_type, os_type)"""
