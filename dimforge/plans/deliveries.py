"""Care of the nightly deliveries of page hits: audit before publishing, and merging of their many small files."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.plans._common import table
from dimforge.session import new_table_path, store
from dimforge.sources import compaction
from dimforge.sources import writers as w

AUDITS = "rows long, missing_times long, expected_rows double, status string, reason string, load_date date"
#: Loads before one that tell how many rows it should have.
RECENT = 7


def audit_load(load: DataFrame, load_date: _dt.date, earlier: list[_dt.date], published: str, held: str, audits: str) -> str:
    """Check a staged load and publish it, or hold it back; returns the status.

    A load is held if it has more than twice or less than half the mean number of rows of the
    last seven of the ``earlier`` loads, or if more than one row in 20 has no event_time. Each of the three tables
    has a partition for each load, and a rerun replaces the load's own ones. The audit is
    written last, so a load that stopped midway is seen to lack one and can be run again.
    """
    spark = load.sparkSession
    found = load.agg(F.count("*").alias("rows"), F.count_if(F.col("event_time").isNull()).alias("missing")).first()
    expected = None
    if earlier:
        paths = [w.partition_path(audits, "load_date", day) for day in sorted(earlier)[-RECENT:]]
        expected = spark.read.schema("rows long").parquet(*paths).agg(F.avg("rows")).first()[0]
    reason = None
    if expected is not None and not expected / 2 <= found.rows <= expected * 2:
        reason = "row count"
    elif 20 * found.missing > found.rows:
        reason = "missing times"
    status, target, other = ("held", held, published) if reason else ("published", published, held)
    load = load.withColumn("load_date", F.lit(load_date)).withColumn("reason", F.lit(reason).cast("string"))
    if w.table_exists(spark, w.partition_path(other, "load_date", load_date)):  # an earlier run decided otherwise
        w.overwrite_period(load.limit(0), other, "load_date", load_date)
    w.overwrite_period(load if reason else load.drop("reason"), target, "load_date", load_date)
    audit = spark.createDataFrame([(found.rows, found.missing, expected, status, reason, load_date)], AUDITS)
    w.overwrite_period(audit.coalesce(1), audits, "load_date", load_date)
    return status


def _staged_loads(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """The deliveries in a table of their own, partitioned by the date on which they came."""
    staged = new_table_path(spark, "deliveries_staged")
    feed = table(spark, data_dir, "web_loads")
    w.overwrite_table(feed.withColumn("load_date", F.to_date("loaded_at")), staged, ["load_date"])
    return staged, feed


def web_loads_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each nightly delivery before readers see it, publish it only if it passes, and hold it back otherwise."""
    staged, feed = _staged_loads(spark, data_dir)
    published, held, audits = (new_table_path(spark, f"deliveries_{name}") for name in ("published", "held", "audits"))
    nights = sorted(map(_dt.date.fromisoformat, w.written_periods(spark, staged, "load_date")))
    for i, day in enumerate(nights):
        load = w.read_partition(spark, staged, "load_date", day, feed.schema).drop("load_date")
        audit_load(load, day, nights[:i], published, held, audits)
    done = spark.read.schema(AUDITS).parquet(audits) if nights else spark.createDataFrame([], AUDITS)
    so_far = F.sum(F.when(F.col("status") == "published", F.col("rows")).otherwise(0)).over(Window.orderBy("load_date"))  # one row a load
    return done.select("load_date", "rows", "missing_times", "expected_rows", "status", "reason", so_far.alias("published_rows"))


WEB_LOADS_AUDIT_PUBLISH_SQL = """
WITH l AS (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows, count(*) FILTER (event_time IS NULL) AS missing_times
           FROM web_loads GROUP BY 1),
e AS (SELECT *, avg(rows) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS expected_rows FROM l),
r AS (SELECT *, CASE WHEN rows > 2 * expected_rows OR 2 * rows < expected_rows THEN 'row count'
                     WHEN 20 * missing_times > rows THEN 'missing times' END AS reason FROM e)
SELECT load_date, rows, missing_times, expected_rows, CASE WHEN reason IS NULL THEN 'published' ELSE 'held' END AS status, reason,
       CAST(coalesce(sum(rows) FILTER (reason IS NULL) OVER (ORDER BY load_date), 0) AS BIGINT) AS published_rows FROM r
"""


def event_files_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the nightly loads one by one to a table by event day, merge each day's files, and report their numbers."""
    staged, feed = _staged_loads(spark, data_dir)
    name, path = f"event_deliveries_{uuid.uuid4().hex[:12]}", new_table_path(spark, "event_deliveries")
    columns = ", ".join(f"`{c}` {kind}" for c, kind in feed.dtypes)
    compaction.create_partitioned(spark, name, f"{columns}, event_date date", "event_date", path)
    rows = spark.read.schema(f"{columns}, load_date date").parquet(staged) if w.table_exists(spark, staged) else None
    times = [] if rows is None else rows.select("loaded_at", "load_date").distinct().orderBy("loaded_at").collect()
    for at, day in times:
        load = w.read_partition(spark, staged, "load_date", day, feed.schema).where(F.col("loaded_at") == F.lit(at))
        load.select(*feed.columns, F.to_date("event_time").alias("event_date")).hint("rebalance", "event_date").write.insertInto(name)
    files = lambda when: compaction.partition_files(spark, name, "event_date").groupBy(F.col("event_date").alias(f"day_{when}")).agg(
        F.count("*").alias(f"files_{when}"))
    before = store(files("before"), "files_before")
    compaction.merge_small_files(spark, name, "event_date", new_table_path(spark, "event_deliveries_merged"))
    days = spark.table(name).groupBy("event_date").agg(F.count("*").alias("rows"), F.count_distinct("loaded_at").alias("loads"))
    return days.join(before, F.expr("event_date <=> day_before")).join(files("after"), F.expr("event_date <=> day_after")).select(
        "event_date", "rows", "loads", "files_before", "files_after")
