"""Web traffic jobs: ingest, enrichment, date lists, bitmasks and monthly reduced facts.

Sources: ``web_events`` (raw page hits in arrival order, with anonymous rows,
repeats, late rows and a crawler) and ``devices`` (a registry with re-sent rows).
D0 and D1 are the earliest and latest calendar dates of ``event_time``. Daily loads
first stage the events reduced to one row per key and day, partitioned by day, so
each daily step reads only its own day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from dimforge.operators import enrich as en
from dimforge.operators import facts as fa
from dimforge.operators import graph as gr
from dimforge.plans._common import days, event_day_bounds, table
from dimforge.session import new_table_path
from dimforge.sources import writers as w
from dimforge.sources.readers import conform_schema, read_table

# Declared record type of a raw web event.
WEB_EVENTS_SCHEMA = StructType([
    StructField("url", StringType()), StructField("referrer", StringType()),
    StructField("user_id", LongType()), StructField("device_id", LongType()),
    StructField("host", StringType()), StructField("event_time", TimestampNTZType())])
EVENT_COLUMNS = [f.name for f in WEB_EVENTS_SCHEMA.fields]
REQUIRED = ["url", "host", "event_time"]
INGESTED_COLUMNS = [*EVENT_COLUMNS, "event_date"]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web events read with the declared schema."""
    return read_table(spark, data_dir, "web_events", WEB_EVENTS_SCHEMA)


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "devices")


def _day(ts: str = "event_time"):
    return F.to_date(ts)


# ---------------------------------------------------------------- ingest and layout

def validated_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid rows with event_date, rejected rows with a reason)."""
    valid, rejected = conform_schema(raw, WEB_EVENTS_SCHEMA, REQUIRED)
    return valid.distinct().withColumn("event_date", _day()), rejected


def ingest_web_events(raw: DataFrame, target: str, quarantine: str, load: str = "first") -> None:
    """Validate a load of events, drop repeats and add the rest to ``target``, partitioned by event_date.

    Rows stored by earlier loads stay, so late rows join their date and a repeated load adds
    nothing. Rejected rows are kept for each ``load``; a rerun replaces those of its own.
    """
    spark = raw.sparkSession
    valid, rejected = validated_events(raw)
    w.overwrite_period(rejected.withColumn("load", F.lit(load)), quarantine, "load", load)
    if w.table_exists(spark, target):
        touched = [row[0] for row in valid.select("event_date").distinct().collect()]
        if not touched:
            return
        stored = spark.read.parquet(target).where(F.col("event_date").isin(touched)).select(*INGESTED_COLUMNS)
        # a partition cannot be replaced while it is read
        staging = new_table_path(spark, "web_events_merged")
        w.overwrite_table(stored.union(valid.select(*INGESTED_COLUMNS)).distinct(), staging, ["event_date"])
        valid = spark.read.parquet(staging).select(*INGESTED_COLUMNS)
    w.overwrite_partitions(valid, target, ["event_date"])


def _ingested(spark: SparkSession, data_dir: str) -> str:
    target = new_table_path(spark, "web_events_ingested")
    ingest_web_events(events(spark, data_dir), target, new_table_path(spark, "web_events_quarantine"))
    return target


def web_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw events with validation, quarantine and repeat removal; return the table."""
    return w.read_written(spark, _ingested(spark, data_dir), INGESTED_COLUMNS)


def reload_event_date(raw: DataFrame, target: str, day: _dt.date) -> None:
    """Idempotent reload of one date: its partition is replaced (cleared if empty)."""
    valid, _ = validated_events(raw.where(_day() == F.lit(day)))
    w.overwrite_period(valid, target, "event_date", day)


def events_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date, then reload D1 again: D1 appears once and other dates are untouched."""
    raw = events(spark, data_dir)
    target = _ingested(spark, data_dir)
    _, d1 = event_day_bounds(raw)
    reload_event_date(raw, target, d1)
    return w.read_written(spark, target, INGESTED_COLUMNS)


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count and bytes of the ingested events table, from a listing of its storage."""
    return w.table_file_stats(spark, _ingested(spark, data_dir), "web_events_ingested")


LAYOUT_COLUMNS = [*EVENT_COLUMNS, "browser_type", "event_date"]


def layout_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events left-matched to distinct (device, browser) rows, timed rows only, with event_date."""
    ev = events(spark, data_dir).where(F.col("event_time").isNotNull())
    dev = en.distinct_dimension(devices(spark, data_dir), ["device_id", "browser_type"])
    return ev.join(dev, "device_id", "left").withColumn("event_date", _day()).select(*LAYOUT_COLUMNS)


SORTED_ORDER = ["event_date", "browser_type", "host"]


def events_sorted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by event_date and sorted within files by browser and host."""
    path = new_table_path(spark, "events_sorted")
    w.write_sorted(layout_input(spark, data_dir), path, SORTED_ORDER, partition_by=["event_date"])
    return w.read_written(spark, path, LAYOUT_COLUMNS)


def event_layout_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored size of the same events unsorted and under two sort orders."""
    candidates = {"unsorted": None, "sorted": SORTED_ORDER,
                  "sorted_host_first": ["host", "event_date", "browser_type"]}
    return w.compare_layouts(spark, layout_input(spark, data_dir), candidates,
                             new_table_path(spark, "event_layouts"))


# ---------------------------------------------------------------- enrichment and rollups

def events_drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that carry both a user and a device."""
    return en.drop_null_keys(events(spark, data_dir), ["user_id", "device_id"])


ENRICHED_COLUMNS = ["user_id", "device_id", "browser_type", "os_type", "device_type", "referrer",
                    "host", "url", "event_time"]


def events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with device attributes in a nine-column record."""
    ev = en.drop_null_keys(events(spark, data_dir), ["user_id", "device_id"])
    return en.enrich_events(ev, devices(spark, data_dir), "device_id",
                            ["browser_type", "os_type", "device_type"], ENRICHED_COLUMNS)


def events_aggregated_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, device) event counts and hosts, staged as the partition ds = D1."""
    ev = events(spark, data_dir)
    _, d1 = event_day_bounds(ev)
    ds = d1.isoformat()
    path = new_table_path(spark, "events_aggregated_staging")
    w.overwrite_period(en.user_device_rollup(ev).withColumn("ds", F.lit(ds)), path, "ds", ds)
    return w.read_partition(spark, path, "ds", ds).select(
        "user_id", "device_id", "event_counts", "host_array", "ds")


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: busiest device's hits, true total and the devices used."""
    return en.devices_per_user(en.user_device_rollup(events(spark, data_dir)))


def users_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted users seen on each (device, device type)."""
    return en.users_per_device(events(spark, data_dir), devices(spark, data_dir))


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user and calendar day."""
    return fa.daily_counts(events(spark, data_dir), "user_id", "event_time")


def web_additive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily host pre-aggregates rolled up to the whole span: hits add up, daily
    distinct visitors do not."""
    ev = events(spark, data_dir).where(F.col("event_time").isNotNull())
    pre = ev.groupBy("host", _day().alias("event_date")).agg(
        F.count("*").alias("hits"), F.count_distinct("user_id").alias("summed_daily_users"))
    rolled = gr.rollup_additive(pre, ["host"], ["hits", "summed_daily_users"])
    exact = ev.groupBy("host").agg(F.count_distinct("user_id").alias("distinct_users"))
    return (rolled.join(exact, "host")
            .withColumn("users_additive", F.col("summed_daily_users") == F.col("distinct_users"))
            .select("host", "hits", "summed_daily_users", "distinct_users", "users_additive"))


def web_additivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether browser type is additive for daily user counts, with the overcount."""
    ev = events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    dev = en.distinct_dimension(devices(spark, data_dir), ["device_id", "browser_type"])
    # distinct (user, device, day) first: a crawler's many rows become one per day before the join
    pairs = ev.select("user_id", "device_id", _day().alias("event_date")).distinct()
    tagged = pairs.join(dev, "device_id", "left")
    return gr.additivity_check(tagged, "event_date", "user_id", "browser_type")


def host_unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                                exact_below: int = 100) -> DataFrame:
    """Approximate distinct visitors per host and day from a HyperLogLog++ sketch.

    Groups whose estimate is small are recounted exactly from their distinct
    (host, day, user) rows, which are few by construction; large groups keep the
    sketch, whose relative error at ``rsd`` 0.01 is far inside 5%.
    """
    ev = (events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
          .select("host", _day().alias("event_date"), "user_id"))
    approx = ev.groupBy("host", "event_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("_approx"), F.count("*").alias("hits"))
    small = approx.where(F.col("_approx") < exact_below).select("host", "event_date")
    exact = (ev.join(small, ["host", "event_date"], "left_semi").distinct()
             .groupBy("host", "event_date").agg(F.count("*").alias("_exact")))
    return (approx.join(exact, ["host", "event_date"], "left")
            .select("host", "event_date",
                    F.coalesce("_exact", "_approx").cast("bigint").alias("approx_visitors"), "hits"))


# ---------------------------------------------------------------- date lists and bitmasks

def active_days(ev: DataFrame, keys) -> DataFrame:
    """Distinct (keys, event_date) with activity; NULL keys and times dropped."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    return en.drop_null_keys(ev, [*ks, "event_time"]).select(*ks, _day().alias("event_date")).distinct()


def browser_active_days(ev: DataFrame, dev: DataFrame) -> DataFrame:
    """Distinct (user, browser_type, event_date) from events matched to distinct device rows."""
    matched = en.drop_null_keys(ev, ["user_id", "device_id", "event_time"]).select(
        "user_id", "device_id", _day().alias("event_date")).distinct()
    browsers = en.distinct_dimension(dev, ["device_id", "browser_type"]).where(
        F.col("browser_type").isNotNull())
    return matched.join(browsers, "device_id").select("user_id", "browser_type", "event_date").distinct()


def _staged_days(spark: SparkSession, daily: DataFrame, day_col: str = "event_date"):
    """Stage per-day rows partitioned by day; returns a reader of one day's rows, and their folder."""
    path = new_table_path(spark, "daily_staged")
    w.overwrite_table(daily, path, [day_col])
    present = w.written_periods(spark, path, day_col)
    template = spark.read.parquet(path).drop(day_col).limit(0)

    def read(day: _dt.date) -> DataFrame:
        if w.partition_value(day) in present:
            return w.read_partition(spark, path, day_col, day, template.schema).drop(day_col)
        return template
    return read, path


#: Staged bytes for each bucket of the daily snapshots.
BUCKET_BYTES = 32 << 20


def load_daily_snapshots(spark: SparkSession, daily: DataFrame, target: str, periods, step,
                         period_col: str = "snapshot_date", chain=None, resume: bool = True,
                         before=None, key: str | None = None) -> None:
    """Stage the per-day input and run one snapshot step per day into ``target``.

    By default days already
    written are skipped (resume). To replay days after late data, pass ``resume=False``
    with the days from the first invalidated one through D1 and ``before`` the day
    preceding it. ``key`` is the column on which ``step`` joins the previous snapshot.
    """
    read, path = _staged_days(spark, daily)
    buckets = max(1, -(-w.stored_bytes(spark, path) // BUCKET_BYTES)) if key else 1
    w.run_period_steps(spark, target, period_col, periods, lambda prev, d: step(prev, read(d), d), chain, resume, before, key, buckets)


def users_cumulated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cumulative user activity from D0 to D1, each day from the previous day's snapshot."""
    ev = events(spark, data_dir)
    d0, d1 = event_day_bounds(ev)
    target = new_table_path(spark, "users_cumulated")
    load_daily_snapshots(spark, active_days(ev, "user_id"), target, days(d0, d1),
                         lambda prev, today, d: fa.datelist_step(prev, today, "user_id", d), key="user_id")
    return w.read_written(spark, target, ["user_id", "snapshot_date", "dates_active"])


def user_devices_cumulated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative active dates per user and browser type, as a map; the D1 snapshot."""
    ev = events(spark, data_dir)
    d0, d1 = event_day_bounds(ev)
    target = new_table_path(spark, "user_devices_cumulated")
    load_daily_snapshots(
        spark, browser_active_days(ev, devices(spark, data_dir)), target, days(d0, d1),
        lambda prev, today, d: fa.map_datelist_step(prev, today, "user_id", "browser_type", d,
                                                    "device_activity_datelist"), key="user_id")
    return w.read_partition(spark, target, "snapshot_date", d1).select(
        "user_id", "snapshot_date", "device_activity_datelist")


def hosts_cumulated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative dates with traffic per host (anonymous included); the D1 snapshot."""
    ev = events(spark, data_dir)
    d0, d1 = event_day_bounds(ev)
    target = new_table_path(spark, "hosts_cumulated")
    load_daily_snapshots(spark, active_days(ev, "host"), target, days(d0, d1),
                         lambda prev, today, d: fa.datelist_step(prev, today, "host", d,
                                                                 dates_col="host_activity_datelist"), key="host")
    return w.read_partition(spark, target, "snapshot_date", d1).select(
        "host", "snapshot_date", "host_activity_datelist")


def _user_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = events(spark, data_dir)
    _, d1 = event_day_bounds(ev)
    snap = fa.datelist_snapshot(active_days(ev, "user_id"), "user_id", "event_date", d1)
    return fa.datelist_to_bits(snap, "dates_active", d1).withColumn("as_of", F.lit(d1).cast("date"))


def user_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last 32 days of activity as a bitmask, newest day highest."""
    return _user_bits(spark, data_dir).select("user_id", "as_of", "datelist_int")


def user_devices_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32-day bitmask per user and browser type."""
    ev = events(spark, data_dir)
    _, d1 = event_day_bounds(ev)
    act = browser_active_days(ev, devices(spark, data_dir))
    snap = fa.datelist_snapshot(act, ["user_id", "browser_type"], "event_date", d1)
    return fa.datelist_to_bits(snap, "dates_active", d1).select("user_id", "browser_type", "datelist_int")


def user_devices_bitmask_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from browser type to that browser's 32-day bitmask at D1, read
    from the per-browser date-list map of the D1 snapshot."""
    ev = events(spark, data_dir)
    _, d1 = event_day_bounds(ev)
    act = browser_active_days(ev, devices(spark, data_dir))
    lists = fa.datelist_snapshot(act, ["user_id", "browser_type"], "event_date", d1)
    per_user = lists.groupBy("user_id").agg(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("browser_type", "dates_active")))).alias("device_activity_datelist"))
    return fa.map_datelist_bits(per_user, "device_activity_datelist", d1, "device_datelist_int").select(
        "user_id", "device_datelist_int")


def user_activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and weekly activity counts and flags from the 32-day bitmask."""
    return fa.activity_flags(_user_bits(spark, data_dir), "datelist_int").select(
        "user_id", "l32", "monthly_active", "l7", "weekly_active", "weekly_active_previous_week")


def _covered_days(pairs: DataFrame, length: int, last: _dt.date) -> DataFrame:
    """Per day, the number of users with activity in the ``length`` days ending that day.

    Each user's active days become merged intervals [first, last + length - 1]; +1/-1
    at interval ends summed per day and accumulated over the (small) calendar.
    """
    w_user = Window.partitionBy("user_id").orderBy("event_date")
    gap = F.datediff("event_date", F.lag("event_date").over(w_user))
    starts = pairs.withColumn("_new", F.when(gap.isNull() | (gap > length), 1).otherwise(0))
    run = w_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    islands = (starts.withColumn("_island", F.sum("_new").over(run))
               .groupBy("user_id", "_island")
               .agg(F.min("event_date").alias("_from"), F.max("event_date").alias("_to")))
    deltas = (islands.select(F.col("_from").alias("day"), F.lit(1).alias("_d"))
              .unionByName(islands.select(F.date_add("_to", length).alias("day"), F.lit(-1).alias("_d")))
              .where(F.col("day") <= F.lit(last))
              .groupBy("day").agg(F.sum("_d").alias("_d")))
    # one row per calendar day: a single ordered window over the span is small
    return deltas.select("day", F.sum("_d").over(Window.orderBy("day")).cast("bigint").alias("n"))


def active_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly (7-day) and monthly (32-day) active users for every day D0..D1."""
    ev = events(spark, data_dir)
    d0, d1 = event_day_bounds(ev)
    pairs = active_days(ev, "user_id")
    dau = pairs.groupBy(F.col("event_date").alias("day")).agg(F.count("*").alias("dau"))
    wau = _covered_days(pairs, 7, d1).withColumnRenamed("n", "wau")
    mau = _covered_days(pairs, 32, d1).withColumnRenamed("n", "mau")
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("day"))

    def level(df, col):
        w_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        j = cal.join(df, "day", "left")
        return j.select("day", F.last(col, ignorenulls=True).over(w_day).alias(col))

    out = cal.join(dau, "day", "left").join(level(wau, "wau"), "day").join(level(mau, "mau"), "day")
    return out.select(F.col("day").alias("activity_date"),
                      F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                      F.coalesce("wau", F.lit(0)).cast("bigint").alias("wau"),
                      F.coalesce("mau", F.lit(0)).cast("bigint").alias("mau"))


# ---------------------------------------------------------------- monthly reduced facts

def _same_month(a: _dt.date, b: _dt.date) -> bool:
    return (a.year, a.month) == (b.year, b.month)


def _month_last_loaded(periods: list[_dt.date]) -> list[_dt.date]:
    last = {}
    for d in periods:
        last[(d.year, d.month)] = d
    return sorted(last.values())


def _user_day_hits(ev: DataFrame) -> DataFrame:
    return fa.daily_counts(ev, "user_id", "event_time", count_col="hits")


def monthly_hits_frame(ev: DataFrame, d1: _dt.date, idle_zero: bool) -> DataFrame:
    """Final month-to-date arrays per (user, month) computed in one aggregation.

    Slots run from the 1st to min(last day of month, D1); idle days are 0 or NULL.
    """
    hits = _user_day_hits(ev).where(F.col("event_date") <= F.lit(d1))
    per = hits.groupBy("user_id", F.trunc("event_date", "month").alias("month_start")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("event_date"), F.col("hits")))).alias("_m"),
        F.min("event_date").alias("first_found_date"))
    last = F.least(F.last_day("month_start"), F.lit(d1).cast("date"))
    n = F.datediff(last, F.col("month_start")) + 1
    slot = (lambda i: F.coalesce(F.element_at("_m", i), F.lit(0).cast("bigint"))) if idle_zero else \
        (lambda i: F.element_at("_m", i))
    return per.select("user_id", "month_start", F.transform(F.sequence(F.lit(1), n), slot).alias("hit_array"),
                      "first_found_date", last.alias("date_partition"))


def load_monthly_user_site_hits(spark: SparkSession, ev: DataFrame, target: str, periods,
                                resume: bool = True, before=None) -> None:
    """Daily month-to-date snapshots, one partition per date_partition; a new month starts afresh."""
    load_daily_snapshots(spark, _user_day_hits(ev), target, periods,
                         lambda prev, today, d: fa.month_array_step(prev, today, "user_id", d),
                         period_col="date_partition", chain=_same_month, resume=resume, before=before, key="user_id")


MONTHLY_HITS_COLUMNS = ["user_id", "month_start", "hit_array", "first_found_date", "date_partition"]


def monthly_user_site_hits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date daily hit arrays per user (NULL on idle days), as loaded through D1."""
    ev = events(spark, data_dir)
    d0, d1 = event_day_bounds(ev)
    periods = days(d0, d1)
    target = new_table_path(spark, "monthly_user_site_hits")
    load_monthly_user_site_hits(spark, ev, target, periods)
    lasts = _month_last_loaded(periods)
    return w.read_written(spark, target).where(F.col("date_partition").isin(lasts)).select(
        *MONTHLY_HITS_COLUMNS)


def monthly_hits_day_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, total hits of days 1-3 across users; a day with no hits anywhere is NULL."""
    ev = events(spark, data_dir)
    _, d1 = event_day_bounds(ev)
    arrays = monthly_hits_frame(ev, d1, idle_zero=False)
    return fa.sum_array_positions(arrays, "month_start", "hit_array", [1, 2, 3],
                                  out=["hits_day_1", "hits_day_2", "hits_day_3"])


def monthly_user_site_hits_first_days(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Hits of the first three days per month from the date partition D1, missing slots as 0.

    ``stored`` is a table that ``load_monthly_user_site_hits`` keeps; one partition of it is
    read. Without it the arrays of D1 are computed from the events.
    """
    ev = events(spark, data_dir)
    _, d1 = event_day_bounds(ev)
    arrays = (w.read_partition(spark, stored, "date_partition", d1) if stored else
              monthly_hits_frame(ev, d1, idle_zero=False).where(F.col("date_partition") == F.lit(d1)))
    return fa.sum_array_positions(arrays, "month_start", "hit_array", [1, 2, 3], null_as_zero=True,
                                  out=["num_hits_first_day", "num_hits_second_day", "num_hits_third_day"])


METRIC = "site_hits"
METRIC_COLUMNS = ["user_id", "month_start", "metric_name", "metric_array"]


def load_array_metrics(spark: SparkSession, ev: DataFrame, target: str, periods,
                       resume: bool = True, before=None) -> None:
    """Per day, upsert the day's slot into the month's metric arrays (0 on idle days).

    Each day's state is written as its own version (partition ``load_date``) built
    from the previous day's, so rerunning a day sets its slot again and never appends.
    """
    load_daily_snapshots(
        spark, _user_day_hits(ev), target, periods,
        lambda prev, today, d: fa.metric_array_upsert(prev, today, "user_id", d, METRIC, count_col="hits"),
        period_col="load_date", chain=_same_month, resume=resume, before=before, key="user_id")


def array_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily upserted metric arrays per (user, month, metric), loaded from D0 to D1."""
    ev = events(spark, data_dir)
    d0, d1 = event_day_bounds(ev)
    periods = days(d0, d1)
    target = new_table_path(spark, "array_metrics")
    load_array_metrics(spark, ev, target, periods)
    return w.read_written(spark, target).where(F.col("load_date").isin(_month_last_loaded(periods))).select(
        *METRIC_COLUMNS)


def metric_arrays_frame(ev: DataFrame, d1: _dt.date) -> DataFrame:
    """The metric arrays as the daily upserts leave them, computed in one aggregation."""
    return monthly_hits_frame(ev, d1, idle_zero=True).select(
        "user_id", "month_start", F.lit(METRIC).alias("metric_name"),
        F.col("hit_array").cast("array<float>").alias("metric_array"))


def array_length_audit(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Histogram of metric-array lengths per month; a sound month has one length.

    Audits the arrays in the table ``stored``, or those that a daily load of all events leaves.
    """
    arrays = spark.read.parquet(stored) if stored else array_metrics_upsert(spark, data_dir)
    return fa.array_length_audit(arrays, "month_start", "metric_array")


def array_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly metric arrays unpacked to daily totals across users."""
    ev = events(spark, data_dir)
    _, d1 = event_day_bounds(ev)
    return fa.metric_array_to_daily(metric_arrays_frame(ev, d1), "metric_name", "metric_array")


HOST_REDUCED_COLUMNS = ["month_start", "host", "hit_array", "unique_visitors"]


def load_host_activity_reduced(spark: SparkSession, ev: DataFrame, target: str, periods) -> None:
    """Daily update of the per-(month, host) arrays of hits and exact unique visitors.

    The table is partitioned by month_start; each day rewrites its month's partition
    with that day's slot set, through a staging copy because a partition cannot be
    overwritten while it is read. A rerun sets the same slot again.
    """
    daily = (ev.where(F.col("event_time").isNotNull())
             .groupBy("host", _day().alias("event_date"))
             .agg(F.count("*").alias("hits"), F.count_distinct("user_id").alias("visitors")))
    read, _ = _staged_days(spark, daily)
    staging = new_table_path(spark, "host_activity_staging")
    done_months = w.written_periods(spark, target, "month_start")
    for d in periods:
        month = d.replace(day=1)
        state = (w.read_partition(spark, target, "month_start", month)
                 if w.partition_value(month) in done_months else None)
        nxt = fa.reduced_arrays_step(state, read(d), "host", d, ["hits", "visitors"],
                                     ["hit_array", "unique_visitors"])
        w.overwrite_period(nxt, staging, "month_start", month)
        w.overwrite_period(w.read_partition(spark, staging, "month_start", month), target,
                           "month_start", month)
        done_months.add(w.partition_value(month))


def host_activity_reduced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reduced fact per host, updated day by day from D0 to D1."""
    ev = events(spark, data_dir)
    d0, d1 = event_day_bounds(ev)
    target = new_table_path(spark, "host_activity_reduced")
    load_host_activity_reduced(spark, ev, target, days(d0, d1))
    return w.read_written(spark, target, HOST_REDUCED_COLUMNS)


# ---------------------------------------------------------------- late data

def late_events_replay(spark: SparkSession, data_dir: str, chunk_rows: int | None = None) -> DataFrame:
    """Days whose daily snapshots late-arriving events invalidate.

    Arrival order is the file order (file path, then row position). A row is late
    when an event of a later calendar day arrived before it: the daily snapshot of its
    day, and every snapshot after it, was built without it. That is so if it lies behind
    the first arrival of all later days, so rows are compared with one place for each day
    and never sorted. ``chunk_rows`` has no effect any more.

    One row per invalidated day: late_rows that arrived for it, the latest day
    already seen when the first of them arrived, and the snapshots to replay (that
    day through D1).
    """
    raw = spark.read.schema(WEB_EVENTS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/web_events.parquet")
    rows = raw.where(F.col("event_time").isNotNull()).select(
        _day().alias("event_date"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx"))

    def firsts(df: DataFrame) -> DataFrame:
        """Rows and first place of each day; places are compared per file first, as plain numbers."""
        per_file = df.groupBy("event_date", "_file").agg(F.count("*").alias("_n"), F.min("_idx").alias("_idx"))
        return per_file.groupBy("event_date").agg(F.sum("_n").alias("late_rows"), F.min(F.struct("_file", "_idx")).alias("_first"))

    # these tables have one row per day
    arrived = firsts(rows).select(F.col("event_date").alias("_day"), F.col("_first").alias("_at"))
    later = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    passed = arrived.select(F.col("_day").alias("event_date"), F.min("_at").over(later).alias("_passed"))
    late = firsts(rows.join(F.broadcast(passed), "event_date").where(F.struct("_file", "_idx") > F.col("_passed")))
    seen = late.join(F.broadcast(arrived), F.col("_at") < F.col("_first")).groupBy("event_date", "late_rows").agg(
        F.max("_day").alias("seen_through"))
    _, d1 = event_day_bounds(raw)
    return seen.select("event_date", "late_rows", "seen_through",
                       (F.datediff(F.lit(d1), F.col("event_date")) + 1).cast("int").alias("snapshots_to_replay"))


# ---------------------------------------------------------------- independent statements

USERS_SQL_EVENTS = "SELECT *, CAST(event_time AS DATE) AS d FROM web_events WHERE event_time IS NOT NULL"

EVENTS_DROP_NULL_KEYS_SQL = "SELECT * FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL"

EVENTS_ENRICHED_SQL = """
SELECT e.user_id, e.device_id, d.browser_type, d.os_type, d.device_type, e.referrer, e.host, e.url, e.event_time
FROM web_events e JOIN (SELECT DISTINCT device_id, browser_type, os_type, device_type FROM devices) d
  ON d.device_id = e.device_id
WHERE e.user_id IS NOT NULL
"""

WEB_EVENTS_INGEST_SQL = """
SELECT DISTINCT *, CAST(event_time AS DATE) AS event_date FROM web_events
WHERE url IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
"""

EVENTS_PARTITION_OVERWRITE_SQL = WEB_EVENTS_INGEST_SQL

EVENTS_SORTED_LAYOUT_SQL = """
SELECT e.*, d.browser_type, CAST(e.event_time AS DATE) AS event_date
FROM web_events e LEFT JOIN (SELECT DISTINCT device_id, browser_type FROM devices) d ON d.device_id = e.device_id
WHERE e.event_time IS NOT NULL
"""

EVENTS_AGGREGATED_STAGING_SQL = """
SELECT user_id, device_id, count(*) AS event_counts, list(DISTINCT host ORDER BY host) AS host_array,
       strftime((SELECT max(CAST(event_time AS DATE)) FROM web_events), '%Y-%m-%d') AS ds
FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id, device_id
"""

DEVICES_PER_USER_SQL = """
WITH g AS (SELECT user_id, device_id, count(*) AS n FROM web_events WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, max(n) AS max_device_hits, CAST(sum(n) AS BIGINT) AS total_hits,
       coalesce(list(DISTINCT device_id ORDER BY device_id) FILTER (WHERE device_id IS NOT NULL), []) AS devices
FROM g GROUP BY user_id
"""

USERS_PER_DEVICE_SQL = """
SELECT d.device_id, d.device_type, list(DISTINCT e.user_id ORDER BY e.user_id) AS users,
       CAST(count(DISTINCT e.user_id) AS INTEGER) AS user_count
FROM web_events e JOIN (SELECT DISTINCT device_id, device_type FROM devices) d ON d.device_id = e.device_id
WHERE e.user_id IS NOT NULL GROUP BY d.device_id, d.device_type
"""

USER_DAILY_COUNTS_SQL = """
SELECT user_id, CAST(event_time AS DATE) AS event_date, count(*) AS event_count
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

WEB_ADDITIVE_ROLLUP_SQL = """
WITH pre AS (SELECT host, CAST(event_time AS DATE) AS d, count(*) AS hits, count(DISTINCT user_id) AS u
             FROM web_events WHERE event_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT host, sum(hits) AS hits, sum(u) AS summed_daily_users FROM pre GROUP BY 1),
x AS (SELECT host, count(DISTINCT user_id) AS distinct_users FROM web_events WHERE event_time IS NOT NULL GROUP BY 1)
SELECT r.host, CAST(r.hits AS BIGINT) AS hits, CAST(r.summed_daily_users AS BIGINT) AS summed_daily_users,
       x.distinct_users, r.summed_daily_users = x.distinct_users AS users_additive
FROM r JOIN x USING (host)
"""

WEB_ADDITIVITY_CHECK_SQL = """
WITH t AS (SELECT e.user_id, CAST(e.event_time AS DATE) AS event_date, d.browser_type
           FROM web_events e LEFT JOIN (SELECT DISTINCT device_id, browser_type FROM devices) d
             ON d.device_id = e.device_id
           WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL),
tot AS (SELECT event_date, count(DISTINCT user_id) AS distinct_users FROM t GROUP BY 1),
per AS (SELECT event_date, browser_type, count(DISTINCT user_id) AS n FROM t GROUP BY 1, 2),
s AS (SELECT event_date, sum(n) AS summed_users FROM per GROUP BY 1)
SELECT tot.event_date, tot.distinct_users, CAST(s.summed_users AS BIGINT) AS summed_users,
       CAST(s.summed_users - tot.distinct_users AS BIGINT) AS overcount,
       s.summed_users = tot.distinct_users AS is_additive
FROM tot JOIN s USING (event_date)
"""

_ACTIVE_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
e AS (SELECT max(CAST(event_time AS DATE)) AS d1 FROM web_events)
"""

USER_DATELIST_INT_SQL = _ACTIVE_SQL + """
SELECT user_id, (SELECT d1 FROM e) AS as_of,
       CAST(sum(CASE WHEN (SELECT d1 FROM e) - d BETWEEN 0 AND 31
                     THEN CAST(1 AS BIGINT) << (31 - ((SELECT d1 FROM e) - d)) ELSE 0 END) AS BIGINT) AS datelist_int
FROM a GROUP BY user_id
"""

USER_ACTIVITY_FLAGS_SQL = _ACTIVE_SQL + """,
b AS (SELECT user_id, CAST(sum(CASE WHEN (SELECT d1 FROM e) - d BETWEEN 0 AND 31
                     THEN CAST(1 AS BIGINT) << (31 - ((SELECT d1 FROM e) - d)) ELSE 0 END) AS BIGINT) AS bits
      FROM a GROUP BY user_id)
SELECT user_id, CAST(bit_count(bits) AS INTEGER) AS l32, bit_count(bits) > 0 AS monthly_active,
       CAST(bit_count(bits & 4261412864) AS INTEGER) AS l7, bit_count(bits & 4261412864) > 0 AS weekly_active,
       bit_count(bits & 33292288) > 0 AS weekly_active_previous_week
FROM b
"""

_BROWSER_ACTIVE_SQL = """
WITH a AS (SELECT DISTINCT e.user_id, d.browser_type, CAST(e.event_time AS DATE) AS d
           FROM web_events e JOIN (SELECT DISTINCT device_id, browser_type FROM devices) d ON d.device_id = e.device_id
           WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL AND d.browser_type IS NOT NULL),
e AS (SELECT max(CAST(event_time AS DATE)) AS d1 FROM web_events)
"""

USER_DEVICES_DATELIST_INT_SQL = _BROWSER_ACTIVE_SQL + """
SELECT user_id, browser_type,
       CAST(sum(CASE WHEN (SELECT d1 FROM e) - d BETWEEN 0 AND 31
                     THEN CAST(1 AS BIGINT) << (31 - ((SELECT d1 FROM e) - d)) ELSE 0 END) AS BIGINT) AS datelist_int
FROM a GROUP BY user_id, browser_type
"""

USER_DEVICES_BITMASK_MAP_SQL = _BROWSER_ACTIVE_SQL + """,
per AS (SELECT user_id, browser_type,
               CAST(sum(CASE WHEN (SELECT d1 FROM e) - d BETWEEN 0 AND 31
                        THEN CAST(1 AS BIGINT) << (31 - ((SELECT d1 FROM e) - d)) ELSE 0 END) AS BIGINT) AS bits
        FROM a GROUP BY 1, 2)
SELECT user_id, map_from_entries(list((browser_type, bits) ORDER BY browser_type)) AS device_datelist_int FROM per GROUP BY user_id
"""

USER_DEVICES_CUMULATED_LOAD_SQL = _BROWSER_ACTIVE_SQL + """,
per AS (SELECT user_id, browser_type, list(d ORDER BY d) AS dates FROM a GROUP BY 1, 2)
SELECT user_id, (SELECT d1 FROM e) AS snapshot_date, map_from_entries(list((browser_type, dates) ORDER BY browser_type)) AS device_activity_datelist
FROM per GROUP BY user_id
"""

HOSTS_CUMULATED_LOAD_SQL = """
SELECT host, (SELECT max(CAST(event_time AS DATE)) FROM web_events) AS snapshot_date,
       list(DISTINCT CAST(event_time AS DATE) ORDER BY CAST(event_time AS DATE)) AS host_activity_datelist
FROM web_events WHERE event_time IS NOT NULL GROUP BY host
"""

USERS_CUMULATED_LOAD_SQL = _ACTIVE_SQL + """,
b AS (SELECT min(d) AS d0 FROM a),
firsts AS (SELECT user_id, min(d) AS f FROM a GROUP BY 1),
grid AS (SELECT f.user_id, CAST(s.x AS DATE) AS snapshot_date FROM firsts f, e,
         LATERAL (SELECT unnest(range(CAST(f.f AS TIMESTAMP), CAST(e.d1 AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS x) s)
SELECT g.user_id, g.snapshot_date,
       (SELECT list(a.d ORDER BY a.d) FROM a WHERE a.user_id = g.user_id AND a.d <= g.snapshot_date) AS dates_active
FROM grid g
"""

ACTIVE_USER_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
b AS (SELECT min(CAST(event_time AS DATE)) AS d0, max(CAST(event_time AS DATE)) AS d1 FROM web_events),
cal AS (SELECT CAST(unnest(range(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day AS activity_date,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.d = cal.day) AS dau,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.d BETWEEN cal.day - 6 AND cal.day) AS wau,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.d BETWEEN cal.day - 31 AND cal.day) AS mau
FROM cal
"""

_MONTHLY_SQL = """
WITH h AS (SELECT user_id, CAST(event_time AS DATE) AS d, count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
e AS (SELECT max(CAST(event_time AS DATE)) AS d1 FROM web_events),
um AS (SELECT user_id, date_trunc('month', d) AS month_start, min(d) AS first_found_date FROM h GROUP BY 1, 2),
arr AS (SELECT um.user_id, CAST(um.month_start AS DATE) AS month_start,
          (SELECT list(({fill}) ORDER BY s.i)
             FROM (SELECT unnest(range(1, datediff('day', um.month_start, least(last_day(um.month_start), e.d1)) + 2)) AS i) s
             LEFT JOIN h ON h.user_id = um.user_id AND h.d = CAST(um.month_start AS DATE) + CAST(s.i - 1 AS INTEGER)) AS hit_array,
          um.first_found_date, least(last_day(um.month_start), e.d1) AS date_partition
        FROM um, e)
"""

MONTHLY_USER_SITE_HITS_LOAD_SQL = _MONTHLY_SQL.replace("{fill}", "h.n") + "SELECT * FROM arr"

MONTHLY_HITS_DAY_SUMS_SQL = _MONTHLY_SQL.replace("{fill}", "h.n") + """
SELECT month_start, CAST(sum(hit_array[1]) AS BIGINT) AS hits_day_1, CAST(sum(hit_array[2]) AS BIGINT) AS hits_day_2,
       CAST(sum(hit_array[3]) AS BIGINT) AS hits_day_3
FROM arr GROUP BY month_start
"""

MONTHLY_USER_SITE_HITS_FIRST_DAYS_SQL = _MONTHLY_SQL.replace("{fill}", "h.n") + """
SELECT month_start, CAST(sum(coalesce(hit_array[1], 0)) AS BIGINT) AS num_hits_first_day,
       CAST(sum(coalesce(hit_array[2], 0)) AS BIGINT) AS num_hits_second_day,
       CAST(sum(coalesce(hit_array[3], 0)) AS BIGINT) AS num_hits_third_day
FROM arr WHERE date_partition = (SELECT d1 FROM e) GROUP BY month_start
"""

ARRAY_METRICS_UPSERT_SQL = _MONTHLY_SQL.replace("{fill}", "CAST(coalesce(h.n, 0) AS FLOAT)") + """
SELECT user_id, month_start, 'site_hits' AS metric_name, hit_array AS metric_array FROM arr
"""

ARRAY_LENGTH_AUDIT_SQL = _MONTHLY_SQL.replace("{fill}", "coalesce(h.n, 0)") + """
SELECT month_start, CAST(len(hit_array) AS INTEGER) AS array_length, count(*) AS rows FROM arr GROUP BY 1, 2
"""

ARRAY_METRICS_DAILY_SQL = _MONTHLY_SQL.replace("{fill}", "coalesce(h.n, 0)") + """,
slots AS (SELECT month_start, unnest(hit_array) AS v, generate_subscripts(hit_array, 1) AS i FROM arr)
SELECT 'site_hits' AS metric_name, CAST(month_start + CAST(i - 1 AS INTEGER) AS DATE) AS metric_date, CAST(sum(v) AS DOUBLE) AS value
FROM slots GROUP BY 1, 2
"""

HOST_ACTIVITY_REDUCED_LOAD_SQL = """
WITH h AS (SELECT host, CAST(event_time AS DATE) AS d, count(*) AS n, count(DISTINCT user_id) AS u
           FROM web_events WHERE event_time IS NOT NULL GROUP BY 1, 2),
e AS (SELECT max(CAST(event_time AS DATE)) AS d1 FROM web_events),
hm AS (SELECT DISTINCT host, date_trunc('month', d) AS month_start FROM h)
SELECT CAST(hm.month_start AS DATE) AS month_start, hm.host,
       (SELECT list(coalesce(h.n, 0) ORDER BY s.i)
          FROM (SELECT unnest(range(1, datediff('day', hm.month_start, least(last_day(hm.month_start), e.d1)) + 2)) AS i) s
          LEFT JOIN h ON h.host = hm.host AND h.d = CAST(hm.month_start AS DATE) + CAST(s.i - 1 AS INTEGER)) AS hit_array,
       (SELECT list(coalesce(h.u, 0) ORDER BY s.i)
          FROM (SELECT unnest(range(1, datediff('day', hm.month_start, least(last_day(hm.month_start), e.d1)) + 2)) AS i) s
          LEFT JOIN h ON h.host = hm.host AND h.d = CAST(hm.month_start AS DATE) + CAST(s.i - 1 AS INTEGER)) AS unique_visitors
FROM hm, e
"""
