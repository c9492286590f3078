"""Storage layouts of the page hits, and how many files a lookup reads in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.web import events
from dimforge.session import new_table_path
from dimforge.sources import writers as w

LOOKUPS = ["event_date", "user_id", "device_id"]


def event_lookup_layout(spark: SparkSession, data_dir: str, num_files: int = 64) -> DataFrame:
    """Store the hits sorted by day and along a curve through day, user and device; report the share of files each lookup reads.

    Tables of fewer than about a thousand rows get fewer files.
    """
    hits = events(spark, data_dir).where("event_time is not null").withColumn("event_date", F.to_date("event_time"))
    num_files = max(1, min(num_files, hits.count() // 16))
    by_day, balanced = (new_table_path(spark, f"hits_{name}") for name in ("by_day", "balanced"))
    w.write_sorted(hits, by_day, LOOKUPS, num_files)
    w.write_interleaved(hits, balanced, LOOKUPS, num_files)
    return w.lookup_shares(spark, by_day, LOOKUPS, "by_day").unionByName(w.lookup_shares(spark, balanced, LOOKUPS, "balanced"))
