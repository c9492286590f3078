"""Page hits and the device registry delivered as CSV, joined and stored by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimforge.operators import enrich as en
from dimforge.plans.web import WEB_EVENTS_SCHEMA
from dimforge.sources import writers as w
from dimforge.sources.readers import read_csv

DEVICES_SCHEMA = StructType([StructField("device_id", LongType()), *[
    field for name in ("browser", "device", "os") for field in (
        StructField(f"{name}_type", StringType()),
        *[StructField(f"{name}_version_{part}", LongType()) for part in ("major", "minor", "patch")])]])
YEARLY_COLUMNS = ["user_id", "device_id", "browser_type", "os_type", "device_type", "referrer", "host", "url", "event_time", "event_date"]


def load_events_by_year(spark: SparkSession, events_csv: str, devices_csv: str, target: str) -> DataFrame:
    """Load hits with a user and a device from CSV files, add the device's details, and store them by year of the hit.

    Both feeds have a header row and are read as ``readers.read_csv`` describes. The browser is
    in upper case. Hits of unknown devices are left out; repeated hits stay repeated. The years
    of this delivery are replaced in ``target``; returns the whole stored table.
    """
    hits = en.drop_null_keys(read_csv(spark, events_csv, WEB_EVENTS_SCHEMA), ["user_id", "device_id"])
    rows = en.enrich_events(hits.withColumn("event_date", F.to_date("event_time")), read_csv(spark, devices_csv, DEVICES_SCHEMA), "device_id",
                            ["browser_type", "os_type", "device_type"], YEARLY_COLUMNS, upper=["browser_type"])
    w.write_partitioned(rows, target, "event_date", "year")
    return w.read_written(spark, target).withColumnRenamed("event_date_year", "event_year").select(*YEARLY_COLUMNS, "event_year")
