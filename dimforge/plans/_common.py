"""Helpers shared by the jobs: table access, scalar bounds and empty inputs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.readers import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def max_of(df: DataFrame, col: str):
    """The greatest value of a column (one scalar brought back to the driver)."""
    return df.agg(F.max(col)).first()[0]


def bounds(df: DataFrame, col) -> tuple:
    """Smallest and greatest value of a column or expression, NULLs ignored."""
    c = F.col(col) if isinstance(col, str) else col
    row = df.agg(F.min(c), F.max(c)).first()
    return row[0], row[1]


def event_day_bounds(events: DataFrame, ts: str = "event_time") -> tuple[_dt.date, _dt.date]:
    """D0 and D1: the earliest and latest calendar dates of a timestamp column."""
    return bounds(events, F.to_date(ts))


def days(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)
