"""Check web captures against block lists as they stood when each page was fetched.

A dated list is a log: an entry adds or removes a host in a category from its date on. Each
addition becomes an interval that ends where the next entry for the same host and category
begins, and a capture is listed if its fetch time falls into an interval of its host or of a
domain above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port or final dot; NULL if it has none."""
    host = F.regexp_extract(url, "^\\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``category``, ``valid_from`` and ``valid_to`` (not included; NULL if still valid).

    ``entries`` has ``host``, ``category``, ``listed_at`` and ``action``, which is 'add' or
    'remove'. Of entries at one time the removal counts. Repeated additions only split an
    interval. Entries without a host or a time are never active.
    """
    entries = entries.where("host is not null and listed_at is not null").select(
        F.lower("host").alias("host"), "category", "listed_at", "action")
    order = Window.partitionBy("host", "category").orderBy("listed_at", "action")
    return (entries.withColumn("valid_to", F.lead("listed_at").over(order)).where("action = 'add'")
            .select("host", "category", F.col("listed_at").alias("valid_from"), "valid_to")
            .where("valid_to is null or valid_from < valid_to").distinct())


def listed_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``_host`` and ``_categories`` to each capture: the sorted categories active at its fetch time.

    Each distinct host and fetch time is looked up once, so a host with a large share of the
    captures costs little more than a small one. Captures without a host or a time are in no
    category, which gives an empty array. Repeated captures each keep their row, and other
    columns pass through.
    """
    captures = captures.withColumn("_host", url_host(F.col(url_col)))
    labels = F.split("host", "\\.")
    visits = captures.where(F.col("_host").isNotNull() & F.col(time_col).isNotNull()).select(
        F.col("_host").alias("host"), F.col(time_col).alias("at")).distinct()
    above = visits.withColumn("domain", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))))
    valid = validity_intervals(entries).withColumnRenamed("host", "domain")
    active = above.join(valid, "domain").where("at >= valid_from and (valid_to is null or at < valid_to)")
    found = active.groupBy("host", "at").agg(F.array_sort(F.collect_set("category")).alias("_categories"))
    joined = captures.join(found, (captures._host == found.host) & (captures[time_col] == found.at), "left")
    return joined.select(*(captures[c] for c in captures.columns),
                         F.coalesce("_categories", F.array().cast("array<string>")).alias("_categories"))
