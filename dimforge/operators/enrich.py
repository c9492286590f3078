"""Enrichment joins and rollups over event facts.

Facts are reduced to their output grain before joining wherever the result allows
(distinct (user, device) pairs, per-(key, day) counts), so a hot key such as a
crawler account is one row by the time it meets a dimension. Dimension joins are
left to the optimizer: adaptive execution broadcasts a side whose measured size is
under the broadcast threshold and otherwise sort-merges, splitting skewed
partitions. Only fixed-size lookup tables are broadcast by hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators._cols import names


def drop_null_keys(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose every listed key is non-NULL; nothing else is filtered."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond)


def distinct_dimension(dim: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of the chosen dimension columns (a re-sent row counts once)."""
    return dim.select(*cols).distinct()


def enrich_events(events: DataFrame, dim: DataFrame, on: str, dim_cols: Sequence[str],
                  out: Sequence[str], how: str = "inner", upper: Sequence[str] = ()) -> DataFrame:
    """Join events to the distinct (``on``, ``dim_cols``) rows of a dimension.

    An event matches every distinct dimension row of its key. ``upper`` columns are
    upper-cased, as the typed variant of this record does.
    """
    d = distinct_dimension(dim, [on, *dim_cols])
    j = events.join(d, on, how)
    cols = [F.upper(F.col(c)).alias(c) if c in upper else F.col(c) for c in out]
    return j.select(*cols)


def user_device_rollup(events: DataFrame, user: str = "user_id", device: str = "device_id",
                       host: str = "host") -> DataFrame:
    """Event count and sorted distinct hosts per (user, device); NULL users are dropped
    and a NULL device is its own group. Partial aggregation keeps hot pairs small."""
    return (events.where(F.col(user).isNotNull()).groupBy(user, device)
            .agg(F.count("*").alias("event_counts"),
                 F.sort_array(F.collect_set(host)).alias("host_array")))


def devices_per_user(rollup: DataFrame, user: str = "user_id", device: str = "device_id") -> DataFrame:
    """Per user: the busiest device's count, the true total and the distinct devices ascending."""
    return rollup.groupBy(user).agg(
        F.max("event_counts").alias("max_device_hits"),
        F.sum("event_counts").cast("bigint").alias("total_hits"),
        F.sort_array(F.collect_set(device)).alias("devices"))


def users_per_device(events: DataFrame, devices: DataFrame, user: str = "user_id",
                     device: str = "device_id", device_type: str = "device_type") -> DataFrame:
    """Sorted distinct users per (device, device type).

    Events are reduced to distinct (device, user) pairs before the dimension join.
    """
    pairs = drop_null_keys(events, [user, device]).select(device, user).distinct()
    j = pairs.join(distinct_dimension(devices, [device, device_type]), device)
    return (j.groupBy(device, device_type).agg(F.sort_array(F.collect_set(user)).alias("users"))
            .withColumn("user_count", F.size("users").cast("int")))


def broadcast_enrich(fact: DataFrame, lookup: DataFrame, on: str, ts: str | None = None,
                     ds: str = "ds") -> DataFrame:
    """Left-join a fixed-size lookup table by broadcast and derive a date-string column.

    Only for lookups whose size does not grow with the facts.
    """
    out = fact.join(F.broadcast(lookup), on, "left")
    if ts:
        out = out.withColumn(ds, F.date_format(F.col(ts), "yyyy-MM-dd"))
    return out


def top_k(df: DataFrame, metric: str, tie: str | Sequence[str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties broken by ``tie`` ascending, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so no full sort is needed.
    """
    ties = names(tie)
    order = [F.col(metric).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
