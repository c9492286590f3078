"""Cumulative dimensions: one row per (entity, period) carrying the whole history so far.

Two ways to build the same table: ``cumulate_step`` advances yesterday's snapshot by
one period (the daily production path), and ``cumulate_backfill`` builds every
snapshot at once from the raw rows (the backfill path). Histories are collected once
per entity from rows already reduced to one per period, so a group never holds more
items than the entity has periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.tiers import TIER_LABELS, exact_mean, exact_sum, tier, tier_of_mean
from dimforge.operators._cols import empty_like, names


def entity_period_spine(src: DataFrame, key, period: str, end: int,
                        first_col: str = "first_period", active_col: str = "is_active") -> DataFrame:
    """Dense (key, period) grid from each key's first period to ``end`` inclusive.

    ``active_col`` is true where the key has a row in that period.
    """
    keys = names(key)
    g = (src.where(F.col(period).isNotNull())
         .groupBy(*keys).agg(F.min(period).alias(first_col),
                             F.collect_set(period).alias("_present"))
         .where(F.col(first_col) <= F.lit(end)))
    grid = g.select(*keys, first_col, "_present",
                    F.explode(F.sequence(F.col(first_col), F.lit(end))).alias(period))
    return grid.select(*keys, period, first_col,
                       F.array_contains("_present", F.col(period)).alias(active_col))


def static_attributes(src: DataFrame, key, cols: Sequence[str]) -> DataFrame:
    """One row per key with each column's maximum, taken independently (NULLs ignored)."""
    keys = names(key)
    return src.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def cumulate_backfill(rows: DataFrame, key, period: str, stats: Sequence[str], end: int,
                      measure: str, cuts: Sequence[float], labels: Sequence[str] = TIER_LABELS,
                      history: str = "history", tier_col: str = "tier",
                      recency_col: str = "periods_since_active", active_col: str = "is_active",
                      current_col: str = "current_period") -> DataFrame:
    """Every snapshot from each key's first period to ``end`` in one pass.

    ``rows`` has one row per (key, period). Each snapshot holds the history of active
    periods up to its period (ascending), the tier of the latest active period's
    ``measure``, the periods since that period, and whether the key is active.
    """
    keys = names(key)
    per_key = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(period), *[F.col(s) for s in stats]))).alias("_all"),
        F.min(period).alias("_first"))
    snaps = per_key.where(F.col("_first") <= F.lit(end)).select(
        *keys, "_all", F.explode(F.sequence(F.col("_first"), F.lit(end))).alias(current_col))
    snaps = snaps.select(*keys, current_col,
                         F.filter("_all", lambda x: x[period] <= F.col(current_col)).alias(history))
    latest = F.element_at(F.col(history), -1)
    return snaps.select(
        *keys, history,
        tier(latest[measure], cuts, labels).alias(tier_col),
        (F.col(current_col) - latest[period]).cast("int").alias(recency_col),
        (latest[period] == F.col(current_col)).alias(active_col),
        F.col(current_col).cast("int").alias(current_col))


def cumulate_step(prev: DataFrame | None, cur: DataFrame, key, period_value: int, period: str,
                  static: Sequence[str], stats: Sequence[str], measure: str,
                  cuts: Sequence[float], labels: Sequence[str] = TIER_LABELS,
                  prefer: str = "old", history: str = "history", tier_col: str = "tier",
                  recency_col: str = "periods_since_active", active_col: str = "is_active",
                  current_col: str = "current_period") -> DataFrame:
    """Snapshot of ``period_value`` from the previous snapshot and that period's rows.

    New keys start a one-item history; returning keys append; absent keys carry
    forward with recency plus one. Static columns keep the old value
    (``prefer="old"``) or take the new one (``prefer="new"``).
    """
    keys = names(key)
    item = F.struct(F.lit(period_value).cast("int").alias(period),
                    *[F.col(f"c.{s}").alias(s) for s in stats])
    c = cur.withColumn("_c", F.lit(True)).alias("c")
    if prev is None:
        j = c
        has_p = F.lit(False)
    else:
        j = prev.withColumn("_p", F.lit(True)).alias("p").join(c, keys, "full")
        has_p = F.coalesce(F.col("_p"), F.lit(False))

    def pcol(name: str) -> Column:
        return F.lit(None) if prev is None else F.col(f"p.{name}")
    has_c = F.coalesce(F.col("_c"), F.lit(False))
    out = [F.col(k) for k in keys]
    for s in static:
        old, new = pcol(s), F.col(f"c.{s}")
        out.append((F.when(has_p, old).otherwise(new) if prefer == "old"
                    else F.when(has_c, new).otherwise(old)).alias(s))
    empty = empty_like(item)
    hist = F.concat(F.coalesce(pcol(history), empty) if prev is not None else empty,
                    F.when(has_c, F.array(item)).otherwise(empty))
    out += [hist.alias(history),
            F.when(has_c, tier(F.col(f"c.{measure}"), cuts, labels)).otherwise(pcol(tier_col)).alias(tier_col),
            F.when(has_c, F.lit(0)).otherwise(pcol(recency_col) + 1).cast("int").alias(recency_col),
            has_c.alias(active_col),
            F.lit(period_value).cast("int").alias(current_col)]
    return j.select(*out)


def activity_recency(snapshot: DataFrame, history: str, period_field: str, current_col: str,
                     recency_col: str = "periods_since_active", active_col: str = "is_active") -> DataFrame:
    """Periods since the last active period (0 when active) and the active flag, read from the history."""
    latest = F.try_element_at(F.col(history), F.lit(-1))
    return snapshot.withColumns({
        recency_col: (F.col(current_col) - latest[period_field]).cast("int"),
        active_col: F.coalesce(latest[period_field] == F.col(current_col), F.lit(False)),
    })


def unnest_history(snapshot: DataFrame, key, history: str) -> DataFrame:
    """History back to one row per item with the struct fields as columns; empty histories give no row."""
    return snapshot.select(*names(key), F.inline(history))


def first_last_ratio(snapshot: DataFrame, key, history: str, field: str,
                     period_field: str) -> DataFrame:
    """Latest over first value of ``field`` in each history; a first value of 0 counts as 1."""
    first = F.element_at(F.col(history), 1)
    last = F.element_at(F.col(history), -1)
    denom = F.when(first[field] == 0, F.lit(1.0)).otherwise(first[field].cast("double"))
    return snapshot.select(
        *names(key),
        first[period_field].alias(f"first_{period_field}"),
        last[period_field].alias(f"latest_{period_field}"),
        first[field].alias(f"first_{field}"),
        last[field].alias(f"latest_{field}"),
        (last[field].cast("double") / denom).alias("improvement"))


def period_items(items: DataFrame, key, period: str, item_fields: Sequence[str], order_field: str,
                 measure: str, name_col: str | None = None) -> DataFrame:
    """Items of one entity and period folded into one row: the items sorted by
    ``order_field``, the exact sum and count of ``measure`` (NULLs ignored, so the mean's
    tier is decided exactly) and the greatest name."""
    keys = names(key)
    ordered = [order_field] + [f for f in item_fields if f != order_field]
    aggs = [F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in ordered]))).alias("_items"),
            exact_sum(measure).alias("_sum"), F.count(measure).alias("_n")]
    if name_col:
        aggs.append(F.max(name_col).alias(name_col))
    g = items.groupBy(*keys, period).agg(*aggs)
    reordered = F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in item_fields]))
    cols = [*keys, period, reordered.alias("items"), "_sum", "_n"] + ([name_col] if name_col else [])
    return g.select(*cols)


def cumulate_items_backfill(per_period: DataFrame, key, period: str, end: int,
                            cuts: Sequence[float], labels: Sequence[str] = TIER_LABELS,
                            name_col: str | None = None, items_col: str = "items",
                            tier_col: str = "tier", active_col: str = "is_active",
                            current_col: str = "current_period") -> DataFrame:
    """All snapshots of a growing item list from ``period_items`` rows.

    The tier uses the mean of the latest period with items at or before the snapshot;
    the name is the greatest seen up to the snapshot.
    """
    keys = names(key)
    fields = [F.col(period), F.col("items"), F.col("_sum"), F.col("_n")] + ([F.col(name_col)] if name_col else [])
    per_key = per_period.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_all"),
        F.min(period).alias("_first"))
    snaps = per_key.where(F.col("_first") <= F.lit(end)).select(
        *keys, "_all", F.explode(F.sequence(F.col("_first"), F.lit(end))).alias(current_col))
    snaps = snaps.select(*keys, current_col,
                         F.filter("_all", lambda x: x[period] <= F.col(current_col)).alias("_upto"))
    latest = F.element_at(F.col("_upto"), -1)
    out = [*keys]
    if name_col:
        out.append(F.array_max(F.transform("_upto", lambda x: x[name_col])).alias(name_col))
    out += [F.flatten(F.transform("_upto", lambda x: x["items"])).alias(items_col),
            tier_of_mean(latest["_sum"], latest["_n"], cuts, labels).alias(tier_col),
            (latest[period] == F.col(current_col)).alias(active_col),
            F.col(current_col).cast("int").alias(current_col)]
    return snaps.select(*out)


def cumulate_items_step(prev: DataFrame | None, per_period: DataFrame, key, period_value: int,
                        cuts: Sequence[float], labels: Sequence[str] = TIER_LABELS,
                        name_col: str | None = None, items_col: str = "items",
                        tier_col: str = "tier", active_col: str = "is_active",
                        current_col: str = "current_period") -> DataFrame:
    """One period of the growing item list: ``per_period`` holds that period's ``period_items`` rows."""
    keys = names(key)
    c = per_period.withColumn("_c", F.lit(True)).alias("c")
    has_c = F.coalesce(F.col("_c"), F.lit(False))
    empty = empty_like(F.element_at(F.col("c.items"), 1))
    if prev is None:
        j = c
        p_items, p_name, p_tier = empty, F.lit(None).cast("string"), F.lit(None).cast("string")
    else:
        j = prev.alias("p").join(c, keys, "full")
        p_items, p_name, p_tier = (F.coalesce(F.col(f"p.{items_col}"), empty),
                                   F.col(f"p.{name_col}") if name_col else None, F.col(f"p.{tier_col}"))
    out = [*[F.col(k) for k in keys]]
    if name_col:
        out.append(F.greatest(p_name, F.col(f"c.{name_col}")).alias(name_col))
    out += [F.concat(p_items, F.coalesce(F.col("c.items"), empty)).alias(items_col),
            F.when(has_c, tier_of_mean(F.col("c._sum"), F.col("c._n"), cuts, labels)).otherwise(p_tier).alias(tier_col),
            has_c.alias(active_col),
            F.lit(period_value).cast("int").alias(current_col)]
    return j.select(*out)


def lifetime_profile(items: DataFrame, key, period: str, measure: str, item: str,
                     cuts: Sequence[float], as_of: int, labels: Sequence[str] = TIER_LABELS,
                     name_col: str | None = None) -> DataFrame:
    """Tier of the all-time mean and whether any item falls in the as-of period."""
    keys = names(key)
    aggs = []
    if name_col:
        aggs.append(F.max(name_col).alias(name_col))
    aggs += [F.count_distinct(item).alias("item_count"),
             exact_sum(measure).alias("_sum"), F.count(measure).alias("_n"),
             F.bool_or(F.col(period) == F.lit(as_of)).alias("is_active")]
    g = items.groupBy(*keys).agg(*aggs)
    return (g.withColumn("mean", exact_mean(F.col("_sum"), F.col("_n")))
            .withColumn("tier", tier_of_mean(F.col("_sum"), F.col("_n"), cuts, labels))
            .drop("_sum", "_n"))


def assign_surrogate_keys(df: DataFrame, key: str, existing: DataFrame | None = None,
                          sk: str = "sk", buckets: int = 4096) -> DataFrame:
    """Integer surrogate keys for the keys of ``df`` not yet in ``existing``.

    Keys are spread over hash buckets; each bucket is numbered by a window over its own
    rows and offset by the sizes of the buckets before it, so numbering needs no global
    sort and gives the same numbers on a rerun. New numbers start above the largest
    existing one. Returns only the newly issued (key, sk) rows.
    """
    new = df.select(key).where(F.col(key).isNotNull()).distinct()
    base = 0
    if existing is not None:
        new = new.join(existing.select(key), key, "left_anti")
        base = existing.agg(F.coalesce(F.max(sk), F.lit(0))).first()[0]
    new = new.withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = new.groupBy("_b").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    numbered = new.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    # offsets has at most `buckets` rows, so broadcasting it is bounded
    out = numbered.join(F.broadcast(offsets), "_b")
    return out.select(key, (F.lit(base) + F.col("_off") + F.col("_r")).cast("bigint").alias(sk))


def history_snapshot(rows: DataFrame, key, period: str, stats: Sequence[str], as_of: int,
                     history: str = "history") -> DataFrame:
    """The single snapshot at ``as_of``: each key's items up to ``as_of``, ascending by period."""
    keys = names(key)
    src = rows.where(F.col(period) <= F.lit(as_of))
    return src.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(period), *[F.col(s) for s in stats]))).alias(history))


def carry_last(df: DataFrame, key, period: str, col: str, out: str | None = None) -> DataFrame:
    """Fill ``col`` forward within each key: the last non-NULL value at or before each period."""
    w = Window.partitionBy(*names(key)).orderBy(period).rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))
