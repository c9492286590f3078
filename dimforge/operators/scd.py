"""Slowly changing dimensions.

Type 2 history comes in two forms. The period form has inclusive integer
``start``/``end`` periods and is re-issued per as-of period; the dated form has a
half-open ``[start_date, end_date)`` range whose current row ends in NULL. Changes
are detected with null-safe equality, so NULL is an ordinary value and never
splits or merges runs by accident. Types 0, 1 and 3 keep the first value, the latest
value, or both side by side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators._cols import names, same


def _by_key(key, period: str):
    return Window.partitionBy(*names(key)).orderBy(period)


def change_flags(snap: DataFrame, key, period: str, tracked: Sequence[str],
                 changed_col: str = "changed") -> DataFrame:
    """Previous value and a 0/1 change flag per tracked column, plus a combined flag.

    Only rows present count as neighbours, so a gap between periods is skipped. A
    key's first row has NULL previous values and flags 0.
    """
    w = _by_key(key, period)
    first = F.row_number().over(w) == 1
    cols = {}
    flags = []
    for c in tracked:
        prev = F.lag(c).over(w)
        cols[f"previous_{c}"] = prev
        flag = F.when(first | F.col(c).eqNullSafe(prev), F.lit(0)).otherwise(F.lit(1))
        cols[f"{c}_changed"] = flag
        flags.append(flag)
    cols[changed_col] = F.greatest(*flags) if len(flags) > 1 else flags[0]
    return snap.withColumns(cols)


def streak_ids(snap: DataFrame, key, period: str, tracked: Sequence[str], base: int = 1,
               streak_col: str = "streak_id") -> DataFrame:
    """Number runs of equal tracked values within each key, from ``base``.

    A run grows by one at every row whose values differ (null-safely) from the
    previous present row.
    """
    w = _by_key(key, period)
    prev_same = same([F.col(c) for c in tracked], [F.lag(c).over(w) for c in tracked])
    flag = F.when((F.row_number().over(w) == 1) | prev_same, F.lit(0)).otherwise(F.lit(1))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (snap.withColumn("_flag", flag)
            .withColumn(streak_col, (F.lit(base) + F.sum("_flag").over(running)).cast("int"))
            .drop("_flag"))


def scd2_backfill(snap: DataFrame, key, period: str, tracked: Sequence[str],
                  start_col: str = "start_period", end_col: str = "end_period") -> DataFrame:
    """One row per run of equal tracked values with inclusive first and last period.

    A, B, A gives three rows; a missing period does not break a run. The run number
    and the final aggregate share the key's partitioning, so this is one shuffle.
    """
    keys = names(key)
    streaks = streak_ids(snap, keys, period, tracked, streak_col="_streak")
    return (streaks.groupBy(*keys, "_streak", *tracked)
            .agg(F.min(period).cast("int").alias(start_col), F.max(period).cast("int").alias(end_col))
            .select(*keys, *tracked, start_col, end_col))


def scd2_snapshot(snap: DataFrame, key, period: str, tracked: Sequence[str], as_of: int,
                  start_col: str = "start_period", end_col: str = "end_period",
                  current_col: str = "current_period") -> DataFrame:
    """Type 2 history cut at ``as_of`` and stamped with it."""
    hist = scd2_backfill(snap.where(F.col(period) <= F.lit(as_of)), key, period, tracked,
                         start_col, end_col)
    return hist.withColumn(current_col, F.lit(as_of).cast("int"))


def scd2_increment(scd: DataFrame, cur: DataFrame, key, tracked: Sequence[str], period_value: int,
                   start_col: str = "start_period", end_col: str = "end_period",
                   current_col: str = "current_period") -> DataFrame:
    """Advance a period-form history by one period.

    Closed rows pass through. An open row (ending at the previous period) whose values
    equal the new period's is extended; if they differ the old row stays closed and a
    one-period row is added. New keys get a one-period row; a key missing from ``cur``
    keeps its row unextended. One full join of the open rows with ``cur``.
    """
    keys = names(key)
    p = period_value
    closed = scd.where(F.col(end_col) != F.lit(p - 1)).select(*keys, *tracked, start_col, end_col)
    open_rows = scd.where(F.col(end_col) == F.lit(p - 1)).withColumn("_o", F.lit(True)).alias("o")
    c = cur.select(*keys, *tracked).withColumn("_c", F.lit(True)).alias("c")
    j = open_rows.join(c, keys, "full")
    has_o, has_c = F.col("_o").isNotNull(), F.col("_c").isNotNull()
    equal = same([F.col(f"o.{t}") for t in tracked], [F.col(f"c.{t}") for t in tracked])

    def versioned(src, start, end):
        s = start if hasattr(start, "alias") else F.lit(start)
        e = end if hasattr(end, "alias") else F.lit(end)
        return F.struct(*[F.col(f"{src}.{t}").alias(t) for t in tracked],
                        s.cast("int").alias(start_col), e.cast("int").alias(end_col))

    old_kept = versioned("o", F.col(f"o.{start_col}"), F.col(f"o.{end_col}"))
    old_extended = versioned("o", F.col(f"o.{start_col}"), p)
    new_row = versioned("c", p, p)
    rows = (F.when(has_o & has_c & equal, F.array(old_extended))
            .when(has_o & has_c, F.array(old_kept, new_row))
            .when(has_o, F.array(old_kept))
            .otherwise(F.array(new_row)))
    advanced = j.select(*keys, F.inline(rows))
    return (closed.unionByName(advanced)
            .withColumn(current_col, F.lit(p).cast("int")))


def snapshot_compare(prev: DataFrame, cur: DataFrame, key, tracked: Sequence[str],
                     label_col: str = "change_type") -> DataFrame:
    """Old and new values side by side for every key of ``cur``, labelled new, changed or unchanged."""
    keys = names(key)
    p = prev.select(*keys, *[F.col(t).alias(f"old_{t}") for t in tracked]).withColumn("_p", F.lit(True))
    c = cur.select(*keys, *[F.col(t).alias(f"new_{t}") for t in tracked])
    j = c.join(p, keys, "left")
    equal = same([F.col(f"old_{t}") for t in tracked], [F.col(f"new_{t}") for t in tracked])
    label = (F.when(F.col("_p").isNull(), F.lit("new"))
             .when(equal, F.lit("unchanged")).otherwise(F.lit("changed")))
    cols = [*keys]
    for t in tracked:
        cols += [f"old_{t}", f"new_{t}"]
    return j.select(*cols, label.alias(label_col))


def scd2_open(dim: DataFrame, as_of_date, start_col: str = "start_date",
              end_col: str = "end_date") -> DataFrame:
    """Initial dated load: every row opens at ``as_of_date`` with an open (NULL) end."""
    return dim.withColumns({start_col: F.lit(as_of_date).cast("date"),
                            end_col: F.lit(None).cast("date")})


def scd2_close_and_insert(scd: DataFrame, dim: DataFrame, key, tracked: Sequence[str],
                          as_of_date, only_changed: bool = True, start_col: str = "start_date",
                          end_col: str = "end_date") -> DataFrame:
    """Dated type 2 step: close the open row of keys whose values changed and open a new row.

    Unchanged keys keep their open row (unless ``only_changed=False``); keys missing
    from ``dim`` stay as they are; new keys open a row. An open row that started on
    ``as_of_date`` itself is replaced rather than closed, so rerunning a day replaces
    that day's versions instead of adding zero-length ones. If the new values are those of
    the version closed on that day, that version is opened again.
    """
    keys = names(key)
    d = F.lit(as_of_date).cast("date")
    closed = scd.where(F.col(end_col) != d).select(*keys, *tracked, start_col, end_col)
    today = scd.where(F.col(end_col) == d).withColumn("_p", F.lit(True)).alias("p")
    open_rows = scd.where(F.col(end_col).isNull()).withColumn("_o", F.lit(True)).alias("o")
    c = dim.select(*keys, *tracked).withColumn("_c", F.lit(True)).alias("c")
    j = open_rows.join(c, keys, "full").join(today, keys, "full")
    has_p = F.col("_p").isNotNull()
    has_o, has_c = F.col("_o").isNotNull(), F.col("_c").isNotNull()
    equal = same([F.col(f"o.{t}") for t in tracked], [F.col(f"c.{t}") for t in tracked])
    if not only_changed:
        equal = F.lit(False)

    def version(src, start, end):
        return F.struct(*[F.col(f"{src}.{t}").alias(t) for t in tracked],
                        start.cast("date").alias(start_col), end.cast("date").alias(end_col))

    null_date = F.lit(None).cast("date")
    keep_open = version("o", F.col(f"o.{start_col}"), null_date)
    close_old = version("o", F.col(f"o.{start_col}"), d)
    open_new = version("c", d, null_date)
    same_day = F.col(f"o.{start_col}") == d
    rows = (F.when(has_o & has_c & equal, F.array(keep_open))
            .when(has_o & has_c & same_day, F.array(open_new))
            .when(has_o & has_c, F.array(close_old, open_new))
            .when(has_o, F.array(keep_open))
            .when(has_c, F.array(open_new)).otherwise(F.array()))
    back = has_p & has_c & same([F.col(f"p.{t}") for t in tracked], [F.col(f"c.{t}") for t in tracked]) & (~has_o | same_day)
    rows = (F.when(back, F.array(version("p", F.col(f"p.{start_col}"), null_date)))
            .when(has_p, F.concat(F.array(version("p", F.col(f"p.{start_col}"), d)), rows)).otherwise(rows))
    return closed.unionByName(j.select(*keys, F.inline(rows)))


def scd2_mark_current(scd: DataFrame, end_col: str = "end_date", open_end=None,
                      current_col: str = "is_current") -> DataFrame:
    """Flag the current row and show the open end as NULL or as a far-future date."""
    out = scd.withColumn(current_col, F.col(end_col).isNull())
    if open_end is not None:
        out = out.withColumn(end_col, F.coalesce(F.col(end_col), F.lit(open_end).cast("date")))
    return out


def scd2_as_of(scd: DataFrame, at, start_col: str, end_col: str,
               half_open: bool = False) -> DataFrame:
    """The version valid at ``at``: inclusive ``[start, end]`` for the period form,
    half-open ``[start, end)`` with an open NULL end for the dated form."""
    a = F.lit(at)
    if half_open:
        cond = (F.col(start_col) <= a) & (F.col(end_col).isNull() | (a < F.col(end_col)))
    else:
        cond = (F.col(start_col) <= a) & (a <= F.col(end_col))
    return scd.where(cond)


def scd2_as_of_join(scd: DataFrame, lookups: DataFrame, key, at_col: str, start_col: str,
                    end_col: str, half_open: bool = False) -> DataFrame:
    """Point-in-time join: the version valid at each lookup's time, by key equi-join
    with a range condition (no cross product)."""
    keys = names(key)
    lk = lookups.alias("l")
    v = scd.alias("v")
    cond = [F.col(f"l.{k}") == F.col(f"v.{k}") for k in keys]
    at = F.col(f"l.{at_col}")
    cond.append(F.col(f"v.{start_col}") <= at)
    cond.append((F.col(f"v.{end_col}").isNull() | (at < F.col(f"v.{end_col}"))) if half_open
                else (at <= F.col(f"v.{end_col}")))
    return lk.join(v, cond, "left").select("l.*", *[F.col(f"v.{c}") for c in scd.columns if c not in keys])


def _per_period_max(snap: DataFrame, key, period: str, cols: Sequence[str], pick: str) -> DataFrame:
    """Values of each column in the first (``pick="first"``) or latest period of each key.

    When that period has several rows each column takes its maximum there, NULLs
    ignored. One aggregation: ``max(struct(±period, value))`` picks the wanted period
    and, within it, the greatest value (NULL sorts lowest).
    """
    keys = names(key)
    signed = -F.col(period) if pick == "first" else F.col(period)
    aggs = [F.max(F.struct(signed.alias("p"), F.col(c).alias("v"))).alias(f"_{c}") for c in cols]
    extreme = F.min(period) if pick == "first" else F.max(period)
    g = snap.groupBy(*keys).agg(extreme.alias("_period"), *aggs)
    return g.select(*keys, "_period", *[F.col(f"_{c}.v").alias(c) for c in cols])


def scd0_original(snap: DataFrame, key, period: str, cols: Sequence[str],
                  period_out: str = "first_period") -> DataFrame:
    """Type 0: each key's values as first recorded."""
    return _per_period_max(snap, key, period, cols, "first").withColumnRenamed("_period", period_out)


def scd1_latest(snap: DataFrame, key, period: str, cols: Sequence[str],
                period_out: str = "latest_period") -> DataFrame:
    """Type 1: each key's values as most recently recorded (earlier periods are not consulted)."""
    return _per_period_max(snap, key, period, cols, "latest").withColumnRenamed("_period", period_out)


def scd3_original_current(snap: DataFrame, key, period: str, col: str) -> DataFrame:
    """Type 3: the original and the current value of ``col`` in one row, from one aggregation."""
    keys = names(key)
    first = F.max(F.struct((-F.col(period)).alias("p"), F.col(col).alias("v")))
    last = F.max(F.struct(F.col(period).alias("p"), F.col(col).alias("v")))
    g = snap.groupBy(*keys).agg(F.min(period).alias("first_period"), first.alias("_f"),
                                F.max(period).alias("latest_period"), last.alias("_l"))
    return g.select(*keys, "first_period", F.col("_f.v").alias(f"original_{col}"),
                    "latest_period", F.col("_l.v").alias(f"current_{col}"))


def periodic_snapshot(changes: DataFrame, key, period: str, col: str, end: int,
                      observed_col: str = "observed") -> DataFrame:
    """State of ``col`` at every period from a key's first appearance to ``end``.

    A period with several rows takes the maximum; the last non-NULL value is carried
    forward through periods without one.
    """
    from dimforge.operators.cumulative import entity_period_spine
    keys = names(key)
    per_period = changes.groupBy(*keys, period).agg(F.max(col).alias("_v"))
    spine = entity_period_spine(changes, keys, period, end, "_first", observed_col)
    j = spine.join(per_period, [*keys, period], "left")
    w = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(*keys, period, F.last("_v", ignorenulls=True).over(w).alias(col), observed_col)


def calendar_snapshot(changes: DataFrame, key, date_col: str, sums: Sequence[str], end: _dt.date, grain: str = "month",
                      last_col: str = "last_date", seen_col: str = "seen") -> DataFrame:
    """Running totals of each key as they stood at every day, month or year end (``grain``).

    Periods run from the key's first to that of ``end``; ``period_end`` is the last calendar day
    of each. Totals are carried through periods without rows, where ``seen_col`` is false.
    ``last_col`` is the latest date so far. Rows are summed to one per key and period before
    they are ordered, and the periods between them are filled in without a join.
    """
    keys, one = names(key), F.expr(f"interval 1 {grain}")
    period = lambda c: F.date_trunc(grain, c).cast("date")
    per_period = changes.where(F.col(date_col).isNotNull()).groupBy(*keys, period(F.col(date_col)).alias("_start")).agg(
        *[F.sum(s).alias(s) for s in sums], F.max(date_col).alias(last_col))
    ordered = Window.partitionBy(*keys).orderBy("_start")
    to_date = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce((F.lead("_start").over(ordered) - one).cast("date"), period(F.lit(end)))
    totals = per_period.select(*keys, *[F.sum(s).over(to_date).alias(s) for s in sums], last_col, "_start", until.alias("_until"))
    filled = totals.withColumn("_period", F.explode(F.sequence("_start", "_until", one)))
    return filled.select(*keys, F.date_sub((F.col("_period") + one).cast("date"), 1).alias("period_end"), *sums, last_col,
                         (F.col("_period") == F.col("_start")).alias(seen_col))
