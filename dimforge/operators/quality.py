"""Data-quality audits: keys, domains, required columns, references, array shapes, gaps.

Constraints a database would enforce become Spark jobs that report offending rows
or counts. Each audit groups once on the checked columns, so work is one shuffle
per table with map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators._cols import names


def check_primary_key(df: DataFrame, key, table_name: str, exact_repeats: bool = False) -> DataFrame:
    """One report row for a declared key.

    ``rows`` all rows; ``null_key_rows`` rows with any key column NULL;
    ``duplicate_keys`` distinct non-NULL keys on more than one row; ``surplus_rows``
    rows with a non-NULL key minus distinct non-NULL keys; with ``exact_repeats``
    also ``exact_repeat_rows``, rows minus distinct whole rows.
    """
    keys = names(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn("_null", any_null)
    report = per_key.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_key_rows"),
        F.count(F.when(~F.col("_null") & (F.col("_n") > 1), 1)).alias("duplicate_keys"),
        (F.sum(F.when(~F.col("_null"), F.col("_n")).otherwise(0))
         - F.count(F.when(~F.col("_null"), 1))).alias("surplus_rows"))
    report = report.select(F.lit(table_name).alias("table_name"),
                           *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ["rows", "null_key_rows", "duplicate_keys", "surplus_rows"]])
    if exact_repeats:
        distinct_rows = df.distinct().agg(F.count("*").alias("_d"))
        report = (report.join(distinct_rows.withColumn("table_name", F.lit(table_name)), "table_name")
                  .withColumn("exact_repeat_rows", (F.col("rows") - F.col("_d")).cast("bigint"))
                  .drop("_d", "surplus_rows"))
    return report


def check_enum(df: DataFrame, col: str, values: Iterable[str], table_name: str) -> DataFrame:
    """Values outside a declared domain with their row counts; NULL is not a violation."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(F.col(col).cast("string").alias("value")).agg(F.count("*").alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                    "value", "rows"))


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """NULL count per required column in one pass, one row per column."""
    agg = df.agg(F.count("*").alias("rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"_n{i}").cast("bigint").alias("null_rows"))
                                for i, c in enumerate(cols)]))
    return (agg.select(F.col("rows").cast("bigint").alias("rows"), stack.alias("_c"))
            .select(F.lit(table_name).alias("table_name"), "_c.column_name", "_c.null_rows", "rows"))


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      child_name: str, parent_name: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, and the distinct such values.

    The child is reduced to (value, rows) before the anti join, so a hot reference
    value is one row however many children carry it.
    """
    values = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_v")).agg(F.count("*").alias("_n")))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    orphans = values.join(parents, "_v", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count("*").cast("bigint").alias("orphan_values")).select(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
        "orphan_rows", "orphan_values")


def missing_periods(periods: DataFrame, period: str, source: str, start, end, step=None,
                    as_text=None) -> DataFrame:
    """Periods in ``[start, end]`` with no row in a source.

    ``periods`` is any DataFrame with a ``period`` column; the calendar comes from
    ``sequence`` and is anti-joined to the distinct present periods.
    """
    seq = (F.sequence(F.lit(start), F.lit(end)) if step is None
           else F.sequence(F.lit(start), F.lit(end), step))
    spark = periods.sparkSession
    calendar = spark.range(1).select(F.explode(seq).alias(period))
    present = periods.select(period).where(F.col(period).isNotNull()).distinct()
    missing = calendar.join(present, period, "left_anti")
    text = as_text(F.col(period)) if as_text else F.col(period).cast("string")
    return missing.select(F.lit(source).alias("source"), text.alias("period"))


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enum_report(checks: Mapping[tuple[str, str], tuple[DataFrame, Iterable[str]]]) -> DataFrame:
    """Union of ``check_enum`` over several (table, column) domains."""
    return union_reports([check_enum(df, col, values, t) for (t, col), (df, values) in checks.items()])
