"""Sinks: whole-table, per-period, upsert, bucketed and sorted writes.

Period loads are idempotent: a period is written into its own partition folder
with Spark's overwrite mode, so a rerun replaces that period and no other, and an
empty result leaves the period empty instead of keeping stale rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.operators.facts import dedup_by_key
from dimforge.session import session_settings


def partition_value(value) -> str:
    """Text of a partition value as it appears in a folder name."""
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()[:10]
    return str(value)


def partition_path(root: str, period_col: str, value) -> str:
    return f"{root.rstrip('/')}/{period_col}={partition_value(value)}"


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The rebalance hint lets adaptive execution size the output: small partitions are
    merged and a partition value holding a large share of rows is split over several
    tasks, so each folder gets few files without one task writing a hot value alone.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table."""
    writer = _rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create the table if needed and append rows."""
    writer = _rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    (_rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def overwrite_period(df: DataFrame, root: str, period_col: str, value) -> None:
    """Replace one period's partition with ``df``'s rows of that period.

    Rows of other periods in ``df`` are ignored; an empty result clears the period.
    """
    rows = df.where(F.col(period_col) == F.lit(value)).drop(period_col)
    rows.write.mode("overwrite").parquet(partition_path(root, period_col, value))


def overwrite_keyed_period(df: DataFrame, root: str, period_col: str, value, key: str, buckets: int) -> str | None:
    """Replace one period's partition by files bucketed on ``key``, so that a join on it does not shuffle them.

    Returns the name of a table over the partition, which alone knows of the buckets; other
    readers see plain files. Dropping it leaves them. An empty period has no such table.
    """
    spark, table, path = df.sparkSession, f"period_{uuid4().hex}", partition_path(root, period_col, value)
    rows = df.where(F.col(period_col) == F.lit(value)).drop(period_col)
    rows.write.mode("overwrite").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    if spark.table(table).inputFiles():
        return table
    # bucketed writes leave no file for no rows, and so no schema
    spark.sql(f"DROP TABLE {table}")
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(path)
    return None


def read_written(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read back a written table, partition columns included."""
    df = spark.read.parquet(root)
    return df.select(*columns) if columns else df


def read_partition(spark: SparkSession, root: str, period_col: str, value,
                   schema: StructType | None = None) -> DataFrame:
    """One partition of a written table, with its period column restored.

    With ``schema`` (the data columns) the files' schema is not inferred again.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(partition_path(root, period_col, value)).withColumn(period_col, F.lit(value))


def table_exists(spark: SparkSession, root: str) -> bool:
    """Whether a written table can be read at ``root``."""
    try:
        return bool(spark.read.parquet(root).columns)
    except AnalysisException:
        return False


def written_periods(spark: SparkSession, root: str, period_col: str) -> set[str]:
    """Partition values present under ``root``, as folder text; empty when none."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except Exception as err:  # the table does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return set()
        raise
    marker = f"/{period_col}="
    found = set()
    for f in files:
        if marker in f:
            found.add(unquote(f.split(marker, 1)[1].split("/", 1)[0]))
    return found


def run_period_steps(spark: SparkSession, root: str, period_col: str, periods: Sequence,
                     step: Callable[[DataFrame | None, object], DataFrame],
                     chain: Callable[[object, object], bool] | None = None,
                     resume: bool = True, before=None, key: str | None = None, buckets: int = 1) -> None:
    """Build one snapshot per period from the previous snapshot and write each as a partition.

    ``step(prev, period)`` returns the snapshot of ``period``; ``prev`` is the stored
    snapshot of the previous period, or None for the first period (or where ``chain``
    says the two periods are not linked, e.g. across a month boundary). Each snapshot is
    read back from storage, so lineage never grows across steps.

    With ``resume`` (the default) periods already written are skipped, so after a stop
    the run continues at the first period without a partition. With ``resume=False``
    every given period is rebuilt and replaced, which reruns one period or replays a
    range after late data; ``before`` names the stored period that precedes the first.
    A missing snapshot of a preceding period is an error, so history is never begun anew.

    With ``key``, snapshots are stored in ``buckets`` by it, so that a step which joins the
    previous one on ``key`` shuffles the period's new rows only.
    """
    periods = list(periods)
    done = written_periods(spark, root, period_col)
    start = 0
    if resume:
        while start < len(periods) and partition_value(periods[start]) in done:
            start += 1
    # when continuing from stored snapshots the table gives the schema, which an empty one cannot
    schema = (spark.read.parquet(root).drop(period_col).schema
              if done and (start > 0 or before is not None) else None)
    available = set(done)
    table = None
    for i in range(start, len(periods)):
        period = periods[i]
        prior = periods[i - 1] if i > 0 else before
        linked = prior is not None and (chain is None or chain(prior, period))
        prev = None
        if linked:
            if partition_value(prior) not in available:
                raise ValueError(f"{root} has no snapshot of {period_col}={prior}, which {period} builds on")
            prev = (spark.table(table).withColumn(period_col, F.lit(prior)) if table else
                    read_partition(spark, root, period_col, prior, schema))
        snapshot = step(prev, period).withColumn(period_col, F.lit(period))
        if key:
            with session_settings(spark, {"spark.sql.shuffle.partitions": str(buckets)}):
                new = overwrite_keyed_period(snapshot, root, period_col, period, key, buckets)
            if table:
                spark.sql(f"DROP TABLE {table}")
            table = new
        else:
            overwrite_period(snapshot, root, period_col, period)
        available.add(partition_value(period))
        schema = snapshot.drop(period_col).schema
    if table:
        spark.sql(f"DROP TABLE {table}")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the Parquet data files under ``path``."""
    return int(table_file_stats(spark, path, "t").first()["total_bytes"])


def upsert_partitions(spark: SparkSession, target: str, updates: DataFrame, key: Sequence[str],
                      period_col: str, staging: str) -> None:
    """Insert new keys and replace the rows of existing keys, rewriting only touched periods.

    The touched partitions are merged into a staging copy first and then swapped in,
    because a partition cannot be overwritten while it is being read. A key that is more than
    once in ``updates`` takes its greatest row.
    """
    cols = updates.columns
    updates = dedup_by_key(updates, key, drop_null_keys=False).select(*cols)
    touched = [r[0] for r in updates.select(period_col).distinct().collect()]
    current = spark.read.parquet(target).where(F.col(period_col).isin(touched)).select(*cols)
    kept = current.join(updates.select(*key), list(key), "left_anti")
    merged = kept.unionByName(updates)
    overwrite_partitions(merged, staging, [period_col])
    staged = spark.read.parquet(staging).where(F.col(period_col).isin(touched)).select(*cols)
    overwrite_partitions(staged, target, [period_col])


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int = 16,
                   partition_by: Sequence[str] = ()) -> None:
    """Hash-bucket a table on ``key`` so later joins on ``key`` need no shuffle.

    Bucketing is recorded in the session catalog, so the table is registered by name
    (external, stored at ``path``). Rows are clustered by bucket before writing, which
    gives one file per bucket and partition.
    """
    writer = (df.repartition(buckets, key).write.mode("overwrite")
              .bucketBy(buckets, key).sortBy(key).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_sorted(df: DataFrame, path: str, by: Sequence[str], num_files: int | None = None,
                 partition_by: Sequence[str] = ()) -> None:
    """Cluster rows by ``by`` and sort them inside each file so repeated values compress.

    Ranges end in a hash of the row, so rows that share all of ``by`` are split over
    several files instead of filling one task, while each file stays ordered by ``by``.
    """
    n = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[name for name, kind in df.dtypes if "map<" not in kind])
    laid = df.repartitionByRange(n, *by, spread).sortWithinPartitions(*by)
    writer = laid.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_interleaved(df: DataFrame, path: str, by: Sequence[str], num_files: int, bits: int = 4) -> None:
    """Store rows so that a lookup by any one of ``by`` can skip most files.

    Each column's values are cut into 2**bits ranges of about equal rows, and the bits of the
    range numbers are interleaved (a Z-order curve), so that each file covers a narrow range of
    every column. A value that fills many rows takes a stretch of the curve that the other
    columns divide further. Rows with equal keys are split over files by a hash.
    """
    cuts = [k / (1 << bits) for k in range(1, 1 << bits)]
    order = [F.col(c).cast("date").cast("timestamp").cast("long") if kind == "date" else F.col(c) for c, kind in df.select(*by).dtypes]
    found = df.agg(*[F.percentile_approx(c, cuts).alias(str(i)) for i, c in enumerate(order)]).first()
    curve = F.lit(0).cast("long")
    for i, value in enumerate(order):
        place = sum([F.coalesce((value >= cut).cast("long"), F.lit(0)) for cut in found[i] or []], F.lit(0).cast("long"))
        for bit in range(bits):
            curve = curve.bitwiseOR(F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), bit * len(by) + i))
    spread = F.xxhash64(*[name for name, kind in df.dtypes if "map<" not in kind])
    df.repartitionByRange(num_files, curve, spread).sortWithinPartitions(*by).write.mode("overwrite").parquet(path)


def lookup_shares(spark: SparkSession, path: str, by: Sequence[str], layout: str) -> DataFrame:
    """For each column of ``by``: the share of data files whose value range holds a looked-up value, averaged over its values."""
    rows = spark.read.parquet(path)
    bounds = [f(c).alias(f"{name}_{i}") for i, c in enumerate(by) for name, f in (("low", F.min), ("high", F.max))]
    files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"), *bounds)
    # one row for each file, as in the files' own footers
    ranges = files.agg(F.sum("rows").alias("rows"), F.count("*").alias("num_files"), *[
        F.collect_list(F.struct(F.col(f"low_{i}").alias("low"), F.col(f"high_{i}").alias("high"))).alias(f"ranges_{i}") for i in range(len(by))])
    reports = []
    for i, c in enumerate(by):
        values = rows.where(F.col(c).isNotNull()).select(F.col(c).alias("value")).distinct()
        read = F.size(F.filter(f"ranges_{i}", lambda r: (r.low <= F.col("value")) & (F.col("value") <= r.high)))
        share = values.join(F.broadcast(ranges.select(f"ranges_{i}", "num_files"))).agg(
            F.count("*").alias("distinct_values"), F.avg(read / F.col("num_files")).alias("read_share"))
        reports.append(ranges.join(share).select(
            F.lit(layout).alias("layout"), F.lit(c).alias("lookup_column"), F.coalesce("rows", F.lit(0)).alias("rows"),
            "distinct_values", "num_files", "read_share"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def write_csv(df: DataFrame, path: str, file_rows: int = 500_000) -> None:
    """Write CSV files with a header row from which ``readers.read_csv`` gives back every value exactly.

    NULL is an empty field and empty text a quoted one; a quote is doubled, and backslashes,
    outer spaces and line breaks stand as they are. Times keep their microseconds. Files have
    ``file_rows`` rows at most: one with line breaks in its values can only be read by one task.
    """
    (df.write.mode("overwrite").option("header", "true").option("maxRecordsPerFile", file_rows).option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("lineSep", "\n")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def table_file_stats(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Number and total bytes of the Parquet data files under ``path``.

    A distributed file listing: only file lengths are read, never file contents;
    marker and metadata files are excluded.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    return files.agg(F.count("*").alias("num_files"),
                     F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes")
                     ).select(F.lit(table_name).alias("table_name"), "num_files", "total_bytes")


def compare_layouts(spark: SparkSession, df: DataFrame, candidates: dict, root: str,
                    num_files: int | None = None, file_bytes: int = 128 << 20, file_rows: int = 1_000_000) -> DataFrame:
    """Write the same rows once per candidate sort order and report each layout's size.

    The rows are computed once, into ``root``/input, and laid out from there. Each layout
    has ``num_files`` files, or as many as hold about ``file_bytes`` and ``file_rows`` each
    at most: stored rows can be far smaller than those that a task sorts.

    ``candidates`` maps a label to a list of sort columns, or None for the rows as
    they are (in the same number of files, or fewer). One row per label: rows read
    back, data files and their total bytes.
    """
    staged = f"{root.rstrip('/')}/input"
    df.write.mode("overwrite").parquet(staged)
    df = spark.read.schema(df.schema).parquet(staged)
    n = num_files or max(1, -(-stored_bytes(spark, staged) // file_bytes), -(-df.count() // file_rows))
    reports = []
    for label, order in candidates.items():
        path = f"{root.rstrip('/')}/{label}"
        if order:
            write_sorted(df, path, order, n)
        else:
            df.coalesce(n).write.mode("overwrite").parquet(path)
        stats = table_file_stats(spark, path, label).withColumnRenamed("table_name", "layout")
        rows = spark.read.parquet(path).agg(F.count("*").cast("bigint").alias("rows")).withColumn(
            "layout", F.lit(label))
        reports.append(rows.join(stats, "layout").select("layout", "rows", "num_files", "total_bytes"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def write_partitioned(df: DataFrame, path: str, col: str, grain: str | None = None,
                      mode: str = "overwrite") -> None:
    """Partition a table by a column, or by the year or month of a date column.

    The derived partition column is named ``<col>_<grain>``.
    """
    part = col
    if grain == "year":
        part = f"{col}_year"
        df = df.withColumn(part, F.year(col))
    elif grain == "month":
        part = f"{col}_month"
        df = df.withColumn(part, F.trunc(F.col(col).cast("date"), "month"))
    writer = _rebalanced(df, [part]).write.mode(mode).partitionBy(part)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
