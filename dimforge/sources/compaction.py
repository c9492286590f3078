"""Upkeep of partitioned tables that many small loads have left in many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.writers import partition_value


def create_partitioned(spark: SparkSession, table: str, schema: str, partition_by: str, path: str) -> None:
    """Register an empty Parquet table whose partitions the catalog keeps one by one."""
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({partition_by}) LOCATION '{path}'")


def partition_files(spark: SparkSession, table: str, partition_by: str) -> DataFrame:
    """``partition_by``, ``file`` and ``bytes`` of every data file that readers of the table see."""
    return spark.table(table).groupBy(partition_by, F.col("_metadata.file_path").alias("file")).agg(
        F.max("_metadata.file_size").alias("bytes"))


def merge_small_files(spark: SparkSession, table: str, partition_by: str, path: str, file_bytes: int = 128 << 20) -> list:
    """Merge the files of each partition in which two would fit into one of ``file_bytes``; returns those partitions.

    The merged files are written to the new folder ``path`` while readers go on with the old
    ones. The catalog is then pointed to the new folder, one partition at a time. A run that
    stops midway leaves every partition either old or merged, each whole. The old files stay
    for readers that have already begun, until the table's owner removes them.
    """
    sizes = partition_files(spark, table, partition_by).groupBy(partition_by).agg(
        F.sum("bytes").alias("bytes"), F.slice(F.array_sort(F.collect_list("bytes")), 1, 2).alias("least"))
    small = sizes.where(F.size("least") == 2).where(F.element_at("least", 1) + F.element_at("least", -1) <= file_bytes).select(
        F.col(partition_by).alias("merged"), F.greatest(F.lit(1), F.floor(F.col("bytes") / file_bytes)).alias("files"))
    due = small.collect()  # one row for each partition
    if not due:
        return []
    rows = spark.table(table)
    counts = F.broadcast(spark.createDataFrame(due, small.schema))
    rows = rows.join(counts, rows[partition_by].eqNullSafe(counts["merged"]))
    part = F.pmod(F.xxhash64(*spark.table(table).columns), F.col("files"))
    rows.repartition(partition_by, part).drop("merged", "files").write.partitionBy(partition_by).parquet(path)
    for row in due:
        value = "null" if row.merged is None else f"'{partition_value(row.merged)}'"
        folder = "__HIVE_DEFAULT_PARTITION__" if row.merged is None else partition_value(row.merged)
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition_by} = {value}) SET LOCATION '{path}/{partition_by}={folder}'")
    spark.catalog.refreshTable(table)
    return [row.merged for row in due]
