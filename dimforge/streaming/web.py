"""Streaming ingest of web events and running per-host daily counts.

Both jobs read the event files as a stream with the declared schema and write each
micro-batch through ``foreachBatch`` into a table partitioned by event date and by
micro-batch id. Progress is checkpointed; a batch replayed after a restart rewrites
its own ``batch_id`` partitions, so a restart neither loses nor repeats rows. No
watermark is used: late rows, stamped days before rows already seen, are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.web import INGESTED_COLUMNS, WEB_EVENTS_SCHEMA, validated_events
from dimforge.session import new_table_path
from dimforge.sources import writers as w


def _existing(spark: SparkSession, target: str, dates: list, batch_id: int) -> DataFrame | None:
    if not w.written_periods(spark, target, "event_date"):
        return None
    return (spark.read.parquet(target).where(F.col("event_date").isin(dates))
            .where(F.col("batch_id") != F.lit(batch_id)).select(*INGESTED_COLUMNS))


def ingest_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    """Write one micro-batch: rejected rows to the quarantine, new distinct valid rows
    (not already stored by an earlier batch) to their event_date partitions."""
    spark = batch.sparkSession
    valid, rejected = validated_events(batch)
    (rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
    dates = [r[0] for r in valid.select("event_date").distinct().collect()]
    if not dates:
        return
    existing = _existing(spark, target, dates, batch_id)
    new = valid
    if existing is not None:
        a, b = valid.alias("a"), existing.alias("b")
        cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in INGESTED_COLUMNS]
        new = a.join(b, cond, "left_anti").select(*[F.col(f"a.{c}") for c in INGESTED_COLUMNS])
    w.overwrite_partitions(new.withColumn("batch_id", F.lit(batch_id)), target, ["event_date", "batch_id"])


def event_stream(spark: SparkSession, source: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Event files under the folder ``source`` (optionally only names matching ``glob``),
    read as a stream with the declared schema, oldest files first."""
    reader = spark.readStream.schema(WEB_EVENTS_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_files(data_dir: str) -> str:
    """The event table as a stream source: a pattern finds a single file as well as a folder of part files."""
    return f"{data_dir}/web_events.parque[t]"


def stream_ingest_web_events(spark: SparkSession, source: str, target: str, quarantine: str,
                             checkpoint: str, glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> None:
    """Ingest every event file currently under ``source`` and stop (available-now trigger)."""
    query = (event_stream(spark, source, glob, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, i: ingest_batch(df, i, target, quarantine))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*INGESTED_COLUMNS)


def web_events_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the web events into a date-partitioned, validated, repeat-free table."""
    target = new_table_path(spark, "web_events_streamed")
    stream_ingest_web_events(spark, table_files(data_dir), target,
                             new_table_path(spark, "web_events_stream_quarantine"),
                             new_table_path(spark, "web_events_stream_checkpoint"))
    return read_ingested(spark, target)


def count_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Per-batch partial counts per (host, day, user), stored under the batch's id."""
    part = (batch.where(F.col("event_time").isNotNull())
            .groupBy("host", F.to_date("event_time").alias("event_date"), "user_id")
            .agg(F.count("*").alias("hits")).withColumn("batch_id", F.lit(batch_id)))
    w.overwrite_partitions(part, target, ["event_date", "batch_id"])


def stream_host_daily_hits(spark: SparkSession, source: str, target: str, checkpoint: str,
                           glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Count every event file currently under ``source`` into ``target`` and stop."""
    query = (event_stream(spark, source, glob, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, i: count_batch(df, i, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def host_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """The running result: hits summed over batches, distinct non-NULL visitors."""
    return (spark.read.parquet(target).groupBy("host", "event_date")
            .agg(F.sum("hits").cast("bigint").alias("hits"),
                 F.count_distinct("user_id").alias("visitors")))


def host_daily_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host daily hits and visitors maintained from the event stream."""
    target = new_table_path(spark, "host_daily_hits")
    stream_host_daily_hits(spark, table_files(data_dir), target, new_table_path(spark, "host_daily_hits_checkpoint"))
    return host_daily_counts(spark, target)


WEB_EVENTS_STREAM_INGEST_SQL = """
SELECT DISTINCT *, CAST(event_time AS DATE) AS event_date FROM web_events
WHERE url IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
"""

HOST_DAILY_HITS_STREAM_SQL = """
SELECT host, CAST(event_time AS DATE) AS event_date, count(*) AS hits, count(DISTINCT user_id) AS visitors
FROM web_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""
