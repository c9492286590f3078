"""Where jobs keep the tables they write.

Written tables, staging copies and streaming checkpoints live under the folder
the cluster names in ``spark.checkpoint.dir``. On a local session without that
setting a fresh temporary folder is created and registered as the checkpoint
folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Rows go to Python in batches of so many bytes, so that tasks on long texts take no more memory than others.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
#: Joins go through shuffles: nothing that grows with the data is sent through the driver.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
#: Spark filters one side of a join by the keys of the other while it reads it, whatever the tables' sizes.
ID_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
             "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
             "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t"}

#: Folders of the tables that ``store`` wrote in this run, by the frames that read them.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables (the session's checkpoint folder)."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session exposes only its configuration
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimforge-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for a table written by one run of a job."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings for the jobs that run inside the block, and put the old values back after it."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new table and read it back, so that later steps do not compute it again.

    The shuffle files of the write are deleted at its end, which long chains of steps need:
    executors would keep those of every step until Spark collects its garbage.
    """
    path = new_table_path(frame.sparkSession, name)
    with session_settings(frame.sparkSession, SMALL_BATCHES | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        frame.write.parquet(path)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _stored[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the table behind a frame that ``store`` returned, once all that reads it is stored itself."""
    spark = stored.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop(stored))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
