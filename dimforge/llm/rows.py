"""Rows carried beside helper columns, whatever the caller's columns are called."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed_rows(df: DataFrame, results: list[str], without: tuple[str, ...] = (), **added: Column) -> DataFrame:
    """Each row of ``df`` as one struct ``row``, beside the ``added`` columns.

    Columns named in ``without``, or like one of the ``results`` that ``unpacked_rows`` will
    add, are left out. Names are compared as Spark does, without regard to case.
    """
    gone = {name.lower() for name in (*results, *without)}
    kept = [F.col(f"`{name}`") for name in df.columns if name.lower() not in gone]
    return df.select(F.struct(*kept, F.lit(0).alias(results[0])).alias("row"), *[c.alias(name) for name, c in added.items()])


def unpacked_rows(df: DataFrame, results: list[str]) -> DataFrame:
    """The rows that ``packed_rows`` packed, with the columns ``results`` of ``df`` after them."""
    row = F.col("row")
    for name in results:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that a task holds few of them as Python objects."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)
