"""Reading source tables.

Every raw table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers stay
lazy so that Catalyst pushes filters and column selections into the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one raw table; with ``schema`` the declared types are used, not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer: bool = False) -> DataFrame:
    """CSV with a header row: declared types, inferred types, or all strings.

    An empty field is NULL and a quoted empty one is empty text; a doubled quote stands for
    one, and quoted line breaks, backslashes and outer spaces stay.
    """
    empty = uuid.uuid4().hex  # Spark would read both kinds of empty field as NULL
    reader = (spark.read.option("header", "true").option("multiLine", "true").option("lineSep", "\n").option("escape", '"')
              .option("emptyValue", empty).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[F.when(F.col(f"`{c}`") == empty, "").otherwise(F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`")
                       for c, kind in df.dtypes])


def read_period(df: DataFrame, period_col: str, start, end=None) -> DataFrame:
    """One period (``end`` omitted) or the inclusive range ``[start, end]`` of a table.

    On a table partitioned by ``period_col`` this is a partition-pruned scan.
    """
    if end is None:
        return df.where(F.col(period_col) == F.lit(start))
    return df.where(F.col(period_col).between(F.lit(start), F.lit(end)))


def conform_schema(df: DataFrame, schema: StructType,
                   required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Bind a source to a record type by column name.

    Returns ``(valid, rejected)``: every column cast to its declared type, and the
    rows that lack a required field with a ``reason`` naming the first one missing.
    """
    bound = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    reason = F.lit(None).cast("string")
    for name in reversed(list(required)):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing {name}")).otherwise(reason)
    tagged = bound.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected
