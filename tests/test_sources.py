"""Readers: CSV with declared or inferred types, binding to a record type, period scans."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimforge.sources.readers import conform_schema, read_csv, read_period


def test_read_csv_declared_inferred_and_text(spark):
    folder = tempfile.mkdtemp(prefix="dimforge-csv-")
    path = os.path.join(folder, "maps.csv")
    # a small lookup file made up for the test, with a missing name
    with open(path, "w") as f:
        f.write("mapid,name,players\nm1,Alpha,8\nm2,,16\n")
    schema = StructType([StructField("mapid", StringType()), StructField("name", StringType()),
                         StructField("players", LongType())])
    declared = read_csv(spark, path, schema)
    assert declared.schema == schema and declared.where(F.col("name").isNull()).count() == 1
    assert dict(read_csv(spark, path, infer=True).dtypes)["players"] == "int"
    assert dict(read_csv(spark, path).dtypes)["players"] == "string"


def test_conform_schema_quarantines_first_missing_field(spark):
    df = spark.createDataFrame([("1", "a", None), (None, None, "x"), ("3", "c", "z")], "id string, b string, c string")
    schema = StructType([StructField("id", LongType()), StructField("b", StringType()), StructField("c", StringType())])
    valid, rejected = conform_schema(df, schema, ["id", "b"])
    assert valid.schema["id"].dataType == LongType()
    assert sorted(r["id"] for r in valid.collect()) == [1, 3]
    assert [r["reason"] for r in rejected.collect()] == ["missing id"]


def test_read_period_single_and_range(spark):
    df = spark.createDataFrame([(p,) for p in range(1, 6)], "p int")
    assert read_period(df, "p", 3).count() == 1
    assert read_period(df, "p", 2, 4).count() == 3
