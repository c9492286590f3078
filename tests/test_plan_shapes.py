"""Physical plan shapes: how many shuffles each operator adds."""

import datetime as dt

from dimforge.operators import cumulative as cum
from dimforge.operators import facts as fa
from dimforge.operators import scd


def _exchanges(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_run_detection_is_one_shuffle(spark):
    df = spark.createDataFrame([("k", p, v) for p, v in enumerate("AABBA", 1)], "k string, p int, v string")
    assert _exchanges(scd.scd2_backfill(df, "k", "p", ["v"], "s", "e")) == 1


def test_bitmask_and_ratio_are_shuffle_free(spark):
    day = dt.date(2023, 3, 31)
    lists = spark.createDataFrame([(1, [day, day - dt.timedelta(days=3)])], "user_id long, dates array<date>")
    assert _exchanges(fa.activity_flags(fa.datelist_to_bits(lists, "dates", day), "datelist_int")) == 0
    hist = spark.createDataFrame([("a", [(1, 0.0), (2, 7.0)])], "k string, h array<struct<p:int,m:float>>")
    assert _exchanges(cum.first_last_ratio(hist, "k", "h", "m", "p")) == 0
