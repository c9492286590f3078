"""Edge cases of date lists, bitmasks, monthly arrays, pair edges and rollups."""

import datetime as dt

from pyspark.sql import functions as F

from dimforge.operators import enrich as en
from dimforge.operators import facts as fa
from dimforge.operators import graph as gr

AS_OF = dt.date(2023, 3, 31)


def _bits(spark, ages, include_today=True):
    dates = [AS_OF - dt.timedelta(days=a) for a in ages]
    df = spark.createDataFrame([(1, dates)], "user_id long, dates array<date>")
    return fa.datelist_to_bits(df, "dates", AS_OF, include_today).first()["datelist_int"]


def test_bit_positions(spark):
    assert [_bits(spark, [a]) for a in (0, 1, 31, 32)] == [0x80000000, 0x40000000, 1, 0]
    assert [_bits(spark, [a], include_today=False) for a in (0, 1, 31, 32)] == [0, 0x80000000, 2, 0]


def test_activity_flags(spark):
    bits = _bits(spark, [0, 6, 7, 13, 14])
    r = fa.activity_flags(spark.createDataFrame([(bits,)], "b long"), "b").first()
    assert (r["l32"], r["l7"], r["weekly_active_previous_week"]) == (5, 2, True)
    assert r["monthly_active"] and r["weekly_active"]


def test_month_arrays_null_and_zero_idle_days(spark):
    hits = spark.createDataFrame([(7, 2)], "user_id long, hits long")
    none = spark.createDataFrame([], "user_id long, hits long")
    d3, d4 = dt.date(2023, 1, 3), dt.date(2023, 1, 4)
    s3 = fa.month_array_step(None, hits, "user_id", d3)
    s3 = s3.sparkSession.createDataFrame(s3.collect(), s3.schema)
    s4 = fa.month_array_step(s3, none, "user_id", d4).first()
    assert s4["hit_array"] == [None, None, 2, None] and s4["first_found_date"] == d3
    m3 = fa.metric_array_upsert(None, hits.withColumnRenamed("hits", "value"), "user_id", d3, "site_hits")
    m3 = spark.createDataFrame(m3.collect(), m3.schema)
    m4 = fa.metric_array_upsert(m3, none.withColumnRenamed("hits", "value"), "user_id", d4, "site_hits")
    m4 = spark.createDataFrame(m4.collect(), m4.schema)
    again = fa.metric_array_upsert(m4, none.withColumnRenamed("hits", "value"), "user_id", d4, "site_hits")
    assert again.first()["metric_array"] == [0.0, 0.0, 2.0, 0.0]
    nxt = fa.month_array_step(None, spark.createDataFrame([(7, 1)], "user_id long, hits long"), "user_id",
                              dt.date(2023, 2, 1)).first()
    assert nxt["hit_array"] == [1] and nxt["month_start"] == dt.date(2023, 2, 1)


def test_array_positions_sum_short_arrays_and_nulls(spark):
    df = spark.createDataFrame([("n", [4, None, 9]), ("n", [6]), ("n", None), ("s", [None, None]), ("s", [None, 8, 1, 7])],
                               "site string, counts array<bigint>")
    sums = lambda **how: {r[0]: tuple(r[1:]) for r in fa.sum_array_positions(df, "site", "counts", [1, 2, 4], **how).collect()}
    assert sums() == {"n": (10, None, None), "s": (None, 8, 7)}
    assert sums(null_as_zero=True) == {"n": (10, 0, 0), "s": (0, 8, 7)}


def test_datelist_step_carries_and_appends(spark):
    d1, d2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    s1 = fa.datelist_step(None, spark.createDataFrame([(1,)], "user_id long"), "user_id", d1)
    s1 = spark.createDataFrame(s1.collect(), s1.schema)
    s2 = {r["user_id"]: r["dates_active"] for r in
          fa.datelist_step(s1, spark.createDataFrame([(2,)], "user_id long"), "user_id", d2).collect()}
    assert s2 == {1: [d1], 2: [d2]}


def test_pair_edges_one_game(spark):
    rows = [(1, 1, 10, 5.0), (1, 1, 10, 5.0), (1, 2, 10, None), (1, 3, 20, 7.0)]
    lines = fa.dedup_by_key(spark.createDataFrame(rows, "game long, player long, team long, pts float"),
                            ["game", "player"])
    got = {(r["subject"], r["object"], r["edge_type"]): (r["num_groups"], r["subject_measure"], r["object_measure"])
           for r in gr.pair_edges(lines, "game", "player", "team", "pts", "shares_team", "plays_against").collect()}
    assert got == {(2, 1, "shares_team"): (1, None, 5.0), (3, 1, "plays_against"): (1, 7.0, 5.0),
                   (3, 2, "plays_against"): (1, 7.0, None)}


def test_vertices_map_keeps_the_preferred_row_of_each_key(spark):
    harbours = spark.createDataFrame([(7, "Zell", None, 3), (7, "Bram", "north", 5), (7, "Bram", "east", 9), (8, None, None, None)],
                                     "port long, name string, side string, piers int")
    props = {"name": F.col("name"), "side": F.col("side"), "piers": F.col("piers")}
    found = gr.vertices_map(harbours, "port", "harbour", props, ["name", "side", "piers"]).collect()
    assert sorted(r["identifier"] for r in found) == [7, 8] and {r["type"] for r in found} == {"harbour"}
    kept = next(r["properties"] for r in found if r["identifier"] == 7)
    assert kept == {"name": "Zell", "side": None, "piers": "3"}


def test_devices_per_user(spark):
    ev = spark.createDataFrame([(1, 10, "a")] * 3 + [(1, 11, "b"), (1, None, "c"), (None, 10, "a")],
                               "user_id long, device_id long, host string")
    r = en.devices_per_user(en.user_device_rollup(ev)).collect()
    assert len(r) == 1 and (r[0]["max_device_hits"], r[0]["total_hits"], r[0]["devices"]) == (3, 5, [10, 11])


def test_additivity_reports_overcount(spark):
    df = spark.createDataFrame([("d", 1, "chrome"), ("d", 1, "safari"), ("d", 2, None), ("d", 2, None)],
                               "day string, user long, browser string")
    r = gr.additivity_check(df, "day", "user", "browser").first()
    assert (r["distinct_users"], r["summed_users"], r["overcount"], r["is_additive"]) == (2, 3, 1, False)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, n long")
    got = [(r["rank"], r["k"]) for r in en.top_k(df, "n", "k", 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
