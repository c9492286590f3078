"""Edge cases of the cumulative and slowly-changing-dimension operators, on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from dimforge.functions.tiers import SCORING_CUTS, tier
from dimforge.operators import cumulative as cum
from dimforge.operators import scd

SEASON = StructType([StructField("player_name", StringType()), StructField("season", IntegerType()),
                     StructField("pts", FloatType()), StructField("height", StringType())])


def rows(spark, data):
    return spark.createDataFrame(data, SEASON)


def test_tier_cuts_are_strict_and_null_is_lowest(spark):
    df = spark.createDataFrame([(20.1,), (20.0,), (15.0,), (10.0,), (None,)], "pts float")
    got = [r[0] for r in df.select(tier("pts", SCORING_CUTS)).collect()]
    assert got == ["star", "good", "average", "bad", "bad"]


def _backfill(df, end):
    return cum.cumulate_backfill(df, "player_name", "season", ["pts"], end, "pts", SCORING_CUTS,
                                 current_col="current_season")


def test_history_with_a_gap(spark):
    df = rows(spark, [("a", 1996, 25.0, "6-1"), ("a", 1997, 12.0, "6-1"), ("a", 2001, 16.0, "6-2")])
    snaps = {r["current_season"]: r for r in _backfill(df, 2001).collect()}
    assert len(snaps[2000]["history"]) == 2 and not snaps[2000]["is_active"]
    assert snaps[2000]["periods_since_active"] == 3 and snaps[2000]["tier"] == "average"
    assert len(snaps[2001]["history"]) == 3 and snaps[2001]["is_active"]
    assert snaps[2001]["periods_since_active"] == 0 and snaps[2001]["tier"] == "good"


def test_folding_steps_equals_backfill(spark):
    df = rows(spark, [("a", 1, 25.0, "x"), ("a", 2, 12.0, "x"), ("b", 2, None, "y"), ("a", 4, 16.0, "x"),
                      ("b", 5, 3.0, "y"), ("c", 5, 30.0, None)])
    prev = None
    folded = []
    for p in range(1, 6):
        cur = df.where(F.col("season") == p).drop("season")
        prev = cum.cumulate_step(prev, cur, "player_name", p, "season", ["height"], ["pts"], "pts",
                                 SCORING_CUTS, current_col="current_season")
        prev = spark.createDataFrame(prev.collect(), prev.schema)
        folded += prev.drop("height").collect()
    back = _backfill(df, 5).collect()
    assert sorted(map(tuple, folded), key=str) == sorted(map(tuple, back), key=str)


def test_first_value_zero_counts_as_one(spark):
    df = rows(spark, [("a", 1, 0.0, None), ("a", 2, 7.0, None)])
    snap = cum.history_snapshot(df, "player_name", "season", ["pts"], 2)
    assert cum.first_last_ratio(snap, "player_name", "history", "pts", "season").first()["improvement"] == 7.0


def _runs(df, tracked=("v",)):
    out = scd.scd2_backfill(df, "k", "p", list(tracked), "s", "e").collect()
    return sorted((r["v"], r["s"], r["e"]) for r in out)


def test_scd2_runs(spark):
    aba = spark.createDataFrame([("k", 1, "A"), ("k", 2, "B"), ("k", 3, "A")], "k string, p int, v string")
    assert _runs(aba) == [("A", 1, 1), ("A", 3, 3), ("B", 2, 2)]
    nulls = spark.createDataFrame([("k", 1, "A"), ("k", 2, None), ("k", 3, None), ("k", 4, "A")],
                                  "k string, p int, v string")
    got = scd.scd2_backfill(nulls, "k", "p", ["v"], "s", "e").collect()
    assert sorted(((r["v"] or ""), r["s"], r["e"]) for r in got) == [("", 2, 3), ("A", 1, 1), ("A", 4, 4)]
    gap = spark.createDataFrame([("k", 1, "A"), ("k", 3, "A")], "k string, p int, v string")
    assert _runs(gap) == [("A", 1, 3)]


def test_scd_backfill_tracks_two_columns_over_gaps_and_nulls(spark):
    rows = [("ada", 5, None, 1), ("ada", 6, None, 1), ("ada", 9, None, 1), ("ada", 10, "x", 1), ("ada", 11, "x", 2),
            ("bo", 6, "x", None), ("bo", 7, None, None), ("bo", 8, "x", None)]
    df = spark.createDataFrame(rows, "who string, period int, mark string, level int")
    got = scd.scd2_backfill(df, "who", "period", ["mark", "level"], "since", "until").collect()
    assert {(r.who, r.mark, r.level, r.since, r.until) for r in got} == {
        ("ada", None, 1, 5, 9), ("ada", "x", 1, 10, 10), ("ada", "x", 2, 11, 11),
        ("bo", "x", None, 6, 6), ("bo", None, None, 7, 7), ("bo", "x", None, 8, 8)}


def test_same_day_correction_reopens_the_earlier_version(spark):
    day = lambda n: dt.date(2024, 5, n)
    new = lambda v: spark.createDataFrame([("k", v), ("other", "same")], "k string, v string")
    first = scd.scd2_open(new("A"), day(1))
    changed = scd.scd2_close_and_insert(first, new("C"), "k", ["v"], day(2))
    fixed = scd.scd2_close_and_insert(changed, new("A"), "k", ["v"], day(2))
    later = scd.scd2_close_and_insert(changed, new("D"), "k", ["v"], day(3))
    assert sorted(map(tuple, fixed.collect())) == [("k", "A", day(1), None), ("other", "same", day(1), None)]
    assert sorted(r.v for r in later.collect() if r.k == "k") == ["A", "C", "D"]



def test_scd2_increment_cases(spark):
    hist = spark.createDataFrame([("k", "A", 1, 2)], "k string, v string, s int, e int")
    def step(cur_rows):
        cur = spark.createDataFrame(cur_rows, "k string, v string")
        return sorted(((r["v"] or ""), r["s"], r["e"]) for r in
                      scd.scd2_increment(hist, cur, "k", ["v"], 3, "s", "e", "c").collect())
    assert step([("k", "A")]) == [("A", 1, 3)]
    assert step([("k", "B")]) == [("A", 1, 2), ("B", 3, 3)]
    assert step([("k", None)]) == [("", 3, 3), ("A", 1, 2)]
    assert step([]) == [("A", 1, 2)]


def test_increment_equals_snapshot_on_dense_data(spark):
    data = [("a", p, v) for p, v in enumerate("AABBA", 1)] + [("b", p, v) for p, v in [(3, "X"), (4, "X"), (5, "Y")]]
    snaps = spark.createDataFrame(data, "k string, p int, v string")
    prev = scd.scd2_snapshot(snaps, "k", "p", ["v"], 4, "s", "e", "c")
    nxt = scd.scd2_increment(prev, snaps.where("p = 5"), "k", ["v"], 5, "s", "e", "c")
    want = scd.scd2_snapshot(snaps, "k", "p", ["v"], 5, "s", "e", "c")
    assert sorted(map(tuple, nxt.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_close_and_insert_is_idempotent_for_a_day(spark):
    start = dt.date(2020, 1, 1)
    day = dt.date(2021, 1, 1)
    dim0 = spark.createDataFrame([("k", "A"), ("j", "B")], "k string, v string")
    opened = scd.scd2_open(dim0, start)
    dim1 = spark.createDataFrame([("k", "C"), ("j", "B"), ("n", "D")], "k string, v string")
    once = scd.scd2_close_and_insert(opened, dim1, "k", ["v"], day)
    twice = scd.scd2_close_and_insert(spark.createDataFrame(once.collect(), once.schema), dim1, "k", ["v"], day)
    want = [("j", "B", start, None), ("k", "A", start, day), ("k", "C", day, None), ("n", "D", day, None)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(want, key=str)


def test_type0_1_3_pick_first_and_latest_with_ties(spark):
    df = spark.createDataFrame([("a", 1, 200), ("a", 1, 210), ("a", 2, None), ("a", 3, 190)],
                               "k string, p int, w int")
    assert scd.scd0_original(df, "k", "p", ["w"]).first()["w"] == 210
    assert scd.scd1_latest(df, "k", "p", ["w"]).first()["w"] == 190
    r = scd.scd3_original_current(df, "k", "p", "w").first()
    assert (r["original_w"], r["current_w"]) == (210, 190)
    per = {x["p"]: x["w"] for x in scd.periodic_snapshot(df, "k", "p", "w", 4).collect()}
    assert per == {1: 210, 2: 210, 3: 190, 4: 190}


def test_surrogate_keys_keep_existing_and_stay_unique(spark):
    first = spark.createDataFrame([(f"a{i}",) for i in range(50)], "id string")
    keys = cum.assign_surrogate_keys(first, "id", None, "sk", buckets=7)
    keys = spark.createDataFrame(keys.collect(), keys.schema)
    more = spark.createDataFrame([(f"a{i}",) for i in range(80)] + [(None,)], "id string")
    new = cum.assign_surrogate_keys(more, "id", keys, "sk", buckets=7).collect()
    allk = keys.collect() + new
    assert len(new) == 30 and {r["id"] for r in new} == {f"a{i}" for i in range(50, 80)}
    sks = [r["sk"] for r in allk]
    assert len(set(sks)) == len(sks) == 80 and None not in sks
    assert min(r["sk"] for r in new) > max(r["sk"] for r in keys.collect())
