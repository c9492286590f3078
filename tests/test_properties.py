"""Laws of the history operators on small generated inputs, checked against brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimforge.functions.tiers import QUALITY_CUTS, SCORING_CUTS
from dimforge.operators import cumulative as cum
from dimforge.operators import scd

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# per key: a set of present periods (1..8) with a value or NULL each
histories = st.dictionaries(
    st.sampled_from(["a", "b", "c"]),
    st.dictionaries(st.integers(1, 8), st.one_of(st.none(), st.sampled_from(["x", "y"])), min_size=1),
    min_size=1)


def _frame(spark, hist):
    rows = [(k, p, v) for k, per in hist.items() for p, v in per.items()]
    return spark.createDataFrame(rows, "k string, p int, v string")


def _brute_runs(hist):
    out = []
    for k, per in hist.items():
        run = None
        for p in sorted(per):
            if run and run[1] == per[p]:
                run[3] = p
            else:
                run = [k, per[p], p, p]
                out.append(run)
    return sorted((tuple(r) for r in out), key=str)


@SETTINGS
@given(histories)
def test_runs_match_brute_force(spark, hist):
    got = scd.scd2_backfill(_frame(spark, hist), "k", "p", ["v"], "s", "e").collect()
    assert sorted(((r["k"], r["v"], r["s"], r["e"]) for r in got), key=str) == _brute_runs(hist)


@SETTINGS
@given(histories)
def test_increment_after_snapshot_equals_next_snapshot(spark, hist):
    # dense snapshots: fill each key forward from its first period through 8
    dense = {}
    for k, per in hist.items():
        first = min(per)
        dense[k] = {p: per.get(p, "gap") for p in range(first, 9)}
    snaps = _frame(spark, dense)
    prev = scd.scd2_snapshot(snaps, "k", "p", ["v"], 7, "s", "e", "c")
    nxt = scd.scd2_increment(prev, snaps.where("p = 8"), "k", ["v"], 8, "s", "e", "c")
    want = scd.scd2_snapshot(snaps, "k", "p", ["v"], 8, "s", "e", "c")
    assert sorted(map(tuple, nxt.select(*want.columns).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)


measures = st.dictionaries(
    st.sampled_from(["a", "b"]),
    st.dictionaries(st.integers(1, 6), st.one_of(st.none(), st.floats(0, 30, width=32)), min_size=1),
    min_size=1)


@SETTINGS
@given(measures)
def test_folding_steps_equals_backfill(spark, data):
    rows = [(k, p, v) for k, per in data.items() for p, v in per.items()]
    df = spark.createDataFrame(rows, "k string, p int, m float")
    prev, folded = None, []
    for p in range(1, 7):
        snap = cum.cumulate_step(prev, df.where(F.col("p") == p).drop("p"), "k", p, "p", [], ["m"], "m",
                                 SCORING_CUTS)
        prev = spark.createDataFrame(snap.collect(), snap.schema)
        folded += prev.collect()
    back = cum.cumulate_backfill(df, "k", "p", ["m"], 6, "m", SCORING_CUTS).collect()
    assert sorted(map(str, folded)) == sorted(map(str, back))


items = st.dictionaries(
    st.sampled_from(["a", "b"]),
    st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["f1", "f2", "f3", "f4"]),
                       st.one_of(st.none(), st.sampled_from([6.0, 6.5, 7.0, 7.5, 8.5]))),
             min_size=1, max_size=6, unique_by=lambda t: t[1]),
    min_size=1)


@SETTINGS
@given(items)
def test_folding_item_steps_equals_item_backfill(spark, data):
    rows = [(k, p, f, r, f"n{k}{p}") for k, lst in data.items() for p, f, r in lst]
    df = spark.createDataFrame(rows, "k string, p int, fid string, rating float, name string")
    per = cum.period_items(df, "k", "p", ["fid", "rating"], "fid", "rating", "name")
    prev, folded = None, []
    for p in range(1, 6):
        snap = cum.cumulate_items_step(prev, per.where(F.col("p") == p).drop("p"), "k", p, QUALITY_CUTS,
                                       name_col="name")
        prev = spark.createDataFrame(snap.collect(), snap.schema)
        folded += prev.collect()
    back = cum.cumulate_items_backfill(per, "k", "p", 5, QUALITY_CUTS, name_col="name").collect()
    assert sorted(map(str, folded)) == sorted(map(str, back))
