"""Funnels, period comparison, ratings, audited loads and merged files on small made-up rows."""

import datetime as dt
import random
import statistics
import uuid
from collections import Counter, defaultdict

import pytest

from dimforge.operators.funnels import exact_medians, funnel
from dimforge.operators.ratings import rate_period
from dimforge.plans.deliveries import audit_load, event_files_compact
from dimforge.plans.traffic import compare_periods
from dimforge.session import new_table_path
from dimforge.sources import compaction
from tests.compare import duck

DAY = dt.date(2024, 3, 4)


def at(seconds):
    return dt.datetime(2024, 3, 4) + dt.timedelta(seconds=seconds)


def test_medians_match_plain_ones(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.choice([1, 7, 7, 60, 61, 500, -3])) for g in "abc" for _ in range({"a": 1, "b": 8, "c": 31}[g])]
    got = exact_medians(spark.createDataFrame(rows, "g string, v int"), "g", "v", 60).collect()
    assert {r["g"]: r["median"] for r in got} == {g: statistics.median(v for k, v in rows if k == g) for g in "abc"}


def test_funnel_needs_the_order_of_steps(spark):
    rows = [(1, at(0), "/in"), (1, at(5), "/go/on"), (1, at(5), "/go/on"), (2, at(9), "/in"), (2, at(9), "/go"), (3, at(1), "/go"),
            (3, at(2), "/in"), (4, at(1), "/inn"), (None, at(1), "/in"), (5, None, "/in"), (6, at(1), None)]
    got = funnel(spark.createDataFrame(rows, "u long, t timestamp_ntz, p string"), ["/in", "/go", "/end"], "u", "t", "p")
    assert sorted(map(tuple, got.collect())) == [(1, "/in", 3, None, None), (2, "/go", 1, 1 / 3, 5.0), (3, "/end", 0, 0.0, None)]


def test_period_before_equals_a_run_for_it(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice("ab"), rnd.choice([1, 2, None]), DAY + dt.timedelta(days=rnd.randrange(12))) for _ in range(60)]
    stored = spark.createDataFrame(rows, "host string, user_id long, event_date date")
    day = lambda n: DAY + dt.timedelta(days=n)
    later = {r.host: r for r in compare_periods(stored, day(6), day(8)).collect()}
    earlier = {r.host: r for r in compare_periods(stored, day(3), day(5)).collect()}
    for host, row in later.items():
        assert (row.previous_hits, row.previous_visitors) == (earlier[host].hits, earlier[host].visitors)
    with pytest.raises(ValueError):
        compare_periods(stored, day(2), day(1))


def test_ratings_match_a_plain_loop(spark):
    rnd, rating, prev = random.Random(2), {}, None
    for week in range(3):
        rows = [(m, p, rnd.random() < 0.5) for m in range(6) for p in rnd.sample("abcdefg", 4)]
        wins, games, hoped = Counter(), Counter(), defaultdict(float)
        for m, p, won in rows:
            others = [rating.get(q, 1500) for n, q, w in rows if n == m and w != won]
            if others:
                games[p] += 1
                wins[p] += won
                hoped[p] += 1 / (1 + 10 ** ((statistics.mean(others) - rating.get(p, 1500)) / 400))
        rating |= {p: rating.get(p, 1500) + 32 * (wins[p] - hoped[p]) / games[p] for p in games}
        prev = rate_period(prev, spark.createDataFrame(rows, "m long, p string, won boolean"), "p", "m", "won")
        got = prev.collect()
        assert {r.p: r.rating for r in got} == pytest.approx(rating)
        assert {r.p: (r.matches, r.wins) for r in got} == {p: (games[p], wins[p]) for p in rating}
        prev = spark.createDataFrame(got, prev.schema)


def test_loads_are_published_once_or_held(spark):
    places = [new_table_path(spark, n) for n in ("published", "held", "audits")]
    load = lambda rows, missing=0: spark.createDataFrame([(i, None if i < missing else at(i)) for i in range(rows)], "n long, event_time timestamp_ntz")
    day = lambda n: DAY + dt.timedelta(days=n)
    assert audit_load(load(10), day(0), [], *places) == "published"
    assert audit_load(load(21), day(1), [day(0)], *places) == "held"
    assert audit_load(load(30, 2), day(2), [day(0), day(1)], *places) == "held"
    for _ in range(2):  # a repeated load, corrected since it was held
        assert audit_load(load(20, 1), day(1), [day(0)], *places) == "published"
    counts = [Counter(r.load_date for r in spark.read.parquet(p).collect()) for p in places]
    assert counts == [{day(0): 10, day(1): 20}, {day(2): 30}, {day(0): 1, day(1): 1, day(2): 1}]


def test_merging_keeps_every_row_and_settles(spark):
    name = f"small_files_{uuid.uuid4().hex[:8]}"
    compaction.create_partitioned(spark, name, "n long, day date", "day", new_table_path(spark, name))
    rows = [(1, DAY), (1, DAY), (2, None), (None, DAY + dt.timedelta(days=1))]
    append = lambda rows: spark.createDataFrame(rows, "n long, day date").coalesce(1).write.insertInto(name)
    files = lambda: {r.day: r["count"] for r in compaction.partition_files(spark, name, "day").groupBy("day").count().collect()}
    merge = lambda: set(compaction.merge_small_files(spark, name, "day", new_table_path(spark, name)))
    append(rows)
    append(rows[:3])
    assert files() == {DAY: 2, None: 2, rows[3][1]: 1}
    assert merge() == {DAY, None} and set(files().values()) == {1}
    assert merge() == set()
    append(rows[:1])  # loads go on after a merge
    assert merge() == {DAY} and set(files().values()) == {1}
    assert Counter(map(tuple, spark.table(name).collect())) == Counter(rows + rows[:3] + rows[:1])
    spark.sql(f"DROP TABLE {name}")


def test_deliveries_are_merged_to_one_file_a_day(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {r.event_date: r for r in event_files_compact(spark, data_dir).collect()}
    want = duck(data_dir).sql("SELECT CAST(event_time AS DATE), count(*), count(DISTINCT loaded_at) FROM web_loads GROUP BY 1").fetchall()
    assert {day: (r.rows, r.loads) for day, r in got.items()} == {day: (rows, loads) for day, rows, loads in want}
    assert all(r.files_before >= r.loads and r.files_after == 1 for r in got.values())
