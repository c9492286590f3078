"""Incremental reports, graph search, layouts and CSV files on small made-up inputs and against plain versions."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dimforge.operators.graph import separation
from dimforge.operators.scd import calendar_snapshot
from dimforge.plans import audience, layouts, matches, players, web
from dimforge.plans.web import events
from dimforge.session import new_table_path
from dimforge.sources import readers, writers

HITS = "url string, referrer string, user_id long, device_id long, host string, event_time timestamp_ntz"


COLUMNS = ["match_day", "player_gamertag", "matches", "wins", "kills", "deaths", "assists"]


def plain_separation(rows, start):
    films, cast = defaultdict(set), defaultdict(set)
    for a, f in rows:
        films[a].add(f)
        cast[f].add(a)
    steps, frontier = {start: 0}, [start]
    while frontier:
        frontier = {b for a in frontier for f in films[a] for b in cast[f] if steps.setdefault(b, steps[a] + 1) == steps[a] + 1}
    return {a: steps.get(a) for a in films}


def test_separation_of_chains_islands_and_strangers(spark):
    rows = [(i, g) for i in range(9) for g in (i, i + 1)] + [(20, 50), (21, 50), (22, None)]  # a chain, an island, a member without a group
    links = spark.createDataFrame([*rows, rows[0]], "who long, what long")
    search = lambda start: {r.who: r.degrees for r in separation(links, "who", "what", start, new_table_path(spark, "walk")).collect()}
    assert search(0) == {i: i for i in range(9)} | {20: None, 21: None, 22: None}
    assert search(20) == {i: None for i in range(9)} | {20: 0, 21: 1, 22: None}
    assert set(search(99).values()) == {None}


@pytest.mark.parametrize("grain", ["day", "month", "year"])
def test_calendar_snapshots_match_a_plain_count(spark, grain):
    rnd, end = random.Random(3), dt.date(2021, 2, 10)
    rows = [(rnd.choice("ab"), dt.date(2019, 11, 20) + dt.timedelta(days=rnd.randrange(440)), rnd.randrange(5)) for _ in range(25)] + [("c", end, 1), ("a", None, 9)]
    got = calendar_snapshot(spark.createDataFrame(rows, "who string, day date, n int"), "who", "day", ["n"], end, grain).collect()
    same = {"day": lambda d: d, "month": lambda d: (d.year, d.month), "year": lambda d: d.year}[grain]
    want = set()
    for who in "abc":
        mine = [(d, n) for w, d, n in rows if w == who and d]
        day = min(d for d, _ in mine)
        while same(day) <= same(end):
            if same(day) != same(day + dt.timedelta(days=1)):
                past = [(d, n) for d, n in mine if d <= day]
                want.add((who, day, sum(n for _, n in past), max(past)[0], any(same(d) == same(day) for d, _ in past)))
            day += dt.timedelta(days=1)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_one_match_day_is_loaded_alone(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"
    target = new_table_path(spark, "match_days")
    whole = {tuple(r) for r in matches.player_match_days_load(spark, data_dir, target=target).collect()}
    day = max(r[0] for r in whole)
    assert {tuple(r) for r in matches.player_match_days_load(spark, data_dir, day, target).collect()} == {r for r in whole if r[0] == day}
    assert {tuple(r) for r in spark.read.schema(matches.MATCH_DAY).parquet(target).select(COLUMNS).collect()} == whole
    assert matches.player_match_days_load(spark, data_dir, dt.date(1999, 1, 1)).collect() == []
    names = matches.write_match_buckets(spark, data_dir, rewrite=False)
    with matches.session_settings(spark, matches.BUCKET_SETTINGS | matches.ID_FILTER):
        matches.match_day_results(spark.table(names["match_details"]), spark.table(names["matches"]), day).explain("formatted")
    plan = capsys.readouterr().out
    assert "might_contain" in plan  # lines are filtered by the day's match ids as they are read
    tree = plan[:plan.index("\n(1) ")]
    joined = tree[tree.index("SortMergeJoin"):]
    assert "Exchange" not in joined.split("Subquery")[0]  # neither side is shuffled before the join
    assert "PartitionFilters: [isnotnull(completion_day" in plan and str(day) in plan


def test_growth_states_of_one_user(spark, tmp_path):
    day = lambda d: dt.date(2023, 1, d)
    active = spark.createDataFrame([(1, day(d)) for d in (1, 2, 5)] + [(2, day(4))], "user_id long, event_date date")
    from dimforge.operators.facts import growth_state_step
    state, seen = None, []
    for d in range(1, 7):
        state = growth_state_step(state, active.where(F.col("event_date") == F.lit(day(d))), "user_id")
        seen.append(dict(map(tuple, state.collect())))
    assert [s[1] for s in seen] == ["new", "retained", "churned", "stale", "resurrected", "churned"]
    assert [s.get(2) for s in seen] == [None, None, None, "new", "churned", "stale"]


def test_a_load_taken_twice_changes_nothing(spark):
    at = lambda d, h=0: dt.datetime(2023, 1, d, h)
    row = lambda url, user, time: (url, None, user, None, "h", time)
    first = [row("a", 1, at(1)), row("a", 1, at(1)), row("b", None, at(1)), row("n", 1, None)]
    second = [row("a", 1, at(1)), row("c", 1, at(1, 5)), row("d", 2, at(1)), row("e", 1, at(2))]  # one sent again, two late
    arrivals, activity = new_table_path(spark, "arrivals"), new_table_path(spark, "activity")

    def take(rows, d):
        audience.load_restated_activity(spark.createDataFrame(rows, HITS), dt.date(2023, 1, d), sorted({r[5].date() for r in rows if r[5]}),
                                        [dt.date(2023, 1, k) for k in (2, 3)], arrivals, activity)
        report = spark.read.schema("new_hits long, new_users long, event_date date, load_date date").parquet(activity)
        return sorted((r.event_date.day, r.load_date.day, r.new_hits, r.hits_to_date, r.users_to_date, r.days_late)
                      for r in audience.restated_activity(report).collect())

    assert take(first, 2) == [(1, 2, 2, 2, 1, 1)]
    want = [(1, 2, 2, 2, 1, 1), (1, 3, 2, 4, 2, 2), (2, 3, 1, 1, 1, 1)]
    assert take(second, 3) == want and take(second, 3) == want and take(first, 2) == want


def test_visitors_come_from_daily_summaries(spark, data_root):
    data_dir = f"{data_root}/odd"
    hits = events(spark, data_dir).where("event_time is not null")
    got = {(r.period_type, r.period_start, r.host): (r.hits, r.visitors) for r in audience.unique_visitors_rollup(spark, data_dir).collect()}
    want = defaultdict(lambda: [0, set()])
    for host, user, day in hits.select("host", "user_id", F.to_date("event_time")).collect():
        for kind, start in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            for h in (host, None):
                want[kind, start, h][0] += 1
                want[kind, start, h][1] |= {user} - {None}
    assert set(got) == set(want)
    for key, (n, users) in want.items():
        assert got[key][0] == n and abs(got[key][1] - len(users)) <= (0.05 * len(users) if len(users) >= 10 else 0)
    target = new_table_path(spark, "summaries")
    audience.store_visitor_summaries(hits, target)
    day = F.to_date("event_time") == F.lit(dt.date(2023, 1, 5))
    rows = lambda: sorted(map(tuple, spark.read.parquet(target).select("event_date", "host", "hits").collect()))
    before = rows()
    audience.store_visitor_summaries(hits.where(day), target)
    assert rows() == before


def test_lookups_skip_files(spark, data_root):
    report = {(r.layout, r.lookup_column): r for r in layouts.event_lookup_layout(spark, f"{data_root}/odd").collect()}
    assert len(report) == 6 and {r.num_files for r in report.values()} == {64} and len({r.rows for r in report.values()}) == 1
    assert all(report["balanced", c].read_share <= 0.6 for c in layouts.LOOKUPS)
    assert report["by_day", "event_date"].read_share < 0.05 < 0.9 < report["by_day", "user_id"].read_share
    few = spark.createDataFrame([(1, None), (1, None), (7, None), (9, None)], "a int, b long")
    path = new_table_path(spark, "few")
    writers.write_interleaved(few, path, ["a", "b"], 2)
    a, b = (r for r in writers.lookup_shares(spark, path, ["a", "b"], "few").collect())
    assert (a.rows, a.distinct_values) == (4, 3) and (b.distinct_values, b.read_share) == (0, None)
    parts = [{r.a for r in spark.read.parquet(f).collect()} for f in spark.read.parquet(path).inputFiles()]
    assert a.read_share == pytest.approx(sum(min(p) <= v <= max(p) for p in parts for v in (1, 7, 9)) / len(parts) / 3)


def test_csv_files_keep_every_value(spark):
    hostile = [None, "", " ", " a ", '"', '""', "\\", '\\"', '"\\', "a,b", "a\nb", "a\r\nb", "\r", "\n", "\t", "#x", "\\N", "null", "é日", '","', "\x00", " "]
    rows = [(a, i, b, dt.datetime(2023, 1, 1, 2, 3, 4, i)) for i, (a, b) in enumerate(itertools.product(hostile, hostile))] + [(None,) * 4]
    df = spark.createDataFrame(rows, "a string, i long, b string, t timestamp_ntz").repartition(3)
    path = new_table_path(spark, "csv")
    writers.write_csv(df, path)
    key = lambda r: tuple(map(repr, r))
    assert sorted(map(tuple, readers.read_csv(spark, path, df.schema).collect()), key=key) == sorted(rows, key=key)


def test_upsert_takes_a_repeated_key_once(spark):
    target = new_table_path(spark, "stored")
    writers.overwrite_table(spark.createDataFrame([("a", 1, 5), ("b", 1, 5)], "k string, p int, v int"), target, ["p"])
    writers.upsert_partitions(spark, target, spark.createDataFrame([("a", 1, 7), ("a", 1, 9), ("c", 1, 1), ("c", 1, 1)], "k string, p int, v int"),
                              ["k", "p"], "p", new_table_path(spark, "staging"))
    assert sorted((r.k, r.v) for r in spark.read.parquet(target).collect()) == [("a", 9), ("b", 5), ("c", 1)]


def test_a_stored_season_is_read_alone(spark, data_root, capsys):
    snapshots = players.players_cumulative_backfill(spark, f"{data_root}/sf0.001")
    readers.read_period(snapshots, "current_season", 2022).explain("formatted")
    assert "PartitionFilters: [isnotnull(current_season" in capsys.readouterr().out


def test_csv_files_stay_small(spark):
    df, path = spark.range(25).coalesce(1), new_table_path(spark, "csv")
    writers.write_csv(df, path, file_rows=10)
    read = readers.read_csv(spark, path, df.schema)
    assert len(read.inputFiles()) == 3 and sorted(r.id for r in read.collect()) == list(range(25))


def test_layouts_have_more_files_for_more_rows(spark):
    report = {r.layout: r for r in writers.compare_layouts(spark, spark.range(50), {"plain": None, "sorted": ["id"]},
                                                           new_table_path(spark, "layouts"), file_rows=10).collect()}
    assert report["sorted"].num_files == 5 and {r.rows for r in report.values()} == {50}


def test_an_unsorted_layout_keeps_the_order_of_rows(spark):
    root = new_table_path(spark, "layouts")
    writers.compare_layouts(spark, spark.range(1000).coalesce(1), {"plain": None}, root, 2).collect()
    assert [r.id for r in spark.read.parquet(f"{root}/plain").coalesce(1).collect()] == list(range(1000))


def test_late_rows_are_found_without_sorting(spark):
    rnd, data_dir = random.Random(5), new_table_path(spark, "late")
    times = [dt.datetime(2023, 1, min(28, max(1, i // 20 + rnd.choice((0, 0, 0, 1, -1, -4)))), rnd.randrange(24)) if i % 9 else None for i in range(400)]
    spark.createDataFrame([("u", None, 1, 1, "h", t) for t in times], HITS).coalesce(1).write.option("maxRecordsPerFile", 150).parquet(
        f"{data_dir}/web_events.parquet")
    seen, want = None, {}
    for day in (t.date() for t in times if t):
        if seen and day < seen:
            n, first = want.get(day, (0, seen))
            want[day] = n + 1, first
        seen = max(day, seen or day)
    late = web.late_events_replay(spark, data_dir)
    assert {r.event_date: (r.late_rows, r.seen_through) for r in late.collect()} == want and len(want) > 5
    assert "_idx ASC" not in (plan := late._jdf.queryExecution().optimizedPlan().toString().replace("#", " ")) and " ASC" not in plan


def test_ratings_stay_off_the_driver(spark, data_root, monkeypatch):
    plans = []

    def rate(*args):
        rated = real(*args)
        plans.append(rated._jdf.queryExecution().executedPlan().toString())
        return rated

    real = matches.rate_period
    monkeypatch.setattr(matches, "rate_period", rate)
    matches.player_skill_ratings(spark, f"{data_root}/sf0.001")
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_a_late_row_meets_only_its_like(spark):
    stored = spark.range(1000).selectExpr("id", "if(id % 2 = 0, null, 'x') as name")
    again = spark.createDataFrame([(4, None), (5, "x"), (6, "x"), (2000, "x")], "id long, name string")
    assert sorted(r.id for r in audience._met(stored, again, ["id", "name"]).collect())[:2] == [4, 5]
    assert audience._met(stored, again, ["id", "name"]).count() < 10
