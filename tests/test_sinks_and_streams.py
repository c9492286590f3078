"""Repeatable writes, resumable loads, streaming restarts and physical-plan properties."""

import glob
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimforge import session
from dimforge.plans import matches, players, web
from dimforge.sources import writers as w
from dimforge.streaming import web as stream


def _scratch():
    return tempfile.mkdtemp(prefix="dimforge-sink-")


def test_overwrite_period_replaces_one_period_and_clears_when_empty(spark):
    root = os.path.join(_scratch(), "t")
    df = spark.createDataFrame([(p, i) for p in (1, 2, 3) for i in range(3)], "p int, v int")
    w.overwrite_partitions(df.where("p < 3"), root, ["p"])
    w.overwrite_period(df, root, "p", 3)
    w.overwrite_period(df, root, "p", 3)
    got = spark.read.parquet(root).groupBy("p").count().orderBy("p").collect()
    assert [(r["p"], r["count"]) for r in got] == [(1, 3), (2, 3), (3, 3)]
    w.overwrite_period(df.where("p = 9"), root, "p", 3)
    assert spark.read.parquet(root).where("p = 3").count() == 0
    assert spark.read.parquet(root).count() == 6


def test_period_steps_resume_without_rewriting_done_periods(spark):
    root = os.path.join(_scratch(), "snap")

    def step(prev, p):
        base = spark.createDataFrame([(1, 0)], "k int, total int") if prev is None else prev.drop("p")
        return base.withColumn("total", F.col("total") + F.lit(p))

    w.run_period_steps(spark, root, "p", [1, 2, 3], step)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/p=*/*.parquet")}
    w.run_period_steps(spark, root, "p", [1, 2, 3, 4, 5], step)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/p=*/*.parquet")}
    assert all(after[f] == t for f, t in before.items())
    totals = {r["p"]: r["total"] for r in spark.read.parquet(root).collect()}
    assert totals == {1: 1, 2: 3, 3: 6, 4: 10, 5: 15}


def test_upsert_rerun_changes_nothing(spark):
    scratch = _scratch()
    target = os.path.join(scratch, "t")
    base = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0), ("a", 2, 3.0)], "k string, p int, v double")
    w.overwrite_table(base, target, ["p"])
    batch = spark.createDataFrame([("a", 2, 9.0), ("c", 2, 4.0)], "k string, p int, v double")
    w.upsert_partitions(spark, target, batch, ["k", "p"], "p", os.path.join(scratch, "s1"))
    first = sorted(map(tuple, spark.read.parquet(target).select("k", "p", "v").collect()))
    w.upsert_partitions(spark, target, batch, ["k", "p"], "p", os.path.join(scratch, "s2"))
    second = sorted(map(tuple, spark.read.parquet(target).select("k", "p", "v").collect()))
    assert first == second == [("a", 1, 1.0), ("a", 2, 9.0), ("b", 1, 2.0), ("c", 2, 4.0)]


def _split_events(data_root, parts=3, write=None, folder=None):
    # copies of the smallest event table cut into files, to feed the stream in several batches
    src = pq.read_table(os.path.join(data_root, "sf0.001", "web_events.parquet"))
    folder = folder or _scratch()
    step = (src.num_rows + parts - 1) // parts
    for i in (write if write is not None else range(parts)):
        pq.write_table(src.slice(i * step, step), os.path.join(folder, f"part-{i:02d}.parquet"))
    return folder, src.num_rows


def test_stream_ingest_restart_loses_and_repeats_nothing(spark, data_root):
    folder, _ = _split_events(data_root, write=[0, 1])
    out, quarantine, ckpt = (os.path.join(_scratch(), n) for n in ("t", "q", "c"))
    stream.stream_ingest_web_events(spark, folder, out, quarantine, ckpt, glob="*.parquet", max_files_per_trigger=1)
    _split_events(data_root, write=[2], folder=folder)
    stream.stream_ingest_web_events(spark, folder, out, quarantine, ckpt, glob="*.parquet", max_files_per_trigger=1)
    stream.stream_ingest_web_events(spark, folder, out, quarantine, ckpt, glob="*.parquet", max_files_per_trigger=1)
    got = stream.read_ingested(spark, out)
    raw = spark.read.schema(web.WEB_EVENTS_SCHEMA).parquet(folder)
    want, rejected = web.validated_events(raw)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert spark.read.parquet(quarantine).count() == rejected.count()


def test_replayed_batch_is_idempotent(spark, data_root):
    folder, _ = _split_events(data_root, 2)
    batch = spark.read.schema(web.WEB_EVENTS_SCHEMA).parquet(folder)
    out, quarantine = os.path.join(_scratch(), "t"), os.path.join(_scratch(), "q")
    stream.ingest_batch(batch, 0, out, quarantine)
    stream.ingest_batch(batch, 0, out, quarantine)
    stream.ingest_batch(batch, 1, out, quarantine)
    assert stream.read_ingested(spark, out).count() == web.validated_events(batch)[0].count()
    hits = os.path.join(_scratch(), "h")
    stream.count_batch(batch, 0, hits)
    stream.count_batch(batch, 0, hits)
    total = stream.host_daily_counts(spark, hits).agg(F.sum("hits")).first()[0]
    assert total == batch.where("event_time IS NOT NULL").count()


def test_sorted_layout_files_are_ordered(spark, data_root):
    df = web.events_sorted_layout(spark, os.path.join(data_root, "sf0.001"))
    files = df.select(F.input_file_name().alias("f")).distinct().collect()
    for r in files:
        part = pd.read_parquet(r["f"].replace("file://", ""), columns=["browser_type", "host"])
        keys = list(zip(part["browser_type"].fillna("\x00"), part["host"]))
        assert keys == sorted(keys)


def test_approx_visitors_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = web.host_unique_visitors_approx(spark, d)
    ev = web.events(spark, d).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    exact = ev.groupBy("host", F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("n"), F.count("*").alias("h"))
    j = approx.join(exact, ["host", "event_date"], "full").collect()
    assert all(r["approx_visitors"] is not None and r["n"] is not None for r in j)
    for r in j:
        assert r["hits"] == r["h"]
        assert abs(r["approx_visitors"] - r["n"]) <= 0.05 * r["n"]
        if r["n"] < 10:
            assert r["approx_visitors"] == r["n"]


def test_late_events_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = {r["event_date"]: r["late_rows"] for r in web.late_events_replay(spark, d, chunk_rows=97).collect()}
    pdf = pd.read_parquet(os.path.join(d, "web_events.parquet"), columns=["event_time"])
    seen, late = None, {}
    for t in pdf["event_time"]:
        if pd.isna(t):
            continue
        if seen is not None and t.date() < seen.date():
            late[t.date()] = late.get(t.date(), 0) + 1
        seen = t if seen is None or t > seen else seen
    assert got == late and late


def test_bucketed_join_reads_buckets_without_exchange(spark, data_root):
    df = matches.match_bucketed_join(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_star_join_shuffles_no_fact(spark, data_root):
    before = {key: spark.conf.get(key) for key in matches.BUCKET_SETTINGS}
    with matches.session_settings(spark, matches.BUCKET_SETTINGS):
        df = matches.star_rows(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 2
    assert before == {key: spark.conf.get(key) for key in before}


def test_bucketed_join_follows_its_source_and_day(spark, data_root):
    folder = _scratch()
    for name in matches.FACTS:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    first = matches.match_bucketed_join(spark, folder, buckets=4).count()
    lines, done = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("match_details", "matches"))
    lines.limit(50).write.mode("append").parquet(os.path.join(folder, "match_details.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "match_details.parquet"))
    joined = lines.join(done, "match_id").select(*matches.BUCKET_JOIN_COLUMNS)
    got = matches.match_bucketed_join(spark, folder, buckets=4)
    assert got.count() > first and got.exceptAll(joined).count() == joined.exceptAll(got).count() == 0
    day = done.agg(F.max(F.to_date("completion_date"))).first()[0]
    assert matches.match_bucketed_join(spark, folder, day, 4).count() == joined.where(F.to_date("completion_date") == F.lit(day)).count() > 0


def test_write_partitioned_by_year_replaces_only_loaded_years(spark):
    import datetime as dt
    root = os.path.join(_scratch(), "orders")
    df = spark.createDataFrame([(1, dt.date(2020, 5, 1)), (2, dt.date(2021, 6, 1))], "id int, d date")
    w.write_partitioned(df, root, "d", "year")
    w.write_partitioned(spark.createDataFrame([(3, dt.date(2021, 1, 2))], "id int, d date"), root, "d", "year")
    got = sorted((r["id"], r["d_year"]) for r in spark.read.parquet(root).collect())
    assert got == [(1, 2020), (3, 2021)]


def test_match_ids_share_one_bucket_across_the_three_tables(spark, data_root):
    import re
    names = matches.write_match_buckets(spark, os.path.join(data_root, "sf0.001"))
    seen = {}
    for t, name in names.items():
        df = spark.table(name).select("match_id", F.input_file_name().alias("f")).distinct()
        for r in df.collect():
            bucket = int(re.search(r"_(\d{5})(\.c\d+)?\.[a-z]*\.?parquet$", r["f"]).group(1))
            assert 0 <= bucket < matches.BUCKETS
            seen.setdefault(r["match_id"], set()).add(bucket)
        assert spark.table(name).count() == spark.read.parquet(
            os.path.join(data_root, "sf0.001", f"{t}.parquet")).count()
    assert seen and all(len(b) == 1 for b in seen.values())


def test_host_reduced_rerun_of_one_day_keeps_other_slots(spark, data_root):
    import datetime as dt
    d = os.path.join(data_root, "sf0.001")
    ev = web.events(spark, d)
    target = os.path.join(_scratch(), "reduced")
    days = [dt.date(2023, 3, 1) + dt.timedelta(days=i) for i in range(4)]
    web.load_host_activity_reduced(spark, ev, target, days)
    first = sorted(map(tuple, spark.read.parquet(target).select("host", "hit_array", "unique_visitors").collect()))
    web.load_host_activity_reduced(spark, ev, target, [days[1]])
    again = sorted(map(tuple, spark.read.parquet(target).select("host", "hit_array", "unique_visitors").collect()))
    assert first == again and all(len(r[1]) == 4 for r in first)


def test_rerun_of_one_period_replaces_only_it(spark):
    root = os.path.join(_scratch(), "snap")

    def step(prev, p):
        base = spark.createDataFrame([(1, 0)], "k int, total int") if prev is None else prev.drop("p")
        return base.withColumn("total", F.col("total") + F.lit(p))

    w.run_period_steps(spark, root, "p", [1, 2, 3, 4], step)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/p=*/*.parquet")}
    w.run_period_steps(spark, root, "p", [3], step, resume=False, before=2)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/p=*/*.parquet")}
    assert all(after[f] == t for f, t in before.items() if "/p=3/" not in f)
    totals = {r["p"]: r["total"] for r in spark.read.parquet(root).collect()}
    assert totals == {1: 1, 2: 3, 3: 6, 4: 10}


def test_file_stats_equal_a_listing_of_storage(spark, data_root):
    path = os.path.join(_scratch(), "ingested")
    raw = web.events(spark, os.path.join(data_root, "sf0.001"))
    web.ingest_web_events(raw, path, os.path.join(_scratch(), "q"))
    got = w.table_file_stats(spark, path, "t").first()
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert got["num_files"] == len(files) > 0
    assert got["total_bytes"] == sum(os.path.getsize(f) for f in files)


def test_layout_comparison_reports_each_layout(spark, data_root):
    df = web.layout_input(spark, os.path.join(data_root, "sf0.001"))
    root = os.path.join(_scratch(), "layouts")
    report = {r["layout"]: r for r in w.compare_layouts(
        spark, df, {"unsorted": None, "sorted": web.SORTED_ORDER}, root, 4).collect()}
    n = df.count()
    for label, r in report.items():
        files = glob.glob(os.path.join(root, label, "*.parquet"))
        assert r["rows"] == n and r["num_files"] == len(files)
        assert r["total_bytes"] == sum(os.path.getsize(f) for f in files)


def test_replay_from_first_late_day_equals_a_full_load(spark, data_root):
    import datetime as dt

    from dimforge.operators import facts as fa
    d = os.path.join(data_root, "sf0.001")
    late_days = sorted(r["event_date"] for r in web.late_events_replay(spark, d).collect())
    first_late = late_days[0]
    days = [first_late - dt.timedelta(days=3) + dt.timedelta(days=i) for i in range(10)]
    ev = web.events(spark, d)
    stamped = ev.select("*", F.col("_metadata.row_index").alias("_i"))
    cutoff = stamped.where(F.to_date("event_time") == F.lit(first_late)).agg(F.max("_i")).first()[0]
    arrived = stamped.where(F.col("_i") <= cutoff).drop("_i")

    def step(prev, today, day):
        return fa.datelist_step(prev, today, "user_id", day)

    partial = os.path.join(_scratch(), "partial")
    web.load_daily_snapshots(spark, web.active_days(arrived, "user_id"), partial, days, step)
    full = os.path.join(_scratch(), "full")
    web.load_daily_snapshots(spark, web.active_days(ev, "user_id"), full, days, step)
    cols = ["user_id", "snapshot_date", "dates_active"]
    before_replay = spark.read.parquet(partial).select(*cols).collect()
    assert sorted(map(str, before_replay)) != sorted(map(str, spark.read.parquet(full).select(*cols).collect()))
    start = days.index(first_late)
    web.load_daily_snapshots(spark, web.active_days(ev, "user_id"), partial, days[start:], step,
                             resume=False, before=days[start - 1])
    a = spark.read.parquet(partial).select(*cols)
    b = spark.read.parquet(full).select(*cols)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_daily_loads_do_not_shuffle_the_previous_snapshot(spark, capsys):
    import datetime as dt

    from dimforge.operators import facts as fa
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    active = {days[1]: [("a", "x"), ("b", "y")], days[2]: [("a", "y")], days[4]: [("c", "x"), ("a", "x")]}
    daily = spark.createDataFrame([(u, b, d) for d, rows in active.items() for u, b in rows], "u string, b string, event_date date")
    root, shuffled = os.path.join(_scratch(), "keyed"), []

    def step(prev, today, day):
        out = fa.map_datelist_step(prev, today, "u", "b", day, "m")
        if prev is not None and day > days[2]:
            with session.session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
                out.explain()
            plan = capsys.readouterr().out
            shuffled.append(plan.count("Exchange hashpartitioning"))
        return out

    web.load_daily_snapshots(spark, daily, root, days, step, key="u")
    assert shuffled and max(shuffled) <= 1
    web.load_daily_snapshots(spark, daily, root, [days[2]], lambda p, t, d: fa.map_datelist_step(p, t, "u", "b", d, "m"), resume=False, before=days[1], key="u")
    got = {(r.snapshot_date, r.u): r.m for r in spark.read.parquet(root).collect()}
    assert got == {(d, u): {b: ds for b in "xy" if (ds := [e for e in days if e <= d and (u, b) in active.get(e, [])])}
                   for d in days for u in "abc" if any(u == v for e in days if e <= d for v, _ in active.get(e, []))}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("period_")]


def test_missing_previous_snapshot_is_an_error(spark):
    step = lambda prev, p: spark.range(1).withColumn("total", F.lit(p)) if prev is None else prev.drop("p")
    root = os.path.join(_scratch(), "gap")
    w.run_period_steps(spark, root, "p", [1, 2], step)
    with pytest.raises(ValueError, match="no snapshot of p=4"):
        w.run_period_steps(spark, root, "p", [5], step, resume=False, before=4)


def test_rerun_of_one_season_changes_it_alone(spark, data_root):
    raw, rows, end = players._load(spark, os.path.join(data_root, "sf0.001"))
    target, staging = os.path.join(_scratch(), "players"), os.path.join(_scratch(), "staged")
    players.load_players_cumulative(spark, rows, target, end - 3, end, staging)
    read = lambda season: sorted(map(str, w.read_partition(spark, target, "current_season", season).collect()))
    before = {season: read(season) for season in range(end - 3, end + 1)}
    fixed = rows.withColumn("pts", F.when(F.col("season") == end - 1, F.lit(40.0).cast("float")).otherwise(F.col("pts")))
    players.load_players_cumulative(spark, fixed, target, end - 1, end - 1, staging, resume=False, before=end - 2)
    assert [season for season in before if read(season) != before[season]] == [end - 1]


def test_stream_reads_a_table_of_part_files(spark, data_root):
    folder = _scratch()
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "web_events.parquet"))
    source.repartition(3).write.parquet(os.path.join(folder, "web_events.parquet"))
    parts, single = (stream.host_daily_hits_stream(spark, d) for d in (folder, os.path.join(data_root, "sf0.001")))
    assert parts.count() > 0 and parts.exceptAll(single).count() == single.exceptAll(parts).count() == 0


def test_a_late_batch_keeps_stored_and_rejected_rows(spark):
    import datetime as dt
    row = lambda url, day: (url, None, 1, 1, "a.example", dt.datetime(2023, 1, day, 12))
    load = lambda rows: spark.createDataFrame(rows, web.WEB_EVENTS_SCHEMA)
    target, quarantine = os.path.join(_scratch(), "t"), os.path.join(_scratch(), "q")
    web.ingest_web_events(load([row("/1", 1), row("/2", 1), row("/3", 2), row(None, 1)]), target, quarantine, "monday")
    late = load([row("/4", 1), row("/1", 1), row(None, 3)])
    for _ in range(2):  # the second time is a rerun
        web.ingest_web_events(late, target, quarantine, "tuesday")
    assert sorted(r.url for r in spark.read.parquet(target).collect()) == ["/1", "/2", "/3", "/4"]
    assert sorted(r.load for r in spark.read.parquet(quarantine).collect()) == ["monday", "tuesday"]


def test_hot_sort_keys_are_split_over_files(spark):
    root = os.path.join(_scratch(), "hot")
    rows = spark.range(8000).selectExpr("id", "if(id < 6000, 'hot', string(id)) as k")
    w.write_sorted(rows, root, ["k"], 8)
    sizes = [pq.read_metadata(f).num_rows for f in glob.glob(f"{root}/*.parquet")]
    assert sum(sizes) == 8000 and max(sizes) <= 2000


def test_length_audit_finds_a_short_stored_array(spark, data_root):
    import datetime as dt
    path, month = os.path.join(_scratch(), "arrays"), dt.date(2023, 1, 1)
    spark.createDataFrame([(1, month, [1.0] * 31), (2, month, [1.0] * 31), (3, month, [1.0] * 30)],
                          "user_id long, month_start date, metric_array array<float>").write.parquet(path)
    got = {(r.array_length, r.rows) for r in web.array_length_audit(spark, data_root, path).collect()}
    assert got == {(31, 2), (30, 1)}


def test_discarded_tables_leave_what_was_built_from_them(spark):
    first = session.store(spark.range(5), "numbers")
    second = session.store(first.where("id > 2"), "numbers")
    folder = first.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    session.discard(first)
    assert not os.path.exists(folder) and second.count() == 2
    with pytest.raises(KeyError):  # only tables that were stored in this run can go
        session.discard(spark.range(1))
