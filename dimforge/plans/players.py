"""Player jobs: cumulative season table, scoring tiers, type 0/1/2/3 dimensions, audits.

Source: ``player_seasons``, one row per player and season played, with repeats and
gaps. Every job first reduces it to one row per (player_name, season): exact repeats
once, and among distinct rows the greatest by (pts, gp, reb, ast, then the other
columns in table order), NULL lowest. END is the greatest season in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.tiers import SCORING_CUTS, tier
from dimforge.operators import cumulative as cum
from dimforge.operators import quality as q
from dimforge.operators import scd
from dimforge.operators.facts import dedup_by_key
from dimforge.plans._common import max_of, table
from dimforge.session import new_table_path
from dimforge.sources import writers as w
from dimforge.sources.readers import read_period

KEY = ["player_name", "season"]
STATS = ["gp", "pts", "reb", "ast"]
# Order that picks the surviving row among distinct rows of one player and season.
SURVIVOR_ORDER = ["pts", "gp", "reb", "ast"]
STATIC = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
PLAYERS_COLUMNS = ["player_name", *STATIC, "season_stats", "scoring_class",
                   "years_since_last_season", "is_active", "current_season"]
SCD_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season",
               "current_season"]


def season_rows(raw: DataFrame) -> DataFrame:
    """One row per (player_name, season): the greatest distinct row, stats first."""
    order = SURVIVOR_ORDER + [c for c in raw.columns if c not in KEY and c not in SURVIVOR_ORDER]
    return dedup_by_key(raw, KEY, order)


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    raw = table(spark, data_dir, "player_seasons")
    return raw, season_rows(raw), max_of(raw, "season")


def _snapshots(rows: DataFrame, end: int) -> DataFrame:
    return cum.cumulate_backfill(rows, "player_name", "season", STATS, end, "pts", SCORING_CUTS,
                                 history="season_stats", tier_col="scoring_class",
                                 recency_col="years_since_last_season",
                                 current_col="current_season")


def players_backfill_frame(raw: DataFrame, rows: DataFrame, end: int) -> DataFrame:
    """Every season snapshot, static columns as each player's maxima over all rows."""
    static = cum.static_attributes(raw, "player_name", STATIC)
    return _snapshots(rows, end).join(static, "player_name").select(*PLAYERS_COLUMNS)


def players_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every season snapshot of the players table in one run, written
    partitioned by current_season."""
    raw, rows, end = _load(spark, data_dir)
    path = new_table_path(spark, "players")
    w.overwrite_table(players_backfill_frame(raw, rows, end), path, ["current_season"])
    return w.read_written(spark, path, PLAYERS_COLUMNS)


def load_players_cumulative(spark: SparkSession, rows: DataFrame, target: str,
                            first: int, end: int, staging: str, resume: bool = True, before: int | None = None) -> None:
    """Season-by-season load of the players table into ``target``.

    Each season's snapshot comes from the stored previous snapshot and that season's
    rows and is written as its own partition. After a stop the load resumes at the first
    season not yet written; with ``resume=False`` and the season ``before`` the first one,
    the given seasons are built again and replace only themselves. The reduced
    season rows are staged once, partitioned by season, so each step reads only its
    own season.
    """
    w.overwrite_table(rows, staging, ["season"])
    staged = w.written_periods(spark, staging, "season")
    template = spark.read.parquet(staging).drop("season").limit(0)

    def step(prev, season):
        cur = (w.read_partition(spark, staging, "season", season, template.schema).drop("season")
               if str(season) in staged else template)
        snap = cum.cumulate_step(prev, cur, "player_name", season, "season", STATIC, STATS, "pts",
                                 SCORING_CUTS, prefer="old", history="season_stats",
                                 tier_col="scoring_class", recency_col="years_since_last_season",
                                 current_col="current_season")
        return snap.select(*PLAYERS_COLUMNS)

    w.run_period_steps(spark, target, "current_season", range(first, end + 1), step, resume=resume, before=before)


def players_cumulative_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative players table season by season (static columns from the
    player's first season) and return the written table."""
    raw, rows, end = _load(spark, data_dir)
    first = raw.agg(F.min("season")).first()[0]
    target = new_table_path(spark, "players")
    load_players_cumulative(spark, rows, target, first, end, new_table_path(spark, "player_seasons_staged"))
    return w.read_written(spark, target, PLAYERS_COLUMNS)


def tier_snapshots(rows: DataFrame, end: int) -> DataFrame:
    """Dense (player, season) spine with pts, scoring_class and is_active; inactive
    seasons repeat the tier of the latest earlier active season."""
    spine = cum.entity_period_spine(rows, "player_name", "season", end, "first_season", "is_active")
    j = spine.join(rows.select(*KEY, "pts"), KEY, "left")
    j = j.withColumn("_tier", F.when(F.col("is_active"), tier("pts", SCORING_CUTS)))
    j = cum.carry_last(j, "player_name", "season", "_tier", "scoring_class")
    return j.select("player_name", "season", "pts", "scoring_class", "is_active")


def player_season_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense grid of (player, season) from each player's first season to END."""
    raw, _, end = _load(spark, data_dir)
    return cum.entity_period_spine(raw, "player_name", "season", end, "first_season", "is_active")


def player_static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the maximum of each slowly changing attribute over all seasons."""
    raw = table(spark, data_dir, "player_seasons")
    cols = ["height", "weight", "college", "country", "draft_year", "draft_round", "draft_number"]
    return cum.static_attributes(raw, "player_name", cols).select("player_name", *cols)


def player_scoring_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring tier of every player in every season of the dense spine."""
    _, rows, end = _load(spark, data_dir)
    return tier_snapshots(rows, end)


def player_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons since the last active one, per player and dense season."""
    raw, _, end = _load(spark, data_dir)
    spine = cum.entity_period_spine(raw, "player_name", "season", end, "first_season", "is_active")
    j = spine.withColumn("_a", F.when(F.col("is_active"), F.col("season")))
    j = cum.carry_last(j, "player_name", "season", "_a", "last_active_season")
    return j.select("player_name", "season", F.col("last_active_season").cast("int"),
                    (F.col("season") - F.col("last_active_season")).cast("int").alias("years_since_last_season"),
                    "is_active")


def latest_snapshot(rows: DataFrame, end: int) -> DataFrame:
    return cum.history_snapshot(rows, "player_name", "season", STATS, end, "season_stats")


def player_history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The END snapshot turned back into one row per player and active season."""
    _, rows, end = _load(spark, data_dir)
    return cum.unnest_history(latest_snapshot(rows, end), "player_name", "season_stats")


def most_improved_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest points per game over the first season's, from the END snapshot."""
    _, rows, end = _load(spark, data_dir)
    return cum.first_last_ratio(latest_snapshot(rows, end), "player_name", "season_stats", "pts",
                                "season")


def _scored(rows: DataFrame) -> DataFrame:
    return rows.withColumn("scoring_class", tier("pts", SCORING_CUTS))


def player_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous value and null-safe change flags of tier and height per present season."""
    _, rows, _ = _load(spark, data_dir)
    flagged = scd.change_flags(_scored(rows), "player_name", "season", ["scoring_class", "height"])
    return flagged.select("player_name", "season", "scoring_class", "previous_scoring_class",
                          "scoring_class_changed", "height", "previous_height", "height_changed",
                          "changed")


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal scoring tier numbered from 1 within each player's present seasons."""
    _, rows, _ = _load(spark, data_dir)
    return scd.streak_ids(_scored(rows), "player_name", "season", ["scoring_class"]).select(
        "player_name", "season", "scoring_class", "streak_id")


def players_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of scoring tier over seasons played; the SCD table is
    overwritten as a whole on each run."""
    _, rows, _ = _load(spark, data_dir)
    hist = scd.scd2_backfill(_scored(rows), "player_name", "season", ["scoring_class"],
                             "start_season", "end_season")
    path = new_table_path(spark, "players_scd")
    w.overwrite_table(hist, path)
    return w.read_written(spark, path, ["player_name", "scoring_class", "start_season", "end_season"])


def scd_snapshot_frame(rows: DataFrame, end: int, as_of: int) -> DataFrame:
    snaps = tier_snapshots(rows, end)
    return scd.scd2_snapshot(snaps, "player_name", "season", ["scoring_class", "is_active"], as_of,
                             "start_season", "end_season", "current_season").select(*SCD_COLUMNS)


def players_scd_snapshot(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Type 2 history of tier and activity over dense snapshots, cut at AS_OF (default
    END), written as the snapshot partition current_season = AS_OF."""
    _, rows, end = _load(spark, data_dir)
    as_of = end if as_of is None else as_of
    path = new_table_path(spark, "players_scd")
    w.overwrite_period(scd_snapshot_frame(rows, end, as_of), path, "current_season", as_of)
    return w.read_partition(spark, path, "current_season", as_of).select(*SCD_COLUMNS)


def advance_players_scd(snapshots: DataFrame, target: str, season: int) -> None:
    """Write the history of ``season`` from the stored history of ``season - 1`` and that
    season's partition of the stored snapshots; a rerun replaces that history partition only."""
    prev = w.read_partition(snapshots.sparkSession, target, "current_season", season - 1)
    cur = read_period(snapshots, "current_season", season)
    nxt = scd.scd2_increment(prev, cur, "player_name", ["scoring_class", "is_active"], season,
                             "start_season", "end_season", "current_season")
    w.overwrite_period(nxt.select(*SCD_COLUMNS), target, "current_season", season)


def players_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored tier/activity history from season END - 1 to END, reading only the stored snapshot of END."""
    snapshots = players_cumulative_backfill(spark, data_dir)
    end = max_of(snapshots, "current_season")
    target = new_table_path(spark, "players_scd")
    before = scd.scd2_snapshot(snapshots.withColumnRenamed("current_season", "season"), "player_name", "season", ["scoring_class", "is_active"],
                               end - 1, "start_season", "end_season", "current_season")
    w.overwrite_period(before.select(*SCD_COLUMNS), target, "current_season", end - 1)
    advance_players_scd(snapshots, target, end)
    return w.read_partition(spark, target, "current_season", end).select(*SCD_COLUMNS)


def players_snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier and activity of each player at END against END - 1, labelled new, changed or unchanged."""
    _, rows, end = _load(spark, data_dir)
    snaps = tier_snapshots(rows, end)
    cur = snaps.where(F.col("season") == end)
    prev = snaps.where(F.col("season") == end - 1)
    return scd.snapshot_compare(prev, cur, "player_name", ["scoring_class", "is_active"])


def player_scd0_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 0: height and weight as first recorded."""
    raw = table(spark, data_dir, "player_seasons")
    return scd.scd0_original(raw, "player_name", "season", ["height", "weight"], "first_season").select(
        "player_name", F.col("first_season").cast("int"), "height", "weight")


def player_scd1_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1: height and weight as most recently recorded."""
    raw = table(spark, data_dir, "player_seasons")
    return scd.scd1_latest(raw, "player_name", "season", ["height", "weight"], "latest_season").select(
        "player_name", F.col("latest_season").cast("int"), "height", "weight")


def player_scd3_original_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3: original and current weight side by side."""
    raw = table(spark, data_dir, "player_seasons")
    return scd.scd3_original_current(raw, "player_name", "season", "weight").select(
        "player_name", F.col("first_period").alias("first_season"), "original_weight",
        F.col("latest_period").alias("latest_season"), "current_weight")


def player_periodic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight at the end of every season from first appearance, carried forward."""
    raw = table(spark, data_dir, "player_seasons")
    end = max_of(raw, "season")
    return scd.periodic_snapshot(raw, "player_name", "season", "weight", end).select(
        "player_name", "season", F.col("weight").cast("int"), "observed")


def player_seasons_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-key audit of the raw sports tables."""
    keys = {"player_seasons": KEY, "games": ["game_id"],
            "game_details": ["game_id", "team_id", "player_id"], "teams": ["team_id"]}
    return q.union_reports([q.check_primary_key(table(spark, data_dir, t), k, t)
                            for t, k in keys.items()])


def player_missing_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons without player rows and days without any web event."""
    seasons = table(spark, data_dir, "player_seasons")
    lo, hi = seasons.agg(F.min("season"), F.max("season")).first()
    events = table(spark, data_dir, "web_events").select(F.to_date("event_time").alias("day"))
    d0, d1 = events.agg(F.min("day"), F.max("day")).first()
    parts = [q.missing_periods(seasons, "season", "player_seasons", lo, hi)]
    if d0 is not None:
        parts.append(q.missing_periods(events, "day", "web_events", d0, d1,
                                       F.expr("INTERVAL 1 DAY"),
                                       lambda c: F.date_format(c, "yyyy-MM-dd")))
    return q.union_reports(parts)


# Independent statements of the results, DuckDB dialect, raw tables as views.

_SEASON_ROWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_name, season ORDER BY
    pts DESC NULLS LAST, gp DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST,
    age DESC NULLS LAST, height DESC NULLS LAST, weight DESC NULLS LAST, college DESC NULLS LAST,
    country DESC NULLS LAST, draft_year DESC NULLS LAST, draft_round DESC NULLS LAST,
    draft_number DESC NULLS LAST, netrtg DESC NULLS LAST, oreb_pct DESC NULLS LAST,
    dreb_pct DESC NULLS LAST, usg_pct DESC NULLS LAST, ts_pct DESC NULLS LAST,
    ast_pct DESC NULLS LAST) AS rn
  FROM player_seasons),
seasons AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""

_TIER_SQL = ("CASE WHEN {m} > 20 THEN 'star' WHEN {m} > 15 THEN 'good' "
             "WHEN {m} > 10 THEN 'average' ELSE 'bad' END")

PLAYER_SEASON_SPINE_SQL = """
WITH firsts AS (SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY 1),
e AS (SELECT max(season) AS end_season FROM player_seasons),
grid AS (SELECT f.player_name, s.season, f.first_season
         FROM firsts f, e, LATERAL (SELECT unnest(range(f.first_season, e.end_season + 1)) AS season) s)
SELECT g.player_name, CAST(g.season AS INTEGER) AS season, g.first_season,
       EXISTS (SELECT 1 FROM player_seasons p WHERE p.player_name = g.player_name AND p.season = g.season) AS is_active
FROM grid g
"""

PLAYER_STATIC_ATTRIBUTES_SQL = """
SELECT player_name, max(height) AS height, max(weight) AS weight, max(college) AS college,
       max(country) AS country, max(draft_year) AS draft_year, max(draft_round) AS draft_round,
       max(draft_number) AS draft_number
FROM player_seasons GROUP BY player_name
"""

PLAYER_SCORING_TIERS_SQL = _SEASON_ROWS_SQL + """,
firsts AS (SELECT player_name, min(season) AS first_season FROM seasons GROUP BY 1),
e AS (SELECT max(season) AS end_season FROM player_seasons),
grid AS (SELECT f.player_name, CAST(s.season AS INTEGER) AS season
         FROM firsts f, e, LATERAL (SELECT unnest(range(f.first_season, e.end_season + 1)) AS season) s)
SELECT g.player_name, g.season, r.pts,
       (SELECT """ + _TIER_SQL.format(m="r2.pts") + """ FROM seasons r2
         WHERE r2.player_name = g.player_name AND r2.season <= g.season
         ORDER BY r2.season DESC LIMIT 1) AS scoring_class,
       r.season IS NOT NULL AS is_active
FROM grid g LEFT JOIN seasons r ON r.player_name = g.player_name AND r.season = g.season
"""

PLAYER_RECENCY_SQL = """
WITH firsts AS (SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY 1),
e AS (SELECT max(season) AS end_season FROM player_seasons),
grid AS (SELECT f.player_name, CAST(s.season AS INTEGER) AS season
         FROM firsts f, e, LATERAL (SELECT unnest(range(f.first_season, e.end_season + 1)) AS season) s),
la AS (SELECT g.player_name, g.season,
          (SELECT max(p.season) FROM player_seasons p
            WHERE p.player_name = g.player_name AND p.season <= g.season) AS last_active_season
       FROM grid g)
SELECT player_name, season, last_active_season,
       CAST(season - last_active_season AS INTEGER) AS years_since_last_season,
       season = last_active_season AS is_active
FROM la
"""

PLAYER_HISTORY_UNNEST_SQL = _SEASON_ROWS_SQL + """
SELECT player_name, season, gp, pts, reb, ast FROM seasons
"""

MOST_IMPROVED_PLAYERS_SQL = _SEASON_ROWS_SQL + """,
fl AS (SELECT player_name, min(season) AS first_season, max(season) AS latest_season
       FROM seasons GROUP BY 1)
SELECT fl.player_name, fl.first_season, fl.latest_season, f.pts AS first_pts, l.pts AS latest_pts,
       CAST(l.pts AS DOUBLE) / CASE WHEN f.pts = 0 THEN 1.0 ELSE CAST(f.pts AS DOUBLE) END AS improvement
FROM fl JOIN seasons f ON f.player_name = fl.player_name AND f.season = fl.first_season
        JOIN seasons l ON l.player_name = fl.player_name AND l.season = fl.latest_season
"""

PLAYER_TIER_CHANGES_SQL = _SEASON_ROWS_SQL + """,
t AS (SELECT player_name, season, """ + _TIER_SQL.format(m="pts") + """ AS scoring_class, height,
        row_number() OVER (PARTITION BY player_name ORDER BY season) AS rn FROM seasons),
l AS (SELECT *, lag(scoring_class) OVER (PARTITION BY player_name ORDER BY season) AS previous_scoring_class,
        lag(height) OVER (PARTITION BY player_name ORDER BY season) AS previous_height FROM t)
SELECT player_name, season, scoring_class, previous_scoring_class,
       CASE WHEN rn > 1 AND scoring_class IS DISTINCT FROM previous_scoring_class THEN 1 ELSE 0 END AS scoring_class_changed,
       height, previous_height,
       CASE WHEN rn > 1 AND height IS DISTINCT FROM previous_height THEN 1 ELSE 0 END AS height_changed,
       CASE WHEN rn > 1 AND (scoring_class IS DISTINCT FROM previous_scoring_class
                             OR height IS DISTINCT FROM previous_height) THEN 1 ELSE 0 END AS changed
FROM l
"""

PLAYER_STREAKS_SQL = _SEASON_ROWS_SQL + """,
t AS (SELECT player_name, season, """ + _TIER_SQL.format(m="pts") + """ AS scoring_class FROM seasons),
f AS (SELECT *, CASE WHEN lag(scoring_class) OVER (PARTITION BY player_name ORDER BY season) = scoring_class
                     OR lag(scoring_class) OVER (PARTITION BY player_name ORDER BY season) IS NULL
                     THEN 0 ELSE 1 END AS flag FROM t)
SELECT player_name, season, scoring_class,
       CAST(1 + sum(flag) OVER (PARTITION BY player_name ORDER BY season
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS streak_id
FROM f
"""

PLAYERS_SCD_BACKFILL_SQL = (_SEASON_ROWS_SQL + """,
t AS (SELECT player_name, season, """ + _TIER_SQL.format(m="pts") + """ AS scoring_class FROM seasons),
f AS (SELECT *, CASE WHEN lag(scoring_class) OVER (PARTITION BY player_name ORDER BY season) = scoring_class
                     THEN 0 ELSE 1 END AS flag FROM t),
s AS (SELECT *, sum(flag) OVER (PARTITION BY player_name ORDER BY season
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak FROM f)
SELECT player_name, scoring_class, CAST(min(season) AS INTEGER) AS start_season,
       CAST(max(season) AS INTEGER) AS end_season
FROM s GROUP BY player_name, streak, scoring_class
""")

PLAYER_SCD0_ORIGINAL_SQL = """
WITH f AS (SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY 1)
SELECT f.player_name, f.first_season, max(p.height) AS height, max(p.weight) AS weight
FROM f JOIN player_seasons p ON p.player_name = f.player_name AND p.season = f.first_season
GROUP BY f.player_name, f.first_season
"""

PLAYER_SCD1_LATEST_SQL = """
WITH f AS (SELECT player_name, max(season) AS latest_season FROM player_seasons GROUP BY 1)
SELECT f.player_name, f.latest_season, max(p.height) AS height, max(p.weight) AS weight
FROM f JOIN player_seasons p ON p.player_name = f.player_name AND p.season = f.latest_season
GROUP BY f.player_name, f.latest_season
"""

PLAYER_SCD3_ORIGINAL_CURRENT_SQL = """
WITH f AS (SELECT player_name, min(season) AS first_season, max(season) AS latest_season
           FROM player_seasons GROUP BY 1)
SELECT f.player_name, f.first_season,
       (SELECT max(weight) FROM player_seasons p WHERE p.player_name = f.player_name AND p.season = f.first_season) AS original_weight,
       f.latest_season,
       (SELECT max(weight) FROM player_seasons p WHERE p.player_name = f.player_name AND p.season = f.latest_season) AS current_weight
FROM f
"""

PLAYER_PERIODIC_SNAPSHOT_SQL = """
WITH firsts AS (SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY 1),
e AS (SELECT max(season) AS end_season FROM player_seasons),
grid AS (SELECT f.player_name, CAST(s.season AS INTEGER) AS season
         FROM firsts f, e, LATERAL (SELECT unnest(range(f.first_season, e.end_season + 1)) AS season) s),
pw AS (SELECT player_name, season, max(weight) AS weight FROM player_seasons GROUP BY 1, 2)
SELECT g.player_name, g.season,
       (SELECT pw.weight FROM pw WHERE pw.player_name = g.player_name AND pw.season <= g.season
          AND pw.weight IS NOT NULL ORDER BY pw.season DESC LIMIT 1) AS weight,
       EXISTS (SELECT 1 FROM pw WHERE pw.player_name = g.player_name AND pw.season = g.season) AS observed
FROM grid g
"""

PLAYERS_SNAPSHOT_COMPARE_SQL = (_SEASON_ROWS_SQL + """,
firsts AS (SELECT player_name, min(season) AS first_season FROM seasons GROUP BY 1),
e AS (SELECT max(season) AS end_season FROM player_seasons),
snap AS (
  SELECT f.player_name, s.season,
         (SELECT """ + _TIER_SQL.format(m="r.pts") + """ FROM seasons r
           WHERE r.player_name = f.player_name AND r.season <= s.season ORDER BY r.season DESC LIMIT 1) AS scoring_class,
         EXISTS (SELECT 1 FROM seasons r WHERE r.player_name = f.player_name AND r.season = s.season) AS is_active
  FROM firsts f, e, LATERAL (SELECT unnest([e.end_season - 1, e.end_season]) AS season) s
  WHERE f.first_season <= s.season)
SELECT c.player_name, p.scoring_class AS old_scoring_class, c.scoring_class AS new_scoring_class,
       p.is_active AS old_is_active, c.is_active AS new_is_active,
       CASE WHEN p.player_name IS NULL THEN 'new'
            WHEN p.scoring_class IS NOT DISTINCT FROM c.scoring_class
             AND p.is_active IS NOT DISTINCT FROM c.is_active THEN 'unchanged' ELSE 'changed' END AS change_type
FROM snap c CROSS JOIN e
LEFT JOIN snap p ON p.player_name = c.player_name AND p.season = e.end_season - 1
WHERE c.season = e.end_season
""")

PLAYER_SEASONS_KEY_CHECK_SQL = """
WITH k AS (
  SELECT 'player_seasons' AS table_name, player_name IS NULL OR season IS NULL AS nk,
         CAST(player_name AS VARCHAR) || '|' || CAST(season AS VARCHAR) AS kv FROM player_seasons
  UNION ALL SELECT 'games', game_id IS NULL, CAST(game_id AS VARCHAR) FROM games
  UNION ALL SELECT 'game_details', game_id IS NULL OR team_id IS NULL OR player_id IS NULL,
         CAST(game_id AS VARCHAR) || '|' || CAST(team_id AS VARCHAR) || '|' || CAST(player_id AS VARCHAR) FROM game_details
  UNION ALL SELECT 'teams', team_id IS NULL, CAST(team_id AS VARCHAR) FROM teams),
g AS (SELECT table_name, kv, nk, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN nk THEN n ELSE 0 END) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE NOT nk AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(CASE WHEN NOT nk THEN n ELSE 0 END) - count(*) FILTER (WHERE NOT nk) AS BIGINT) AS surplus_rows
FROM g GROUP BY table_name
"""

PLAYER_MISSING_SEASONS_SQL = """
WITH b AS (SELECT min(season) AS lo, max(season) AS hi FROM player_seasons),
s AS (SELECT unnest(range(lo, hi + 1)) AS season FROM b),
d AS (SELECT min(CAST(event_time AS DATE)) AS lo, max(CAST(event_time AS DATE)) AS hi FROM web_events),
days AS (SELECT CAST(unnest(range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT 'player_seasons' AS source, CAST(season AS VARCHAR) AS period FROM s
WHERE season NOT IN (SELECT season FROM player_seasons WHERE season IS NOT NULL)
UNION ALL
SELECT 'web_events', strftime(day, '%Y-%m-%d') FROM days
WHERE day NOT IN (SELECT CAST(event_time AS DATE) FROM web_events WHERE event_time IS NOT NULL)
"""

_PLAYERS_SNAPSHOTS_SQL = _SEASON_ROWS_SQL + """,
firsts AS (SELECT player_name, min(season) AS first_season FROM seasons GROUP BY 1),
e AS (SELECT max(season) AS end_season FROM player_seasons),
grid AS (SELECT f.player_name, f.first_season, CAST(s.season AS INTEGER) AS current_season
         FROM firsts f, e, LATERAL (SELECT unnest(range(f.first_season, e.end_season + 1)) AS season) s),
snap AS (
  SELECT g.player_name, g.first_season, g.current_season,
         (SELECT list({'season': r.season, 'gp': r.gp, 'pts': r.pts, 'reb': r.reb, 'ast': r.ast} ORDER BY r.season)
            FROM seasons r WHERE r.player_name = g.player_name AND r.season <= g.current_season) AS season_stats,
         (SELECT max(r.season) FROM seasons r
            WHERE r.player_name = g.player_name AND r.season <= g.current_season) AS last_season
  FROM grid g)
"""

_PLAYERS_SELECT_SQL = """
SELECT s.player_name, st.height, st.college, st.country, st.draft_year, st.draft_round, st.draft_number,
       s.season_stats, """ + _TIER_SQL.format(m="l.pts") + """ AS scoring_class,
       CAST(s.current_season - s.last_season AS INTEGER) AS years_since_last_season,
       s.last_season = s.current_season AS is_active, s.current_season
FROM snap s JOIN seasons l ON l.player_name = s.player_name AND l.season = s.last_season
"""

PLAYERS_CUMULATIVE_BACKFILL_SQL = _PLAYERS_SNAPSHOTS_SQL + """,
st AS (SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
              max(draft_year) AS draft_year, max(draft_round) AS draft_round, max(draft_number) AS draft_number
       FROM player_seasons GROUP BY 1)
""" + _PLAYERS_SELECT_SQL + " JOIN st ON st.player_name = s.player_name"

PLAYERS_CUMULATIVE_LOAD_SQL = _PLAYERS_SNAPSHOTS_SQL + """,
st AS (SELECT r.* FROM seasons r JOIN firsts f ON f.player_name = r.player_name AND f.first_season = r.season)
""" + _PLAYERS_SELECT_SQL + " JOIN st ON st.player_name = s.player_name"

_DENSE_TIERS_SQL = _SEASON_ROWS_SQL + """,
firsts AS (SELECT player_name, min(season) AS first_season FROM seasons GROUP BY 1),
e AS (SELECT max(season) AS end_season FROM player_seasons),
grid AS (SELECT f.player_name, CAST(s.season AS INTEGER) AS season
         FROM firsts f, e, LATERAL (SELECT unnest(range(f.first_season, e.end_season + 1)) AS season) s),
dense AS (
  SELECT g.player_name, g.season,
         (SELECT """ + _TIER_SQL.format(m="r.pts") + """ FROM seasons r WHERE r.player_name = g.player_name
            AND r.season <= g.season ORDER BY r.season DESC LIMIT 1) AS scoring_class,
         EXISTS (SELECT 1 FROM seasons r WHERE r.player_name = g.player_name AND r.season = g.season) AS is_active
  FROM grid g),
cut AS (SELECT d.* FROM dense d, e WHERE d.season <= e.end_season - {lag}),
f2 AS (SELECT *, CASE WHEN lag(scoring_class) OVER w IS NOT DISTINCT FROM scoring_class
                       AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
                       AND lag(season) OVER w IS NOT NULL THEN 0 ELSE 1 END AS flag
       FROM cut WINDOW w AS (PARTITION BY player_name ORDER BY season)),
runs AS (SELECT *, sum(flag) OVER (PARTITION BY player_name ORDER BY season
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f2)
SELECT player_name, scoring_class, is_active, CAST(min(season) AS INTEGER) AS start_season,
       CAST(max(season) AS INTEGER) AS end_season,
       CAST((SELECT end_season FROM e) - {lag} AS INTEGER) AS current_season
FROM runs GROUP BY player_name, run, scoring_class, is_active
"""

PLAYERS_SCD_SNAPSHOT_SQL = _DENSE_TIERS_SQL.replace("{lag}", "0")
PLAYERS_SCD_INCREMENTAL_SQL = _DENSE_TIERS_SQL.replace("{lag}", "0")
