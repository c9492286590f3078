"""Multiplayer match jobs: bucketed fact tables, bucket joins, star join and leaderboards.

Sources: ``matches`` (one row per match), ``match_details`` (one row per player in a
match), ``medals_matches_players`` (one row per medal type a player earned in a
match) and the fixed lookups ``medals`` and ``maps``. The three facts are stored
hash-bucketed on match_id into the same 16 buckets, so joining them on match_id
reads matching buckets side by side with no shuffle. Lookups are broadcast by hint
because they are fixed-size tables that do not grow with the facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators import enrich as en
from dimforge.operators import scd
from dimforge.operators.ratings import rate_period
from dimforge.plans._common import max_of, table
from dimforge.plans.web import load_daily_snapshots
from dimforge.session import ID_FILTER, NO_BROADCAST, new_table_path, session_settings
from dimforge.sources import writers as w
from dimforge.sources.readers import table_path

BUCKETS = 16
FACTS = ["matches", "match_details", "medals_matches_players"]
STAR_COLUMNS = ["match_id", "player_gamertag", "player_total_kills", "player_total_deaths", "mapid",
                "map_name", "playlist_id", "is_team_game", "completion_date", "medal_id", "medal_name",
                "medal_count"]


#: Joins of facts read buckets side by side: none is broadcast, and match_id alone may line up their rows.
BUCKET_SETTINGS = NO_BROADCAST | {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def write_match_buckets(spark: SparkSession, data_dir: str, rewrite: bool = True, buckets: int = BUCKETS) -> dict[str, str]:
    """Write the three facts bucketed by match_id into ``buckets`` buckets; matches are also
    partitioned by the date of completion_date. Returns the catalog table names.

    Names are derived from the source files, their sizes and times; with ``rewrite=False``
    tables of the same files in the session catalog are reused instead of written again.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, t) for t in FACTS]).select("path", "length", "modificationTime"))  # contents are not read
    seen = files.agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0
    tag = f"{seen & (1 << 64) - 1:016x}"
    names = {t: f"{t}_bucketed_{buckets}_{tag}" for t in FACTS}
    if not rewrite and all(spark.catalog.tableExists(n) for n in names.values()):
        return names
    for t in FACTS:
        df = table(spark, data_dir, t)
        part = []
        if t == "matches":
            df = df.withColumn("completion_day", F.to_date("completion_date"))
            part = ["completion_day"]
        w.write_bucketed(df, names[t], new_table_path(spark, f"{t}_bucketed"), "match_id", buckets, part)
    return names


def match_bucketed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per bucketed table: rows and distinct match ids read back."""
    names = write_match_buckets(spark, data_dir)
    reports = [spark.table(n).agg(F.count("*").alias("rows"), F.count_distinct("match_id").alias("match_ids"))
               .select(F.lit(f"{t}_bucketed").alias("table_name"), "rows", "match_ids")
               for t, n in names.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


BUCKET_JOIN_COLUMNS = ["match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
                       "mapid", "playlist_id", "is_team_game", "completion_date"]


def bucketed_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Sort-merge join of two tables bucketed alike on ``key``: no exchange on either side."""
    return left.hint("merge").join(right, key)


def match_bucketed_join(spark: SparkSession, data_dir: str, day: _dt.date | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Player match lines joined to their matches through the co-bucketed tables.

    With ``day`` only matches completed on it are joined, which reads one partition of them.
    """
    names = write_match_buckets(spark, data_dir, rewrite=False, buckets=buckets)
    done = spark.table(names["matches"])
    if day is not None:
        done = done.where(F.col("completion_day") == F.lit(day))
    return bucketed_join(spark.table(names["match_details"]), done, "match_id").select(*BUCKET_JOIN_COLUMNS)


def star_join(details: DataFrame, matches: DataFrame, awards: DataFrame, medals: DataFrame,
              maps: DataFrame) -> DataFrame:
    """Match lines x matches, left-joined to awards on (match, player), with broadcast lookups.

    Awards are joined on match and player together, so a line has one row per medal
    it earned, or one row with NULL medal columns.
    """
    lines = bucketed_join(details, matches, "match_id")
    j = lines.join(awards.hint("merge"), ["match_id", "player_gamertag"], "left")
    j = j.join(F.broadcast(medals.select("medal_id", F.col("name").alias("medal_name"))), "medal_id", "left")
    j = j.join(F.broadcast(maps.select("mapid", F.col("name").alias("map_name"))), "mapid", "left")
    return j.select(*[F.col("count").alias("medal_count") if c == "medal_count" else F.col(c)
                      for c in STAR_COLUMNS])


def star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    names = write_match_buckets(spark, data_dir, rewrite=False)
    return star_join(spark.table(names["match_details"]), spark.table(names["matches"]),
                     spark.table(names["medals_matches_players"]), table(spark, data_dir, "medals"),
                     table(spark, data_dir, "maps"))


def match_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide, stored fact row per match line and medal award, for match analytics.

    Awards join on match and player, but lie bucketed by match alone. BUCKET_SETTINGS let
    Spark read them bucket by bucket all the same, and hold only while the table is written.
    """
    path = new_table_path(spark, "match_star")
    with session_settings(spark, BUCKET_SETTINGS):
        star_rows(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def top_avg_kills(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Players with the highest mean kills per match."""
    md = table(spark, data_dir, "match_details")
    per = (md.groupBy("player_gamertag")
           .agg(F.avg("player_total_kills").alias("avg_kills"), F.count_distinct("match_id").alias("matches"))
           .where(F.col("avg_kills").isNotNull()))
    return en.top_k(per, "avg_kills", "player_gamertag", k).select("rank", "player_gamertag", "avg_kills",
                                                                   "matches")


def top_playlists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Playlists with the most distinct matches."""
    m = table(spark, data_dir, "matches").where(F.col("playlist_id").isNotNull())
    per = m.groupBy("playlist_id").agg(F.count_distinct("match_id").alias("matches"))
    return en.top_k(per, "matches", "playlist_id", k).select("rank", "playlist_id", "matches")


def _map_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "maps").select("mapid", F.col("name").alias("map_name"))


def top_maps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Maps with the most distinct matches, grouped by map id."""
    m = table(spark, data_dir, "matches").where(F.col("mapid").isNotNull())
    per = m.groupBy("mapid").agg(F.count_distinct("match_id").alias("matches"))
    top = en.top_k(per, "matches", "mapid", k)
    return top.join(F.broadcast(_map_names(spark, data_dir)), "mapid", "left").select(
        "rank", "mapid", "map_name", "matches")


def top_maps_by_medal(spark: SparkSession, data_dir: str, medal: str = "Killing Spree",
                      k: int = 10) -> DataFrame:
    """Maps on which the named medal (every medal id with that name) is won most."""
    ids = table(spark, data_dir, "medals").where(F.col("name") == F.lit(medal)).select("medal_id")
    awards = table(spark, data_dir, "medals_matches_players").join(F.broadcast(ids), "medal_id", "left_semi")
    # summed per match before meeting matches, so a match contributes one row however many awards
    per_match = awards.groupBy("match_id").agg(F.sum("count").alias("_n"))
    on_map = per_match.join(table(spark, data_dir, "matches").select("match_id", "mapid"), "match_id")
    per = (on_map.where(F.col("mapid").isNotNull()).groupBy("mapid")
           .agg(F.sum("_n").cast("bigint").alias("medal_count")))
    top = en.top_k(per, "medal_count", "mapid", k)
    return top.join(F.broadcast(_map_names(spark, data_dir)), "mapid", "left").select(
        "rank", "mapid", "map_name", "medal_count")


def match_layout_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored size of the star-joined match rows under different within-file sort orders."""
    candidates = {"unsorted": None, "by_playlist": ["playlist_id", "mapid"],
                  "by_map": ["mapid", "playlist_id"], "by_match": ["match_id"]}
    report = w.compare_layouts(spark, match_star_join(spark, data_dir), candidates, new_table_path(spark, "match_layouts"))
    order = F.create_map(*[x for i, label in enumerate(candidates) for x in (F.lit(label), F.lit(i))])
    # four rows, one per candidate
    best = Window.orderBy("total_bytes", order[F.col("layout")])
    return (report.withColumn("smallest", F.row_number().over(best) == 1)
            .select("layout", "rows", "num_files", "total_bytes", "smallest"))


def matches_broadcast_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with map names from the broadcast map table and a ds date string."""
    m = table(spark, data_dir, "matches")
    out = en.broadcast_enrich(m, _map_names(spark, data_dir), "mapid", ts="completion_date")
    return out.select("match_id", "mapid", "map_name", "playlist_id", "is_team_game", "completion_date", "ds")


def player_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: matches, wins, kills, deaths and medals; medals are summed on their
    own grain first, so they never multiply match lines."""
    md = table(spark, data_dir, "match_details")
    lines = md.groupBy("player_gamertag").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("did_win") == 1, F.col("match_id"))).alias("wins"),
        F.sum("player_total_kills").cast("bigint").alias("total_kills"),
        F.sum("player_total_deaths").cast("bigint").alias("total_deaths"))
    medals = (table(spark, data_dir, "medals_matches_players").groupBy("player_gamertag")
              .agg(F.sum("count").cast("bigint").alias("medals")))
    return (lines.join(medals, "player_gamertag", "left")
            .select("player_gamertag", "matches", "wins", "total_kills", "total_deaths",
                    F.coalesce("medals", F.lit(0)).cast("bigint").alias("medals")))


# Independent statements of the results, DuckDB dialect, raw tables as views.

MATCH_BUCKETED_TABLES_SQL = """
SELECT 'matches_bucketed' AS table_name, count(*) AS rows, count(DISTINCT match_id) AS match_ids FROM matches
UNION ALL SELECT 'match_details_bucketed', count(*), count(DISTINCT match_id) FROM match_details
UNION ALL SELECT 'medals_matches_players_bucketed', count(*), count(DISTINCT match_id) FROM medals_matches_players
"""

MATCH_BUCKETED_JOIN_SQL = """
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths, m.mapid, m.playlist_id,
       m.is_team_game, m.completion_date
FROM match_details d JOIN matches m ON m.match_id = d.match_id
"""

MATCH_STAR_JOIN_SQL = """
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths, m.mapid, mp.name AS map_name,
       m.playlist_id, m.is_team_game, m.completion_date, a.medal_id, md.name AS medal_name, a.count AS medal_count
FROM match_details d JOIN matches m ON m.match_id = d.match_id
LEFT JOIN medals_matches_players a ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
LEFT JOIN medals md ON md.medal_id = a.medal_id
LEFT JOIN maps mp ON mp.mapid = m.mapid
"""

TOP_AVG_KILLS_SQL = """
WITH p AS (SELECT player_gamertag, avg(player_total_kills) AS avg_kills, count(DISTINCT match_id) AS matches
           FROM match_details GROUP BY 1 HAVING avg(player_total_kills) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY avg_kills DESC, player_gamertag) AS INTEGER) AS rank, player_gamertag,
       avg_kills, matches
FROM p ORDER BY avg_kills DESC, player_gamertag LIMIT 10
"""

TOP_PLAYLISTS_SQL = """
WITH p AS (SELECT playlist_id, count(DISTINCT match_id) AS matches FROM matches WHERE playlist_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY matches DESC, playlist_id) AS INTEGER) AS rank, playlist_id, matches
FROM p ORDER BY matches DESC, playlist_id LIMIT 10
"""

TOP_MAPS_SQL = """
WITH p AS (SELECT mapid, count(DISTINCT match_id) AS matches FROM matches WHERE mapid IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(row_number() OVER (ORDER BY matches DESC, mapid) AS INTEGER) AS rank, mapid, matches
      FROM p ORDER BY matches DESC, mapid LIMIT 10)
SELECT t.rank, t.mapid, m.name AS map_name, t.matches FROM t LEFT JOIN maps m ON m.mapid = t.mapid
"""

TOP_MAPS_BY_MEDAL_SQL = """
WITH p AS (SELECT m.mapid, CAST(sum(a.count) AS BIGINT) AS medal_count
           FROM medals_matches_players a JOIN matches m ON m.match_id = a.match_id
           WHERE a.medal_id IN (SELECT medal_id FROM medals WHERE name = 'Killing Spree') AND m.mapid IS NOT NULL
           GROUP BY 1),
t AS (SELECT CAST(row_number() OVER (ORDER BY medal_count DESC, mapid) AS INTEGER) AS rank, mapid, medal_count
      FROM p ORDER BY medal_count DESC, mapid LIMIT 10)
SELECT t.rank, t.mapid, m.name AS map_name, t.medal_count FROM t LEFT JOIN maps m ON m.mapid = t.mapid
"""

MATCHES_BROADCAST_ENRICH_SQL = """
SELECT x.match_id, x.mapid, m.name AS map_name, x.playlist_id, x.is_team_game, x.completion_date,
       strftime(x.completion_date, '%Y-%m-%d') AS ds
FROM matches x LEFT JOIN maps m ON m.mapid = x.mapid
"""

PLAYER_MATCH_SUMMARY_SQL = """
WITH l AS (SELECT player_gamertag, count(DISTINCT match_id) AS matches,
                  count(DISTINCT CASE WHEN did_win = 1 THEN match_id END) AS wins,
                  CAST(sum(player_total_kills) AS BIGINT) AS total_kills,
                  CAST(sum(player_total_deaths) AS BIGINT) AS total_deaths
           FROM match_details GROUP BY 1),
m AS (SELECT player_gamertag, CAST(sum(count) AS BIGINT) AS medals FROM medals_matches_players GROUP BY 1)
SELECT l.*, coalesce(m.medals, 0) AS medals FROM l LEFT JOIN m USING (player_gamertag)
"""


# ---------------------------------------------------------------- match days and standings

MATCH_DAY = "match_day date, player_gamertag string, matches long, wins long, kills long, deaths long, assists long"


def match_day_results(details: DataFrame, matches: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """Each player's results per completion day, from tables bucketed on match_id; with ``day`` only that day's."""
    done = matches.where(F.col("completion_day").isNotNull() if day is None else F.col("completion_day") == F.lit(day))
    total = lambda c: F.coalesce(F.sum(f"player_total_{c}"), F.lit(0)).alias(c)
    return bucketed_join(details, done.select("match_id", "completion_day"), "match_id").groupBy(
        F.col("completion_day").alias("match_day"), "player_gamertag").agg(
        F.count("*").alias("matches"), F.count_if(F.col("did_win") == 1).alias("wins"), *map(total, ("kills", "deaths", "assists")))


def player_match_days_load(spark: SparkSession, data_dir: str, day: _dt.date | None = None, target: str | None = None) -> DataFrame:
    """Load each player's match results by completion day into a table partitioned by that day.

    With ``day`` only that day's matches are read and only its partition of ``target`` (a new
    table by default) is replaced, also by nothing where no match was completed.
    """
    names = write_match_buckets(spark, data_dir, rewrite=False)
    target = target or new_table_path(spark, "player_match_days")
    with session_settings(spark, BUCKET_SETTINGS | ID_FILTER):
        results = match_day_results(spark.table(names["match_details"]), spark.table(names["matches"]), day)
        if day is None:
            w.overwrite_partitions(results, target, ["match_day"])
        else:
            w.overwrite_period(results, target, "match_day", day)
    columns = [field.split()[0] for field in MATCH_DAY.split(", ")]
    stored = spark.read.schema(MATCH_DAY).parquet(target)
    return (stored if day is None else stored.where(F.col("match_day") == F.lit(day))).select(*columns)


def player_period_end_standings(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Each player's match record as it stood at every ``grain`` end (day, month or year), carried through idle ones."""
    matches = table(spark, data_dir, "matches").where("completion_date is not null")
    lines = table(spark, data_dir, "match_details").join(matches.select("match_id", "completion_date"), "match_id").select(
        "player_gamertag", F.to_date("completion_date").alias("day"), F.lit(1).alias("matches_to_date"),
        (F.col("did_win") == 1).cast("int").alias("wins_to_date"), F.col("player_total_kills").alias("kills_to_date"))
    sums = ["matches_to_date", "wins_to_date", "kills_to_date"]
    end = max_of(matches.select(F.to_date("completion_date").alias("day")), "day")
    return scd.calendar_snapshot(lines.fillna(0, sums), "player_gamertag", "day", sums, end, grain, "last_match_date", "played")


PLAYER_MATCH_DAYS_LOAD_SQL = """
SELECT CAST(m.completion_date AS DATE) AS match_day, player_gamertag, count(*) AS matches, count(*) FILTER (did_win = 1) AS wins,
       CAST(coalesce(sum(player_total_kills), 0) AS BIGINT) AS kills, CAST(coalesce(sum(player_total_deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(player_total_assists), 0) AS BIGINT) AS assists
FROM match_details JOIN matches m USING (match_id) WHERE m.completion_date IS NOT NULL GROUP BY 1, 2
"""

PLAYER_PERIOD_END_STANDINGS_SQL = """
WITH l AS (SELECT player_gamertag, CAST(completion_date AS DATE) AS day, did_win, player_total_kills AS kills
           FROM match_details JOIN matches USING (match_id) WHERE completion_date IS NOT NULL),
g AS (SELECT player_gamertag, CAST(unnest(generate_series(date_trunc('month', min(day)),
        (SELECT max(completion_date) FROM matches), INTERVAL 1 MONTH)) AS DATE) AS start FROM l GROUP BY 1)
SELECT player_gamertag, last_day(start) AS period_end, count(*) AS matches_to_date, count(*) FILTER (did_win = 1) AS wins_to_date,
       CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills_to_date, max(day) AS last_match_date, max(day) >= start AS played
FROM g JOIN l USING (player_gamertag) WHERE day <= last_day(start) GROUP BY player_gamertag, start
"""


# ---------------------------------------------------------------- skill ratings

def match_results(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Who won and who lost which match in the week that begins on ``event_date``, a Monday."""
    done = matches.where("completion_date is not null").select("match_id", F.date_trunc("week", "completion_date").cast("date").alias("event_date"))
    return details.where("did_win is not null").join(done, "match_id").select(
        "event_date", "match_id", "player_gamertag", (F.col("did_win") == 1).alias("won"))


def player_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's skill rating after every week played, built from the stored ratings of the week before."""
    results = match_results(table(spark, data_dir, "match_details"), table(spark, data_dir, "matches"))
    target = new_table_path(spark, "skill_ratings")
    weeks = [row[0] for row in results.select("event_date").distinct().orderBy("event_date").collect()]
    with session_settings(spark, NO_BROADCAST):  # else every week's ratings would pass through the driver
        load_daily_snapshots(spark, results, target, weeks, lambda prev, week, _: rate_period(prev, week, "player_gamertag", "match_id", "won"),
                             period_col="week_start")
    rated = "player_gamertag string, matches long, wins long, expected_wins double, rating double, week_start date"
    stored = spark.read.schema(rated).parquet(target) if weeks else spark.createDataFrame([], rated)
    return stored.where("matches > 0").select("player_gamertag", "week_start", "matches", "wins", "expected_wins", "rating")
