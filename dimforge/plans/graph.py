"""Property-graph jobs over the box scores: vertices, edges and a shared lookup catalog.

Sources: ``game_details`` (one box-score line per game, team and player, with
repeats), ``games`` and ``teams``. Identifiers in the shared graph tables are
decimal text; properties are JSON objects whose NULL members are written as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.props import id_text, json_object
from dimforge.operators import graph as gr
from dimforge.operators import quality as q
from dimforge.operators.facts import dedup_by_key
from dimforge.plans._common import table
from dimforge.session import new_table_path
from dimforge.sources import writers as w

TEAM_ORDER = ["nickname", "city", "abbreviation", "arena", "yearfounded"]
VERTEX_TYPES = ["player", "team", "game"]
EDGE_TYPES = ["plays_in", "shares_team", "plays_against", "plays_on"]
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One box-score line per (game, team, player), the greatest distinct row surviving;
    the deduplicated table is written and returned."""
    gd = table(spark, data_dir, "game_details")
    path = new_table_path(spark, "game_details_dedup")
    w.overwrite_table(dedup_by_key(gd, ["game_id", "team_id", "player_id"]), path)
    return w.read_written(spark, path, gd.columns)


def player_game_lines(gd: DataFrame) -> DataFrame:
    """One line per (game, player): the greatest distinct row by all columns in table order."""
    order = [c for c in gd.columns if c not in ("game_id", "player_id")]
    return dedup_by_key(gd, ["game_id", "player_id"], order)


def _team_props():
    return {"abbreviation": F.col("abbreviation"), "nickname": F.col("nickname"), "city": F.col("city"),
            "arena": F.col("arena"), "year_founded": F.col("yearfounded")}


def team_vertex_frame(teams: DataFrame) -> DataFrame:
    return gr.vertices_map(teams, "team_id", "team", _team_props(), TEAM_ORDER)


def team_vertex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team vertices with a string property map; the vertex table is overwritten."""
    path = new_table_path(spark, "team_vertices")
    w.overwrite_table(team_vertex_frame(table(spark, data_dir, "teams")), path)
    return w.read_written(spark, path, ["identifier", "type", "properties"])


def team_vertices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team vertices with typed JSON properties for the shared vertex table."""
    return gr.vertices_json(table(spark, data_dir, "teams"), "team_id", "team", _team_props(), TEAM_ORDER)


def game_vertices(games: DataFrame) -> DataFrame:
    winner = (F.when(F.col("home_team_wins") == 1, F.col("home_team_id"))
              .when(F.col("home_team_wins") == 0, F.col("visitor_team_id")))
    props = {"season": F.col("season"), "pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"),
             "winning_team": winner}
    return gr.vertices_json(games, "game_id", "game", props, [c for c in games.columns if c != "game_id"])


def player_vertices(gd: DataFrame) -> DataFrame:
    per = (gd.where(F.col("player_id").isNotNull()).groupBy("player_id")
           .agg(F.max("player_name").alias("player_name"), F.count_distinct("game_id").alias("number_of_games")))
    return per.select(id_text("player_id").alias("identifier"), F.lit("player").alias("type"),
                      json_object({"player_name": F.col("player_name"),
                                   "number_of_games": F.col("number_of_games")}).alias("properties"))


def checked_graph_table(spark: SparkSession, df: DataFrame, path: str, key, type_col: str,
                        types, name: str) -> DataFrame:
    """Write a graph table, then fail if its key repeats or a type falls outside the domain."""
    w.overwrite_table(df, path)
    stored = w.read_written(spark, path)
    keys = q.check_primary_key(stored, key, name).first()
    bad = q.check_enum(stored, type_col, types, name).count()
    if keys["null_key_rows"] or keys["duplicate_keys"] or bad:
        raise ValueError(f"{name}: {keys['null_key_rows']} NULL keys, {keys['duplicate_keys']} repeated keys, "
                         f"{bad} values outside {list(types)}")
    return stored


def graph_vertices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shared vertex table with player, team and game vertices."""
    teams = gr.vertices_json(table(spark, data_dir, "teams"), "team_id", "team", _team_props(), TEAM_ORDER)
    games = game_vertices(table(spark, data_dir, "games"))
    players = player_vertices(table(spark, data_dir, "game_details"))
    out = players.unionByName(teams).unionByName(games)
    return checked_graph_table(spark, out, new_table_path(spark, "vertices"), ["identifier", "type"], "type",
                               VERTEX_TYPES, "vertices").select("identifier", "type", "properties")


def _plays_in(lines: DataFrame) -> DataFrame:
    return lines.select(id_text("player_id").alias("subject_identifier"), F.lit("player").alias("subject_type"),
                        id_text("game_id").alias("object_identifier"), F.lit("game").alias("object_type"),
                        F.lit("plays_in").alias("edge_type"), "start_position", "pts", "team_id")


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plays_in edge per player and game."""
    return _plays_in(player_game_lines(table(spark, data_dir, "game_details")))


def _pairs(lines: DataFrame) -> DataFrame:
    return gr.pair_edges(lines, "game_id", "player_id", "team_id", "pts", "shares_team", "plays_against")


def player_player_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player pairs per game as teammates or opponents, with game counts and points."""
    p = _pairs(player_game_lines(table(spark, data_dir, "game_details")))
    return p.select(F.col("subject").alias("subject_player_id"), F.col("object").alias("object_player_id"),
                    "edge_type", F.col("num_groups").alias("num_games"),
                    F.col("subject_measure").alias("subject_points"),
                    F.col("object_measure").alias("object_points"))


def _plays_on(gd: DataFrame) -> DataFrame:
    return gr.affiliation_edges(gd.where(F.col("game_id").isNotNull()), "player_id", "team_id", "game_id")


def player_team_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """plays_on edges from each player to each team played for."""
    e = _plays_on(table(spark, data_dir, "game_details"))
    return e.select("player_id", "team_id", F.col("num_groups").alias("num_games"),
                    F.col("first_group").alias("first_game_id"), F.col("last_group").alias("last_game_id"))


def graph_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shared edge table with all four edge types and JSON properties."""
    gd = table(spark, data_dir, "game_details")
    lines = player_game_lines(gd)
    plays_in = _plays_in(lines).select(*EDGE_KEY, json_object(
        {"start_position": F.col("start_position"), "pts": F.col("pts"),
         "team_id": F.col("team_id")}).alias("properties"))
    pairs = _pairs(lines).select(
        id_text("subject").alias("subject_identifier"), F.lit("player").alias("subject_type"),
        id_text("object").alias("object_identifier"), F.lit("player").alias("object_type"), "edge_type",
        json_object({"num_games": F.col("num_groups"), "subject_points": F.col("subject_measure"),
                     "object_points": F.col("object_measure")}).alias("properties"))
    plays_on = _plays_on(gd).select(
        id_text("player_id").alias("subject_identifier"), F.lit("player").alias("subject_type"),
        id_text("team_id").alias("object_identifier"), F.lit("team").alias("object_type"),
        F.lit("plays_on").alias("edge_type"), json_object({"num_games": F.col("num_groups")}).alias("properties"))
    out = plays_in.unionByName(pairs).unionByName(plays_on)
    return checked_graph_table(spark, out, new_table_path(spark, "edges"), EDGE_KEY, "edge_type", EDGE_TYPES,
                               "edges").select(*EDGE_KEY, "properties")


def dimension_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams, maps and medals merged under one schema: source, identifier, name and a
    map of every other non-NULL attribute."""
    return gr.to_shared_schema({
        "team": (table(spark, data_dir, "teams"), "team_id", "nickname"),
        "map": (table(spark, data_dir, "maps"), "mapid", "name"),
        "medal": (table(spark, data_dir, "medals"), "medal_id", "name"),
    })


# Independent statements of the results, DuckDB dialect, raw tables as views.

_ALL_GD = ("team_id, team_abbreviation, team_city, player_name, nickname, start_position, comment, min, fgm, fga, "
           "fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, stl, blk, \"TO\", pf, pts, plus_minus")


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


GAME_DETAILS_DEDUP_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
           """ + _desc(_ALL_GD.replace("team_id, ", "", 1)) + """) AS rn
           FROM game_details WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

_LINES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY """ + _desc(_ALL_GD) + """) AS rn
           FROM game_details WHERE game_id IS NOT NULL AND player_id IS NOT NULL),
lines AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1)
"""

PLAYER_GAME_EDGES_SQL = _LINES_SQL + """
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       start_position, pts, team_id
FROM lines
"""

PLAYER_PLAYER_EDGES_SQL = _LINES_SQL + """
SELECT a.player_id AS subject_player_id, b.player_id AS object_player_id,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       count(*) AS num_games, sum(CAST(a.pts AS DOUBLE)) AS subject_points, sum(CAST(b.pts AS DOUBLE)) AS object_points
FROM lines a JOIN lines b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY 1, 2, 3
"""

PLAYER_TEAM_EDGES_SQL = """
SELECT player_id, team_id, count(DISTINCT game_id) AS num_games, min(game_id) AS first_game_id,
       max(game_id) AS last_game_id
FROM game_details WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND game_id IS NOT NULL GROUP BY 1, 2
"""

_TEAM_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY nickname DESC NULLS LAST, city DESC NULLS LAST,
             abbreviation DESC NULLS LAST, arena DESC NULLS LAST, yearfounded DESC NULLS LAST) AS rn FROM teams)
"""

TEAM_VERTEX_JOB_SQL = _TEAM_SQL + """
SELECT team_id AS identifier, 'team' AS type,
       MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
            'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM t WHERE rn = 1
"""

TEAM_VERTICES_JSON_SQL = _TEAM_SQL + """
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city, 'arena', arena,
                        'year_founded', yearfounded) AS VARCHAR) AS properties
FROM t WHERE rn = 1
"""

GRAPH_VERTICES_LOAD_SQL = _TEAM_SQL + """,
g AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY game_date_est DESC NULLS LAST,
        game_status_text DESC NULLS LAST, home_team_id DESC NULLS LAST, visitor_team_id DESC NULLS LAST,
        season DESC NULLS LAST, team_id_home DESC NULLS LAST, pts_home DESC NULLS LAST, fg_pct_home DESC NULLS LAST,
        ft_pct_home DESC NULLS LAST, fg3_pct_home DESC NULLS LAST, ast_home DESC NULLS LAST, reb_home DESC NULLS LAST,
        team_id_away DESC NULLS LAST, pts_away DESC NULLS LAST, fg_pct_away DESC NULLS LAST,
        ft_pct_away DESC NULLS LAST, fg3_pct_away DESC NULLS LAST, ast_away DESC NULLS LAST,
        reb_away DESC NULLS LAST, home_team_wins DESC NULLS LAST) AS rn FROM games)
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city, 'arena', arena,
                        'year_founded', yearfounded) AS VARCHAR) AS properties
FROM t WHERE rn = 1
UNION ALL
SELECT CAST(game_id AS VARCHAR), 'game',
       CAST(json_object('season', season, 'pts_home', pts_home, 'pts_away', pts_away, 'winning_team',
            CASE WHEN home_team_wins = 1 THEN home_team_id WHEN home_team_wins = 0 THEN visitor_team_id END) AS VARCHAR)
FROM g WHERE rn = 1
UNION ALL
SELECT CAST(player_id AS VARCHAR), 'player',
       CAST(json_object('player_name', max(player_name), 'number_of_games', count(DISTINCT game_id)) AS VARCHAR)
FROM game_details WHERE player_id IS NOT NULL GROUP BY player_id
"""

GRAPH_EDGES_LOAD_SQL = _LINES_SQL + """
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id) AS VARCHAR) AS properties
FROM lines
UNION ALL
SELECT CAST(a.player_id AS VARCHAR), 'player', CAST(b.player_id AS VARCHAR), 'player',
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END,
       CAST(json_object('num_games', count(*), 'subject_points', sum(CAST(a.pts AS DOUBLE)),
                        'object_points', sum(CAST(b.pts AS DOUBLE))) AS VARCHAR)
FROM lines a JOIN lines b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY a.player_id, b.player_id, CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END
UNION ALL
SELECT CAST(player_id AS VARCHAR), 'player', CAST(team_id AS VARCHAR), 'team', 'plays_on',
       CAST(json_object('num_games', count(DISTINCT game_id)) AS VARCHAR)
FROM game_details WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND game_id IS NOT NULL GROUP BY player_id, team_id
"""

DIMENSION_CATALOG_SQL = """
SELECT 'team' AS source, CAST(team_id AS VARCHAR) AS identifier, nickname AS name,
       map_from_entries(list_filter([{'k': 'abbreviation', 'v': abbreviation}, {'k': 'city', 'v': city},
         {'k': 'arena', 'v': arena}, {'k': 'yearfounded', 'v': CAST(yearfounded AS VARCHAR)}], lambda x: x.v IS NOT NULL)) AS properties
FROM (SELECT DISTINCT * FROM teams)
UNION ALL
SELECT 'map', mapid, name,
       map_from_entries(list_filter([{'k': 'description', 'v': description}], lambda x: x.v IS NOT NULL))
FROM (SELECT DISTINCT * FROM maps)
UNION ALL
SELECT 'medal', CAST(medal_id AS VARCHAR), name,
       map_from_entries(list_filter([{'k': 'sprite_uri', 'v': sprite_uri}, {'k': 'sprite_left', 'v': CAST(sprite_left AS VARCHAR)},
         {'k': 'sprite_top', 'v': CAST(sprite_top AS VARCHAR)}, {'k': 'classification', 'v': classification},
         {'k': 'description', 'v': description}, {'k': 'difficulty', 'v': CAST(difficulty AS VARCHAR)}], lambda x: x.v IS NOT NULL))
FROM (SELECT DISTINCT * FROM medals)
"""
