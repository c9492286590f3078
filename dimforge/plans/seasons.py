"""Season views over the box scores: team standings, and game lines with the player's tier at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.tiers import tier
from dimforge.operators.facts import dedup_by_key
from dimforge.operators.scd import scd2_as_of_join
from dimforge.plans._common import table


def _greatest_first(columns: str) -> str:
    """SQL order that puts the greatest row first, NULL counting as least."""
    return ", ".join(f'"{c}" DESC NULLS LAST' for c in columns.split())


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses, points and rank of every team in every season."""
    games = dedup_by_key(table(spark, data_dir, "games"), ["game_id"], drop_null_keys=False).dropna(
        subset=["season", "team_id_home", "team_id_away", "home_team_wins"])
    won = (F.col("home_team_wins") == 1).cast("long")

    def side(team: str, other: str, wins: F.Column) -> F.Column:
        return F.struct(F.col(f"team_id_{team}").alias("team_id"), wins.alias("won"),
                        *(F.coalesce(F.col(f"pts_{s}").cast("double"), F.lit(0.0)).alias(name) for s, name in ((team, "made"), (other, "given"))))

    sides = games.select("season", F.inline(F.array(side("home", "away", won), side("away", "home", 1 - won))))
    totals = sides.groupBy("season", "team_id").agg(
        F.count("*").alias("games"), F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses"),
        F.sum("made").alias("points_for"), F.sum("given").alias("points_against")).withColumn("win_pct", F.col("wins") / F.col("games"))
    return totals.withColumn("season_rank", F.rank().over(Window.partitionBy("season").orderBy(F.desc("win_pct"))))


TEAM_SEASON_STANDINGS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY """ + _greatest_first(
    "game_date_est game_status_text home_team_id visitor_team_id season team_id_home pts_home fg_pct_home ft_pct_home fg3_pct_home "
    "ast_home reb_home team_id_away pts_away fg_pct_away ft_pct_away fg3_pct_away ast_away reb_away home_team_wins") + """) AS place
  FROM games),
valid AS (
  SELECT * FROM ranked WHERE place = 1 AND season IS NOT NULL AND team_id_home IS NOT NULL
    AND team_id_away IS NOT NULL AND home_team_wins IS NOT NULL),
sides AS (
  SELECT season, team_id_home AS team_id, CAST(home_team_wins = 1 AS INT) AS won, pts_home AS made, pts_away AS given FROM valid
  UNION ALL
  SELECT season, team_id_away, CAST(home_team_wins <> 1 AS INT), pts_away, pts_home FROM valid),
totals AS (
  SELECT season, team_id, count(*) AS games, CAST(sum(won) AS BIGINT) AS wins, CAST(sum(1 - won) AS BIGINT) AS losses,
         sum(coalesce(CAST(made AS DOUBLE), 0)) AS points_for, sum(coalesce(CAST(given AS DOUBLE), 0)) AS points_against
  FROM sides GROUP BY season, team_id)
SELECT *, wins / games AS win_pct, CAST(rank() OVER (PARTITION BY season ORDER BY wins / games DESC) AS INT) AS season_rank
FROM totals"""


def player_season_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game line with the scoring tier of the player's latest season up to the game's season."""
    lines = dedup_by_key(table(spark, data_dir, "game_details"), ["game_id", "team_id", "player_id"], drop_null_keys=False)
    games = table(spark, data_dir, "games").groupBy("game_id").agg(F.max("season").alias("season"))
    links = table(spark, data_dir, "player_links").groupBy("player_id").agg(F.max("player_name").alias("season_player"))
    lines = lines.select("game_id", "team_id", "player_id", "pts").join(games, "game_id", "left").join(links, "player_id", "left")
    seasons = table(spark, data_dir, "player_seasons")
    first = ["pts", "gp", "reb", "ast"]
    best = dedup_by_key(seasons, ["player_name", "season"], [*first, *(c for c in seasons.columns if c not in [*first, "player_name", "season"])])
    tiers = best.select(F.col("player_name").alias("season_player"), F.col("season").alias("tier_season"), tier("pts").alias("scoring_class"),
                        F.lead("season").over(Window.partitionBy("player_name").orderBy("season")).alias("next_season"))
    return scd2_as_of_join(tiers, lines, "season_player", "season", "tier_season", "next_season", half_open=True).select(
        "game_id", "team_id", "player_id", "season", "pts", "season_player", "tier_season", "scoring_class")


PLAYER_SEASON_AS_OF_JOIN_SQL = """
WITH lines AS (
  SELECT game_id, team_id, player_id, pts FROM game_details
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY """ + _greatest_first(
    "team_abbreviation team_city player_name nickname start_position comment min fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct "
    "oreb dreb reb ast stl blk TO pf pts plus_minus") + """) = 1),
seasons AS (
  SELECT player_name, season, pts FROM player_seasons WHERE player_name IS NOT NULL AND season IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY pts DESC NULLS LAST) = 1),
known AS (
  SELECT lines.*, g.season, l.season_player FROM lines
  LEFT JOIN (SELECT game_id, max(season) AS season FROM games GROUP BY game_id) g USING (game_id)
  LEFT JOIN (SELECT player_id, max(player_name) AS season_player FROM player_links GROUP BY player_id) l USING (player_id))
SELECT game_id, team_id, player_id, k.season, k.pts, season_player, s.season AS tier_season,
       CASE WHEN s.season IS NULL THEN NULL WHEN s.pts > 20 THEN 'star' WHEN s.pts > 15 THEN 'good'
            WHEN s.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
FROM known k ASOF LEFT JOIN seasons s ON k.season_player = s.player_name AND k.season >= s.season"""
