"""Skill ratings from the results of matches between two sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rating of a player without a match, the most that a period can change it, and the lead that makes a win ten times as likely.
START, CHANGE, SCALE = 1500.0, 32.0, 400.0


def rate_period(prev: DataFrame | None, results: DataFrame, player: str, match: str, won: str) -> DataFrame:
    """Every player's rating after a period, from the ratings before it and the period's ``results``.

    ``results`` has one row for each player in a match; ``won`` is true or false. A match counts if
    both occur. What a player is expected to achieve follows from the opponents' mean rating, and
    the rating moves by the mean difference from it. ``matches``, ``wins`` and ``expected_wins``
    are 0 for players who sat the period out. ``prev`` is a result of this function, or None.
    """
    if prev is None:
        rated = results.withColumn("before", F.lit(START))
    else:
        rated = results.join(prev.select(player, F.col("rating").alias("before")), player, "left").fillna(START, ["before"])
    in_match = Window.partitionBy(match)
    mean = {side: F.avg(F.when(F.col(won) == side, F.col("before"))).over(in_match) for side in (True, False)}
    rated = rated.withColumn("opponents", F.when(F.col(won), mean[False]).otherwise(mean[True])).where("opponents is not null")
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("opponents") - F.col("before")) / SCALE))
    played = rated.groupBy(player).agg(F.count("*").alias("matches"), F.count_if(won).alias("wins"),
                                       F.sum(expected).alias("expected_wins"), F.max("before").alias("before"))
    after = F.col("before") + CHANGE * (F.col("wins") - F.col("expected_wins")) / F.col("matches")
    played = played.select(player, "matches", "wins", "expected_wins", after.alias("rating"))
    if prev is None:
        return played
    both = prev.select(player, F.col("rating").alias("kept")).join(played, player, "full")
    return both.select(player, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matches", "wins", "expected_wins")],
                       F.coalesce("rating", "kept").alias("rating"))
