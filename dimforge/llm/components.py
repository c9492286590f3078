"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import store


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links ``a``, ``b`` (long).

    Alternates two steps until every node has one link only, to a node that has none itself:
    every node's greater neighbours, then its lesser ones, are linked to the least node it
    knows. Each step is a few joins on nodes, and the number of links never grows, so a hub or
    a long chain needs no special case.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        star = both.where("v > u").join(least, "u").selectExpr("v as u", "m as v").where("u <> v").distinct()
        star = store(star, "stars")
        least = star.groupBy("u").agg(F.min("v").alias("m"))
        edges = star.join(least, "u").selectExpr("v as u", "m as v").where("u <> v").union(least).distinct()
        edges = store(edges, "stars")
        ends = edges.selectExpr("u as node", "1 as up").union(edges.selectExpr("v", "0"))
        if ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or (ups = 1 and least = 0)").isEmpty():
            break
    return edges.selectExpr("u as node", "v as component").union(edges.selectExpr("v", "v").distinct())
