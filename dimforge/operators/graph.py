"""Property-graph tables (vertices and edges with JSON or map properties) and additivity.

``separation`` walks a graph of shared groups without making its edges. Edges between members of the
same group (players of one game) come from a self-join on the group key after the
facts are reduced to one row per (group, member); the join output is exactly the
pairs the result lists, and adaptive execution splits an oversized group's partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.props import json_object, string_map
from dimforge.operators._cols import names
from dimforge.operators.facts import dedup_by_key


def vertices_json(df: DataFrame, id_col: str, vertex_type: str, props: Mapping[str, Column],
                  order: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated (identifier, type, JSON properties) vertices; NULL members kept as null."""
    src = dedup_by_key(df, [id_col], order) if order is not None else df
    return src.select(F.col(id_col).cast("string").alias("identifier"),
                      F.lit(vertex_type).alias("type"), json_object(props).alias("properties"))


def vertices_map(df: DataFrame, id_col: str, vertex_type: str, props: Mapping[str, Column],
                 order: Sequence[str]) -> DataFrame:
    """Deduplicated vertices with a string map of properties; the id keeps its type."""
    src = dedup_by_key(df, [id_col], order)
    return src.select(F.col(id_col).alias("identifier"), F.lit(vertex_type).alias("type"),
                      string_map(props).alias("properties"))


def pair_edges(members: DataFrame, group: str, member: str, side: str, measure: str,
               same_type: str, other_type: str) -> DataFrame:
    """Each pair of distinct members of a group once, larger id as subject.

    ``same_type`` when both have the same non-NULL ``side``, else ``other_type``.
    Aggregated over groups: group count and each side's summed measure.
    """
    a = members.select(F.col(group), F.col(member).alias("_s"), F.col(side).alias("_s_side"),
                       F.col(measure).alias("_s_m"))
    b = members.select(F.col(group), F.col(member).alias("_o"), F.col(side).alias("_o_side"),
                       F.col(measure).alias("_o_m"))
    pairs = a.join(b, group).where(F.col("_s") > F.col("_o"))
    etype = F.when(F.col("_s_side").isNotNull() & (F.col("_s_side") == F.col("_o_side")),
                   F.lit(same_type)).otherwise(F.lit(other_type))
    return (pairs.groupBy(F.col("_s").alias("subject"), F.col("_o").alias("object"),
                          etype.alias("edge_type"))
            .agg(F.count("*").alias("num_groups"),
                 F.sum(F.col("_s_m").cast("double")).alias("subject_measure"),
                 F.sum(F.col("_o_m").cast("double")).alias("object_measure")))


def affiliation_edges(facts: DataFrame, member: str, side: str, group: str) -> DataFrame:
    """One edge per distinct (member, side) with the group count and first/last group."""
    return (facts.where(F.col(member).isNotNull() & F.col(side).isNotNull())
            .groupBy(member, side)
            .agg(F.count_distinct(group).alias("num_groups"), F.min(group).alias("first_group"),
                 F.max(group).alias("last_group")))


def to_shared_schema(sources: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Unlike tables merged under a source tag.

    Each source gives (df, identifier column, name column); every other column goes
    into a string map that leaves out NULL values. Exact repeated rows count once.
    """
    parts = []
    for tag, (df, id_col, name_col) in sources.items():
        others = {c: F.col(c) for c in df.columns if c not in (id_col, name_col)}
        parts.append(df.distinct().select(
            F.lit(tag).alias("source"), F.col(id_col).cast("string").alias("identifier"),
            F.col(name_col).cast("string").alias("name"),
            string_map(others, drop_nulls=True).alias("properties")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def additivity_check(df: DataFrame, window: str, entity: str, dimension: str) -> DataFrame:
    """Is ``dimension`` additive for distinct ``entity`` counts within each ``window``?

    Sums the per-dimension-value distinct counts and compares them with the distinct
    count of the window; a NULL dimension value counts as a value.
    """
    per_value = (df.groupBy(window, dimension).agg(F.count_distinct(entity).alias("_n"))
                 .groupBy(window).agg(F.sum("_n").cast("bigint").alias("summed_users")))
    total = df.groupBy(window).agg(F.count_distinct(entity).alias("distinct_users"))
    return (total.join(per_value, window)
            .withColumn("overcount", (F.col("summed_users") - F.col("distinct_users")).cast("bigint"))
            .withColumn("is_additive", F.col("overcount") == 0)
            .select(window, "distinct_users", "summed_users", "overcount", "is_additive"))


def rollup_additive(preagg: DataFrame, to_dims: Sequence[str], sums: Sequence[str],
                    counts: Mapping[str, str] | None = None) -> DataFrame:
    """Coarser totals from pre-aggregates: each measure summed to ``to_dims``.

    Sums are right for additive measures. Distinct counts do not add up, so ``counts`` maps
    the name of each to a column of stored sketches (``hll_sketch_agg``), which are merged and
    estimated: an entity seen in several parts counts once.
    """
    merged = [F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name) for name, sketch in (counts or {}).items()]
    return preagg.groupBy(*names(to_dims)).agg(*[F.sum(s).cast("bigint").alias(s) for s in sums], *merged)


def separation(memberships: DataFrame, member: str, group: str, start, target: str, steps_col: str = "degrees") -> DataFrame:
    """How many shared groups lead from ``start`` to each member at least; NULL where none do.

    A breadth-first search over (member, group) rows that never makes pairs of members. Each
    step reads the last stored frontier, finds the groups of its members and stores the new
    members of those groups, under ``target``. Members met again can only come from the last
    two frontiers, so earlier ones are not read.
    """
    spark = memberships.sparkSession
    memberships.where(F.col(member).isNotNull() & F.col(group).isNotNull()).select(member, group).distinct().write.parquet(f"{target}/links")
    links = spark.read.parquet(f"{target}/links")
    schema = links.select(member).schema

    def stored(rows: DataFrame, step: int) -> DataFrame:
        path = f"{target}/steps/{steps_col}={step}"
        rows.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    step = 0
    last = frontier = stored(links.where(F.col(member) == F.lit(start)).select(member).distinct(), 0)
    while not frontier.isEmpty():
        step += 1
        groups = links.join(frontier, member, "left_semi").select(group).distinct()
        met = links.join(groups, group, "left_semi").select(member).distinct()
        last, frontier = frontier, stored(met.join(frontier.union(last), member, "left_anti"), step)
    reached = spark.read.schema(f"`{member}` {dict(links.dtypes)[member]}, `{steps_col}` int").parquet(f"{target}/steps")
    return memberships.select(member).distinct().join(reached, member, "left")
