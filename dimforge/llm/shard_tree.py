"""Place documents in shards by weighted hash draws in a tree of regions, racks and shards.

Each document goes down from the root: at every level, each branch draws an exponential
waiting time from the document's id, divided by the branch's summed weight, and the least draw
wins. So branches get documents in proportion to their weights, and a changed weight alters the
draws of that shard and of the branches above it only: documents move into or out of these.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def shard_layout(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """``shards`` equal shards: ``per_rack`` in each rack, ``racks`` racks in each region.

    Shards that do not fill a region have one each, so that a further shard takes documents
    only into itself, as long as it does not complete a region.
    """
    tree: Tree = {}
    full = shards // (per_rack * racks) * per_rack * racks
    for shard in range(shards):
        rack = shard // per_rack
        place = (f"region{rack // racks}", f"rack{rack}") if shard < full else (f"single{shard}", "rack")
        tree.setdefault(place[0], {}).setdefault(place[1], {})[shard] = 1.0
    return tree


def _least_draw(key: Column, above: str, branches: dict[str, float] | dict[int, float]) -> Column:
    """The branch of ``above`` with the least draw; a branch's draws are the same whatever else is in the tree."""
    def draw(branch: str | int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{above}/{branch}")), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(branch).alias("branch"))

    draws = [draw(branch, weight) for branch, weight in branches.items()]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["branch"]


def _below(chosen: Column, options: dict[str, Column]) -> Column:
    """The option of the ``chosen`` branch; only that one is computed."""
    case = F
    for branch, option in options.items():
        case = case.when(chosen == branch, option)
    return case


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", name: str = "_place") -> DataFrame:
    """Add ``name``: a struct of ``region``, ``rack`` and ``shard`` for each row.

    Only the key decides, so repeated rows go together, and rows with a NULL key all go to one
    shard. Weights must be positive. A column already called ``name`` is replaced.
    """
    key, place = F.col(f"`{key}`"), F.col(name)
    weight = {region: {rack: sum(shards.values()) for rack, shards in racks.items()} for region, racks in tree.items()}
    docs = docs.withColumn(name, F.struct(key.alias("key"), _least_draw(
        key, "", {region: sum(racks.values()) for region, racks in weight.items()}).alias("region")))
    docs = docs.withColumn(name, place.withField("rack", _below(place.region, {
        region: _least_draw(place.key, region, racks) for region, racks in weight.items()})))
    docs = docs.withColumn(name, place.withField("shard", _below(place.region, {
        region: _below(place.rack, {rack: _least_draw(place.key, f"{region}/{rack}", shards) for rack, shards in racks.items()})
        for region, racks in tree.items()})))
    return docs.withColumn(name, place.dropFields("key"))


def number_slots(rows: DataFrame, group: str, order: list[str], slot: str = "slot", part_rows: int = 20_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as ``slot`` (long).

    A group may hold any share of the rows, so it is numbered in hashed parts of about
    ``part_rows`` rows; each part starts where the counts of those before it end. Rows equal
    in all ``order`` columns take neighbouring numbers in either order.
    """
    parts = max(1, math.ceil(rows.count() / part_rows))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_rows"))
    before = sizes.selectExpr("_group", "_of", "coalesce(sum(_rows) over (partition by _group order by _of "
                              "rows between unbounded preceding and 1 preceding), 0) as _before")
    within = rows.withColumn("_row", F.expr(f"row_number() over (partition by {group}, _part order by {', '.join(order)})"))
    joined = within.join(before, within[group].eqNullSafe(before._group) & (within._part == before._of))
    return joined.withColumn(slot, (F.col("_before") + F.col("_row") - 1).cast("long")).select(*rows.drop("_part").columns, slot)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Each document's shard among ``shards`` equal ones, its place there, and its shard with one more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(assign_shards(docs, shard_layout(shards)), shard_layout(shards + 1), name="_grown")
    rows = placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("_place.shard").alias("shard"),
                         F.col("_grown.shard").alias("grown_shard"), F.col("_place.rack").alias("rack"),
                         F.col("_place.region").alias("region"))
    return number_slots(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack")
