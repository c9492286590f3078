"""Short codes for vectors: codebooks learnt with cover trees that move whole subtrees at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.rows import packed_rows, unpacked_rows
from dimforge.llm.vectors import squared_distances, summed, usable, whole_numbers
from dimforge.session import new_table_path

#: Vectors under one tree; a task builds as many trees as it has such blocks.
BLOCK = 4096
#: Points for each centre of the lowest level; they are compared one by one.
LEAF = 16


class CoverTree:
    """Points under nested centres, ordered so that every subtree is a stretch of them.

    The centres of each level lie more than the level's distance apart, which halves from
    level to level, and every point below a centre's level is within it of some centre.
    ``order`` holds the points' places; ``nodes`` has a row (level, first point, centre, squared
    radius) for each subtree.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray) -> None:
        self.points, self.order, self.nodes = points[order], order, nodes

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        # each next centre is the point farthest from all before it, so any first few are a level
        away = lambda i: np.square(points - points[i]).sum(1)
        points = points.astype(np.int64)
        nearest, owner = away(0), np.zeros(len(points), np.int64)
        centres, reach = [0], [int(nearest.max())]
        while len(centres) * LEAF < len(points) and reach[-1]:
            distance = away(i := int(nearest.argmax()))
            owner[distance < nearest] = len(centres)
            nearest = np.minimum(nearest, distance)
            centres.append(i)
            reach.append(int(nearest.max()))
        sizes, limit = [1], reach[0] // 4
        while sizes[-1] < len(centres):
            sizes.append(next((k + 1 for k, r in enumerate(reach) if r <= limit), len(centres)))
            limit //= 4
        sizes = sorted(set(sizes))
        middle, paths = points[centres], [owner]
        for size in reversed(sizes[:-1]):  # a centre that a level lacks goes to the nearest one that it has
            parents = squared_distances(middle, middle[:size]).argmin(1)
            parents[:size] = np.arange(size)
            paths.append(parents[paths[-1]])
        order = np.lexsort(paths)
        nodes = []
        for level, path in enumerate(reversed(paths)):
            path = path[order]
            starts = np.flatnonzero(np.diff(path, prepend=-1))
            radius = np.maximum.reduceat(np.square(points[order] - middle[path]).sum(1), starts)
            nodes.append(np.column_stack([np.full(len(starts), level), starts, np.array(centres)[path[starts]], radius]))
        nodes = np.concatenate(nodes)
        nodes[:, 2] = np.argsort(order)[nodes[:, 2]]
        return cls(points, order, nodes)

    def assign(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of points (first, end) and the codebook entry nearest to all of each; ties go to the lower entry."""
        waiting, found = np.ones(len(self.order), bool), []
        for level in range(int(self.nodes[-1, 0]) + 1):
            _, starts, centres, radius = self.nodes[self.nodes[:, 0] == level].T
            sizes = np.diff(starts, append=len(self.order))
            live = np.flatnonzero(waiting[starts])
            distances = squared_distances(self.points[centres[live]], codebook)
            entry = distances.argmin(1)
            if len(codebook) > 1:
                # no point is farther than the radius from the centre, so none can prefer the second nearest
                near, second = np.sqrt(np.partition(distances, 1, axis=1)[:, :2]).T
                sure = (radius[live] == 0) | (second - near > 2 * np.sqrt(radius[live]) + 1e-6)
                live, entry = live[sure], entry[sure]
            found.append((starts[live], starts[live] + sizes[live], entry))
            done = np.zeros(len(starts), bool)
            done[live] = True
            waiting &= ~np.repeat(done, sizes)
        rest = np.flatnonzero(waiting)
        found.append((rest, rest + 1, squared_distances(self.points[rest], codebook).argmin(1)))
        return tuple(map(np.concatenate, zip(*found)))

    def sums(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points are nearest to each entry, and their sum, from cumulative sums over the tree's order."""
        first, end, entry = self.assign(codebook)
        upto = np.vstack([np.zeros_like(self.points[:1]), np.cumsum(self.points, axis=0)])
        counts, sums = np.zeros(len(codebook), np.int64), np.zeros(codebook.shape, np.int64)
        np.add.at(counts, entry, end - first)
        np.add.at(sums, entry, upto[end] - upto[first])
        return counts, sums

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance, in the points' first order."""
        first, end, entry = self.assign(codebook)
        by_start = np.argsort(first)
        entries = np.repeat(entry[by_start], (end - first)[by_start])
        back = np.argsort(self.order)
        return entries[back], np.square(self.points - codebook[entries]).sum(1)[back]


def _plant(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of rows with their points and one cover tree for each part of the vectors."""
    tree = pa.struct([("order", pa.list_(pa.int32())), ("nodes", pa.list_(pa.int64()))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(low, BLOCK)
                flat = rows.column("point").flatten()
                points = flat.to_numpy().reshape(rows.num_rows, -1)
                trees = [CoverTree.of(p) for p in np.split(points, parts, axis=1)]
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [one(rows.column("row")), one(flat), pa.array([[{"order": t.order, "nodes": t.nodes.ravel()} for t in trees]], pa.list_(tree))],
                    names=["rows", "points", "trees"])

    schema = vectors.selectExpr("array(row) as rows", "point as points",
                                "cast(null as array<struct<order:array<int>,nodes:array<bigint>>>) as trees").schema
    return vectors.mapInArrow(blocks, schema)


def _trees(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.Array, list[CoverTree]]]:
    """The rows and trees of each stored block."""
    for i in range(batch.num_rows):
        rows, stored = batch.column("rows")[i].values, batch.column("trees")[i].values
        points = batch.column("points")[i].values.to_numpy().reshape(len(rows), -1).astype(np.int64)
        yield rows, [CoverTree(p, stored[k]["order"].values.to_numpy(), stored[k]["nodes"].values.to_numpy().reshape(-1, 4))
                     for k, p in enumerate(np.split(points, parts, axis=1))]


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Replace each vector by a short code: for each of its ``parts``, the number of the nearest codebook entry.

    Components count as whole numbers, ``scale`` times their value, rounded down, so results
    are exact and do not depend on how the table is dealt out. A part's codebook starts as that
    part of the ``entries`` vectors (256 at most) with the smallest ids, and each of ``rounds``
    moves every entry to the mean, rounded down, of the parts nearest to it. Each round reads
    trees stored once; only sums and codebooks, whose size the parameters bound, reach the driver.

    Returns the rows with ``code`` (two hex digits for each part) and ``error`` (squared distance
    from the entries) in place of the vector, and the codebooks as an array (part, entry,
    component). Input columns named ``code`` or ``error`` are replaced; others pass. Rows without
    a vector of ``dims`` finite components are left out; NULL ids come last in the choice of
    entries; repeated rows count each time; an empty table gives an empty result.
    """
    results, width = ["code", "error"], dims // parts
    spark, vector = vectors.sparkSession, F.col(vector_col)
    kept = packed_rows(vectors.where(usable(vector, dims)), results, (vector_col,), id=F.col(id_col), point=whole_numbers(vector, scale))
    start = kept.select("id", "point").orderBy(F.col("id").asc_nulls_last(), "point").limit(entries).collect()
    books = np.array([row.point for row in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    path = new_table_path(spark, "cover_trees")
    _plant(kept.select("row", "point"), parts).write.parquet(path)
    blocks = spark.read.parquet(path)

    def moved(books: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for _, trees in _trees(batch, parts):
                    for k, tree in enumerate(trees):
                        more = tree.sums(books[k])
                        counts[k] += more[0]
                        sums[k] += more[1]
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": counts[part, entry],
                                              "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

        new = books.copy()
        found = summed(blocks.mapInArrow(add, "part int, entry int, n long, sums array<long>"), ["part", "entry"], width)
        for place, (n, sums) in found.items():
            new[place] = [x // n for x in sums]
        return new

    for _ in range(rounds if start else 0):
        books = moved(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in _trees(batch, parts):
                entry, error = zip(*[tree.nearest(book) for tree, book in zip(trees, books)])
                codes = [bytes(row).hex() for row in np.column_stack(entry).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([rows, pa.array(codes, pa.string()), pa.array(np.sum(error, axis=0))], names=["row", *results])

    schema = kept.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return unpacked_rows(blocks.mapInArrow(encode, schema), results), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    path = new_table_path(spark, "vector_codes")
    coded.select("vec_id", "label", "code", "error").write.parquet(path)
    coded = spark.read.parquet(path)
    # written, so that Spark knows the size of the totals when it chooses a join
    path = new_table_path(spark, "label_errors")
    coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label").write.parquet(path)
    totals = spark.read.parquet(path)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
