"""Link documents whose word n-grams overlap, with signature trees, and group them.

Two sets that overlap enough share one of their rarest shingles, so only documents that share
one are compared. They stand in a tree whose nodes hold the bits that all or none of their
sets' signatures have, and the range of their sizes. Two nodes are opened against each other
only if signatures and sizes leave room for the overlap asked for. Signatures take a few per
cent of the texts' room; only texts that they cannot tell apart are read again and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.components import connected
from dimforge.llm.sketch import count_hashes, estimate
from dimforge.llm.words import mix, split_words, window_hashes
from dimforge.session import ID_FILTER, discard, session_settings, store

#: Bits of a signature, unless its set's size decides.
BITMAP = 1 << 11
#: Sets of one group whose signatures are compared in one task; larger groups are dealt out as pairs of blocks.
BLOCK = 4000
#: Shingles of one group whose texts are compared in one task; larger groups are dealt out likewise.
BLOCK_SHINGLES = 1_000_000
#: Pairs of nodes compared at once.
STEP = 50_000
#: Shingles looked through for partners in one task.
BUCKET_SHINGLES = 1_000_000
#: Tasks for each core that count shingles.
TASKS_EACH = 2
#: Size classes for each doubling of a set's size.
CLASSES = 8


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word runs; all words as one run if they are fewer."""
    words = split_words(text, lower=True)
    return np.unique(window_hashes(words, min(size, len(words)))) if words else np.zeros(0, np.uint64)


def overlaps(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _set_id(found: np.ndarray) -> int:
    """Equal sets have equal ids (signed, 64 bits); the last byte is the class of the set's size."""
    mixed = int(np.bitwise_xor.reduce(found * (found | np.uint64(1))))
    return (mixed | 255) - 255 + int(CLASSES * np.log2(len(found))) - (1 << 63)


def prefix_tokens(found: np.ndarray, often: np.ndarray, percent: int) -> np.ndarray:
    """The rarest members of a set, of which each set linked with it has one.

    Of two linked sets, the smaller one has the rarest common member among its first ones.
    Bit 32 of each hash is set to 0 for these, and to 1 for the others.
    """
    size = len(found)
    # too few members are left after these to overlap enough without one of them
    some, first = (size + 1 - -(-part * size // whole) for part, whole in ((percent, 100), (2 * percent, 100 + percent)))
    order = np.lexsort((found, often))[:some]
    return (found[order] & ~np.uint64(1 << 32) | (np.arange(some) >= first).astype(np.uint64) << np.uint64(32))[often[order] > 1]


def sharing_sets(tokens: np.ndarray, owners: np.ndarray, percent: int) -> pd.DataFrame:
    """Sets that have a token in common and may be linked by their sizes and its places, as ``token``, ``size``, ``id``.

    ``tokens`` are upper halves of what ``prefix_tokens`` returns, and ``owners`` ids of their sets.
    A half is enough to tell the tokens of a bucket apart; sets that it mixes up are compared in
    vain. Tokens that the same sets share say the same, so one is kept, and ``token`` hashes these sets.
    """
    # sizes of linked sets are at most so many classes apart, and different tokens more
    reach = int(1 + CLASSES * np.log2(100 / percent))
    keys = tokens.astype(np.int64) >> 1 << 9 | owners & 255
    order = np.lexsort((tokens & 1, owners, keys))
    keys, owners, late = keys[order], owners[order], (tokens[order] & 1).astype(bool)
    new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])]
    keys, owners, late = keys[new], owners[new], late[new]
    cuts = np.r_[True, np.diff(keys) > reach]
    group = np.cumsum(cuts) - 1
    # the smaller of two linked sets has the token among its first ones
    least = np.minimum.reduceat(np.where(late, 256, keys & 255), np.flatnonzero(cuts))
    fit = ~late | (least[group] <= keys & 255)
    owners, group = owners[fit], group[fit]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=len(group))
    who = np.add.reduceat(mix(owners.view(np.uint64)), starts).view(np.int64)
    chosen = np.zeros(len(starts), bool)
    chosen[np.unique(who, return_index=True)[1]] = True
    several = np.repeat(chosen & (sizes > 1), sizes)
    return pd.DataFrame({"token": np.repeat(who, sizes)[several], "size": np.repeat(sizes, sizes)[several], "id": owners[several]})


def _bitmap(found: np.ndarray, width: int = BITMAP) -> np.ndarray:
    """A signature: each bit tells whether an odd number of members fall on it.

    Two signatures differ in no more bits than their sets do in members. A wider one, folded
    in half by XOR, is the narrower one of the same set.
    """
    return np.packbits((np.bincount((found % np.uint64(width)).astype(np.int64), minlength=width) & 1).astype(np.uint8))


def _width(size: int, bits_each: int = 1) -> int:
    return max(64, bits_each << (size - 1).bit_length())


class SignatureTree:
    """Levels of nodes from single sets up to a root; each node joins two of the level below.

    A node holds the AND and the OR of its sets' signatures, and the least and greatest of
    their sizes, groups and parts. Only sets of one group and of different parts make pairs,
    unless neither is given. Similar sets should stand together.
    """

    _JOINS = (np.bitwise_and, np.bitwise_or, *[np.minimum, np.maximum] * 3)

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray | None = None, parts: np.ndarray | None = None) -> None:
        groups = np.zeros(len(sizes), np.int64) if groups is None else groups
        self.apart = parts is not None
        parts = groups if parts is None else parts
        self.levels = [(bitmaps, bitmaps, sizes, sizes, groups, groups, parts, parts)]
        while len(self.levels[-1][0]) > 1:
            ends = np.arange(0, len(self.levels[-1][0]), 2)
            self.levels.append(tuple(join.reduceat(x, ends) for join, x in zip(self._JOINS, self.levels[-1])))

    def pairs(self, other: SignatureTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in both trees, of equal height, whose sets may overlap by ``percent``."""
        none = np.zeros(0, np.int64)
        a, b = zip((none, none), *self.some_pairs(other, percent))
        return np.concatenate(a), np.concatenate(b)

    def some_pairs(self, other: SignatureTree, percent: int, once: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same pairs, a bounded number at a time; with ``once``, only those whose first place is less."""
        todo = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            depth, a, b = todo.pop()
            mine, others = self.levels[depth], other.levels[depth]
            inside = (a < len(mine[0])) & (b < len(others[0]))
            if once:
                inside &= a <= b if depth else a < b
            a, b = a[inside], b[inside]
            keep = self.possible(mine, a, others, b, percent, self.apart)
            a, b = a[keep], b[keep]
            if depth:
                a, b = np.repeat(2 * a, 4) + np.tile([0, 0, 1, 1], len(a)), np.repeat(2 * b, 4) + np.tile([0, 1, 0, 1], len(b))
                todo += [(depth - 1, a[i:i + STEP], b[i:i + STEP]) for i in range(0, len(a), STEP)]
            elif len(a):
                yield a, b

    @staticmethod
    def possible(mine: tuple, a: np.ndarray, others: tuple, b: np.ndarray, percent: int, apart: bool) -> np.ndarray:
        """Places of the pairs of nodes below which some two sets may overlap enough."""
        low_a, high_a, from_a, to_a, part_a, last_a = (x[a] for x in mine[2:])
        low_b, high_b, from_b, to_b, part_b, last_b = (x[b] for x in others[2:])
        fit = (from_a <= to_b) & (from_b <= to_a) & (100 * np.minimum(high_a, high_b) >= percent * np.maximum(low_a, low_b))
        if apart:
            fit &= (part_a != last_b) | (part_b != last_a)
        fit = np.flatnonzero(fit)
        a, b = a[fit], b[fit]
        differ = (np.bitwise_count(mine[0][a] & ~others[1][b]).sum(1, dtype=np.int64)
                  + np.bitwise_count(others[0][b] & ~mine[1][a]).sum(1, dtype=np.int64))
        return fit[(100 + percent) * differ <= (100 - percent) * (high_a + high_b)[fit]]


def linked_parts(groups: np.ndarray, sizes: np.ndarray, signatures: list[bytes], percent: int,
                 linked: Callable[[int, int], bool] = lambda a, b: True) -> np.ndarray:
    """For each set, the place of one that stands for all that links within its group connect it with.

    ``groups`` ascend. Sets are linked if their signatures leave room for it and ``linked``
    agrees. All are checked against the first of their group, which joins most large groups of
    similar sets with one check each; a tree finds the other pairs that may join two parts.
    """
    part = np.arange(len(groups))
    starts, ends = np.searchsorted(groups, groups), np.searchsorted(groups, groups, "right")
    widths = np.array(list(map(len, signatures)), np.int64)

    def join(a: np.ndarray, b: np.ndarray) -> None:
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        cuts = np.flatnonzero(np.diff(a, prepend=-1)).tolist()
        for low, high in zip(cuts, [*cuts[1:], len(a)]):
            one, others = a[low], b[low:high]
            group = part[starts[one]:ends[one]]
            while len(others := others[part[others] != part[one]]):
                if linked(one, others[0]):
                    group[group == part[others[0]]] = part[one]
                others = others[1:]

    # signatures of sets that may be linked differ in width by this factor at most
    reach = 1 << (-(-100 // percent) - 1).bit_length()
    for width in np.unique(widths).tolist():
        near = np.flatnonzero((widths >= width) & (widths <= width * reach))
        bits = np.zeros((len(near), width // 8), np.uint64)
        for wide in np.unique(widths[near]).tolist():
            at = np.flatnonzero(widths[near] == wide)
            data = np.frombuffer(b"".join([signatures[i] for i in near[at].tolist()]), np.uint64)
            bits[at] = np.bitwise_xor.reduce(data.reshape(len(at), wide // width, width // 8), axis=1)
        own = groups[near]
        first, places = np.searchsorted(own, own), np.arange(len(near))
        leaves = (bits, bits, *[sizes[near]] * 2, *[own] * 2, *[places] * 2)
        at = SignatureTree.possible(leaves, first, leaves, places, percent, True)
        at = at[np.minimum(widths[near[first[at]]], widths[near[at]]) == width]
        join(near[first[at]], near[at])
        # groups of two are settled, and so are those in one part
        cuts = np.flatnonzero(first == places)
        open_groups = (np.minimum.reduceat(part[near], cuts) < np.maximum.reduceat(part[near], cuts)) & (np.diff(cuts, append=len(near)) > 2)
        rest = np.flatnonzero(np.repeat(open_groups, np.diff(cuts, append=len(near))))
        if len(rest):
            rest = rest[np.lexsort((sizes[near[rest]], part[near[rest]], own[rest]))]
            tree = SignatureTree(bits[rest], sizes[near[rest]], own[rest], part[near[rest]])
            for a, b in tree.some_pairs(tree, percent, once=True):
                a, b = near[rest[a]], near[rest[b]]
                new = np.minimum(widths[a], widths[b]) == width
                join(a[new], b[new])
    return part


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that come sorted by ``key``, in frames that hold all rows of their keys."""
    held = []
    for batch in batches:
        if len(batch):
            keys = batch["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or held[-1]["key"].iloc[-1] != keys[0]):
                yield pd.concat([*held, batch[:cut]])
                held = []
            elif cut:
                yield batch[:cut]
            held.append(batch[cut:])
    if held:
        yield pd.concat(held)


def _links(rows: pd.DataFrame, part: np.ndarray) -> pd.DataFrame:
    ids, moved = rows["id"].to_numpy(), np.flatnonzero(part != np.arange(len(part)))
    return pd.DataFrame({"a": ids[moved], "b": ids[part[moved]]})


def _alike(percent: int):
    """Links between sets of one ``key`` that their signatures cannot tell apart, one for each set at most."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            yield _links(rows, linked_parts(rows["key"].to_numpy(), rows["n"].to_numpy(), rows["signature"].tolist(), percent))

    return join


def _overlapping(size: int, percent: int):
    """Links between texts of one ``key`` that do overlap, one for each text at most."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            rows = rows.drop_duplicates(["key", "id"])
            sets = [shingles(text, size) for text in rows["text"]]
            signatures = [_bitmap(x, _width(len(x), 4)).tobytes() for x in sets]
            yield _links(rows, linked_parts(rows["key"].to_numpy(), np.array(list(map(len, sets))), signatures, percent,
                                            lambda a, b: overlaps(sets[a], sets[b], percent)))

    return join


def _dealt(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Rows by ``key``: one for each group, or for each pair of the blocks that a large group is cut into."""
    rows = rows.withColumn("_blocks", F.greatest(F.lit(1), F.ceil(blocks)).cast("int")).withColumn("_own", F.pmod(F.xxhash64("id"), "_blocks"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return rows.withColumn("key", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_blocks", "_own", "_other")


def _shared_shingles(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """All sets as ``row``, ``doc``, ``id``, ``n``, ``signature``; and those that share a rare shingle, as ``token``, ``size``, ``id``."""
    context = docs.sparkSession.sparkContext
    # each task sends counters of a fixed size, so there are no more tasks than keep all cores busy
    counts = context.broadcast(count_hashes(docs.select("text").coalesce(TASKS_EACH * context.defaultParallelism), lambda part: np.concatenate(
        [shingles(text, size) for text in part.column(0).to_pylist()])))
    words = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, words * (100 - percent) // 600 // BUCKET_SHINGLES + 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                ids, sizes, signatures, tokens = [], [], [], []
                for text in part.column(1).to_pylist():
                    found = shingles(text, size)
                    ids.append(_set_id(found) if len(found) else None)
                    sizes.append(len(found))
                    signatures.append(_bitmap(found, _width(len(found))).tobytes() if len(found) else None)
                    tokens.append(prefix_tokens(found, estimate(counts.value, found), percent) if len(found) else found)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                                  pa.array(signatures, pa.binary()), pa.nulls(len(ids), pa.int32()),
                                                  pa.nulls(len(ids), pa.binary()), pa.nulls(len(ids), pa.binary())], names=names)
                known = {i: t for i, t in zip(ids, tokens) if i is not None}
                if not known:
                    continue
                flat, owner = np.concatenate(list(known.values())), np.repeat(np.array(list(known), np.int64), list(map(len, known.values())))
                place = ((flat & np.uint64((1 << 32) - 1)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(buckets + 1))
                flat = (flat >> np.uint64(32)).astype(np.uint32)
                rows = [(b, flat[order[i:j]].tobytes(), owner[order[i:j]].tobytes())
                        for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
                if rows:
                    b, t, o = zip(*rows)
                    yield pa.RecordBatch.from_arrays([
                        pa.nulls(len(b), pa.int64()), pa.nulls(len(b), part.column(2).type), *[pa.nulls(len(b), pa.int64())] * 2,
                        pa.nulls(len(b), pa.binary()), pa.array(b, pa.int32()), pa.array(t, pa.binary()), pa.array(o, pa.binary())], names=names)

    schema = (f"row long, doc {docs.schema['doc'].dataType.simpleString()}, id long, n long, signature binary, "
              "bucket int, tokens binary, owners binary")
    names = ["row", "doc", "id", "n", "signature", "bucket", "tokens", "owners"]
    found = store(docs.select("row", "text", "doc").mapInArrow(scan, schema), "shingles")

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        return sharing_sets(np.frombuffer(b"".join(rows["tokens"]), np.uint32), np.frombuffer(b"".join(rows["owners"]), np.int64), percent)

    pairs = found.where("bucket is not null").groupBy("bucket").applyInPandas(shared, "token long, size long, id long").distinct()
    result = store(found.where("bucket is null").select("row", "doc", "id", "n", "signature"), "sets"), store(pairs, "shared")
    discard(found)
    return result


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that links connect: ``id``, ``row_hash``, ``n_shingles`` and ``component_id``.

    Two documents link if they share ``percent`` per cent of their distinct ``size``-word
    shingles. ``component_id`` is the least id that links lead to. Texts that are NULL or have
    no words have no shingles and stand alone. ``row_hash`` hashes id and text, and there is
    one result row for each distinct pair of the two. A group of only NULL ids has NULL.

    Documents with equal sets count as one from the start. Signature trees first join the sets
    that share a rare shingle and whose signatures leave room for a link. The texts of each
    cluster that this gives then go to one task, which keeps the true links. Every task returns
    one link for each set at most, so large groups of similar texts do not multiply.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    named, shared = _shared_shingles(docs, size, percent)
    sets = named.where("id is not null").dropDuplicates(["id"])
    by_key = lambda rows: rows.repartition("key").sortWithinPartitions("key")
    signed = _dealt(shared, "token", F.col("size") / BLOCK).select("key", "id").join(sets.select("id", "n", "signature"), "id")
    clusters = connected(store(by_key(signed).mapInPandas(_alike(percent), "a long, b long").distinct(), "candidates"))
    discard(shared)
    clusters = store(clusters.join(sets.select("id", "row", "n"), F.col("node") == F.col("id")).select("component", "id", "row", "n"), "clusters")
    weights = clusters.groupBy("component").agg(F.sum("n").alias("weight"))
    # stored, so that Spark can filter the texts by its rows before it shuffles them; a set alone has nothing to be compared with
    compared = store(clusters.join(weights, "component"), "compared").where("weight > n")
    with session_settings(docs.sparkSession, ID_FILTER):
        texts = _dealt(docs.select("row", "text").join(compared, "row"), "component", F.col("weight") / BLOCK_SHINGLES)
        texts = by_key(texts.select("key", "id", "text"))
        links = store(texts.mapInPandas(_overlapping(size, percent), "a long, b long"), "links")
    joined = named.select("row", "doc", "id", "n").distinct()
    joined = joined.join(connected(links), joined.id == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    least = joined.where("id is not null").groupBy("component").agg(F.min("doc").alias("least"))
    return joined.join(least, "component", "left").select(
        F.col("doc").alias("id"), F.col("row").alias("row_hash"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNull(), F.col("doc")).otherwise(F.col("least")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, that with the least doc_id; others stay as they are.

    Of rows with equal id and text, all but one go; rows without a doc_id stay unless a group
    has a document with one.
    """
    groups = similar_groups(docs)
    kept = groups.where("component_id is null or id <=> component_id").select("row_hash").distinct()
    rows = docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    return rows.join(kept, "row_hash", "left_semi").dropDuplicates(["row_hash"]).select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of five-word shingles and the group of near-duplicates it belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    groups = similar_groups(docs)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"))
    return rows.join(groups, "row_hash").select("doc_id", "n_shingles", "component_id")
