"""Vector codes, vector clusters and SentencePiece ids against plain versions, with odd rows."""

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from dimforge.llm.cover_tree import CoverTree, compress_vectors, vector_codes
from dimforge.llm.piece_merges import PieceEncoder, decode_pieces, document_pieces, encode_pieces
from dimforge.llm.simplex import PIVOTS, Simplex, cluster_vectors, nearest, vector_clusters
from dimforge.llm.vectors import squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, Code string, cluster string, row int"


def squares(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def lloyd(points, centres, rounds):
    """Plain Lloyd rounds on lists of whole numbers, then a last assignment."""
    nearest_to = lambda p: min(range(len(centres)), key=lambda k: (squares(p, centres[k]), k))
    for _ in range(rounds):
        groups = defaultdict(list)
        for p in points:
            groups[nearest_to(p)].append(p)
        centres = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else old for k, old in enumerate(centres)]
    return [nearest_to(p) for p in points], centres


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors of 8 components: clumps, copies, ties, NULLs, odd numbers and odd lengths."""
    rnd = random.Random(5)
    middles = [[rnd.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    near = lambda m: [x + rnd.gauss(0, 0.2) for x in m]
    rows = [near(rnd.choice(middles)) for _ in range(400)] + [[0.5] * 8] * 60 + [[-0.0] * 8, [1e30] * 8, [-0.0001] * 8]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [1.0] * 7]
    rows = [(i, v, rnd.choice([0, 1, None]), "x", "y", 3) for i, v in enumerate(rows + odd)]
    return spark.createDataFrame([*rows, rows[3], (None, [0.1] * 8, 1, None, None, None)], SCHEMA).repartition(3).cache()


def kept(rows, scale):
    whole = lambda v: [max(-1 << 27, min(1 << 27, math.floor(scale * x))) for x in v]
    fine = lambda v: v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)
    return [(r.vec_id, whole(r.embedding)) for r in rows if fine(r.embedding)]


def test_codes_match_plain_rounds(vectors):
    rows = sorted(kept(vectors.collect(), 1024), key=lambda r: (r[0] is None, r[0] or 0))
    got, books = compress_vectors(vectors, dims=8, parts=2, entries=7, rounds=3)
    assert got.columns == ["vec_id", "label", "cluster", "row", "code", "error"]
    want = [["", 0] for _ in rows]
    for part in (slice(0, 4), slice(4, 8)):
        points = [v[part] for _, v in rows]
        entries, book = lloyd(points, points[:7], 3)
        assert books[part.start // 4].tolist() == book
        for out, p, k in zip(want, points, entries):
            out[0] += f"{k:02x}"
            out[1] += squares(p, book[k])
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.vec_id, r.code, r.error) for r in got.collect()), key=key) == sorted(((i, *w) for (i, _), w in zip(rows, want)), key=key)


def test_clusters_match_plain_rounds(vectors):
    rows = kept(vectors.collect(), 64)
    draw = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    got, centroids = cluster_vectors(vectors, dims=8, clusters=6)
    assert got.columns == ["vec_id", "label", "Code", "row", "cluster", "distance"]
    clusters, want = lloyd([v for _, v in rows], [v for _, v in sorted(rows, key=draw)[:6]], 3)
    assert centroids.tolist() == want
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got.collect()), key=key) == sorted(
        ((i, k, squares(v, want[k])) for (i, v), k in zip(rows, clusters)), key=key)


def test_tables_without_vectors(vectors):
    for none in (vectors.where("vec_id < 0"), vectors.where("embedding is null")):
        assert compress_vectors(none)[0].collect() == [] and cluster_vectors(none)[0].collect() == []
    one = vectors.where("vec_id = 9")
    assert [r.code for r in compress_vectors(one, dims=8)[0].collect()] == ["00000000"]
    assert [(r.cluster, r.distance) for r in cluster_vectors(one, dims=8)[0].collect()] == [(0, 0)]


def test_tree_levels_cover_and_separate():
    rnd = np.random.default_rng(2)
    points = np.vstack([rnd.integers(0, 900, (1500, 3)), np.tile([[5, 5, 5]], (200, 1))])
    tree = CoverTree.of(points)
    assert sorted(tree.order) == list(range(len(points)))
    widest = None
    for level in range(tree.nodes[-1, 0] + 1):
        centres = tree.points[tree.nodes[tree.nodes[:, 0] == level, 2]]
        between = squared_distances(centres, centres) + np.eye(len(centres), dtype=int) * 10 ** 9
        cover = squared_distances(tree.points, centres).min(1).max()
        assert between.min() >= cover and (widest is None or cover < widest)
        widest = cover


def test_subtrees_go_whole_where_no_point_can_differ():
    rnd = np.random.default_rng(6)
    middles = np.array([[0, 0, 0], [900, 0, 0], [0, 900, 0]])
    tree = CoverTree.of(middles[rnd.integers(0, 3, 3000)] + rnd.integers(-40, 40, (3000, 3)))
    first, end, entry = tree.assign(middles)
    assert len(first) == 3 and (end - first).sum() == 3000
    between = np.vstack([middles, [[450, 0, 0]]])  # halfway: some clumps stay ambiguous at the top
    assert (tree.nearest(between)[0] == squared_distances(tree.points[np.argsort(tree.order)], between).argmin(1)).all()


def test_bounds_hold_and_rule_out_centroids():
    rnd = np.random.default_rng(4)
    centroids = rnd.integers(-60, 60, (16, 64))
    points = centroids[rnd.integers(0, 16, 500)] + rnd.integers(-9, 9, (500, 64))
    simplex = Simplex(centroids)
    a, c = simplex.apexes(points), simplex.apexes(centroids)
    true = np.sqrt(squared_distances(points, centroids))
    lower = np.sqrt(np.square(a[:, None] - c).sum(2))
    upper = np.sqrt(np.square(a[:, None] - c * np.r_[np.ones(c.shape[1] - 1), -1]).sum(2))
    assert len(simplex.pivots) == PIVOTS and (lower <= true + 1e-6).all() and (true <= upper + 1e-6).all()
    assert (lower <= upper.min(1, keepdims=True)).mean() < 0.3
    assert (nearest(points, a, centroids, c)[0] == true.argmin(1)).all()


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(model):
    codec, rnd = PieceEncoder(model), random.Random(11)
    bits = ["a", "aa", "th", "e", "ing", " ", "  ", "\n", "▁", "é", "é", "日本", "😀", "\x00", "0", ".", "<s>", "</s>", "<0x0A>", "\t"]
    pieces = [codec.model.id_to_piece(i).replace("▁", " ") for i in range(300, 31000, 7)]
    texts = [None, "", " ", "   ", "a" * 5001, "=-" * 30_000, "a b " * 20_000] + [
        "".join(rnd.choices(rnd.choice([bits, pieces]), k=rnd.choice([2, 9, 60]))) for _ in range(1500)]
    want = [codec.model.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)] == want


def test_pieces_round_trip(spark, model):
    texts = ["Plain words.", "  two  spaces ", "line\nbreak\t", "日本 😀 é", "", None, "Plain words."]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, IDS string, source int")
    coded = encode_pieces(docs, model)
    assert coded.columns == ["doc_id", "text", "source", "ids"]
    back = {r.doc_id: r.decoded for r in decode_pieces(coded, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(docs.where("doc_id < 0"), model).collect() == []


def test_results_have_their_digests(spark, data_root, model):
    from sentencepiece import SentencePieceProcessor
    data_dir = f"{data_root}/odd"
    sha = lambda data: hashlib.sha256(data).hexdigest()
    library = SentencePieceProcessor(model_file=model)
    want = {}
    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        want[row.doc_id] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids).encode()))
    assert {r[0]: tuple(r)[1:] for r in document_pieces(spark, data_dir).collect()} == want

    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    ids, labels = [r.vec_id for r in table], {r.vec_id: r.label for r in table}
    codes = {r.vec_id: r for r in vector_codes(spark, data_dir).collect()}
    assert sorted(codes) == ids
    by_label = defaultdict(int)
    for i, r in codes.items():
        by_label[labels[i]] += r.error
    assert all(r.label_error == by_label[labels[i]] for i, r in codes.items())
    points = np.floor(1024 * np.array([r.embedding for r in table])).astype(np.int64)
    books = []
    for part in np.split(points, 4, axis=1):
        book = part[:256].copy()
        for _ in range(4):
            near = squared_distances(part, book).argmin(1)
            for k in set(near.tolist()):
                book[k] = part[near == k].sum(0) // (near == k).sum()
        books.append(book)
    assert {r.codebooks_sha256 for r in codes.values()} == {sha(",".join(map(str, np.array(books).ravel().tolist())).encode())}

    points = np.floor(64 * np.array([r.embedding for r in table])).astype(np.int64).tolist()
    start = [p for _, p in sorted(zip(ids, points), key=lambda r: sha(f"1:{r[0]}".encode()))[:16]]
    clusters, centroids = lloyd(points, start, 3)
    distance = [squares(p, centroids[k]) for p, k in zip(points, clusters)]
    inertia = [sum(d for d, k in zip(distance, clusters) if k == c) for c in range(16)]
    digest = [sha(",".join(map(str, c)).encode()) for c in centroids]
    assert {tuple(r) for r in vector_clusters(spark, data_dir).collect()} == {
        (i, k, d, inertia[k], sum(inertia), digest[k]) for i, k, d in zip(ids, clusters, distance)}
