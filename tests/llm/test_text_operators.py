"""Text operators against brute-force versions, on small made-up texts with odd rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm import (chats, decontaminate, line_rules, packing, personal_data, repeats, shard_tree, signature_tree,
                          sketch, token_store, url_lists)
from dimforge.llm.components import connected
from dimforge.llm.tokens import ChunkEncoder
from dimforge.session import NO_BROADCAST, session_settings, store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(SPACE, text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, NULLs, repeated rows, one long line."""
    rnd = random.Random(7)
    prose = lambda n: " ".join(rnd.choice("alpha beta gamma delta river stone über café light, wind. Cloud".split()) + str(rnd.randrange(60))
                               for _ in range(n))
    base, passage = prose(160), prose(60)
    near = base.split(" ")
    near[80] = "changed"
    texts = [base, base, " ".join(near), prose(30) + "\n" + passage + " " + prose(9), passage + "\t" + prose(20), None, "", "  \n ",
             "one two", "One two", "same line.\nsame line.\n" * 9, prose(5000), "x" * 5000]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None, None)], SCHEMA).cache()


def test_groups_match_all_pairs(docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        w = words((row.text or "").lower())
        sets[row.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = signature_tree.similar_groups(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got if r.id is not None} == {i: (len(s), least[i]) for i, s in sets.items()}
    assert [r.component_id for r in got if r.id is None] == [0]
    kept = signature_tree.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in least if least[i] == i}


def test_tree_finds_every_overlapping_pair():
    rnd = np.random.default_rng(3)
    sets = [np.unique(rnd.integers(0, 400, rnd.integers(1, 90)).astype(np.uint64)) for _ in range(37)]
    sets += [s[:-1] for s in sets if len(s) > 9]
    tree = signature_tree.SignatureTree(np.stack([signature_tree._bitmap(s) for s in sets]), np.array(list(map(len, sets))))
    found = set(zip(*map(np.ndarray.tolist, tree.pairs(tree, 75))))
    true = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if signature_tree.overlaps(a, b, 75)}
    assert true <= found and len(found) < len(sets) ** 2 / 2


def test_parts_match_a_plain_search_with_one_link_for_each_set():
    rnd = np.random.default_rng(5)
    sets, groups = [], []
    for group in range(12):
        base = np.unique(rnd.integers(0, 1 << 62, rnd.integers(1, 400)).astype(np.uint64))
        for _ in range(rnd.integers(1, 40)):  # near copies, of which some pairs link and others do not
            sets.append(np.unique(np.r_[base[rnd.random(len(base)) < 0.87], rnd.integers(0, 1 << 62, 2).astype(np.uint64)]))
            groups.append(group)
    least = list(range(len(sets)))
    linked = [(i, j) for i in least for j in range(i) if groups[i] == groups[j] and signature_tree.overlaps(sets[i], sets[j], 75)]
    for _ in range(9):
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    signatures = [signature_tree._bitmap(s, signature_tree._width(len(s))).tobytes() for s in sets]
    rows = pd.DataFrame({"key": groups, "id": range(len(sets)), "n": list(map(len, sets)), "signature": signatures})
    part = signature_tree.linked_parts(rows["key"].to_numpy(), rows["n"].to_numpy(), signatures, 75,
                                       lambda a, b: signature_tree.overlaps(sets[a], sets[b], 75))
    assert len({*zip(part.tolist(), least)}) == len({*least}) == len({*part.tolist()})
    # groups may be cut anywhere between batches
    found = pd.concat(signature_tree._alike(75)(iter([rows[:50], rows[50:51], rows[51:]])))
    assert len(linked) > len(sets) > len(found) and found["a"].is_unique


def test_sets_that_may_link_share_a_token_and_others_are_left_out():
    rnd, sets = np.random.default_rng(7), []
    base = np.zeros(0, np.uint64)
    for size in rnd.integers(1, 400, 150):  # near copies in pairs; each pair also shares a passage with the next one
        base = np.r_[rnd.integers(0, 1 << 62, size).astype(np.uint64), base[:size // 9]]
        sets += [np.unique(base), np.unique(np.r_[base[rnd.random(len(base)) < 0.9], rnd.integers(0, 1 << 62, 2).astype(np.uint64)])]
    ids = [signature_tree._set_id(s) for s in sets]
    tokens = [signature_tree.prefix_tokens(s, np.full(len(s), 2), 75) for s in sets]  # counts that tell nothing apart
    halves = (np.concatenate(tokens) >> np.uint64(32)).astype(np.uint32)
    found = signature_tree.sharing_sets(halves, np.repeat(ids, list(map(len, tokens))), 75)
    assert (found.groupby("token")["id"].nunique() == found.groupby("token")["size"].first()).all()
    together = {(a, b) for _, group in found.groupby("token")["id"] for a in group for b in group if a != b}
    linked = {(a, b) for a, s in zip(ids, sets) for b, t in zip(ids, sets) if a != b and signature_tree.overlaps(s, t, 75)}
    sharing = {(a, b) for a, s in zip(ids, tokens) for b, t in zip(ids, tokens) if a != b and len(np.intersect1d(s >> np.uint64(33), t >> np.uint64(33)))}
    assert len(linked) > 100 and linked <= together and len(together - linked) < len(sharing - linked) * 0.6
    assert signature_tree.sharing_sets(np.array([3, 5], np.uint32), np.array(ids[:2]), 75).empty


def test_counters_are_packed_by_the_weight_of_their_bytes():
    for kind in (np.uint8, np.uint32):
        counts = np.random.default_rng(1).poisson(1, (sketch.ROWS, 1 << 16)).astype(kind)
        counts[0, :3] = np.iinfo(kind).max
        packed = sketch._packed(counts)
        assert np.array_equal(sketch._unpacked(packed, kind), counts)
        assert len(packed) < counts.size / 2


def test_repeats_match_all_windows(docs):
    rows = docs.collect()
    order = lambda r: (r.doc_id is None, r.doc_id or 0)
    first = {}
    for row in sorted(rows, key=order):
        w = words(row.text)
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i:i + 50]), order(row))
    for row in repeats.drop_repeats(docs).collect():
        w = words(row.text)
        stay = [True] * len(w)
        for i in range(len(w) - 49):
            if first[tuple(w[i:i + 50])] < order(row):
                stay[i:i + 50] = [False] * 50
        assert row._kept == " ".join(x for x, s in zip(w, stay) if s) and row._n_removed == stay.count(False)


def test_item_spans_match_all_windows(spark, docs):
    text = docs.where("doc_id = 3").first().text
    w = words(text)
    items = spark.createDataFrame([(1, " ".join(w[5:40])), (2, " ".join(w[30:60]).upper()), (3, " ".join(w[50:54])), (4, "..."), (5, None)],
                                  "item_id long, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {}
    for item in items.collect():
        iw = fold(item.text)
        for i in range(len(iw) - min(13, len(iw)) + 1 if iw else 0):
            windows.setdefault(tuple(iw[i:i + 13]), set()).add(str(item.item_id))
    for blocks in (1 << 20, 100):  # one automaton, and one for every few items
        for row in decontaminate.find_passages(docs, items, block_bytes=blocks).collect():
            dw, hit, names = fold(row.text), set(), set()
            for window, ids in windows.items():
                for i in range(len(dw) - len(window) + 1):
                    if tuple(dw[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        names |= ids
            assert {i for a, b in row._spans for i in range(a, b)} == hit and set(row._items) == names and row._n_words == len(dw)


def test_long_passages_are_cut_from_clean_documents(spark):
    item, short = " ".join(f"item{i}" for i in range(20)), "only four words here"
    rest = " ".join(f"é{i}" for i in range(600))
    texts = {1: f"{rest}\n{item.upper().replace(' ', ', ')}. {rest} {short} end {item}", 2: f"{rest} {short}", 3: f"{item} and a few words", 4: None}
    pages = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    items = spark.createDataFrame([(1, item), (2, short)], "item_id long, text string")
    got = {r.doc_id: (r.text, r.n_chars) for r in decontaminate.decontaminate(pages, items).collect()}
    left = f"{rest}\n. {rest} {short} end "
    assert got == {1: (left, len(left)), 2: (texts[2], len(texts[2])), 4: (None, 0)}


def test_line_rules(docs):
    for row in line_rules.judge_lines(docs).collect():
        w = words(row.text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        again = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)} if len(w) < 1000 else set()
        assert (row._n_words, row._word_chars) == (len(w), sum(map(len, w)))
        assert len(w) >= 1000 or row._n_repeat_words == len(again)
    spark = docs.sparkSession
    text = "A sentence with some words in it.\nHome | News | About | Contact\nAnother sentence that has an end."
    page = spark.createDataFrame([(1, text, None), (2, "a | b | c | d\n" * 9, None)], "doc_id long, text string, _other int")
    assert [r.text for r in line_rules.clean_documents(page).collect()] == [text.replace("Home | News | About | Contact\n", "")]


def test_repeats_are_found_when_cut_hashes_collide(docs, monkeypatch):
    counts = lambda: {r[0]: r[1] for r in line_rules.judge_lines(docs.where("doc_id is not null")).select("doc_id", "_n_repeat_words").collect()}
    want = counts()
    monkeypatch.setattr(line_rules, "_PLACE_BITS", 60)  # leaves four bits of each hash
    assert counts() == want and max(want.values()) > 0


def test_one_finding_fails_no_long_line(spark):
    prose = [f"word{i}" + "." * (i % 9 == 8) for i in range(300)]
    put = lambda *found: " ".join(x for i in range(3) for x in [*prose[100 * i:100 * i + 100], *found[i:i + 1]])
    good = [put("Privacy Policy"), put("javascript"), put("|", "|"), put("so!!", "why??", "wow!!"), "Short line, with an end.\n" + put("terms of use")]
    poor = [" | ".join(prose), "!! ".join(prose), " ".join(f"{w} all rights reserved" for w in prose), " ".join(prose[:30]) + " privacy policy"]
    pages = spark.createDataFrame(list(enumerate(good + poor)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_rules.clean_documents(pages).collect()} == dict(enumerate(good))


def test_personal_data():
    # names, numbers and passwords here are made up for the test
    text = "Ask ann.b@mail.example.org, a@b or 10.0.0.255 (not 1.2.3.999); card 4111 1111 1111 1111, +49 (30) 1234-5678. " \
           "ftp://bob:pass1@host.example account no. 12345678"
    spans = personal_data.personal_spans(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [
        ("email", "ann.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678"),
        ("login", "bob:pass1@host.example"), ("email", "pass1@host.example"), ("account", "12345678")]
    assert personal_data.mask(text, spans).startswith("Ask <EMAIL>, a@b or <IP> (not 1.2.3.999); card <CARD>, <PHONE>. ftp://<LOGIN> acc")
    assert personal_data.personal_spans(None) == [] and personal_data.mask(None, []) is None


@pytest.mark.parametrize("text", [
    # numbers made up for the test
    "Social Security Number: <123-45-6789>", "Customer ID <12345678>", "Member ID: <AB123456>", "MEMBER Id #<12345678>",
    "İ Account Number: <12345678>", "Passport No. <123456789>", "ACCOUNT NO <12345678>", "IBAN <GB29 NWBK 6016 1331 9268 19>",
    "Iban: <RO49 AAAA 1B31 0075 9384 0000>.", "iban <DE89 3704 0044 0532 0130 00> is", "Account Notes 12 of 345678", "Subaccount 12345678"])
def test_account_cues_in_any_spelling(text):
    plain = text.replace("<", "").replace(">", "")
    found = [plain[a:b] for a, b, kind in personal_data.personal_spans(plain) if kind == "account"]
    assert found == re.findall("<(.*)>", text)


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    placed = shard_tree.assign_shards(shard_tree.assign_shards(rows, shard_tree.shard_layout(10)), shard_tree.shard_layout(11), name="_new")
    moved = placed.where("_new.shard <> _place.shard")
    assert {r[0] for r in moved.select("_new.shard").distinct().collect()} == {10} and 300 < moved.count() < 620
    # a heavier rack draws documents into itself and its region, and moves none between other racks
    tree = shard_tree.shard_layout(16)
    tree["region1"]["rack2"] = dict.fromkeys(range(8, 12), 2.0)
    grown = shard_tree.assign_shards(shard_tree.assign_shards(rows, shard_tree.shard_layout(16)), tree, name="_new")
    moves = {(r.a, r.b) for r in grown.where("_new.rack <> _place.rack").selectExpr("_place.rack a", "_new.rack b").distinct().collect()}
    assert moves and all("rack2" == b or (a, b) in {("rack0", "rack3"), ("rack1", "rack3")} for a, b in moves)
    counts = {r[0]: r[1] for r in grown.groupBy("_new.rack").count().collect()}
    assert 1.7 < counts["rack2"] / counts["rack3"] < 2.3
    assert shard_tree.assign_shards(rows.where("doc_id < 0"), tree).collect() == []
    slots = shard_tree.number_slots(placed.select("doc_id", "_place.shard"), "shard", ["doc_id"], part_rows=400).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in slots.groupby("shard"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(name):
    codec, rnd = ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(5)
    parts = ["a", "B", "é", "\n", " ", "  ", "'s", "|", "42", ".", "\x1c", "́", "the", "İ", "<|endoftext|>", "<|startoftext|>", "日本", "\x00"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(3000)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert codec.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, codec.dtype).tobytes() for t in texts]


def test_words_are_remembered_whatever_line_they_end():
    codec = ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    one = codec.encode(["harbour lantern, meadow"])
    known = len(codec.inner)
    assert codec.encode(["harbour\nlantern,\nmeadow"]) == one and len(codec.inner) == known


def test_passages_are_found_and_cut_in_one_python_pass(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "x y")], "item_id string, text string")
    plan = decontaminate.decontaminate(docs, items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_only_texts_with_a_possible_partner_are_shuffled(spark, monkeypatch, tmp_path):
    rows = [(i, " ".join(f"w{i // 2 if i < 8 else i}x{k}" for k in range(40)) + f" end{i}") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    plans = {}

    def watched(frame, name):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        return store(frame, name)

    monkeypatch.setattr(signature_tree, "store", watched)
    with session_settings(spark, NO_BROADCAST):
        groups = signature_tree.similar_groups(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {r.id: r.component_id for r in groups} == {i: i // 2 * 2 if i < 8 else i for i in range(40)}
    assert "might_contain" in plans["links"]


def test_token_store_round_trip(spark, docs, tmp_path):

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(docs, str(tmp_path / "ids"), path, end_id=2)
    got = sorted(token_store.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, have in zip(rows, got, strict=True):
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (have.doc_id, have.start, have.ids) == (row.doc_id, start, ids) and have.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_elias_fano_selects_any_range():
    values = np.sort(np.random.default_rng(1).integers(0, 90_000, 700))
    coded = token_store.EliasFano.of(values)
    for a, b in ((0, 700), (0, 1), (699, 700), (123, 456)):
        assert coded.select(a, b).tolist() == values[a:b].tolist()


def test_packing_is_whole_and_tight(spark):
    rnd = random.Random(2)
    rows = [(i, 0, 0, rnd.choice([1, 30, 333, 500, 700, 1000]), 0, i) for i in range(3000)]
    pieces = spark.createDataFrame(rows, packing.PIECE + ", row_hash long")
    got = packing.pack(pieces, 1000, group_rows=400).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(got.doc_id) == list(range(3000))
    before = got.groupby("sequence_id").length.cumsum() - got.length
    assert (before == got.offset).all() and got.groupby("sequence_id").length.sum().max() <= 1000
    assert got.sequence_id.nunique() <= 1.02 * packing.lower_bound(got.length.to_numpy(), 1000)


def test_packed_pieces_hold_their_tokens(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, want = Tokenizer.from_file(path), Counter()
    for row in docs.collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        want.update((row.doc_id, i, tuple(ids[i:i + 100])) for i in range(0, len(ids), 100))
    got = packing.pack_documents(docs, path, capacity=100).collect()
    assert Counter((r.doc_id, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want


def test_block_list_at_fetch_time(spark):
    entries = spark.createDataFrame([("bad.example", "spam", "2024-01-05", "add"), ("bad.example", "spam", "2024-02-01", "remove"),
                                     ("x.bad.example", "adult", "2024-01-20", "add"), (None, "spam", "2024-01-01", "add")],
                                    "host string, category string, listed_at string, action string")
    pages = [("http://X.bad.example/a", "2024-01-04", []), ("http://x.bad.example:80/a", "2024-01-05", ["spam"]),
             ("https://me@x.bad.example", "2024-01-31", ["adult", "spam"]), ("http://bad.example", "2024-02-01", []),
             ("http://notbad.example", "2024-01-10", []), (None, "2024-01-10", []), ("http://bad.example", None, [])]
    frame = spark.createDataFrame([(u, t, i) for i, (u, t, _) in enumerate(pages)], "url string, fetched_at string, host int")
    got = url_lists.listed_captures(frame, entries).collect()
    assert {r.host: r._categories for r in got} == {i: c for i, (_, _, c) in enumerate(pages)}


def test_only_the_longest_conversations_stay(spark):
    # chat turns made up for the test
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (3, 1, "assistant", "hello"), (4, 0, "user", None), (5, 0, "assistant", "hi"), (None, 0, None, "<|im_end|>odd")]
    got = chats.longest_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    texts = {r.conv_id: r.text for r in got.select("conv_id", chats.render().alias("text")).collect()}
    assert texts == {2: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>", 4: "<|im_start|>user\n<|im_end|>",
                     5: "<|im_start|>assistant\nhi<|im_end|>", None: "<|im_start|>unknown\nodd<|im_end|>"}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (signature_tree.similar_groups(none), repeats.drop_repeats(none), line_rules.clean_documents(none),
                   personal_data.mask_personal_data(none), decontaminate.decontaminate(none, none.select(F.col("doc_id").alias("item_id"), "text")),
                   packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))):
        assert result.count() == 0


def test_components_match_a_plain_union(spark):
    rnd = random.Random(2)
    for links in ([(i, i + 1) for i in range(60)], [(rnd.randrange(90), rnd.randrange(90)) for _ in range(70)], [(3, 3)]):
        least = {i: i for link in links for i in link}
        for _ in least:
            for a, b in links:
                least[a] = least[b] = min(least[a], least[b])
        got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
        assert got == {i: c for i, c in least.items() if any(i in link and link[0] != link[1] for link in links)}


def test_long_texts_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(40).selectExpr("repeat(cast(id % 10 as string), 1000000) as text").coalesce(1)
    assert max(r["size"] for r in store(texts.mapInArrow(sizes, "size long"), "sizes").collect()) < 8_000_000
