"""Find and remove passages of test items in training documents.

All items go into one generalised suffix automaton over their words. Each document runs
through it word by word; the automaton's state is the longest run of words up to here that
also stands in some item, and marks on the states tell which item windows end here.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.rows import small_batches

#: Upper case to lower case, everything but letters, digits and non-ASCII bytes to a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def item_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton of many items, with the windows that end in each state.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: state -> {window length: names of the items with that window}
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state, run = min(window, len(words)), 0, 0
            for word in words:
                state, run = self.next[state][word], min(run + 1, size)
                while self.length[self.link[state]] >= run:
                    state = self.link[state]
                if run == size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(name)
        # the nearest state with windows on the way to the root; shorter states come first
        self.marked = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.windows else self.marked[self.link[state]]

    def _copy(self, state: int, before: int, word: bytes) -> int:
        """Split off the part of ``state`` that ``before`` leads to by ``word``."""
        clone = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[before] + 1)
        self.link.append(self.link[state])
        self.link[state] = clone
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:  # another item has this run of words
            return known if self.length[known] == self.length[last] + 1 else self._copy(known, last, word)
        new, before = len(self.next), last
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = new
            before = self.link[before]
        if before >= 0:
            known = self.next[before][word]
            self.link[new] = (known if self.length[known] == self.length[before] + 1
                              else self._copy(known, before, word))
        return new

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Disjoint ascending [start, end) word spans that item windows cover, and their items."""
        state, run, spans, found = 0, 0, [], set()
        steps, link, length, marked, windows = self.next, self.link, self.length, self.marked, self.windows
        for place, word in enumerate(words):
            while word not in steps[state]:
                if not state:
                    run = -1
                    break
                state = link[state]
                run = length[state]
            else:
                state = steps[state][word]
            run += 1
            at, longest = marked[state], 0
            while at > 0:
                for size, names in windows[at].items():
                    if size <= run:
                        longest = max(longest, size)
                        found |= names
                at = marked[link[at]]
            if longest:
                start = place + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, place + 1])
        return spans, found


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_bytes: int = 1 << 20,
                  finish: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda found: found) -> DataFrame:
    """Add to each document the word spans that test items cover.

    Adds ``_n_words`` (long), ``_spans`` (array of [start, end) word positions) and
    ``_items`` (array of the item ids, as strings). Columns of ``docs`` stay as they are; it
    must have none of these three. A NULL or empty text has no words; items without words are
    ignored; NULL item ids count as ''. Repeated items and documents are kept apart by nothing
    but their values: equal rows get equal results.

    The items are a stated query set: they run against all documents in blocks of
    ``block_bytes`` of item text, which bounds the automaton that each task holds. One block
    is the usual case; each further block is one more narrow pass, without a shuffle.
    ``finish`` may change rows once all their spans are known, in the tasks of the last pass.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out = docs.withColumns({"_n_words": F.lit(0).cast("long"), "_spans": F.lit(None).cast("array<array<int>>"),
                            "_items": F.lit(None).cast("array<string>")})
    schema = out.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        automaton = spark.sparkContext.broadcast(
            ItemAutomaton([(r.id, w) for r in rows if (w := item_words(r.text))], window))

        def scan(batches: Iterator[pa.RecordBatch], automaton=automaton, last=block == blocks - 1) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                counts, spans, names = [], [], []
                for text, old, had in zip(*(batch.column(c).to_pylist() for c in (text_col, "_spans", "_items"))):
                    words = item_words(text)
                    new, found = automaton.value.scan(words)
                    counts.append(len(words))
                    spans.append(_merged([*(old or []), *new]) if old else new)
                    names.append(sorted({*(had or []), *found}))
                added = {"_n_words": pa.array(counts, pa.int64()), "_spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                         "_items": pa.array(names, pa.list_(pa.string()))}
                found = pa.RecordBatch.from_arrays([added.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)],
                                                   names=batch.schema.names)
                yield finish(found) if last else found

        out = out.mapInArrow(scan, schema)
    return out


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def hit_words() -> F.Column:
    """Words of a document inside its ``_spans``."""
    return F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def is_contaminated(percent: int = 5) -> F.Column:
    """Whether item windows cover at least ``percent`` per cent of a document's words."""
    return (hit_words() > 0) & (hit_words() * 100 >= F.col("_n_words") * percent)


def without_spans(text: str, spans: list[list[int]]) -> str:
    """The text without the words in ascending [start, end) spans, what stands between them, and spaces after them."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_FOLD))]
    parts, done = [], 0
    for start, end in spans:
        parts.append(raw[done:places[start][0]])
        done = places[end - 1][1]
        while raw[done:done + 1] == b" ":
            done += 1
    return b"".join([*parts, raw[done:]]).decode("utf-8", "surrogatepass")


def cut_passages(found: pa.RecordBatch, least: int, text_col: str = "text") -> pa.RecordBatch:
    """Cut the ``_spans`` of at least ``least`` words out of the texts; ``n_chars`` follows, where there is one."""
    new = {c: found.column(c).to_pylist() for c in (text_col, "n_chars") if c in found.schema.names}
    for i, spans in enumerate(found.column("_spans").to_pylist()):
        if long := [s for s in spans or [] if s[1] - s[0] >= least]:
            new[text_col][i] = without_spans(new[text_col][i], long)
            if "n_chars" in new:
                new["n_chars"][i] = len(new[text_col][i])
    return pa.RecordBatch.from_arrays([pa.array(new[c], found.schema.field(c).type) if c in new else found.column(c)
                                       for c in found.schema.names], names=found.schema.names)


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5, least: int = 13) -> DataFrame:
    """Documents without passages of test items.

    Documents that items cover by ``percent`` per cent or more go whole. The others lose each
    covered span of ``least`` words or more; shorter ones, from short items, stay.
    """
    found = find_passages(docs, items, window, finish=lambda rows: cut_passages(rows, least))
    return found.where(~is_contaminated(percent)).select(*docs.columns)


def item_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the benchmark's items cover each document, and whether it counts as contaminated."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.col("_n_words").alias("n_words"), hit_words().alias("n_hit"),
                        F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
