"""Remove passages that an earlier document already has.

A passage counts from ``size`` words on. Each window of that length is filed under one of its
short word runs, its anchor: the run with the least hash, so equal windows have equal anchors
and neighbouring windows mostly share one. A count-min sketch over all tasks overestimates
how many documents have each anchor. Only stretches of windows whose anchor it gives twice or
more are written out, to be grouped exactly; as the estimate is never too low, none is lost.

A stretch is first compared as a whole, by one hash. All documents with the same stretch but
the first lose it, so single windows matter only in the first one, and only where the anchor
has other stretches too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.sketch import count_hashes, estimate
from dimforge.llm.words import mix, split_words, window_hashes
from dimforge.session import new_table_path

#: Words of an anchor.
ANCHOR = 8


def window_anchors(words: list[bytes], size: int) -> np.ndarray:
    """The anchor of each ``size``-word window: the least hash of the ANCHOR-word runs inside it."""
    least, width, runs = window_hashes(words, ANCHOR), 1, size - ANCHOR + 1
    if len(words) < size:
        return np.zeros(0, np.uint64)
    while 2 * width <= runs:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[:len(least) - (runs - width)], least[runs - width:])


def _stretch_hashes(windows: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A hash of the windows of each stretch, in their order."""
    step = np.arange(len(windows)) - np.repeat(first, n)
    return np.add.reduceat(mix(windows ^ step.astype(np.uint64)), first)


def _marks(stretches: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One hash for each stretch in its document."""
    return stretches.view(np.uint64) ^ mix(docs.view(np.uint64))


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``row`` and ``found``: runs of windows (``first``, ``n``) that also start in a document with a lesser ``doc``.

    ``docs`` has ``doc``, ``row`` (a hash that tells rows apart) and ``text``. A NULL ``doc``
    comes after all others.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.coalesce("doc", F.lit((1 << 63) - 1)).alias("doc"), "row", "text")

    def anchors_of(part: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.unique(window_anchors(split_words(text), size)) for text in part.column(0).to_pylist()])

    counts = context.broadcast(count_hashes(docs.select("text"), anchors_of, np.uint8))

    def scan(schema: pa.Schema, rows_of: Callable[..., list[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Applies ``rows_of`` to each text that has stretches with an anchor counted twice or more."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, batch.num_rows, 200):
                    out = []
                    for doc, row, text in zip(*(column.to_pylist() for column in batch.slice(low, 200).columns)):
                        words = split_words(text)
                        anchors = window_anchors(words, size)
                        if not len(anchors):
                            continue
                        first = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1]
                        often = estimate(counts.value, anchors[first]) > 1
                        if often.any():
                            windows, n = window_hashes(words, size, seed=1), np.diff(np.r_[first, len(anchors)])
                            stretch = _stretch_hashes(windows, first, n)
                            columns = rows_of(doc, anchors, windows, first[often], n[often], stretch[often])
                            out.append([*columns, np.full(len(columns[0]), doc), np.full(len(columns[0]), row)])
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(field.type.to_pandas_dtype(), copy=False))
                                                          for c, field in zip(zip(*out), schema)], schema=schema)

        return run

    def stretches(doc: int, anchors: np.ndarray, windows: np.ndarray, first: np.ndarray, n: np.ndarray, stretch: np.ndarray) -> list[np.ndarray]:
        return [anchors[first].view(np.int64), stretch.view(np.int64), first, n]

    long, small = pa.int64(), pa.int32()
    runs = _stored(docs.mapInArrow(scan(pa.schema([("anchor", long), ("stretch", long), ("first", small), ("n", small), ("doc", long), ("row", long)]), stretches),
                                   "anchor long, stretch long, first int, n int, doc long, row long"), "runs")
    kinds = _stored(runs.groupBy("anchor", "stretch").agg(F.min("doc").alias("low"), F.max("doc").alias("high")), "kinds")
    later = runs.join(kinds.where("low < high"), ["anchor", "stretch"]).where("doc > low").select("row", "first", "n")

    # the first documents of stretches that overlap others in part: their windows are compared one by one
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("low").alias("x"), F.max("low").alias("y")).where("kinds > 1 and x < y")
    unlike = kinds.join(several.select("anchor"), "anchor", "left_semi").select("stretch", "low")

    def marks_of(part: pa.RecordBatch) -> np.ndarray:
        stretch, low = (column.to_numpy() for column in part.columns)
        return np.r_[_marks(stretch, low), mix(low.view(np.uint64))]

    # rows are two numbers each, so one sketch for each core is enough
    marked = context.broadcast(count_hashes(unlike.coalesce(context.defaultParallelism), marks_of, np.uint8))

    def marked_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(estimate(marked.value, mix(batch.column(0).to_numpy().view(np.uint64))) > 0))

    def single(doc: int, anchors: np.ndarray, windows: np.ndarray, first: np.ndarray, n: np.ndarray, stretch: np.ndarray) -> list[np.ndarray]:
        wanted = estimate(marked.value, _marks(stretch, np.full(len(stretch), doc))) > 0
        first, n = first[wanted], n[wanted]
        places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return [windows[places].view(np.int64), places]

    split = scan(pa.schema([("window", long), ("first", small), ("doc", long), ("row", long)]), single)
    windows = _stored(docs.mapInArrow(lambda batches: split(marked_docs(batches)),
                                      "window long, first int, doc long, row long"), "windows")
    owners = windows.groupBy("window").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last")
    inside = windows.join(owners, "window").where("doc > owner").select("row", "first", F.lit(1).alias("n"))
    # equal rows give equal entries, which the set holds once
    return later.union(inside).groupBy("row").agg(F.collect_set(F.struct("first", "n")).alias("found"))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = new_table_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def drop_repeats(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_n_words``, ``_n_removed`` (long) and ``_kept`` (the remaining words, joined by one space).

    A word goes if a ``size``-word window over it also starts in a document with a lesser id;
    all windows are judged on the texts as they came in. Rows without an id come after all
    others and lose nothing to each other, nor do rows with equal ids. NULL and short texts
    lose nothing; their kept text is never NULL. Other columns pass through.
    """
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    repeated = repeated_windows(keyed.select(F.col(id_col).cast("long").alias("doc"), F.col("_row").alias("row"), F.col(text_col).alias("text")), size)
    joined = keyed.join(repeated, keyed._row == repeated.row, "left").drop("row", "_row")
    out = docs.withColumns({"_n_words": F.lit(0).cast("long"), "_n_removed": F.lit(0).cast("long"), "_kept": F.lit("")})
    names = out.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column(text_col).to_pylist(), batch.column("found")):
                words = split_words(text)
                counts.append(len(words))
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    first, n = (part.to_numpy() for part in found.values.flatten())
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + n - 1 + size, -1)
                    stay = np.cumsum(edges[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(stay)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns("found").columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=names)

    return joined.mapInArrow(cut, out.schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one's passages, and a digest of the rest."""
    docs = drop_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"),
                       F.sha2("_kept", 256).alias("kept_sha256"))
