"""Pack tokenised documents into as few training sequences as possible.

Pieces are packed in many tasks at once, by best-fit decreasing. For each task's pieces a
dual-feasible function gives a number of sequences that no packing can go below. Where the
packing meets that bound it is certified and stays. Elsewhere the sequences with gaps are
opened, their pieces change places with those of other tasks, and packing runs again.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.tokens import encoder
from dimforge.session import SMALL_BATCHES, new_table_path, session_settings

PIECE = "doc_id long, piece int, start long, length long, piece_id long"


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of the lengths needs, by the best of several dual-feasible functions.

    For a cut k, pieces longer than capacity - k count as whole sequences, pieces shorter than
    k as nothing, and the rest by their length; k = 0 gives the plain sum. No cut can claim
    more than is true, because a sequence's pieces together never count for more than one.
    """
    order = np.sort(lengths)
    sums = np.r_[0, np.cumsum(order)]
    cuts = np.unique(np.r_[0, order[order <= capacity // 2]])
    below, above = np.searchsorted(order, cuts, "left"), np.searchsorted(order, capacity - cuts, "right")
    weight = sums[above] - sums[below] + (len(order) - above) * capacity
    return int(-(-weight.max() // capacity)) if len(order) else 0


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: sequence and offset of each length, and the room left in each sequence.

    Open sequences are kept by the room they have left, so finding the tightest is a search
    among ``capacity`` rooms and not among all sequences.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # a set of rooms as bits
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = filled >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                filled &= ~(1 << room)
        else:
            room, at = capacity, len(rooms)
            rooms.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        rooms[at] = room - size
        by_room[room - size].append(at)
        filled |= 1 << (room - size)
    return sequence, offset, np.array(rooms, np.int64)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode each document, append ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Returns PIECE, ``row_hash``, which tells apart rows that share a doc_id, and ``ids``, the
    piece's ids as little-endian unsigned 32-bit integers. ``piece_id`` is unique, also among
    the pieces of repeated rows. NULL texts count as empty, so each row gives one piece at least.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        codec, numbers = encoder(tokenizer), count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = []
                for name, row, data in zip(part.column(0).to_pylist(), part.column(2).to_pylist(),
                                           codec.encode(part.column(1).to_pylist())):
                    ids = np.append(np.frombuffer(data, codec.dtype).astype("<u4"), np.uint32(end_id))
                    rows += [(name, i // capacity, i, len(x := ids[i:i + capacity]), next(numbers), row, x.tobytes())
                             for i in range(0, len(ids), capacity)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.binary()]
    names = [field.split()[0] for field in PIECE.split(", ")] + ["row_hash", "ids"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text"))
    return rows.mapInArrow(cut, PIECE + ", row_hash long, ids binary")


def _filler(columns: list[str], capacity: int, turn: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs the pieces of one task; sequences with gaps stay open unless the task is certified."""
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "row_hash", "piece"], ascending=False, kind="stable")
        lengths = rows["length"].to_numpy()
        sequence, rows["offset"], rooms = best_fit(lengths, capacity)
        certified = last or len(rooms) == lower_bound(lengths, capacity)
        rows["_open"] = False if certified else rooms[sequence] > 0
        # numbers of one round and task follow those of the others before it
        rows["sequence_id"] = (turn << 56) + (rows["_group"].to_numpy(np.int64) << 28) + sequence
        return rows[columns]

    return fill


def pack(pieces: DataFrame, capacity: int, group_rows: int = 50_000, rounds: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to pieces with a ``length`` of 1 to ``capacity``.

    Each round deals the open pieces to tasks of about ``group_rows``, in another mixture than
    the last, and keeps every sequence of a certified task and every full one. ``rounds``
    bounds the exchanges; the last one keeps all. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    done, open_rows = [], pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    schema = open_rows.withColumns({"_open": F.lit(False)}).schema
    for turn in range(rounds):
        groups = max(1, math.ceil(open_rows.count() / group_rows))
        last = groups == 1 or turn == rounds - 1
        dealt = open_rows.withColumn("_group", F.pmod(F.xxhash64("row_hash", "piece", F.lit(turn)), F.lit(groups)))
        path = new_table_path(spark, "packed")
        dealt.groupBy("_group").applyInPandas(_filler(schema.names, capacity, turn, last), schema).write.parquet(path)
        packed = spark.read.schema(schema).parquet(path)
        done.append(packed.where("not _open").drop("_open"))
        open_rows = packed.where("_open").drop("_open")
        if last:
            break
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise documents and pack their pieces; full pieces are sequences of their own.

    Each piece has its token ids in ``ids``, as little-endian unsigned 32-bit integers: the
    pieces of one ``sequence_id``, joined by ``offset``, are a training sequence.
    """
    path = new_table_path(docs.sparkSession, "pieces")
    with session_settings(docs.sparkSession, SMALL_BATCHES):
        token_pieces(docs, tokenizer, capacity, end_id).write.option("compression", "zstd").parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    # only lengths go through the packing rounds
    packed = pack(pieces.drop("ids"), capacity).drop("row_hash")
    return packed.join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 4096 tokens, and a checksum of their ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
