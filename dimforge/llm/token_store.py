"""Token ids of a corpus as one long array in document order, with compressed document bounds.

The array is cut into segments of bounded size, one row each of a Parquet table, so Spark's
own writer and reader move them and a lost task is simply run again. A segment holds the ids
as little-endian integers and, in place of a table of 64-bit offsets, the ends of its
documents in Elias-Fano form: about two bits per document more than the least possible.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.tokens import encoder
from dimforge.session import new_table_path

#: Ids after which a segment is closed; a longer document makes a longer segment.
SEGMENT_IDS = 1 << 21
SEGMENT = "part int, segment int, n_docs long, n_ids long, width int, keys array<long>, low_bits int, low binary, high binary, ids binary"


class EliasFano:
    """An ascending sequence of whole numbers from 0, each found by its rank.

    The low bits of every number stand side by side; the high parts are written in unary, so
    the i-th one bit of ``high``, less i, is the i-th number's high part.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes) -> None:
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        values = values.astype(np.uint64)
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        tops = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(tops[-1]) + 1 if count else 0, np.uint8)
        high[tops] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def select(self, first: int = 0, stop: int | None = None) -> np.ndarray:
        """The numbers of ranks ``first`` to ``stop``."""
        stop = self.count if stop is None else stop
        high = np.frombuffer(self.high, np.uint8)
        ones = np.r_[0, np.cumsum(np.unpackbits(high[:, None], axis=1).sum(1, dtype=np.int64))]
        # only the bytes that hold the ranks asked for are unpacked
        low_byte, high_byte = np.searchsorted(ones, first, "right") - 1, np.searchsorted(ones, stop, "left")
        bits = np.flatnonzero(np.unpackbits(high[low_byte:high_byte], bitorder="little")) + 8 * low_byte
        tops = bits[first - ones[low_byte]:][:stop - first] - np.arange(first, stop)
        span = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        lows = span.reshape(self.count, self.low_bits)[first:stop].astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (tops << self.low_bits) + lows


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write all ids to ``path`` in ascending order of ``key``.

    NULL texts count as empty; NULL keys come first; rows with equal keys stand next to each
    other in the order of their texts. Only the key and the text are read.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        codec, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], codec.dtype).tobytes()
        keys, ids, size = [], [], 0

        def closed() -> pa.RecordBatch:
            width = codec.dtype.itemsize
            bounds = EliasFano.of(np.cumsum([len(x) // width for x in ids]))
            row = {"part": part, "segment": number, "n_docs": len(ids), "n_ids": size // width, "width": width,
                   "keys": keys, "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high, "ids": b"".join(ids)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                for name, data in zip(rows.column(0).to_pylist(), codec.encode(rows.column(1).to_pylist())):
                    keys.append(name)
                    ids.append(data + end)
                    size += len(data) + len(end)
                    if size >= SEGMENT_IDS * codec.dtype.itemsize:
                        yield closed()
                        keys, ids, size, number = [], [], 0, number + 1
        if ids:
            yield closed()

    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    arrow = pa.schema([(name, types[kind]) for name, kind in map(str.split, SEGMENT.split(", "))])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(segments, SEGMENT).write.option("compression", "zstd").parquet(path)


def _segment_starts(segments: DataFrame) -> DataFrame:
    """The number of ids before each segment, from the segments' own counts."""
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))  # one row for each task of the writer
    before = parts.selectExpr("part", "sum(part_ids) over (order by part) - part_ids as before")
    within = segments.selectExpr("part", "segment", "sum(n_ids) over (partition by part order by segment) - n_ids as within")
    return within.join(before, "part").selectExpr("part", "segment", "before + within as segment_start")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a written table: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before this one. ``ids_crc32`` covers the ids as
    little-endian unsigned 32-bit integers; ``ids`` (array of int) is left out on request.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)
    fields = "part int, segment int, doc_id long, local long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n_docs, part, segment = row["n_docs"].as_py(), row["part"].as_py(), row["segment"].as_py()
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['width'].as_py()}")
                bounds = EliasFano(n_docs, row["low_bits"].as_py(), row["low"].as_py(), row["high"].as_py())
                ends = bounds.select()
                starts = np.r_[0, ends[:-1]]
                columns = [np.full(n_docs, part, np.int32), np.full(n_docs, segment, np.int32), row["keys"].values, starts,
                           ends - starts, np.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)], np.int64)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                                 names=[f.split()[0] for f in fields.split(", ")])

    found = stored.select("part", "segment", "n_docs", "width", "keys", "low_bits", "low", "high", "ids").mapInArrow(documents, fields)
    starts = _segment_starts(stored.select("part", "segment", "n_ids"))
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("local")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids as one array and report each document's place in it, read from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_table_path(spark, "token_ids")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_tokens(spark, path, with_ids=False)
