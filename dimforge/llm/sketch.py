"""Count-min sketches: one per task, merged pair by pair into counts of the whole corpus."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows of counters; every hash is counted once in each.
ROWS = 2
#: Bytes of a row, whatever the size of the corpus: four times as many counters if they are small.
ROW_BYTES = 1 << 24
#: Rows hashed at once.
STEP = 500


def _slots(hashes: np.ndarray, row: int, counters: int) -> np.ndarray:
    bits = counters.bit_length() - 1
    return (hashes >> np.uint64(64 - bits * (row + 1))) & np.uint64(counters - 1)


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum, or the greatest number that a counter holds."""
    total = a + b
    total[total < a] = np.iinfo(a.dtype).max
    return total


def estimate(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each hash was counted, or more; less only where a counter is full."""
    return np.min([row[_slots(hashes, i, len(row))] for i, row in enumerate(counts)], axis=0)


def _packed(counts: np.ndarray) -> bytes:
    """Counters for a shuffle: the bytes of equal weight stand together, since most of the higher ones are 0."""
    return zlib.compress(np.ascontiguousarray(counts.reshape(-1, 1).view(np.uint8).T), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(ROWS, -1)


def count_hashes(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], kind: type = np.uint32) -> np.ndarray:
    """Counters of type ``kind`` over the hashes that ``hashes`` gives for the rows, a few hundred at a time."""
    counters = ROW_BYTES // np.dtype(kind).itemsize

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ROWS, counters), kind)
        for batch in batches:
            for low in range(0, batch.num_rows, STEP):
                found = hashes(batch.slice(low, STEP))
                for row in range(ROWS):
                    slots, times = np.unique(_slots(found, row, counters), return_counts=True)
                    counts[row][slots] = _added(counts[row][slots], np.minimum(times, np.iinfo(kind).max).astype(kind))
        yield pa.RecordBatch.from_arrays([pa.array([_packed(counts)], pa.binary())], names=["counts"])

    def merge(a: bytes, b: bytes) -> bytes:
        return _packed(_added(_unpacked(a, kind), _unpacked(b, kind)))

    parts = rows.mapInArrow(count, "counts binary").rdd.map(lambda row: bytes(row[0]))
    if not parts.getNumPartitions():
        return np.zeros((ROWS, counters), kind)
    return _unpacked(parts.treeReduce(merge, depth=4), kind)
