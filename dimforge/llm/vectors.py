"""Exact whole-number arithmetic on vectors, in Spark columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Greater components, of either sign, count as this, so that a squared distance over 64 of them fits a long.
GREATEST = 1 << 27


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` components, each a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dims) & finite, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as int."""
    bounded = lambda x: F.greatest(F.lit(-float(GREATEST)), F.least(F.lit(float(GREATEST)), x.cast("double") * scale))
    return F.transform(vector, lambda x: F.floor(bounded(x)).cast("int"))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance (int64) of each row of ``a`` from each row of ``b``."""
    greatest = max(int(np.abs(x).max(initial=0)) for x in (a, b))
    # while all sums stay below 2**53, products in floating point are exact, and much faster
    kind = np.float64 if 4 * a.shape[1] * greatest ** 2 < 1 << 53 else np.int64
    x, y = a.astype(kind), b.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)


def summed(parts: DataFrame, keys: list[str], width: int) -> dict[tuple, tuple[int, list[int]]]:
    """Total ``n`` and total vector of ``sums`` (``width`` long) for each key.

    The tasks that made ``parts`` have added up their own vectors, so few rows are shuffled,
    and one row for each key, of which there must be a bounded number, comes to the driver.
    """
    totals = parts.groupBy(*keys).agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    return {tuple(row[:len(keys)]): (row[len(keys)], list(row[len(keys) + 1:])) for row in totals.collect()}
