"""Small helpers for column-name arguments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Null-safe equality of two column lists (NULL equals NULL)."""
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def empty_like(element: Column) -> Column:
    """A typed empty array whose element type is that of ``element``."""
    return F.filter(F.array(element), lambda x: F.lit(False))
