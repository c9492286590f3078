"""Array-slot expressions for reduced facts (one slot per day of a month)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_slot(arr: Column, slot: int, value: Column, fill: Column) -> Column:
    """``arr`` with 1-based ``slot`` set to ``value``.

    Missing slots up to ``slot`` are added with ``fill``; existing slots are kept, so
    setting a slot again replaces it rather than appending.
    """
    length = F.greatest(F.coalesce(F.size(arr), F.lit(0)), F.lit(slot))
    return F.transform(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.when(i == F.lit(slot - 1), value).otherwise(
            F.coalesce(F.get(arr, i), fill) if fill is not None else F.get(arr, i)),
    )


def slot_of(arr: Column, position: int) -> Column:
    """1-based slot, NULL when missing or out of range."""
    return F.get(arr, position - 1)
