"""Activity bitmasks: 32 days of activity packed into one integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bits of days 0-6 before the as-of day (the current week) and of days 7-13 (the week before).
WEEK_MASK = 0xFE000000
PREVIOUS_WEEK_MASK = 0x01FC0000


def _one() -> Column:
    return F.lit(1).cast("long")


def day_bit(day: Column, as_of: Column, include_today: bool = True) -> Column:
    """The bit of one active day: bit ``31 - age`` for ages 0-31, else 0.

    With ``include_today=False`` the window is ages 1-32 shifted by one, so the as-of
    day itself sets nothing and age 1 takes the highest bit.
    """
    age = F.datediff(as_of, day)
    top = 31 if include_today else 32
    lo = 0 if include_today else 1
    return F.when(age.between(lo, 31), F.call_function("shiftleft", _one(), F.lit(top) - age)
                  ).otherwise(F.lit(0).cast("long"))


def datelist_bits(dates: Column, as_of: Column, include_today: bool = True) -> Column:
    """Fold a list of active dates into the 32-day bitmask, newest day in the highest bit."""
    return F.aggregate(dates, F.lit(0).cast("long"),
                       lambda acc, d: acc.bitwiseOR(day_bit(d, as_of, include_today)))


def set_bits(bits: Column) -> Column:
    return F.bit_count(bits).cast("int")


def masked_bits(bits: Column, mask: int) -> Column:
    return F.bit_count(bits.bitwiseAND(F.lit(mask).cast("long"))).cast("int")
