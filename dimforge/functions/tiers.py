"""Tier classification of a measure by descending cut points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels from highest to lowest.
TIER_LABELS = ("star", "good", "average", "bad")
# Points per game: strictly above 20 is star, above 15 good, above 10 average.
SCORING_CUTS = (20.0, 15.0, 10.0)
# Mean film rating: strictly above 8 is star, above 7 good, above 6 average.
QUALITY_CUTS = (8.0, 7.0, 6.0)


def tier(measure: Column | str, cuts: Sequence[float] = SCORING_CUTS,
         labels: Sequence[str] = TIER_LABELS) -> Column:
    """Label of the first cut the measure is strictly above; the last label otherwise.

    A NULL measure gets the last (lowest) label.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    expr = None
    for cut, label in zip(cuts, labels):
        expr = (F.when(m > F.lit(cut), F.lit(label)) if expr is None
                else expr.when(m > F.lit(cut), F.lit(label)))
    return expr.otherwise(F.lit(labels[len(cuts)]))


# Floats of 0.5 and above times 2**24 are whole numbers, so sums of scaled values are exact.
EXACT_SCALE = 1 << 24


def exact_sum(measure: Column | str) -> Column:
    """Order-independent sum of a float column as a whole-number decimal of ``EXACT_SCALE`` units.

    Floating-point sums depend on the order rows are added in; a mean that sits exactly
    on a cut would then fall on either side from run to run.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    return F.sum(F.round(m.cast("double") * F.lit(float(EXACT_SCALE))).cast("decimal(38,0)"))


def exact_mean(total: Column, count: Column) -> Column:
    """The mean from an ``exact_sum`` and a count, as a double; NULL without values."""
    return F.when(count > 0, total.cast("double") / count.cast("double") / F.lit(float(EXACT_SCALE)))


def tier_of_mean(total: Column, count: Column, cuts: Sequence[float] = QUALITY_CUTS,
                 labels: Sequence[str] = TIER_LABELS) -> Column:
    """Tier of a mean decided exactly: ``total > cut * count`` in whole scaled units.

    No values (count 0 or NULL) gives the last label.
    """
    expr = None
    has = count > 0
    for cut, label in zip(cuts, labels):
        above = has & (total > F.lit(int(round(cut * EXACT_SCALE))).cast("decimal(38,0)") * count)
        expr = F.when(above, F.lit(label)) if expr is None else expr.when(above, F.lit(label))
    return expr.otherwise(F.lit(labels[len(cuts)]))
