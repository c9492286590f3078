"""How far users get through an ordered list of steps, and how long each step takes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import store


def exact_medians(df: DataFrame, by: str, value: str, width: int) -> DataFrame:
    """``by`` and the exact ``median`` of a number that is not NULL, without gathering a group in one task.

    Rows are first counted in cells of ``width``. Only the one or two cells that hold the middle
    rows are then looked at value by value.
    """
    def middle(counts: DataFrame, order: str) -> DataFrame:
        """Counts that hold a middle row; ``below`` is the number of rows of the group before them."""
        up_to = F.sum("n").over(Window.partitionBy(by).orderBy(order))
        return counts.withColumn("below", F.col("skipped") + up_to - F.col("n")).where(
            "below <= floor(total / 2) and below + n > floor((total - 1) / 2)")

    cells = df.withColumn("cell", F.floor(F.col(value) / width))
    counts = cells.groupBy(by, "cell").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(by))
    cut = middle(counts.withColumn("total", total).withColumn("skipped", F.lit(0)), "cell").groupBy(by, "total").agg(
        F.min("below").alias("skipped"), F.collect_set("cell").alias("cells"))
    near = cells.join(F.broadcast(cut), by).where(F.array_contains("cells", F.col("cell")))
    found = middle(near.groupBy(by, "total", "skipped", value).agg(F.count("*").alias("n")), value)
    # one or two values are left: two where the middle rows differ
    return found.groupBy(by).agg(F.avg(F.col(value).cast("double")).alias("median"))


def funnel(events: DataFrame, steps: Sequence[str], user: str, time: str, path: str) -> DataFrame:
    """For each step: the ``users`` who reach it, their share of those before, and the median wait.

    An event belongs to a step if its path is the step's text or lies below it. Users reach the
    first step with their earliest event on it, and a further one with their earliest event that
    is later than when they reached the step before. Events without a user or time are left out;
    a step that nobody reaches has a row too.

    Who reached a step is stored, one row a user, before the next step is searched. The joins
    are inner ones, so an account with a large share of all events can be split over tasks.
    """
    spark = events.sparkSession
    events = events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
    reached, waits = None, None
    for number, text in enumerate(steps, 1):
        hits = events.where((F.col(path) == text) | F.startswith(F.col(path), F.lit(f"{text}/"))).select(
            F.col(user).alias("who"), F.col(time).alias("at"))
        if reached is None:
            hits = hits.withColumn("since", F.lit(None).cast(hits.schema["at"].dataType))
        else:
            hits = hits.join(reached.select("who", F.col("at").alias("since")), "who").where("at > since")
        reached = store(hits.groupBy("who").agg(F.min("at").alias("at"), F.min("since").alias("since")), "funnel_step")
        seconds = (F.col("at") - F.col("since")).cast("interval second").cast("decimal(18,6)")
        part = reached.select(F.lit(number).alias("step"), seconds.alias("seconds"))
        waits = part if waits is None else waits.unionAll(part)
    names = spark.createDataFrame(list(enumerate(steps, 1)), "step int, path string")
    counts = names.join(waits.groupBy("step").agg(F.count("*").alias("users")), "step", "left").fillna(0, ["users"])
    medians = exact_medians(waits.where("seconds is not null"), "step", "seconds", 60)
    before = F.lag("users").over(Window.orderBy("step"))  # one row for each step
    return counts.join(medians, "step", "left").select(
        "step", "path", "users", F.when(before > 0, F.col("users") / before).alias("conversion"), F.col("median").alias("median_seconds"))
