"""Reduce logged conversations to their longest versions and render them as training text.

A chat log often holds a snapshot of the conversation after every turn. Each turn gets a hash
of the whole conversation up to it. A conversation whose last hash is an inner hash of another
is a snapshot of it and goes, by an anti-join on the hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``n`` (place from 1), ``h1`` and ``h2`` to each turn: 128 bits of hash over all turns so far.

    Places are hashed with the turns, so XOR keeps their order. Exact repeats of a turn count
    once; turns with the same number are ordered by role and text, and a NULL number comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").distinct().withColumn("n", F.row_number().over(order))
    parts = [F.xxhash64(F.lit(seed), "n", F.col("role").isNull(), "role", "text") for seed in (1, 2)]
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)
    return turns.withColumns({"h1": F.bit_xor(parts[0]).over(sofar), "h2": F.bit_xor(parts[1]).over(sofar)})


def longest_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation that no other continues: ``conv_id`` and ``turns``, in order.

    Of equal conversations the one with the least ``conv_id`` stays. Turns whose ``conv_id`` is
    NULL form one conversation. ``turns`` is an array of ``role`` and ``text``.
    """
    hashed = prefix_hashes(turns)
    whole = hashed.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("last"), F.sort_array(
        F.collect_list(F.struct("n", "role", "text"))).alias("turns"))
    ends = whole.select("conv_id", "last.*").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    inner = hashed.withColumn("size", F.count("*").over(Window.partitionBy("conv_id"))).where("n < size").select("n", "h1", "h2").distinct()
    kept = ends.join(inner, ["n", "h1", "h2"], "left_anti").select(F.col("conv_id").alias("kept"))
    return whole.join(kept, whole.conv_id.eqNullSafe(kept.kept), "left_semi").select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def render(turns: str = "turns", start: str = "<|im_start|>", end: str = "<|im_end|>") -> F.Column:
    """A conversation as one text with marked turns. A missing role reads 'unknown'; a missing text is empty.

    The marks are taken out of the turns' own texts, so that no text can pose as a turn.
    """
    def clean(text: F.Column) -> F.Column:
        return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(start), F.lit("")), F.lit(end), F.lit(""))

    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(start), F.coalesce(t.role, F.lit("unknown")), F.lit("\n"), clean(t.text), F.lit(end))), "\n")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest version of every logged conversation, rendered for training."""
    kept = longest_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    return kept.select("conv_id", F.size("turns").alias("n_turns"), render().alias("text"))
