"""Chat formatting: collapse logged snapshots of the same conversation, then render what remains.

A chat that is logged after every turn appears once per turn, each time a little longer. A rolling
hash over the turns gives every conversation the hashes of all its beginnings. A conversation whose
whole hash is the beginning of a longer one is dropped, and of equal ones the least conv_id stays.

Defined cases: exact repeats of a row count once. Turns are ordered by number; equal numbers by role
and text. A null role renders as an empty name and a null text as an empty turn. Rows with a null
conv_id form one conversation. Columns besides the four are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.storage import settled

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns, numbered `place` from 1, of every conversation that no longer one begins with."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # The place is part of each turn's hash, so the combination depends on the order of turns.
    hashed = settled(numbered.withColumn("prefix", F.struct(*[
        F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", F.col("role").isNull(), "text", F.col("text").isNull()))
        .over(so_far).alias(f"h{salt}") for salt in (1, 2)])), "turns")
    whole = hashed.groupBy("conv_id").agg(F.max_by("prefix", "place").alias("prefix"), F.max("place").alias("place"))
    earlier = (hashed.alias("t").join(whole.alias("w"), F.expr("t.conv_id <=> w.conv_id and t.place < w.place"))
               .select("t.prefix", "t.place").distinct())
    kept = (whole.join(earlier, ["prefix", "place"], "left_anti")
            .groupBy("prefix", "place").agg(F.min("conv_id").alias("conv_id")).select(F.col("conv_id").alias("kept_id")))
    return hashed.join(kept, F.expr("conv_id <=> kept_id"), "left_semi").drop("prefix")


def render_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and the whole conversation as marked-up text."""
    text = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")),
                    F.lit(f"{TURN_END}\n"))
    return (maximal_conversations(turns).groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", text.alias("text")))).alias("all"))
            .select("conv_id", "n_turns", F.array_join("all.text", "").alias("text")))
