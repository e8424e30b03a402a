"""Wash-trading rings: groups of addresses that pass a token round among themselves.

A ring is a strongly connected component of the transfers of one token. All tokens are worked on at once,
and no component is ever held by one task. Addresses that nothing comes in to, or goes out of, are trimmed
away. On what is left, every address takes the lowest address that reaches it as its colour. The addresses
of a colour that can reach that lowest one are its ring, found by going backwards. Links between colours
cannot be part of a ring, so the search goes on inside the colours, without the rings already found.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.functions.timewin import trailing
from ledgerscope.operators.holders import ZERO_ADDRESS
from ledgerscope.sources.sinks import checkpoint_root

RING_DAYS = 7
NODE = ["token_address", "address"]


def transfer_links(transfers: DataFrame, as_of: dt.date | str, days: int = RING_DAYS) -> DataFrame:
    """token_address, source, target, n: transfers between two different addresses in the window."""
    ends = trailing(transfers, as_of, days).select(
        norm_address("token_address").alias("token_address"), norm_address("from_address").alias("source"),
        norm_address("to_address").alias("target"))
    return (ends.where((F.col("source") != F.col("target")) & (F.col("source") != ZERO_ADDRESS) & (F.col("target") != ZERO_ADDRESS))
            .groupBy("token_address", "source", "target").agg(F.count("*").alias("n")))


def settled(df: DataFrame) -> DataFrame:
    """`df` in the session's checkpoint folder, so that no later round repeats its work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def trimmed(links: DataFrame) -> DataFrame:
    """The links that could be part of a cycle: something leads to their source and away from their target."""
    left, before = settled(links), -1
    while (now := left.count()) != before:
        before = now
        entered = left.select("token_address", F.col("target").alias("source")).distinct()
        leaving = left.select("token_address", F.col("source").alias("target")).distinct()
        left = settled(left.join(entered, ["token_address", "source"], "left_semi").join(leaving, ["token_address", "target"], "left_semi"))
    return left


def spread(links: DataFrame) -> DataFrame:
    """token_address, address, colour: the lowest address that reaches each one, itself included."""
    colours = settled(links.select("token_address", F.explode(F.array("source", "target")).alias("address")).distinct()
                      .withColumn("colour", F.col("address")).withColumn("new", F.lit(True)))
    while not colours.where("new").isEmpty():
        # Only addresses whose colour has just changed have something to tell.
        told = (colours.where("new").select("token_address", F.col("address").alias("source"), "colour")
                .join(links, ["token_address", "source"]).groupBy("token_address", F.col("target").alias("address"))
                .agg(F.min("colour").alias("told")))
        colours = settled(colours.drop("new").join(told, NODE, "left").select(
            *NODE, F.least("colour", "told").alias("colour"), F.coalesce(F.col("told") < F.col("colour"), F.lit(False)).alias("new")))
    return colours.drop("new")


def ring_members(links: DataFrame) -> DataFrame:
    """token_address, address, ring_id: every address in a ring of two or more."""
    rings, left = [], trimmed(links)
    while not left.isEmpty():
        colours = spread(left)
        of = lambda end: colours.select("token_address", F.col("address").alias(end), F.col("colour").alias(f"{end}_colour"))
        inside = settled(left.join(of("source"), ["token_address", "source"]).join(of("target"), ["token_address", "target"])
                         .where("source_colour = target_colour").drop("target_colour").withColumnRenamed("source_colour", "colour"))
        newest = found = settled(colours.where("address = colour"))
        while not newest.isEmpty():
            back = (inside.join(newest.select("token_address", F.col("address").alias("target")), ["token_address", "target"])
                    .select("token_address", F.col("source").alias("address"), "colour").distinct())
            newest = settled(back.join(found, NODE, "left_anti"))
            found = settled(found.unionByName(newest))
        rings.append(found.withColumnRenamed("colour", "ring_id"))
        gone = found.select("token_address", F.col("address").alias("gone"))
        rest = inside.join(gone.withColumnRenamed("gone", "source"), ["token_address", "source"], "left_anti").join(
            gone.withColumnRenamed("gone", "target"), ["token_address", "target"], "left_anti")
        left = trimmed(rest.select(links.columns))
    if not rings:
        return left.select("token_address", F.col("source").alias("address"), F.col("target").alias("ring_id"))
    return reduce(DataFrame.unionByName, rings)


def wash_trade_rings(transfers: DataFrame, as_of: dt.date | str, days: int = RING_DAYS) -> DataFrame:
    """One row per token and ring member, with its transfers to and from the other members."""
    links = settled(transfer_links(transfers, as_of, days))
    members = settled(ring_members(links))
    of = lambda end: members.select("token_address", F.col("address").alias(end), F.col("ring_id").alias(f"{end}_ring"))
    inside = (links.join(of("source"), ["token_address", "source"]).join(of("target"), ["token_address", "target"])
              .where("source_ring = target_ring"))
    sides = F.array(F.struct(F.col("source").alias("address"), F.col("n").alias("sent"), F.lit(0).alias("received")),
                    F.struct(F.col("target").alias("address"), F.lit(0).alias("sent"), F.col("n").alias("received")))
    # An address alone is the root of its colour, but has no link inside a ring.
    flows = (inside.select("token_address", F.col("source_ring").alias("ring_id"), F.explode(sides).alias("side"))
             .groupBy("token_address", "side.address", "ring_id").agg(F.sum("side.sent").alias("sent"), F.sum("side.received").alias("received")))
    sizes = flows.groupBy("token_address", "ring_id").agg(F.count("*").alias("ring_size"))
    return flows.join(sizes, ["token_address", "ring_id"]).select("token_address", "address", "ring_id", "ring_size", "sent", "received")
