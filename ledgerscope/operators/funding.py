"""Money between addresses: who funded the wallets behind liquidity removals, and where the proceeds could go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.exactagg import exact_sum
from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.functions.timewin import window_bounds
from ledgerscope.operators.removers import REMOVAL_DAYS, removals
from ledgerscope.operators.rings import settled

#: Who funded more addresses than this is a service, such as an exchange.
SERVICE_SIZE = 100


def payments(transactions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """source, target, at: successful transfers of value up to the end of `as_of`. Copies are kept."""
    _, end = window_bounds(as_of, 0)
    succeeded = F.coalesce("receipt_status", F.lit(1)) != 0
    return (transactions.where((F.col("block_timestamp") < F.lit(end)) & (F.col("value") > 0) & succeeded & F.col("to_address").isNotNull())
            .select(norm_address("from_address").alias("source"), norm_address("to_address").alias("target"),
                    F.col("block_timestamp").alias("at")))


def funders(transactions: DataFrame, as_of: dt.date | str, service_size: int = SERVICE_SIZE) -> DataFrame:
    """address, up: the sender of each address's first payment, without links to or from services."""
    first = (payments(transactions, as_of).where("source != target").groupBy(F.col("target").alias("address"))
             .agg(F.min(F.struct("at", "source")).alias("first")).select("address", F.col("first.source").alias("up")))
    first = settled(first)
    services = first.groupBy("up").agg(F.count("*").alias("n")).where(F.col("n") > service_size).select("up")
    return first.join(services, "up", "left_anti").join(services.withColumnRenamed("up", "address"), "address", "left_anti").select("address", "up")


def without_cycles(links: DataFrame) -> DataFrame:
    """`links` in which the lowest address of each cycle points to itself.

    Every address has one link, so its way through the links is fixed. In each round it learns the lowest
    address on a way twice as long. Whoever is the lowest on the way that starts behind it is on a cycle.
    """
    ways = settled(links.withColumns({"low": F.col("up"), "far": F.col("up"), "new": F.lit(True)}))
    while not ways.where("new").isEmpty():
        ahead = ways.select(F.col("address").alias("far"), F.col("far").alias("next"), F.col("low").alias("next_low"))
        ways = settled(ways.join(ahead, "far").select("address", "up", F.least("low", "next_low").alias("low"), F.col("next").alias("far"),
                                                      (F.col("next_low") < F.col("low")).alias("new")))
    return ways.select("address", F.when(F.col("low") == F.col("address"), F.col("address")).otherwise(F.col("up")).alias("up"))


def funding_groups(links: DataFrame) -> DataFrame:
    """address, group_id, wallets: addresses connected by links, with the group's lowest address and size.

    Each round doubles the distance that an address looks up its chain of funders, so the number of rounds
    grows with the logarithm of the longest chain.
    """
    tops = links.select(F.col("up").alias("address")).distinct().join(links, "address", "left_anti")
    ups = settled(without_cycles(links.select("address", "up").unionByName(tops.withColumn("up", F.col("address")))).withColumn("new", F.lit(True)))
    while not ups.where("new").isEmpty():
        ahead = ups.select(F.col("address").alias("up"), F.col("up").alias("next"))
        ups = settled(ups.join(ahead, "up").select("address", F.col("next").alias("up"), (F.col("next") != F.col("up")).alias("new")))
    groups = ups.groupBy("up").agg(F.min("address").alias("group_id"), F.count("*").alias("wallets"))
    return ups.join(groups, "up").select("address", "group_id", "wallets")


def coordinated_drains(lp_events: DataFrame, transactions: DataFrame, as_of: dt.date | str, days: int = REMOVAL_DAYS,
                       service_size: int = SERVICE_SIZE) -> DataFrame:
    """Liquidity removals of the window per group of wallets that funded one another.

    Removals without a known sender are left out. A sender without links is a group of its own.
    """
    removed = removals(lp_events, transactions, as_of, days).where("address is not null")
    groups = funding_groups(funders(transactions, as_of, service_size))
    of_group = removed.join(groups, "address", "left").withColumns(
        {"group_id": F.coalesce("group_id", "address"), "wallets": F.coalesce("wallets", F.lit(1).cast("long"))})
    totals = of_group.groupBy("group_id", "wallets").agg(F.count("*").alias("burns"), exact_sum(F.col("liq")).alias("liq_removed"))
    distinct = of_group.groupBy("group_id").agg(F.count_distinct("address").alias("removers"), F.count_distinct("pool_address").alias("pools"))
    return totals.join(distinct, "group_id").select("group_id", "wallets", "removers", "burns", "pools", "liq_removed")


def drain_money_trail(lp_events: DataFrame, transactions: DataFrame, as_of: dt.date | str, days: int = REMOVAL_DAYS) -> DataFrame:
    """Every address that money of the window's liquidity removers could have reached, and how soon.

    A trail goes from a removal through payments that are each later than the step before. In each round only
    addresses reached earlier than known so far pass their news on. The first round that reaches an address
    gives its fewest payments.
    """
    start, _ = window_bounds(as_of, days)
    removed = settled(removals(lp_events, transactions, as_of, days).where("address is not null")
                      .groupBy("address").agg(F.min("block_timestamp").alias("removed_at")))
    # No trail starts before the window.
    paid = settled(payments(transactions, as_of).where(F.col("at") > F.lit(start)).distinct())
    reached = removed.select("address", F.col("removed_at").alias("reached_at"), F.lit(0).cast("long").alias("hops"), F.lit(True).alias("new"))
    hops = 0
    while not reached.where("new").isEmpty():
        hops += 1
        told = (reached.where("new").select(F.col("address").alias("source"), "reached_at").join(paid, "source")
                .where("at > reached_at").groupBy(F.col("target").alias("address")).agg(F.min("at").alias("told")))
        sooner = F.col("told").isNotNull() & (F.col("reached_at").isNull() | (F.col("told") < F.col("reached_at")))
        reached = settled(reached.drop("new").join(told, "address", "full").select(
            "address", F.least("reached_at", "told").alias("reached_at"), F.coalesce("hops", F.lit(hops)).cast("long").alias("hops"), sooner.alias("new")))
    ends = reached.select(F.col("address").alias("target"), F.col("reached_at").alias("at"))
    payers = reached.select(F.col("address").alias("source"), F.col("reached_at").alias("had_at"))
    last = (paid.join(ends, ["target", "at"]).join(payers, "source").where("had_at < at")
            .groupBy(F.col("target").alias("address")).agg(F.min("source").alias("payer")))
    own = F.coalesce(F.col("removed_at") == F.col("reached_at"), F.lit(False))
    return (reached.join(last, "address", "left").join(removed, "address", "left")
            .select("address", "reached_at", "hops", F.when(~own, F.col("payer")).alias("paid_by")))
