"""Token holders: balances out of transferred amounts, and how concentrated they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.bignum import as_double, carried, digit_groups, groups_for, sum_groups
from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.functions.timewin import window_bounds

ZERO_ADDRESS = "0x" + "0" * 40
TOP_HOLDERS = 100


def readable_transfers(transfers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every delivered transfer up to the end of `as_of`, with lower-cased addresses.

    Amounts lose their leading zeros, and those that are anything but digits become NULL.
    """
    _, end = window_bounds(as_of, 0)
    value = F.when(F.col("value").rlike(r"\A[0-9]+\z"), F.regexp_replace("value", "^0+", ""))
    return (transfers.where(F.col("block_timestamp") < F.lit(end))
            .select(norm_address("token_address").alias("token_address"), norm_address("from_address").alias("sender"),
                    norm_address("to_address").alias("recipient"), value.alias("value"),
                    F.lower("transaction_hash").alias("transaction_hash"), "log_index"))


def counted_transfers(transfers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """`readable_transfers`, each once. A transfer is identified by its transaction and log index."""
    return readable_transfers(transfers, as_of).dropDuplicates(["transaction_hash", "log_index"])


def token_balances(transfers: DataFrame, digits: int) -> DataFrame:
    """Received minus sent amounts per token and address, as digit groups.

    `transfers` comes from `counted_transfers`, whose amounts have at most `digits` digits. Both sides
    of a transfer are added up before the shuffle, so a busy token or address is no bottleneck. The zero
    address, from which tokens are minted, and a missing address or token have a balance of 0, as have
    addresses without a readable amount, so every token has a row.
    """
    n = groups_for(digits)
    amount = digit_groups(F.coalesce("value", F.lit("")), n)
    side = lambda address, sign: F.struct(F.col(address).alias("address"), F.when(
        F.col("token_address").isNotNull() & (F.col(address) != ZERO_ADDRESS), sign).otherwise(0).alias("sign"))
    moved = (transfers.select("token_address", amount.alias("amount"), F.explode(F.array(side("recipient", 1), side("sender", -1))).alias("side"))
             .select("token_address", "side.address", *[(F.get("amount", i) * F.col("side.sign")).alias(f"g{i}") for i in range(n)]))
    total = F.array(*[F.sum(f"g{i}") for i in range(n)])
    return moved.groupBy("token_address", "address").agg(total.alias("total")).select(
        "token_address", "address", carried(F.col("total")).alias("balance"))


def token_holder_shares(transfers: DataFrame, as_of: dt.date | str, top: int = TOP_HOLDERS) -> DataFrame:
    """Per token: holders with a positive balance, the largest of them, its share and that of the `top` largest.

    The zero address is no holder. Tokens without holders have 0 and NULLs.
    """
    # Copies of a transfer don't change the longest amount, so they needn't be brought together for it.
    digits = readable_transfers(transfers, as_of).agg(F.max(F.length("value"))).first()[0] or 1
    n = groups_for(digits)
    positive = (F.get("balance", 0) >= 0) & F.exists("balance", lambda g: g > 0)
    balances = token_balances(counted_transfers(transfers, as_of), digits)
    held = balances.where(positive)
    largest = Window.partitionBy("token_address").orderBy(F.desc("balance"), "address")
    best = (held.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= top)
            .groupBy("token_address").agg(F.min_by("address", "place").alias("top_holder"), F.max("balance").alias("first"),
                                          sum_groups(F.col("balance"), n).alias("best")))
    all_held = balances.groupBy("token_address").agg(F.count_if(positive).alias("holders"), sum_groups(F.when(positive, F.col("balance")), n).alias("all"))
    # Rounding must not put a part above its whole.
    share = lambda part: F.when(F.col(part).isNotNull(), F.least(as_double(carried(F.col(part))) / as_double(carried(F.col("all"))), F.lit(1.0)))
    return all_held.join(best, "token_address", "left").select(
        "token_address", "holders", "top_holder", share("first").alias("top_share"), F.greatest(share("first"), share("best")).alias("top100_share"))
