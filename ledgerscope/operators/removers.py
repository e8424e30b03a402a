"""Who removed liquidity: the senders behind burn events, and who else drained the same pools."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.exactagg import exact_sum
from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.functions.ranking import with_position
from ledgerscope.functions.timewin import trailing

REMOVAL_DAYS = 7


def removals(lp_events: DataFrame, transactions: DataFrame, as_of: dt.date | str, days: int = REMOVAL_DAYS) -> DataFrame:
    """Each burn event of the window with the sender of its transaction: address, pool_address, liq, block_timestamp.

    Transactions are taken from any date and joined by their hash in either case; their copies count once.
    """
    burns = (trailing(lp_events, as_of, days).where(F.col("event_name") == "Burn")
             .select(F.lower("tx_hash").alias("hash"), norm_address("pool_address").alias("pool_address"),
                     F.coalesce("liq", F.lit(0.0)).alias("liq"), "block_timestamp"))
    senders = (transactions.select(F.lower("hash").alias("hash"), norm_address("from_address").alias("address"))
               .join(burns.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.min("address").alias("address")))
    return burns.join(senders, "hash", "left").select("address", "pool_address", "liq", "block_timestamp")


def co_removers(found: DataFrame) -> DataFrame:
    """Per sender, how many others removed liquidity from any of the same pools.

    No pairs of senders are listed. Senders are numbered, each pool has a bitmap of its senders' numbers,
    and the bitmaps of a sender's pools are united. Senders with the same pools have the same union, so one
    of each such group is worked out, and a single pool needs no union at all.
    """
    pairs = found.where("address is not null").select("address", "pool_address").distinct()
    # Equal sets of pools have equal sums of two independent hashes.
    sets = pairs.groupBy("address").agg(
        F.count("*").alias("pools"), F.sum(F.xxhash64("pool_address").cast("decimal(20,0)")).alias("sum1"),
        F.sum(F.xxhash64(F.lit("second"), "pool_address").cast("decimal(20,0)")).alias("sum2"))
    key = ["pools", "sum1", "sum2"]
    chosen = sets.groupBy(*key).agg(F.min("address").alias("address"))
    in_pool = pairs.groupBy("pool_address").agg(F.count("*").alias("senders"))
    single = chosen.where("pools = 1").join(pairs, "address").join(in_pool, "pool_address").select(*key, "senders")
    numbered = with_position(sets.select("address"), ["address"], "number")
    bits = (pairs.join(numbered, "address")
            .groupBy("pool_address", F.call_function("bitmap_bucket_number", "number").alias("bucket"))
            .agg(F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", "number")).alias("bits")))
    several = (chosen.where("pools > 1").join(pairs, "address").join(bits, "pool_address").groupBy(*key, "bucket")
               .agg(F.call_function("bitmap_count", F.call_function("bitmap_or_agg", "bits")).alias("senders"))
               .groupBy(*key).agg(F.sum("senders").alias("senders")))
    return sets.join(single.unionByName(several), key).select("address", (F.col("senders") - 1).alias("co_removers"))


def liquidity_removers(lp_events: DataFrame, transactions: DataFrame, as_of: dt.date | str, days: int = REMOVAL_DAYS) -> DataFrame:
    """Per sender: burn events, pools, liquidity removed and other senders that drained the same pools.

    Burns without a known transaction form one row without an address, which counts for nobody.
    """
    found = removals(lp_events, transactions, as_of, days)
    totals = found.groupBy("address").agg(F.count("*").alias("burns"), exact_sum(F.col("liq")).alias("liq_removed"))
    pools = found.select("address", "pool_address").distinct().groupBy(F.col("address").alias("of")).agg(F.count("*").alias("pools"))
    return (totals.join(pools, F.col("address").eqNullSafe(F.col("of"))).join(co_removers(found), "address", "left")
            .select("address", "burns", "pools", "liq_removed", "co_removers"))
