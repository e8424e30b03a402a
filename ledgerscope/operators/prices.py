"""Traded amounts and average prices per pool and day, decoded from swap logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.bignum import as_double, carried, digit_groups, groups_for, sum_groups
from ledgerscope.functions.hexcodec import WORD_DIGITS, norm_address
from ledgerscope.functions.timewin import trailing, utc_day
from ledgerscope.operators.pools import CREATION_DAYS, EVENT_DAYS, pool_registry, swap_logs

#: The first words of a swap log's data.
AMOUNTS = ["in0", "in1", "out0", "out1"]


def pool_daily_prices(logs: DataFrame, protocols: DataFrame, as_of: dt.date | str, days: int = EVENT_DAYS,
                      creation_days: int = CREATION_DAYS) -> DataFrame:
    """Per known pool and UTC day: swaps, volume of both tokens, price and its ratio to the last active day's.

    The four amounts are unsigned numbers of 256 bits, added up exactly per pool and day before the pools'
    tokens are joined. Logs with fewer than four whole words are skipped. The price is token1 per token0,
    NULL without any token0; the ratio is NULL without an earlier price in the window, or if that is 0.
    """
    n, width = groups_for(WORD_DIGITS), WORD_DIGITS
    amounts = [digit_groups(F.substring("data", 3 + i * width, width), n, 16).alias(x) for i, x in enumerate(AMOUNTS)]
    swaps = (swap_logs(trailing(logs, as_of, days), protocols)
             .where(F.col("data").rlike(rf"\A0[xX][0-9a-fA-F]{{{len(AMOUNTS) * width}}}"))
             .select(norm_address("address").alias("pool_address"), utc_day("block_timestamp").alias("d"), *amounts))
    both = lambda token: F.zip_with(sum_groups(F.col(f"in{token}"), n), sum_groups(F.col(f"out{token}"), n), lambda a, b: a + b)
    daily = (swaps.groupBy("pool_address", "d").agg(F.count("*").alias("swaps"), both(0).alias("sum0"), both(1).alias("sum1"))
             .select("pool_address", "d", "swaps", *[as_double(carried(F.col(f"sum{t}"), 16), 16).alias(f"volume{t}") for t in (0, 1)]))
    known = pool_registry(logs, protocols, as_of, creation_days).distinct()
    price = F.try_divide("volume1", F.nullif(F.col("volume0"), F.lit(0.0)))
    # At most one row per day of the window for each pool.
    earlier = F.lag("price").over(Window.partitionBy("pool_address", "token0", "token1").orderBy("d"))
    return (daily.join(known, "pool_address").withColumn("price", price)
            .withColumn("price_ratio", F.try_divide("price", F.nullif(earlier, F.lit(0.0))))
            .select("pool_address", "token0", "token1", "d", "swaps", "volume0", "volume1", "price", "price_ratio"))
