"""Token activity features: daily volume, holder concentration and liquidity flows.

All counts are counts of transfer rows: amounts are never read. A token's "holders" on
a day are its distinct non-NULL recipients that day. Token and recipient addresses are
lower-cased before grouping and every row counts, repeated rows included.

Scale notes: per-recipient counts are a hash aggregation with map-side partial
aggregation, so a token holding a third of all transfers is spread over many tasks by its
recipients. The top-n step ranks recipients inside each token-day with a
``row_number() <= n`` filter, which Spark turns into a partial per-task limit before the
shuffle (``WindowGroupLimit``), so a hot token-day ships at most ``n`` rows per map task.
Everything after that works on token-days or tokens, which are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.exactagg import exact_stddev_samp
from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.functions.timewin import trailing, utc_day, window_bounds

FEATURE_DAYS = 7


def token_recipient_counts(transfers: DataFrame, as_of: dt.date | str,
                           days: int = FEATURE_DAYS) -> DataFrame:
    """Transfers per (token, UTC day, recipient) in the trailing window.

    A NULL recipient forms its own group. Columns: token_address, d, to_address, c.
    """
    t = trailing(transfers, as_of, days)
    return (t.groupBy(norm_address("token_address").alias("token_address"),
                      utc_day("block_timestamp").alias("d"),
                      norm_address("to_address").alias("to_address"))
            .agg(F.count(F.lit(1)).alias("c")))


def token_daily_activity(counts: DataFrame) -> DataFrame:
    """Per token-day: ``txs`` transfers and ``holders`` distinct non-NULL recipients."""
    return (counts.groupBy("token_address", "d")
            .agg(F.sum("c").alias("txs"), F.count("to_address").alias("holders")))


def token_top_recipients(counts: DataFrame, top_n: int = 100) -> DataFrame:
    """Per token-day: transfers received by its ``top_n`` busiest recipients (``top_sum``)."""
    w = Window.partitionBy("token_address", "d").orderBy(F.col("c").desc())
    return (counts.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= top_n)
            .groupBy("token_address", "d")
            .agg(F.sum("c").alias("top_sum")))


def token_volume_stats(daily: DataFrame) -> DataFrame:
    """Weekly volume, daily mean and sample deviation, last active day and ``vol_z``.

    ``vol_z = (vol_7d - vol_avg) / vol_std`` compares the window total with the daily
    mean; it is NULL with a single active day or a constant daily count. Silent days are
    absent, not zero.
    """
    return (daily.groupBy("token_address")
            .agg(F.sum("txs").alias("vol_7d"),
                 F.avg("txs").alias("vol_avg"),
                 exact_stddev_samp(F.col("txs")).alias("vol_std"),
                 F.max("d").alias("last_day"))
            .withColumn("vol_z", F.try_divide(F.col("vol_7d") - F.col("vol_avg"),
                                              F.nullif(F.col("vol_std"), F.lit(0.0)))))


def _daily_with_top(counts: DataFrame, top_n: int) -> DataFrame:
    """Token-days with txs, holders and top_sum (joined on the small token-day key).

    Every token-day has a busiest recipient, so the inner join keeps every day; both
    sides then carry the same filters and Spark reuses one shuffle of the counts.
    """
    return token_daily_activity(counts).join(token_top_recipients(counts, top_n),
                                             ["token_address", "d"], "inner")


def token_concentration(counts: DataFrame, top_n: int = 100) -> DataFrame:
    """``top100_share``: summed daily top-n transfers over summed daily holders.

    NULL when the divisor is 0. Values above 1 are normal: a token with few recipients
    per day scores at least 1.
    """
    daily = _daily_with_top(counts, top_n)
    return (daily.groupBy("token_address")
            .agg(F.try_divide(F.coalesce(F.sum("top_sum"), F.lit(0)).cast("double"),
                              F.nullif(F.sum("holders"), F.lit(0)).cast("double"))
                 .alias("top100_share")))


def token_top_transfer_share(counts: DataFrame, top_n: int = 100) -> DataFrame:
    """Share of a token's weekly transfers that went to each day's ``top_n`` recipients."""
    daily = _daily_with_top(counts, top_n)
    return (daily.groupBy("token_address")
            .agg(F.try_divide(F.sum("top_sum").cast("double"), F.sum("txs").cast("double"))
                 .alias("top_transfer_share")))


def token_vol_z_latest(daily: DataFrame) -> DataFrame:
    """How far the last active day's transfers stand from the earlier active days.

    ``vol_z_latest = (latest_txs - mean(earlier)) / stddev_samp(earlier)``; NULL with
    fewer than two earlier days or zero deviation.
    """
    last = daily.groupBy("token_address").agg(F.max("d").alias("last_d"))
    tagged = daily.join(last, "token_address")
    is_last = F.col("d") == F.col("last_d")
    stats = (tagged.groupBy("token_address")
             .agg(F.sum(F.when(is_last, F.col("txs"))).alias("latest_txs"),
                  F.avg(F.when(~is_last, F.col("txs"))).alias("m"),
                  exact_stddev_samp(F.when(~is_last, F.col("txs"))).alias("s")))
    return stats.select(
        "token_address", F.col("latest_txs").cast("long").alias("latest_txs"),
        F.try_divide(F.col("latest_txs") - F.col("m"), F.nullif(F.col("s"), F.lit(0.0)))
        .alias("vol_z_latest"))


def token_features(transfers: DataFrame, liquidity: DataFrame | None,
                   as_of: dt.date | str, now: dt.datetime, top_n: int = 100,
                   days: int = FEATURE_DAYS) -> DataFrame:
    """Per-token risk features for each token with a transfer in the window.

    ``liquidity`` holds token_address, lp_added_7d, lp_removed_7d (see
    ``ledgerscope.operators.pools.token_liquidity``); tokens without a row get 0.
    The per-token pieces are aggregated before they are joined, on the token key only.
    """
    counts = token_recipient_counts(transfers, as_of, days)
    daily = _daily_with_top(counts, top_n)
    feats = (daily.groupBy("token_address")
             .agg(F.sum("txs").alias("vol_7d"),
                  F.avg("txs").alias("vol_avg"),
                  exact_stddev_samp(F.col("txs")).alias("vol_std"),
                  F.try_divide(F.coalesce(F.sum("top_sum"), F.lit(0)).cast("double"),
                               F.nullif(F.sum("holders"), F.lit(0)).cast("double"))
                  .alias("top100_share"))
             .withColumn("vol_z", F.try_divide(F.col("vol_7d") - F.col("vol_avg"),
                                               F.nullif(F.col("vol_std"), F.lit(0.0)))))
    if liquidity is not None:
        feats = feats.join(liquidity.select("token_address", "lp_added_7d", "lp_removed_7d"),
                           "token_address", "left")
    else:
        feats = (feats.withColumn("lp_added_7d", F.lit(None).cast("double"))
                 .withColumn("lp_removed_7d", F.lit(None).cast("double")))
    return feats.select(
        "token_address", "vol_7d", "vol_avg", "vol_std", "vol_z", "top100_share",
        F.coalesce(F.col("lp_added_7d"), F.lit(0.0)).alias("lp_added_7d"),
        F.coalesce(F.col("lp_removed_7d"), F.lit(0.0)).alias("lp_removed_7d"),
        F.lit(now).cast("timestamp").alias("updated_at"))


SERIES_DAYS = 14


def token_daily_series(transfers: DataFrame, as_of: dt.date | str,
                       days: int = SERIES_DAYS) -> DataFrame:
    """Transfers per token and UTC day over ``days + 1`` dates: token_address, d, txs."""
    t = trailing(transfers, as_of, days)
    return (t.groupBy(norm_address("token_address").alias("token_address"),
                      utc_day("block_timestamp").alias("d"))
            .agg(F.count(F.lit(1)).alias("txs")))


def token_daily_series_filled(transfers: DataFrame, as_of: dt.date | str,
                              days: int = SERIES_DAYS) -> DataFrame:
    """The daily series with silent days as 0, from each token's first active day to as_of.

    Each token expands to at most ``days + 1`` dates, so the fill is bounded per token.
    """
    series = token_daily_series(transfers, as_of, days)
    end = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
    # Rows without a token belong to no series, so their days stay at 0.
    counts = F.map_from_entries(F.collect_list(F.when(F.col("token_address").isNotNull(), F.struct("d", "txs"))))
    return (series.groupBy("token_address").agg(F.min("d").alias("first_d"), counts.alias("counts"))
            .select("token_address", "counts", F.explode(F.sequence(F.col("first_d"), end)).alias("d"))
            .select("token_address", "d", F.coalesce(F.try_element_at("counts", F.col("d")), F.lit(0)).cast("long")
                    .alias("txs")))


BURST_MIN_NEW = 100


def token_recipient_bursts(transfers: DataFrame, as_of: dt.date | str, days: int = FEATURE_DAYS,
                           burst_min: int = BURST_MIN_NEW) -> DataFrame:
    """Per token and day of the window: recipients and first-time recipients of the token.

    A recipient is new on the UTC day of its first transfer of that token, over all rows
    up to the end of ``as_of``. ``is_burst`` marks days with at least ``burst_min`` new
    recipients, as an airdrop or a wash of fresh wallets produces. First-seen days come
    from one aggregation per (token, recipient), which spreads a hot token over tasks.
    """
    start, end = window_bounds(as_of, days)
    upto = transfers.where((F.col("block_timestamp") < F.lit(end)) & F.col("to_address").isNotNull())
    first = (upto.groupBy(norm_address("token_address").alias("token_address"),
                          norm_address("to_address").alias("to_address"))
             .agg(F.min("block_timestamp").alias("first_ts"))
             .where(F.col("first_ts") >= F.lit(start))
             .groupBy("token_address", utc_day("first_ts").alias("d"))
             .agg(F.count(F.lit(1)).alias("new_recipients")))
    daily = token_daily_activity(token_recipient_counts(transfers, as_of, days))
    return (daily.join(first, ["token_address", "d"], "left")
            .select("token_address", "d", F.col("holders").alias("recipients"),
                    F.coalesce(F.col("new_recipients"), F.lit(0)).alias("new_recipients"))
            .withColumn("is_burst", F.col("new_recipients") >= F.lit(burst_min)))
