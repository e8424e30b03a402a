"""Per-address behaviour features from transactions and internal calls (traces).

Addresses are compared and output lower-cased; every row counts, repeated rows too.
Each input is aggregated per address before the two are joined, so the join sees one
row per address on each side. A busy sender is absorbed by map-side partial aggregation;
the distinct-peer count first aggregates (sender, recipient) pairs, which also spreads a
hot sender over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.functions.timewin import trailing

FEATURE_DAYS = 7


def exact_mean(value: Column) -> Column:
    """Mean of a decimal(38,0) column as a double, from its exact decimal sum.

    The sum is exact and independent of the order rows arrive in; when it would overflow
    38 digits the mean falls back to a double average. NULL when every value is NULL.
    """
    exact = F.try_divide(F.try_sum(value).cast("double"), F.count(value).cast("double"))
    return F.coalesce(exact, F.avg(value.cast("double")))


def address_tx_stats(transactions: DataFrame, as_of: dt.date | str,
                     days: int = FEATURE_DAYS) -> DataFrame:
    """Per sender: tx_count, unique_peers, mean_value, reuse_ratio and updated_at.

    ``reuse_ratio`` is the share of rows sent to the sender itself (a NULL recipient is
    no self-send); ``updated_at`` is midnight UTC of the sender's last row in the window.
    """
    t = (trailing(transactions, as_of, days)
         .select(norm_address("from_address").alias("address"),
                 norm_address("to_address").alias("peer"), "value", "block_timestamp"))
    self_send = F.coalesce(F.col("peer") == F.col("address"), F.lit(False))
    return (t.groupBy("address")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.countDistinct("peer").alias("unique_peers"),
                 exact_mean(F.col("value")).alias("mean_value"),
                 F.count_if(self_send).alias("self_sends"),
                 F.max("block_timestamp").alias("last_ts"))
            .select("address", "tx_count", "unique_peers", "mean_value",
                    (F.col("self_sends") / F.col("tx_count")).alias("reuse_ratio"),
                    F.date_trunc("day", F.col("last_ts")).alias("updated_at")))


def internal_call_ratio(traces: DataFrame, as_of: dt.date | str,
                        days: int = FEATURE_DAYS) -> DataFrame:
    """Per trace sender: share of its traces whose call_type is exactly ``call``.

    Rows with NULL or other call types count in the divisor; rows without a sender
    (rewards) are ignored.
    """
    t = trailing(traces, as_of, days).where(F.col("from_address").isNotNull())
    return (t.groupBy(norm_address("from_address").alias("address"))
            .agg(F.count_if(F.coalesce(F.col("call_type") == "call", F.lit(False))).alias("calls"),
                 F.count(F.lit(1)).alias("n"))
            .select("address", (F.col("calls") / F.col("n")).alias("pct_internal_calls")))


def behavior_vector(stats: DataFrame, ratios: DataFrame | None = None) -> DataFrame:
    """``[tx_count, unique_peers, 1000*pct_internal_calls, 1000*reuse_ratio]`` per sender.

    ``stats`` are address_tx_stats rows; ``ratios`` internal_call_ratio rows, or None when
    ``stats`` already carries pct_internal_calls. Missing ratios count as 0.
    """
    rows = stats if ratios is None else stats.join(ratios, "address", "left")
    return rows.select("address", _vector().alias("behavior_vec"))


def _vector() -> Column:
    return F.array(F.col("tx_count").cast("double"), F.col("unique_peers").cast("double"),
                   F.lit(1000.0) * F.coalesce(F.col("pct_internal_calls"), F.lit(0.0)),
                   F.lit(1000.0) * F.coalesce(F.col("reuse_ratio"), F.lit(0.0)))


def address_features(transactions: DataFrame, traces: DataFrame, as_of: dt.date | str,
                     days: int = FEATURE_DAYS) -> DataFrame:
    """The per-sender behaviour table. Addresses only seen in traces do not appear."""
    stats = address_tx_stats(transactions, as_of, days)
    ratios = internal_call_ratio(traces, as_of, days)
    rows = (stats.join(ratios, "address", "left")
            .withColumn("pct_internal_calls",
                        F.coalesce(F.col("pct_internal_calls"), F.lit(0.0))))
    return rows.select("address", "tx_count", "unique_peers", "mean_value",
                       "pct_internal_calls", "reuse_ratio", _vector().alias("behavior_vec"),
                       "updated_at")


def wash_trade_pairs(transactions: DataFrame, as_of: dt.date | str,
                     days: int = FEATURE_DAYS) -> DataFrame:
    """Unordered address pairs with transactions in both directions in the window.

    One aggregation keyed by the ordered pair (lower address first) counts each
    direction; no self-join is needed. Self-sends and NULL recipients are ignored.
    """
    t = (trailing(transactions, as_of, days)
         .select(norm_address("from_address").alias("src"), norm_address("to_address").alias("dst"))
         .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))))
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    pairs = (t.groupBy(a.alias("address_a"), b.alias("address_b"))
             .agg(F.count_if(F.col("src") < F.col("dst")).alias("a_to_b"),
                  F.count_if(F.col("src") > F.col("dst")).alias("b_to_a")))
    return pairs.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
