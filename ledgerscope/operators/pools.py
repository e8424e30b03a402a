"""Liquidity pools: the protocols constants table, pool creation logs and pool events.

Factory addresses and event topics come from a caller-supplied ``protocols`` table
(version, factory, created_topic, pool_word, swap_topic) rather than literals in code.
Rows whose constants cannot match any log are marked invalid and never used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.exactagg import exact_sum
from ledgerscope.functions.hexcodec import (data_word_address, is_address, is_topic,
                                            norm_address, topic0, topic_address)
from ledgerscope.functions.timewin import trailing, utc_day, window_bounds

CREATION_DAYS = 30
EVENT_DAYS = 7

# Versions whose creation logs the registry knows how to read.
VERSIONS = ["v2", "v3"]


def _factory_and_validity(protocols: DataFrame):
    factory = F.lower(F.trim(F.col("factory")))
    swap_ok = F.col("swap_topic").isNull() | is_topic(F.col("swap_topic"))
    valid = (is_address(factory) & is_topic(F.col("created_topic")) & swap_ok
             & F.coalesce(F.col("pool_word") >= 0, F.lit(False)))
    return factory, valid


def validate_protocols(protocols: DataFrame) -> DataFrame:
    """One row per protocols row: version, lower-cased trimmed factory and ``valid``.

    Valid when the factory is ``0x`` plus exactly 40 hex digits, created_topic is ``0x``
    plus 64 hex digits, swap_topic is NULL or a topic, and pool_word is at least 0.
    """
    factory, valid = _factory_and_validity(protocols)
    return protocols.select("version", factory.alias("factory"), valid.alias("valid"))


def valid_protocols(protocols: DataFrame) -> DataFrame:
    """The valid protocols rows, with every hex constant lower-cased."""
    factory, valid = _factory_and_validity(protocols)
    return (protocols.where(valid)
            .select(F.col("version"), factory.alias("factory"),
                    F.lower(F.col("created_topic")).alias("created_topic"),
                    F.col("pool_word"), F.lower(F.col("swap_topic")).alias("swap_topic"))
            .distinct())


def decode_log_addresses(logs: DataFrame) -> DataFrame:
    """Addresses held in each log's topics 1 and 2 and data words 0 to 2.

    One row per log row, repeated rows kept. A missing topic, a word that is not 64 hex
    digits or data too short for the word decodes to NULL.
    """
    return logs.select(
        "transaction_hash", "log_index",
        norm_address("address").alias("emitter"),
        topic0("topics").alias("topic0"),
        topic_address("topics", 1).alias("addr_topic1"),
        topic_address("topics", 2).alias("addr_topic2"),
        data_word_address("data", 0).alias("addr_word0"),
        data_word_address("data", 1).alias("addr_word1"),
        data_word_address("data", 2).alias("addr_word2"))


def swap_logs(logs: DataFrame, protocols: DataFrame) -> DataFrame:
    """The logs whose first topic is a swap topic of a valid protocol."""
    topics = valid_protocols(protocols).where("swap_topic is not null").select("swap_topic").distinct()
    return logs.join(topics, topic0("topics") == F.col("swap_topic"), "left_semi")


def created_pool_rows(logs: DataFrame, protocols: DataFrame, versions: list[str]) -> DataFrame:
    """version, token0, token1 and pool_address of every creation log that decodes.

    Logs are joined to the valid protocols on factory and topic. Spark broadcasts the protocols
    while they are small and shuffles both sides otherwise.
    """
    factories = valid_protocols(protocols).where(F.col("version").isin(versions)).select(
        "version", "factory", "created_topic", "pool_word").distinct()
    emitted = logs.select(norm_address("address").alias("factory"), topic0("topics").alias("created_topic"), "topics", "data")
    return (emitted.join(factories, ["factory", "created_topic"])
            .select("version", topic_address("topics", 1).alias("token0"), topic_address("topics", 2).alias("token1"),
                    data_word_address("data", F.col("pool_word")).alias("pool_address"))
            .where("token0 is not null and token1 is not null and pool_address is not null"))


def created_pools(logs: DataFrame, protocols: DataFrame, as_of: dt.date | str,
                  version: str | None = None, days: int = CREATION_DAYS) -> DataFrame:
    """Distinct (version, token0, token1, pool_address) from factory creation logs.

    A creation log is emitted by a valid factory (any case) with that row's created_topic
    as first topic. Tokens come from topics 1 and 2, the pool from data word pool_word;
    a log where any of the three fails to decode yields nothing. All versions are decoded
    in one pass over the logs; ``version`` keeps only that version's factories.
    """
    versions = VERSIONS if version is None else [version]
    return created_pool_rows(trailing(logs, as_of, days), protocols, versions).distinct()


def v2_pairs(logs: DataFrame, protocols: DataFrame, as_of: dt.date | str,
             days: int = CREATION_DAYS) -> DataFrame:
    """Pairs created by the listed v2 factories in the trailing window."""
    return created_pools(logs, protocols, as_of, "v2", days).select("token0", "token1", "pool_address")


def v3_pools(logs: DataFrame, protocols: DataFrame, as_of: dt.date | str,
             days: int = CREATION_DAYS) -> DataFrame:
    """Pools created by the listed v3 factories in the trailing window."""
    return created_pools(logs, protocols, as_of, "v3", days).select("token0", "token1", "pool_address")


def pool_registry(logs: DataFrame, protocols: DataFrame, as_of: dt.date | str,
                  days: int = CREATION_DAYS) -> DataFrame:
    """Known pools (pool_address, token0, token1): each version's distinct triples, kept
    as a bag, so a triple created under two versions keeps both rows."""
    return created_pools(logs, protocols, as_of, None, days).select("pool_address", "token0", "token1")


def pool_events(logs: DataFrame, protocols: DataFrame, as_of: dt.date | str,
                days: int = EVENT_DAYS, registry: DataFrame | None = None,
                creation_days: int = CREATION_DAYS) -> DataFrame:
    """Swap logs of known pools in the trailing window, tagged with the pool's tokens.

    One row per (swap log, registry row) pair: repeated logs and a pool listed twice
    give repeated rows. Amount columns are NULL: swaps carry no decoded amounts.
    The registry grows with the data, so the join is left to adaptive execution: it
    becomes a broadcast join only when the registry measures small at run time.
    """
    if registry is None:
        registry = pool_registry(logs, protocols, as_of, creation_days)
    swaps = (swap_logs(trailing(logs, as_of, days), protocols)
             .select(norm_address("address").alias("pool_address"), "block_timestamp",
                     F.col("transaction_hash").alias("tx_hash")))
    nul = F.lit(None).cast("double")
    return (swaps.join(registry, "pool_address")
            .select("pool_address", F.lit("Swap").alias("event_name"), "block_timestamp",
                    "tx_hash", "token0", "token1", nul.alias("liq"), nul.alias("amount0"),
                    nul.alias("amount1")))


def pool_daily_liquidity(events: DataFrame) -> DataFrame:
    """Per (pool, UTC day): liquidity added by ``Mint`` and removed by ``Burn`` rows.

    Event names match exactly; NULL ``liq`` counts 0 and other events add 0 but keep the
    pool-day. token0/token1 are the greatest lower-cased value in the group, '' for NULL.
    """
    liq = F.coalesce(F.col("liq"), F.lit(0.0))
    return (events.groupBy(norm_address("pool_address").alias("pool_address"),
                           utc_day("block_timestamp").alias("d"))
            .agg(F.max(F.lower(F.coalesce(F.col("token0"), F.lit("")))).alias("token0"),
                 F.max(F.lower(F.coalesce(F.col("token1"), F.lit("")))).alias("token1"),
                 exact_sum(F.when(F.col("event_name") == "Mint", liq).otherwise(0.0)).alias("lp_added"),
                 exact_sum(F.when(F.col("event_name") == "Burn", liq).otherwise(0.0))
                 .alias("lp_removed")))


def liquidity_events(swaps: DataFrame, lp_events: DataFrame, as_of: dt.date | str,
                     days: int = EVENT_DAYS) -> DataFrame:
    """Pool events of the window: decoded swaps plus the decoder's liquidity rows."""
    cols = ["pool_address", "event_name", "block_timestamp", "tx_hash", "token0", "token1",
            "liq", "amount0", "amount1"]
    return swaps.select(*cols).unionByName(trailing(lp_events, as_of, days).select(*cols))


def token_liquidity(pool_daily: DataFrame) -> DataFrame:
    """Liquidity per token, each pool-day credited to its token0 only ('' has its own row)."""
    return (pool_daily.groupBy(F.col("token0").alias("token_address"))
            .agg(exact_sum(F.col("lp_added")).alias("lp_added_7d"),
                 exact_sum(F.col("lp_removed")).alias("lp_removed_7d")))


def token_liquidity_both_sides(pool_daily: DataFrame) -> DataFrame:
    """Liquidity per token, each pool-day credited once to each of its two tokens."""
    tokens = F.array_distinct(F.filter(F.array(F.col("token0"), F.col("token1")),
                                       lambda t: t != F.lit("")))
    return (pool_daily.select(F.explode(tokens).alias("token_address"), "lp_added", "lp_removed")
            .groupBy("token_address")
            .agg(exact_sum(F.col("lp_added")).alias("lp_added_7d"),
                 exact_sum(F.col("lp_removed")).alias("lp_removed_7d")))


DRAIN_SHARE = 0.5


def pool_liquidity_drains(lp_events: DataFrame, as_of: dt.date | str, days: int = EVENT_DAYS,
                          share: float = DRAIN_SHARE) -> DataFrame:
    """Pool-days of the window whose burned liquidity is a large share of all liquidity
    minted to the pool up to that day, a rug-pull signal.

    Mint and Burn totals per pool-day come from ``pool_daily_liquidity`` over every event up
    to the end of ``as_of``; a running sum per pool (one row per active day, so bounded by
    the span of the history) gives the liquidity minted so far. A pool-day is listed when
    it burned liquidity and ``drain_share = lp_removed / minted_to_date`` is at least
    ``share`` (or nothing was ever minted).
    """
    start, end = window_bounds(as_of, days)
    daily = pool_daily_liquidity(lp_events.where(F.col("block_timestamp") < F.lit(end)))
    to_date = Window.partitionBy("pool_address").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("minted_to_date", F.sum("lp_added").over(to_date))
    drain = F.try_divide(F.col("lp_removed"), F.nullif(F.col("minted_to_date"), F.lit(0.0)))
    return (running.where((F.col("d") >= F.lit(start.date())) & (F.col("lp_removed") > 0))
            .withColumn("drain_share", drain)
            .where(F.col("drain_share").isNull() | (F.col("drain_share") >= F.lit(share)))
            .select("pool_address", "d", "token0", "token1", "lp_removed", "minted_to_date",
                    "drain_share"))
