"""Pool jobs: protocol checks, log decoding, the pool registry and pool events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import funding, pools, prices, removers
from ledgerscope.plans.context import job_context
from ledgerscope.sources.sinks import overwrite_snapshot


def run_validate_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each protocols row with its lower-cased factory and whether its constants can match a log."""
    return pools.validate_protocols(job_context(spark, data_dir).inputs.protocols)


def run_decode_log_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses decoded from each log's topics 1-2 and data words 0-2."""
    return pools.decode_log_addresses(job_context(spark, data_dir).inputs.logs)


def run_v2_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct token pairs and pools created by the listed v2 factories in the last 30 days."""
    ctx = job_context(spark, data_dir)
    return pools.v2_pairs(ctx.inputs.logs, ctx.inputs.protocols, ctx.as_of)


def run_v3_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct token pairs and pools created by the listed v3 factories in the last 30 days."""
    ctx = job_context(spark, data_dir)
    return pools.v3_pools(ctx.inputs.logs, ctx.inputs.protocols, ctx.as_of)


def run_pool_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pools created in the last 30 days: v2 pairs and v3 pools as a bag union."""
    ctx = job_context(spark, data_dir)
    return pools.pool_registry(ctx.inputs.logs, ctx.inputs.protocols, ctx.as_of)


def run_pool_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap events of known pools, stored partitioned by the date of block_timestamp."""
    ctx = job_context(spark, data_dir)
    events = pools.pool_events(ctx.inputs.logs, ctx.inputs.protocols, ctx.as_of)
    return overwrite_snapshot(events, ctx.path("pool_events"), date_of="block_timestamp",
                              cluster_by="pool_address")


def run_pool_liquidity_drains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool-days of the week that burned at least half of the liquidity minted so far."""
    ctx = job_context(spark, data_dir)
    return pools.pool_liquidity_drains(ctx.inputs.lp_events, ctx.as_of)


def run_liquidity_removers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who removed liquidity during the week, from which pools, and how many others did so there."""
    ctx = job_context(spark, data_dir)
    return removers.liquidity_removers(ctx.inputs.lp_events, ctx.inputs.transactions, ctx.as_of)


def run_pool_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded amounts and average price per known pool and day of the week."""
    ctx = job_context(spark, data_dir)
    return prices.pool_daily_prices(ctx.inputs.logs, ctx.inputs.protocols, ctx.as_of)


def run_coordinated_drains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's liquidity removals per group of wallets that funded one another."""
    ctx = job_context(spark, data_dir)
    return funding.coordinated_drains(ctx.inputs.lp_events, ctx.inputs.transactions, ctx.as_of)


def run_drain_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address that the week's liquidity removers could have paid since, directly or through others."""
    ctx = job_context(spark, data_dir)
    return funding.drain_money_trail(ctx.inputs.lp_events, ctx.inputs.transactions, ctx.as_of)
