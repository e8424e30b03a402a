"""Streaming jobs: run each stream over all available input, then return its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.context import job_context
from ledgerscope.sources.sinks import overwrite_snapshot
from ledgerscope.streaming import counters, swaps


def run_token_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfers and recipients per token kept by a stream; stored."""
    ctx = job_context(spark, data_dir)
    table = counters.token_daily_counts(spark, data_dir, ctx.path("streams", "token_daily_counts"))
    return overwrite_snapshot(table, ctx.path("token_daily_counts"), cluster_by="token_address")


def run_address_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-sender counts and value sums kept by a stream."""
    ctx = job_context(spark, data_dir)
    return counters.address_activity(spark, data_dir, ctx.path("streams", "address_activity"))


def run_contract_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily logs per contract and signature kept by a stream."""
    ctx = job_context(spark, data_dir)
    return counters.contract_event_counts(spark, data_dir, ctx.path("streams", "contract_event_counts"))


def run_pool_swaps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swaps tagged with their pool's tokens by a stream-stream join."""
    ctx = job_context(spark, data_dir)
    return swaps.pool_swaps(spark, data_dir, ctx.path("streams", "pool_swaps"))
