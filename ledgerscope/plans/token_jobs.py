"""Token feature jobs: each reads a data folder and returns one result table."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import backtest, holders, pools, rings, risk, tokens
from ledgerscope.plans.context import JobContext, job_context
from ledgerscope.plans.settings import RunSettings
from ledgerscope.sources.sinks import overwrite_snapshot


def _counts(ctx: JobContext) -> DataFrame:
    return tokens.token_recipient_counts(ctx.inputs.transfers, ctx.as_of)


def _daily(ctx: JobContext) -> DataFrame:
    return tokens.token_daily_activity(_counts(ctx))


def pool_event_rows(ctx: JobContext) -> DataFrame:
    """Decoded swaps of known pools plus the liquidity decoder's rows, for the week."""
    swaps = pools.pool_events(ctx.inputs.logs, ctx.inputs.protocols, ctx.as_of)
    return pools.liquidity_events(swaps, ctx.inputs.lp_events, ctx.as_of)


def pool_daily(ctx: JobContext) -> DataFrame:
    return pools.pool_daily_liquidity(pool_event_rows(ctx))


def features(ctx: JobContext) -> DataFrame:
    """Per-token features for the context's run date (not stored)."""
    liquidity = pools.token_liquidity(pool_daily(ctx))
    return tokens.token_features(ctx.inputs.transfers, liquidity, ctx.as_of, ctx.now)


def run_token_recipient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers per token, UTC day and recipient over the trailing week."""
    return _counts(job_context(spark, data_dir))


def run_token_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token-day of the week: transfers and distinct recipients."""
    return _daily(job_context(spark, data_dir))


def run_token_top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token-day: transfers received by the 100 busiest recipients."""
    return tokens.token_top_recipients(_counts(job_context(spark, data_dir)))


def run_token_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume, daily mean and deviation, last active day and vol_z per token."""
    return tokens.token_volume_stats(_daily(job_context(spark, data_dir)))


def run_token_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: summed daily top-100 transfers over summed daily recipients."""
    return tokens.token_concentration(_counts(job_context(spark, data_dir)))


def run_token_top_transfer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: share of the week's transfers that went to each day's top 100."""
    return tokens.token_top_transfer_share(_counts(job_context(spark, data_dir)))


def run_token_vol_z_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: the last active day's transfers against the earlier active days."""
    return tokens.token_vol_z_latest(_daily(job_context(spark, data_dir)))


def run_pool_daily_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pool-day of the week: Mint liquidity added and Burn liquidity removed."""
    return pool_daily(job_context(spark, data_dir))


def run_token_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity added and removed per token, each pool-day credited to its token0."""
    return pools.token_liquidity(pool_daily(job_context(spark, data_dir)))


def run_token_liquidity_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity added and removed per token, each pool-day credited to both tokens."""
    return pools.token_liquidity_both_sides(pool_daily(job_context(spark, data_dir)))


def run_token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build token features and replace the stored snapshot, partitioned by updated_at date."""
    ctx = job_context(spark, data_dir)
    return overwrite_snapshot(features(ctx), ctx.path("token_features"), date_of="updated_at",
                              cluster_by="token_address")


def run_token_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers per token and day over the trailing fifteen dates."""
    ctx = job_context(spark, data_dir)
    return tokens.token_daily_series(ctx.inputs.transfers, ctx.as_of)


def run_token_daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series with silent days as zero from each token's first active day."""
    ctx = job_context(spark, data_dir)
    return tokens.token_daily_series_filled(ctx.inputs.transfers, ctx.as_of)


def run_token_recipient_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token-day: first-time recipients, flagging bursts of 100 or more."""
    ctx = job_context(spark, data_dir)
    return tokens.token_recipient_bursts(ctx.inputs.transfers, ctx.as_of)


def run_wash_trade_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses that passed a token round among themselves during the week."""
    ctx = job_context(spark, data_dir)
    return rings.wash_trade_rings(ctx.inputs.transfers, ctx.as_of)


def run_token_holder_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders per token by balance, and the share of the largest and of the hundred largest."""
    ctx = job_context(spark, data_dir)
    return holders.token_holder_shares(ctx.inputs.transfers, ctx.as_of)


def run_token_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's risk of a liquidity drain, learned from what last week's features were followed by."""
    ctx = job_context(spark, data_dir)
    cutoff = ctx.as_of - dt.timedelta(days=risk.HORIZON_DAYS)
    before = features(replace(ctx, settings=RunSettings.of(cutoff)))
    training = risk.training_rows(before, ctx.inputs.lp_events, cutoff, ctx.as_of).checkpoint(eager=True)
    return risk.token_risk_scores(features(ctx), training, ctx.path("models", "token_risk"))


def run_alert_rule_backtest(spark: SparkSession, data_dir: str, cutoffs: list[dt.date] | None = None) -> DataFrame:
    """How well each risk rule foresaw the drains of the week after each cutoff, by default of the last four weeks."""
    ctx = job_context(spark, data_dir)
    found = []
    for cutoff in cutoffs or [ctx.as_of - dt.timedelta(days=risk.HORIZON_DAYS * weeks) for weeks in (1, 2, 3, 4)]:
        then = features(replace(ctx, settings=RunSettings.of(cutoff)))
        until = cutoff + dt.timedelta(days=risk.HORIZON_DAYS)
        found.append(backtest.rule_scores(risk.training_rows(then, ctx.inputs.lp_events, cutoff, until), cutoff))
    return reduce(DataFrame.unionByName, found)
