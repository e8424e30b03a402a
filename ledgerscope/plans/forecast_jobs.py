"""Forecast jobs: per-token models, seven-day forecasts and held-out residual checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import forecast, tokens
from ledgerscope.plans.context import JobContext, job_context
from ledgerscope.sources.sinks import overwrite_snapshot


def fitted_params(ctx: JobContext, cutoff: dt.date) -> DataFrame:
    """Fit one model per token as of ``cutoff`` and store the parameter table."""
    filled = tokens.token_daily_series_filled(ctx.inputs.transfers, cutoff)
    params = forecast.forecast_fit(filled)
    return overwrite_snapshot(params, ctx.path("models", "arima_token_volume", cutoff.isoformat()))


def forecasts(ctx: JobContext, cutoff: dt.date, name: str = "token_forecast") -> DataFrame:
    out = forecast.token_forecast(fitted_params(ctx, cutoff))
    return overwrite_snapshot(out, ctx.path(name), cluster_by="token_address")


def run_arima_token_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ARIMA model per token and store the parameter table."""
    ctx = job_context(spark, data_dir)
    return fitted_params(ctx, ctx.as_of).select("token_address", "n_points", "last_day", "p", "d",
                                                "q", "sigma2")


def run_token_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven daily forecasts per token with an 80% interval; stored."""
    ctx = job_context(spark, data_dir)
    return forecasts(ctx, ctx.as_of)


def run_token_residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as of seven days before as_of and score the seven held-out days."""
    ctx = job_context(spark, data_dir)
    cutoff = forecast.cutoff_before(ctx.as_of)
    held_out = forecasts(ctx, cutoff, "token_forecast_holdout")
    actuals = tokens.token_daily_series(ctx.inputs.transfers, ctx.as_of)
    out = forecast.token_residual_anomalies(held_out, actuals)
    return overwrite_snapshot(out, ctx.path("token_residual_anomalies"), cluster_by="token_address")
