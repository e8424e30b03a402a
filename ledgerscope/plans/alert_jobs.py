"""Token alert jobs: the risk rule, explanation history views and dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import alerts, explanations, history
from ledgerscope.operators.tokens import token_daily_series
from ledgerscope.plans.context import JobContext, job_context
from ledgerscope.plans.token_jobs import features
from ledgerscope.sources.sinks import write_csv


def token_alert_rows(ctx: JobContext) -> DataFrame:
    return alerts.token_alerts(features(ctx), ctx.inputs.explanations)


def run_risky_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token feature rows that trip any of the three risk thresholds."""
    f = explanations.risky_tokens(features(job_context(spark, data_dir)))
    return f.select("token_address", "vol_7d", "vol_z", "top100_share", "lp_added_7d",
                    "lp_removed_7d", "updated_at")


def run_latest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest explanation per token from the explanation history."""
    return explanations.latest_explanations(job_context(spark, data_dir).inputs.explanations)


def run_explanation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risky tokens needing a new explanation, the 100 riskiest first."""
    ctx = job_context(spark, data_dir)
    return explanations.explanation_candidates(features(ctx), ctx.inputs.explanations, ctx.now)


def run_explanation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-sentence explanation request per candidate token."""
    ctx = job_context(spark, data_dir)
    cands = explanations.explanation_candidates(features(ctx), ctx.inputs.explanations, ctx.now)
    return explanations.explanation_prompts(cands)


def run_generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts of the current candidates answered by the built-in template generator."""
    ctx = job_context(spark, data_dir)
    cands = explanations.explanation_candidates(features(ctx), ctx.inputs.explanations, ctx.now)
    return explanations.generate_text(explanations.explanation_prompts(cands))


def run_token_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append explanations for today's candidates to the history; return the new rows.

    The history lives in the workspace; it is created from the data folder's history
    table on first use.
    """
    ctx = job_context(spark, data_dir)
    return history.append_explanations(features(ctx), ctx.path("token_explanations"),
                                       ctx.path("staging", "token_explanations"), ctx.now,
                                       seed=ctx.inputs.explanations)


def run_token_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risky tokens with their latest explanation or the fallback sentence."""
    return token_alert_rows(job_context(spark, data_dir))


def run_dashboard_token_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alerts under the dashboard's looser thresholds."""
    ctx = job_context(spark, data_dir)
    return alerts.dashboard_token_alerts(features(ctx), ctx.inputs.explanations)


def run_top_token_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen alerts with the highest vol_z, also exported as a CSV file."""
    ctx = job_context(spark, data_dir)
    top = alerts.top_token_alerts(token_alert_rows(ctx))
    path = ctx.path("exports", "top_token_alerts")
    write_csv(top, path)
    return top


def run_alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour level per metric of each token alert."""
    return alerts.alert_severity(token_alert_rows(job_context(spark, data_dir)))


def run_filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard default view: no search text, no toggles, the 30 days ending at now."""
    ctx = job_context(spark, data_dir)
    return alerts.filter_alerts(token_alert_rows(ctx), ctx.now)


def run_explorer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """A block-explorer link per token alert."""
    return alerts.explorer_links(token_alert_rows(job_context(spark, data_dir)))


def run_token_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down of the top alert (highest vol_z): its daily series and explanation."""
    ctx = job_context(spark, data_dir)
    alert_rows = token_alert_rows(ctx)
    top = alerts.top_token_alerts(alert_rows, 1).select("token_address").collect()
    token = top[0]["token_address"] if top else ""
    series = token_daily_series(ctx.inputs.transfers, ctx.as_of)
    return alerts.token_drilldown(series, alert_rows, token)
