"""Published alert views and the dashboard's report queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.ranking import with_position
from ledgerscope.operators.explanations import (REMOVED_LIMIT, SHARE_LIMIT, VOL_Z_LIMIT,
                                                latest_explanations, risk_rule)

FALLBACK_EXPLANATION = "Explanation pending."
DASHBOARD_VOL_Z = 2.0
DASHBOARD_SHARE = 0.4
DEFAULT_EXPLORER = "https://etherscan.io/token/"

TOKEN_ALERT_COLUMNS = ["token_address", "vol_7d", "vol_z", "top100_share", "lp_added_7d",
                       "lp_removed_7d", "explanation", "updated_at"]


def address_alerts(features: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Address features joined to their anomaly scores; unflagged addresses stay."""
    a = anomalies.select("address", "is_anomaly", F.col("dist").alias("anomaly_score"), "dist_z")
    return (features.join(a, "address")
            .select("address", "tx_count", "unique_peers", "mean_value", "pct_internal_calls",
                    "is_anomaly", "anomaly_score", "dist_z", "updated_at"))


def token_alerts(features: DataFrame, history: DataFrame,
                 fallback: str = FALLBACK_EXPLANATION, vol_z: float = VOL_Z_LIMIT,
                 share: float = SHARE_LIMIT, removed: float = REMOVED_LIMIT) -> DataFrame:
    """Risky tokens with their latest explanation, or ``fallback`` when there is none.

    Only each token's newest history row is used, so a long history never duplicates an
    alert. An empty explanation stays empty.
    """
    latest = latest_explanations(history).select("token_address", "explanation")
    return (features.where(risk_rule(vol_z, share, removed))
            .join(latest, "token_address", "left")
            .withColumn("explanation", F.coalesce(F.col("explanation"), F.lit(fallback)))
            .select(*TOKEN_ALERT_COLUMNS))


def dashboard_token_alerts(features: DataFrame, history: DataFrame,
                           fallback: str = FALLBACK_EXPLANATION) -> DataFrame:
    """Token alerts under the dashboard's looser thresholds (2, 0.4, any removal)."""
    return token_alerts(features, history, fallback, DASHBOARD_VOL_Z, DASHBOARD_SHARE,
                        REMOVED_LIMIT)


def top_token_alerts(alerts: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` alerts with the highest vol_z (NULLs last, then token)."""
    return (alerts.orderBy(F.col("vol_z").desc_nulls_last(), F.col("token_address").asc())
            .limit(n)
            .select("token_address", "vol_7d", "vol_z", "top100_share", "lp_removed_7d",
                    "explanation"))


def _level(cond: Column, level: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(level)).otherwise(F.lit("none"))


def alert_severity(alerts: DataFrame) -> DataFrame:
    """Colour level per metric: red vol_z > 2, amber share > 0.4, red for any removal."""
    return alerts.select(
        "token_address",
        _level(F.col("vol_z") > DASHBOARD_VOL_Z, "red").alias("vol_z_level"),
        _level(F.col("top100_share") > DASHBOARD_SHARE, "amber").alias("share_level"),
        _level(F.col("lp_removed_7d") > REMOVED_LIMIT, "red").alias("lp_level"))


TOGGLE_LIMITS = {"vol_z": DASHBOARD_VOL_Z, "top100_share": DASHBOARD_SHARE,
                 "lp_removed_7d": REMOVED_LIMIT}


def toggle(name: str) -> Column:
    """A dashboard risk toggle: the metric strictly above its threshold (NULL fails)."""
    return F.coalesce(F.col(name) > F.lit(TOGGLE_LIMITS[name]), F.lit(False))


def _contains_ci(col: str, search: str) -> Column:
    text = (search or "").strip().lower()
    if not text:
        return F.lit(True)
    return F.coalesce(F.lower(F.col(col)).contains(text), F.lit(False))


def filter_alerts(alerts: DataFrame, now: dt.datetime, search: str = "",
                  toggles: tuple[str, ...] = (),
                  date_range: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Dashboard filters: address text, risk toggles (all must hold) and a date range.

    The range defaults to the 30 days ending at ``now``, both ends included.
    """
    start, end = date_range or (now - dt.timedelta(days=30), now)
    cond = _contains_ci("token_address", search)
    for name in toggles:
        cond = cond & toggle(name)
    cond = cond & F.col("updated_at").between(F.lit(start).cast("timestamp"),
                                              F.lit(end).cast("timestamp"))
    return (alerts.where(cond)
            .select("token_address", "vol_7d", "vol_z", "top100_share", "lp_removed_7d",
                    "explanation", "updated_at"))


def filter_address_alerts(alerts: DataFrame, now: dt.datetime, search: str = "",
                          only_flagged: bool = False,
                          date_range: tuple[dt.datetime, dt.datetime] | None = None,
                          min_dist_z: float | None = None) -> DataFrame:
    """Dashboard filters on address alerts: address text, the anomaly toggle, a deviation to
    exceed and a date range on updated_at (default the 30 days ending at ``now``, both ends
    included)."""
    start, end = date_range or (now - dt.timedelta(days=30), now)
    cond = _contains_ci("address", search) & F.col("updated_at").between(
        F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    if only_flagged:
        cond = cond & F.coalesce(F.col("is_anomaly"), F.lit(False))
    if min_dist_z is not None:
        cond = cond & (F.col("dist_z") > min_dist_z)
    return alerts.where(cond)


def flagged_address_alerts(alerts: DataFrame, search: str = "") -> DataFrame:
    """Flagged addresses ranked by dist_z descending, then address, with a text search."""
    flagged = (alerts.where(F.coalesce(F.col("is_anomaly"), F.lit(False))
                            & _contains_ci("address", search))
               .select("address", "dist_z", "anomaly_score"))
    return with_position(flagged, [F.col("dist_z").desc_nulls_last(), F.col("address").asc()])


def explorer_links(alerts: DataFrame, base_url: str = DEFAULT_EXPLORER,
                   col: str = "token_address") -> DataFrame:
    """A block-explorer URL per row: ``base_url`` followed by the lower-cased address."""
    return alerts.select(col, F.concat(F.lit(base_url), F.lower(F.col(col))).alias("url"))


def token_drilldown(series: DataFrame, alerts: DataFrame, token: str) -> DataFrame:
    """One token's daily transfer counts with its alert explanation (NULL without alert)."""
    key = (token or "").strip().lower()
    expl = alerts.where(F.col("token_address") == key).select("token_address", "explanation")
    return (series.where(F.col("token_address") == key)
            .join(expl, "token_address", "left")
            .select("token_address", "d", "txs", "explanation"))


def neighbor_report(similar: DataFrame) -> DataFrame:
    """Similar-contract pairs by ascending distance, then address, then neighbour."""
    return with_position(similar, [F.col("distance").asc(), F.col("address").asc(),
                                   F.col("neighbor_address").asc()])

