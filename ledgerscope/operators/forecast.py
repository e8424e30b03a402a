"""Per-token ARIMA forecasts of daily transfer counts and residual anomalies.

Every token's zero-filled daily series (at most ``days + 1`` points) is packed into one
row, so fitting is a ``mapInPandas`` over many short series per Arrow batch, with no
grouping of raw rows. Model choice follows Hyndman and Khandakar (2008): the differencing
order d in {0, 1} comes from a KPSS level-stationarity test, then p <= 2 and q <= 1 are
chosen by AICc over the same points for all orders, with coefficients estimated by the Hannan and Rissanen (1982) two-step
regression. Non-stationary or non-invertible fits are skipped. Prediction intervals use
the model's psi weights, so their width never shrinks with the horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 7
KPSS_CRITICAL_5PCT = 0.463
MAX_P, MAX_Q = 2, 1

PARAMS_SCHEMA = ("token_address string, n_points bigint, last_day date, p int, d int, q int, "
                 "sigma2 double, const double, ar array<double>, ma array<double>, "
                 "series array<double>, resid array<double>")
FORECAST_SCHEMA = ("token_address string, forecast_timestamp timestamp, forecast_value double, "
                   "prediction_interval_lower_bound double, prediction_interval_upper_bound double")


def pack_series(filled: DataFrame) -> DataFrame:
    """One row per token: its daily counts in date order and the last date."""
    pts = F.sort_array(F.collect_list(F.struct("d", F.col("txs").cast("double").alias("v"))))
    return (filled.groupBy("token_address").agg(pts.alias("pts"))
            .select("token_address", F.col("pts.v").alias("series"),
                    F.element_at(F.col("pts.d"), -1).alias("last_day")))


def _kpss_nonstationary(y: np.ndarray) -> bool:
    n = len(y)
    e = y - y.mean()
    lags = int(np.floor(3.0 * np.sqrt(n) / 13.0))
    lrv = float(e @ e) / n
    for lag in range(1, lags + 1):
        lrv += 2.0 * (1.0 - lag / (lags + 1.0)) * float(e[lag:] @ e[:-lag]) / n
    if lrv <= 1e-12:
        return False
    s = np.cumsum(e)
    return float(s @ s) / (n * n * lrv) > KPSS_CRITICAL_5PCT


def _choose_d(y: np.ndarray) -> int:
    if np.ptp(y) == 0:
        return 0
    dy = np.diff(y)
    if np.ptp(dy) == 0:
        return 1
    return 1 if _kpss_nonstationary(y) else 0


def _stable(ar: np.ndarray, ma: np.ndarray) -> bool:
    if len(ar) == 1 and abs(ar[0]) >= 1:
        return False
    if len(ar) == 2:
        a1, a2 = ar
        if not (a1 + a2 < 1 and a2 - a1 < 1 and abs(a2) < 1):
            return False
    return not (len(ma) == 1 and abs(ma[0]) >= 1)


def _residuals(z: np.ndarray, c: float, ar: np.ndarray, ma: np.ndarray, start: int) -> np.ndarray:
    r = np.zeros(len(z))
    for t in range(start, len(z)):
        pred = c
        for i, a in enumerate(ar, 1):
            pred += a * z[t - i]
        for j, m in enumerate(ma, 1):
            pred += m * r[t - j]
        r[t] = z[t] - pred
    return r


def _fit_arma(z: np.ndarray, p: int, q: int):
    """Hannan-Rissanen estimate of ARMA(p, q) with a constant; None if not estimable.

    The AICc covers the points that every order can predict, so that orders compare.
    """
    n = len(z)
    e = np.zeros(n)
    m = min(3, max(1, n // 3))
    if q > 0:
        if n - m < m + 2:
            return None
        x = np.column_stack([np.ones(n - m)] + [z[m - i:n - i] for i in range(1, m + 1)])
        beta, *_ = np.linalg.lstsq(x, z[m:], rcond=None)
        e[m:] = z[m:] - x @ beta
    start = max(p, q + m if q else 0)
    rows = n - start
    compared = n - max(MAX_P, MAX_Q + m)
    k = 1 + p + q
    if compared - k - 2 <= 0:
        return None
    cols = [np.ones(rows)] + [z[start - i:n - i] for i in range(1, p + 1)] \
        + [e[start - j:n - j] for j in range(1, q + 1)]
    beta, *_ = np.linalg.lstsq(np.column_stack(cols), z[start:], rcond=None)
    c, ar, ma = float(beta[0]), np.asarray(beta[1:1 + p]), np.asarray(beta[1 + p:])
    if not _stable(ar, ma):
        return None
    r = _residuals(z, c, ar, ma, start)
    sse = float(r[start:] @ r[start:])
    error = float(r[-compared:] @ r[-compared:]) / compared
    aicc = compared * np.log(max(error, 1e-12)) + 2 * (k + 1) + 2 * (k + 1) * (k + 2) / (compared - k - 2)
    return aicc, c, ar, ma, r, sse / max(rows - k, 1)


def fit_series(y: np.ndarray) -> dict:
    """Orders, coefficients and residual variance for one series."""
    n = len(y)
    if n < 3:
        return dict(p=0, d=1, q=0, sigma2=None, const=0.0, ar=[], ma=[], resid=[])
    d = _choose_d(y)
    z = np.diff(y) if d else y
    best = None
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            fit = _fit_arma(z, p, q)
            if fit is not None and (best is None or fit[0] < best[1][0] - 1e-9):
                best = ((p, q), fit)
    if best is None:
        c = float(z.mean())
        r = z - c
        sigma2 = float(r @ r) / max(len(z) - 1, 1)
        return dict(p=0, d=d, q=0, sigma2=sigma2, const=c, ar=[], ma=[], resid=r.tolist())
    (p, q), (_, c, ar, ma, r, sigma2) = best
    return dict(p=p, d=d, q=q, sigma2=float(sigma2), const=c, ar=ar.tolist(), ma=ma.tolist(),
                resid=r.tolist())


def forecast_series(y: np.ndarray, model: dict, horizon: int, z_score: float):
    """Point forecasts and interval half-widths for steps 1..horizon."""
    if model["sigma2"] is None:
        last = float(y[-1]) if len(y) else 0.0
        return np.full(horizon, last), None
    d, c = model["d"], model["const"]
    ar, ma = np.asarray(model["ar"]), np.asarray(model["ma"])
    z = list(np.diff(y) if d else y)
    r = list(model["resid"]) + [0.0] * horizon
    n = len(z)
    for h in range(horizon):
        pred = c
        for i, a in enumerate(ar, 1):
            pred += a * z[n + h - i]
        for j, m in enumerate(ma, 1):
            idx = n + h - j
            pred += m * (r[idx] if idx < n else 0.0)
        z.append(pred)
    zf = np.asarray(z[n:])
    point = float(y[-1]) + np.cumsum(zf) if d else zf
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        v = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i, a in enumerate(ar, 1):
            if j - i >= 0:
                v += a * psi[j - i]
        psi[j] = v
    weights = np.cumsum(psi) if d else psi
    half = z_score * np.sqrt(model["sigma2"] * np.cumsum(weights ** 2))
    return point, half


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for token, series, last_day in zip(pdf["token_address"], pdf["series"], pdf["last_day"]):
            y = np.asarray(series, dtype=np.float64)
            m = fit_series(y)
            rows.append((token, len(y), last_day, m["p"], m["d"], m["q"], m["sigma2"],
                         m["const"], m["ar"], m["ma"], y.tolist(), m["resid"]))
        yield pd.DataFrame(rows, columns=["token_address", "n_points", "last_day", "p", "d", "q",
                                          "sigma2", "const", "ar", "ma", "series", "resid"])


def forecast_fit(filled: DataFrame) -> DataFrame:
    """One parameter row per token from its zero-filled daily series."""
    return pack_series(filled).mapInPandas(_fit_batches, PARAMS_SCHEMA)


def token_forecast(params: DataFrame, horizon: int = HORIZON, confidence: float = 0.8) -> DataFrame:
    """``horizon`` daily forecasts per token with a ``confidence`` prediction interval.

    forecast_timestamp is midnight UTC of last_day + h. With fewer than three points the
    last value repeats and both bounds are NULL.
    """
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                model = dict(p=rec.p, d=rec.d, q=rec.q, sigma2=None if pd.isna(rec.sigma2) else rec.sigma2,
                             const=rec.const, ar=list(rec.ar), ma=list(rec.ma), resid=list(rec.resid))
                y = np.asarray(rec.series, dtype=np.float64)
                point, half = forecast_series(y, model, horizon, z_score)
                base = pd.Timestamp(rec.last_day)
                for h in range(horizon):
                    ts = (base + pd.Timedelta(days=h + 1)).tz_localize("UTC")
                    lo = None if half is None else float(point[h] - half[h])
                    hi = None if half is None else float(point[h] + half[h])
                    out.append((rec.token_address, ts, float(point[h]), lo, hi))
            yield pd.DataFrame(out, columns=["token_address", "forecast_timestamp", "forecast_value",
                                             "prediction_interval_lower_bound",
                                             "prediction_interval_upper_bound"])

    return params.mapInPandas(run, FORECAST_SCHEMA)


def token_residual_anomalies(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Token-days whose actual count lies strictly outside the forecast interval.

    ``actuals``: token_address, d, txs. Days without transfers and NULL bounds drop out.
    """
    f = forecast.select("token_address", F.to_date("forecast_timestamp").alias("d"),
                        "forecast_timestamp", "forecast_value",
                        F.col("prediction_interval_lower_bound").alias("lower_bound"),
                        F.col("prediction_interval_upper_bound").alias("upper_bound"))
    joined = f.join(actuals.select("token_address", "d", F.col("txs").alias("actual_txs")),
                    ["token_address", "d"])
    outside = (F.col("actual_txs") < F.col("lower_bound")) | (F.col("actual_txs") > F.col("upper_bound"))
    return (joined.where(F.coalesce(outside, F.lit(False)))
            .select("token_address", "forecast_timestamp", "forecast_value", "lower_bound",
                    "upper_bound", F.col("actual_txs").cast("long").alias("actual_txs"),
                    F.lit(True).alias("is_anomaly")))


def cutoff_before(as_of: dt.date, horizon: int = HORIZON) -> dt.date:
    return as_of - dt.timedelta(days=horizon)
