"""The full refresh: every snapshot, model, appended explanation and published view.

Steps run in order and the first failure stops the run. Snapshots are replaced whole, so
rerunning after a stop at any step leaves the same tables as one uninterrupted run; the
explanation step appends only for tokens that still need an explanation at ``now``, so a
rerun never duplicates history rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import (addresses, alerts, contracts, forecast, history, pools, tokens,
                                   vectorsearch)
from ledgerscope.plans import address_jobs, contract_jobs, forecast_jobs
from ledgerscope.plans.context import JobContext, job_context
from ledgerscope.sources.schemas import TOKEN_EXPLANATIONS
from ledgerscope.sources.sinks import overwrite_snapshot

STEPS = ["pool_events", "address_features", "token_features", "address_anomalies",
         "token_forecast", "token_residual_anomalies", "contract_fingerprint",
         "contract_embedding", "vector_index", "token_explanations", "publish"]


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a step."""


def run_refresh(ctx: JobContext, root: str = "refresh", stop_after: str | None = None,
                generator=None, embedder=None) -> dict[str, str]:
    """Run every step into ``<workspace>/<root>``; returns the table paths written.

    ``generator`` and ``embedder`` are the caller's text and embedding models (see
    ``operators.models``); the built-in rule-based generator and hashing embedder are used
    when they are None.
    """
    spark = ctx.spark
    # Every table of this refresh lives below <workspace>/<root>; sub-jobs see that folder
    # as their workspace.
    sub = JobContext(spark, ctx.inputs, ctx.settings, "/".join([ctx.workspace, root]))
    path = sub.path
    done: dict[str, str] = {}

    def step(name: str, build: Callable[[], object]) -> None:
        build()
        if name != "publish":
            done[name] = path(name)
        if stop_after == name:
            raise RefreshStopped(name)

    inp = ctx.inputs
    step("pool_events", lambda: overwrite_snapshot(
        pools.pool_events(inp.logs, inp.protocols, ctx.as_of), path("pool_events"),
        date_of="block_timestamp", cluster_by="pool_address"))

    def address_features():
        overwrite_snapshot(addresses.address_features(inp.transactions, inp.traces, ctx.as_of),
                           path("address_features"), date_of="updated_at", cluster_by="address")
    step("address_features", address_features)

    def token_features():
        events = spark.read.parquet(path("pool_events")).drop("block_timestamp_date")
        liq = pools.token_liquidity(pools.pool_daily_liquidity(
            pools.liquidity_events(events, inp.lp_events, ctx.as_of)))
        overwrite_snapshot(tokens.token_features(inp.transfers, liq, ctx.as_of, ctx.now),
                           path("token_features"), date_of="updated_at", cluster_by="token_address")
    step("token_features", token_features)

    def anomalies():
        feats = spark.read.parquet(path("address_features")).drop("updated_at_date")
        address_jobs.anomalies(sub, feats)
    step("address_anomalies", anomalies)

    step("token_forecast", lambda: forecast_jobs.forecasts(sub, ctx.as_of))

    def residuals():
        cutoff = forecast.cutoff_before(ctx.as_of)
        held = forecast_jobs.forecasts(sub, cutoff, "token_forecast_holdout")
        out = forecast.token_residual_anomalies(held, tokens.token_daily_series(inp.transfers, ctx.as_of))
        overwrite_snapshot(out, path("token_residual_anomalies"), cluster_by="token_address")
    step("token_residual_anomalies", residuals)

    step("contract_fingerprint", lambda: contract_jobs.fingerprints(sub))

    def embedding():
        fps = spark.read.parquet(path("contract_fingerprint"))
        overwrite_snapshot(contracts.contract_embedding(fps, embedder), path("contract_embedding"),
                           cluster_by="address")
    step("contract_embedding", embedding)

    def own_vectors() -> DataFrame:
        return vectorsearch.base_vectors(spark.read.parquet(path("contract_embedding")))
    step("vector_index", lambda: contract_jobs.index(sub, own_vectors()))

    def explanations():
        feats = spark.read.parquet(path("token_features")).drop("updated_at_date")
        history.append_explanations(feats, path("token_explanations"), path("staging"), ctx.now,
                                    generator=generator, seed=inp.explanations)
    step("token_explanations", explanations)

    def publish():
        feats = spark.read.parquet(path("token_features")).drop("updated_at_date")
        hist = spark.read.schema(TOKEN_EXPLANATIONS).parquet(path("token_explanations"))
        afeats = spark.read.parquet(path("address_features")).drop("updated_at_date")
        published = {
            "token_alerts": overwrite_snapshot(alerts.token_alerts(feats, hist), path("token_alerts")),
            "address_alerts": overwrite_snapshot(
                alerts.address_alerts(afeats, spark.read.parquet(path("address_anomalies"))),
                path("address_alerts")),
            "similar_contracts": overwrite_snapshot(
                vectorsearch.similar_contracts(own_vectors()), path("similar_contracts")),
        }
        # The three deliverables are also queryable by name in this session.
        for name, table in published.items():
            table.createOrReplaceTempView(name)
            done[name] = path(name)
    step("publish", publish)
    return done


def history_counts(spark: SparkSession, history_path: str) -> DataFrame:
    """Rows of the explanation history per (token_address, generated_at)."""
    return (spark.read.schema(TOKEN_EXPLANATIONS).parquet(history_path)
            .groupBy("token_address", "generated_at").agg(F.count(F.lit(1)).alias("n")))


def run_refresh_restart(spark: SparkSession, data_dir: str, stop_after: str = "token_explanations",
                        root: str = "refresh") -> DataFrame:
    """A refresh stopped after ``stop_after``, then rerun whole with the same as_of and now.

    Returns the explanation history afterwards, counted per (token_address, generated_at).
    """
    ctx = job_context(spark, data_dir)
    try:
        run_refresh(ctx, root, stop_after=stop_after)
    except RefreshStopped:
        pass
    run_refresh(ctx, root)
    return history_counts(spark, "/".join([ctx.workspace, root, "token_explanations"]))


def main(argv: list[str] | None = None) -> None:
    """``python -m ledgerscope.plans.refresh DATA_DIR [--as-of D] [--now T] [--root NAME]``"""
    import argparse

    from ledgerscope.session import build_session

    parser = argparse.ArgumentParser(description="Run the full refresh over a data folder.")
    parser.add_argument("data_dir")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--now")
    parser.add_argument("--root", default="refresh")
    args = parser.parse_args(argv)
    spark = build_session()
    ctx = job_context(spark, args.data_dir, args.as_of, args.now)
    for name, path in run_refresh(ctx, args.root).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
