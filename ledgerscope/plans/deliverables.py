"""The refresh's three deliverables, published for other sessions, and the history of address alerts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import clustering
from ledgerscope.operators.boundedsearch import nearest_others
from ledgerscope.plans import address_jobs, contract_jobs
from ledgerscope.plans.context import JobContext, job_context
from ledgerscope.plans.refresh import run_refresh
from ledgerscope.plans.settings import RunSettings
from ledgerscope.sources.versions import add_version, read_version, version_folders

DELIVERABLES = ["address_alerts", "token_alerts", "similar_contracts"]
HISTORY = "run_date date, address string, tx_count long, dist_z double, is_anomaly boolean, flagged_since date"


def publish_deliverables(ctx: JobContext, location: str, generator=None, embedder=None) -> None:
    """Refresh all tables and replace the deliverables at `location` in one step.

    `generator` and `embedder` are the caller's text and embedding models (see `run_refresh`).
    """
    done = run_refresh(ctx, generator=generator, embedder=embedder)
    tables = {name: ctx.spark.read.parquet(done[name]) for name in DELIVERABLES[:2]}
    tables["similar_contracts"] = nearest_others(contract_jobs.stored_index(ctx.spark, done["vector_index"])).drop("rank")
    add_version(ctx.spark, location, "deliverables", tables)


def open_deliverables(spark: SparkSession, location: str) -> None:
    """Make the newest deliverables at `location` readable by their names in this session."""
    for name in DELIVERABLES:
        read_version(spark, location, "deliverables", name).createOrReplaceTempView(name)


def run_publish_deliverables(spark: SparkSession, data_dir: str, location: str | None = None, as_of=None, now=None,
                             generator=None, embedder=None) -> DataFrame:
    """Publish the deliverables; name and row_count of each, as another session reads them."""
    ctx = job_context(spark, data_dir, as_of, now)
    location = location or ctx.path("deliverables")
    publish_deliverables(ctx, location, generator, embedder)
    reader = spark.newSession()
    open_deliverables(reader, location)
    counts = [(name, reader.table(name).count()) for name in DELIVERABLES]
    return spark.createDataFrame(counts, "name string, row_count long")


def record_alerts(ctx: JobContext, location: str) -> None:
    """Score all addresses for the context's run date and add the rows to the history at `location`.

    A recorded date is left as it is. `flagged_since` goes on from the run before; an address that is absent
    or not flagged there starts anew.
    """
    runs = version_folders(ctx.spark, location)
    day = ctx.as_of.isoformat()
    if day in runs:
        return
    own = replace(ctx, workspace=ctx.path("alert_runs", day))
    features = address_jobs.stored_features(own)
    flag = F.col("dist_z") > clustering.Z_LIMIT
    rows = (features.select("address", "tx_count").join(address_jobs.anomalies(own, features).select("address", "dist_z"), "address", "left")
            .withColumn("is_anomaly", flag))
    since = F.lit(ctx.as_of)
    if earlier := [d for d in runs if d < day]:
        before = ctx.spark.read.schema(HISTORY).parquet(f"{runs[max(earlier)][0]}/alerts")
        rows = rows.join(before.select("address", F.col("flagged_since").alias("before")), "address", "left")
        since = F.coalesce("before", since)
    rows = rows.select(F.lit(ctx.as_of).alias("run_date"), "address", "tx_count", "dist_z", "is_anomaly",
                       F.when(F.col("is_anomaly"), since).alias("flagged_since"))
    add_version(ctx.spark, location, day, {"alerts": rows})


def alert_history(spark: SparkSession, location: str) -> DataFrame:
    """All recorded rows; of a date that two runs recorded at the same time, the first run's."""
    folders = [f"{found[0]}/alerts" for found in version_folders(spark, location).values()]
    return spark.read.schema(HISTORY).parquet(*folders) if folders else spark.createDataFrame([], HISTORY)


def run_address_alert_history(spark: SparkSession, data_dir: str, run_dates: list[dt.date] | None = None,
                              location: str | None = None) -> DataFrame:
    """Record the given dates, by default the three that end at the run date, and return the whole history."""
    ctx = job_context(spark, data_dir)
    location = location or ctx.path("address_alert_history")
    for day in sorted(run_dates or [ctx.as_of - dt.timedelta(days=i) for i in range(3)]):
        record_alerts(replace(ctx, settings=RunSettings.of(day)), location)
    return alert_history(spark, location)
