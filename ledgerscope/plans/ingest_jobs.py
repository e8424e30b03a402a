"""Ingest job: raw deliveries of the four chain tables into clean stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import ingest
from ledgerscope.plans.context import job_context
from ledgerscope.sources.sinks import overwrite_snapshot


def run_ingest_raw_tables(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Replace the tables `clean/<name>` and `quarantine/<name>` at `location`; what became of each day's rows.

    `location` must not hold the raw tables themselves. By default it is a folder of the job's workspace.
    """
    ctx = job_context(spark, data_dir)
    location = location or ctx.path("ingested")
    reports = []
    for name, key in ingest.KEYS.items():
        raw = ctx.inputs.table(name)
        overwrite_snapshot(raw.where(ingest.malformed(raw.columns)), f"{location}/quarantine/{name}", date_of="block_timestamp")
        clean = overwrite_snapshot(ingest.clean_rows(raw, key), f"{location}/clean/{name}", date_of="block_timestamp", cluster_by=key[0])
        reports.append(ingest.delivery_report(name, raw, clean))
    return reduce(DataFrame.unionByName, reports)
