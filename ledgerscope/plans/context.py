"""What every job needs: the inputs, the run settings and the workspace folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerscope.plans.settings import RunSettings, run_settings
from ledgerscope.session import ensure_small_batches, ensure_utc
from ledgerscope.sources.sinks import workspace_dir
from ledgerscope.sources.tables import Inputs


@dataclass
class JobContext:
    spark: SparkSession
    inputs: Inputs
    settings: RunSettings
    workspace: str

    @property
    def as_of(self) -> dt.date:
        return self.settings.as_of

    @property
    def now(self) -> dt.datetime:
        return self.settings.now

    def path(self, *parts: str) -> str:
        return "/".join([self.workspace, *parts])


def job_context(spark: SparkSession, data_dir: str, as_of=None, now=None) -> JobContext:
    ensure_small_batches(ensure_utc(spark))
    return JobContext(spark, Inputs(spark, data_dir), run_settings(spark, as_of, now),
                      workspace_dir(spark, data_dir))
