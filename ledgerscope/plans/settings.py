"""Run date and run time of a job.

Every window ends at ``as_of`` (a UTC date) and generated rows are stamped with ``now``
(a UTC timestamp), instead of the wall clock, so a run can be repeated exactly. Both come
from the session settings ``ledgerscope.as_of`` (YYYY-MM-DD) and ``ledgerscope.now``
(ISO timestamp, UTC when no zone is given); ``now`` defaults to midnight after ``as_of``.
Without a setting, the run date is that of the environment variable ``LEDGERSCOPE_AS_OF``,
or else today's UTC date.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerscope.functions.timewin import as_date, as_timestamp

AS_OF_CONF = "ledgerscope.as_of"
NOW_CONF = "ledgerscope.now"
AS_OF_VARIABLE = "LEDGERSCOPE_AS_OF"


@dataclass(frozen=True)
class RunSettings:
    as_of: dt.date
    now: dt.datetime

    @staticmethod
    def of(as_of: dt.date | str, now: dt.datetime | str | None = None) -> "RunSettings":
        day = as_date(as_of)
        stamp = (as_timestamp(now) if now is not None
                 else dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
                 + dt.timedelta(days=1))
        return RunSettings(day, stamp)


def run_settings(spark: SparkSession, as_of: dt.date | str | None = None,
                 now: dt.datetime | str | None = None) -> RunSettings:
    """Explicit arguments first, then session settings, then the environment, then today."""
    day = (as_of or spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
           or dt.datetime.now(dt.timezone.utc).date())
    stamp = now or spark.conf.get(NOW_CONF, None)
    return RunSettings.of(day, stamp)
