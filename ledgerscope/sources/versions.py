"""Sets of tables that are added or replaced in one step, at a location that any session can read.

Every version is written to a folder of its own. Then one row in the list of versions names it, in a single
file, so readers see all of its tables or none. A version that was interrupted has no row and is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.sources.sinks import read_if_exists

VERSIONS = "name string, folder string, written_at timestamp"


def add_version(spark: SparkSession, location: str, name: str, tables: dict[str, DataFrame]) -> None:
    """Write `tables` and list them as one version called `name`."""
    folder = uuid.uuid4().hex
    for table, rows in tables.items():
        rows.write.parquet(f"{location}/{folder}/{table}")
    row = (name, folder, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{location}/versions")


def version_folders(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """The folders of every version by its name, oldest first."""
    listed = read_if_exists(spark, f"{location}/versions", VERSIONS)
    found: dict[str, list[str]] = {}
    # One row per version ever written.
    for row in listed.orderBy("written_at", "folder").toLocalIterator() if listed is not None else ():
        found.setdefault(row.name, []).append(f"{location}/{row.folder}")
    return found


def read_version(spark: SparkSession, location: str, name: str, table: str) -> DataFrame:
    """A table of the newest version called `name`."""
    return spark.read.parquet(f"{version_folders(spark, location)[name][-1]}/{table}")
