"""Chain tables read as streams of files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.sources.schemas import SCHEMAS
from ledgerscope.sources.tables import table_path


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source then accepts a single file
    as well as a folder of part files."""
    escaped = re.sub(r"([\[\]\{\}\*\?\\])", r"\\\1", path.rstrip("/"))
    return f"{escaped[:-1]}[{escaped[-1]}]"


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(table_path(data_dir, name)))
