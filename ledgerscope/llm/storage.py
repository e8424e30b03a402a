"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.sources.sinks import checkpoint_root


def new_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for one table of one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """`df` written out and read back: later steps neither repeat its work nor need its executors."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
