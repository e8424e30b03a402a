"""Global 1-based positions over a total order, without funnelling rows into one task.

A window without ``partitionBy`` would move every row into a single partition. Instead
the rows are range-partitioned and sorted, each row takes its index inside its sorted
partition, partition sizes are counted (one small row per partition) and each partition's
offset is added. The sorted data is checkpointed once, so both passes see the same
partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.sources.sinks import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: its 1-based place under ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    mid = F.monotonically_increasing_id()
    tagged = (df.orderBy(*order)
              .withColumn("_mid", mid)
              .withColumn("_pid", F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, never by the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local") + F.lit(1))
            .drop("_mid", "_pid", "_local", "_off"))


def distinct_at_least(df: DataFrame, n: int) -> int:
    """min(n, number of distinct rows of ``df``)."""
    return df.distinct().limit(n).count()
