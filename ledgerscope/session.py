"""Spark session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Every day bucket in the library is a UTC calendar date.
UTC = "UTC"
# Python workers get this many rows at a time. A contract vector takes 6 KB, so that is 12 MB.
BATCH_ROWS = 2000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so that to_date() buckets by UTC day."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def ensure_small_batches(spark: SparkSession) -> SparkSession:
    """Send at most ``BATCH_ROWS`` rows at a time to Python workers; a lower setting of the session stays."""
    if not 0 < int(spark.conf.get(BATCH_CONF)) <= BATCH_ROWS:
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))
    return spark


def build_session(master: str | None = None, app_name: str = "ledgerscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for the library.

    Adaptive execution stays on so that joins against small runtime results become
    broadcast joins only after their size is measured, skewed join partitions are split
    and shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    return ensure_utc(spark)
