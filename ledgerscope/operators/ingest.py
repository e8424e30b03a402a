"""From raw chain deliveries to clean tables: every record once, hex in lower case, malformed rows apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.timewin import utc_day

#: The columns that identify a record of each table.
KEYS = {
    "chain_transactions": ["hash"],
    "traces": ["trace_id"],
    "logs": ["transaction_hash", "log_index"],
    "token_transfers": ["transaction_hash", "log_index"],
}
ADDRESSES = ["address", "from_address", "to_address", "token_address"]
HASHES = ["hash", "transaction_hash"]


def malformed(columns: list[str]) -> Column:
    """True for a row with an address or hash that is not `0x` plus 40 or 64 hex digits. Only addresses can be missing."""
    addresses = [~F.coalesce(F.col(c).rlike(r"\A0x[0-9a-fA-F]{40}\z"), F.lit(True)) for c in ADDRESSES if c in columns]
    hashes = [~F.coalesce(F.col(c).rlike(r"\A0x[0-9a-fA-F]{64}\z"), F.lit(False)) for c in HASHES if c in columns]
    return reduce(Column.__or__, addresses + hashes)


def clean_rows(raw: DataFrame, key: list[str]) -> DataFrame:
    """The well-formed rows of `raw`, each record once: the copy with the earliest block_timestamp.

    Copies of the same time are told apart by their values, so the choice does not depend on the order of rows.
    """
    lower = {c: F.lower(c) for c in [*ADDRESSES, *HASHES, "trace_id"] if c in raw.columns}
    if "topics" in raw.columns:
        lower["topics"] = F.transform("topics", F.lower)
    rows = raw.where(~malformed(raw.columns)).withColumns(lower)
    first = Window.partitionBy(*key).orderBy("block_timestamp", F.xxhash64(*raw.columns), *raw.columns)
    return rows.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").select(*raw.columns)


def delivery_report(name: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per UTC date of table `name`: rows received, quarantined, dropped as copies and kept."""
    day, zero = utc_day("block_timestamp").alias("d"), F.lit(0).cast("long")
    came = raw.groupBy(day).agg(F.count("*").alias("received"), F.count_if(malformed(raw.columns)).alias("quarantined")).withColumn("kept", zero)
    kept = clean.groupBy(day).agg(F.count("*").alias("kept")).withColumns({"received": zero, "quarantined": zero})
    sums = came.unionByName(kept).groupBy("d").agg(*[F.sum(c).alias(c) for c in ("received", "quarantined", "kept")])
    return sums.select(F.lit(name).alias("table_name"), "d", "received", "quarantined",
                       (F.col("received") - F.col("quarantined") - F.col("kept")).alias("copies"), "kept")
