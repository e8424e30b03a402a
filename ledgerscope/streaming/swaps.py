"""Swap logs tagged with their pool's tokens as logs arrive.

Swaps and the pools found in creation logs are kept as tables with one folder per micro-batch,
not as streaming state. A batch joins its own swaps to all pools known by then, and the earlier
swaps only to pools that are new, so a swap that comes before its pool's creation log is tagged
once that arrives, however late. A replayed batch reads earlier batches only and overwrites its
own folders, so every swap is tagged exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.hexcodec import norm_address
from ledgerscope.operators.pools import VERSIONS, created_pool_rows, swap_logs
from ledgerscope.sources.sinks import read_if_exists
from ledgerscope.sources.tables import read_table
from ledgerscope.streaming.sources import read_stream

POOLS = "pool_address string, token0 string, token1 string"
SWAPS = "pool_address string, block_timestamp timestamp, tx_hash string"
OUTPUT = f"{SWAPS}, token0 string, token1 string"


def batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written so far below ``path``, with their ``batch_id``."""
    schema = f"{schema}, batch_id long"
    found = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def pool_swaps(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Run the tagger over all available logs and return every tagged swap so far."""
    protocols = read_table(spark, data_dir, "protocols")

    def tag(logs: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{state_dir}/{name}/batch_id={batch_id}")

        def parts(name: str, schema: str) -> tuple[DataFrame, DataFrame]:
            """The rows of earlier batches and those of this one."""
            rows = batches(spark, f"{state_dir}/{name}", schema)
            return (rows.where(F.col("batch_id") < batch_id).drop("batch_id"),
                    rows.where(F.col("batch_id") == batch_id).drop("batch_id"))

        created = created_pool_rows(logs, protocols, VERSIONS).select("pool_address", "token0", "token1")
        write(created.subtract(parts("pools", POOLS)[0]), "pools")
        write(swap_logs(logs, protocols).select(norm_address("address").alias("pool_address"), "block_timestamp",
                                                F.col("transaction_hash").alias("tx_hash")), "swaps")
        known_pools, new_pools = parts("pools", POOLS)
        earlier_swaps, new_swaps = parts("swaps", SWAPS)
        write(new_swaps.join(known_pools.union(new_pools), "pool_address")
              .union(earlier_swaps.join(new_pools, "pool_address")), "output")

    query = (read_stream(spark, data_dir, "logs").writeStream.foreachBatch(tag)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return batches(spark, f"{state_dir}/output", OUTPUT).drop("batch_id")
