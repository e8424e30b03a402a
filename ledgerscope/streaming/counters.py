"""Daily counters kept up to date from tables read as streams.

Counts add up, so no totals are kept as state: every micro-batch writes the counts of its own
rows to ``counts/batch_id=N``, and the current table is their sum. A replayed batch overwrites
its own folder, so a restart from the checkpoint neither loses nor double-counts rows. Late rows
count on their own date however late they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.functions.hexcodec import norm_address, topic0
from ledgerscope.functions.timewin import utc_day
from ledgerscope.streaming.sources import read_stream
from ledgerscope.sources.sinks import read_if_exists


def run_counter(rows: DataFrame, keys: list[Column], counts: list[Column], totals: list[Column],
                state_dir: str) -> DataFrame:
    """Count all available new rows, then return the totals per key over all batches.

    ``counts`` aggregates the rows of one batch, ``totals`` the counts of all batches.
    """
    path = f"{state_dir}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(*counts).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    query = (rows.writeStream.foreachBatch(publish)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    fields = rows.groupBy(*keys).agg(*counts).schema.fields
    table = read_if_exists(rows.sparkSession, path, T.StructType([*fields, T.StructField("batch_id", T.LongType())]))
    if table is None:
        table = rows.sparkSession.createDataFrame([], T.StructType(fields))
    return table.groupBy(*[f.name for f in fields[:len(keys)]]).agg(*totals)


def token_daily_counts(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """txs and distinct non-NULL recipients per token and UTC day, kept by a stream.

    Counts are kept per (token, day, recipient), so a hot token spreads over many tasks.
    """
    keys = [norm_address("token_address").alias("token_address"), utc_day("block_timestamp").alias("d"),
            norm_address("to_address").alias("to_address")]
    per_recipient = run_counter(read_stream(spark, data_dir, "token_transfers"), keys,
                                [F.count(F.lit(1)).alias("c")], [F.sum("c").alias("c")], state_dir)
    return (per_recipient.groupBy("token_address", "d")
            .agg(F.sum("c").cast("long").alias("txs"), F.count("to_address").alias("holders")))


def address_activity(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Transactions, self-sends and summed value per sender and UTC day, kept by a stream.

    ``value_sum`` is NULL without values, and when the sum exceeds 38 digits.
    """
    frm, to = norm_address("from_address"), norm_address("to_address")
    counts = [F.count(F.lit(1)).alias("tx_count"),
              F.count_if(F.coalesce(to == frm, F.lit(False))).alias("self_sends"),
              F.try_sum("value").cast("decimal(38,0)").alias("value_sum"), F.count("value").alias("n_values")]
    too_large = F.bool_or(F.col("value_sum").isNull() & (F.col("n_values") > 0))
    totals = [F.sum("tx_count").alias("tx_count"), F.sum("self_sends").alias("self_sends"),
              F.when(~too_large, F.try_sum("value_sum")).cast("decimal(38,0)").alias("value_sum")]
    return run_counter(read_stream(spark, data_dir, "chain_transactions"),
                       [frm.alias("address"), utc_day("block_timestamp").alias("d")], counts, totals, state_dir)


def contract_event_counts(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Logs per contract, event signature and UTC day, kept by a stream."""
    keys = [norm_address("address").alias("address"), topic0("topics").alias("topic"),
            utc_day("block_timestamp").alias("d")]
    return run_counter(read_stream(spark, data_dir, "logs"), keys, [F.count(F.lit(1)).alias("c")],
                       [F.sum("c").alias("c")], state_dir)
