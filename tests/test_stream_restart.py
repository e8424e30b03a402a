"""Streams that restart while new files, including late rows, keep arriving."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerscope.sources.tables import read_table
from ledgerscope.streaming import counters, swaps

STREAMS = [(counters.token_daily_counts, "token_transfers"), (counters.address_activity, "chain_transactions"),
           (counters.contract_event_counts, "logs"), (swaps.pool_swaps, "logs")]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("stream,table", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_restart_with_late_file_and_replayed_batch(spark, sf001, tmp_path, stream, table):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    rows = read_table(spark, sf001, table)
    cut = rows.approxQuantile("block_number", [0.1], 0.0)[0]
    folder = os.path.join(data, f"{table}.parquet")
    read_table(spark, sf001, "protocols").write.parquet(os.path.join(data, "protocols.parquet"))
    rows.where(F.col("block_number") > cut).coalesce(1).write.mode("append").parquet(folder)
    early = stream(spark, data, state).collect()
    # The oldest rows arrive in a later file; they count on their own dates.
    rows.where(F.col("block_number") <= cut).coalesce(1).write.mode("append").parquet(folder)
    whole = stream(spark, sf001, str(tmp_path / "once"))
    both = stream(spark, data, state)
    assert _same(both, whole) and both.count() >= len(early) > 0
    # A restart with nothing new changes nothing.
    assert _same(stream(spark, data, state), whole)
    # Progress lost just before it was saved: the last batch runs again and counts once.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert _same(stream(spark, data, state), whole)
    assert last in os.listdir(commits)


def test_daily_counts_equal_batch_counts(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "token_transfers")
    expected = (rows.groupBy(F.lower("token_address").alias("token_address"), F.to_date("block_timestamp").alias("d"))
                .agg(F.count(F.lit(1)).alias("txs"), F.countDistinct(F.lower("to_address")).alias("holders")))
    assert _same(counters.token_daily_counts(spark, sf001, str(tmp_path)), expected)


def test_swap_before_creation_is_matched(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    logs = read_table(spark, sf001, "logs")
    protocols = read_table(spark, sf001, "protocols")
    protocols.write.parquet(os.path.join(data, "protocols.parquet"))
    folder = os.path.join(data, "logs.parquet")
    factories = [r.f for r in protocols.select(F.lower(F.trim("factory")).alias("f")).collect()]
    is_creation = F.lower("address").isin(factories)
    # Every swap arrives before the creation log of its pool.
    logs.where(~is_creation).coalesce(1).write.mode("append").parquet(folder)
    state = str(tmp_path / "state")
    assert swaps.pool_swaps(spark, data, state).count() == 0
    logs.where(is_creation).coalesce(1).write.mode("append").parquet(folder)
    after = swaps.pool_swaps(spark, data, state)
    once = swaps.pool_swaps(spark, sf001, str(tmp_path / "state_once"))
    assert after.count() > 0 and _same(after, once)
