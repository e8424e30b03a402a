import pytest

from ledgerscope.plans import stream_jobs as sj
from ledgerscope.streaming import streams_sql
from tests.oracle import assert_same

CASES = [
    (sj.run_token_daily_counts_stream, streams_sql.TOKEN_DAILY_COUNTS_STREAM_SQL),
    (sj.run_address_activity_stream, streams_sql.ADDRESS_ACTIVITY_STREAM_SQL),
    (sj.run_contract_event_counts_stream, streams_sql.CONTRACT_EVENT_COUNTS_STREAM_SQL),
    (sj.run_pool_swaps_stream, streams_sql.POOL_SWAPS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf001, odd, job, sql):
    for data_dir in (sf001, odd):
        first = assert_same(job(spark, data_dir), sql, data_dir)
        # A second run resumes from the saved progress: nothing is counted twice.
        assert assert_same(job(spark, data_dir), sql, data_dir) == first
