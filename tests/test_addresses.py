import pytest

from ledgerscope.operators import addresses_sql
from ledgerscope.plans import address_jobs as aj
from tests.oracle import assert_same

CASES = [
    (aj.run_address_tx_stats, addresses_sql.ADDRESS_TX_STATS_SQL),
    (aj.run_internal_call_ratio, addresses_sql.INTERNAL_CALL_RATIO_SQL),
    (aj.run_behavior_vector, addresses_sql.BEHAVIOR_VECTOR_SQL),
    (aj.run_address_features, addresses_sql.ADDRESS_FEATURES_SQL),
    (aj.run_address_model_inputs, addresses_sql.ADDRESS_MODEL_INPUTS_SQL),
    (aj.run_hash_sample, addresses_sql.HASH_SAMPLE_SQL),
    (aj.run_wash_trade_pairs, addresses_sql.WASH_TRADE_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), sql, data_dir)
