import pytest

from ledgerscope.operators import pools_sql, tokens_sql
from ledgerscope.plans import token_jobs as tj
from tests.oracle import assert_same

CASES = [
    (tj.run_token_recipient_counts, tokens_sql.TOKEN_RECIPIENT_COUNTS_SQL),
    (tj.run_token_daily_activity, tokens_sql.TOKEN_DAILY_ACTIVITY_SQL),
    (tj.run_token_top_recipients, tokens_sql.TOKEN_TOP_RECIPIENTS_SQL),
    (tj.run_token_volume_stats, tokens_sql.TOKEN_VOLUME_STATS_SQL),
    (tj.run_token_concentration, tokens_sql.TOKEN_CONCENTRATION_SQL),
    (tj.run_token_top_transfer_share, tokens_sql.TOKEN_TOP_TRANSFER_SHARE_SQL),
    (tj.run_token_vol_z_latest, tokens_sql.TOKEN_VOL_Z_LATEST_SQL),
    (tj.run_token_features, tokens_sql.TOKEN_FEATURES_SQL),
    (tj.run_token_daily_series, tokens_sql.TOKEN_DAILY_SERIES_SQL),
    (tj.run_token_daily_series_filled, tokens_sql.TOKEN_DAILY_SERIES_FILLED_SQL),
    (tj.run_token_recipient_bursts, tokens_sql.TOKEN_RECIPIENT_BURSTS_SQL),
    (tj.run_pool_daily_liquidity, pools_sql.POOL_DAILY_LIQUIDITY_SQL),
    (tj.run_token_liquidity, pools_sql.TOKEN_LIQUIDITY_SQL),
    (tj.run_token_liquidity_both_sides, pools_sql.TOKEN_LIQUIDITY_BOTH_SIDES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), sql, data_dir)
