import pytest

from ledgerscope.operators import alerts_sql, pools_sql
from ledgerscope.plans import alert_jobs as aj
from ledgerscope.plans import pool_jobs as pj
from tests.oracle import assert_same

CASES = [
    (pj.run_validate_protocols, pools_sql.VALIDATE_PROTOCOLS_SQL),
    (pj.run_decode_log_addresses, pools_sql.DECODE_LOG_ADDRESSES_SQL),
    (pj.run_v2_pairs, pools_sql.V2_PAIRS_SQL),
    (pj.run_v3_pools, pools_sql.V3_POOLS_SQL),
    (pj.run_pool_registry, pools_sql.POOL_REGISTRY_SQL),
    (pj.run_pool_events, pools_sql.POOL_EVENTS_SQL),
    (pj.run_pool_liquidity_drains, pools_sql.POOL_LIQUIDITY_DRAINS_SQL),
    (aj.run_risky_tokens, alerts_sql.RISKY_TOKENS_SQL),
    (aj.run_latest_explanations, alerts_sql.LATEST_EXPLANATIONS_SQL),
    (aj.run_explanation_candidates, alerts_sql.EXPLANATION_CANDIDATES_SQL),
    (aj.run_explanation_prompts, alerts_sql.EXPLANATION_PROMPTS_SQL),
    (aj.run_token_alerts, alerts_sql.TOKEN_ALERTS_SQL),
    (aj.run_dashboard_token_alerts, alerts_sql.DASHBOARD_TOKEN_ALERTS_SQL),
    (aj.run_top_token_alerts, alerts_sql.TOP_TOKEN_ALERTS_SQL),
    (aj.run_alert_severity, alerts_sql.ALERT_SEVERITY_SQL),
    (aj.run_filter_alerts, alerts_sql.FILTER_ALERTS_SQL),
    (aj.run_explorer_links, alerts_sql.EXPLORER_LINKS_SQL),
    (aj.run_token_drilldown, alerts_sql.TOKEN_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), sql, data_dir)
