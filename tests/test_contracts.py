import pytest

from ledgerscope.operators import vectorsearch_sql
from ledgerscope.plans import contract_jobs as cj
from tests.oracle import assert_same

CASES = [
    (cj.run_contract_event_counts, vectorsearch_sql.CONTRACT_EVENT_COUNTS_SQL),
    (cj.run_contract_fingerprint, vectorsearch_sql.CONTRACT_FINGERPRINT_SQL),
    (cj.run_vector_search, vectorsearch_sql.VECTOR_SEARCH_SQL),
    (cj.run_similar_contracts, vectorsearch_sql.SIMILAR_CONTRACTS_SQL),
    (cj.run_similar_contracts_full, vectorsearch_sql.SIMILAR_CONTRACTS_FULL_SQL),
    (cj.run_neighbor_report, vectorsearch_sql.NEIGHBOR_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), sql, data_dir)
