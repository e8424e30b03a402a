"""Reference SQL (DuckDB) for the address feature queries; see ``sqltext``."""

from ledgerscope.operators.sqltext import window

_TX = f"""tx AS (
  SELECT lower(from_address) AS address, lower(to_address) AS peer, value, block_timestamp
  FROM chain_transactions WHERE {window('block_timestamp', 7)}
), stats AS (
  SELECT address, count(*) AS tx_count, count(DISTINCT peer) AS unique_peers,
         CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS mean_value,
         CAST(count(*) FILTER (WHERE peer = address) AS DOUBLE) / count(*) AS reuse_ratio,
         date_trunc('day', timezone('UTC', max(block_timestamp))) AS updated_at
  FROM tx GROUP BY 1
), ratios AS (
  SELECT lower(from_address) AS address,
         CAST(count(*) FILTER (WHERE call_type = 'call') AS DOUBLE) / count(*) AS pct_internal_calls
  FROM traces WHERE {window('block_timestamp', 7)} AND from_address IS NOT NULL GROUP BY 1
), features AS (
  SELECT s.address, s.tx_count, s.unique_peers, s.mean_value,
         coalesce(r.pct_internal_calls, 0) AS pct_internal_calls, s.reuse_ratio,
         [CAST(s.tx_count AS DOUBLE), CAST(s.unique_peers AS DOUBLE),
          1000 * coalesce(r.pct_internal_calls, 0), 1000 * coalesce(s.reuse_ratio, 0)] AS behavior_vec,
         s.updated_at
  FROM stats s LEFT JOIN ratios r USING (address)
)"""

ADDRESS_TX_STATS_SQL = f"""WITH {_TX}
SELECT address, tx_count, unique_peers, mean_value, reuse_ratio, updated_at FROM stats"""

INTERNAL_CALL_RATIO_SQL = f"WITH {_TX} SELECT address, pct_internal_calls FROM ratios"

BEHAVIOR_VECTOR_SQL = f"WITH {_TX} SELECT address, behavior_vec FROM features"

ADDRESS_FEATURES_SQL = f"""WITH {_TX}
SELECT address, tx_count, unique_peers, mean_value, pct_internal_calls, reuse_ratio, behavior_vec,
       updated_at FROM features"""

ADDRESS_MODEL_INPUTS_SQL = f"""WITH {_TX}
SELECT address, CAST(tx_count AS DOUBLE) AS tx_count, CAST(unique_peers AS DOUBLE) AS unique_peers,
       ln(1 + coalesce(mean_value, 0)) AS mean_value_log1p,
       coalesce(pct_internal_calls, 0) AS pct_internal_calls, coalesce(reuse_ratio, 0) AS reuse_ratio
FROM features"""

HASH_SAMPLE_SQL = f"""WITH {_TX}
SELECT address FROM features
WHERE CAST(('0x' || substr(md5(address), 1, 8))::UBIGINT % 10 AS BIGINT) = 0"""

WASH_TRADE_PAIRS_SQL = f"""WITH e AS (
  SELECT lower(from_address) AS src, lower(to_address) AS dst FROM chain_transactions
  WHERE {window('block_timestamp', 7)} AND to_address IS NOT NULL AND lower(to_address) <> lower(from_address)
), p AS (
  SELECT least(src, dst) AS address_a, greatest(src, dst) AS address_b,
         count(*) FILTER (WHERE src < dst) AS a_to_b, count(*) FILTER (WHERE src > dst) AS b_to_a
  FROM e GROUP BY 1, 2)
SELECT * FROM p WHERE a_to_b > 0 AND b_to_a > 0"""
