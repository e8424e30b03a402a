"""Reference SQL (DuckDB) for the pool queries; see ``sqltext``."""

from ledgerscope.operators.sqltext import (POOL_DAILY_CTE, POOL_EVENTS_CTE, PROTOCOLS_CTE,
                                           created_cte, topic_addr, window, word_addr)

VALIDATE_PROTOCOLS_SQL = """SELECT version, lower(trim(factory)) AS factory,
  coalesce(regexp_matches(lower(trim(factory)), '^0x[0-9a-f]{40}$'), false)
  AND coalesce(regexp_matches(created_topic, '^0[xX][0-9a-fA-F]{64}$'), false)
  AND (swap_topic IS NULL OR regexp_matches(swap_topic, '^0[xX][0-9a-fA-F]{64}$'))
  AND coalesce(pool_word >= 0, false) AS valid
FROM protocols"""

DECODE_LOG_ADDRESSES_SQL = f"""SELECT transaction_hash, log_index, lower(address) AS emitter,
  lower(topics[1]) AS topic0, {topic_addr('topics[2]')} AS addr_topic1,
  {topic_addr('topics[3]')} AS addr_topic2, {word_addr('data', '0')} AS addr_word0,
  {word_addr('data', '1')} AS addr_word1, {word_addr('data', '2')} AS addr_word2
FROM logs"""

_REG = f"WITH {PROTOCOLS_CTE}, {created_cte()}"

V2_PAIRS_SQL = f"{_REG} SELECT token0, token1, pool_address FROM registry WHERE version = 'v2'"

V3_POOLS_SQL = f"{_REG} SELECT token0, token1, pool_address FROM registry WHERE version = 'v3'"

POOL_REGISTRY_SQL = f"{_REG} SELECT pool_address, token0, token1 FROM registry"

POOL_EVENTS_SQL = f"""{_REG}, {POOL_EVENTS_CTE}
SELECT pool_address, event_name, block_timestamp, tx_hash, token0, token1, liq, amount0, amount1
FROM pool_events"""

POOL_DAILY_LIQUIDITY_SQL = f"""{_REG}, {POOL_EVENTS_CTE}, {POOL_DAILY_CTE}
SELECT pool_address, d, token0, token1, lp_added, lp_removed FROM pool_daily"""

TOKEN_LIQUIDITY_SQL = f"""{_REG}, {POOL_EVENTS_CTE}, {POOL_DAILY_CTE}
SELECT token_address, lp_added_7d, lp_removed_7d FROM liquidity"""

TOKEN_LIQUIDITY_BOTH_SIDES_SQL = f"""{_REG}, {POOL_EVENTS_CTE}, {POOL_DAILY_CTE}, credited AS (
  SELECT token0 AS token_address, lp_added, lp_removed FROM pool_daily WHERE token0 <> ''
  UNION ALL
  SELECT token1, lp_added, lp_removed FROM pool_daily WHERE token1 <> '' AND token1 <> token0)
SELECT token_address, sum(lp_added) AS lp_added_7d, sum(lp_removed) AS lp_removed_7d
FROM credited GROUP BY 1"""

POOL_LIQUIDITY_DRAINS_SQL = """WITH daily AS (
  SELECT lower(pool_address) AS pool_address, CAST(timezone('UTC', block_timestamp) AS DATE) AS d,
         max(lower(coalesce(token0, ''))) AS token0, max(lower(coalesce(token1, ''))) AS token1,
         sum(CASE WHEN event_name = 'Mint' THEN coalesce(liq, 0) ELSE 0 END) AS lp_added,
         sum(CASE WHEN event_name = 'Burn' THEN coalesce(liq, 0) ELSE 0 END) AS lp_removed
  FROM lp_events WHERE CAST(timezone('UTC', block_timestamp) AS DATE) <= DATE '${as_of}'
  GROUP BY 1, 2
), running AS (
  SELECT *, sum(lp_added) OVER (PARTITION BY pool_address ORDER BY d
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS minted_to_date
  FROM daily
), scored AS (
  SELECT *, lp_removed / nullif(minted_to_date, 0) AS drain_share FROM running
  WHERE d >= DATE '${as_of}' - 7 AND lp_removed > 0)
SELECT pool_address, d, token0, token1, lp_removed, minted_to_date, drain_share FROM scored
WHERE drain_share IS NULL OR drain_share >= 0.5"""

LIQUIDITY_REMOVERS_SQL = f"""WITH tx AS (
  SELECT lower(hash) AS hash, min(lower(from_address)) AS address FROM chain_transactions GROUP BY 1
), burns AS (
  SELECT tx.address, lower(e.pool_address) AS pool_address, coalesce(e.liq, 0) AS liq
  FROM lp_events e LEFT JOIN tx ON lower(e.tx_hash) = tx.hash
  WHERE e.event_name = 'Burn' AND {window('e.block_timestamp', 7)}
), pairs AS (
  SELECT DISTINCT address, pool_address FROM burns WHERE address IS NOT NULL
), others AS (
  SELECT a.address, count(DISTINCT b.address) - 1 AS co_removers
  FROM pairs a JOIN pairs b USING (pool_address) GROUP BY 1
), totals AS (
  SELECT address, count(*) AS burns, count(DISTINCT pool_address) AS pools, sum(liq) AS liq_removed FROM burns GROUP BY 1
)
SELECT t.address, t.burns, t.pools, t.liq_removed, o.co_removers FROM totals t LEFT JOIN others o USING (address)"""
