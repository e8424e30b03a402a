"""Reference SQL (DuckDB) for the streaming counters: batch results over the whole tables."""

from ledgerscope.operators.sqltext import PROTOCOLS_CTE, topic_addr, utc_date, word_addr

TOKEN_DAILY_COUNTS_STREAM_SQL = f"""SELECT lower(token_address) AS token_address,
  {utc_date('block_timestamp')} AS d, CAST(count(*) AS BIGINT) AS txs,
  CAST(count(DISTINCT lower(to_address)) AS BIGINT) AS holders
FROM token_transfers GROUP BY 1, 2"""

ADDRESS_ACTIVITY_STREAM_SQL = f"""SELECT lower(from_address) AS address, {utc_date('block_timestamp')} AS d,
  CAST(count(*) AS BIGINT) AS tx_count,
  CAST(count(*) FILTER (WHERE lower(to_address) = lower(from_address)) AS BIGINT) AS self_sends,
  CAST(sum(value) AS DECIMAL(38, 0)) AS value_sum
FROM chain_transactions GROUP BY 1, 2"""

CONTRACT_EVENT_COUNTS_STREAM_SQL = f"""SELECT lower(address) AS address, lower(topics[1]) AS topic,
  {utc_date('block_timestamp')} AS d, CAST(count(*) AS BIGINT) AS c
FROM logs GROUP BY 1, 2, 3"""

POOL_SWAPS_STREAM_SQL = f"""WITH {PROTOCOLS_CTE}, registry AS (
  SELECT DISTINCT {word_addr('l.data', 'p.pool_word')} AS pool_address,
         {topic_addr('l.topics[2]')} AS token0, {topic_addr('l.topics[3]')} AS token1
  FROM logs l JOIN prot p ON lower(l.address) = p.factory AND lower(l.topics[1]) = p.created_topic
), reg AS (
  SELECT * FROM registry WHERE pool_address IS NOT NULL AND token0 IS NOT NULL AND token1 IS NOT NULL
), swaps AS (
  SELECT lower(address) AS pool_address, block_timestamp, transaction_hash AS tx_hash FROM logs
  WHERE lower(topics[1]) IN (SELECT swap_topic FROM prot WHERE swap_topic IS NOT NULL))
SELECT s.pool_address, s.block_timestamp, s.tx_hash, r.token0, r.token1
FROM swaps s JOIN reg r USING (pool_address)"""
