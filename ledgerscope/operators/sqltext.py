"""Reference SQL texts (DuckDB dialect) that state what some queries return.

The texts read the chain tables under their own names and carry ``${as_of}`` (a date)
and ``${now}`` (a UTC timestamp) placeholders. Tests run them in DuckDB over the same
Parquet files and compare the Spark results with them.
"""

from __future__ import annotations

import datetime as dt
from string import Template


def render(sql: str, as_of: dt.date, now: dt.datetime) -> str:
    stamp = now.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    return Template(sql).safe_substitute(as_of=as_of.isoformat(), now=stamp)


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def window(col: str, days: int) -> str:
    return f"{utc_date(col)} BETWEEN DATE '${{as_of}}' - {days} AND DATE '${{as_of}}'"


# Valid protocols rows, lower-cased (see validate_protocols).
PROTOCOLS_CTE = """prot AS (
  SELECT DISTINCT version, lower(trim(factory)) AS factory, lower(created_topic) AS created_topic,
         pool_word, lower(swap_topic) AS swap_topic
  FROM protocols
  WHERE coalesce(regexp_matches(lower(trim(factory)), '^0x[0-9a-f]{40}$'), false)
    AND coalesce(regexp_matches(created_topic, '^0[xX][0-9a-fA-F]{64}$'), false)
    AND (swap_topic IS NULL OR regexp_matches(swap_topic, '^0[xX][0-9a-fA-F]{64}$'))
    AND coalesce(pool_word >= 0, false)
)"""


def topic_addr(topic: str) -> str:
    return (f"CASE WHEN regexp_matches({topic}, '^0[xX][0-9a-fA-F]{{64}}$') "
            f"THEN '0x' || lower(substr({topic}, 27, 40)) END")


def word_addr(data: str, w: str) -> str:
    word = f"substr({data}, 3 + 64 * ({w}), 64)"
    return (f"CASE WHEN ({w}) >= 0 AND {data} LIKE '0x%' AND regexp_matches({word}, '^[0-9a-fA-F]{{64}}$') "
            f"THEN '0x' || lower(substr({word}, 25, 40)) END")


def created_cte(days: int = 30) -> str:
    """Distinct decoded creation triples per version, as ``created``."""
    return f"""created AS (
  SELECT DISTINCT p.version, {topic_addr('l.topics[2]')} AS token0,
         {topic_addr('l.topics[3]')} AS token1,
         {word_addr('l.data', 'p.pool_word')} AS pool_address
  FROM logs l JOIN prot p ON lower(l.address) = p.factory AND lower(l.topics[1]) = p.created_topic
  WHERE {window('l.block_timestamp', days)}
), registry AS (
  SELECT version, pool_address, token0, token1 FROM created
  WHERE token0 IS NOT NULL AND token1 IS NOT NULL AND pool_address IS NOT NULL
)"""


POOL_EVENTS_CTE = f"""swaps AS (
  SELECT lower(l.address) AS pool_address, l.block_timestamp, l.transaction_hash AS tx_hash
  FROM logs l
  WHERE {window('l.block_timestamp', 7)}
    AND lower(l.topics[1]) IN (SELECT swap_topic FROM prot WHERE swap_topic IS NOT NULL)
), pool_events AS (
  SELECT s.pool_address, 'Swap' AS event_name, s.block_timestamp, s.tx_hash, r.token0, r.token1,
         CAST(NULL AS DOUBLE) AS liq, CAST(NULL AS DOUBLE) AS amount0, CAST(NULL AS DOUBLE) AS amount1
  FROM swaps s JOIN registry r ON s.pool_address = r.pool_address
)"""

POOL_DAILY_CTE = f"""pev AS (
  SELECT pool_address, event_name, block_timestamp, token0, token1, liq FROM pool_events
  UNION ALL
  SELECT pool_address, event_name, block_timestamp, token0, token1, liq FROM lp_events
  WHERE {window('block_timestamp', 7)}
), pool_daily AS (
  SELECT lower(pool_address) AS pool_address, {utc_date('block_timestamp')} AS d,
         max(lower(coalesce(token0, ''))) AS token0, max(lower(coalesce(token1, ''))) AS token1,
         sum(CASE WHEN event_name = 'Mint' THEN coalesce(liq, 0) ELSE 0 END) AS lp_added,
         sum(CASE WHEN event_name = 'Burn' THEN coalesce(liq, 0) ELSE 0 END) AS lp_removed
  FROM pev GROUP BY 1, 2
), liquidity AS (
  SELECT token0 AS token_address, sum(lp_added) AS lp_added_7d, sum(lp_removed) AS lp_removed_7d
  FROM pool_daily GROUP BY 1
)"""

TOKEN_DAILY_CTE = f"""per AS (
  SELECT lower(token_address) AS token_address, {utc_date('block_timestamp')} AS d,
         lower(to_address) AS to_address, count(*) AS c
  FROM token_transfers WHERE {window('block_timestamp', 7)}
  GROUP BY 1, 2, 3
), daily AS (
  SELECT token_address, d, CAST(sum(c) AS BIGINT) AS txs, count(to_address) AS holders
  FROM per GROUP BY 1, 2
), topk AS (
  SELECT token_address, d, CAST(sum(c) AS BIGINT) AS top_sum FROM (
    SELECT *, row_number() OVER (PARTITION BY token_address, d ORDER BY c DESC) AS rn FROM per
  ) WHERE rn <= 100 GROUP BY 1, 2
), dj AS (
  SELECT daily.*, topk.top_sum FROM daily LEFT JOIN topk USING (token_address, d)
)"""

TOKEN_FEATURES_CTE = f"""{PROTOCOLS_CTE}, {created_cte()}, {POOL_EVENTS_CTE}, {POOL_DAILY_CTE},
{TOKEN_DAILY_CTE}, tstats AS (
  SELECT token_address, CAST(sum(txs) AS BIGINT) AS vol_7d, avg(txs) AS vol_avg,
         stddev_samp(txs) AS vol_std,
         CAST(coalesce(sum(top_sum), 0) AS DOUBLE) / nullif(CAST(sum(holders) AS DOUBLE), 0) AS top100_share
  FROM dj GROUP BY 1
), token_features AS (
  SELECT s.token_address, s.vol_7d, s.vol_avg, s.vol_std,
         CASE WHEN s.vol_std IS NULL OR s.vol_std = 0 THEN NULL
              ELSE (s.vol_7d - s.vol_avg) / s.vol_std END AS vol_z,
         s.top100_share, coalesce(l.lp_added_7d, 0) AS lp_added_7d,
         coalesce(l.lp_removed_7d, 0) AS lp_removed_7d, TIMESTAMP '${{now}}' AS updated_at
  FROM tstats s LEFT JOIN liquidity l USING (token_address)
)"""

# Latest history row per lower-cased token: newest time, then greater text, NULL lowest.
LATEST_CTE = """latest AS (
  SELECT token_address, explanation, generated_at FROM (
    SELECT lower(token_address) AS token_address, explanation, generated_at,
           row_number() OVER (PARTITION BY lower(token_address)
                              ORDER BY generated_at DESC, explanation DESC NULLS LAST) AS rn
    FROM token_explanations)
  WHERE rn = 1
)"""

RISK_RULE = "coalesce(vol_z > 3 OR top100_share > 0.6 OR lp_removed_7d > 0, false)"

TOKEN_ALERTS_CTE = f"""{TOKEN_FEATURES_CTE}, {LATEST_CTE}, token_alerts AS (
  SELECT f.token_address, f.vol_7d, f.vol_z, f.top100_share, f.lp_added_7d, f.lp_removed_7d,
         coalesce(l.explanation, 'Explanation pending.') AS explanation, f.updated_at
  FROM token_features f LEFT JOIN latest l USING (token_address)
  WHERE {RISK_RULE}
)"""
