"""Reference SQL (DuckDB) for the token feature queries; see ``sqltext``."""

from ledgerscope.operators.sqltext import TOKEN_DAILY_CTE, TOKEN_FEATURES_CTE, utc_date, window

TOKEN_RECIPIENT_COUNTS_SQL = f"WITH {TOKEN_DAILY_CTE} SELECT token_address, d, to_address, CAST(c AS BIGINT) AS c FROM per"

TOKEN_DAILY_ACTIVITY_SQL = f"WITH {TOKEN_DAILY_CTE} SELECT token_address, d, txs, CAST(holders AS BIGINT) AS holders FROM daily"

TOKEN_TOP_RECIPIENTS_SQL = f"WITH {TOKEN_DAILY_CTE} SELECT token_address, d, top_sum FROM topk"

TOKEN_VOLUME_STATS_SQL = f"""WITH {TOKEN_DAILY_CTE}, s AS (
  SELECT token_address, CAST(sum(txs) AS BIGINT) AS vol_7d, avg(txs) AS vol_avg,
         stddev_samp(txs) AS vol_std, max(d) AS last_day FROM daily GROUP BY 1)
SELECT token_address, vol_7d, vol_avg, vol_std, last_day,
       CASE WHEN vol_std IS NULL OR vol_std = 0 THEN NULL ELSE (vol_7d - vol_avg) / vol_std END AS vol_z
FROM s"""

TOKEN_CONCENTRATION_SQL = f"""WITH {TOKEN_DAILY_CTE}
SELECT token_address,
       CAST(coalesce(sum(top_sum), 0) AS DOUBLE) / nullif(CAST(sum(holders) AS DOUBLE), 0) AS top100_share
FROM dj GROUP BY 1"""

TOKEN_TOP_TRANSFER_SHARE_SQL = f"""WITH {TOKEN_DAILY_CTE}
SELECT token_address, CAST(sum(top_sum) AS DOUBLE) / CAST(sum(txs) AS DOUBLE) AS top_transfer_share
FROM dj GROUP BY 1"""

TOKEN_VOL_Z_LATEST_SQL = f"""WITH {TOKEN_DAILY_CTE}, tagged AS (
  SELECT *, d = max(d) OVER (PARTITION BY token_address) AS is_last FROM daily
), s AS (
  SELECT token_address, sum(CASE WHEN is_last THEN txs END) AS latest_txs,
         avg(CASE WHEN NOT is_last THEN txs END) AS m,
         stddev_samp(CASE WHEN NOT is_last THEN txs END) AS sd
  FROM tagged GROUP BY 1)
SELECT token_address, CAST(latest_txs AS BIGINT) AS latest_txs,
       CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (latest_txs - m) / sd END AS vol_z_latest
FROM s"""

TOKEN_FEATURES_SQL = f"""WITH {TOKEN_FEATURES_CTE}
SELECT token_address, vol_7d, vol_avg, vol_std, vol_z, top100_share, lp_added_7d, lp_removed_7d,
       updated_at FROM token_features"""

_SERIES_CTE = f"""series AS (
  SELECT lower(token_address) AS token_address, {utc_date('block_timestamp')} AS d,
         count(*) AS txs
  FROM token_transfers WHERE {window('block_timestamp', 14)} GROUP BY 1, 2
)"""

TOKEN_DAILY_SERIES_SQL = f"WITH {_SERIES_CTE} SELECT token_address, d, CAST(txs AS BIGINT) AS txs FROM series"

TOKEN_DAILY_SERIES_FILLED_SQL = f"""WITH {_SERIES_CTE}, spans AS (
  SELECT token_address, CAST(unnest(generate_series(min(d), DATE '${{as_of}}', INTERVAL 1 DAY)) AS DATE) AS d
  FROM series GROUP BY 1)
SELECT s.token_address, s.d, CAST(coalesce(x.txs, 0) AS BIGINT) AS txs
FROM spans s LEFT JOIN series x USING (token_address, d)"""

TOKEN_RECIPIENT_BURSTS_SQL = f"""WITH {TOKEN_DAILY_CTE}, firsts AS (
  SELECT lower(token_address) AS token_address, lower(to_address) AS to_address,
         min(block_timestamp) AS first_ts
  FROM token_transfers
  WHERE to_address IS NOT NULL AND {utc_date('block_timestamp')} <= DATE '${{as_of}}'
  GROUP BY 1, 2
), fresh AS (
  SELECT token_address, {utc_date('first_ts')} AS d, count(*) AS new_recipients FROM firsts
  WHERE {utc_date('first_ts')} >= DATE '${{as_of}}' - 7 GROUP BY 1, 2)
SELECT daily.token_address, daily.d, CAST(daily.holders AS BIGINT) AS recipients,
       CAST(coalesce(fresh.new_recipients, 0) AS BIGINT) AS new_recipients,
       coalesce(fresh.new_recipients, 0) >= 100 AS is_burst
FROM daily LEFT JOIN fresh USING (token_address, d)"""
