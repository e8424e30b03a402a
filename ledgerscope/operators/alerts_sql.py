"""Reference SQL (DuckDB) for the risk rule, explanation history and alert views."""

from ledgerscope.operators.sqltext import LATEST_CTE, RISK_RULE, TOKEN_ALERTS_CTE, TOKEN_FEATURES_CTE

RISKY_TOKENS_SQL = f"""WITH {TOKEN_FEATURES_CTE}
SELECT token_address, vol_7d, vol_z, top100_share, lp_added_7d, lp_removed_7d, updated_at
FROM token_features WHERE {RISK_RULE}"""

LATEST_EXPLANATIONS_SQL = f"WITH {LATEST_CTE} SELECT token_address, explanation, generated_at FROM latest"

_CANDIDATES_CTE = f"""{TOKEN_FEATURES_CTE}, {LATEST_CTE}, candidates AS (
  SELECT f.token_address, f.vol_z, f.top100_share, f.lp_removed_7d
  FROM token_features f LEFT JOIN latest l USING (token_address)
  WHERE {RISK_RULE.replace('vol_z', 'f.vol_z').replace('top100_share', 'f.top100_share').replace('lp_removed_7d', 'f.lp_removed_7d')}
    AND (l.token_address IS NULL OR timezone('UTC', l.generated_at) < TIMESTAMP '${{now}}' - INTERVAL 1 DAY)
  ORDER BY f.vol_z DESC NULLS LAST, f.top100_share DESC NULLS LAST, f.lp_removed_7d DESC NULLS LAST,
           f.token_address
  LIMIT 100
)"""

EXPLANATION_CANDIDATES_SQL = f"WITH {_CANDIDATES_CTE} SELECT * FROM candidates"


def _fixed6(col: str) -> str:
    return f"coalesce(printf('%.6f', round({col}, 6)), 'n/a')"


EXPLANATION_PROMPTS_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT token_address, 'Explain in 1 short sentence. Features: top100_share=' || {_fixed6('top100_share')}
  || ', lp_removed_7d=' || {_fixed6('lp_removed_7d')} || ', vol_z=' || {_fixed6('vol_z')} AS prompt
FROM candidates"""

TOKEN_ALERTS_SQL = f"WITH {TOKEN_ALERTS_CTE} SELECT * FROM token_alerts"

DASHBOARD_TOKEN_ALERTS_SQL = (
    TOKEN_ALERTS_SQL.replace(RISK_RULE, "coalesce(vol_z > 2 OR top100_share > 0.4 OR lp_removed_7d > 0, false)"))

TOP_TOKEN_ALERTS_SQL = f"""WITH {TOKEN_ALERTS_CTE}
SELECT token_address, vol_7d, vol_z, top100_share, lp_removed_7d, explanation FROM token_alerts
ORDER BY vol_z DESC NULLS LAST, token_address LIMIT 15"""

ALERT_SEVERITY_SQL = f"""WITH {TOKEN_ALERTS_CTE}
SELECT token_address,
  CASE WHEN vol_z > 2 THEN 'red' ELSE 'none' END AS vol_z_level,
  CASE WHEN top100_share > 0.4 THEN 'amber' ELSE 'none' END AS share_level,
  CASE WHEN lp_removed_7d > 0 THEN 'red' ELSE 'none' END AS lp_level
FROM token_alerts"""

FILTER_ALERTS_SQL = f"""WITH {TOKEN_ALERTS_CTE}
SELECT token_address, vol_7d, vol_z, top100_share, lp_removed_7d, explanation, updated_at
FROM token_alerts
WHERE updated_at BETWEEN TIMESTAMP '${{now}}' - INTERVAL 30 DAY AND TIMESTAMP '${{now}}'"""

EXPLORER_LINKS_SQL = f"""WITH {TOKEN_ALERTS_CTE}
SELECT token_address, 'https://etherscan.io/token/' || lower(token_address) AS url FROM token_alerts"""

TOKEN_DRILLDOWN_SQL = f"""WITH {TOKEN_ALERTS_CTE}, top AS (
  SELECT token_address, explanation FROM token_alerts
  ORDER BY vol_z DESC NULLS LAST, token_address LIMIT 1
), series AS (
  SELECT lower(token_address) AS token_address, CAST(timezone('UTC', block_timestamp) AS DATE) AS d,
         CAST(count(*) AS BIGINT) AS txs
  FROM token_transfers
  WHERE CAST(timezone('UTC', block_timestamp) AS DATE) BETWEEN DATE '${{as_of}}' - 14 AND DATE '${{as_of}}'
  GROUP BY 1, 2)
SELECT s.token_address, s.d, s.txs, t.explanation FROM series s JOIN top t USING (token_address)"""
