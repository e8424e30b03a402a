"""Reference SQL (DuckDB) for the fingerprint and exact vector-search queries."""

from ledgerscope.operators.sqltext import window

CONTRACT_EVENT_COUNTS_SQL = f"""SELECT lower(address) AS address, lower(topics[1]) AS topic,
  CAST(count(*) AS BIGINT) AS c
FROM logs WHERE {window('block_timestamp', 30)} GROUP BY 1, 2"""

CONTRACT_FINGERPRINT_SQL = f"""WITH counts AS ({CONTRACT_EVENT_COUNTS_SQL})
SELECT address, string_agg(topic || ':' || CAST(c AS VARCHAR), ' | ' ORDER BY c DESC, topic)
  FILTER (WHERE topic IS NOT NULL) AS fp_text
FROM counts GROUP BY 1"""

BASE_CTE = """base AS (
  SELECT lower(address) AS address, min(embed) AS embed FROM contract_embedding
  WHERE embed IS NOT NULL AND len(embed) = 768
    AND len(list_filter(embed, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) = 768
    AND list_sum(list_transform(embed, lambda x: x * x)) > 0
  GROUP BY 1
)"""


def _ranked(queries: str, exclude_self: bool) -> str:
    cond = "WHERE q.address <> b.address" if exclude_self else ""
    return f"""{BASE_CTE}, queries AS ({queries}), pairs AS (
  SELECT q.address, b.address AS neighbor_address,
         round(1 - list_cosine_similarity(q.embed, b.embed), 12) AS distance
  FROM queries q, base b {cond}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY distance, neighbor_address) AS rank
  FROM pairs)"""


VECTOR_SEARCH_SQL = f"""WITH {_ranked('SELECT * FROM base', False)}
SELECT address, neighbor_address, distance, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 5"""

SIMILAR_CONTRACTS_SQL = f"""WITH {_ranked('SELECT * FROM base ORDER BY address LIMIT 1000', True)}
SELECT address, neighbor_address, distance FROM ranked WHERE rank <= 5"""

SIMILAR_CONTRACTS_FULL_SQL = f"""WITH {_ranked('SELECT * FROM base', True)}
SELECT address, neighbor_address, distance FROM ranked WHERE rank <= 5"""

NEIGHBOR_REPORT_SQL = f"""WITH {_ranked('SELECT * FROM base ORDER BY address LIMIT 1000', True)}
SELECT address, neighbor_address, distance,
       CAST(row_number() OVER (ORDER BY distance, address, neighbor_address) AS BIGINT) AS position
FROM ranked WHERE rank <= 5"""
