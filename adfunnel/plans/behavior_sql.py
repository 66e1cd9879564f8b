"""DuckDB reference queries for the behaviour jobs."""

from adfunnel.plans.shared_sql import ACTION_COUNTS, RATING

COUNTS_PER_KIND = f"""
SELECT 'cate' AS kind, user_id, cate_id AS item_id, {ACTION_COUNTS} FROM behavior_log GROUP BY ALL
UNION ALL
SELECT 'brand', user_id, brand_id, {ACTION_COUNTS} FROM behavior_log GROUP BY ALL
"""

CATEGORY_RATINGS = (
    f"SELECT user_id, cate_id, {RATING} AS rating FROM behavior_log GROUP BY 1, 2"
)

BRAND_RATINGS = (
    f"SELECT user_id, brand_id, {RATING} AS rating FROM behavior_log GROUP BY 1, 2"
)

COUNT_PERCENTILES = """
WITH pairs AS (
    SELECT 'cate' AS kind, btag, user_id, cate_id AS item_id, count(*) AS n
    FROM behavior_log GROUP BY ALL
    UNION ALL
    SELECT 'brand', btag, user_id, brand_id, count(*) FROM behavior_log GROUP BY ALL)
SELECT kind, btag, pct, count(*) AS n_pairs, count(*) FILTER (n > 20) AS n_over_cap,
       list(n ORDER BY n)[(count(*) * pct + 99) // 100] AS count_value
FROM pairs, (VALUES (50), (90), (99)) AS wanted(pct)
WHERE btag IN ('pv', 'fav', 'cart', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY kind, btag, pct
"""
