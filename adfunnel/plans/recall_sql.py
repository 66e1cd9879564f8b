"""DuckDB reference queries for the recall jobs."""

from adfunnel.plans.shared_sql import ranked_items, ratings


def _top_items_sql(kind: str, top_n: int) -> str:
    return f"""
WITH {ranked_items(kind)}
SELECT user_id, list({kind}_id ORDER BY {kind}_rank)::TEXT AS {kind}_ids
FROM ranked_{kind} WHERE {kind}_rank <= {top_n} GROUP BY user_id
"""


def _has_ads(kind: str) -> str:
    return f"{kind}_id IN (SELECT {kind}_id FROM ad_feature)"


def _candidate_ads_sql(kind: str) -> str:
    return f"""
    WITH {ranked_items(kind, _has_ads(kind))}
    SELECT user_id, adgroup_id, '{kind}' AS source
    FROM ranked_{kind} JOIN ad_feature USING ({kind}_id) WHERE {kind}_rank <= 10
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {kind}_rank, adgroup_id) <= 500"""


TOP_CATEGORIES = _top_items_sql("cate", 5)

TOP_BRANDS = _top_items_sql("brand", 3)

_UNSEEN = "NOT EXISTS (FROM behavior_log b WHERE b.user_id = u.user_id AND b.cate_id = f.cate_id)"

UNSEEN_CATEGORIES = f"""
WITH {ranked_items("cate", f"{_has_ads('cate')} AND {_UNSEEN}")}
SELECT user_id, cate_rank, cate_id, score FROM ranked_cate WHERE cate_rank <= 10
"""

BRAND_NEIGHBORS = """
WITH brands AS (
    SELECT brand_id, vec::DOUBLE[] AS v, sqrt(list_inner_product(v, v)) AS length
    FROM brand_factors WHERE length > 0),
pairs AS (
    SELECT a.brand_id, b.brand_id AS neighbor_id,
           list_inner_product(a.v, b.v) / (a.length * b.length) AS similarity
    FROM brands a JOIN brands b ON a.brand_id <> b.brand_id)
SELECT brand_id,
       row_number() OVER (PARTITION BY brand_id
                          ORDER BY round(similarity, 9) DESC, neighbor_id)::INT
           AS neighbor_rank,
       neighbor_id, similarity
FROM pairs QUALIFY neighbor_rank <= 3
"""

COLD_START_CATEGORIES = f"""
WITH {ratings("cate")},
totals AS (
    SELECT cms_group_id, cate_id, sum(rating) AS total
    FROM cate_ratings JOIN user_profile USING (user_id)
    WHERE {_has_ads("cate")} GROUP BY ALL HAVING total > 0)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY total DESC, cate_id)::INT AS cate_rank,
       cate_id, total::DOUBLE AS group_rating
FROM user_profile p JOIN totals t ON p.cms_group_id IS NOT DISTINCT FROM t.cms_group_id
WHERE user_id NOT IN (SELECT user_id FROM user_factors WHERE cate_vec IS NOT NULL)
QUALIFY cate_rank <= 10
"""

MERGED_CANDIDATES = f"""
SELECT user_id, adgroup_id, bool_or(source = 'stored') AS was_stored,
       bool_or(source = 'cate') AS from_cate, bool_or(source = 'brand') AS from_brand
FROM (SELECT user_id, adgroup_id, 'stored' AS source FROM recall_sets
      UNION ALL ({_candidate_ads_sql("cate")}) UNION ALL ({_candidate_ads_sql("brand")}))
GROUP BY user_id, adgroup_id
"""
