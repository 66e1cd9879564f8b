"""DuckDB reference queries for the recall quality jobs."""

from adfunnel.plans.shared_sql import ranked_items, ratings

PAIR_SCORES = """
SELECT user_id, adgroup_id,
       list_inner_product(cate_vec::DOUBLE[], c.vec::DOUBLE[]) AS cate_score,
       list_inner_product(brand_vec::DOUBLE[], b.vec::DOUBLE[]) AS brand_score
FROM (SELECT DISTINCT user_id, adgroup_id FROM raw_sample)
JOIN ad_feature USING (adgroup_id) JOIN user_factors USING (user_id)
LEFT JOIN cate_factors c USING (cate_id) LEFT JOIN brand_factors b USING (brand_id)
WHERE cate_score IS NOT NULL OR brand_score IS NOT NULL
"""

ITEM_COVERAGE = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, item_id, coalesce(ads, 0) AS n_ads, coalesce(actions, 0) AS n_actions,
       vec IS NOT NULL AS in_model, vec IS NOT NULL AND ads IS NOT NULL AS recallable
FROM (SELECT {kind}_id AS item_id, count(*) AS ads FROM ad_feature GROUP BY 1)
FULL JOIN (SELECT {kind}_id AS item_id, count(*) AS actions FROM behavior_log GROUP BY 1)
    USING (item_id)
FULL JOIN (SELECT {kind}_id AS item_id, vec FROM {kind}_factors) USING (item_id)
WHERE item_id IS NOT NULL
""" for kind in ("cate", "brand"))

CANDIDATE_AUDIT = """
SELECT user_id, user_id IN (SELECT user_id FROM user_profile) AS has_profile,
       count(r.adgroup_id) AS n_candidates,
       count(r.adgroup_id) - count(a.adgroup_id) AS n_missing,
       count(a.adgroup_id) - count(*) FILTER (isfinite(price)) AS n_unpriced,
       count(DISTINCT cate_id) AS n_categories
FROM (SELECT user_id FROM recall_sets UNION SELECT user_id FROM user_profile)
LEFT JOIN recall_sets r USING (user_id) LEFT JOIN ad_feature a ON a.adgroup_id = r.adgroup_id
GROUP BY user_id
"""

HIT_RATES = """
WITH clicked AS (
    SELECT DISTINCT user_id, adgroup_id, user_id IN (SELECT user_id FROM recall_sets) AS has_set,
           EXISTS (FROM recall_sets r
                   WHERE r.user_id = s.user_id AND r.adgroup_id = s.adgroup_id) AS hit
    FROM raw_sample s
    WHERE clk = 1 AND time_stamp > 1494604786 AND user_id IS NOT NULL AND adgroup_id IS NOT NULL)
SELECT cate_id, count(*) AS n_clicked, count(*) FILTER (has_set) AS n_with_set,
       count(*) FILTER (hit) AS n_hits, n_hits / n_clicked AS hit_rate
FROM clicked LEFT JOIN ad_feature USING (adgroup_id) GROUP BY cate_id
"""

LIST_QUALITY = f"""
WITH {ranked_items("cate")},
relevant AS (
    SELECT DISTINCT user_id, cate_id FROM behavior_log
    WHERE time_stamp > 1494604786 AND btag IN ('pv', 'fav', 'cart', 'buy') AND cate_id IS NOT NULL
      AND user_id IN (SELECT user_id FROM user_factors WHERE cate_vec IS NOT NULL)),
users AS (
    SELECT user_id, count(*) AS n_relevant, count(cate_rank) AS n_hits,
           coalesce(sum(1 / log2(cate_rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN (FROM ranked_cate WHERE cate_rank <= 5) USING (user_id, cate_id)
    GROUP BY user_id)
SELECT user_id, n_relevant, n_hits, n_hits / 5 AS precision_at_5,
       n_hits / n_relevant AS recall_at_5,
       gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(5, n_relevant))])
           AS ndcg_at_5
FROM users
"""

RATING_ERRORS = f"WITH {ratings('cate')}, {ratings('brand')}" + " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, count(*) AS n_ratings, count(miss) AS n_scored,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT list_inner_product({kind}_vec::DOUBLE[], vec::DOUBLE[]) - rating::DOUBLE AS miss
      FROM {kind}_ratings
      LEFT JOIN user_factors USING (user_id) LEFT JOIN {kind}_factors USING ({kind}_id))
""" for kind in ("cate", "brand"))
