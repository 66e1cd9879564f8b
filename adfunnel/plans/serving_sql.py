"""DuckDB reference queries for the serving jobs."""

from adfunnel.plans.recall_sql import MERGED_CANDIDATES
from adfunnel.plans.shared_sql import (
    HAS_SERVING_VECTOR,
    KEYED_WRITES,
    HAS_KNOWN_LEVELS,
    LOGIT,
    DISTINCT_CANDIDATES,
    PROFILE_COLUMNS,
    SERVING_VECTOR,
)

NORMALIZED_REQUESTS = """
SELECT request_id, user_id, placement AS pid,
       placement IN ('430548_1007', '430549_1007') AS pid_valid,
       CASE WHEN wanted = '' THEN 10 WHEN too_many THEN 500
            WHEN wanted SIMILAR TO '[0-9]+' THEN TRY_CAST(wanted AS INT) END AS n,
       too_many AS n_capped
FROM (SELECT request_id, user_id,
             coalesce(pid, CASE trim(menu_text, ' ') WHEN '2' THEN '430549_1007'
                                ELSE '430548_1007' END) AS placement,
             coalesce(trim(n_text, ' '), '') AS wanted,
             wanted SIMILAR TO '[0-9]+' AND coalesce(TRY_CAST(wanted AS INT) > 500, true)
                 AS too_many
      FROM ad_requests)
"""

RESPONSES = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY z DESC, adgroup_id)::INT AS ad_rank,
       user_id, pid, adgroup_id, 1 / (1 + exp(-z)) AS probability
FROM (SELECT request_id, user_id, pid, n, adgroup_id, {LOGIT} AS z
      FROM ({NORMALIZED_REQUESTS})
      JOIN user_profile USING (user_id) JOIN {DISTINCT_CANDIDATES} USING (user_id)
      JOIN ad_feature USING (adgroup_id)
      WHERE {HAS_SERVING_VECTOR})
QUALIFY ad_rank <= n
"""

REJECTED_REQUESTS = f"""
SELECT request_id, user_id,
       CASE WHEN n IS NULL THEN 'bad_n'
            WHEN NOT pid_valid THEN 'bad_pid'
            WHEN p.user_id IS NULL THEN 'unknown_user'
            WHEN stocked IS NULL THEN 'no_candidates'
            WHEN NOT {HAS_KNOWN_LEVELS} THEN 'bad_level' END AS reason
FROM ({NORMALIZED_REQUESTS})
LEFT JOIN user_profile p USING (user_id)
LEFT JOIN (SELECT DISTINCT user_id, true AS stocked
           FROM recall_sets JOIN ad_feature USING (adgroup_id)) USING (user_id)
WHERE reason IS NOT NULL
"""

CANDIDATE_VECTORS = f"""
SELECT user_id, pid, adgroup_id, {SERVING_VECTOR} AS features
FROM (SELECT DISTINCT user_id, pid FROM ({NORMALIZED_REQUESTS}))
JOIN user_profile USING (user_id) JOIN {DISTINCT_CANDIDATES} USING (user_id)
JOIN ad_feature USING (adgroup_id)
WHERE {HAS_SERVING_VECTOR}
"""

TOP_ADS = f"""
SELECT user_id, pid,
       row_number() OVER (PARTITION BY user_id, pid ORDER BY z DESC, adgroup_id)::INT AS ad_rank,
       adgroup_id, 1 / (1 + exp(-z)) AS probability
FROM (SELECT user_id, pid, adgroup_id, {LOGIT} AS z
      FROM (SELECT *, unnest(['430548_1007', '430549_1007']) AS pid FROM user_profile)
      JOIN {DISTINCT_CANDIDATES} USING (user_id) JOIN ad_feature USING (adgroup_id)
      WHERE {HAS_KNOWN_LEVELS})
QUALIFY ad_rank <= 10
"""

ADVERTISER_EXPOSURE = f"""
SELECT customer_id, count(DISTINCT adgroup_id) AS n_ads,
       count(DISTINCT adgroup_id) FILTER (adgroup_id IN (SELECT adgroup_id FROM recall_sets))
           AS n_recalled,
       count(DISTINCT adgroup_id) FILTER (request_id IS NOT NULL) AS n_served,
       count(request_id) AS n_slots, coalesce(sum(probability), 0) AS expected_clicks
FROM ad_feature LEFT JOIN ({RESPONSES}) USING (adgroup_id) GROUP BY customer_id
"""

PRUNED_SET_SIZES = f"""
SELECT user_id, count(*) AS n_stored, count(*) FILTER (a.adgroup_id IS NULL) AS n_delisted,
       n_stored - n_delisted AS n_kept
FROM {DISTINCT_CANDIDATES}
LEFT JOIN (SELECT adgroup_id FROM ad_feature UNION SELECT adgroup_id FROM feature_writes) a
    USING (adgroup_id)
GROUP BY user_id
"""

USER_RECORDS = f"""
SELECT user_id, profile, coalesce(adgroup_ids, []) AS adgroup_ids, coalesce(prices, []) AS prices,
       coalesce(n_missing, 0) AS n_missing
FROM (SELECT DISTINCT user_id FROM ad_requests WHERE user_id IS NOT NULL)
LEFT JOIN (SELECT user_id, [{PROFILE_COLUMNS}] AS profile FROM user_profile) USING (user_id)
LEFT JOIN (SELECT user_id, list(adgroup_id ORDER BY adgroup_id) AS adgroup_ids,
                  list(price ORDER BY adgroup_id) AS prices,
                  count(*) FILTER (a.adgroup_id IS NULL) AS n_missing
           FROM {DISTINCT_CANDIDATES} LEFT JOIN ad_feature a USING (adgroup_id)
           GROUP BY user_id) USING (user_id)
"""

_PROFILE_FIELDS = PROFILE_COLUMNS.split(", ")
_MERGED_FIELDS = ", ".join(
    f"CASE WHEN isfinite(merged['{name}']) THEN {trunc_fn}(merged['{name}']) END AS {name}"
    for name in _PROFILE_FIELDS
    for trunc_fn in [
        "trunc" if name in ("pvalue_level", "new_user_class_level") else ""
    ]
)

RESPONSES_FROM_STORES = f"""
WITH {KEYED_WRITES},
offers AS (
    SELECT 'ad_features' AS store_name, adgroup_id AS entity_id, NULL::BIGINT AS write_id,
           NULL::BIGINT AS time_stamp, map(['price'], [price::DOUBLE]) AS numbers
    FROM ad_feature
    UNION ALL
    SELECT 'user_features', user_id, NULL, NULL,
           map({_PROFILE_FIELDS}, [{PROFILE_COLUMNS}]::DOUBLE[])
    FROM user_profile
    UNION ALL
    SELECT store_name, entity_id, write_id, time_stamp, coalesce(numbers, map())
    FROM keyed_writes
    LEFT JOIN (SELECT write_id, map(list(name), list(number)) AS numbers
               FROM write_fields GROUP BY write_id) USING (write_id)
    WHERE body IS NOT NULL),
documents AS (
    FROM offers QUALIFY row_number() OVER (
        PARTITION BY store_name, entity_id ORDER BY time_stamp DESC NULLS LAST, write_id DESC) = 1),
pairs AS (
    SELECT user_id, adgroup_id, map_concat(u.numbers, a.numbers) AS merged,
           TRY_CAST(merged['price'] AS FLOAT) AS price, {_MERGED_FIELDS}
    FROM ({MERGED_CANDIDATES})
    JOIN documents u ON u.store_name = 'user_features' AND u.entity_id = user_id
    JOIN documents a ON a.store_name = 'ad_features' AND a.entity_id = adgroup_id)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY z DESC, adgroup_id)::INT AS ad_rank,
       user_id, pid, adgroup_id, 1 / (1 + exp(-z)) AS probability
FROM (SELECT request_id, user_id, pid, n, adgroup_id, {LOGIT} AS z, {HAS_SERVING_VECTOR} AS usable
      FROM ({NORMALIZED_REQUESTS}) JOIN pairs USING (user_id))
QUALIFY ad_rank <= n AND bool_and(usable) OVER (PARTITION BY request_id)
"""

RANKING_HITS = f"""
WITH ads AS (
    SELECT adgroup_id, (SELECT arg_max(weights[3], model_id) FROM ctr_models)
               * CASE WHEN isfinite(price) THEN price::DOUBLE ELSE -1 END AS merit
    FROM ad_feature),
ranked AS (
    SELECT user_id, adgroup_id, count(*) OVER (PARTITION BY user_id) AS set_size,
           row_number() OVER (PARTITION BY user_id ORDER BY merit DESC, adgroup_id) AS place
    FROM {DISTINCT_CANDIDATES} JOIN ads USING (adgroup_id)),
recalled AS (
    SELECT user_id, adgroup_id, set_size, min(place) AS place
    FROM ranked JOIN raw_sample USING (user_id, adgroup_id)
    WHERE clk = 1 AND time_stamp > 1494604786 GROUP BY ALL)
SELECT n, count(*) AS n_recalled, count(*) FILTER (place <= n) AS n_hits,
       sum(least(n / set_size, 1)) AS random_hits, n_hits / n_recalled AS hit_rate
FROM (SELECT *, unnest([1, 3, 10, 50]) AS n FROM recalled) GROUP BY n
"""
