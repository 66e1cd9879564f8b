"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from adfunnel.plans.serving_sql import RESPONSES, NORMALIZED_REQUESTS, REJECTED_REQUESTS
from adfunnel.plans.shared_sql import (
    ACTION_COUNTS,
    HAS_SERVING_VECTOR,
    KEYED_WRITES,
    LOGIT,
    RATING,
    SAMPLES,
    SPLIT_LINES,
    integer_field,
    ratings,
)

CURRENT_RATINGS = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, user_id, {kind}_id AS item_id, {ACTION_COUNTS}, {RATING} AS rating
FROM behavior_log WHERE user_id IS NOT NULL AND {kind}_id IS NOT NULL GROUP BY user_id, {kind}_id
""" for kind in ("cate", "brand"))

TOP_RATED_CATEGORIES = f"""
WITH {ratings("cate")}
SELECT user_id, list(cate_id ORDER BY rating DESC, cate_id)[1:5]::TEXT AS cate_ids
FROM cate_ratings WHERE rating > 0 AND cate_id IN (SELECT cate_id FROM ad_feature) GROUP BY user_id
"""

CLICK_PURCHASES = """
SELECT DISTINCT s.user_id, adgroup_id, s.time_stamp AS click_time,
                b.time_stamp AS buy_time, a.cate_id
FROM raw_sample s JOIN ad_feature a USING (adgroup_id)
JOIN behavior_log b ON b.user_id = s.user_id AND b.cate_id = a.cate_id
WHERE clk = 1 AND btag = 'buy' AND b.time_stamp::HUGEINT - s.time_stamp BETWEEN 0 AND 86400
"""

HOURLY_CLICKS = f"""
SELECT time_stamp - (time_stamp % 3600 + 3600) % 3600 AS hour_start, pid,
       count(*) AS n_impressions, count(*) FILTER (clk = 1) AS n_clicks,
       count(z) AS n_scored, count(z) FILTER (clk = 1) AS scored_clicks,
       coalesce(sum(1 / (1 + exp(-z))), 0) AS expected_clicks
FROM (SELECT time_stamp, pid, clk,
             CASE WHEN a.adgroup_id IS NOT NULL AND p.user_id IS NOT NULL AND {HAS_SERVING_VECTOR}
                  THEN {LOGIT} END AS z
      FROM raw_sample s
      LEFT JOIN ad_feature a ON a.adgroup_id = s.adgroup_id
      LEFT JOIN user_profile p ON p.user_id = s.user_id)
WHERE time_stamp IS NOT NULL AND clk IN (0, 1) GROUP BY ALL
"""

DISTINCT_TRAINING_ROWS = f"""
WITH {SAMPLES}
SELECT DISTINCT user_id, adgroup_id, time_stamp, pid, clk, price, cms_segid, cms_group_id,
       final_gender_code, age_level, coalesce(pvalue_level, -1) AS pvalue_level, shopping_level,
       occupation, coalesce(new_user_class_level, -1) AS new_user_class_level, data_split
FROM samples
"""

LOADED_ROWS = f"""
WITH {SPLIT_LINES}
SELECT left(file_name, -4) AS table_name, delivery_id, count(*) AS n_rows,
       count(*) - count(id) AS n_without_id, count(DISTINCT id) AS n_ids
FROM (SELECT *, {integer_field(1)} AS id FROM data_lines)
WHERE file_name IN ('behavior_log.csv', 'raw_sample.csv', 'ad_feature.csv', 'user_profile.csv')
GROUP BY ALL
"""

FIRST_AND_LAST_DOCUMENTS = f"""
WITH {KEYED_WRITES}
SELECT store_name, entity_id,
       first(write_id ORDER BY time_stamp, write_id) AS first_write_id,
       first(doc ORDER BY time_stamp, write_id) AS first_doc,
       last(write_id ORDER BY time_stamp, write_id) AS last_write_id,
       last(doc ORDER BY time_stamp, write_id) AS last_doc,
       count(*) AS n_writes
FROM keyed_writes GROUP BY store_name, entity_id
"""

RESPONSE_LISTS = f"""
SELECT request_id, user_id, pid, coalesce(ids, []) AS adgroup_ids
FROM ({NORMALIZED_REQUESTS})
LEFT JOIN (SELECT request_id, list(adgroup_id ORDER BY ad_rank) AS ids
           FROM ({RESPONSES}) GROUP BY request_id) USING (request_id)
WHERE request_id NOT IN (SELECT request_id FROM ({REJECTED_REQUESTS}))
"""
