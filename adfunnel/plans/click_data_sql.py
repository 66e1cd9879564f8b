"""DuckDB reference queries for the click data jobs."""

from adfunnel.plans.shared_sql import (
    PRICE_WRITES,
    PROFILE_COLUMNS,
    PROFILE_IS_COMPLETE,
    RATING,
    SAMPLES,
)

_NUMERIC_COLUMNS = (
    "cms_segid, cms_group_id, final_gender_code, age_level, shopping_level, occupation"
)
_PVALUE_LABEL = "coalesce(pvalue_level, -1)::TEXT"
_CLASS_LABEL = "coalesce(new_user_class_level, -1)::TEXT"

_LABELS_CTE = f"""labels AS (
    SELECT feature, label, count(*) AS n_rows,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label)::INT - 1
               AS label_index
    FROM (SELECT 'pid' AS feature, pid AS label FROM raw_sample WHERE pid IS NOT NULL
          UNION ALL SELECT 'pvalue_level', {_PVALUE_LABEL} FROM user_profile
          UNION ALL SELECT 'new_user_class_level', {_CLASS_LABEL} FROM user_profile)
    GROUP BY feature, label),
dictionaries AS (
    SELECT list(label ORDER BY label_index) FILTER (feature = 'pid') AS pids,
           list(label ORDER BY label_index) FILTER (feature = 'pvalue_level') AS pvalues,
           list(label ORDER BY label_index) FILTER (feature = 'new_user_class_level') AS classes
    FROM labels)"""

_PVALUE_ONE_HOT = f"[(known = {_PVALUE_LABEL})::DOUBLE FOR known IN pvalues]"
_CLASS_ONE_HOT = f"[(known = {_CLASS_LABEL})::DOUBLE FOR known IN classes]"

LABEL_DICTIONARY = f"""
WITH {_LABELS_CTE}
SELECT *, list_position(CASE feature WHEN 'pid' THEN ['430548_1007', '430549_1007']
                                     WHEN 'pvalue_level' THEN ['-1', '2', '1', '3']
                                     ELSE ['-1', '2', '3', '4', '1'] END, label) - 1
           AS serving_index
FROM labels
"""

ENCODED_PROFILES = f"""
WITH {_LABELS_CTE}
SELECT user_id, {_NUMERIC_COLUMNS}, {_PVALUE_LABEL} AS pvalue_label, {_CLASS_LABEL} AS class_label,
       {_PVALUE_ONE_HOT} AS pvalue_onehot, {_CLASS_ONE_HOT} AS class_onehot
FROM user_profile, dictionaries
"""

OUTER_JOINED_SAMPLES = """
SELECT coalesce(s.user_id, p.user_id) AS user_id,
       coalesce(s.adgroup_id, a.adgroup_id) AS adgroup_id,
       time_stamp, pid, clk, cate_id, price, cms_group_id, age_level,
       shown IS NOT NULL AS has_sample, a.adgroup_id IS NOT NULL AS has_ad,
       p.user_id IS NOT NULL AS has_profile
FROM (SELECT *, true AS shown FROM raw_sample) s
FULL JOIN ad_feature a ON a.adgroup_id = s.adgroup_id
FULL JOIN user_profile p ON p.user_id = s.user_id
"""

TRAINING_VECTORS = f"""
WITH {_LABELS_CTE}, {SAMPLES}
SELECT user_id, adgroup_id, time_stamp, clk, data_split,
       list_concat([(known = pid)::DOUBLE FOR known IN pids], [price::DOUBLE, {_NUMERIC_COLUMNS}],
                   {_PVALUE_ONE_HOT}, {_CLASS_ONE_HOT}) AS features
FROM samples, dictionaries
"""

DROP_REASONS = f"""
SELECT CASE WHEN time_stamp IS NULL THEN 'none'
            WHEN time_stamp <= 1494604786 THEN 'train' ELSE 'test' END AS data_split,
       CASE WHEN time_stamp IS NULL THEN 'no_time'
            WHEN pid IS NULL THEN 'no_pid'
            WHEN clk IS NULL OR clk NOT IN (0, 1) THEN 'bad_label'
            WHEN a.adgroup_id IS NULL THEN 'unknown_ad'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'no_price'
            WHEN p.user_id IS NULL THEN 'unknown_user'
            WHEN NOT {PROFILE_IS_COMPLETE} THEN 'incomplete_profile'
            ELSE 'kept' END AS reason,
       count(*) AS n_rows, count(*) FILTER (clk = 1) AS n_clicks,
       count(*) FILTER (clk::BIGINT + nonclk <> 1) AS n_conflicts
FROM raw_sample s
LEFT JOIN ad_feature a ON a.adgroup_id = s.adgroup_id
LEFT JOIN user_profile p ON p.user_id = s.user_id
GROUP BY ALL
"""

CLICK_RATES = " UNION ALL ".join(f"""
SELECT '{feature}' AS feature, coalesce({feature}::TEXT, '-1') AS label, count(*) AS n_impressions,
       count(*) FILTER (clk = 1) AS n_clicks, count(DISTINCT user_id) AS n_users, avg(clk) AS ctr
FROM raw_sample LEFT JOIN ad_feature USING (adgroup_id) LEFT JOIN user_profile USING (user_id)
WHERE clk IN (0, 1) GROUP BY ALL
""" for feature in f"pid, cate_id, {PROFILE_COLUMNS}".split(", "))


def _point_in_time_rating_sql(kind: str) -> str:
    return f"""(SELECT {RATING} FROM behavior_log b
        WHERE b.user_id = s.user_id AND b.{kind}_id = a.{kind}_id
          AND b.time_stamp < s.time_stamp)"""


POINT_IN_TIME_RATINGS = f"""
SELECT user_id, adgroup_id, time_stamp,
       {_point_in_time_rating_sql("cate")} AS cate_rating, {_point_in_time_rating_sql("brand")} AS brand_rating
FROM (SELECT DISTINCT user_id, adgroup_id, time_stamp FROM raw_sample) s
JOIN ad_feature a USING (adgroup_id)
WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
"""

POINT_IN_TIME_PRICES = f"""
WITH {PRICE_WRITES}
SELECT s.user_id, s.adgroup_id, s.time_stamp, s.clk, w.write_id, coalesce(w.price, a.price) AS price
FROM (SELECT *, row_number() OVER () AS row_id FROM raw_sample) s
LEFT JOIN ad_feature a ON a.adgroup_id = s.adgroup_id
LEFT JOIN price_writes w ON w.adgroup_id = s.adgroup_id AND w.time_stamp <= s.time_stamp
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY w.time_stamp DESC, w.write_id DESC) = 1
"""

FEATURE_DISTRIBUTIONS = f"""
WITH {SAMPLES},
populations AS (
    SELECT data_split AS population, price::DOUBLE AS price, {_NUMERIC_COLUMNS} FROM samples
    UNION ALL
    SELECT 'serve', price, {_NUMERIC_COLUMNS}
    FROM recall_sets JOIN ad_feature USING (adgroup_id) JOIN user_profile USING (user_id)),
filled AS (
    SELECT population, feature, coalesce(isfinite(raw), false) AS usable,
           CASE WHEN usable THEN raw ELSE -1 END AS x
    FROM populations UNPIVOT INCLUDE NULLS (raw FOR feature IN (price, {_NUMERIC_COLUMNS})))
SELECT population, feature, count(*) AS n_rows, count(*) FILTER (NOT usable) AS n_imputed,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM filled GROUP BY ALL
"""
