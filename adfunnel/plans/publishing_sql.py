"""DuckDB reference query for the control totals of the published tables."""

from adfunnel.plans.ingest_sql import TYPED_BEHAVIOR, TYPED_IMPRESSIONS

_DAY = "time_stamp // 86400 - (time_stamp % 86400 < 0)::BIGINT"

CONTROL_TOTALS = f"""
WITH actions AS (FROM behavior_log UNION ALL BY NAME FROM ({TYPED_BEHAVIOR})),
impressions AS (FROM raw_sample UNION ALL BY NAME FROM ({TYPED_IMPRESSIONS})),
published AS (
    SELECT 'behavior_log' AS table_name, {_DAY} AS day_no, user_id, (btag = 'buy')::BIGINT AS hits
    FROM actions
    UNION ALL
    SELECT 'raw_sample', {_DAY}, user_id, (clk = 1)::BIGINT FROM impressions
    UNION ALL
    SELECT 'cate_count', NULL, user_id, count(*) FILTER (btag = 'buy')
    FROM actions GROUP BY user_id, cate_id
    UNION ALL
    SELECT 'brand_count', NULL, user_id, count(*) FILTER (btag = 'buy')
    FROM actions GROUP BY user_id, brand_id)
SELECT table_name, day_no, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       coalesce(sum(hits), 0)::BIGINT AS n_hits
FROM published GROUP BY table_name, day_no
"""
