"""DuckDB reference queries for the click quality jobs."""

from adfunnel.plans.shared_sql import HAS_SERVING_VECTOR, LOGIT, SERVING_VECTOR

_SCORED_CTE = f"""scored AS (
    SELECT user_id, adgroup_id, time_stamp, pid, clk, {SERVING_VECTOR} AS features, {LOGIT} AS z
    FROM raw_sample JOIN ad_feature USING (adgroup_id) JOIN user_profile USING (user_id)
    WHERE {HAS_SERVING_VECTOR}),
test_rows AS (FROM scored WHERE time_stamp > 1494604786 AND clk IN (0, 1))"""


def _mid_rank(partition_key: str) -> str:
    return f"""rank() OVER (PARTITION BY {partition_key} ORDER BY z)
        + (count(*) OVER (PARTITION BY {partition_key}, z) - 1) / 2"""


# AUC computed from the Mann-Whitney U statistic.
_COUNTS_AND_AUC = """count(clk) AS n_rows, count(*) FILTER (clk = 1) AS n_clicks,
    (sum(mid_rank * clk) - n_clicks * (n_clicks + 1) / 2)
        / nullif(n_clicks * (n_rows - n_clicks), 0) AS auc"""

CLICK_PROBABILITIES = f"""
WITH {_SCORED_CTE}
SELECT user_id, adgroup_id, time_stamp, pid, clk, 1 / (1 + exp(-z)) AS probability FROM scored
"""

MODEL_METRICS = f"""
WITH {_SCORED_CTE},
logits AS (
    SELECT model_id, clk, intercept + list_inner_product(weights, features) AS z
    FROM test_rows, ctr_models)
SELECT model_id, {_COUNTS_AND_AUC},
       avg(greatest(z, 0) + ln(1 + exp(-abs(z))) - clk * z) AS log_loss,
       avg(1 / (1 + exp(-z))) AS mean_probability
FROM ctr_models
LEFT JOIN (SELECT *, {_mid_rank("model_id")} AS mid_rank FROM logits) USING (model_id)
GROUP BY model_id
"""

USER_AUC = f"""
WITH {_SCORED_CTE}
SELECT user_id, {_COUNTS_AND_AUC}
FROM (SELECT *, {_mid_rank("user_id")} AS mid_rank FROM test_rows) GROUP BY user_id
"""

CALIBRATION = f"""
WITH {_SCORED_CTE}
SELECT pid, least(floor(100 * p), 99)::INT AS band, count(*) AS n_rows,
       count(*) FILTER (clk = 1) AS n_clicks, avg(p) AS mean_probability, avg(clk) AS observed_ctr
FROM (SELECT *, 1 / (1 + exp(-z)) AS p FROM test_rows) GROUP BY ALL
"""
