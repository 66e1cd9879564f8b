"""DuckDB reference queries for the feature store jobs."""

from adfunnel.plans.shared_sql import (
    KEYED_WRITES,
    DISTINCT_CANDIDATES,
    PRICE_WRITES,
    PROFILE_COLUMNS,
)

_PROFILE_FIELDS = PROFILE_COLUMNS.split(", ")

_NUMERIC_FIELDS_CTE = """numbers AS (
    SELECT write_id, map(list(name), list(number)) AS numbers
    FROM write_fields GROUP BY write_id)"""

# All columns of the loaded stores except ``doc``, whose JSON formatting is unspecified.
FIRST_DOCUMENT_VALUES = f"""
WITH {KEYED_WRITES}, {_NUMERIC_FIELDS_CTE},
offers AS (
    SELECT 'ad_features' AS store_name, adgroup_id AS entity_id, NULL::BIGINT AS write_id,
           NULL::BIGINT AS time_stamp, [CASE WHEN isfinite(price) THEN price END] AS doc_values
    FROM ad_feature
    UNION ALL
    SELECT 'user_features', user_id, NULL, NULL, [{PROFILE_COLUMNS}]::FLOAT[] FROM user_profile
    UNION ALL
    SELECT store_name, entity_id, write_id, time_stamp,
           [numbers[field]::FLOAT FOR field IN
               CASE store_name WHEN 'ad_features' THEN ['price'] ELSE {_PROFILE_FIELDS} END]
    FROM keyed_writes LEFT JOIN numbers USING (write_id))
SELECT store_name, entity_id, write_id, doc_values FROM offers
QUALIFY row_number() OVER (
    PARTITION BY store_name, entity_id ORDER BY time_stamp NULLS FIRST, write_id) = 1
"""

_IS_LATEST = """row_number() OVER (
    PARTITION BY store_name, entity_id ORDER BY time_stamp DESC, write_id DESC) = 1"""

LATEST_DOCUMENTS = f"""
WITH {KEYED_WRITES}
SELECT store_name, entity_id, write_id, time_stamp, doc FROM keyed_writes QUALIFY {_IS_LATEST}
"""

MERGED_DOCUMENTS = f"""
WITH {KEYED_WRITES}, {_NUMERIC_FIELDS_CTE},
documents AS (
    SELECT store_name, entity_id, coalesce(numbers, map()) AS numbers
    FROM keyed_writes LEFT JOIN numbers USING (write_id)
    WHERE body IS NOT NULL QUALIFY {_IS_LATEST}),
records AS (
    SELECT user_id, adgroup_id, map_concat(u.numbers, a.numbers) AS merged
    FROM {DISTINCT_CANDIDATES}
    JOIN documents u ON u.store_name = 'user_features' AND u.entity_id = user_id
    JOIN documents a ON a.store_name = 'ad_features' AND a.entity_id = adgroup_id)
SELECT user_id, adgroup_id,
       coalesce(merged['price'], -1) AS price,
       {", ".join(f"coalesce(merged['{name}'], -1) AS {name}" for name in _PROFILE_FIELDS)}
FROM records
"""

STALE_PRICES = f"""
WITH {PRICE_WRITES},
latest AS (
    SELECT adgroup_id, price AS latest_price, time_stamp AS latest_time,
           count(*) OVER (PARTITION BY adgroup_id) AS n_writes
    FROM price_writes
    QUALIFY row_number() OVER (PARTITION BY adgroup_id ORDER BY time_stamp DESC, write_id DESC) = 1)
SELECT adgroup_id, CASE WHEN isfinite(price) THEN price END AS stored_price,
       latest_price, latest_time, n_writes,
       (SELECT count(*) FROM recall_sets r WHERE r.adgroup_id = a.adgroup_id) AS n_users
FROM ad_feature a JOIN latest USING (adgroup_id)
WHERE stored_price IS DISTINCT FROM latest_price
"""
