"""DuckDB SQL fragments shared by the reference queries.

The queries are deliberately naive and hardcode their constants instead of importing them,
so they validate the jobs independently. They are never run on Spark.
"""

ACTION_COUNTS = """
    nullif(count(*) FILTER (btag = 'pv'), 0) AS pv,
    nullif(count(*) FILTER (btag = 'fav'), 0) AS fav,
    nullif(count(*) FILTER (btag = 'cart'), 0) AS cart,
    nullif(count(*) FILTER (btag = 'buy'), 0) AS buy"""

EXACT_RATING = """(
    0.2 * least(count(*) FILTER (btag = 'pv'), 20)
    + 0.4 * least(count(*) FILTER (btag = 'fav'), 20)
    + 0.6 * least(count(*) FILTER (btag = 'cart'), 20)
    + least(count(*) FILTER (btag = 'buy'), 20))"""

RATING = f"{EXACT_RATING}::DOUBLE"

DISTINCT_CANDIDATES = "(SELECT DISTINCT * FROM recall_sets)"

PROFILE_COLUMNS = (
    "cms_segid, cms_group_id, final_gender_code, age_level, pvalue_level, shopping_level,"
    " occupation, new_user_class_level"
)

PROFILE_IS_COMPLETE = """(
    cms_segid IS NOT NULL AND cms_group_id IS NOT NULL AND final_gender_code IS NOT NULL
    AND age_level IS NOT NULL AND shopping_level IS NOT NULL AND occupation IS NOT NULL)"""

SAMPLES = f"""samples AS (
    SELECT *, CASE WHEN time_stamp <= 1494604786 THEN 'train' ELSE 'test' END AS data_split
    FROM raw_sample JOIN ad_feature USING (adgroup_id) JOIN user_profile USING (user_id)
    WHERE time_stamp IS NOT NULL AND pid IS NOT NULL AND clk IN (0, 1) AND isfinite(price)
      AND {PROFILE_IS_COMPLETE})"""

HAS_KNOWN_LEVELS = """(
    coalesce(pvalue_level, -1) IN (-1, 2, 1, 3)
    AND coalesce(new_user_class_level, -1) IN (-1, 2, 3, 4, 1))"""

HAS_SERVING_VECTOR = f"(pid IN ('430548_1007', '430549_1007') AND {HAS_KNOWN_LEVELS})"

SERVING_VECTOR = """list_concat(
    [(pid = label)::DOUBLE FOR label IN ['430548_1007', '430549_1007']],
    [CASE WHEN isfinite(price) THEN price::DOUBLE ELSE -1 END],
    [coalesce(number, -1)::DOUBLE FOR number IN
        [cms_segid, cms_group_id, final_gender_code, age_level, shopping_level, occupation]],
    [(coalesce(pvalue_level, -1) = label)::DOUBLE FOR label IN [-1, 2, 1, 3]],
    [(coalesce(new_user_class_level, -1) = label)::DOUBLE FOR label IN [-1, 2, 3, 4, 1]])"""

LOGIT = f"""(
    (SELECT arg_max(intercept, model_id) FROM ctr_models)
    + list_inner_product((SELECT arg_max(weights, model_id) FROM ctr_models), {SERVING_VECTOR}))"""

KEYED_WRITES = """keyed_writes AS (
    SELECT DISTINCT
           CASE WHEN adgroup_id IS NOT NULL THEN 'ad_features' ELSE 'user_features' END
               AS store_name,
           coalesce(adgroup_id, user_id) AS entity_id, write_id, time_stamp, doc,
           CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END
               AS body
    FROM feature_writes WHERE coalesce(adgroup_id, user_id) IS NOT NULL),
write_fields AS (
    SELECT write_id, field.key AS name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field.value::DOUBLE END
               AS number
    FROM keyed_writes, json_each(body) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY write_id, field.key))"""

PRICE_WRITES = f"""{KEYED_WRITES},
price_writes AS (
    SELECT entity_id AS adgroup_id, write_id, time_stamp, number::FLOAT AS price
    FROM keyed_writes JOIN write_fields USING (write_id)
    WHERE store_name = 'ad_features' AND name = 'price' AND number IS NOT NULL)"""

SPLIT_LINES = """split_lines AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\\1')
               FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM landing_lines),
data_lines AS (SELECT * FROM split_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"""


def integer_field(position: int, sql_type: str = "BIGINT") -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN {field} SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST({field} AS {sql_type}) END"


def ratings(kind: str) -> str:
    return f"""{kind}_ratings AS (
    SELECT user_id, {kind}_id, {EXACT_RATING} AS rating FROM behavior_log
    WHERE user_id IS NOT NULL AND {kind}_id IS NOT NULL GROUP BY user_id, {kind}_id)"""


def ranked_items(kind: str, predicate: str = "true") -> str:
    """Build a CTE that scores and ranks items (alias ``f``) matching ``predicate`` per user."""
    return f"""ranked_{kind} AS (
    SELECT user_id, {kind}_id, list_inner_product({kind}_vec::DOUBLE[], vec::DOUBLE[]) AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, {kind}_id)::INT
               AS {kind}_rank
    FROM user_factors u, {kind}_factors f WHERE {kind}_vec IS NOT NULL AND {predicate})"""
