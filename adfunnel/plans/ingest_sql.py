"""DuckDB reference queries for the ingest jobs."""

from adfunnel.plans.shared_sql import PROFILE_COLUMNS, SPLIT_LINES, integer_field

_BEHAVIOR_SCHEMA = (
    "user_id BIGINT, time_stamp BIGINT, btag TEXT, cate_id BIGINT, brand_id BIGINT"
)
_IMPRESSION_SCHEMA = "user_id BIGINT, time_stamp BIGINT, adgroup_id BIGINT, pid TEXT, nonclk INT, clk INT"
_AD_SCHEMA = (
    "adgroup_id BIGINT, cate_id BIGINT, campaign_id BIGINT, customer_id BIGINT, brand_id BIGINT,"
    " price FLOAT"
)
_PROFILE_SCHEMA = f"user_id BIGINT, {PROFILE_COLUMNS.replace(',', ' INT,')} INT"


def _cast_field(position: int, sql_type: str) -> str:
    field = f"fields[{position}]"
    if sql_type == "TEXT":
        return f"nullif({field}, '')"
    if sql_type == "FLOAT":
        float_pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
        return f"""CASE WHEN {field} SIMILAR TO '{float_pattern}'
            AND isfinite(TRY_CAST({field} AS FLOAT)) THEN TRY_CAST({field} AS FLOAT) END"""
    return integer_field(position, sql_type)


def _values(schema: str) -> dict[str, str]:
    columns = [column.split() for column in schema.split(", ")]
    return {
        name: _cast_field(i, sql_type)
        for i, (name, sql_type) in enumerate(columns, start=1)
    }


def _typed_lines(table: str, schema: str, extra_columns: str = "") -> str:
    cast_exprs = _values(schema)
    cast_failure_checks = [
        f"coalesce(fields[{i}] NOT IN ('', 'NULL') AND {name} IS NULL, false)"
        for i, name in enumerate(cast_exprs, start=1)
    ]
    return f"""
WITH {SPLIT_LINES}
SELECT {extra_columns} {", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())},
       len(fields) <> {len(cast_exprs)} OR {" OR ".join(cast_failure_checks)} AS damaged
FROM data_lines WHERE file_name = '{table}.csv'
"""


TYPED_BEHAVIOR = _typed_lines("behavior_log", _BEHAVIOR_SCHEMA)
TYPED_IMPRESSIONS = _typed_lines("raw_sample", _IMPRESSION_SCHEMA)
TYPED_ADS = _typed_lines("ad_feature", _AD_SCHEMA)
TYPED_PROFILES = _typed_lines("user_profile", _PROFILE_SCHEMA)

ADS_WITH_PLACEHOLDERS = f"""
WITH {SPLIT_LINES},
replaced AS (
    SELECT len([field FOR field IN fields[1:6] IF field = 'NULL'])::INT AS n_replaced,
           [CASE WHEN field = 'NULL' THEN '-1' ELSE field END FOR field IN fields] AS fields
    FROM data_lines WHERE file_name = 'ad_feature.csv')
SELECT {", ".join(f"{value} AS {name}" for name, value in _values(_AD_SCHEMA).items())}, n_replaced
FROM replaced
"""

FILE_AUDIT = f"""
WITH {SPLIT_LINES},
compared AS (
    SELECT delivery_id, file_name, l.line_text, len(l.fields) AS width,
           h.line_text AS header, len(h.fields)::INT AS header_fields,
           l.line_no <> 1 AND trim(l.line_text, ' ') = '' AS is_blank,
           l.line_no <> 1 AND trim(l.line_text, ' ') <> '' AS is_data
    FROM split_lines l
    LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) h USING (delivery_id, file_name))
SELECT delivery_id, file_name, header_fields,
       count(*) FILTER (is_data) AS n_lines,
       count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (is_data AND width < header_fields) AS n_short,
       count(*) FILTER (is_data AND width > header_fields) AS n_long,
       count(*) FILTER (is_data AND line_text = header) AS n_header_again,
       n_lines - count(DISTINCT line_text) FILTER (is_data) AS n_repeated
FROM compared GROUP BY delivery_id, file_name, header_fields
"""

MERGED_CATALOGUE = f"""
WITH winners AS (
    SELECT * EXCLUDE (line_no, damaged)
    FROM ({_typed_lines("ad_feature", _AD_SCHEMA, "delivery_id, line_no,")})
    WHERE adgroup_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY adgroup_id ORDER BY delivery_id DESC, line_no DESC) = 1),
same AS (SELECT * EXCLUDE (delivery_id) FROM winners INTERSECT SELECT * FROM ad_feature)
SELECT *, NULL::BIGINT AS delivery_id, 'unchanged' AS outcome
FROM ad_feature WHERE adgroup_id NOT IN (SELECT adgroup_id FROM winners)
UNION ALL BY NAME
SELECT *, CASE WHEN adgroup_id IN (SELECT adgroup_id FROM same) THEN 'unchanged'
               WHEN adgroup_id IN (SELECT adgroup_id FROM ad_feature) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM winners
"""

EXPORTED_DOCUMENTS = f"""
WITH {SPLIT_LINES},
records AS (
    SELECT left(file_name, -4) AS collection_name, h.fields AS field_names,
           [nullif(d.fields[i], '') FOR i IN generate_series(1, len(h.fields))] AS field_values
    FROM data_lines d JOIN split_lines h USING (delivery_id, file_name)
    WHERE h.line_no = 1 AND NOT list_contains(h.fields, '')
      AND list_unique(h.fields) = len(h.fields))
SELECT *, to_json(map(field_names, field_values))::TEXT AS doc FROM records
"""


def _cells(
    table: str, row_key: str, family: str, timestamp: str, qualifiers: str
) -> str:
    cast_targets = dict.fromkeys(["btag", "pid"], "TEXT AS text_value")
    cast_targets["price"] = "FLOAT AS float_value"
    return " UNION ALL BY NAME ".join(f"""
        SELECT '{table}' AS table_name, {row_key} AS row_key, '{family}' AS family,
               '{name}' AS qualifier, {timestamp}::BIGINT AS time_stamp,
               max({name})::{cast_targets.get(name, "BIGINT AS int_value")}
        FROM {table} WHERE {row_key} IS NOT NULL AND {timestamp} IS NOT NULL AND {name} IS NOT NULL
        GROUP BY ALL""" for name in qualifiers.split(", "))


FAMILY_CELLS = f"""
SELECT table_name, row_key, family, qualifier,
       row_number() OVER (PARTITION BY table_name, row_key, qualifier ORDER BY time_stamp DESC)::INT
           AS version_no,
       time_stamp, int_value, float_value, text_value
FROM ({_cells("raw_sample", "user_id", "click_info", "time_stamp", "adgroup_id, pid, nonclk, clk")}
    UNION ALL BY NAME
    {_cells("behavior_log", "user_id", "behavior_info", "time_stamp", "btag, cate_id, brand_id")}
    UNION ALL BY NAME
    {_cells("ad_feature", "adgroup_id", "base_info", "0", ", ".join(list(_values(_AD_SCHEMA))[1:]))}
    UNION ALL BY NAME
    {_cells("user_profile", "user_id", "base_info", "0", PROFILE_COLUMNS)})
QUALIFY version_no <= 3
"""
