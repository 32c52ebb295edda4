"""DuckDB SQL queries on raw JSON Lines reviews."""

from cohortwise.plans.reviews_sql import (
    lenient_number_sql,
    strict_int_sql,
    strict_number_sql,
)

# DuckDB accepts NaN, Infinity and trailing commas, so reject them outside string literals.
_OBJECTS = r"""
SELECT line_id, line FROM review_lines
WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'),
                             '(?i)nan|inf|,\s*[\]}]')
"""

_MEMBERS = f"""
WITH objects AS MATERIALIZED ({_OBJECTS})
SELECT line_id, key AS name, value ->> '$' AS content,
       CASE type WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                 WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
FROM objects, LATERAL json_each(line)
QUALIFY id = max(id) OVER (PARTITION BY line_id, key)
"""

JSONL_INFER_SCHEMA = f"""
SELECT name AS field_name, count(*) FILTER (kind = 'null') AS null_count,
       count(*) FILTER (kind = 'number') AS number_count,
       count(*) FILTER (kind = 'string') AS string_count,
       count(*) FILTER (kind = 'boolean') AS boolean_count,
       count(*) FILTER (kind = 'array') AS array_count,
       count(*) FILTER (kind = 'object') AS object_count,
       (SELECT count(*) FROM ({_OBJECTS})) - count(*) AS absent_count,
       CASE count(DISTINCT nullif(kind, 'null'))
       WHEN 1 THEN min(nullif(kind, 'null')) ELSE 'string' END AS inferred_kind
FROM ({_MEMBERS}) GROUP BY name
"""

JSONL_SCAN_REVIEWS = f"""
WITH readings AS (
    SELECT line_id, name, if(kind = 'string', content, NULL) AS string,
           if(kind = 'boolean', content = 'true', NULL) AS truth,
           if(kind = 'number', try_cast(content AS DOUBLE), NULL) AS number,
           if(number = trunc(number), try_cast(content AS BIGINT), NULL) AS whole,
           if(number >= 0, number, {strict_number_sql("string")}) AS amount,
           if(whole >= 0, try_cast(whole AS INT), {strict_int_sql("string")}) AS tally
    FROM ({_MEMBERS})
)
SELECT line_id, min(string) FILTER (name = 'user_id') AS user_id,
       min(string) FILTER (name = 'parent_asin') AS parent_asin,
       min(string) FILTER (name = 'text') AS text,
       min(string) FILTER (name = 'title') AS title,
       min(number) FILTER (name = 'rating') AS rating,
       min(truth) FILTER (name = 'verified_purchase') AS verified_purchase,
       min(whole) FILTER (name = 'helpful_vote') AS helpful_vote,
       min(amount) FILTER (name = 'price') AS price,
       min(tally) FILTER (name = 'rating_number') AS rating_number,
       min(amount) FILTER (name = 'average_rating') AS average_rating,
       min(string) FILTER (name = 'main_category') AS main_category,
       min(whole) FILTER (name = 'timestamp') AS timestamp_ms
FROM ({_OBJECTS}) LEFT JOIN readings USING (line_id) GROUP BY line_id
"""

# The output of repair_jsonl, excluding the serialized record, whose formatting is unspecified.
PRICE_OUTCOMES = f"""
SELECT line_id, CASE WHEN kind IS NULL THEN 'absent' WHEN price IS NULL THEN 'error'
                     WHEN kind IN ('number', 'boolean') THEN 'number' ELSE 'cleaned' END AS outcome,
       price
FROM ({_OBJECTS})
LEFT JOIN (SELECT line_id, kind,
                  CASE kind WHEN 'number' THEN content::DOUBLE
                            WHEN 'boolean' THEN (content = 'true')::DOUBLE
                            ELSE {lenient_number_sql("content")} END AS price
           FROM ({_MEMBERS}) WHERE name = 'price') USING (line_id)
"""

REPAIR_COUNTS = """
count(*) AS total_lines, count(outcome) AS written_lines,
count(*) FILTER (outcome = 'cleaned') AS cleaned_count,
count(*) FILTER (outcome = 'error' OR outcome IS NULL) AS error_count
"""

PRICE_REPAIR_AUDIT = f"""
SELECT {REPAIR_COUNTS} FROM review_lines LEFT JOIN ({PRICE_OUTCOMES}) USING (line_id)
"""
