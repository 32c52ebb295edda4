"""DuckDB reference SQL for the queries on raw CSV landing files."""

from cohortwise.plans.ads_sql import CTR_PERCENT

_HEADERS = """
SELECT file_name, min(line_id) AS header_id, string_split(arg_min(line, line_id), ',') AS header
FROM ad_csv_lines GROUP BY file_name
"""

_DATA_LINES = f"""
SELECT line_id, file_name, header, string_split(line, ',') AS fields,
       len(fields) <> len(header) AS ragged,
       fields[list_position(header, 'display_id')] AS display_text,
       fields[list_position(header, 'ad_id')] AS ad_text,
       fields[list_position(header, 'clicked')] AS clicked_text,
       fields[list_position(header, 'uuid')] AS uuid_text
FROM ad_csv_lines JOIN ({_HEADERS}) USING (file_name) WHERE line_id > header_id
"""

_ID = "'[0-9]{0,18}'"

LANDING_FILE_CHECK = f"""
WITH files AS (
    SELECT file_name, header,
           CASE WHEN file_name LIKE 'clicks%' THEN 'clicks'
                WHEN file_name LIKE 'events%' THEN 'events' ELSE 'other' END AS feed,
           CASE feed WHEN 'clicks' THEN ['display_id', 'ad_id', 'clicked']
                     WHEN 'events' THEN ['display_id', 'uuid'] ELSE [] END AS needed
    FROM ({_HEADERS})
),
counts AS (
    SELECT file_name, count(*) AS total, count(*) FILTER (ragged) AS uneven
    FROM ({_DATA_LINES}) GROUP BY file_name
)
SELECT *, feed <> 'other' AND missing_columns = '' AS usable
FROM (SELECT file_name, feed,
             coalesce(array_to_string([c FOR c IN needed IF c NOT IN header], ','), '')
             AS missing_columns,
             coalesce(total, 0) AS data_lines, coalesce(uneven, 0) AS ragged_lines
      FROM files LEFT JOIN counts USING (file_name))
"""

CSV_SCAN_CLICKS = f"""
SELECT line_id, file_name,
       CASE WHEN NOT list_has_all(header, ['display_id', 'ad_id', 'clicked']) THEN 'missing_column'
            WHEN ragged THEN 'field_count'
            WHEN regexp_full_match(display_text, {_ID}) AND regexp_full_match(ad_text, {_ID})
                 AND clicked_text IN ('', '0', '1') THEN 'ok'
            ELSE 'bad_value' END AS status,
       CASE status WHEN 'ok' THEN try_cast(display_text AS BIGINT) END AS display_id,
       CASE status WHEN 'ok' THEN try_cast(ad_text AS BIGINT) END AS ad_id,
       CASE status WHEN 'ok' THEN try_cast(clicked_text AS INT) END AS clicked
FROM ({_DATA_LINES}) WHERE file_name LIKE 'clicks%'
"""

CSV_SCAN_DISPLAYS = f"""
SELECT line_id, file_name,
       CASE WHEN NOT list_has_all(header, ['display_id', 'uuid']) THEN 'missing_column'
            WHEN ragged THEN 'field_count'
            WHEN regexp_full_match(display_text, {_ID}) THEN 'ok'
            ELSE 'bad_value' END AS status,
       CASE status WHEN 'ok' THEN try_cast(display_text AS BIGINT) END AS display_id,
       CASE status WHEN 'ok' THEN nullif(uuid_text, '') END AS uuid
FROM ({_DATA_LINES}) WHERE file_name LIKE 'events%'
"""

CSV_SCAN_HEAD = f"""
SELECT line_id, display_id, ad_id, clicked
FROM ({CSV_SCAN_CLICKS}) WHERE status = 'ok' ORDER BY line_id LIMIT 100000
"""

CSV_INFER_SCHEMA = rf"""
WITH names AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_position,
           unnest(header) AS column_name
    FROM ({_HEADERS})
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS cell
    FROM ({_DATA_LINES}) WHERE NOT ragged
)
SELECT file_name, names.column_position, column_name, count(cell) AS filled_values,
       CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM names LEFT JOIN (FROM cells WHERE cell <> '') USING (file_name, column_position)
GROUP BY ALL
"""

DAILY_AD_STATS = f"""
SELECT *, {CTR_PERCENT} AS ctr
FROM (SELECT try_cast(ad_text AS BIGINT) AS ad_id,
             count(*) FILTER (clicked_text <> '') AS total_views,
             count(*) FILTER (clicked_text = '1') AS total_clicks
      FROM ({_DATA_LINES})
      WHERE file_name LIKE 'clicks%' AND NOT ragged AND clicked_text IN ('', '0', '1')
            AND regexp_full_match(ad_text, {_ID}) AND ad_text <> ''
      GROUP BY ALL)
"""
