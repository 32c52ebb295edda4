"""DuckDB SQL queries for user features and reports on stored segments."""

FEATURES_BY_DISPLAY = """
WITH seen AS (SELECT uuid, count(*) AS total_ads_seen FROM ad_displays GROUP BY uuid),
clickers AS (
    SELECT uuid, count(*) AS clicks
    FROM ad_displays JOIN ad_clicks USING (display_id) WHERE clicked = 1 GROUP BY uuid
)
SELECT uuid, total_ads_seen, coalesce(clicks, 0) AS total_clicks,
       total_clicks / total_ads_seen AS click_through_rate
FROM seen LEFT JOIN clickers USING (uuid)
"""

FEATURES_BY_IMPRESSION = """
SELECT uuid, count(ad_id) AS total_ads_seen, sum(clicked)::BIGINT AS total_clicks,
       total_clicks / (total_ads_seen + 1e-6) AS click_through_rate
FROM ad_displays JOIN ad_clicks USING (display_id) GROUP BY uuid
"""

ATTACH_SEGMENTS = (
    f"SELECT * FROM ({FEATURES_BY_DISPLAY}) JOIN prior_segments USING (uuid)"
)

SEGMENT_SUMMARY = f"""
SELECT prediction, count(*) AS num_users, avg(total_ads_seen) AS avg_ads_seen,
       avg(total_clicks) AS avg_clicks, avg(click_through_rate) AS avg_ctr
FROM ({ATTACH_SEGMENTS}) GROUP BY prediction
"""

SEGMENT_KPIS = f"""
SELECT count(*) AS total_users, count(DISTINCT [prediction]) AS num_segments,
       sum(total_clicks) / sum(total_ads_seen) AS global_ctr
FROM ({ATTACH_SEGMENTS})
"""

SEGMENT_SHARE = f"""
SELECT prediction, num_users, num_users / sum(num_users) OVER () AS user_share
FROM ({SEGMENT_SUMMARY})
"""


def _min_max_scale_sql(metric: str) -> str:
    min_expr = f"min({metric}) OVER ()"
    max_expr = f"max({metric}) OVER ()"
    return f"({metric} - {min_expr}) / nullif({max_expr} - {min_expr}, 0)"


SEGMENT_RADAR = f"""
SELECT prediction, {_min_max_scale_sql("avg_ads_seen")} AS ads_seen_norm,
       {_min_max_scale_sql("avg_clicks")} AS clicks_norm, {_min_max_scale_sql("avg_ctr")} AS ctr_norm,
       {_min_max_scale_sql("num_users")} AS users_norm
FROM ({SEGMENT_SUMMARY})
"""

SEGMENT_METRICS_LONG = f"""
SELECT prediction, unnest(['avg_ads_seen', 'avg_clicks']) AS metric,
       unnest([avg_ads_seen, avg_clicks]) AS metric_value
FROM ({SEGMENT_SUMMARY})
"""

SEGMENT_CTR_RANKING = f"""
SELECT *, place = 1 AS is_best, place = count(*) OVER () AS is_worst
FROM (SELECT row_number() OVER (ORDER BY avg_ctr DESC, prediction NULLS LAST)::INT AS place,
             prediction, avg_ctr, avg_ads_seen
      FROM ({SEGMENT_SUMMARY}))
"""

BEST_SEGMENT_AUDIENCE = f"""
SELECT * FROM ({ATTACH_SEGMENTS})
WHERE prediction = (SELECT prediction FROM ({SEGMENT_CTR_RANKING})
                    WHERE prediction IS NOT NULL ORDER BY place LIMIT 1)
"""

TOP_ADS_PER_SEGMENT = """
SELECT prediction,
       row_number() OVER (PARTITION BY prediction ORDER BY total_clicks DESC, ad_id)::INT AS place,
       ad_id, total_views, total_clicks, total_clicks / total_views AS ctr
FROM (SELECT prediction, ad_id, count(clicked) AS total_views, sum(clicked)::BIGINT AS total_clicks
      FROM ad_clicks JOIN ad_displays USING (display_id) JOIN prior_segments USING (uuid)
      WHERE prediction IS NOT NULL AND ad_id IS NOT NULL
      GROUP BY ALL HAVING total_views >= 10)
QUALIFY place <= 10
"""

SEGMENT_TARGETING_BACKTEST = """
WITH pairs AS (
    SELECT display_id, ad_id, clicked, prediction,
           floor(epoch(ad_clicks.arrived_at) / 86400)
               = (SELECT floor(epoch(max(arrived_at)) / 86400) FROM ad_clicks) AS is_test
    FROM ad_clicks JOIN ad_displays USING (display_id) JOIN prior_segments USING (uuid)
    WHERE ad_id IS NOT NULL AND clicked IS NOT NULL AND prediction IS NOT NULL
), overall AS (
    SELECT ad_id, sum(clicked) / count(*) AS overall_rate
    FROM pairs WHERE NOT is_test GROUP BY ALL HAVING count(*) >= 10
), own AS (
    SELECT ad_id, prediction, sum(clicked) / count(*) AS own_rate
    FROM pairs WHERE NOT is_test GROUP BY ALL HAVING count(*) >= 10
), rated AS (
    SELECT *, unnest(['overall', 'segment']) AS policy,
           unnest([overall_rate, coalesce(own_rate, overall_rate)]) AS rate
    FROM pairs LEFT JOIN overall USING (ad_id) LEFT JOIN own USING (ad_id, prediction) WHERE is_test
), judged AS (
    SELECT *, 1 = rank() OVER (PARTITION BY policy, display_id, prediction
                               ORDER BY rate DESC NULLS LAST, ad_id) AS picked
    FROM rated
)
SELECT prediction, policy, count(DISTINCT display_id) AS num_displays,
       count(*) FILTER (picked) AS total_views,
       (sum(clicked) FILTER (picked))::BIGINT AS total_clicks,
       total_clicks / total_views AS ctr, avg(clicked) AS baseline_ctr
FROM judged GROUP BY prediction, policy
"""
