"""DuckDB reference SQL for the ad performance queries."""

AD_TOTALS = """
SELECT ad_id, count(clicked) AS total_views, coalesce(sum(clicked), 0)::BIGINT AS total_clicks
FROM ad_clicks WHERE ad_id IS NOT NULL GROUP BY ad_id
"""

CTR_PERCENT = "total_clicks / nullif(total_views, 0) * 100"

ADS_MIN_VIEWS = f"""
SELECT *, total_clicks / total_views AS ctr FROM ({AD_TOTALS}) WHERE total_views >= 10
"""

AD_KPIS = f"""
SELECT *, coalesce({CTR_PERCENT}, 0) AS avg_ctr
FROM (SELECT coalesce(sum(total_views), 0)::BIGINT AS total_views,
             coalesce(sum(total_clicks), 0)::BIGINT AS total_clicks
      FROM ({ADS_MIN_VIEWS}))
"""

CLICK_SPLIT = f"""
WITH totals AS ({AD_KPIS})
SELECT outcome, impressions, impressions / nullif(total_views, 0) AS share
FROM (SELECT 'clicked' AS outcome, total_clicks AS impressions, total_views FROM totals
      UNION ALL
      SELECT 'not_clicked', total_views - total_clicks, total_views FROM totals)
"""

AD_FILTER_COVERAGE = f"""
SELECT count(*) FILTER (total_views >= 10) AS kept_ads, count(*) AS all_ads,
       floor(avg(total_views))::BIGINT AS max_threshold
FROM ({AD_TOTALS})
"""

CTR_HISTOGRAM = f"""
SELECT bin, bin / 50 AS ctr_from, (bin + 1) / 50 AS ctr_to, count(*) AS num_ads
FROM (SELECT greatest(0, least(49, 50 * total_clicks // total_views))::INT AS bin
      FROM ({ADS_MIN_VIEWS}))
GROUP BY bin
"""

TOP_ADS = f"""
SELECT row_number() OVER (ORDER BY total_clicks DESC, ad_id)::INT AS place, *
FROM ({ADS_MIN_VIEWS}) QUALIFY place <= 10
"""

BEST_AD = f"SELECT * FROM ({ADS_MIN_VIEWS}) ORDER BY ctr DESC, ad_id LIMIT 1"

AD_THRESHOLD_SWEEP = f"""
WITH ads AS ({AD_TOTALS}),
settings AS (
    SELECT unnest(generate_series(0, max_threshold, 10)) AS min_views FROM ({AD_FILTER_COVERAGE})
)
SELECT *, coalesce({CTR_PERCENT}, 0) AS avg_ctr
FROM (SELECT min_views, count(*) AS kept_ads, sum(total_views)::BIGINT AS total_views,
             sum(total_clicks)::BIGINT AS total_clicks
      FROM settings JOIN ads ON total_views >= min_views GROUP BY min_views)
"""

MERGE_DAILY_AD_STATS = f"""
WITH days AS (
    SELECT ad_id, make_timestamp(epoch_us(arrived_at))::DATE AS day
    FROM ad_clicks WHERE ad_id IS NOT NULL
),
actions AS (
    SELECT ad_id, CASE (SELECT max(day) FROM days)
                  WHEN min(day) THEN 'inserted' WHEN max(day) THEN 'updated' ELSE 'kept'
                  END AS merge_action
    FROM days GROUP BY ad_id
)
SELECT ad_id, total_views, total_clicks, {CTR_PERCENT} AS ctr, merge_action
FROM ({AD_TOTALS}) JOIN actions USING (ad_id)
"""
