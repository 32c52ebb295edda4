"""DuckDB reference SQL for the display and impression log queries."""

PREVIEW_DISPLAYS = """
SELECT row_number() OVER (ORDER BY arrived_at, display_id, uuid, event_at)::INT AS row_no,
       display_id, uuid, event_at, arrived_at
FROM ad_displays QUALIFY row_no <= 5
"""

USER_IMPRESSIONS = """
SELECT display_id, uuid, ad_id, clicked FROM ad_displays JOIN ad_clicks USING (display_id)
"""

ATTRIBUTE_CLICKS = (
    f"SELECT display_id, ad_id, uuid FROM ({USER_IMPRESSIONS}) WHERE clicked = 1"
)

AD_LOG_AUDIT = """
WITH shown AS (
    SELECT display_id, count(*) AS copies, count(DISTINCT uuid) AS users
    FROM ad_displays WHERE display_id IS NOT NULL GROUP BY display_id
)
SELECT (SELECT count(*) FROM ad_displays) AS display_rows,
       (SELECT count(*) FROM ad_displays WHERE display_id IS NULL) AS null_display_ids,
       (SELECT count(*) FROM ad_displays WHERE uuid IS NULL) AS null_users,
       (SELECT count(*) FROM shown WHERE copies > 1) AS repeated_displays,
       (SELECT count(*) FROM shown WHERE users > 1) AS contested_displays,
       (SELECT count(*) FROM shown ANTI JOIN ad_clicks USING (display_id)) AS empty_displays,
       (SELECT count(*) FROM ad_clicks) AS impression_rows,
       (SELECT count(*) FROM ad_clicks WHERE ad_id IS NULL) AS null_ads,
       (SELECT count(*) FROM ad_clicks WHERE clicked IS NULL OR clicked NOT IN (0, 1)) AS bad_flags,
       (SELECT count(*) FROM ad_clicks ANTI JOIN shown USING (display_id)) AS orphan_impressions,
       (SELECT count(*) FROM ad_clicks)
       - (SELECT count(*) FROM (SELECT DISTINCT display_id, ad_id FROM ad_clicks))
       AS surplus_impressions
"""

# Exact reference for the estimates from ad_reach_approx.
EXACT_AD_REACH = f"""
SELECT ad_id, count(*) AS impressions, count(DISTINCT uuid) AS reach
FROM ({USER_IMPRESSIONS}) WHERE ad_id IS NOT NULL AND uuid IS NOT NULL GROUP BY ad_id
"""
