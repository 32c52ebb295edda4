"""DuckDB SQL queries that apply the saved user model."""

from cohortwise.plans.segments_sql import (
    ATTACH_SEGMENTS,
    FEATURES_BY_DISPLAY,
    FEATURES_BY_IMPRESSION,
)


def _scale_by_stddev_sql(feature: str) -> str:
    has_variance = f"min({feature}) OVER () < max({feature}) OVER ()"
    return f"CASE WHEN {has_variance} THEN {feature} / stddev_samp({feature}) OVER () ELSE 0 END"


SCALE_USER_FEATURES = f"""
SELECT uuid, {_scale_by_stddev_sql("total_ads_seen")} AS scaled_ads_seen,
       {_scale_by_stddev_sql("total_clicks")} AS scaled_clicks, {_scale_by_stddev_sql("click_through_rate")} AS scaled_ctr
FROM ({FEATURES_BY_IMPRESSION}) WHERE total_clicks IS NOT NULL
"""

SCORED_FEATURES = f"""
SELECT * EXCLUDE (nearest), nearest.prediction, nearest.squared_distance
FROM (SELECT *, (SELECT min({{'squared_distance': (total_ads_seen - centre_ads_seen) ** 2
                                                + (total_clicks - centre_clicks) ** 2
                                                + (click_through_rate - centre_ctr) ** 2,
                             'prediction': prediction}})
                 FROM prior_centres) AS nearest
      FROM ({FEATURES_BY_DISPLAY}))
WHERE nearest IS NOT NULL
"""

SCORE_USERS = f"SELECT uuid, prediction, squared_distance FROM ({SCORED_FEATURES})"

CURRENT_SEGMENTS = (
    f"SELECT uuid, prediction FROM ({SCORED_FEATURES}) WHERE uuid IS NOT NULL"
)

SAVED_MODEL_COST = f"""
SELECT *, sum(cost) OVER () AS total_cost
FROM (SELECT prediction, count(squared_distance) AS num_users,
             coalesce(sum(squared_distance), 0) AS cost
      FROM prior_centres LEFT JOIN ({SCORE_USERS}) USING (prediction) GROUP BY prediction)
"""

SEGMENT_MIGRATION = f"""
SELECT *, num_users / sum(num_users) OVER (PARTITION BY old_prediction) AS share_of_old
FROM (SELECT stored.prediction AS old_prediction, scored.prediction AS new_prediction,
             count(*) AS num_users
      FROM prior_segments AS stored JOIN ({SCORE_USERS}) AS scored USING (uuid) GROUP BY ALL)
"""

UPSERT_USER_SEGMENTS = f"""
SELECT uuid, coalesce(scored.prediction, stored.prediction) AS prediction,
       CASE WHEN stored.uuid IS NULL THEN 'inserted'
            WHEN scored.uuid IS NULL THEN 'kept'
            WHEN stored.prediction = scored.prediction THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM prior_segments AS stored FULL JOIN ({CURRENT_SEGMENTS}) AS scored USING (uuid)
"""

# The sum of squared distances from x to a segment's users y is n |x|^2 - 2 x . sum(y) + sum(|y|^2).
SEGMENT_SILHOUETTE = f"""
WITH users AS (
    SELECT prediction, total_ads_seen::DOUBLE AS x, total_clicks::DOUBLE AS y,
           click_through_rate AS z, x * x + y * y + z * z AS norm
    FROM ({ATTACH_SEGMENTS}) WHERE prediction IS NOT NULL
),
sums AS (
    SELECT prediction AS segment, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz,
           sum(norm) AS norms
    FROM users GROUP BY prediction
),
distances AS (
    SELECT prediction,
           (SELECT (n * norm - 2 * (x * sx + y * sy + z * sz) + norms) / nullif(n - 1, 0)
            FROM sums WHERE segment = prediction) AS a,
           (SELECT min((n * norm - 2 * (x * sx + y * sy + z * sz) + norms) / n)
            FROM sums WHERE segment <> prediction) AS b
    FROM users
),
scores AS (
    SELECT prediction, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                            ELSE (b - a) / greatest(a, b) END AS score
    FROM distances
)
SELECT prediction, count(*) AS num_users, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY prediction
"""
