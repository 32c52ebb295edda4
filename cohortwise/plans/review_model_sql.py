"""DuckDB SQL query for the review model's feature catalog."""

from cohortwise.operators.review_features import CATEGORY_FLAGS, REVIEW_FEATURES
from cohortwise.plans.reviews_sql import CATEGORY_COLUMNS, REVIEW_POINTS

_NUM_FIXED_FEATURES = len(REVIEW_FEATURES) - len(CATEGORY_FLAGS)


def _aggregate_features_sql(agg_function: str) -> str:
    return (
        f"unnest([{', '.join(f'{agg_function}({name})' for name in REVIEW_FEATURES)}])"
    )


REVIEW_FEATURE_CATALOG = f"""
WITH measures AS (
    SELECT unnest(range({len(REVIEW_FEATURES)}))::INT + 1 AS position,
           unnest({list(REVIEW_FEATURES)}) AS name, count(*) AS num_reviews,
           {_aggregate_features_sql("avg")} AS mean_value, {_aggregate_features_sql("stddev_samp")} AS std_value
    FROM ({REVIEW_POINTS})
), flags AS (SELECT unnest(({CATEGORY_COLUMNS}), recursive := true))
SELECT position, coalesce(label, name) AS feature_name, category AS main_category, num_reviews,
       mean_value, std_value
FROM measures LEFT JOIN flags ON position = {_NUM_FIXED_FEATURES} + place
WHERE position <= {_NUM_FIXED_FEATURES} OR label IS NOT NULL
"""
