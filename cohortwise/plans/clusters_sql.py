"""DuckDB reference SQL for the labelled review reports."""

_LABELLED = """
SELECT * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating,
                  CASE WHEN NOT isnan(price) THEN price END AS price)
FROM uploaded_reviews WHERE cluster_id IS NOT NULL
"""

_FIRST_CLUSTER = """
SELECT * FROM uploaded_reviews WHERE cluster_id = (SELECT min(cluster_id) FROM uploaded_reviews)
"""

SAVED_SEARCH = f"""
SELECT * FROM ({_FIRST_CLUSTER}) WHERE rating BETWEEN 2 AND 4 AND contains(lower(text), 'drill')
"""

CLUSTER_SIZES = f"""
SELECT cluster_id, count(*) AS size,
       row_number() OVER (ORDER BY count(*) DESC, cluster_id)::INT AS place
FROM ({_LABELLED}) GROUP BY cluster_id
"""

CLUSTER_PROFILES = f"""
SELECT cluster_id, count(*) AS size, avg(rating) AS avg_rating,
       avg(coalesce(helpful_vote, 0)) AS avg_upvote, avg(length(text)) AS avg_review_length,
       avg(verified_purchase::INT) AS verified_ratio, avg(price) AS avg_price,
       stddev_samp(rating) AS std_rating
FROM ({_LABELLED}) GROUP BY cluster_id
"""

CLUSTER_PROFILES_BASIC = f"""
SELECT cluster_id, count(user_id) AS size, avg(rating) AS avg_rating
FROM ({_LABELLED}) GROUP BY cluster_id
"""

CLUSTER_PERSONAS = f"""
SELECT cluster_id,
       CASE WHEN stars >= 4.5 AND chars > 100 THEN 'Enthusiastic Detailed Reviewers'
            WHEN stars <= 2.5 AND chars > 100 THEN 'Critical Detailed Reviewers'
            WHEN votes > 10 THEN 'Helpful/Influential Reviewers'
            WHEN verified > 0.8 AND chars < 50 THEN 'Quick Verified Buyers'
            WHEN chars < 30 THEN 'Minimal Reviewers'
            ELSE 'Balanced Reviewers' END AS cluster_name,
       round(stars::DECIMAL(30, 10), 2)::DOUBLE AS avg_rating,
       round(chars::DECIMAL(30, 10), 1)::DOUBLE AS avg_length,
       round(votes::DECIMAL(30, 10), 2)::DOUBLE AS avg_upvote, verified * 100 AS verified_pct
FROM ({CLUSTER_PROFILES}) AS profiles (cluster_id, size, stars, votes, chars, verified)
"""

CLUSTER_SAMPLES = """
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY review_id)::INT AS sample_no,
       review_id, rating, text, helpful_vote, verified_purchase
FROM uploaded_reviews WHERE cluster_id IS NOT NULL QUALIFY sample_no <= 3
"""

RATING_DISTRIBUTION = f"""
SELECT cluster_id, rating, count(*) AS num_reviews
FROM ({_LABELLED}) WHERE rating IS NOT NULL GROUP BY ALL
"""

AUTHOR_MAIN_CLUSTER = f"""
SELECT user_id, (sum(reviews) OVER author)::BIGINT AS num_reviews,
       count(*) OVER author AS num_clusters, cluster_id,
       reviews / sum(reviews) OVER author AS cluster_share
FROM (SELECT user_id, cluster_id, count(*) AS reviews
      FROM ({_LABELLED}) WHERE user_id IS NOT NULL GROUP BY ALL)
WINDOW author AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviews DESC, cluster_id) = 1
"""

EXPLORER_FILTER_OPTIONS = f"""
WITH stars AS (SELECT trunc(rating)::BIGINT AS whole FROM uploaded_reviews WHERE isfinite(rating))
SELECT cluster_id, row_number() OVER (ORDER BY cluster_id)::INT AS place,
       (SELECT coalesce(min(whole), 1) FROM stars) AS min_rating,
       (SELECT coalesce(max(whole), 5) FROM stars) AS max_rating
FROM ({_LABELLED}) GROUP BY cluster_id
"""

EXPLORE_REVIEWS = f"""
SELECT review_id, user_id, rating, cluster_id, text, count(*) OVER () AS total_matches
FROM ({SAVED_SEARCH}) ORDER BY review_id LIMIT 25
"""

SEARCH_RATING_DISTRIBUTION = f"""
SELECT rating, count(*) AS num_reviews FROM ({SAVED_SEARCH}) GROUP BY rating
"""

EXPORT_CLUSTER = f"""
SELECT * REPLACE (nullif(user_id, '') AS user_id, nullif(parent_asin, '') AS parent_asin,
                  nullif(text, '') AS text)
FROM ({_FIRST_CLUSTER})
"""
