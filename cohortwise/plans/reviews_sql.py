"""DuckDB SQL queries on scraped reviews."""


def strict_number_sql(column: str) -> str:
    """Build SQL that parses a string of digits with at most one decimal point as a double."""
    is_numeric = rf"regexp_full_match({column}, '[0-9]+\.?[0-9]*|\.[0-9]+')"
    return f"CASE WHEN {is_numeric} THEN try_cast({column} AS DOUBLE) END"


def strict_int_sql(column: str) -> str:
    """Build SQL that parses a string of digits as a 32-bit integer."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN try_cast({column} AS INT) END"


def lenient_number_sql(column: str) -> str:
    """Build SQL that parses a string as a double, using only its digits and first decimal point."""
    integer_part = (
        f"regexp_replace(regexp_extract({column}, '^[^.]*'), '[^0-9]', '', 'g')"
    )
    fractional_part = (
        rf"regexp_replace(regexp_extract({column}, '(?s)\..*'), '[^0-9]', '', 'g')"
    )
    number = f"('0' || {integer_part} || '.' || {fractional_part} || '0')::DOUBLE"
    return f"CASE WHEN regexp_matches({column}, '[0-9]') THEN {number} END"


TYPED_REVIEWS = f"""
SELECT * REPLACE ({strict_number_sql("price")} AS price,
                  {strict_number_sql("average_rating")} AS average_rating,
                  {strict_int_sql("rating_number")} AS rating_number,
                  coalesce(helpful_vote, 0) AS helpful_vote,
                  CASE WHEN NOT isnan(rating) THEN rating END AS rating)
FROM reviews_raw
"""

REPAIR_PRICE = f"""
SELECT review_id, price AS raw_price, {lenient_number_sql("raw.price")} AS price FROM reviews_raw raw
"""

PRICE_REPAIR_GAIN = f"""
SELECT main_category, count(clean) AS clean_prices,
       count(repaired) FILTER (clean IS NULL) AS recovered_prices,
       count(*) FILTER (repaired IS NULL) AS missing_prices,
       avg(clean) AS avg_clean_price, avg(repaired) FILTER (clean IS NULL) AS avg_recovered_price
FROM (SELECT main_category, {strict_number_sql("price")} AS clean,
             {lenient_number_sql("price")} AS repaired
      FROM reviews_raw)
GROUP BY main_category
"""

SANITIZE_NUMERICS = f"""
SELECT review_id, price, average_rating, rating_number, helpful_vote,
       (price IS NOT NULL)::INT AS has_price_listed, ln(1 + price) AS log_price,
       ln(1 + rating_number::DOUBLE) AS log_product_reviews,
       CASE WHEN helpful_vote >= 0 THEN ln(1 + helpful_vote::DOUBLE) END AS log_upvote
FROM ({TYPED_REVIEWS})
"""

PRICE_BUCKETS = f"""
WITH reviews AS ({TYPED_REVIEWS}),
middle AS (
    SELECT price FROM reviews WHERE price IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY price) = (count(*) OVER () + 1) // 2
)
SELECT *, CASE WHEN price IS NULL THEN 'no_price' WHEN price < 0.5 * median_price THEN 'low'
               WHEN price < 1.5 * median_price THEN 'medium' ELSE 'high' END AS price_category,
       (price_category = 'no_price')::INT AS price_cat_no_price,
       (price_category = 'low')::INT AS price_cat_low,
       (price_category = 'medium')::INT AS price_cat_medium,
       (price_category = 'high')::INT AS price_cat_high
FROM (SELECT review_id, price, (FROM middle) AS median_price FROM reviews)
"""

TEXT_METRICS = r"""
SELECT review_id, length(text)::INT AS review_length,
       len(string_split(regexp_replace(text, '[ \t\n\v\f\r]+', ' ', 'g'), ' '))::INT
       AS review_word_count,
       length(title)::INT AS title_length
FROM reviews_raw
"""

RATING_SIGNALS = f"""
SELECT review_id, abs(rating - average_rating) AS rating_deviation,
       coalesce(rating_deviation >= 2, false)::INT AS is_extreme_rating,
       (CASE WHEN rating >= 4 THEN 1 WHEN rating = 3 THEN 0.5 ELSE 0 END)::DOUBLE
       AS simple_sentiment
FROM ({TYPED_REVIEWS})
"""

CATEGORY_PRICE_SENTIMENT = f"""
SELECT main_category, price_category, count(*) AS num_reviews, avg(rating) AS avg_rating,
       avg(simple_sentiment) AS avg_sentiment
FROM ({TYPED_REVIEWS})
JOIN ({PRICE_BUCKETS}) USING (review_id) JOIN ({RATING_SIGNALS}) USING (review_id)
GROUP BY ALL
"""

AUTHOR_ACTIVITY = """
SELECT *, coalesce(user_total_reviews, 1) AS user_review_number
FROM (SELECT review_id, user_id,
             nullif(count(user_id) OVER (PARTITION BY user_id), 0) AS user_total_reviews
      FROM reviews_raw)
"""

TOP_CATEGORIES = """
SELECT row_number() OVER (ORDER BY num_reviews DESC, main_category NULLS LAST)::INT AS place, *
FROM (SELECT main_category, count(*) AS num_reviews FROM reviews_raw GROUP BY main_category)
QUALIFY place <= 5
"""

# The one-hot columns as a single list, with unique names assigned in rank order.
CATEGORY_COLUMNS = f"""
WITH RECURSIVE named AS (
    SELECT place, main_category AS category, row_number() OVER (ORDER BY place) AS step,
           'cat_' || left(replace(translate(category, ' .`', '___'), '&', 'and'), 20) AS name
    FROM ({TOP_CATEGORIES}) WHERE main_category IS NOT NULL
), so_far(done, taken, flags) AS (
    SELECT 0::BIGINT, []::VARCHAR[], []::STRUCT(place INT, category VARCHAR, label VARCHAR)[]
    UNION ALL
    SELECT step, list_append(taken, lower(label)),
           list_append(flags, struct_pack(place, category, label))
    FROM (SELECT *, list_filter([name || repeat('_' || place, n) FOR n IN range(5)],
                                lambda tried: NOT list_contains(taken, lower(tried)))[1] AS label
          FROM so_far JOIN named ON step = done + 1)
)
SELECT arg_max(flags, done) FROM so_far
"""

CATEGORY_ONE_HOT = f"""
SELECT review_id, entry.place, entry.label AS column_name,
       coalesce(main_category = entry.category, false)::INT AS flag
FROM (SELECT review_id, main_category, unnest(({CATEGORY_COLUMNS})) AS entry
      FROM reviews_raw)
"""

REVIEW_DROP_REASONS = f"""
SELECT reason, count(*) AS num_reviews, count(*) / (SELECT count(*) FROM reviews_raw) AS share
FROM (SELECT CASE WHEN text IS NULL THEN 'text'
                  WHEN title IS NULL THEN 'title'
                  WHEN verified_purchase IS NULL THEN 'verified_purchase'
                  WHEN helpful_vote < 0 THEN 'helpful_vote'
                  WHEN rating_number IS NULL THEN 'rating_number'
                  WHEN price IS NULL THEN 'price'
                  WHEN average_rating IS NULL THEN 'average_rating'
                  WHEN rating IS NULL THEN 'rating'
                  ELSE 'complete' END AS reason
      FROM ({TYPED_REVIEWS}))
GROUP BY reason
"""


def _category_flag(rank: int) -> str:
    category = f"(SELECT main_category FROM leaders WHERE place = {rank})"
    return f"coalesce(main_category = {category}, false)::INT AS cat_{rank}"


# The unscaled feature rows used to fit every review model.
REVIEW_POINTS = f"""
WITH leaders AS ({TOP_CATEGORIES})
SELECT * FROM (
    SELECT review_id, review_length, review_word_count, title_length,
           verified_purchase::INT AS verified_purchase_int, log_upvote, log_product_reviews,
           log_price, rating_deviation, user_review_number, is_extreme_rating, has_price_listed,
           price_cat_no_price, price_cat_low, price_cat_medium, price_cat_high,
           {", ".join(_category_flag(rank) for rank in range(1, 6))}
    FROM reviews_raw
    JOIN ({TEXT_METRICS}) USING (review_id) JOIN ({SANITIZE_NUMERICS}) USING (review_id)
    JOIN ({RATING_SIGNALS}) USING (review_id) JOIN ({AUTHOR_ACTIVITY}) USING (review_id)
    JOIN ({PRICE_BUCKETS}) USING (review_id)
) WHERE COLUMNS(*) IS NOT NULL
"""
