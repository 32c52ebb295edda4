"""DuckDB SQL queries for word counts."""

from cohortwise.plans.clusters_sql import SAVED_SEARCH


def _word_occurrences_sql(relation: str) -> str:
    # Unicode lowercases a dotted capital I to two code points; DuckDB's lower() would drop the dot.
    return rf"""
    SELECT * FROM (
        SELECT * EXCLUDE (text, words), generate_subscripts(words, 1) AS slot, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))),
                                           '[\pL\pN_]{{2,}}') AS words
              FROM {relation}))
    WHERE NOT regexp_full_match(word, '\p{{Nd}}+') AND word NOT IN (
        'and', 'are', 'but', 'for', 'have', 'in', 'is', 'it', 'my', 'not', 'of', 'on', 'that',
        'the', 'they', 'this', 'to', 'very', 'was', 'with')
    """


def _top_words_sql(relation: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, min([review_id, slot]))::INT AS place,
           word, count(*) AS occurrences
    FROM ({_word_occurrences_sql(relation)}) GROUP BY word QUALIFY place <= 30
    """


TOP_WORDS = _top_words_sql("uploaded_reviews")

SEARCH_TOP_WORDS = _top_words_sql(f"({SAVED_SEARCH})")

TOP_WORDS_PER_CLUSTER = f"""
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id
                          ORDER BY count(*) DESC, min([review_id, slot]))::INT AS place,
       word, count(*) AS occurrences
FROM ({_word_occurrences_sql("uploaded_reviews")}) WHERE cluster_id IS NOT NULL
GROUP BY cluster_id, word QUALIFY place <= 30
"""

# The exact counts that frequent_words_approx estimates.
EXACT_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences FROM ({_word_occurrences_sql("reviews_raw")}) GROUP BY word
"""
