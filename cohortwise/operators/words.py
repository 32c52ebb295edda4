"""Word frequencies over full review texts.

Counts are partially aggregated before the shuffle, so even the most frequent word shuffles one
row per task rather than one per occurrence.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.text import is_content_word, words
from cohortwise.operators.cluster_reports import labelled
from cohortwise.operators.ranking import get_top_n, get_top_n_per_group
from cohortwise.operators.sizing import coalesce_for_sketching

TOP_WORDS = 30

# Exclusive upper bound on a word's position within a text.
_POSITIONS = 2**31

# For N tokens, the frequent-items sketch overcounts a word by less than 3 * N / counters.
_COUNTERS_PER_WORD = 12


def _count_words(reviews: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``occurrences`` of each content word, with ``first_use`` as a tie-breaker."""
    # Encoding (review, position) as one decimal instead of a struct allows hash aggregation.
    review_offset = F.col("review_id").cast("decimal(19,0)") * _POSITIONS
    tokens = reviews.select(*group_cols, review_offset.alias("start"), "text").select(
        *group_cols,
        "start",
        F.posexplode(words(F.col("text"))).alias("position", "word")
    )
    # Inside the aggregate, the stop-word check runs once per distinct word instead of per token.
    counts = tokens.groupBy(*group_cols, "word").agg(
        F.when(is_content_word(F.col("word")), F.count("*")).alias("occurrences"),
        F.min(F.col("start") + F.col("position")).alias("first_use"),
    )
    return counts.filter(F.col("occurrences").isNotNull())


def _word_frequency_order() -> list[Column]:
    return [F.desc("occurrences"), F.asc("first_use")]


def top_words(reviews: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """Return the ``n`` most frequent words, breaking ties by first occurrence."""
    return get_top_n(_count_words(reviews), _word_frequency_order(), n).drop(
        "first_use"
    )


def get_top_words_per_cluster(reviews: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """Return the ``n`` most frequent words per cluster, ranked as in ``top_words``."""
    counts = _count_words(labelled(reviews), "cluster_id")
    return get_top_n_per_group(counts, "cluster_id", _word_frequency_order(), n).drop(
        "first_use"
    )


def estimate_frequent_words(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words that make up at least ``min_share`` of content words, using fixed-size sketches.

    Memory and shuffle size do not grow with the vocabulary. Counts are never underestimated and
    are overestimated by at most a quarter of the threshold, so words just below it may be included.
    """
    max_frequent_words = math.ceil(1 / min_share)
    tokens = coalesce_for_sketching(reviews).select(
        F.explode(words(F.col("text"))).alias("word")
    )
    sketch = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(2 * max_frequent_words),
        F.lit(_COUNTERS_PER_WORD * max_frequent_words),
    )
    summary = tokens.filter(is_content_word(F.col("word"))).agg(
        sketch.alias("leaders"), F.count("*").alias("total_words")
    )
    candidates = summary.select(
        F.inline("leaders").alias("word", "occurrences"), "total_words"
    )
    return candidates.filter(
        F.col("occurrences") * max_frequent_words >= F.col("total_words")
    )
