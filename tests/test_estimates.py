"""Tests that sketch-based queries stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from cohortwise.operators.attribution import estimate_reach
from cohortwise.operators.words import estimate_frequent_words
from cohortwise.plans import logs, reviews, words
from cohortwise.plans.logs_sql import EXACT_AD_REACH
from cohortwise.plans.reviews_sql import SANITIZE_NUMERICS
from cohortwise.plans.segments_sql import FEATURES_BY_DISPLAY
from cohortwise.plans.words_sql import EXACT_WORD_COUNTS
from tests.support.duck import run_sql


def assert_near_quantile(estimate, values, quantile, relative_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + relative_error) * len(values) + 1
    )
    assert (
        sum(value > estimate for value in values)
        <= (1 - quantile + relative_error) * len(values) + 1
    )


def assert_frequent_words(rows, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row.word: row.occurrences for row in rows}
    assert {row.total_words for row in rows} <= {total}
    assert {
        word for word, count in exact_counts.items() if count >= total / 1000
    } <= estimated_counts.keys()
    assert all(exact_counts[word] >= total / 2000 for word in estimated_counts)
    assert all(
        abs(count - exact_counts[word]) <= total / 2000
        for word, count in estimated_counts.items()
    )


def test_reach_approximates_distinct_user_count(spark, warehouse):
    exact_by_ad = {
        row["ad_id"]: row for row in run_sql(warehouse, EXACT_AD_REACH).to_pylist()
    }
    estimates = logs.ad_reach_approx(spark, warehouse).collect()
    assert sorted(row.ad_id for row in estimates) == sorted(exact_by_ad)
    for row in estimates:
        assert (
            1 <= row.reach <= row.impressions == exact_by_ad[row.ad_id]["impressions"]
        )
        assert row.reach == pytest.approx(
            exact_by_ad[row.ad_id]["reach"], rel=0.05, abs=2
        )
        assert row.frequency == row.impressions / row.reach


@pytest.mark.parametrize("audience", [20_000, 50_000, 150_000])
def test_reach_when_audience_exceeds_sketch_size(spark, audience):
    user_expr = f"string(id % {2 * audience}) AS uuid"
    displays_df = spark.range(300_000).selectExpr("id AS display_id", user_expr)
    clicks_df = displays_df.selectExpr("display_id", "display_id % 2 AS ad_id")
    estimates = [row.reach for row in estimate_reach(displays_df, clicks_df).collect()]
    assert estimates == pytest.approx([audience, audience], rel=0.03)


def test_median_price_estimate(spark, warehouse):
    prices = run_sql(warehouse, SANITIZE_NUMERICS)["price"].drop_null().to_pylist()
    (row,) = reviews.price_median_approx(spark, warehouse).collect()
    assert row.num_prices == len(prices)
    if prices:
        assert_near_quantile(row.median_price, prices, 0.5, 0.0001)
    else:
        assert row.median_price is None


def test_frequent_word_estimates(spark, warehouse):
    exact_counts = dict(
        zip(*run_sql(warehouse, EXACT_WORD_COUNTS).to_pydict().values(), strict=True)
    )
    assert_frequent_words(
        words.frequent_words_approx(spark, warehouse).collect(), exact_counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    word_expr = "if(id % 2 = 0, concat('rare', id), concat('common', int(sqrt(id))))"
    texts_df = spark.range(400_000).select(F.expr(word_expr).alias("text"))
    exact_counts = dict(texts_df.groupBy("text").count().collect())
    estimates = estimate_frequent_words(texts_df).collect()
    assert len(estimates) > 200
    assert_frequent_words(estimates, exact_counts)
