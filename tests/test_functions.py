"""Tests for column expressions and business rules against hand-computed values."""

from math import nan

import pytest
from pyspark.sql import functions as F

from cohortwise.functions import numbers, ratings, text
from cohortwise.operators import cluster_reports, explorer, review_features, segments
from cohortwise.operators.categories import (
    build_category_columns,
    with_category_columns,
)
from cohortwise.operators.frames import create_small_dataframe


def evaluate(spark, column_fn, inputs, data_type="string"):
    result_df = create_small_dataframe(spark, zip(inputs), f"value {data_type}").select(
        column_fn(F.col("value"))
    )
    return dict(zip(inputs, [row[0] for row in result_df.collect()], strict=True))


def test_lenient_decimal(spark):
    expected = {
        "$1,299.00": 1299.0,
        "-5": 5.0,
        "12,50 €": 1250.0,
        "1.2.3": 1.23,
        "10.99 - 20.99": 10.992099,
        "approx. 5": 0.5,
        "12.": 12.0,
        **dict.fromkeys(["n/a", ".", "", "\N{ARABIC-INDIC DIGIT THREE}", None]),
    }
    assert evaluate(spark, numbers.lenient_decimal, expected) == expected


def test_strict_number_parsing(spark):
    malformed = dict.fromkeys(["1.2.3", ".", "-5", "1e3", "NaN", " 7", "7\n", "", None])
    decimals = {"12.": 12.0, ".5": 0.5, "007": 7.0, **malformed}
    counts = {
        "007": 7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "12.0": None,
        **malformed,
    }
    assert evaluate(spark, numbers.strict_decimal, decimals) == decimals
    assert evaluate(spark, numbers.strict_count, counts) == counts


def test_sanitize_numerics_validates_already_numeric_columns(spark):
    schema = (
        "price double, average_rating double, rating_number double, helpful_vote bigint"
    )
    reviews_df = create_small_dataframe(
        spark, [(1e7, 4.5, 12.0, None), (-1.0, nan, 12.5, 3)], schema
    )
    actual = review_features.sanitize_numerics(reviews_df).collect()
    assert list(map(tuple, actual)) == [(1e7, 4.5, 12, 0), (None, None, None, 3)]


def test_word_count_includes_empty_tokens(spark):
    expected = {
        "": 1,
        " a b ": 4,
        "a\t\r\n\v\fb": 2,
        "a\N{NO-BREAK SPACE}b": 1,
        None: None,
    }
    assert evaluate(spark, text.word_count, expected) == expected


def test_words_tokenizes_unicode_text(spark):
    expected = {
        "Très x_2, don't a 工具!": ["très", "x_2", "don", "工具"],
        "cafe\N{COMBINING ACUTE ACCENT}teria": ["cafe", "teria"],
    }
    assert evaluate(spark, text.words, expected) == expected


def test_sentiment(spark):
    expected = {5.0: 1.0, 4.0: 1.0, 3.5: 0.0, 3.0: 0.5, 1.0: 0.0, None: 0.0, nan: 0.0}
    assert evaluate(spark, ratings.sentiment, expected, "double") == expected


def test_search_matches_keyword_literally_and_filters_are_optional(spark):
    rows = [(0, "A.C (new)"), (1, "abc (new)"), (None, None)]
    reviews_df = create_small_dataframe(spark, rows, "cluster_id bigint, text string")
    assert [
        row.cluster_id for row in explorer.search(reviews_df, keyword="a.c (").collect()
    ] == [0]
    assert explorer.search(reviews_df, cluster=0).count() == 1
    assert explorer.search(reviews_df, ratings=(2, 4), keyword="").count() == 3


def test_filter_options_without_rating_column(spark):
    options_df = explorer.get_filter_options(
        create_small_dataframe(spark, [(4,)], "cluster_id bigint")
    )
    assert list(map(tuple, options_df.collect())) == [(4, 1, 1, 5)]


def test_category_column_names():
    categories = [
        "Tools & Home Fittings A",
        None,
        "Tools & Home Fittings B",
        "Misc. `x`",
        "",
    ]
    assert [
        (column.place, column.name) for column in build_category_columns(categories)
    ] == [
        (1, "cat_Tools_and_Home_Fitti"),
        (3, "cat_Tools_and_Home_Fitti_3"),
        (4, "cat_Misc___x_"),
        (5, "cat_"),
    ]


def test_rank_suffix_is_appended_until_column_name_is_unique():
    names = [column.name for column in build_category_columns(["a", "A_3", "A"])]
    assert names == ["cat_a", "cat_A_3", "cat_A_3_3"]


def test_categories_that_differ_in_case_get_separate_columns(spark):
    reviews_df = create_small_dataframe(
        spark, [("lamps",), (None,)], "main_category string"
    )
    encoded_df = with_category_columns(reviews_df, ["Lamps", "lamps"])
    assert encoded_df.select("cat_Lamps", "cat_lamps_2").collect() == [(0, 1), (0, 0)]


@pytest.mark.parametrize(
    ("means", "name"),
    [
        ((4.5, 101.0, 50.0, 0.9), "Enthusiastic Detailed Reviewers"),
        ((2.5, 237.0, 1.7, 0.9), "Critical Detailed Reviewers"),
        ((4.499, 1374.0, 10.2, 0.5), "Helpful/Influential Reviewers"),
        ((4.0, 20.0, 0.0, 0.9), "Quick Verified Buyers"),
        ((4.0, 20.0, 0.0, 0.8), "Minimal Reviewers"),
        ((4.5, 100.0, 10.0, 0.9), "Balanced Reviewers"),
        ((None, None, 0.0, None), "Balanced Reviewers"),
    ],
)
def test_personas(spark, means, name):
    schema = "avg_rating double, avg_review_length double, avg_upvote double, verified_ratio double"
    profile_df = create_small_dataframe(spark, [means], schema)
    assert profile_df.select(cluster_reports.persona_name()).first()[0] == name


def test_means_that_differ_only_by_summation_order_are_treated_as_equal(spark):
    schema = "prediction int, total_ads_seen int, total_clicks int, click_through_rate double"
    users_df = create_small_dataframe(
        spark, [(0, 10, 1, 0.1)] + [(1, 10, 1, 0.1)] * 3, schema
    ).coalesce(1)
    summary_df = segments.summarize_segments(users_df)
    assert len({row.avg_ctr for row in summary_df.collect()}) == 2
    assert {row.ctr_norm for row in segments.min_max_scale(summary_df).collect()} == {
        None
    }
    assert segments.rank_by_ctr(summary_df).filter("is_best").first().prediction == 0
