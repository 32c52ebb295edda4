"""Scalability tests for operators on large or skewed data."""

import random
import statistics
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cohortwise.errors import ConfigurationError
from cohortwise.operators import attribution, csv_lines, joins, sizing
from cohortwise.operators.ads import sweep_view_thresholds
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.operators.quantiles import compute_lower_median
from cohortwise.plans import (
    ads,
    clusters,
    landing,
    logs,
    review_lines,
    reviews,
    segments,
    words,
)
from cohortwise.plans.landing_sql import CSV_SCAN_CLICKS, CSV_SCAN_HEAD
from cohortwise.plans.logs_sql import AD_LOG_AUDIT
from cohortwise.plans.review_lines_sql import JSONL_INFER_SCHEMA
from cohortwise.plans.reviews_sql import AUTHOR_ACTIVITY
from cohortwise.plans.segments_sql import ATTACH_SEGMENTS, TOP_ADS_PER_SEGMENT
from cohortwise.session import scoped_settings
from cohortwise.sources.tables import read_table
from cohortwise.storage import materialize
from tests.support.duck import assert_matches_sql


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(0, 600_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = joins.skew_aware_join(
        skewed_df, materialize(counts_df, "counts"), "key", "left"
    )
    assert joins.hot_keys(skewed_df, "key") == [None if hot_key == "NULL" else 7]
    assert largest_task_share(joined_df) < 0.25
    assert joined_df.count() == 600_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1, 1, 1, 2, None, None, 3, 4]
    large_df = create_small_dataframe(spark, zip(keys * 5), "key int").repartition(6)
    lookup_df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, v string"
    )
    salted_df = joins.salted_join(large_df, lookup_df, "key", [1, 3, None], 4, how)
    assert Counter(salted_df.collect()) == Counter(
        large_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (segments.attach_segments, ATTACH_SEGMENTS),
        (segments.top_ads_per_segment, TOP_ADS_PER_SEGMENT),
        (landing.csv_scan_clicks, CSV_SCAN_CLICKS),
        (reviews.author_activity, AUTHOR_ACTIVITY),
        (review_lines.jsonl_infer_schema, JSONL_INFER_SCHEMA),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_large_table_code_paths_match_sql(spark, awkward, monkeypatch, query, sql):
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(joins, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    assert_matches_sql(query(spark, awkward), awkward, sql)


@pytest.mark.parametrize("display_id", ["id DIV 5", "if(id % 3 = 0, NULL, id DIV 5)"])
def test_audit_partition_count_scales_with_row_count(spark, monkeypatch, display_id):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10_000, raising=False)
    displays_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id AS display_id", "'ab' AS uuid"
    )
    clicks_df = spark.range(0, 300_000, 1, 2).selectExpr(
        f"{display_id} AS display_id", "id AS ad_id", "0 AS clicked"
    )
    counts_df = attribution._count_log_rows_per_display(displays_df, clicks_df)
    partition_stats = (
        counts_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("impressions"))
        .collect()
    )
    assert max(num_groups for _, num_groups, _ in partition_stats) < 3_000
    assert all(
        num_rows < 10_000 or num_groups == 1
        for _, num_groups, num_rows in partition_stats
    )
    assert sum(num_rows for _, _, num_rows in partition_stats) == 300_000


@pytest.mark.parametrize("hot", [[None], [1, 2], [None, 1, 3]])
def test_audit_result_is_independent_of_hot_keys(spark, awkward, monkeypatch, hot):
    monkeypatch.setattr(joins, "hot_keys", Mock(return_value=hot))
    assert_matches_sql(logs.ad_log_audit(spark, awkward), awkward, AD_LOG_AUDIT)


@pytest.mark.parametrize("repeated", [0, 1_000, 2_001])
def test_median_is_exact_when_input_exceeds_max_candidates(spark, repeated):
    rng = random.Random(repeated)
    values = [rng.lognormvariate(3, 2) for _ in range(2_000)] + [19.99] * repeated
    prices_df = create_small_dataframe(spark, zip([*values, None]), "price double")
    assert compute_lower_median(
        prices_df, "price", max_candidates=10
    ) == statistics.median_low(values)


@pytest.mark.parametrize("n", [1, 3, 50])
def test_get_first_valid_rows_handles_sparse_ids(spark, awkward, n):
    lines_df = read_table(spark, awkward, "ad_csv_lines")
    head_df = csv_lines.get_first_valid_rows(lines_df, csv_lines.CLICK_FEED, n)
    assert_matches_sql(
        head_df, awkward, f"FROM ({CSV_SCAN_HEAD}) ORDER BY line_id LIMIT {n}"
    )


def test_ad_ranking_prunes_columns_and_shuffles_once(spark, generated, plan_of):
    plan = plan_of(ads.top_ads(spark, generated))
    assert "struct<ad_id:bigint,clicked:int>" in plan
    assert "PushedFilters: [IsNotNull(ad_id)]" in plan
    assert plan.count("Exchange") == 1


def test_cluster_samples_apply_group_limit_before_shuffle(spark, generated, plan_of):
    pre_shuffle_plan = plan_of(clusters.cluster_samples(spark, generated)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_word_count_avoids_sort_aggregate(spark, generated, plan_of):
    assert "SortAggregate" not in plan_of(words.top_words_per_cluster(spark, generated))


def test_each_json_line_is_parsed_once(spark, generated, plan_of):
    assert (
        plan_of(review_lines.jsonl_scan_reviews(spark, generated)).count("parseJson")
        == 1
    )


@pytest.mark.parametrize("operator", [csv_lines.file_headers, csv_lines.check_files])
def test_header_detection_avoids_sort(spark, generated, plan_of, operator):
    assert "Sort" not in plan_of(operator(read_table(spark, generated, "ad_csv_lines")))


def test_approx_reach_uses_spillable_hash_aggregate(spark, generated, plan_of):
    plan = plan_of(logs.ad_reach_approx(spark, generated))
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_large_threshold_sweep_is_distributed_across_partitions(spark):
    stats_df = create_small_dataframe(
        spark, [(3 * 10**7, 5)], "total_views bigint, total_clicks bigint"
    )
    sweep_df = sweep_view_thresholds(stats_df)
    count, total = sweep_df.agg(F.count("*"), F.sum("min_views")).first()
    assert (count, total) == (3_000_001, sum(range(0, 30_000_001, 10)))
    assert (
        largest_task_share(sweep_df) <= 2 / spark.sparkContext.defaultParallelism + 0.1
    )


def test_materialize_for_join_requires_shared_storage_even_for_small_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "shared_root", Mock(side_effect=ConfigurationError))
    with pytest.raises(ConfigurationError):
        sizing.materialize_for_join(spark.range(1), "tiny")
