"""Compute exact and approximate quantiles in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortwise.operators.frames import cached
from cohortwise.operators.sizing import coalesce_for_sketching

# A quantile sketch's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 20_000

MAX_CANDIDATES = 10_000
BUCKETS_PER_PASS = 100


def compute_lower_median(
    df: DataFrame, column: str, max_candidates: int = MAX_CANDIDATES
) -> float | None:
    """Return the exact lower median: the value at rank ``ceil(n / 2)`` of ``n`` non-null values.

    Spark's exact percentile gathers every distinct value in one task. This function instead counts
    values in parallel and narrows the range containing the median by a factor of 100 per pass,
    until at most ``max_candidates`` distinct values remain to be collected to the driver.
    """
    values_df = df.select(F.col(column).cast("double").alias("value")).dropna()
    counts_df = values_df.groupBy("value").agg(F.count("*").alias("rows"))
    count_rows = counts_df.limit(max_candidates + 1).collect()
    if not count_rows:
        return None
    if len(count_rows) <= max_candidates:
        return _find_bucket_for_rank(
            count_rows, (sum(row.rows for row in count_rows) + 1) // 2
        )[0].value

    with cached(counts_df) as candidates_df:
        num_distinct, num_rows = candidates_df.agg(F.count("*"), F.sum("rows")).first()
        rank = (num_rows + 1) // 2
        while num_distinct > max_candidates:
            bucket, rank = _find_bucket_for_rank(
                _bucket_value_counts(candidates_df), rank
            )
            candidates_df = candidates_df.filter(
                F.col("value").between(bucket.value, bucket.last)
            )
            num_distinct = bucket.distinct
        return _find_bucket_for_rank(candidates_df.collect(), rank)[0].value


def _bucket_value_counts(counts_df: DataFrame) -> list[Row]:
    """Group value counts into range buckets with roughly equal numbers of distinct values."""
    probabilities = [i / BUCKETS_PER_PASS for i in range(1, BUCKETS_PER_PASS)]
    boundaries = counts_df.approxQuantile(
        "value", probabilities, 0.1 / BUCKETS_PER_PASS
    )
    bucket_index = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("value"))
    )
    buckets_df = counts_df.groupBy(bucket_index.alias("slice")).agg(
        F.min("value").alias("value"),
        F.max("value").alias("last"),
        F.count("*").alias("distinct"),
        F.sum("rows").alias("rows"),
    )
    return buckets_df.collect()


def _find_bucket_for_rank(buckets: list[Row], rank: int) -> tuple[Row, int]:
    """Return the bucket containing the row at ``rank``, and that row's rank within the bucket."""
    for bucket in sorted(buckets, key=lambda row: row.value):
        if rank <= bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise RuntimeError("the input changed while its median was being computed")


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles in one pass, returning ``(feature, p, num_rows, estimate)`` rows.

    Each estimate is a value that occurs in the input.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = coalesce_for_sketching(df).agg(
        F.count("*").alias("num_rows"),
        *[
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, SKETCH_ACCURACY
            ).alias(name)
            for name in columns
        ],
    )
    return (
        estimates_df.unpivot("num_rows", list(columns), "feature", "estimates")
        .select(
            "feature", "num_rows", F.posexplode("estimates").alias("index", "estimate")
        )
        .select(
            "feature",
            F.get(F.lit(list(percentiles)), "index").alias("p"),
            "num_rows",
            "estimate",
        )
    )
