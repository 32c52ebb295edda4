"""Search labelled reviews by cluster, rating and keyword."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import finite_or_null, nan_to_null
from cohortwise.functions.text import contains_keyword
from cohortwise.operators.frames import require_columns, select_existing_columns
from cohortwise.operators.ranking import with_row_number

STAR_RANGE = (1, 5)
PAGE_SIZE = 25
PAGE_COLUMNS = ("review_id", "user_id", "rating", "cluster_id", "text")


def get_min_cluster_id(reviews: DataFrame) -> int | None:
    """Return the lowest cluster id (the explorer's default), or ``None`` if no review is labelled."""
    require_columns(reviews, ["cluster_id"], "the review table")
    return reviews.agg(F.min("cluster_id")).first()[0]


def search(
    reviews: DataFrame,
    cluster: int | None = None,
    ratings: tuple[float, float] | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Return the reviews that match all given filters. Omitted filters are not applied.

    ``ratings`` is an inclusive range and is ignored if there is no ``rating`` column. ``keyword``
    is matched as a literal, case-insensitive substring of the text.
    """
    require_columns(reviews, ["cluster_id"], "the review table")
    if cluster is not None:
        reviews = reviews.filter(F.col("cluster_id") == cluster)
    if ratings is not None and "rating" in reviews.columns:
        rating = F.col("rating")
        reviews = reviews.filter(
            rating.between(*ratings) & nan_to_null(rating).isNotNull()
        )
    if keyword:
        require_columns(reviews, ["text"], "the review table")
        reviews = reviews.filter(contains_keyword(F.col("text"), keyword))
    return reviews


def first_page(matches: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return the first ``n`` matches by ``review_id``, with the total match count on each row."""
    page = select_existing_columns(matches, PAGE_COLUMNS).orderBy("review_id").limit(n)
    return page.withColumn("total_matches", matches.agg(F.count("*")).scalar())


def get_filter_options(reviews: DataFrame) -> DataFrame:
    """Return the clusters numbered in id order, with the global rating range as integers.

    The range defaults to ``STAR_RANGE`` if the ``rating`` column is missing or has no finite values.
    """
    require_columns(reviews, ["cluster_id"], "the review table")
    rating = (
        finite_or_null(F.col("rating"))
        if "rating" in reviews.columns
        else F.lit(None).cast("double")
    )
    cluster_ranges = reviews.groupBy("cluster_id").agg(
        F.min(rating).alias("lo"), F.max(rating).alias("hi")
    )
    global_bounds = F.min("lo").over(Window.partitionBy()), F.max("hi").over(
        Window.partitionBy()
    )
    min_rating, max_rating = (
        F.coalesce(bound, F.lit(default)).try_cast("bigint")
        for bound, default in zip(global_bounds, STAR_RANGE, strict=True)
    )
    options = cluster_ranges.select(
        "cluster_id", min_rating.alias("min_rating"), max_rating.alias("max_rating")
    )
    numbered = with_row_number(
        options.filter(F.col("cluster_id").isNotNull()), ["cluster_id"]
    )
    return numbered.select("cluster_id", "place", "min_rating", "max_rating")
