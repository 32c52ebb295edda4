"""Star rating features: sentiment and deviation from the product mean."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.numbers import flag, nan_to_null

EXTREME_DEVIATION = 2


def deviation(rating: Column, product_mean: Column) -> Column:
    """Return the absolute deviation from the product mean, or null if an input is null or NaN."""
    return nan_to_null(F.abs(rating - product_mean))


def is_extreme(rating_deviation: Column) -> Column:
    """Return 1 for a deviation of at least two stars, and 0 otherwise."""
    return flag(rating_deviation >= EXTREME_DEVIATION)


def sentiment(rating: Column) -> Column:
    """Return 1.0 for four or more stars, 0.5 for exactly three, and 0.0 otherwise or for null."""
    stars = nan_to_null(rating)
    return F.when(stars >= 4, 1.0).when(stars == 3, 0.5).otherwise(0.0)
