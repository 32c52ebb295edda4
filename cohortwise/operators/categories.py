"""Find and one-hot encode the most frequent product categories.

Null is ranked like any other value and can occupy a top rank, but gets no indicator column.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numbers import flag
from cohortwise.operators.ranking import get_top_n

TOP_CATEGORIES = 5

# Indicator column naming: prefix, character replacements and maximum length of the category part.
NAME_PREFIX = "cat_"
NAME_REPLACEMENTS = str.maketrans({" ": "_", ".": "_", "`": "_", "&": "and"})
NAME_LENGTH = 20


class CategoryColumn(NamedTuple):
    """A top category with its frequency rank and indicator column name."""

    place: int
    category: str
    name: str


def get_top_categories(reviews: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``n`` categories by review count, breaking ties by name with nulls last."""
    counts = reviews.groupBy("main_category").agg(F.count("*").alias("num_reviews"))
    return get_top_n(
        counts, [F.desc("num_reviews"), F.asc_nulls_last("main_category")], n
    )


def get_top_category_names(
    reviews: DataFrame, n: int = TOP_CATEGORIES
) -> tuple[str | None, ...]:
    """Collect the names from ``get_top_categories`` into a tuple, most frequent first."""
    rows = sorted(get_top_categories(reviews, n).collect(), key=lambda row: row.place)
    return tuple(row.main_category for row in rows)


def category_flag(category: str | None) -> Column:
    """Return an indicator that is 1 where ``main_category`` equals ``category``, otherwise 0."""
    return flag(F.col("main_category") == F.lit(category))


def build_category_columns(categories: Sequence[str | None]) -> list[CategoryColumn]:
    """Generate a column name for each non-null category, appending its rank until it is unique.

    Collision checks ignore case because Spark column names are case-insensitive.
    """
    columns, used_names = [], set()
    for rank, category in enumerate(categories, start=1):
        if category is not None:
            name = NAME_PREFIX + category.translate(NAME_REPLACEMENTS)[:NAME_LENGTH]
            while name.lower() in used_names:
                name += f"_{rank}"
            columns.append(CategoryColumn(rank, category, name))
            used_names.add(name.lower())
    return columns


def with_category_columns(
    reviews: DataFrame, categories: Sequence[str | None]
) -> DataFrame:
    """Add one indicator column per non-null category."""
    columns = build_category_columns(categories)
    return reviews.withColumns(
        {column.name: category_flag(column.category) for column in columns}
    )


def one_hot_encode(reviews: DataFrame, categories: Sequence[str | None]) -> DataFrame:
    """Return one ``(review_id, place, column_name, flag)`` row per review and non-null category.

    Unlike ``with_category_columns``, this produces a schema that does not depend on the data.
    """
    flag_structs = [
        F.struct(
            F.lit(column.place), F.lit(column.name), category_flag(column.category)
        )
        for column in build_category_columns(categories)
    ]
    flag_array = F.array(*flag_structs).cast(
        "array<struct<place:int,column_name:string,flag:int>>"
    )
    return reviews.select("review_id", F.inline(flag_array))
