"""Equi-joins that use salting to handle key skew in the larger table.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Most joins here look up counts that were just aggregated on the join key, which AQE does not split,
so hot keys are detected and salted explicitly. The lookup side can only be skewed if it is not
aggregated, and AQE does handle that case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.sizing import (
    ONE_TASK_BYTES,
    estimate_size_bytes,
    will_broadcast,
)

HOT_KEY_ROWS = 50_000
SAMPLE_FRACTION = 0.01

# Any key outside the 1,000 most frequent accounts for under 0.1% of rows and is joined unsalted.
MAX_HOT_KEYS = 1_000

_SALT = "_salt"


def hot_keys(df: DataFrame, key: str) -> list:
    """Sample ``df`` for ``key`` values, including null, with an estimated ``HOT_KEY_ROWS`` rows or more."""
    if estimate_size_bytes(df) <= ONE_TASK_BYTES:
        return []
    sample_counts = df.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.filter(
        F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION
    )
    return [
        row[key]
        for row in hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def _null_safe_isin(key: str, values: list) -> Column:
    is_in_values = F.col(key).isin([value for value in values if value is not None])
    return is_in_values | F.col(key).isNull() if None in values else is_in_values


def split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a hot key and all remaining rows."""
    hot_key_values = hot_keys(df, key)
    is_hot = (
        F.coalesce(_null_safe_isin(key, hot_key_values), F.lit(False))
        if hot_key_values
        else F.lit(False)
    )
    return df.filter(is_hot), df.filter(~is_hot)


def salted_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_values: list,
    salts: int,
    how: str = "inner",
) -> DataFrame:
    """Join with each hot key split into ``salts`` buckets and its lookup rows replicated to each.

    The salt is derived from the input partition id. Unlike a row hash, it also distributes
    duplicate rows, and unlike a random salt, it is deterministic across task retries.
    """
    if not hot_key_values:
        return large_df.join(lookup_df, key, how)
    is_hot = _null_safe_isin(key, hot_key_values)
    partition_salt = F.when(is_hot, F.spark_partition_id() % salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, salts - 1).otherwise(0))
    )
    return (
        large_df.withColumn(_SALT, partition_salt)
        .join(lookup_df.withColumn(_SALT, exploded_salts), [key, _SALT], how)
        .drop(_SALT)
    )


def skew_aware_join(
    large_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Compute ``large_df.join(lookup_df, key, how)``, salting hot keys to spread them across tasks.

    A lookup table within the session's broadcast threshold needs no shuffle. Otherwise the join key
    of ``large_df`` is sampled first, so pass a materialized table rather than an expensive plan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be salted, not {how!r}")
    hot_key_values = [] if will_broadcast(lookup_df) else hot_keys(large_df, key)
    salts = int(large_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(large_df, lookup_df, key, hot_key_values, salts, how)
