"""Parquet tables sorted by an integer key, so that a batch scans only the relevant key ranges.

A streaming batch contains a dense range of new ids and a few sparse, late-arriving ones. A single
min/max range would span days of history, so several ranges are used instead. Spark prunes the
partitions outside these ranges, and Parquet's page index skips irrelevant pages within a file.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.sources.files import overwrite_writer
from cohortwise.storage import join_path, exists

MAX_RANGES = 64
PAGE_ROWS = 256
BAND_ROWS = 1 << 14

_BAND_BITS = 14
_FIRST, _LAST = "band_first", "band_last"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

KeyRanges = Sequence[tuple[int, int]]


def key_ranges(batch_df: DataFrame, key: str) -> KeyRanges:
    """Return up to ``MAX_RANGES`` ranges covering a batch's keys, split at the widest gaps."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = F.shiftright(key, max(0, (max_key - min_key).bit_length() - _BAND_BITS))
    bucket_bounds = (
        batch_df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key))
    )
    _, starts, ends = zip(*sorted(bucket_bounds.collect()), strict=True)
    indices_by_gap = sorted(
        range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
    )
    splits = sorted(indices_by_gap[: MAX_RANGES - 1])
    return [
        (starts[a], ends[b - 1])
        for a, b in zip([0, *splits], [*splits, len(ends)], strict=True)
    ]


def _balanced_bands(df: DataFrame, key: str) -> KeyRanges:
    """Split the full key space into bands of similar row count, at most one per shuffle partition.

    Fixed-width bands would create a separate partition directory for each sparse key.
    """
    max_bands = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = F.expr(
        f"array({', '.join(f'{i} / {max_bands}' for i in range(max_bands))})"
    )
    count, quantiles = df.agg(F.count(key), F.percentile_approx(key, fractions)).first()
    step = math.ceil(max_bands * BAND_ROWS / max(1, count))
    bounds = sorted(set((quantiles or [])[step::step]) - {_LOWEST})
    return list(
        zip(
            [_LOWEST, *bounds],
            [*(bound - 1 for bound in bounds), _HIGHEST],
            strict=True,
        )
    )


def _band_index_sql(key: str, bands: KeyRanges) -> str:
    """Build SQL that finds a key's band by binary search. Null keys map to the last band."""
    if len(bands) == 1:
        return f"named_struct('{_FIRST}', {bands[0][0]}L, '{_LAST}', {bands[0][1]}L)"
    lower = bands[: len(bands) // 2]
    upper = bands[len(bands) // 2 :]
    return f"if({key} < {upper[0][0]}L, {_band_index_sql(key, lower)}, {_band_index_sql(key, upper)})"


def write_sorted(df: DataFrame, key: str, path: str, banded: bool = True) -> None:
    """Overwrite a table with Parquet files that are sorted by key and use small pages.

    If ``banded``, the table is range-partitioned by the first and last key of each row's band.
    """
    partition_cols = [_FIRST, _LAST] if banded else []
    if banded:
        bounds = F.expr(_band_index_sql(key, _balanced_bands(df, key)))
        df = df.withColumns(
            {name: bounds[name] for name in partition_cols}
        ).repartition(*partition_cols)
    writer = overwrite_writer(
        df.sortWithinPartitions(*partition_cols, key), path
    ).partitionBy(*partition_cols)
    writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)


def _scan(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Union several tables with their band columns, which are null for unpartitioned tables.

    Spark needs a separate scan for each partitioned table; unpartitioned tables can share one.
    """
    partitioned_paths = [
        path for path in paths if exists(spark, join_path(path, f"{_FIRST}=*"))
    ]
    unpartitioned_paths = [path for path in paths if path not in partitioned_paths]
    reader = spark.read.schema(f"{schema}, {_FIRST} bigint, {_LAST} bigint")
    scans = [reader.parquet(path) for path in partitioned_paths]
    if unpartitioned_paths or not partitioned_paths:
        scans.append(reader.parquet(*unpartitioned_paths))
    return reduce(DataFrame.unionByName, scans)


def _overlaps_any_range(start_col: str, end_col: str, ranges: KeyRanges) -> Column:
    predicates = (
        f"{end_col} >= {low} AND {start_col} <= {high}" for low, high in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


def read_sorted(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read all rows from tables written by ``write_sorted``."""
    return _scan(spark, paths, schema).drop(_FIRST, _LAST)


def read_key_ranges(
    spark: SparkSession, paths: Sequence[str], schema: str, key: str, ranges: KeyRanges
) -> DataFrame:
    """Read the rows within the given key ranges from tables written by ``write_sorted``."""
    pruned_df = _scan(spark, paths, schema).filter(
        F.isnull(_FIRST) | _overlaps_any_range(_FIRST, _LAST, ranges)
    )
    return pruned_df.filter(_overlaps_any_range(key, key, ranges)).drop(_FIRST, _LAST)
