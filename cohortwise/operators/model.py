"""A fitted clustering model, represented by feature scales and labelled centres.

Scoring uses column expressions, so it needs no join or shuffle and supports both batch and
streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.distances import (
    point_array,
    array_argmin,
    scaled,
    squared_distances,
)
from cohortwise.functions.numbers import nan_to_null
from cohortwise.functions.planning import evaluate_once

Point = tuple[float, ...]

# Approximate number of squared differences that fit within the JVM's compiled method size limit.
_TERMS_PER_STEP = 80


@dataclass(frozen=True)
class FeatureSpace:
    """Feature columns and their scaling divisors. A scale of 0 marks a constant feature."""

    features: tuple[str, ...]
    scales: tuple[float, ...]

    @classmethod
    def unscaled(cls, features: Sequence[str]) -> "FeatureSpace":
        """Create a feature space that applies no scaling."""
        return cls(tuple(features), (1.0,) * len(features))

    @classmethod
    def standardized(cls, df: DataFrame, features: Sequence[str]) -> "FeatureSpace":
        """Create a feature space scaled by sample standard deviation in ``df``, without centring."""
        # Detect constant features by min and max, since rounding error can make their stddev nonzero.
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_samp(name)) for name in features
        ]
        # Round off the last digits, which depend on the partition merge order.
        scales = [float(f"{stddev or 0:.12e}") for stddev in df.agg(*stddevs).first()]
        return cls(tuple(features), tuple(scales))

    def coordinates(self) -> list[Column]:
        """Return the scaled feature columns. Constant features become 0."""
        return [scaled(*axis) for axis in zip(self.features, self.scales, strict=True)]

    def with_distances(self, df: DataFrame, points: Sequence[Point]) -> DataFrame:
        """Add a ``distances`` array of each row's squared distances to the scaled ``points``.

        Null features produce NaN distances, which avoids a null check for every term.
        """
        nan = F.lit(float("nan"))
        axes = {
            f"_axis_{i}": F.coalesce(value, nan)
            for i, value in enumerate(self.coordinates())
        }
        scaled_df, chunk_cols = df.withColumns(axes), []
        chunk_size = max(1, _TERMS_PER_STEP // len(axes))
        # The chunks also block pushdown of nearest-point filters through the axis columns, which
        # would make the optimizer infer a constraint for every subset of those columns.
        for offset in range(0, len(points), chunk_size):
            chunk_cols.append(f"_distances_{offset}")
            chunk_distances = squared_distances(
                list(axes), points[offset : offset + chunk_size]
            )
            scaled_df = scaled_df.withColumn(
                chunk_cols[-1], evaluate_once(chunk_distances)
            )
        return scaled_df.withColumn("distances", F.concat(*chunk_cols)).drop(
            *axes, *chunk_cols
        )


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres keyed by label, with their feature space and training iteration count."""

    space: FeatureSpace
    centres: Mapping[int, Point]
    iterations: int = 0

    @property
    def labels(self) -> list[int]:
        """The labels in ascending order."""
        return sorted(self.centres)

    @property
    def points(self) -> list[Point]:
        """The centres in the order of ``labels``."""
        return [self.centres[label] for label in self.labels]

    def assign(self, df: DataFrame, label_col: str = "prediction") -> DataFrame:
        """Add the nearest centre's label and the ``squared_distance`` to it.

        Ties resolve to the smallest label, and rows with a null feature get a null label. A model
        with no centres returns an empty DataFrame.
        """
        if not self.centres:
            placeholder_cols = {
                label_col: F.lit(None).cast("bigint"),
                "squared_distance": F.lit(0.0),
            }
            return df.limit(0).withColumns(placeholder_cols)
        distance = nan_to_null(F.array_min("distances"))
        nearest_label = F.get(F.lit(self.labels), array_argmin("distances")).cast(
            "bigint"
        )
        output_cols = {
            label_col: F.when(F.isnotnull(distance), nearest_label),
            "squared_distance": distance,
        }
        return (
            self.space.with_distances(df, self.points)
            .withColumns(output_cols)
            .drop("distances")
        )

    def with_centre(
        self, assigned_df: DataFrame, label_col: str = "prediction"
    ) -> DataFrame:
        """Add the scaled ``centre`` of each row's cluster, and the iteration count as ``rounds``."""
        labels = F.lit(self.labels).cast("array<bigint>")
        centres_by_label = F.map_from_arrays(labels, point_array(self.points))
        return assigned_df.withColumns(
            {
                "centre": F.try_element_at(centres_by_label, F.col(label_col)),
                "rounds": F.lit(self.iterations),
            }
        )
