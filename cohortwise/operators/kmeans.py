"""Fitting Euclidean k-means models.

Fits run on weighted distinct points rather than on rows. Billions of users share a few thousand
combinations of counts, so one aggregation makes every later iteration nearly free, and a point
that a third of all rows share becomes one row with a large weight.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.functions.numbers import finite_or_null
from cohortwise.operators.frames import cached
from cohortwise.operators.model import ClusterModel, FeatureSpace, Point
from cohortwise.session import run_concurrently

DEFAULT_K = 4
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# Sampling passes of the start. MLlib's default of two is used up by two outliers, such as crawlers.
INIT_STEPS = 4

_VECTOR = "scaled_vector"


class ClusterFit(NamedTuple):
    """The rows nearest to one centre: their number, summed squared distance and mean."""

    size: int
    cost: float
    mean: Point


@dataclass(frozen=True)
class KMeansFit:
    """A model and, by label, how the training rows fall to its centres."""

    model: ClusterModel
    clusters: dict[int, ClusterFit]

    @property
    def size(self) -> int:
        """The number of training rows."""
        return sum(cluster.size for cluster in self.clusters.values())

    @property
    def cost(self) -> float:
        """The within-cluster sum of squared distances."""
        return math.fsum(cluster.cost for cluster in self.clusters.values())


@dataclass(frozen=True)
class TrainingSet:
    """Cached distinct feature values with a ``weight`` each; see ``training_set``."""

    points: DataFrame
    space: FeatureSpace
    distinct: int

    @cached_property
    def cluster_totals(self) -> list[Column]:
        """The fields of a ``ClusterFit`` as aggregates over assigned points."""
        weight, size = F.col("weight"), F.sum("weight")
        mean = [F.sum(weight * value) / size for value in self.space.coordinates()]
        return [size, F.sum(weight * F.col("squared_distance")), F.array(*mean)]


def _partition_count(points: int) -> int:
    """Tasks of 10,000 points up to a hundred of them; then both grow, to a million per task.

    The number of cores plays no part, since the layout decides what a seeded start draws.
    """
    smallest_tasks = math.ceil(points / 10_000)
    return max(
        1, min(smallest_tasks, math.isqrt(points // 100)), math.ceil(points / 1_000_000)
    )


def build_training_set(
    rows: DataFrame, space: FeatureSpace
) -> AbstractContextManager[TrainingSet]:
    """Collapse rows into weighted points, cached for any number of fits inside the block.

    Seeded sampling depends on how rows are partitioned and ordered. The points are laid out by
    their values alone, so a rerun gives the same model on any cluster and from any file layout.
    """
    return _cache_weighted_points(rows, space.features, lambda: space)


def build_standardized_training_set(
    rows: DataFrame, features: Sequence[str]
) -> AbstractContextManager[TrainingSet]:
    """``training_set`` at unit spread, which is measured while the points are being collapsed."""
    return _cache_weighted_points(
        rows, features, lambda: FeatureSpace.standardized(rows, features)
    )


@contextmanager
def _cache_weighted_points(
    rows: DataFrame, features: Sequence[str], find_space: Callable[[], FeatureSpace]
) -> Iterator[TrainingSet]:
    weighted = rows.groupBy(*features).agg(F.count("*").alias("weight"))
    with cached(weighted):
        counts = weighted.agg(
            F.count("*"), F.count(finite_or_null(sum(map(F.col, features), F.lit(0.0))))
        )
        space, (distinct, usable) = run_concurrently(
            rows.sparkSession, [find_space, counts.first]
        )
        if usable < distinct:
            raise InvalidInputError(
                "cannot cluster rows with null, NaN or infinite features"
            )
        spread = weighted.repartition(_partition_count(distinct), *space.features)
        # MLlib takes a cached table as it is, but would copy any projection of it for every fit.
        vector = array_to_vector(F.array(*space.coordinates())).alias(_VECTOR)
        with cached(
            spread.sortWithinPartitions(*space.features).select("*", vector)
        ) as points:
            yield TrainingSet(points, space, distinct)


def evaluate_model(data: TrainingSet, model: ClusterModel) -> KMeansFit:
    """Assign the points to a model's centres in one pass; empty clusters are not listed."""
    rows = (
        model.assign(data.points)
        .groupBy("prediction")
        .agg(*data.cluster_totals)
        .collect()
    )
    return KMeansFit(
        model,
        {label: ClusterFit(size, cost, tuple(at)) for label, size, cost, at in rows},
    )


def refine_centres(
    data: TrainingSet, start: ClusterModel, max_iterations: int = MAX_ITERATIONS
) -> KMeansFit:
    """Move a model's centres to their points' means until they settle, keeping their labels.

    MLlib's DataFrame k-means cannot start from given centres, hence this loop. A centre without
    points stays where it is. The clusters reported are those of the last iteration's assignment.
    """
    fit = KMeansFit(replace(start, iterations=0), {})
    for iteration in range(1, max_iterations + 1):
        old = fit.model.centres
        clusters = evaluate_model(data, fit.model).clusters
        new = {**old, **{label: cluster.mean for label, cluster in clusters.items()}}
        fit = KMeansFit(ClusterModel(start.space, new, iteration), clusters)
        if all(math.dist(old[label], new[label]) <= TOLERANCE for label in old):
            break
    return fit


def fit_kmeans(
    data: TrainingSet,
    k: int = DEFAULT_K,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansFit:
    """``k`` non-empty clusters, fewer only with fewer distinct points, numbered by centre."""
    if k < 2:
        raise InvalidInputError(f"k must be at least 2, not {k}")
    if not data.distinct:
        return KMeansFit(ClusterModel(data.space, {}), {})
    # The default block solver fails when the start finds fewer than k centres.
    estimator = KMeans(
        k=k, seed=seed, featuresCol=_VECTOR, weightCol="weight", solver="row"
    )
    estimator.setParams(initSteps=INIT_STEPS, maxIter=max_iterations, tol=TOLERANCE)
    fitted = estimator.fit(data.points)
    centres = [tuple(centre.tolist()) for centre in fitted.clusterCenters()]
    return _reseed_empty_clusters(
        data, centres, fitted.summary.numIter, k, max_iterations
    )


def _reseed_empty_clusters(
    data: TrainingSet, centres: list[Point], spent: int, k: int, allowed: int
) -> KMeansFit:
    """Drop centres without points, and start missing ones at the worst-served points.

    MLlib's sampled start can come up short when a few outliers draw all samples, and a centre can
    lose all its points. New centres settle within what is left of the ``allowed`` iterations.
    """
    while True:
        fit = evaluate_model(
            data, ClusterModel(data.space, dict(enumerate(sorted(centres))), spent)
        )
        used = [fit.model.centres[label] for label in sorted(fit.clusters)]
        if len(used) < min(k, data.distinct) and fit.cost > 0:
            start = dict(
                enumerate([*used, _find_farthest_point(data.points, fit.model)])
            )
            settled = refine_centres(
                data, ClusterModel(data.space, start), allowed - spent
            ).model
            centres = settled.points
            spent = spent + settled.iterations
        elif len(used) < len(centres):
            centres = used
        else:
            return fit


def _find_farthest_point(points: DataFrame, model: ClusterModel) -> Point:
    ranked = model.assign(points).orderBy(
        F.desc("squared_distance"), *model.space.features
    )
    return tuple(ranked.select(*model.space.coordinates()).first())


def train(rows: DataFrame, space: FeatureSpace, k: int = DEFAULT_K) -> KMeansFit:
    """Fit one model to a feature table."""
    with build_training_set(rows, space) as data:
        return fit_kmeans(data, k)
