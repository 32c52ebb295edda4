"""Brute-force reference implementations of clustering computations for small arrays."""

import numpy as np
import pyarrow as pa


def to_matrix(table: pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    """Convert the given columns to a float matrix with one row per table row."""
    return np.array([table[name].to_pylist() for name in columns], dtype=float).T


def standardize(points: np.ndarray) -> np.ndarray:
    """Divide each column by its sample standard deviation; constant columns become 0."""
    if len(points) < 2:
        return np.zeros_like(points)
    has_variance = np.ptp(points, axis=0) > 0
    return np.divide(
        points,
        points.std(axis=0, ddof=1),
        out=np.zeros_like(points),
        where=has_variance,
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances with shape ``(len(points), len(other_points))``."""
    return ((points[:, None, :] - np.asarray(other_points)[None, :, :]) ** 2).sum(
        axis=2
    )


def lloyd_step(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration and return the updated centroids and cluster assignments."""
    assignments = squared_distances(points, centroids).argmin(axis=1)
    new_centroids = np.array(centroids)
    for index in set(assignments):
        new_centroids[index] = points[assignments == index].mean(axis=0)
    return new_centroids, assignments


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score using squared Euclidean distance."""
    scores = np.zeros(len(points))
    for i, distances in enumerate(squared_distances(points, points)):
        same_cluster = labels == labels[i]
        if same_cluster.sum() > 1:
            intra_dist = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            inter_dist = min(
                distances[labels == other].mean()
                for other in set(labels[~same_cluster])
            )
            scores[i] = (
                0
                if intra_dist == inter_dist
                else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            )
    return scores


def assert_valid_kmeans_fit(
    points: np.ndarray, centroids: list, k: int, iterations: int
) -> float:
    """Assert that the centroids are a completed k-means fit with no empty cluster; return its cost."""
    distances = squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    cost = distances.min(axis=1).sum()
    assert len(set(labels)) == len(centroids) == min(k, len(np.unique(points, axis=0)))
    assert 1 <= iterations <= 20
    clusters = [points[labels == label] for label in range(len(centroids))]
    cost_at_means = sum(((rows - rows.mean(axis=0)) ** 2).sum() for rows in clusters)
    assert cost_at_means + 1e-12 >= cost * (0.75 if iterations == 20 else 0.99)
    return cost


def assert_clustered(result: pa.Table, label_col: str, points: np.ndarray) -> None:
    """Assert that the label, ``centre`` and ``rounds`` columns are a valid k=4 fit of the points."""
    assert len(result) == len(points)
    if len(result):
        labels = result[label_col].to_pylist()
        centroid_by_label = dict(zip(labels, result["centre"].to_pylist(), strict=True))
        centroids = [
            centroid_by_label[label] for label in range(len(centroid_by_label))
        ]
        (iterations,) = set(result["rounds"].to_pylist())
        assert_valid_kmeans_fit(points, centroids, 4, iterations)
        assert squared_distances(points, centroids).argmin(axis=1).tolist() == labels
