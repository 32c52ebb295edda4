"""A conditional random field over trees, with exact inference by sum-product message passing.

Each node is boilerplate (0) or content (1). Node features give the log-odds of content, and
pairwise potentials couple each node's state to its parent's. Trees are batched into one forest, so
each pass takes one vectorised step per level regardless of the number of pages.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 200
_LEARNING_RATE = 0.15
_PRIOR_VARIANCE = 25.0


@dataclass(frozen=True)
class Forest:
    """Features, parent index and depth of each node in a batch of trees. Roots have depth 0."""

    features: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, excluding the roots."""
        order = np.argsort(self.depths.astype(np.uint16), kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])[1:]


@dataclass(frozen=True)
class TreeModel:
    """Feature ``weights`` and ``edges`` log-potentials indexed by (parent state, child state)."""

    weights: np.ndarray
    edges: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal content probability and expected edge counts per state pair.

        States are binary, so each message is a scalar contribution to the log-odds of content.
        """
        (both_off, child_on), (parent_on, both_on) = self.edges
        beliefs = forest.features @ self.weights
        upward = np.zeros(len(beliefs))
        levels = forest.levels()
        for level in reversed(levels):
            child_logits = beliefs[level]
            upward[level] = np.logaddexp(parent_on, both_on + child_logits)
            upward[level] -= np.logaddexp(both_off, child_on + child_logits)
            np.add.at(beliefs, forest.parents[level], upward[level])

        edge_counts = np.zeros(4)
        for level in levels:
            child_logits = beliefs[level]
            parent_logits = beliefs[forest.parents[level]] - upward[level]
            joint = self.edges.reshape(4, 1) + np.stack(
                [
                    0 * child_logits,
                    child_logits,
                    parent_logits,
                    parent_logits + child_logits,
                ]
            )
            joint = np.exp(joint - joint.max(axis=0))
            edge_counts += (joint / joint.sum(axis=0)).sum(axis=1)
            downward = np.logaddexp(child_on, both_on + parent_logits)
            beliefs[level] += downward - np.logaddexp(
                both_off, parent_on + parent_logits
            )
        return np.exp(-np.logaddexp(0, -beliefs)), edge_counts.reshape(2, 2)


def fit_tree_model(forest: Forest, labels: np.ndarray) -> TreeModel:
    """Maximise the likelihood of the node labels under a Gaussian prior using Adam.

    The log-likelihood gradient is the observed minus the expected sufficient statistics.
    """
    children = np.flatnonzero(forest.depths)
    observed_edge_counts = np.bincount(
        2 * labels[forest.parents[children]] + labels[children], minlength=4
    )
    observed = np.concatenate([labels @ forest.features, observed_edge_counts])
    params, first_moment, second_moment = np.zeros((3, len(observed)))

    def build_model() -> TreeModel:
        return TreeModel(params[:-4], params[-4:].reshape(2, 2))

    for step in range(1, _NUM_ITERATIONS + 1):
        marginals, edge_counts = build_model().infer(forest)
        expected = np.concatenate([marginals @ forest.features, edge_counts.ravel()])
        gradient = observed - expected - params / _PRIOR_VARIANCE
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params = params + _LEARNING_RATE * (
            1 - step / _NUM_ITERATIONS
        ) * first_moment / (np.sqrt(second_moment) + 1e-9)
    return build_model()
