"""Batched inference of each document's languages and their mixture proportions.

A document is a sequence of monolingual spans. Expectation-maximisation (EM) estimates the
maximum-likelihood proportions. Greedy forward selection adds languages to a document for as long
as each improves the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", 2014).
"""

from dataclasses import dataclass

import numpy as np

from cohortwise.llm.batches import sizes_to_offsets, concat_ranges

MAX_ROUNDS = 100
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Spans:
    """Log-likelihoods of shape (language, span), span lengths, and span counts per document.

    Every document has at least one span.
    """

    log_likelihoods: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values by document."""
        return np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1], axis=-1)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's values for each of its spans."""
        return np.repeat(values, self.counts, axis=-1)

    def of(self, doc_indices: np.ndarray) -> "Spans":
        """Select the spans of the given documents."""
        indices = concat_ranges(
            sizes_to_offsets(self.counts)[doc_indices], self.counts[doc_indices]
        )
        return Spans(
            self.log_likelihoods[:, indices],
            self.lengths[indices],
            self.counts[doc_indices],
        )

    def responsibilities(
        self, proportions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the language posteriors for each span and the log-likelihood of each document."""
        with np.errstate(divide="ignore"):
            log_joint = self.log_likelihoods + self.spread(np.log(proportions))
        max_log_joint = log_joint.max(axis=0)
        weights = np.exp(log_joint - max_log_joint)
        evidence = weights.sum(axis=0)
        return weights / evidence, self.total(max_log_joint + np.log(evidence))


def fit_proportions(spans: Spans, allowed: np.ndarray) -> np.ndarray:
    """Run EM over the ``allowed`` (language, document) pairs, weighting spans by length.

    Convergence is checked per document, so results do not depend on the rest of the batch.
    """
    proportions = allowed / allowed.sum(axis=0)
    active_docs = np.arange(len(spans.counts))
    for _ in range(MAX_ROUNDS):
        responsibilities, _ = spans.responsibilities(proportions[:, active_docs])
        updated = spans.total(responsibilities * spans.lengths) / spans.total(
            spans.lengths
        )
        unconverged = np.flatnonzero(
            np.abs(updated - proportions[:, active_docs]).max(axis=0) > TOLERANCE
        )
        proportions[:, active_docs] = updated
        if not len(unconverged):
            break
        spans = spans.of(unconverged)
        active_docs = active_docs[unconverged]
    return proportions


def select_mixture(spans: Spans, penalty: float) -> np.ndarray:
    """Return proportions of shape (language, document), with zero for unselected languages.

    Selection starts with the most likely single language. The others are tried by descending share
    in the full mixture, and each incurs a cost of ``penalty * log(1 + characters)``.
    """
    monolingual_scores = spans.total(spans.log_likelihoods)
    selected = np.arange(len(monolingual_scores))[:, None] == monolingual_scores.argmax(
        axis=0
    )
    proportions = selected.astype(float)
    log_likelihood = monolingual_scores.max(axis=0)
    full_mixture = fit_proportions(spans, np.ones_like(selected))
    cost = penalty * np.log1p(spans.total(spans.lengths))
    active_docs = np.arange(len(spans.counts))
    for _ in range(len(monolingual_scores) - 1):
        trial_mask = selected[:, active_docs]
        candidate = np.where(trial_mask, -1, full_mixture[:, active_docs]).argmax(
            axis=0
        )
        trial_mask[candidate, np.arange(len(active_docs))] = True
        fitted = fit_proportions(spans, trial_mask)
        _, trial_log_likelihood = spans.responsibilities(fitted)
        improved = np.flatnonzero(
            trial_log_likelihood - cost[active_docs] > log_likelihood[active_docs]
        )
        if not len(improved):
            break
        spans = spans.of(improved)
        active_docs = active_docs[improved]
        selected[:, active_docs], proportions[:, active_docs] = (
            trial_mask[:, improved],
            fitted[:, improved],
        )
        log_likelihood[active_docs] = trial_log_likelihood[improved]
    return proportions
