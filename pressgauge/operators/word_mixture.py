"""Expectation maximisation (EM) for a mixture of unigrams on a single in-memory block of documents."""

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

# Added to every word's count and split across topics in proportion to their size. This is the only smoothing,
# regardless of corpus size. It prevents a few rare words from locking a document into its initial topic.
PSEUDOCOUNT = 60

# EM has converged when an iteration improves the log likelihood by less than this many nats per word.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

_INITIAL_TOPICS_MULTIPLIER = 3


@dataclass(frozen=True)
class Block:
    """Documents stored as a flat array of term IDs (``words``), with a length and a term weight per document."""

    words: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    def chances(
        self, counts: np.ndarray, topic_totals: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """E-step: return the topic-by-document posteriors and the log likelihood gain over a model without topics.

        ``counts`` is the topic-by-word matrix for this block's vocabulary. ``topic_totals`` covers the full vocabulary.
        """
        log_lifts = _log_lifts(
            counts, counts.sum(axis=0), (topic_totals / topic_totals.sum())[:, None]
        )
        offsets = np.cumsum(self.lengths) - self.lengths
        logits = self.weights * np.stack(
            [np.add.reduceat(topic.take(self.words), offsets) for topic in log_lifts]
        )
        max_logits = logits.max(axis=0)
        exp_logits = np.exp(logits - max_logits)
        return exp_logits / exp_logits.sum(axis=0), float(
            (max_logits + np.log(exp_logits.mean(axis=0))).sum()
        )

    def counts(self, posteriors: np.ndarray) -> np.ndarray:
        """M-step: return the expected topic-by-word counts, given each document's topic posteriors."""
        return np.stack(
            [
                np.bincount(self.words, np.repeat(doc_weights, self.lengths))
                for doc_weights in posteriors * self.weights
            ]
        )

    def search(self, k: int, seed: list[int]) -> tuple[np.ndarray, float]:
        """Fit ``k`` topics from one random initialisation and return their counts and log likelihood.

        Plain EM tends to split one true topic and merge two others. To avoid this, start with extra topics and
        greedily merge the pair that loses the least likelihood until ``k`` remain.
        """
        posteriors = np.random.default_rng(seed).dirichlet(
            [0.1] * _INITIAL_TOPICS_MULTIPLIER * k, len(self.lengths)
        )
        counts, _ = self._converge(self.counts(posteriors.T), 20 * TOLERANCE)
        return self._converge(_merge_closest_topics(counts, k), TOLERANCE)

    def _converge(
        self, counts: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, float]:
        history = []
        for _ in range(MAX_ITERATIONS):
            posteriors, log_likelihood = self.chances(counts, counts.sum(axis=1))
            counts = self.counts(posteriors)
            history.append(log_likelihood / counts.sum())
            # Similar initial topics separate slowly, so small deltas indicate convergence only if they are shrinking.
            deltas = np.abs(np.diff(history[-3:]))
            if len(deltas) == 2 and deltas[1] <= deltas[0] <= tolerance:
                return counts, log_likelihood
        raise ArithmeticError(f"the topics did not converge in {MAX_ITERATIONS} passes")


def _log_lifts(
    counts: np.ndarray, word_totals: np.ndarray, topic_shares: np.ndarray
) -> np.ndarray:
    """Return the smoothed log ratio of each word's probability in a topic to its probability in the corpus.

    ``topic_shares`` is each topic's fraction of the total word count.
    """
    return np.log(
        (counts / np.maximum(topic_shares, 1e-12) + PSEUDOCOUNT)
        / (word_totals + PSEUDOCOUNT)
    )


def _merge_closest_topics(counts: np.ndarray, k: int) -> np.ndarray:
    word_totals, topic_shares = counts.sum(axis=0), counts.sum(axis=1) / counts.sum()
    # Words that occur only once carry no information about topic similarity.
    repeated_counts, word_totals = (
        counts.compress(word_totals > 1.5, axis=1),
        word_totals[word_totals > 1.5],
    )

    @cache
    def score(group: tuple[int, ...]) -> float:
        merged_counts = repeated_counts[list(group)].sum(axis=0)
        return merged_counts @ _log_lifts(
            merged_counts, word_totals, topic_shares[list(group)].sum()
        )

    groups = [(topic,) for topic in range(len(counts))]
    while len(groups) > k:
        closest = min(
            combinations(groups, 2),
            key=lambda pair: score(pair[0]) + score(pair[1]) - score(pair[0] + pair[1]),
        )
        groups = [
            *(group for group in groups if group not in closest),
            closest[0] + closest[1],
        ]
    return np.stack([counts[list(group)].sum(axis=0) for group in groups])
