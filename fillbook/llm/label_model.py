"""A generative label model for weak supervision, fitted to vote pattern counts by expectation-maximization (EM).

Given the latent label, each voter (labeling function) fires with its own probability, which may also depend on one
parent voter. These dependencies form the maximum spanning tree over conditional mutual information (Friedman, Geiger
and Goldszmidt, "Bayesian Network Classifiers", 1997), which avoids double-counting correlated voters.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of noisy voters.

    ``rates[label, voter, parent fired]`` is the probability that a voter fires. The first voter has no parent.
    """

    prior: np.ndarray
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        guesses: np.ndarray,
        iterations: int = 30,
    ) -> "LabelModel":
        """Fit the model to the patterns in ``votes`` and their ``counts``, using ``guesses`` as initial posteriors.

        ``labels`` is 0 or 1 for labeled patterns and NaN otherwise. Unlabeled patterns are downweighted so that their
        total weight never exceeds that of the labeled ones. If there are no labels, voters are first treated as
        conditionally independent to estimate their accuracies, and dependencies are added afterwards.
        """
        is_labeled = ~np.isnan(labels)
        n_labeled = counts[is_labeled].sum()
        n_unlabeled = counts[~is_labeled].sum()
        weights = np.where(
            is_labeled | (n_labeled == 0),
            counts,
            counts * min(n_labeled / max(n_unlabeled, 1), 1),
        )
        posteriors = guesses
        for with_dependencies in [False] * iterations * int(n_labeled == 0) + [
            True
        ] * iterations:
            posteriors = np.where(is_labeled, labels, posteriors)
            model = cls._most_likely(
                votes,
                np.array([1 - posteriors, posteriors]) * weights,
                with_dependencies,
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            :,
            np.arange(len(self.parents)),
            _parent_fired(votes, self.parents).astype(int),
        ]
        log_neg, log_pos = np.log(self.prior)[:, None] + np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(log_pos - log_neg)

    def precisions(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Estimate each voter's precision: the fraction of its positive votes where the label is 1."""
        return (counts * self.posterior(votes)) @ votes / np.maximum(counts @ votes, 1)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, soft_counts: np.ndarray, with_dependencies: bool
    ) -> "LabelModel":
        """Run the M-step, where ``soft_counts[y, i]`` is the expected count of pattern ``i`` with label ``y``."""
        parents = (
            _build_dependency_tree(votes, soft_counts)
            if with_dependencies
            else np.full(votes.shape[1], -1)
        )
        totals = soft_counts.sum(axis=1) + 2 * _SMOOTHING
        # Smooth each rate towards a coarser estimate so that unseen combinations add no spurious evidence.
        marginal_rates = (soft_counts.sum(axis=0) @ votes + _SMOOTHING) / totals.sum()
        label_rates = (soft_counts @ votes + 2 * _SMOOTHING * marginal_rates) / totals[
            :, None
        ]
        fired = _parent_fired(votes, parents)
        rates = [
            (soft_counts @ (votes & mask) + label_rates) / (soft_counts @ mask + 1)
            for mask in (~fired, fired)
        ]
        return cls(totals / totals.sum(), parents, np.stack(rates, axis=2))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _parent_fired(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _build_dependency_tree(votes: np.ndarray, soft_counts: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree over conditional mutual information (-1 for the root)."""
    n_voters = votes.shape[1]
    outcomes = np.hstack([~votes, votes]).astype(float)
    mutual_info = np.zeros((n_voters, n_voters))
    for counts in soft_counts:
        joint = (outcomes.T * counts) @ outcomes + 1e-9
        marginal = counts @ outcomes + 2e-9
        terms = joint * np.log(
            joint * (counts.sum() + 4e-9) / np.outer(marginal, marginal)
        )
        mutual_info += terms.reshape(2, n_voters, 2, n_voters).sum(axis=(0, 2))
    parents = np.full(n_voters, -1)
    in_tree = np.arange(n_voters) == 0
    while not in_tree.all():
        edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
