"""A generative label model for noisy, correlated voters, and a linear classifier for soft labels.

Based on Ratner, De Sa, Wu, Selsam and Ré, "Data Programming", 2016. A row's latent class
generates the votes. Each voter (labelling function) depends on the class and on one other voter.
The dependency tree maximises class-conditional mutual information (Chow and Liu, 1968), so
correlated voters are not double-counted. Expectation maximisation (EM) only needs the row count for
each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Weight of the prior relative to the data. Keeps class 1 aligned with the voters' intended meaning.
_PRIOR_STRENGTH = 0.05
_EM_STEPS = 30
_GRADIENT_STEPS = 400


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _maximum_spanning_tree(weights: np.ndarray) -> list[int]:
    """Return each node's parent in the maximum spanning tree. Root node 0 is its own parent."""
    parents = {0: 0}
    while unvisited := [node for node in range(len(weights)) if node not in parents]:
        node, parent = max(
            ((n, p) for n in unvisited for p in parents), key=weights.__getitem__
        )
        parents[node] = parent
    return [parents[node] for node in sorted(parents)]


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu label model. `joint[y, i, j, a, b]` is P(class = y, voter i = a, voter j = b)."""

    joint: np.ndarray
    parents: list[int]

    @classmethod
    def estimate(cls, votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
        """Estimate the model. `class_counts[y]` is the number of class y rows per vote pattern."""
        states = np.stack([~votes, votes], axis=2).reshape(
            len(votes), 2 * votes.shape[1]
        )
        pair_counts = np.stack(
            [(states.T * weights) @ states for weights in class_counts]
        )
        shape = 2, votes.shape[1], 2, votes.shape[1], 2
        # Smooth in proportion to class size so that unseen combinations favour neither class.
        smoothing = (class_counts.sum(axis=1) + 1) / (class_counts.sum() + 2)
        joint = (
            (pair_counts + smoothing[:, None, None])
            .reshape(shape)
            .transpose(0, 1, 3, 2, 4)
        )
        joint /= joint[:, 0, 0].sum()

        marginal_product = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
        lift = joint * joint.sum((3, 4), keepdims=True) / marginal_product
        return cls(joint, _maximum_spanning_tree((joint * np.log(lift)).sum((0, 3, 4))))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        states = votes.astype(int)
        log_probs = np.log(self.joint[:, 0, 0].sum(2))[:, states[:, 0]]
        for voter, parent in enumerate(self.parents[1:], 1):
            pair_probs = self.joint[:, voter, parent]
            conditional_probs = pair_probs / pair_probs.sum(1, keepdims=True)
            log_probs += np.log(
                conditional_probs[:, states[:, voter], states[:, parent]]
            )
        return sigmoid(log_probs[1] - log_probs[0])

    def accuracies(self, voter_classes: np.ndarray) -> np.ndarray:
        """Return each voter's accuracy when it does not abstain, given the class it votes for."""
        vote_probs = np.einsum("yii->yi", self.joint[..., 1, 1])
        return vote_probs[
            voter_classes.astype(int), np.arange(len(voter_classes))
        ] / vote_probs.sum(0)

    def correlations(self) -> np.ndarray:
        """Return the within-class correlation for each pair of voters."""
        class_probs = self.joint.sum((3, 4))
        expected = (
            self.joint[..., 1, :].sum(3) * self.joint[..., 1].sum(3) / class_probs
        )
        covariance = (self.joint[..., 1, 1] - expected).sum(0)
        stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
        return covariance / np.outer(stddev, stddev)


def fit_label_model(
    votes: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, prior: np.ndarray
) -> LabelModel:
    """Fit the label model with EM, given vote patterns and their `unlabelled` row counts.

    `labelled[y]` holds the counts of rows known to be in class y, which may be zero. Labelled rows
    are upweighted to match the total weight of the unlabelled rows, by a factor of at most 100.
    `prior` is the prior probability of class 1 for each pattern.
    """
    labelled = labelled * np.clip(unlabelled.sum() / max(1, labelled.sum()), 1, 100)
    probs = prior
    for _ in range(_EM_STEPS):
        model = LabelModel.estimate(
            votes, labelled + unlabelled * np.stack([1 - probs, probs])
        )
        probs = _PRIOR_STRENGTH * prior + (1 - _PRIOR_STRENGTH) * model.posterior(votes)
    return model


def fit_logistic(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft `targets` and return the feature weights.

    Features are binary and equal 1 at (`row_idx`, `feature_idx`). `sample_weights` is the number of
    rows each sample represents. A unit ridge penalty shrinks the weights towards `prior`. Uses
    resilient propagation (Rprop): each weight has its own step size, which grows while the sign of
    its gradient is unchanged.
    """
    weights = prior.copy()
    steps = np.full(len(prior), 0.1)
    prev_sign = np.zeros(len(prior))
    for _ in range(_GRADIENT_STEPS):
        errors = sample_weights * (
            sigmoid(np.bincount(row_idx, weights[feature_idx], len(targets))) - targets
        )
        grad_sign = np.sign(
            np.bincount(feature_idx, errors[row_idx], len(prior)) + weights - prior
        )
        steps = np.minimum(
            steps * np.choose((grad_sign * prev_sign + 1).astype(int), [0.5, 1, 1.2]), 1
        )
        prev_sign = np.where(grad_sign * prev_sign < 0, 0, grad_sign)
        weights -= prev_sign * steps
    return weights
