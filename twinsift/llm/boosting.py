"""Gradient-boosted trees for binary classification, small enough to serialise with a task and run on executors."""

from dataclasses import dataclass

import numpy as np

N_BINS = 32
BINNING_SAMPLE_SIZE = 30_000
L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in heap order. Values above the threshold go to the right child."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of the feature matrix."""
        values = np.ascontiguousarray(samples).ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        margins = np.zeros(len(samples))
        n_internal_nodes = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.zeros(len(samples), np.intp)
            for _ in range(n_internal_nodes.bit_length()):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (values[row_offsets + features[node_ids]] > thresholds[node_ids])
                )
            margins += leaves[node_ids - n_internal_nodes]
        return margins


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level-wise from histograms. Return its split features, inclusive split bins and leaf values."""
    n_features = binned.shape[1]
    bin_offsets = binned + N_BINS * np.arange(n_features)
    node_ids = np.zeros(len(binned), np.intp)
    split_features, split_bins = [], []
    for n_nodes in 2 ** np.arange(depth):
        hist_indices = (bin_offsets + (node_ids * n_features * N_BINS)[:, None]).ravel()
        hist_size = n_nodes * n_features * N_BINS
        cum_grad, cum_hess = (
            np.bincount(hist_indices, np.repeat(values, n_features), hist_size)
            .reshape(-1, N_BINS)
            .cumsum(axis=1)
            for values in (gradients, hessians)
        )
        gains = cum_grad**2 / (cum_hess + L2_REGULARIZATION) + (
            cum_grad[:, -1:] - cum_grad
        ) ** 2 / (cum_hess[:, -1:] - cum_hess + L2_REGULARIZATION)
        best_feature, best_bin = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), N_BINS
        )
        node_ids = 2 * node_ids + (
            binned[np.arange(len(node_ids)), best_feature[node_ids]]
            > best_bin[node_ids]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    leaves = -np.bincount(node_ids, gradients, 2**depth) / (
        np.bincount(node_ids, hessians, 2**depth) + L2_REGULARIZATION
    )
    return np.concatenate(split_features), np.concatenate(split_bins), leaves


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 42,
) -> BoostedTrees:
    """Fit trees that minimise the logistic loss using Newton boosting.

    Each tree is trained on half of the features and a gradient-weighted row sample that favours large errors.
    """
    rng = np.random.default_rng(seed)
    bin_edges = np.quantile(
        samples[:: len(samples) // BINNING_SAMPLE_SIZE + 1],
        np.linspace(0, 1, N_BINS),
        axis=0,
        method="lower",
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, samples.T)
        ]
    )
    margins, trees = np.zeros(len(samples)), []
    for _ in range(n_trees):
        probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        sampling_probs = (0.1 * np.abs(gradients) / np.abs(gradients).mean()).clip(
            max(0.01, min(1, 2000 / len(samples))), 1
        )
        row_indices = np.flatnonzero(rng.random(len(samples)) < sampling_probs)
        feature_indices = rng.permutation(samples.shape[1])[
            : (samples.shape[1] + 1) // 2
        ]
        split_features, split_bins, leaves = _grow_tree(
            binned[row_indices][:, feature_indices],
            (gradients / sampling_probs)[row_indices],
            (hessians / sampling_probs)[row_indices],
            depth,
        )
        trees.append(
            (
                feature_indices[split_features],
                bin_edges[feature_indices[split_features], split_bins],
                learning_rate * leaves,
            )
        )
        margins += BoostedTrees(*(array[None] for array in trees[-1])).margins(samples)
    return BoostedTrees(*map(np.array, zip(*trees)))
