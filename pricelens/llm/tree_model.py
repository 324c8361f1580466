"""A tree-structured conditional random field (CRF), with exact inference by sum-product message passing.

The score of a labelling is the sum of each node's feature weights for its state, plus a pairwise potential for each
parent-child edge. All trees in a batch are processed together, one level at a time.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pricelens.llm.arrays import RaggedArray


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent index (-1 for a root), depth, edge kind and features.

    Nodes with identical features share a row of `features`; `feature_rows` maps each node to its row.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: RaggedArray
    feature_rows: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        return list(
            RaggedArray.of_lengths(
                np.argsort(self.depths, kind="stable"), np.bincount(self.depths)
            ).rows()
        )[1:]


@dataclass(frozen=True)
class TreeModel:
    """Log-space parameters: `weights` is features x states; `potentials` is edge kinds x parent x child states."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and the pairwise marginals of the edge to its parent."""
        logits = np.column_stack(
            [
                RaggedArray(
                    column[forest.features.values], forest.features.offsets
                ).sums()
                for column in self.weights.T
            ]
        ).take(forest.feature_rows, axis=0)
        # Upward pass: send each subtree's likelihood per parent state to the parent, and store P(child | parent).
        factors = np.exp(self.potentials)
        edge_probs = np.zeros((len(logits), *factors.shape[1:]))
        for nodes in reversed(forest.levels):
            joint = (
                factors[forest.edge_kinds[nodes]] * _softmax(logits[nodes])[:, None, :]
            )
            message = np.einsum("npc->np", joint)
            edge_probs[nodes] = joint / message[:, :, None]
            np.add.at(logits, forest.parents[nodes], np.log(message))
        # Downward pass: root marginals are now exact, so derive each child's marginals from its parent's.
        node_probs = _softmax(logits)
        for nodes in forest.levels:
            edge_probs[nodes] *= node_probs[forest.parents[nodes], :, None]
            node_probs[nodes] = np.einsum("npc->nc", edge_probs[nodes])
        return node_probs, edge_probs


def fit_tree_model(
    forest: Forest,
    labels: np.ndarray,
    initial: TreeModel,
    steps: int = 120,
    lr: float = 0.15,
    l2_penalty: float = 0.2,
) -> TreeModel:
    """Fit the model by maximizing the L2-regularized log-likelihood of the labels with Adam."""
    weights = initial.weights.copy()
    potentials = initial.potentials.copy()
    model = TreeModel(weights, potentials)
    targets = np.eye(weights.shape[1])[labels]
    edge_targets = (
        targets[forest.parents][:, :, None]
        * targets[:, None, :]
        * (forest.parents >= 0)[:, None, None]
    )
    one_hot_kinds = np.eye(len(potentials))[forest.edge_kinds]
    moments = [np.zeros((2, *param.shape)) for param in (weights, potentials)]
    for step in range(steps):
        probs, edge_probs = model.marginals(forest)
        errors = (
            np.bincount(forest.feature_rows, err).repeat(forest.features.lengths)
            for err in (targets - probs).T
        )
        weight_gradients = [
            np.bincount(forest.features.values, err, len(weights)) for err in errors
        ]
        gradients = np.column_stack(weight_gradients), np.tensordot(
            one_hot_kinds, edge_targets - edge_probs, (0, 0)
        )
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            (weights, potentials), gradients, moments, strict=True
        ):
            gradient -= l2_penalty * param
            exp_avg += 0.15 * (gradient - exp_avg)
            exp_avg_sq += 0.1 * (gradient**2 - exp_avg_sq)
            param += lr * (1 - step / steps) * exp_avg / np.sqrt(exp_avg_sq + 1e-6)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
