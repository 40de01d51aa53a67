"""Vectorized NumPy kernels that run on executors, one Arrow batch at a time.

A tuned forest can have millions of nodes, far too many for a SQL expression, so trees are traversed here. Matrices
have one row per input column and one column per record. This module is pickled by value and shipped with the tasks
that use it, so it must not import anything from this package.
"""

import sys
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import product
from operator import iadd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (record, permutation) pairs scored per call: large enough to amortize call overhead, small enough to fit in cache.
_WALKS_PER_CALL = 1024

# Number of top tree levels where every split is evaluated for all records. Their node indices must fit in a uint8.
_SWEPT_LEVELS = 6

# Indicators for the four cases at a split: whether a record satisfied the column's earlier splits, by left or right.
_FOLLOWED = np.array([[0.0], [0.0], [1.0], [1.0]])
_FOLLOWS = (
    np.array([[0.0], [0.0], [1.0], [0.0]]),
    np.array([[0.0], [0.0], [0.0], [1.0]]),
)


class Trees(NamedTuple):
    """The nodes of multiple trees, stored in flat arrays. Both child indices of a leaf point to the leaf itself."""

    roots: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray


class Members(NamedTuple):
    """Model parameters for computing the raw probability. Forest leaf values are already divided by the tree count."""

    intercept: float
    slopes: np.ndarray | None
    forest: Trees | None
    boosted: Trees | None


def apply_kernel(
    kernel: Callable[..., np.ndarray], expressions: Sequence[str], **kwargs
) -> Column:
    """Apply ``kernel(matrix, **kwargs)`` to the values of SQL ``expressions``, returning one array per record."""
    bound_kernel = partial(kernel, **kwargs)
    n_columns = len(expressions)

    @arrow_udf("array<double>")
    def run_kernel(records: pa.Array) -> pa.Array:
        values = (
            records.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(records), n_columns)
        )
        result = bound_kernel(np.ascontiguousarray(values.T))
        offsets = np.arange(len(records) + 1, dtype=np.int32) * len(result)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    # Mark the UDF nondeterministic so the optimizer does not copy it into a downstream filter and evaluate it twice.
    return run_kernel.asNondeterministic()(expr(f"array({', '.join(expressions)})"))


def _traverse_top_levels(
    matrix: np.ndarray, trees: Trees, node: int, levels: int, frontier: list[int]
) -> np.ndarray:
    """Traverse ``levels`` levels, append the end nodes to ``frontier`` and return each record's index into it."""
    left, right = trees.children[node]
    if left == node or levels == 0:
        frontier.append(node)
        return np.uint8(len(frontier) - 1)
    left_idx, right_idx = (
        _traverse_top_levels(matrix, trees, child, levels - 1, frontier)
        for child in (left, right)
    )
    goes_right = matrix[trees.column[node]] > trees.threshold[node]
    return left_idx + goes_right.view(np.uint8) * (right_idx - left_idx)


def leaf_sum(matrix: np.ndarray, trees: Trees) -> np.ndarray:
    """Sum each record's leaf values across all trees.

    Near the root it is fastest to evaluate every split for all records. Deeper levels only follow each record's path.
    """
    record_idx = np.arange(matrix.shape[1])
    total = np.zeros(matrix.shape[1])
    for root in trees.roots:
        frontier = []
        frontier_idx = _traverse_top_levels(
            matrix, trees, root, _SWEPT_LEVELS, frontier
        )
        if np.array_equal(trees.children[frontier, 0], frontier):
            total += trees.value[frontier].take(frontier_idx)
            continue
        prev_nodes = None
        nodes = np.take(frontier, frontier_idx)
        while not np.array_equal(nodes, prev_nodes):
            goes_right = (
                matrix[trees.column[nodes], record_idx] > trees.threshold[nodes]
            )
            prev_nodes = nodes
            nodes = trees.children.take(2 * nodes + goes_right)
        total += trees.value[nodes]
    return total


def leaf_sums(matrix: np.ndarray, members: Sequence[Trees]) -> np.ndarray:
    """Compute :func:`leaf_sum` for each set of trees in ``members``."""
    return np.array([leaf_sum(matrix, trees) for trees in members])


def raw_probability(matrix: np.ndarray, members: Members) -> np.ndarray:
    """Return the mean of the ensemble members' uncalibrated probabilities."""
    log_odds = []
    if members.slopes is not None:
        log_odds.append(
            members.intercept + np.einsum("c,cr->r", members.slopes, matrix)
        )
    if members.boosted is not None:
        log_odds.append(leaf_sum(matrix, members.boosted))
    probabilities = [0.5 + 0.5 * np.tanh(0.5 * values) for values in log_odds]
    if members.forest is not None:
        probabilities.append(leaf_sum(matrix, members.forest))
    return sum(probabilities) / len(probabilities)


def tree_shapley(
    matrix: np.ndarray, trees: Trees, owners: np.ndarray, n_inputs: int
) -> np.ndarray:
    """Compute exact Shapley values per column and sum them per input; ``owners`` maps columns to input indices.

    Each leaf defines a product game over the columns on its path. A known column contributes 1 if the record satisfies
    its splits and 0 otherwise; an unknown column contributes the fraction of training rows that do (the cover ratio).
    The Shapley value of this game is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature
    evaluates exactly. Products are accumulated top-down and summed bottom-up (Yu et al., 2022), so each node is
    visited once.
    """
    points, weights = np.polynomial.legendre.leggauss(
        max((min(_max_depth(trees), len(matrix)) + 1) // 2, 1)
    )
    points, weights = (points + 1) / 2, weights / 2
    result = np.zeros((n_inputs, matrix.shape[1]))
    case_offsets = len(_FOLLOWED) * np.arange(matrix.shape[1])

    def visit(
        node: int, products: np.ndarray, path: dict[int, tuple[np.ndarray, float]]
    ) -> np.ndarray:
        """Sum the subtree's leaf values times their products. ``path`` maps columns to (record mask, cover ratio)."""
        column = trees.column[node]
        on_path, cover_ratio = path.get(column, (np.True_, 1.0))
        goes_right = matrix[column] > trees.threshold[node]
        case_idx = (goes_right + np.uint8(2) * on_path).astype(np.intp)
        prev_factors = cover_ratio + points * (_FOLLOWED - cover_ratio)
        subtrees, leaves = [], []
        for child, mask, indicator in zip(
            trees.children[node], (~goes_right, goes_right), _FOLLOWS
        ):
            child_ratio = cover_ratio * trees.cover[child] / trees.cover[node]
            factors = child_ratio + points * (indicator - child_ratio)
            # Subtract what an earlier split on this column attributed to these leaves, to avoid double counting.
            coeffs = weights * (
                (indicator - child_ratio) / factors
                - (_FOLLOWED - cover_ratio) / prev_factors
            )
            if trees.children[child, 0] == child:
                leaves.append((trees.value[child] * factors / prev_factors, coeffs))
            else:
                child_products = (factors / prev_factors).take(case_idx, axis=0)
                child_products *= products
                subtrees.append(
                    (
                        visit(
                            child,
                            child_products,
                            {**path, column: (on_path & mask, child_ratio)},
                        ),
                        coeffs,
                    )
                )
        if leaves:
            # A leaf's sum is a constant multiple of this node's products, so apply the constants to those directly.
            subtrees.append((products, sum(scale * coeffs for scale, coeffs in leaves)))
        for sums, coeffs in subtrees:
            result[owners[column]] += (sums @ coeffs.T).take(case_offsets + case_idx)
        if leaves:
            products *= sum(scale for scale, _ in leaves).take(case_idx, axis=0)
        return reduce(iadd, (sums for sums, _ in subtrees))

    for root in trees.roots[trees.children[trees.roots, 0] != trees.roots]:
        visit(root, np.ones((matrix.shape[1], len(points))), {})
    return result


def _max_depth(trees: Trees) -> int:
    nodes, depth = trees.roots, 0
    while len(splits := nodes[trees.children[nodes, 0] != nodes]):
        nodes = trees.children[splits].ravel()
        depth = depth + 1
    return depth


def permutation_shapley(
    matrix: np.ndarray,
    score: Callable[[np.ndarray], np.ndarray],
    origins: np.ndarray,
    orders: np.ndarray,
    owners: np.ndarray,
) -> np.ndarray:
    """Estimate Shapley values of the inputs for any ``score`` function by permutation sampling.

    Each permutation (a row of ``orders``) starts from a background record (a column of ``origins``) and substitutes
    the explained record's inputs one at a time. Each score change is attributed to the substituted input, so a
    record's Shapley values sum exactly to its score minus the mean background score.
    """
    (n_perms, n_inputs), n_records = orders.shape, matrix.shape[1]
    baseline_scores = score(origins)
    # Mask indexed by (column, permutation, step): true once the explained record's value has been substituted.
    in_coalition = orders.argsort(axis=1).T[owners][:, :, None] <= np.arange(n_inputs)
    result = np.zeros((n_inputs, n_records))
    perms_per_call = max(1, _WALKS_PER_CALL // max(n_records, 1))
    for records, perms in product(
        _batch_slices(n_records, _WALKS_PER_CALL),
        _batch_slices(n_perms, perms_per_call),
    ):
        masked = np.where(
            in_coalition[:, perms, :, None],
            matrix[:, None, None, records],
            origins[:, perms, None, None],
        )
        scores = score(masked.reshape(len(matrix), -1)).reshape(masked.shape[1:])
        for order, baseline_score, step_scores in zip(
            orders[perms], baseline_scores[perms], scores
        ):
            result[order, records] += np.diff(
                step_scores, axis=0, prepend=baseline_score
            )
    return result / n_perms


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]
