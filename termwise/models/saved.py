"""Serialized model format: weights and tree nodes over the unscaled inputs, loadable without Spark ML."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from termwise.functions.expressions import literal, map_lookup
from termwise.functions.numeric import sigmoid
from termwise.models.kernels import Members, Trees
from termwise.operators.drift import Baseline
from termwise.schema import CATEGORICAL_INPUTS, MODEL_INPUTS

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"
ENSEMBLE = "ensemble"
MEMBER_TYPES = (LOGISTIC, FOREST, BOOSTED)

MEMBER_COLUMNS = {
    LOGISTIC: "logistic_probability",
    FOREST: "forest_probability",
    BOOSTED: "boosted_probability",
}


class InputColumn(NamedTuple):
    """A numeric input, or the one-hot indicator for one category of a categorical input."""

    feature: str
    category: str = ""

    @property
    def sql(self) -> str:
        """SQL expression for the column's value as a double."""
        if self.feature in CATEGORICAL_INPUTS:
            return f"if({self.feature} = {literal(self.category)}, 1D, 0D)"
        return f"double(`{self.feature}`)"


class Weight(NamedTuple):
    """The logistic regression coefficient and scaling for one column, encoded as ``(x - center) / spread``."""

    feature: str
    category: str
    center: float
    spread: float
    weight: float
    background_mean: float

    @property
    def column(self) -> InputColumn:
        """The input column this coefficient applies to."""
        return InputColumn(self.feature, self.category)

    @property
    def slope(self) -> float:
        """The change in log-odds per unit of the unscaled column."""
        return self.weight / self.spread

    @property
    def effect_of_zero(self) -> float:
        """The log-odds contribution of an unscaled value of 0, relative to the background mean."""
        return -self.slope * (self.center + self.background_mean * self.spread)


@dataclass(frozen=True)
class LogisticMember:
    """A logistic regression model."""

    intercept: float
    weights: tuple[Weight, ...]

    @property
    def columns(self) -> list[InputColumn]:
        """The input columns used by the model."""
        return [weight.column for weight in self.weights]

    @property
    def base_value(self) -> float:
        """The mean log-odds of the background rows."""
        return self.intercept + math.fsum(
            weight.weight * weight.background_mean for weight in self.weights
        )

    @property
    def at_origin(self) -> float:
        """The unscaled intercept: the log-odds when every input column is 0."""
        return self.base_value + math.fsum(
            weight.effect_of_zero for weight in self.weights
        )

    @property
    def log_odds(self) -> str:
        """SQL expression for the log-odds of student persistence."""
        features = sorted({weight.feature for weight in self.weights})
        return " + ".join([literal(self.at_origin), *map(self._from_origin, features)])

    def contribution(self, feature: str) -> str:
        """Return SQL for a feature's contribution relative to the base value, summed over any one-hot columns."""
        offsets = [
            weight.effect_of_zero
            for weight in self.weights
            if weight.feature == feature
        ]
        return (
            f"{self._from_origin(feature)} + {literal(math.fsum(offsets))}"
            if offsets
            else "0D"
        )

    def _from_origin(self, feature: str) -> str:
        feature_weights = [
            weight for weight in self.weights if weight.feature == feature
        ]
        if feature not in CATEGORICAL_INPUTS:
            return (
                f"{literal(feature_weights[0].slope)} * {feature_weights[0].column.sql}"
            )
        return f"coalesce({map_lookup(feature, {weight.category: weight.slope for weight in feature_weights})}, 0D)"


@dataclass(frozen=True, eq=False)
class TreeMember:
    """A random forest (tree outputs are averaged) or gradient-boosted trees (tree outputs sum to the log-odds).

    ``nodes`` has the columns of the ``model_nodes`` table from ``tree_no`` onward.
    """

    kind: str
    nodes: pd.DataFrame

    @cached_property
    def columns(self) -> list[InputColumn]:
        """The distinct input columns used in splits."""
        splits = self.nodes.loc[
            self.nodes.left_no >= 0, ["feature", "category"]
        ].drop_duplicates()
        return sorted(InputColumn(*pair) for pair in splits.itertuples(index=False))

    @property
    def base_value(self) -> float:
        """The mean output over the training rows: a probability for a forest, log-odds for boosted trees."""
        leaves = self.nodes[self.nodes.left_no < 0]
        cover_ratios = leaves.n_rows / leaves.groupby("tree_no").n_rows.transform("sum")
        return float((leaves.leaf_value * cover_ratios).sum() / self._divisor)

    @property
    def _divisor(self) -> int:
        return self.nodes.tree_no.nunique() if self.kind == FOREST else 1

    def as_arrays(self, columns: Sequence[InputColumn]) -> Trees:
        """Convert the trees to flat arrays over ``columns``, scaled so a record's leaf values sum to the output."""
        nodes = self.nodes.sort_values(["tree_no", "node_no"])
        index = pd.MultiIndex.from_arrays([nodes.tree_no, nodes.node_no])
        is_leaf = (nodes.left_no < 0).to_numpy()

        def get_child_indices(node_ids: pd.Series) -> np.ndarray:
            return index.get_indexer(
                pd.MultiIndex.from_arrays(
                    [nodes.tree_no, node_ids.mask(is_leaf, nodes.node_no)]
                )
            )

        split_columns = pd.MultiIndex.from_arrays([nodes.feature, nodes.category])
        return Trees(
            roots=np.flatnonzero(nodes.node_no == 0),
            column=np.where(
                is_leaf,
                0,
                pd.MultiIndex.from_tuples(columns).get_indexer(split_columns),
            ),
            threshold=nodes.threshold.to_numpy(float),
            children=np.column_stack(
                [get_child_indices(nodes.left_no), get_child_indices(nodes.right_no)]
            ),
            value=nodes.leaf_value.to_numpy(float) / self._divisor,
            cover=nodes.n_rows.to_numpy(float),
        )


Member = LogisticMember | TreeMember


def get_input_columns(members: Sequence[Member]) -> list[InputColumn]:
    """Return the members' distinct input columns, defaulting to the first input so constant trees get a matrix."""
    return sorted({column for member in members for column in member.columns}) or [
        InputColumn(MODEL_INPUTS[0])
    ]


class Calibration(NamedTuple):
    """Platt scaling parameters: ``1 / (1 + exp(a * score + b))``."""

    a: float
    b: float

    def apply(self, score: str) -> str:
        """Return SQL that converts a decision score to a calibrated probability."""
        return sigmoid(f"{literal(-self.a)} * {score} + {literal(-self.b)}")


class RiskCutoffs(NamedTuple):
    """The probability thresholds at which the medium and high risk categories start."""

    low_max: float
    medium_max: float

    @property
    def is_high(self) -> str:
        """SQL predicate for high-risk rows. When used as a filter, it evaluates the score only once."""
        return f"risk_probability >= {literal(max(self))}"


@dataclass(frozen=True, eq=False)
class Predictor:
    """A single model, or an ensemble that averages its members' probabilities. ``members`` is keyed by model type."""

    members: dict[str, Member]

    @property
    def model_type(self) -> str:
        """The type of the single member, or ``ensemble`` if there are several."""
        return ENSEMBLE if len(self.members) > 1 else next(iter(self.members))

    @property
    def columns(self) -> list[InputColumn]:
        """The input columns used by any member."""
        return get_input_columns(list(self.members.values()))

    def as_arrays(self) -> Members:
        """Convert the members to arrays for scoring a matrix of :attr:`columns`."""
        columns = self.columns
        intercept = 0.0
        slopes = None
        if logistic := self.members.get(LOGISTIC):
            slope_by_column = {
                weight.column: weight.slope for weight in logistic.weights
            }
            intercept = logistic.at_origin
            slopes = np.array([slope_by_column.get(column, 0.0) for column in columns])
        trees = [
            self.members[kind].as_arrays(columns) if kind in self.members else None
            for kind in (FOREST, BOOSTED)
        ]
        return Members(intercept, slopes, *trees)


@dataclass(frozen=True, eq=False)
class SavedModel:
    """A published model version."""

    version: str
    predictor: Predictor
    calibration: Calibration
    cutoffs: RiskCutoffs
    baseline: Baseline
