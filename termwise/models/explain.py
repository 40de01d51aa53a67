"""Additive feature attribution: a row's uncalibrated score is a base value plus one contribution per model input.

Contributions describe the model's behaviour, not the causes of student attrition.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from termwise.errors import MissingInputError
from termwise.functions.expressions import decode_category, literal
from termwise.functions.numeric import sigmoid
from termwise.models import kernels
from termwise.models.saved import ENSEMBLE, FOREST, LOGISTIC, InputColumn, Predictor
from termwise.models.scoring import require_inputs
from termwise.operators.distributions import seeded_sample
from termwise.schema import (
    CATEGORICAL_INPUTS,
    ENROLLMENT_KEY,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
)
from termwise.session import collect_at_most

BACKGROUND_ROWS = 100
MAX_BACKGROUND_ROWS = 10_000
SEED = 42
MIN_WALKS = 200
TOP_FACTORS = 5
ADDITIVITY_TOLERANCE = 1e-6
TOTAL_CONTRIBUTION = " + ".join(
    f"contributions[{pos}]" for pos in range(len(MODEL_INPUTS))
)


@dataclass(frozen=True)
class Explainer:
    """Decomposes a predictor's scores into feature contributions. ``scale`` is ``log_odds`` or ``probability``."""

    predictor: Predictor
    scale: str
    base_value: float
    contributions: Column

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` and ``contributions``, an array in model input order."""
        require_inputs(df, self.predictor)
        return df.withColumns(
            {"contributions": self.contributions, "base_value": lit(self.base_value)}
        )


def sample_background(
    train_df: DataFrame, size: int = BACKGROUND_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a reproducible background sample of training rows, representing a typical student."""
    return seeded_sample(train_df, ENROLLMENT_KEY, size, seed)


def build_explainer(
    predictor: Predictor, background: Callable[[], DataFrame]
) -> Explainer:
    """Build an exact explainer for a single model, or a model-agnostic explainer for an ensemble.

    ``background`` is only called for ensembles.
    """
    if predictor.model_type == ENSEMBLE:
        return build_permutation_explainer(predictor, background())
    (member,) = predictor.members.values()
    if predictor.model_type == LOGISTIC:
        contributions = expr(
            f"array({', '.join(map(member.contribution, MODEL_INPUTS))})"
        )
    else:
        columns = predictor.columns
        contributions = kernels.apply_kernel(
            kernels.tree_shapley,
            [column.sql for column in columns],
            trees=member.as_arrays(columns),
            owners=_input_indices(columns),
            n_inputs=len(MODEL_INPUTS),
        )
    scale = "probability" if predictor.model_type == FOREST else "log_odds"
    return Explainer(predictor, scale, member.base_value, contributions)


def build_permutation_explainer(
    predictor: Predictor,
    background: DataFrame,
    min_permutations: int = MIN_WALKS,
    seed: int = SEED,
) -> Explainer:
    """Build a model-agnostic explainer that estimates Shapley values of the raw probability against ``background``.

    Each background row gets the same number of permutations. Each permutation is also evaluated in reverse (antithetic
    sampling), which cancels the error from pairwise interactions. All rows use the same seeded permutations, so
    results do not depend on partitioning.
    """
    columns = predictor.columns
    expressions = [column.sql for column in columns]
    sample = sorted(
        collect_at_most(
            background.selectExpr(*expressions), MAX_BACKGROUND_ROWS, "background rows"
        )
    )
    if not sample:
        raise MissingInputError(
            "There are no training rows to explain an ensemble against."
        )
    baselines = np.tile(
        np.array(sample).T, math.ceil(min_permutations / (2 * len(sample)))
    )
    permutations = (
        np.random.default_rng(seed)
        .random((baselines.shape[1], len(MODEL_INPUTS)))
        .argsort(axis=1)
    )
    score_fn = partial(kernels.raw_probability, members=predictor.as_arrays())
    contributions = kernels.apply_kernel(
        kernels.permutation_shapley,
        expressions,
        score=score_fn,
        origins=np.tile(baselines, 2),
        orders=np.vstack([permutations, permutations[:, ::-1]]),
        owners=_input_indices(columns),
    )
    return Explainer(
        predictor, "probability", float(score_fn(baselines).mean()), contributions
    )


def _input_indices(columns: Sequence[InputColumn]) -> np.ndarray:
    return np.array([MODEL_INPUTS.index(column.feature) for column in columns])


def explode_contributions(explained_df: DataFrame) -> DataFrame:
    """Explode ``contributions`` into one row per model input, with ``feature`` and ``contribution`` columns."""
    # The array is never empty; posexplode_outer just stops Spark from recomputing it for an emptiness check.
    long_df = explained_df.selectExpr(
        "*", "posexplode_outer(contributions) AS (pos, contribution)"
    )
    return long_df.selectExpr(
        "*", f"{decode_category('pos', MODEL_INPUTS)} AS feature"
    ).drop("pos", "contributions")


def _sort_by_magnitude(values: Sequence[str]) -> str:
    """Return SQL that sorts ``(pos, value)`` entries by descending absolute value, breaking ties by input order."""
    entries = (
        f"struct(-abs({value}) AS size, {pos} AS pos, {value} AS value)"
        for pos, value in enumerate(values)
    )
    return f"sort_array(array({', '.join(entries)}))"


def with_top_factors(
    explained_df: DataFrame, top_n: int = TOP_FACTORS, decimals: int | None = None
) -> DataFrame:
    """Add ``factors``: the top inputs as ``(feature, contribution, direction)``, ranked by unrounded magnitude."""
    ranking_sql = _sort_by_magnitude(
        [f"contributions[{pos}]" for pos in range(len(MODEL_INPUTS))]
    )
    value_sql = (
        "entry.value" if decimals is None else f"bround(entry.value, {decimals})"
    )
    factor_sql = f"""struct({decode_category("entry.pos", MODEL_INPUTS)} AS feature, {value_sql} AS contribution,
        if(entry.value > 0, 'increases_persistence_likelihood', 'increases_risk') AS direction)"""
    return explained_df.selectExpr(
        "*",
        f"transform(slice({ranking_sql}, 1, {top_n}), entry -> {factor_sql}) AS factors",
    )


def explode_factors(ranked_df: DataFrame) -> DataFrame:
    """Explode ``factors`` into rows with ``factor_rank`` and the feature's ``numeric_value`` or ``text_value``."""
    numeric_entries = ", ".join(
        f"{literal(name)}, double({name})" for name in NUMERIC_INPUTS
    )
    categorical_entries = ", ".join(
        f"{literal(name)}, {name}" for name in CATEGORICAL_INPUTS
    )
    return ranked_df.selectExpr(
        "*", "posexplode_outer(factors) AS (pos, factor)"
    ).selectExpr(
        *ranked_df.columns,
        "pos + 1 AS factor_rank",
        "factor.*",
        f"map({numeric_entries})[factor.feature] AS numeric_value",
        f"map({categorical_entries})[factor.feature] AS text_value",
    )


def compute_feature_importance(explained_df: DataFrame) -> DataFrame:
    """Rank the model inputs by mean absolute contribution across all rows."""
    mean_exprs = [
        f"avg(abs(contributions[{pos}])) AS {name}"
        for pos, name in enumerate(MODEL_INPUTS)
    ]
    return (
        explained_df.selectExpr(*mean_exprs, "count(*) AS n_rows")
        .filter("n_rows > 0")
        .selectExpr(
            f"posexplode({_sort_by_magnitude(MODEL_INPUTS)}) AS (place, entry)",
            "n_rows",
        )
        .selectExpr(
            f"{decode_category('entry.pos', MODEL_INPUTS)} AS feature",
            "entry.value AS mean_abs_contribution",
            "place + 1 AS importance_rank",
            "n_rows",
        )
    )


def with_additivity_check(explained_df: DataFrame) -> DataFrame:
    """Infer the score scale and check that each explanation reconstructs ``raw_probability``. Requires scored rows."""
    score = "(base_value + total_contribution)"
    is_log_odds = (
        f"abs({sigmoid(score)} - raw_probability) < abs({score} - raw_probability)"
    )
    return explained_df.selectExpr(
        "*", f"{TOTAL_CONTRIBUTION} AS total_contribution"
    ).selectExpr(
        "*",
        f"if({is_log_odds}, 'log_odds', 'probability') AS score_scale",
        f"if(score_scale = 'log_odds', {sigmoid(score)}, {score}) AS reconstructed_probability",
        f"abs(reconstructed_probability - raw_probability) <= {literal(ADDITIVITY_TOLERANCE)} AS is_additive",
    )
