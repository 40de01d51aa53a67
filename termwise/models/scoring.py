"""Score DataFrames with saved models by adding columns, without a join or shuffle.

Logistic members are evaluated as SQL expressions. All requested tree members share one vectorized call.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from termwise.errors import MissingInputError
from termwise.functions.bands import risk_category
from termwise.functions.expressions import literal
from termwise.functions.numeric import sigmoid
from termwise.models import kernels
from termwise.models.saved import (
    FOREST,
    LOGISTIC,
    MEMBER_COLUMNS,
    Predictor,
    SavedModel,
    TreeMember,
    get_input_columns,
)


def require_inputs(df: DataFrame, *predictors: Predictor) -> None:
    """Raise ``MissingInputError`` if ``df`` lacks any predictor input, listing all missing columns."""
    required = {
        column.feature for predictor in predictors for column in predictor.columns
    }
    if missing := sorted(required - set(df.columns)):
        raise MissingInputError(f"The rows lack the model inputs {', '.join(missing)}.")


def with_raw_scores(df: DataFrame, predictors: dict[str, Predictor]) -> DataFrame:
    """Add each predictor's member probabilities, ``raw_probability`` and ``decision_score``, prefixed by its key.

    The decision score is the calibration input: the log-odds for a logistic model, otherwise the raw probability.
    """
    require_inputs(df, *predictors.values())
    original_columns = df.columns
    members = {
        f"{prefix}{kind}_output": member
        for prefix, predictor in predictors.items()
        for kind, member in predictor.members.items()
    }
    trees = {
        name: member
        for name, member in members.items()
        if isinstance(member, TreeMember)
    }
    output_exprs = [
        f"{member.log_odds} AS {name}"
        for name, member in members.items()
        if name not in trees
    ]
    if trees:
        columns = get_input_columns(list(trees.values()))
        tree_arrays = [member.as_arrays(columns) for member in trees.values()]
        leaf_sums = kernels.apply_kernel(
            kernels.leaf_sums, [column.sql for column in columns], members=tree_arrays
        )
        df = df.withColumn("leaf_sums", leaf_sums)
        output_exprs += [f"leaf_sums[{i}] AS {name}" for i, name in enumerate(trees)]
    score_exprs = [
        expr
        for prefix, predictor in predictors.items()
        for expr in _raw_columns(predictor, prefix)
    ]
    return df.selectExpr(*original_columns, *output_exprs).selectExpr(
        *original_columns, *score_exprs
    )


def _raw_columns(predictor: Predictor, prefix: str) -> list[str]:
    """Build the raw score expressions. A forest member outputs a probability; the others output log-odds."""
    outputs = {kind: f"{prefix}{kind}_output" for kind in predictor.members}
    probabilities = {
        kind: output if kind == FOREST else sigmoid(output)
        for kind, output in outputs.items()
    }
    mean = f"({' + '.join(probabilities.values())}) / {len(probabilities)}"
    return [
        *(
            f"{probability} AS {prefix}{MEMBER_COLUMNS[kind]}"
            for kind, probability in probabilities.items()
        ),
        f"{mean} AS {prefix}raw_probability",
        f"{outputs[LOGISTIC] if predictor.model_type == LOGISTIC else mean} AS {prefix}decision_score",
    ]


def _risk_columns(model: SavedModel, prefix: str) -> list[str]:
    risk = f"(1 - {prefix}persistence_probability)"
    return [
        f"{risk} AS {prefix}risk_probability",
        f"{risk_category(risk, *map(literal, model.cutoffs))} AS {prefix}risk_category",
        f"{literal(model.version)} AS {prefix}model_version",
    ]


def with_multi_model_scores(df: DataFrame, models: dict[str, SavedModel]) -> DataFrame:
    """Add the :func:`with_scores` columns for several models at once, prefixed by each model's key."""
    raw_scores_df = with_raw_scores(
        df, {prefix: model.predictor for prefix, model in models.items()}
    )
    calibration_exprs = [
        f"{model.calibration.apply(f'{prefix}decision_score')} AS {prefix}persistence_probability"
        for prefix, model in models.items()
    ]
    risk_exprs = [
        expr
        for prefix, model in models.items()
        for expr in _risk_columns(model, prefix)
    ]
    return raw_scores_df.selectExpr("*", *calibration_exprs).selectExpr(
        "*", *risk_exprs
    )


def with_scores(df: DataFrame, model: SavedModel) -> DataFrame:
    """Add the raw scores, ``persistence_probability``, ``risk_probability``, ``risk_category``, ``model_version``."""
    return with_multi_model_scores(df, {"": model})


def by_prefix(models: Sequence[SavedModel]) -> dict[str, SavedModel]:
    """Return the models keyed by a unique column prefix."""
    return {f"m{i}_": model for i, model in enumerate(models)}
