"""Fit models with fixed hyperparameters on the train split and return uncalibrated validation and test scores."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.models.learners import (
    DEFAULT_PARAMS,
    Params,
    TrainingSet,
    fit,
    held,
    soft_vote,
    with_probabilities,
)
from termwise.models.saved import BOOSTED, FOREST, LOGISTIC, MEMBER_COLUMNS
from termwise.plans.campus import CampusData
from termwise.schema import ENROLLMENT_KEY, LABEL
from termwise.session import run_in_parallel
from termwise.sources.inputs import Source

_BASE_COLUMNS = (*ENROLLMENT_KEY, "data_split", LABEL)


def _fit_and_score(
    spark: SparkSession, source: Source, model_type: str, params: Params | None
) -> DataFrame:
    training_set = TrainingSet.of(CampusData(spark, source).labelled())
    models = {"probability": fit(training_set, model_type, params)}
    return with_probabilities(training_set.split("validation", "test"), models).select(
        *_BASE_COLUMNS, "probability"
    )


def train_logistic(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Fit a class-balanced, L2-regularized logistic regression and score the validation and test splits."""
    return _fit_and_score(spark, source, LOGISTIC, params)


def train_forest(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Fit a class-balanced random forest and score the validation and test splits."""
    return _fit_and_score(spark, source, FOREST, params)


def train_boosted(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Fit gradient-boosted trees with a positive-class weight and score the validation and test splits."""
    return _fit_and_score(spark, source, BOOSTED, params)


def train_soft_vote(
    spark: SparkSession, source: Source, params: Mapping[str, Params] | None = None
) -> DataFrame:
    """Fit a soft-voting ensemble that averages the probabilities of several model types.

    ``params`` maps each member's model type to its hyperparameters. Defaults to one member of each type.
    """
    member_params = DEFAULT_PARAMS if params is None else params
    member_columns = [MEMBER_COLUMNS[model_type] for model_type in member_params]
    vote_expr = soft_vote(member_columns)
    training_set = TrainingSet.of(CampusData(spark, source).labelled())
    with held(training_set.layout):
        models = run_in_parallel(
            spark,
            [partial(fit, training_set, *member) for member in member_params.items()],
            training_set.at_once,
        )
    scored_df = with_probabilities(
        training_set.split("validation", "test"), dict(zip(member_columns, models))
    )
    return scored_df.selectExpr(
        *_BASE_COLUMNS, *member_columns, f"{vote_expr} AS probability"
    )
