"""Per-prediction feature contributions and global feature importance."""

from pyspark.sql import DataFrame, SparkSession

from termwise.models import explain
from termwise.models.saved import BOOSTED, ENSEMBLE, FOREST, LOGISTIC, SavedModel
from termwise.models.scoring import with_scores
from termwise.plans.campus import CampusData
from termwise.schema import ENROLLMENT_KEY
from termwise.session import get_shuffle_partitions
from termwise.sources.inputs import Source

_CONTRIBUTION_COLUMNS = (*ENROLLMENT_KEY, "feature", "contribution")


def _explain_test_terms(campus: CampusData, model: SavedModel) -> DataFrame:
    return campus.explainer(model).explain(campus.labelled("test"))


def explain_linear(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact feature contributions, in log-odds, for the latest logistic model on the test terms."""
    campus = CampusData(spark, source)
    return explain.explode_contributions(
        _explain_test_terms(campus, campus.models.newest(LOGISTIC))
    ).select(*_CONTRIBUTION_COLUMNS)


def _explain_trees(
    campus: CampusData, model_type: str, version: str | None
) -> DataFrame:
    model = (
        campus.models.version(version) if version else campus.models.oldest(model_type)
    )
    return explain.explode_contributions(_explain_test_terms(campus, model)).select(
        *_CONTRIBUTION_COLUMNS, "base_value"
    )


def explain_forest(
    spark: SparkSession, source: Source, version: str | None = None
) -> DataFrame:
    """Compute exact probability-scale Shapley values on the test terms for a saved forest (default: oldest)."""
    return _explain_trees(CampusData(spark, source), FOREST, version)


def explain_boosted(
    spark: SparkSession, source: Source, version: str | None = None
) -> DataFrame:
    """Compute exact log-odds Shapley values on the test terms for a saved boosted-tree model (default: oldest)."""
    return _explain_trees(CampusData(spark, source), BOOSTED, version)


def explain_ensemble(spark: SparkSession, source: Source) -> DataFrame:
    """Explain the latest ensemble's high-risk predictions for current students, using training rows as background."""
    campus = CampusData(spark, source)
    model = campus.models.newest(ENSEMBLE)
    campus.hold_features()
    explainer = campus.explainer(model)
    high_risk_df = with_scores(campus.features.filter(campus.is_current), model).filter(
        model.cutoffs.is_high
    )
    # Each row costs thousands of model evaluations, so balance partitions by row count rather than by size in bytes.
    repartitioned_df = high_risk_df.repartition(
        get_shuffle_partitions(spark), "student_id"
    )
    return explain.explode_contributions(explainer.explain(repartitioned_df)).select(
        *_CONTRIBUTION_COLUMNS, "base_value", "raw_probability"
    )


def top_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the serving model's top five contributing features for each student-term, with their direction."""
    campus = CampusData(spark, source)
    factors_df = explain.with_top_factors(
        campus.explainer(campus.serving).explain(campus.features)
    )
    return factors_df.selectExpr(
        *ENROLLMENT_KEY, "posexplode_outer(factors)"
    ).selectExpr(*ENROLLMENT_KEY, "pos + 1 AS factor_rank", "col.*")


def explanation_additivity(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the base value and contributions sum to the model's score on the test terms, and report the scale."""
    campus = CampusData(spark, source)
    return explain.with_additivity_check(
        campus.explainer(campus.serving).explain(campus.cohort("test"))
    ).select(
        *ENROLLMENT_KEY,
        "base_value",
        "total_contribution",
        "raw_probability",
        "score_scale",
        "reconstructed_probability",
        "is_additive",
    )


def global_importance(
    spark: SparkSession, source: Source, version: str | None = None
) -> DataFrame:
    """Rank features by mean absolute contribution over all test rows. Defaults to the serving model."""
    campus = CampusData(spark, source)
    model = campus.models.version(version) if version else campus.serving
    return explain.compute_feature_importance(_explain_test_terms(campus, model))


def background_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reproducible random sample of training rows used as background data for explanations."""
    train_df = CampusData(spark, source).labelled("train")
    return explain.sample_background(
        train_df.select(*ENROLLMENT_KEY, "program", "term_gpa", "cumulative_gpa")
    )
