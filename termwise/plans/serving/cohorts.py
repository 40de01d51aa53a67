"""Batch scoring of the feature table."""

from pyspark.sql import DataFrame, SparkSession

from termwise.models.saved import ENSEMBLE, MEMBER_COLUMNS
from termwise.models.scoring import with_scores
from termwise.plans.campus import CampusData
from termwise.schema import ENROLLMENT_KEY, LABEL
from termwise.sources.inputs import Source

COHORT_COLUMNS = (
    *ENROLLMENT_KEY,
    "term_order",
    LABEL,
    "model_version",
    "raw_probability",
    "persistence_probability",
    "risk_probability",
    "risk_category",
)


def score_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Score every labelled student-term with the serving model and assign a risk category."""
    return CampusData(spark, source).cohort().selectExpr(*COHORT_COLUMNS)


def score_saved_ensemble(spark: SparkSession, source: Source) -> DataFrame:
    """Score every student-term with the latest ensemble, including each member's prediction."""
    campus = CampusData(spark, source)
    model = campus.models.newest(ENSEMBLE)
    member_columns = [
        MEMBER_COLUMNS[model_type] for model_type in model.predictor.members
    ]
    return with_scores(campus.features, model).selectExpr(
        *ENROLLMENT_KEY,
        *member_columns,
        "raw_probability",
        "persistence_probability",
        "risk_category"
    )
