"""Refit the serving model's calibration and risk thresholds on the current validation split."""

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.bands import SPLITS
from termwise.functions.expressions import literal, aliased_columns
from termwise.models.calibration import fit_sigmoid, risk_cutoffs
from termwise.plans.campus import CampusData
from termwise.schema import LABEL
from termwise.session import materialized
from termwise.sources.inputs import Source


def fit_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Refit the sigmoid calibration of the frozen serving model and report the test Brier score before and after."""
    campus = CampusData(spark, source)
    scores_df = materialized(
        campus.cohort("validation", "test").select(
            "term_order", LABEL, "decision_score", "raw_probability"
        )
    )
    calibration = fit_sigmoid(scores_df.filter(SPLITS["validation"]))
    if calibration:
        a = literal(calibration.a)
        b = literal(calibration.b)
        calibrated_expr = calibration.apply("decision_score")
    else:
        a = b = calibrated_expr = "double(NULL)"

    def build_test_brier_expr(probability_expr: str) -> str:
        return (
            f"avg(pow({probability_expr} - {LABEL}, 2)) FILTER (WHERE {SPLITS['test']})"
        )

    return scores_df.agg(
        *aliased_columns(
            model_version=literal(campus.serving.version),
            calibration_a=a,
            calibration_b=b,
            n_validation=f"count_if({SPLITS['validation']})",
            test_brier_before=build_test_brier_expr("raw_probability"),
            test_brier_after=build_test_brier_expr(calibrated_expr),
        )
    )


def _compute_cutoffs(campus: CampusData, exact: bool) -> DataFrame:
    cutoffs_df = risk_cutoffs(campus.cohort("validation"), exact)
    return cutoffs_df.selectExpr(
        f"{literal(campus.serving.version)} AS model_version", "*"
    )


def risk_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the risk thresholds as the exact 60th and 90th percentiles of validation risk."""
    return _compute_cutoffs(CampusData(spark, source), exact=True)


def approx_risk_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the risk thresholds with a quantile sketch to avoid shuffling the scores."""
    return _compute_cutoffs(CampusData(spark, source), exact=False)
