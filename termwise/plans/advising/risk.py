"""Reports on the serving model's risk categories and the projected impact of outreach."""

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.numeric import TIE_DECIMALS, round_half_even
from termwise.models.explain import explode_factors, with_top_factors
from termwise.models.scoring import with_scores
from termwise.operators import scenarios, summaries
from termwise.operators.keys import top_per_group
from termwise.plans.campus import CampusData
from termwise.sources.inputs import Source

DEFAULT_CASELOAD_SIZE = 25


def risk_band_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Report the student-term count and observed attrition for each risk category."""
    return summaries.band_attrition(CampusData(spark, source).cohort())


def risk_bands_by_split(spark: SparkSession, source: Source) -> DataFrame:
    """Compare risk category size and attrition across splits to check that the cutoffs generalize to held-out terms."""
    return summaries.band_attrition_by(CampusData(spark, source).cohort(), "data_split")


def risk_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of predicted risk over all labelled student-terms, using 30 equal-width bins."""
    return summaries.risk_distribution(CampusData(spark, source).cohort())


def _build_caseloads(campus: CampusData, caseload: int) -> DataFrame:
    scored = with_scores(campus.features.filter(campus.is_current), campus.serving)
    order_by = f"{round_half_even('risk_probability', TIE_DECIMALS)} DESC, student_id"
    return top_per_group(scored, ["program"], order_by, caseload, "risk_rank")


def outreach_list(
    spark: SparkSession, source: Source, caseload: int = DEFAULT_CASELOAD_SIZE
) -> DataFrame:
    """Return the ``caseload`` highest-risk students in each program for the latest term."""
    return _build_caseloads(CampusData(spark, source), caseload).select(
        "program",
        "risk_rank",
        "student_id",
        "risk_probability",
        "risk_category",
        "term_gpa",
        "advising_contact_flag",
    )


def outreach_reasons(
    spark: SparkSession, source: Source, caseload: int = DEFAULT_CASELOAD_SIZE
) -> DataFrame:
    """Return the top five contributing features and their values for each student on the outreach list."""
    campus = CampusData(spark, source)
    explained = with_top_factors(
        campus.explainer(campus.serving).explain(_build_caseloads(campus, caseload))
    )
    return explode_factors(explained).selectExpr(
        "program",
        "risk_rank",
        "student_id",
        "factor_rank",
        "feature",
        "contribution",
        "direction",
        "numeric_value AS input_value",
        "text_value AS input_category",
    )


def intervention_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the additional students retained under each outreach scenario, and flag invalid scenarios."""
    campus = CampusData(spark, source)
    return scenarios.scenario_impact(
        campus.inputs.table("outreach_scenarios"), campus.cohort()
    )


def intervention_by_band(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each valid outreach scenario by the risk categories it targets."""
    campus = CampusData(spark, source)
    return scenarios.scenario_bands(
        campus.inputs.table("outreach_scenarios"), campus.cohort()
    )


def intervention_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the additional high-risk students retained per program over the full grid of outreach assumptions."""
    campus = CampusData(spark, source)
    return scenarios.sensitivity_grid(
        campus.cohort().filter(campus.serving.cutoffs.is_high), "program"
    )
