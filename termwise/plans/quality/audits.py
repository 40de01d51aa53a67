"""Audit the loaded enrollments' labels, term numbers and features for consistency with the calendar."""

from pyspark.sql import DataFrame, SparkSession

from termwise.operators import history
from termwise.plans.campus import CampusData
from termwise.schema import ENROLLMENT_KEY, LABEL
from termwise.sources.inputs import Source


def persistence_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Compare calendar-derived labels with source labels. Returning after a gap does not count as persisting."""
    return history.with_derived_label(CampusData(spark, source).features).selectExpr(
        *ENROLLMENT_KEY,
        "term_order",
        "derived_label",
        f"{LABEL} AS delivered_label",
        f"derived_label <=> {LABEL} AS agrees",
    )


def stopout_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List re-enrollments after one or more skipped terms, and check that the row before each gap is labelled 0."""
    return history.returns_after_gap(CampusData(spark, source).features).selectExpr(
        *ENROLLMENT_KEY,
        "previous_term_id",
        "gap",
        "previous_label",
        "previous_label <=> 0 AS label_ok",
    )


def missing_next_term_number(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows labelled as persisting where the student's next term number is missing.

    If the student is enrolled in the next calendar term, the numbering is wrong; otherwise a row is missing.
    """
    return history.find_stalled_term_numbers(CampusData(spark, source).features).select(
        *ENROLLMENT_KEY, "term_number", "next_term_number", "enrolled_next_term"
    )


def leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Detect data leakage by finding rows whose cumulative features differ from their point-in-time values."""
    return history.find_leaking_rows(CampusData(spark, source).features).select(
        *ENROLLMENT_KEY,
        "cumulative_gpa",
        "expected_gpa",
        "cumulative_credits_attempted",
        "expected_credits_attempted",
        "future_rows",
    )
