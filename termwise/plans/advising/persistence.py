"""Reports on student persistence, attrition and academic setbacks. None of them requires a model."""

from pyspark.sql import DataFrame, SparkSession

from termwise.operators import summaries
from termwise.plans.campus import CampusData
from termwise.sources.inputs import Source


def overview_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of students, student-terms and labelled rows, and the overall persistence rate."""
    return summaries.headline_figures(CampusData(spark, source).features)


def persistence_by_term_number(spark: SparkSession, source: Source) -> DataFrame:
    """Report term-over-term persistence for each student term number with at least 20 labelled rows."""
    return summaries.rate_by_term_number(CampusData(spark, source).labelled())


def persistence_by_continuity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare persistence in first terms, after a gap and under consecutive enrollment."""
    return summaries.rate_by_continuity(CampusData(spark, source).features)


def entry_cohort_persistence(spark: SparkSession, source: Source) -> DataFrame:
    """Track enrollment and graduation by term for each entry cohort, including students who never enroll."""
    campus = CampusData(spark, source)
    return summaries.cohort_progress(
        campus.students, campus.enrollments, campus.calendar, campus.tasks
    )


def bottleneck_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report mean course withdrawals and repeats by term number and by program."""
    return summaries.setback_means(CampusData(spark, source).labelled())
