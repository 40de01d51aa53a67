"""Summary statistics for the feature table and scored cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from termwise.functions.expressions import (
    encode_category,
    literal,
    aliased_columns,
    stack,
)
from termwise.functions.numeric import ratio
from termwise.operators.distributions import histograms
from termwise.operators.history import with_continuity
from termwise.operators.keys import repartition_by_key, join_aggregates
from termwise.schema import ENTRY_TYPES, LABEL, PROGRAMS, RISK_CATEGORIES
from termwise.session import create_local_df
from termwise.sources.calendar import Calendar

MIN_ROWS_PER_TERM_NUMBER = 20

_PERSISTENCE_AGGS = {
    "n_labelled": f"count({LABEL})",
    "persistence_rate": f"avg({LABEL})",
}
_SETBACK_COLUMNS = ("courses_withdrawn", "courses_repeated")


def headline_figures(features: DataFrame) -> DataFrame:
    """Return one row with the student count, row count, labelled row count and persistence rate."""
    return features.agg(
        *aliased_columns(
            n_students="count(DISTINCT student_id)",
            n_rows="count(*)",
            **_PERSISTENCE_AGGS,
        )
    )


def rate_by_term_number(
    labelled: DataFrame, min_rows: int = MIN_ROWS_PER_TERM_NUMBER
) -> DataFrame:
    """Compute the persistence rate by student term number, dropping groups with fewer than ``min_rows`` rows."""
    rates = labelled.groupBy("term_number").agg(
        *aliased_columns(n_students="count(*)", persistence_rate=f"avg({LABEL})")
    )
    return rates.filter(f"n_students >= {min_rows}")


def rate_by_continuity(features: DataFrame) -> DataFrame:
    """Compute the row share and persistence rate for first terms, terms after a gap and consecutive terms."""
    continuity_stats = (
        with_continuity(features)
        .groupBy("continuity")
        .agg(*aliased_columns(n_rows="count(*)", **_PERSISTENCE_AGGS))
    )
    return (
        continuity_stats.selectExpr(
            "collect_list(struct(*)) AS kinds", "sum(n_rows) AS all_rows"
        )
        .selectExpr("inline(kinds)", "all_rows")
        .selectExpr(
            "continuity", "n_rows", "n_rows / all_rows AS row_share", *_PERSISTENCE_AGGS
        )
    )


def cohort_progress(
    students: DataFrame,
    enrollments: DataFrame,
    calendar: Calendar,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count enrolled and graduated students for each entry cohort and each term since entry."""
    with_term_order = calendar.with_order(enrollments)
    by_student = (
        with_term_order.repartition(num_partitions, "student_id")
        if num_partitions
        else with_term_order.repartition("student_id")
    )
    enrollment_history = by_student.groupBy("student_id").agg(
        *aliased_columns(
            enrolled_in="collect_list(term_order)",
            graduated_in="collect_list(if(is_graduating_term = 1, term_order, NULL))",
        )
    )
    members = students.selectExpr(
        "student_id", "entry_term_id", f"{calendar.order_of('entry_term_id')} AS entry"
    )
    member_terms = (
        repartition_by_key(members, ["student_id"], num_partitions)
        .hint("merge")
        .join(enrollment_history, "student_id", "left")
        .selectExpr(
            "*", "array_min(filter(graduated_in, term -> term >= entry)) AS graduation"
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(entry, {calendar.last.term_order})) AS (terms_since_entry, term)",
        )
    )
    return member_terms.groupBy("entry_term_id", "terms_since_entry").agg(
        *aliased_columns(
            cohort_size="count(*)",
            n_enrolled="count_if(array_contains(enrolled_in, term))",
            enrolled_rate="count_if(array_contains(enrolled_in, term)) / count(*)",
            n_graduated="count_if(graduation <= term)",
        )
    )


def setback_means(labelled: DataFrame) -> DataFrame:
    """Compute mean withdrawals and repeats by term number and by program, in long format."""
    dimensions = [
        (literal(name), f"string({name})") for name in ("term_number", "program")
    ]
    means = (
        labelled.selectExpr(
            stack(dimensions, ["dimension", "group_value"]), *_SETBACK_COLUMNS
        )
        .groupBy("dimension", "group_value")
        .agg(
            *aliased_columns(
                n_rows="count(*)", **{name: f"avg({name})" for name in _SETBACK_COLUMNS}
            )
        )
    )
    unpivot_expr = stack(
        [(literal(name), name) for name in _SETBACK_COLUMNS], ["metric", "mean_count"]
    )
    return means.selectExpr("dimension", "group_value", unpivot_expr, "n_rows")


def category_shares(labelled: DataFrame) -> DataFrame:
    """Return the count, proportion and fixed code of each program and entry type within each ``data_split``."""
    vocabularies = {"program": PROGRAMS, "entry_type": ENTRY_TYPES}
    unpivot_expr = stack(
        [(literal(name), name) for name in vocabularies], ["feature", "category"]
    )
    counts = (
        labelled.selectExpr("data_split", unpivot_expr)
        .selectExpr("struct(data_split, feature) AS scope", "category")
        .groupBy("scope", "category")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    # Safe to broadcast: three splits times two features is at most six rows.
    split_totals = counts.groupBy("scope").agg(
        *aliased_columns(split_rows="sum(n_rows)")
    )
    encoding_cases = " ".join(
        f"WHEN {literal(name)} THEN {encode_category('category', vocabulary)}"
        for name, vocabulary in vocabularies.items()
    )
    return counts.join(broadcast(split_totals), "scope").selectExpr(
        "scope.*",
        "category",
        f"CASE scope.feature {encoding_cases} END AS category_code",
        "n_rows",
        "n_rows / split_rows AS proportion",
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the size, class counts and balanced class weights of each ``data_split``."""
    counts = labelled.groupBy("data_split").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_students="count(DISTINCT student_id)",
            n_positive=f"count_if({LABEL} = 1)",
            n_negative=f"count_if({LABEL} = 0)",
        )
    )
    weights = aliased_columns(
        scale_pos_weight=ratio("n_negative", "n_positive"),
        positive_weight=ratio("n_rows", "2 * n_positive"),
        negative_weight=ratio("n_rows", "2 * n_negative"),
    )
    return counts.select("*", *weights)


def band_attrition(cohort: DataFrame) -> DataFrame:
    """Compute the row count, observed attrition and mean risk per risk category. Empty categories get nulls."""
    band_rows = [
        (name, band_no) for band_no, name in enumerate(RISK_CATEGORIES, start=1)
    ]
    bands = create_local_df(
        cohort.sparkSession, band_rows, "risk_category string, band_no int"
    )
    band_stats = cohort.groupBy("risk_category").agg(
        *aliased_columns(
            n_rows="count(*)",
            attrition_rate=f"1 - avg({LABEL})",
            mean_risk="avg(risk_probability)",
        )
    )
    return join_aggregates(bands, band_stats, "risk_category")


def band_attrition_by(cohort: DataFrame, group_col: str) -> DataFrame:
    """Compute each risk category's attrition rate, row share and share of non-persisters within each group."""
    counts = cohort.groupBy(group_col, "risk_category").agg(
        *aliased_columns(n_rows="count(*)", n_left=f"count_if({LABEL} = 0)")
    )
    return counts.selectExpr(
        group_col,
        "risk_category",
        "n_rows",
        f"n_rows / sum(n_rows) OVER (PARTITION BY {group_col}) AS row_share",
        "n_left / n_rows AS attrition_rate",
        f"{ratio('n_left', f'sum(n_left) OVER (PARTITION BY {group_col})')} AS share_of_leavers",
    )


def risk_distribution(cohort: DataFrame) -> DataFrame:
    """Compute a histogram of predicted risk."""
    return histograms(cohort, ["risk_probability"], {"all": "true"}).drop(
        "measure", "series"
    )
