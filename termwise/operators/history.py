"""Window operations over each student's enrollment history: features, labels, gaps and related audits.

The input has one row per student and term, including ``term_order``. Window partitions are therefore bounded by the
number of calendar terms, and all windows share a single shuffle by student.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termwise.functions.expressions import aliased_columns
from termwise.functions.numeric import ratio_or_zero, round_half_even
from termwise.operators.keys import repartition_by_key
from termwise.schema import (
    CATEGORICAL_INPUTS,
    DEMOGRAPHICS,
    ENROLLMENT_KEY,
    FEATURE_FIELDS,
    LABEL,
)

FEATURE_DECIMALS = 9
LEAK_TOLERANCE = 1e-6

# History order follows the student's own term number. Calendar order can differ from it and reveals enrollment gaps.
_HISTORY_WINDOW = "PARTITION BY student_id ORDER BY term_number, term_order"
_CUMULATIVE_WINDOW = f"{_HISTORY_WINDOW} ROWS UNBOUNDED PRECEDING"
_CALENDAR_WINDOW = "PARTITION BY student_id ORDER BY term_order"

# Collect each student's terms in history order so that calendar lookups do not need a second sort.
_ALL_TERMS = f"collect_list(term_order) OVER ({_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_ENROLLED_NEXT_TERM = f"(lead(term_order) OVER ({_CALENDAR_WINDOW}) <=> term_order + 1)"

_RUNNING_SUMS = {
    "cumulative_credits_attempted": "credits_attempted",
    "cumulative_credits_completed": "credits_completed",
    "cumulative_withdrawals": "courses_withdrawn",
    "cumulative_repeats": "courses_repeated",
}


def with_running_features(enrollments: DataFrame) -> DataFrame:
    """Add the derived features. Each row's running values use only the history up to that row."""
    windowed_df = enrollments.selectExpr(
        "*",
        *(
            f"sum({column}) OVER ({_CUMULATIVE_WINDOW}) AS {name}"
            for name, column in _RUNNING_SUMS.items()
        ),
        f"avg(term_gpa) OVER ({_CUMULATIVE_WINDOW}) AS mean_gpa",
        f"lag(term_gpa) OVER ({_HISTORY_WINDOW}) AS previous_gpa",
        f"avg(term_gpa) OVER ({_HISTORY_WINDOW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent_gpa",
        f"{_ALL_TERMS} AS all_terms",
    )
    measures = {
        "credit_completion_rate": ratio_or_zero(
            "credits_completed", "credits_attempted"
        ),
        "cumulative_credit_completion_rate": ratio_or_zero(
            "cumulative_credits_completed", "cumulative_credits_attempted"
        ),
        "cumulative_gpa": "mean_gpa",
        "gpa_change": "coalesce(term_gpa - previous_gpa, 0D)",
        "academic_momentum": "coalesce(term_gpa - recent_gpa, 0D)",
    }
    features_df = windowed_df.selectExpr(
        *enrollments.columns,
        *_RUNNING_SUMS,
        *(f"{expression} AS {name}" for name, expression in measures.items()),
        "int(enrollment_intensity = 'full_time') AS enrollment_intensity_numeric",
        "int(array_contains(all_terms, term_order - 1)) AS prior_term_enrolled_flag",
    )
    return features_df.selectExpr(
        *(
            (
                f"{round_half_even(name, FEATURE_DECIMALS)} AS {name}"
                if name in measures
                else name
            )
            for name in features_df.columns
        )
    )


def build_features(
    enrollments: DataFrame, students: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Build the feature table for enrollments with a matching row in ``students``.

    The sort-merge join runs after the window functions to reuse their partitioning and sort order.
    """
    enrollments, students = (
        repartition_by_key(df, ["student_id"], tasks) for df in (enrollments, students)
    )
    attributes_df = students.selectExpr(
        "student_id", *CATEGORICAL_INPUTS, *DEMOGRAPHICS
    ).hint("merge")
    return (
        with_running_features(enrollments)
        .join(attributes_df, "student_id")
        .selectExpr(*FEATURE_FIELDS)
    )


def get_latest_student_features(enrollments: DataFrame) -> DataFrame:
    """Return each student's last row in history order, with its running features and the student's ``n_terms``."""
    features_df = with_running_features(enrollments).selectExpr(
        "*",
        f"count(*) OVER ({_CUMULATIVE_WINDOW}) AS n_terms",
        f"lead(term_order) OVER ({_HISTORY_WINDOW}) IS NULL AS is_last",
    )
    return features_df.filter("is_last").drop("is_last")


def with_mismatch_flag(
    features_df: DataFrame, other_df: DataFrame, compare_columns: Iterable[str]
) -> DataFrame:
    """Add ``differs``: whether ``compare_columns`` differ from the matching row in ``other_df``; null if unmatched.

    Terms are matched with a range condition so that ``student_id`` is the only equi-join key, which avoids
    reshuffling newly computed features.
    """
    struct_fields = ", ".join(
        f"{round_half_even(name, FEATURE_DECIMALS) if FEATURE_FIELDS[name] == 'double' else name} AS {name}"
        for name in compare_columns
    )
    other_key = (f"{name} AS other_{name}" for name in ENROLLMENT_KEY)
    comparison_df = other_df.selectExpr(
        *other_key, f"struct({struct_fields}) AS counterpart"
    )
    join_condition = "student_id = other_student_id AND term_id >= other_term_id AND term_id <= other_term_id"
    joined_df = features_df.join(comparison_df, expr(join_condition), "left")
    return joined_df.selectExpr(
        *features_df.columns, f"struct({struct_fields}) != counterpart AS differs"
    )


def with_derived_label(enrollments: DataFrame) -> DataFrame:
    """Add ``derived_label``: whether the student enrolled in the next calendar term; null if graduating or censored."""
    return enrollments.selectExpr(
        "*",
        f"if(1 IN (is_graduating_term, censored_flag), NULL, int({_ENROLLED_NEXT_TERM})) AS derived_label",
    )


def with_continuity(enrollments: DataFrame) -> DataFrame:
    """Add ``continuity`` based on calendar order: ``first_term``, ``consecutive`` or ``after_gap``."""
    term_diff = f"term_order - lag(term_order) OVER ({_CALENDAR_WINDOW})"
    return enrollments.selectExpr("*", f"{term_diff} AS step").selectExpr(
        *enrollments.columns,
        "CASE WHEN step IS NULL THEN 'first_term' WHEN step = 1 THEN 'consecutive' ELSE 'after_gap' END AS continuity",
    )


def returns_after_gap(enrollments: DataFrame) -> DataFrame:
    """Return rows more than one calendar term after the previous row, with that row's term and label."""
    lagged_df = enrollments.select(
        "*",
        *aliased_columns(
            previous_term_id=f"lag(term_id) OVER ({_HISTORY_WINDOW})",
            gap=f"term_order - lag(term_order) OVER ({_HISTORY_WINDOW})",
            previous_label=f"lag({LABEL}) OVER ({_HISTORY_WINDOW})",
        ),
    )
    return lagged_df.filter("gap > 1")


def find_stalled_term_numbers(enrollments: DataFrame) -> DataFrame:
    """Return rows labelled as persisting whose student has no row with the next ``term_number``."""
    later_terms_window = """PARTITION BY student_id ORDER BY bigint(term_number) DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    windowed_df = enrollments.select(
        "*",
        *aliased_columns(
            next_term_number=f"min(term_number) OVER ({later_terms_window})",
            enrolled_next_term=_ENROLLED_NEXT_TERM,
        ),
    )
    return windowed_df.filter(
        f"{LABEL} = 1 AND NOT (next_term_number - 1 <=> term_number)"
    )


def find_leaking_rows(features_df: DataFrame) -> DataFrame:
    """Return feature rows whose running values differ from a point-in-time recomputation in calendar order.

    ``future_rows`` counts the later calendar terms sorted before the row because of an incorrect term number.
    """
    point_in_time_window = f"{_CALENDAR_WINDOW} ROWS UNBOUNDED PRECEDING"
    ranked_df = features_df.select(
        "*",
        *aliased_columns(
            all_terms=_ALL_TERMS, position=f"row_number() OVER ({_HISTORY_WINDOW})"
        ),
    )
    audit_df = ranked_df.select(
        "*",
        *aliased_columns(
            expected_gpa=f"avg(term_gpa) OVER ({point_in_time_window})",
            expected_credits_attempted=f"sum(credits_attempted) OVER ({point_in_time_window})",
        ),
    )
    leaking_df = audit_df.filter(
        f"""cumulative_credits_attempted != expected_credits_attempted
            OR abs(cumulative_gpa - expected_gpa) > {LEAK_TOLERANCE}"""
    )
    future_rows = "bigint(size(filter(slice(all_terms, 1, position), earlier -> earlier > term_order)))"
    return leaking_df.selectExpr("*", f"{future_rows} AS future_rows").drop(
        "all_terms", "position"
    )
