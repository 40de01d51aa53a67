"""Tests comparing features and labels with hand-computed values for small enrollment histories."""

import pytest

from termwise.operators import history
from termwise.plans.advising.persistence import overview_kpis
from tests.support.compare import assert_same_rows
from tests.support.rows import CALENDAR, make_enrollment, make_df


@pytest.fixture
def terms_of(spark):
    def build_enrollments_df(*enrollments):
        return CALENDAR.with_order(make_df(spark, "enrollments", enrollments))

    return build_enrollments_df


def collect_in_term_order(df, column):
    return [row[column] for row in df.orderBy("term_order").collect()]


def test_momentum_uses_up_to_three_prior_terms(terms_of):
    gpas = [1.0, 3.0, 2.0, 0.0, 4.0]
    features_df = history.with_running_features(
        terms_of(
            *(
                make_enrollment("A", term_order, term_gpa=gpa)
                for term_order, gpa in enumerate(gpas, 1)
            )
        )
    )
    assert collect_in_term_order(features_df, "academic_momentum") == [
        0,
        2,
        0,
        -2,
        2.333333333,
    ]
    assert collect_in_term_order(features_df, "gpa_change") == [0, 2, -1, -2, 4]
    assert collect_in_term_order(features_df, "cumulative_gpa") == [1, 2, 2, 1.5, 2]


def test_enrollment_gap_affects_next_term_label_and_prior_term_features(terms_of):
    enrollments_df = terms_of(
        *(
            make_enrollment("A", term_order, term_number=term_number)
            for term_number, term_order in enumerate([1, 2, 4], 1)
        )
    )
    assert collect_in_term_order(
        history.with_derived_label(enrollments_df), "derived_label"
    ) == [1, 0, 0]
    assert collect_in_term_order(
        history.with_running_features(enrollments_df), "prior_term_enrolled_flag"
    ) == [0, 1, 0]
    assert collect_in_term_order(
        history.with_continuity(enrollments_df), "continuity"
    ) == ["first_term", "consecutive", "after_gap"]
    assert collect_in_term_order(history.returns_after_gap(enrollments_df), "gap") == [
        2
    ]


def test_graduating_and_censored_rows_have_null_labels(terms_of):
    enrollments_df = terms_of(
        make_enrollment("A", 1, is_graduating_term=1),
        make_enrollment("A", 2, censored_flag=1),
    )
    assert collect_in_term_order(
        history.with_derived_label(enrollments_df), "derived_label"
    ) == [None, None]


def test_completion_rate_is_zero_when_no_credits_attempted(terms_of):
    features_df = history.with_running_features(
        terms_of(
            make_enrollment("A", 1, credits_attempted=0, credits_completed=0),
            make_enrollment("A", 2),
        )
    )
    assert collect_in_term_order(features_df, "credit_completion_rate") == [0, 0.75]
    assert collect_in_term_order(features_df, "cumulative_credit_completion_rate") == [
        0,
        0.75,
    ]


def test_future_terms_do_not_leak_into_features(terms_of):
    enrollments = [
        make_enrollment(
            "A", term_order, term_gpa=term_order / 2, courses_withdrawn=term_order % 2
        )
        for term_order in (1, 2, 3, 5, 6)
    ]
    full_history_df = history.with_running_features(terms_of(*enrollments))
    assert_same_rows(
        full_history_df.filter("term_order <= 3"),
        history.with_running_features(terms_of(*enrollments[:3])),
    )
    assert history.find_leaking_rows(full_history_df).count() == 0


def test_out_of_order_term_number_is_reported_as_leakage(terms_of):
    features_df = history.with_running_features(
        terms_of(
            make_enrollment("A", 1, term_number=2),
            make_enrollment("A", 2, term_number=1),
        )
    )
    assert collect_in_term_order(
        history.find_leaking_rows(features_df), "future_rows"
    ) == [1, 0]
