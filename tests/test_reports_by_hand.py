"""Report tests on a few synthetic students and models, with hand-calculated expected values."""

import math

import pytest

from termwise.jobs import JOBS
from termwise.schema import MODEL_INPUTS
from termwise.sources import registry
from termwise.sources.warehouse import Warehouse
from tests.support.rows import (
    NOON,
    TERMS,
    make_correction,
    to_csv_line,
    write_input_tables,
    make_enrollment,
    make_log_row,
    student,
    values,
)

OLD = "20200101-000000"
SERVING = "20210101-000000"
PAYLOAD = dict.fromkeys(MODEL_INPUTS, 0) | {
    "program": "Biology",
    "entry_type": "transfer",
}


def make_model(version, slope):
    """Return the metadata and weight rows for a model with log-odds ``slope * (term_gpa - 2)``.

    With a slope of 1, a GPA of 3 is low risk, 2 is medium risk and 1 is high risk.
    """
    metadata = {
        "model_version": version,
        "model_type": "logistic_regression",
        "trained_at_utc": NOON,
        "intercept": 0.0,
        "calibration_a": -1.0,
        "calibration_b": 0.0,
        "low_max": 0.4,
        "medium_max": 0.6,
        "reference_json": "{}",
    }
    weight_row = {
        "feature": "term_gpa",
        "category": "",
        "center": 2.0,
        "spread": 1.0,
        "background_mean": 0.0,
    }
    return metadata, weight_row | {"model_version": version, "weight": slope}


def expected_risk(gpa):
    return 1 / (1 + math.exp(gpa - 2))


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a job on the two models, students A to D and the given tables."""
    versions, weights = zip(make_model(OLD, -1.0), make_model(SERVING, 1.0))
    students = [student(student_id, entry_term_id="2025SU") for student_id in "ABCD"]
    write_input_tables(
        tmp_path,
        terms=TERMS,
        students=students,
        model_versions=versions,
        model_weights=weights,
    )
    return lambda job_name, job_args=(), **tables: JOBS[job_name](
        spark, write_input_tables(tmp_path, **tables), *job_args
    )


def test_entry_cohort_persistence(report):
    enrollments = [
        make_enrollment("A", 18),
        make_enrollment("A", 19, is_graduating_term=1),
        make_enrollment("B", 18),
        make_enrollment("B", 20),
    ]
    result_df = report("entry_cohort_persistence", enrollments=enrollments)
    assert values(
        result_df,
        "terms_since_entry",
        "cohort_size",
        "n_enrolled",
        "enrolled_rate",
        "n_graduated",
    ) == [(0, 4, 2, 0.5, 0), (1, 4, 1, 0.25, 1), (2, 4, 1, 0.25, 1)]


def test_log_rescore_bands(report):
    log_rows = [
        *(make_log_row(PAYLOAD | {"term_gpa": gpa}) for gpa in (1, 3, 4)),
        make_log_row({"term_gpa": 3}),
    ]
    result_df = report("log_rescore_bands", prediction_log=log_rows)
    assert values(result_df, "new_category", "n_rows", "mean_new_probability") == [
        ("high", 1, pytest.approx(1 - expected_risk(1))),
        ("low", 2, pytest.approx(1 - (expected_risk(3) + expected_risk(4)) / 2)),
        ("unscorable", 1, None),
    ]


def test_model_usage(report):
    log_rows = [
        make_log_row({}, risk_category="high"),
        make_log_row({}),
        make_log_row({}, model_version="unsaved"),
    ]
    result_df = report("model_usage", prediction_log=log_rows)
    assert values(
        result_df, "model_version", "n_logged", "high_risk_share", "is_serving"
    ) == [(OLD, 2, 0.5, False), (SERVING, 0, None, True), ("unsaved", 1, 0.0, False)]


def test_models_are_compared_when_loaded_one_at_a_time(report, monkeypatch):
    monkeypatch.setattr(registry, "MODELS_AT_ONCE", 1)
    enrollments = [
        make_enrollment(
            student_id, term_order, term_gpa=gpa, persisted_next_term=int(gpa > 2)
        )
        for student_id, gpa in zip("ABCD", (1.0, 2.0, 3.0, 4.0))
        for term_order in (13, 15)
    ]
    agreement_df = report("model_rank_agreement", enrollments=enrollments)
    assert values(agreement_df, *agreement_df.columns) == [
        (OLD, 4, 1.0, -1.0, 0.25),
        (SERVING, 4, 1.0, 1.0, 1.0),
    ]
    assert values(
        report("model_comparison"), "model_version", "roc_auc", "is_selected"
    ) == [(OLD, 0.0, False), (SERVING, 1.0, True)]


def test_outreach_reasons(report):
    enrollments = [
        make_enrollment("A", 20, term_gpa=3.5),
        make_enrollment("B", 20, term_gpa=1.0),
    ]
    result_df = report("outreach_reasons", enrollments=enrollments)
    columns = (
        "risk_rank",
        "student_id",
        "feature",
        "contribution",
        "direction",
        "input_value",
    )
    assert values(result_df.filter("factor_rank = 1"), *columns) == [
        (1, "B", "term_gpa", -1.0, "increases_risk", 1.0),
        (2, "A", "term_gpa", 1.5, "increases_persistence_likelihood", 3.5),
    ]


def test_risk_bands_by_split(report):
    outcomes = [("A", 1.0, 0), ("B", 1.0, 1), ("C", 3.0, 1), ("D", 2.0, 0)]
    enrollments = [
        make_enrollment(student_id, 15, term_gpa=gpa, persisted_next_term=label)
        for student_id, gpa, label in outcomes
    ]
    result_df = report("risk_bands_by_split", enrollments=enrollments)
    assert values(result_df, *result_df.columns) == [
        ("test", "high", 2, 0.5, 0.5, 0.5),
        ("test", "low", 1, 0.25, 0.0, 0.0),
        ("test", "medium", 1, 0.25, 1.0, 0.5),
    ]


def test_score_current_term_applies_corrections_and_logs_each_student_once(
    spark, report, tmp_path
):
    enrollments = [make_enrollment(student_id, 20) for student_id in "AB"] + [
        make_enrollment("D", 20, is_graduating_term=1),
        make_enrollment("E", 20),
    ]
    corrected_rows = [
        make_enrollment("A", 20, term_gpa=1.0),
        make_enrollment("B", 20, credits_attempted=31),
        make_enrollment("C", 20),
    ]
    corrections = [make_correction(to_csv_line(row)) for row in corrected_rows]
    tables = {
        "students": [student("E")],
        "enrollments": enrollments,
        "correction_lines": corrections,
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for new_inputs in (tables, {}):
        result_df = report("score_current_term", [warehouse.root], **new_inputs)
        assert values(result_df, *result_df.columns) == [
            ("A", [], pytest.approx(expected_risk(1)), "high", "low", SERVING),
            ("B", ["credits_attempted"], None, None, "low", SERVING),
            ("C", [], pytest.approx(expected_risk(3)), "low", None, SERVING),
            ("E", [], pytest.approx(expected_risk(3)), "low", "low", SERVING),
        ]
    assert values(warehouse.table("prediction_log").read(), "risk_category") == [
        "high",
        "low",
        "low",
    ]
    assert values(warehouse.table("quarantine/current_term").read(), "student_id") == [
        "B"
    ]
