"""Tests for model fitting (exact optima, held-out accuracy) and the workflow from tuning to publishing."""

import inspect
import json
from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pytest
from termwise.plans.campus import CampusData
from termwise.plans.serving.requests import score_and_log_requests
from termwise.plans.training import fitting
from termwise.plans.training.preparation import design_matrix
from termwise.plans.training.recalibration import fit_calibration
from termwise.schema import LABEL
from termwise.sources.registry import next_version, publish_model, get_registry
from termwise.sources.warehouse import Warehouse
from tests.support.rows import (
    TERMS,
    write_input_tables,
    make_enrollment,
    make_df,
    read_rows,
    record,
    student,
    values,
)


def sigmoid(x):
    return 0.5 + 0.5 * np.tanh(x / 2)


def fit_logistic_newton(x, y, weights=1.0, penalty=0.0):
    """Minimize weighted log loss with Newton's method; return coefficients followed by the unpenalized intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ beta)
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + ridge,
            x.T @ (weights * (p - y)) + ridge @ beta,
        )
    return beta


def roc_auc(scored_pdf, score_col):
    is_positive = scored_pdf[LABEL] == 1
    return (
        scored_pdf[score_col].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


@pytest.mark.parametrize("job", [fitting.train_forest, fitting.train_boosted])
def test_tree_models_fit_on_training_terms_only(spark, tmp_path, job):
    # In the synthetic training term, only students with a GPA of 2 persist. The test term inverts the labels.
    gpas = {f"S{i}": i % 5 * 1.0 for i in range(200)}
    enrollments = [
        make_enrollment(
            f"{id_prefix}-{term_order}",
            term_order,
            term_number=1,
            term_gpa=gpa,
            persisted_next_term=int((gpa == 2) == (term_order == 1)),
        )
        for id_prefix, gpa in gpas.items()
        for term_order in (1, 15)
    ]
    students = [
        student(row["student_id"], program=f"new in {row['term_id']}")
        for row in enrollments
    ]
    scored_df = job(
        spark,
        write_input_tables(
            tmp_path, terms=TERMS, students=students, enrollments=enrollments
        ),
        {"n_estimators": 8},
    )
    assert roc_auc(scored_df.toArrow().to_pandas(), "probability") == 0


def test_high_cardinality_program_feature_is_encoded_and_learned(spark, tmp_path):
    students = [student(f"S{i}", program=f"program {i}") for i in range(5_000)]
    enrollments = [
        make_enrollment(f"S{i}", 1, persisted_next_term=i % 2) for i in range(5_000)
    ]
    enrollments += [
        make_enrollment(student_id, 15, term_number=2) for student_id in ("S0", "S1")
    ]
    source = write_input_tables(
        tmp_path, terms=TERMS, students=students, enrollments=enrollments
    )
    (encoded,) = (
        design_matrix(spark, source)
        .where("student_id = 'S7'")
        .select("encoded")
        .first()
    )
    assert (len(encoded), sum(encoded[19:])) == (19 + 5_000 + 1, 2)
    (_, non_persister_score), (_, persister_score) = values(
        fitting.train_logistic(spark, source), "student_id", "probability"
    )
    assert non_persister_score < 0.45 and persister_score > 0.55


def test_publishes_model_when_registry_exceeds_1000_versions(
    spark, small_sample, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    template_row = read_rows(small_sample, "model_versions")[0]
    existing_versions = [
        template_row | {"model_version": f"{3000 + i}0101-000000"} for i in range(1_001)
    ]
    warehouse.table("model_versions").replace(
        make_df(spark, "model_versions", existing_versions)
    )
    publish_model(
        warehouse,
        replace(
            CampusData(spark, small_sample).serving, version=next_version(warehouse)
        ),
        datetime.now(UTC),
    )
    assert (
        get_registry(warehouse).newest().version,
        len(get_registry(warehouse).versions()),
    ) == ("40000101-000001", 1_002)
