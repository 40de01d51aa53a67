"""Tests that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest
from termwise.plans.monitoring.drift import approx_feature_deciles
from termwise.plans.quality.delivery import approx_distinct_students
from termwise.plans.training.recalibration import approx_risk_thresholds
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import TERMS, write_input_tables, make_enrollment


@pytest.fixture(scope="module")
def rows(awkward_sample):
    return run_reference_query("scored_rows", awkward_sample).to_pandas()


def assert_near_quantile(values, estimate, quantile):
    tolerance = 0.001 + 1 / len(values)
    assert (values < estimate - 1e-9).mean() <= quantile + tolerance
    assert (values <= estimate + 1e-9).mean() >= quantile - tolerance


def test_empty_input_returns_no_estimates(spark, empty_sample):
    assert tuple(approx_risk_thresholds(spark, empty_sample).first())[1:] == (
        None,
        None,
        0,
    )
    assert approx_feature_deciles(spark, empty_sample).count() == 0


def test_small_headcounts_are_exact(spark, awkward_sample):
    assert_same_rows(
        approx_distinct_students(spark, awkward_sample),
        run_reference_query("exact_headcounts", awkward_sample),
    )


def test_large_headcounts_are_within_tolerance_and_ignore_duplicates(spark, tmp_path):
    enrollments = [make_enrollment(f"S{i % 60_001}", 1 + i % 3) for i in range(120_000)]
    data_dir = write_input_tables(tmp_path, terms=TERMS, enrollments=enrollments)
    estimates = dict(
        approx_distinct_students(spark, data_dir)
        .select("period_name", "n_students")
        .collect()
    )
    exact_counts = {
        row["period_name"]: row["n_students"]
        for row in run_reference_query("exact_headcounts", data_dir).to_pylist()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)
    write_input_tables(tmp_path, enrollments=enrollments[::-2])
    assert (
        dict(
            approx_distinct_students(spark, data_dir)
            .select("period_name", "n_students")
            .collect()
        )
        == estimates
    )
