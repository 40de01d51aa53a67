"""Tests for drift baselines and the population stability index (PSI)."""

import json
import math

import numpy as np
import pytest

from termwise.errors import NoModelError
from termwise.operators.drift import (
    Baseline,
    build_baseline,
    build_flag_baseline,
    compute_stability_report,
)
from termwise.plans.monitoring.drift import drift_report
from termwise.session import create_local_df
from termwise.sources.warehouse import Warehouse
from tests.support.rows import write_input_tables


def sample(spark, gpas, programs):
    return create_local_df(
        spark, zip(gpas, programs, strict=True), "term_gpa double, program string"
    )


def make_random_sample(spark, seed, mean=3.0, shares=(0.6, 0.3, 0.1), size=800):
    rng = np.random.default_rng(seed)
    return sample(
        spark,
        rng.normal(mean, 0.4, size).tolist(),
        rng.choice(["A", "B", "C"], size, p=shares).tolist(),
    )


def collect_drift_report(df, baseline):
    return {
        row.feature: row for row in compute_stability_report(df, baseline).collect()
    }


@pytest.fixture(scope="module")
def baseline(spark):
    return build_baseline(make_random_sample(spark, 1), ["term_gpa"], ["program"])


def test_baseline_has_decile_bins_and_round_trips_through_json(baseline):
    document = json.loads(json.dumps(baseline.to_document()))
    assert Baseline.from_document(document) == baseline
    assert document["numeric"]["term_gpa"]["proportions"] == [0.1] * 10
    assert document["numeric"]["term_gpa"]["bin_edges"][::10] == [-math.inf, math.inf]
    assert (
        document["categorical"]["program"]["categories"],
        document["n_reference_rows"],
    ) == (["A", "B", "C"], 800)


def test_same_distribution_is_stable(spark, baseline):
    assert {
        row.overall_status
        for row in collect_drift_report(make_random_sample(spark, 2), baseline).values()
    } == {"stable"}


@pytest.mark.parametrize(
    "shifted, change",
    [("term_gpa", {"mean": 2.0}), ("program", {"shares": (0.1, 0.1, 0.8)})],
)
def test_shifted_feature_ranks_first(spark, baseline, shifted, change):
    report = collect_drift_report(make_random_sample(spark, 3, **change), baseline)
    assert (report[shifted].report_rank, report[shifted].overall_status) == (
        1,
        "significant_shift",
    )
    assert [row.status for name, row in report.items() if name != shifted] == ["stable"]


def test_psi_requires_at_least_30_rows(spark, baseline):
    assert (
        collect_drift_report(make_random_sample(spark, 4, size=29), baseline)[
            "term_gpa"
        ].status
        == "insufficient_data"
    )
    assert (
        collect_drift_report(make_random_sample(spark, 4, size=30), baseline)[
            "term_gpa"
        ].psi
        is not None
    )


def test_missing_first_feature_sets_overall_status_to_insufficient_data(
    spark, baseline
):
    report = collect_drift_report(
        make_random_sample(spark, 5).drop("term_gpa"), baseline
    )
    assert (report["term_gpa"].psi, report["term_gpa"].n_current_rows) == (None, 800)
    assert (report["program"].status, report["program"].overall_status) == (
        "stable",
        "insufficient_data",
    )


def test_psi_handles_bin_edges_empty_bins_nulls_and_unseen_categories(spark):
    document = {
        "numeric": {
            "term_gpa": {
                "bin_edges": [-math.inf, 2, math.inf],
                "proportions": [0.5, 0.5],
            }
        },
        "categorical": {"program": {"categories": ["A"], "proportions": [1.0]}},
    }
    report = collect_drift_report(
        sample(spark, [2.0, 2.0, None] * 10, ["A", "a", None] * 10),
        Baseline.from_document(document),
    )
    assert report["term_gpa"].psi == pytest.approx(
        0.5 * math.log(2) + (1e-4 - 0.5) * math.log(1e-4 / 0.5)
    )
    assert report["program"].psi == pytest.approx(0.5 * math.log(2))


def test_flag_drift_detection_requires_one_bin_per_value(spark):
    reference_df, current_df = (
        create_local_df(spark, [(int(i < n_positive),) for i in range(100)], "flag int")
        for n_positive in (35, 95)
    )
    assert (
        collect_drift_report(current_df, build_baseline(reference_df, ["flag"], []))[
            "flag"
        ].psi
        == 0
    )
    assert (
        collect_drift_report(current_df, build_flag_baseline(reference_df, ["flag"]))[
            "flag"
        ].status
        == "significant_shift"
    )


def test_report_is_written_as_single_nested_document(spark, small_sample, tmp_path):
    rows = (
        drift_report(spark, small_sample, str(tmp_path))
        .orderBy("report_rank")
        .collect()
    )
    document = Warehouse(spark, str(tmp_path)).document("reports/drift").read()
    assert (document["overall_status"], document["min_samples_required"]) == (
        rows[0].overall_status,
        30,
    )
    assert [(entry["feature"], entry["psi"]) for entry in document["features"]] == [
        (row.feature, row.psi) for row in rows
    ]


def test_missing_baseline_raises_no_model_error(spark, tmp_path):
    with pytest.raises(NoModelError):
        drift_report(spark, write_input_tables(tmp_path, prediction_log=[]))
