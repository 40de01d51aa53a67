"""Tests for outreach scenario calculations.

In the synthetic cohort, 80 of 200 high-risk and 30 of 300 medium-risk students did not persist.
"""

import pytest

from termwise.operators.scenarios import (
    scenario_bands,
    scenario_impact,
    sensitivity_grid,
)
from termwise.schema import LABEL, TABLES
from termwise.session import create_local_df
from tests.support.rows import make_df, values


@pytest.fixture
def cohort(spark):
    rows = (
        [("high", 0)] * 80
        + [("high", 1)] * 120
        + [("medium", 0)] * 30
        + [("medium", 1)] * 270
    )
    return create_local_df(spark, rows, f"risk_category string, {LABEL} int")


def make_scenarios_df(spark, scenario_params):
    rows = [
        dict(zip(TABLES["outreach_scenarios"], (i, None, *params)))
        for i, params in enumerate(scenario_params)
    ]
    return make_df(spark, "outreach_scenarios", rows)


def test_computes_impact_and_rejects_invalid_scenarios(spark, cohort):
    cases = [
        ((["high"], 0.5, 0.25), ("ok", 80, 70, 10)),
        ((["high", "medium", "high"], 1.0, 1.0), ("ok", 110, 0, 110)),
        ((["high"], 0.0, 1.0), ("ok", 80, 80, 0)),
        ((None, 0.5, 0.5), ("ok", 0, 0, 0)),
        ((["nobody"], 1.01, -1.0), ("bad_participation_rate", None, None, None)),
        ((["nobody"], 1.0, None), ("bad_risk_reduction", None, None, None)),
        ((["high", "low"], 0.5, 0.5), ("unknown_category", None, None, None)),
    ]
    impact_df = scenario_impact(
        make_scenarios_df(spark, [params for params, _ in cases]), cohort
    )
    assert [row[1:] for row in values(impact_df, *impact_df.columns)] == [
        expected for _, expected in cases
    ]


def test_scenario_bands_reports_impact_per_risk_category(spark, cohort):
    bands_df = scenario_bands(
        make_scenarios_df(spark, [(["medium", "high"], 0.5, 0.5), (["low"], 0.5, 0.5)]),
        cohort,
    )
    assert values(bands_df, *bands_df.columns) == [
        (0, "high", 200, 0.4, 80, 60),
        (0, "medium", 300, 0.1, 30, 22.5),
    ]


def test_sensitivity_grid_covers_zero_to_full_retention(cohort):
    grid_df = sensitivity_grid(
        cohort.filter("risk_category = 'high'"), "risk_category", step=50
    )
    assert values(grid_df, "additional_students_retained") == [
        0,
        0,
        0,
        0,
        0,
        20,
        40,
        40,
        80,
    ]
