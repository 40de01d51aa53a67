"""What-if analysis of outreach under planners' assumptions.

Results are expected values based on observed attrition. The effect of outreach is assumed, not estimated.
"""

from pyspark.sql import DataFrame

from termwise.functions.expressions import aliased_columns
from termwise.operators.keys import join_aggregates
from termwise.schema import LABEL

GRID_STEP_PCT = 5

_ATTRITION_AGGS = {"n_rows": "count(*)", "n_non_persisters": f"count_if({LABEL} = 0)"}


def _explode_targets(scenarios: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return one row per scenario and distinct target, with the target's attrition and the scenario's ``status``.

    A scenario without targets keeps one row, with a null ``pos``.
    """
    band_counts = cohort.groupBy("risk_category").agg(
        *aliased_columns(**_ATTRITION_AGGS)
    )
    targets = scenarios.selectExpr(
        "*",
        "posexplode_outer(array_distinct(target_categories)) AS (pos, risk_category)",
    )
    has_unknown = (
        "any(pos IS NOT NULL AND n_rows IS NULL) OVER (PARTITION BY scenario_id)"
    )
    status_expr = f"""CASE WHEN (participation_rate BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_participation_rate'
                      WHEN (relative_risk_reduction BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_risk_reduction'
                      WHEN {has_unknown} THEN 'unknown_category'
                      ELSE 'ok' END"""
    return join_aggregates(targets, band_counts, "risk_category").selectExpr(
        "*", f"{status_expr} AS status"
    )


def scenario_impact(scenarios: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute expected non-persisters with and without each scenario. Metrics are null for invalid scenarios."""
    totals = (
        _explode_targets(scenarios, cohort)
        .groupBy(
            "scenario_id", "status", "participation_rate", "relative_risk_reduction"
        )
        .agg(
            *aliased_columns(
                baseline="if(status = 'ok', double(coalesce(sum(n_non_persisters), 0)), NULL)"
            )
        )
    )
    retained = "baseline * participation_rate * relative_risk_reduction"
    return totals.selectExpr(
        "scenario_id",
        "status",
        "baseline AS baseline_expected_non_persisters",
        f"baseline - {retained} AS scenario_expected_non_persisters",
        f"{retained} AS additional_students_retained",
    )


def scenario_bands(scenarios: DataFrame, cohort: DataFrame) -> DataFrame:
    """Break down :func:`scenario_impact` by targeted risk category for each valid scenario."""
    attrition_multiplier = "1 - participation_rate * relative_risk_reduction"
    return (
        _explode_targets(scenarios, cohort)
        .filter("status = 'ok' AND pos IS NOT NULL")
        .selectExpr(
            "scenario_id",
            "risk_category",
            "n_rows",
            "n_non_persisters / n_rows AS observed_attrition_rate",
            "double(n_non_persisters) AS baseline_expected_non_persisters",
            f"n_non_persisters * ({attrition_multiplier}) AS scenario_expected_non_persisters",
        )
    )


def sensitivity_grid(
    target_cohort: DataFrame, segment_col: str, step: int = GRID_STEP_PCT
) -> DataFrame:
    """Compute additional students retained per segment over a grid of participation and risk reduction rates."""
    percentages = f"explode(sequence(0, 100, {step}))"
    return (
        target_cohort.groupBy(segment_col)
        .agg(*aliased_columns(**_ATTRITION_AGGS))
        .selectExpr("*", f"{percentages} AS participation_pct")
        .selectExpr("*", f"{percentages} AS reduction_pct")
        .selectExpr(
            segment_col,
            "participation_pct",
            "reduction_pct",
            "n_rows AS n_targeted",
            "n_non_persisters",
            "n_non_persisters * participation_pct * reduction_pct / 10000 AS additional_students_retained",
        )
    )
