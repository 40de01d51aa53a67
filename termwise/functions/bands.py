"""Thresholds and bucketing expressions for time splits, risk categories and drift statuses."""

from termwise.functions.expressions import literal

# Train on early terms, select and calibrate models on the next two, and evaluate on the rest.
LAST_TRAIN_TERM = 12
LAST_VALIDATION_TERM = 14
SPLITS = {
    "train": f"term_order <= {LAST_TRAIN_TERM}",
    "validation": f"term_order > {LAST_TRAIN_TERM} AND term_order <= {LAST_VALIDATION_TERM}",
    "test": f"term_order > {LAST_VALIDATION_TERM}",
}

# Conventional population stability index (PSI) thresholds and the severity of each drift status.
MODERATE_PSI = 0.10
SIGNIFICANT_PSI = 0.25
DRIFT_SEVERITY = {
    "insufficient_data": 0,
    "stable": 0,
    "moderate_shift": 1,
    "significant_shift": 2,
}


def data_split() -> str:
    """Map a row's ``term_order`` to the name of its time split."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in SPLITS.items()
    )
    return f"CASE {branches} END"


def in_splits(*names: str) -> str:
    """Build a filter for the named splits, using ``term_order`` ranges to allow predicate pushdown."""
    return " OR ".join(f"({SPLITS[name]})" for name in names)


def risk_category(risk: str, low_max: str, medium_max: str) -> str:
    """Bucket a risk score as low, medium or high. A score equal to a threshold falls in the higher category."""
    return f"""CASE WHEN {risk} < {low_max} THEN 'low'
                    WHEN {risk} < {medium_max} THEN 'medium'
                    WHEN {risk} IS NOT NULL THEN 'high' END"""


def drift_status(psi: str) -> str:
    """Map a PSI value to a drift status. A null PSI indicates insufficient data."""
    return f"""CASE WHEN {psi} IS NULL THEN 'insufficient_data'
                    WHEN {psi} < {literal(MODERATE_PSI)} THEN 'stable'
                    WHEN {psi} < {literal(SIGNIFICANT_PSI)} THEN 'moderate_shift'
                    ELSE 'significant_shift' END"""
