"""Numeric expressions that tolerate division by zero, and date expressions independent of the session time zone."""

import math

# Probabilities equal to this many decimal places are treated as ties when ranking rows or models.
TIE_DECIMALS = 12


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double; null if the denominator is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the quotient as a double; 0 if the denominator is 0."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def round_half_even(value: str, decimals: int) -> str:
    """Round a double half to even in floating point, normalizing negative zero.

    The built-in ``round`` converts every value to a BigDecimal, which is slow on full-table columns.
    """
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def kolmogorov_tail(value: str) -> str:
    """Evaluate the Kolmogorov survival function at ``value``. Results below 1e-300 become 0.

    The alternating series converges slowly near 0, so its theta-function dual is used below 1. Five terms of
    either series are enough for double precision.
    """
    square = f"pow({value}, 2)"
    direct = " + ".join(
        f"{2 * (-1) ** (k - 1)} * exp({-2 * k * k} * {square})" for k in range(1, 6)
    )
    dual = " + ".join(
        f"exp({-(((2 * k - 1) * math.pi) ** 2) / 8!r}D / {square})" for k in range(1, 6)
    )
    return f"""CASE WHEN {square} = 0 THEN 1D
                    WHEN {value} < 1 THEN 1D - sqrt(2 * pi()) / ({value}) * ({dual})
                    WHEN {direct} < 1e-300 THEN 0D
                    ELSE {direct} END"""


def utc_date(instant: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))"
