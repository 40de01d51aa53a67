"""SQL expression helpers for literals, lookups and reshaping."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The dollar sign is escaped because Spark substitutes ${...} variables even inside quotes.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | float) -> str:
    """Format a string or finite number as a Spark SQL literal that round-trips exactly."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"({float(value)!r}D)" if isinstance(value, float) else str(value)


def array_literal(values: Iterable[str | int | float]) -> str:
    """Build an array literal from the given values."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``allowed`` is empty."""
    in_list = ", ".join(map(literal, allowed))
    return f"{value} IN ({in_list})" if in_list else "false"


def map_lookup(key: str, mapping: Mapping) -> str:
    """Look up ``key`` in a map literal built from ``mapping``; null if the key is missing."""
    entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})"


def encode_category(value: str, categories: Sequence[str]) -> str:
    """Encode ``value`` as its zero-based index in ``categories``; null for unknown values."""
    return map_lookup(
        value, {category: code for code, category in enumerate(categories)}
    )


def decode_category(code: str, categories: Sequence[str]) -> str:
    """Invert :func:`encode_category`. Out-of-range codes are clipped to the first or last category."""
    clipped = f"CASE WHEN {code} < 0 THEN 0 WHEN {code} >= {len(categories)} THEN {len(categories) - 1} ELSE {code} END"
    return f"{array_literal(categories)}[{clipped}]"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in ascending order."""
    elements = ", ".join(
        f"if({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"array_compact(array({elements}))"


def stack(rows: Iterable[Sequence[str]], names: Sequence[str]) -> str:
    """Build a ``stack`` generator that unpivots each input row into one row per sequence of expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(names)})"


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
