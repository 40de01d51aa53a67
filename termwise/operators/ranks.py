"""Exact order statistics without sorting a group in one task.

Rows are first counted per distinct value to remove skew. The distinct values are then bucketed into ranges of roughly
equal size, using sampled boundaries. Running totals are computed within each range and offset by the totals of the
preceding ranges. Only a group's summary, with one row per range, is ever processed by a single task.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from termwise.functions.expressions import literal, aliased_columns, stack
from termwise.session import collect_at_most, materialized

VALUES_PER_RANGE = 20_000
MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 8

# Rank error of the approximate quantiles, as a fraction of the row count.
SKETCH_RANK_ERROR = 0.0002


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``measure`` and ``value`` so they can be processed in one pass. Drops nulls."""
    pairs = [(literal(name), f"double({name})") for name in measures]
    return df.selectExpr(*keep, stack(pairs, ["measure", "value"])).filter(
        "value IS NOT NULL"
    )


def value_counts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in each column, returning ``measure, value, n``."""
    return (
        unpivot_measures(df, measures)
        .groupBy("measure", "value")
        .agg(*aliased_columns(n="count(*)"))
    )


def _with_value_range(counts: DataFrame, value: str) -> DataFrame:
    """Add a ``value_range`` bucket. Boundaries are fixed up front, so recomputed partitions get the same buckets."""
    num_values = counts.count()
    sample_size = min(num_values // VALUES_PER_RANGE, MAX_RANGES) * _SAMPLES_PER_RANGE
    boundaries = {-math.inf, 0.0, math.inf}
    if sample_size:
        sample = counts.select(value).sample(min(1.0, sample_size / num_values), seed=0)
        sampled_values = sorted(
            x
            for (x,) in collect_at_most(
                sample, 2 * sample_size + 1_000, "sampled values"
            )
        )
        boundaries.update(sampled_values[::_SAMPLES_PER_RANGE])
    return Bucketizer(
        splits=sorted(boundaries), inputCol=value, outputCol="value_range"
    ).transform(counts)


def running_totals(
    counts: DataFrame, group_cols: Sequence[str], value: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums of the weights within each group, in ascending ``value`` order.

    For each weight ``w``, add its sum up to and including the current value (``w_upto``), for the current value
    only (``w_tied``) and for the whole group (``w_total``). Only a few rows of a group may share a value.
    """
    bucketed = _with_value_range(materialized(counts), value)

    group_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY value_range ROWS BETWEEN UNBOUNDED PRECEDING AND"
    range_totals = bucketed.groupBy(*group_cols, "value_range").agg(
        *aliased_columns(**{w: f"sum({w})" for w in weight_cols})
    )
    range_offsets = range_totals.selectExpr(
        *group_cols,
        "value_range",
        *(
            f"sum({w}) OVER ({group_window} CURRENT ROW) - {w} AS {w}"
            for w in weight_cols
        ),
        *(
            f"sum({w}) OVER ({group_window} UNBOUNDED FOLLOWING) AS {w}_in_group"
            for w in weight_cols
        ),
    )

    # Each range gets an offset row holding the total weight of all preceding ranges. Its null value sorts first.
    range_window = (
        f"PARTITION BY value_range, {', '.join(group_cols)} ORDER BY {value} RANGE"
    )
    totals = bucketed.unionByName(range_offsets, allowMissingColumns=True).selectExpr(
        *counts.columns,
        *(
            f"sum({w}) OVER ({range_window} UNBOUNDED PRECEDING) AS {w}_upto"
            for w in weight_cols
        ),
        *(
            f"max({w}_in_group) OVER ({range_window} UNBOUNDED PRECEDING) AS {w}_total"
            for w in weight_cols
        ),
        *(
            f"sum({w}) OVER ({range_window} CURRENT ROW) AS {w}_tied"
            for w in weight_cols
        ),
    )
    return totals.filter(f"{value} IS NOT NULL")


def with_centered_rank(
    counts: DataFrame, group_cols: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each value's rank in its group, weighted by ``n``, minus the mean rank. Ties get their average rank."""
    totals = running_totals(counts, group_cols, value, ["n"])
    return totals.selectExpr(
        *counts.columns, f"n_upto - (n_tied + n_total) / 2 AS {name}"
    )


def exact_quantiles(counts: DataFrame, probabilities: Sequence[Fraction]) -> DataFrame:
    """Compute linearly interpolated quantiles from :func:`value_counts`, returning ``measure, quantiles, n_values``.

    Positions use integer arithmetic, so a quantile that falls on a row is exactly that row's value.
    """

    def build_quantile_expr(probability: Fraction) -> str:
        scaled_position = f"{probability.numerator} * (n_total - 1)"
        scale = probability.denominator
        lower = f"min(if(n_upto * {scale} > {scaled_position}, value, NULL))"
        upper = f"min(if((n_upto - 1) * {scale} >= {scaled_position}, value, NULL))"
        return f"{lower} + ({upper} - {lower}) * ({probability.numerator} * (max(n_total) - 1) % {scale} / {scale})"

    totals = running_totals(counts, ["measure"], "value", ["n"])
    return totals.groupBy("measure").agg(
        *aliased_columns(
            quantiles=f"array({', '.join(map(build_quantile_expr, probabilities))})",
            n_values="max(n_total)",
        )
    )


def approximate_quantiles(
    df: DataFrame, measures: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Return ``measure, quantiles, n_values`` using mergeable sketches, in one pass and without shuffling rows."""
    probabilities_sql = ", ".join(
        literal(float(probability)) for probability in probabilities
    )
    accuracy = round(1 / SKETCH_RANK_ERROR)
    sketches = [
        (
            literal(name),
            f"approx_percentile(double({name}), array({probabilities_sql}), {accuracy})",
            f"count({name})",
        )
        for name in measures
    ]
    return df.selectExpr(stack(sketches, ["measure", "quantiles", "n_values"]))
