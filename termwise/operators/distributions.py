"""Histograms, two-sample tests and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from termwise.functions.expressions import literal, aliased_columns, stack
from termwise.functions.numeric import kolmogorov_tail, ratio, round_half_even
from termwise.operators.keys import top_rows, join_aggregates
from termwise.operators.ranks import unpivot_measures, running_totals
from termwise.session import create_local_df, materialized

HISTOGRAM_BINS = 30


def histograms(
    df: DataFrame,
    measures: Sequence[str],
    series: dict[str, str],
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute equal-width histograms, including empty bins: ``measure, series, bin_no, bin_low, bin_high, n_rows``.

    ``series`` maps names to filter conditions. All series share bin edges so that they can be overlaid. The values
    are materialized once because their range must be computed before binning.
    """
    flags = {f"in_series_{i}": condition for i, condition in enumerate(series.values())}
    values_df = unpivot_measures(
        materialized(df.select(*measures, *aliased_columns(**flags))),
        measures,
        keep=list(flags),
    )
    # One row per measure.
    ranges_df = values_df.groupBy("measure").agg(
        *aliased_columns(low="min(value)", high="max(value)")
    )

    # Round first so that floating-point error cannot put a value on a bin edge into the wrong bin.
    position = round_half_even(f"{bins} * (value - low) / (high - low)", 6)
    binned_df = values_df.join(broadcast(ranges_df), "measure").selectExpr(
        "*", f"if(high = low, 0, least(int(floor({position})), {bins - 1})) AS bin_no"
    )
    count_exprs = ", ".join(f"count_if({flag})" for flag in flags)
    per_bin_df = binned_df.groupBy("measure", "low", "high", "bin_no").agg(
        *aliased_columns(counts=f"array({count_exprs})")
    )
    per_measure_df = per_bin_df.groupBy("measure", "low", "high").agg(
        *aliased_columns(
            counts="map_from_entries(collect_list(struct(bin_no, counts)))"
        )
    )
    series_exprs = [
        (literal(name), f"coalesce(counts[bin_no][{i}], 0L)")
        for i, name in enumerate(series)
    ]
    return (
        per_measure_df.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr("*", stack(series_exprs, ["series", "n_rows"]))
        .selectExpr(
            "measure",
            "series",
            "bin_no",
            f"low + bin_no * (high - low) / {bins} AS bin_low",
            f"low + (bin_no + 1) * (high - low) / {bins} AS bin_high",
            "n_rows",
        )
    )


def kolmogorov_smirnov(
    df: DataFrame, measures: Sequence[str], in_first: str
) -> DataFrame:
    """Compute the exact two-sample KS statistic per column, comparing rows matching ``in_first`` with the rest.

    Returns ``measure, ks_statistic, p_value, n_first, n_second``. The p-value is asymptotic. The statistic and
    p-value are null if either sample is empty.
    """
    values_df = unpivot_measures(df, measures, keep=[f"{in_first} AS in_first"])
    counts_df = values_df.groupBy("measure", "value").agg(
        *aliased_columns(a="count_if(in_first)", b="count_if(NOT in_first)")
    )
    cdf_diff = f"abs({ratio('a_upto', 'a_total')} - {ratio('b_upto', 'b_total')})"
    statistics_df = (
        running_totals(counts_df, ["measure"], "value", ["a", "b"])
        .groupBy("measure")
        .agg(
            *aliased_columns(
                ks_statistic=f"max({cdf_diff})", n_first="sum(a)", n_second="sum(b)"
            )
        )
    )
    measures_df = create_local_df(
        df.sparkSession, [(name,) for name in measures], "measure string"
    )
    effective_size = ratio("double(n_first) * n_second", "n_first + n_second")
    return (
        join_aggregates(measures_df, statistics_df, "measure")
        .selectExpr("*", f"ks_statistic * sqrt({effective_size}) AS scaled")
        .selectExpr(
            "measure",
            "ks_statistic",
            f"{kolmogorov_tail('scaled')} AS p_value",
            "n_first",
            "n_second",
        )
        .fillna(0, ["n_first", "n_second"])
    )


def seeded_sample(df: DataFrame, key: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows, numbered by ``sample_no``. Hashing the key makes the sample independent of partitioning."""
    return top_rows(
        df, f"sha2(concat_ws('|', '{seed}', {', '.join(key)}), 256)", size, "sample_no"
    )
