"""Tests comparing quantiles, metrics and distances with reference calculations on the same data."""

from fractions import Fraction

import numpy as np
import pytest

from termwise.operators import distributions, ranks
from termwise.schema import LABEL
from termwise.session import create_local_df
from tests.support.rows import values


def make_scored_df(spark, labels, probabilities):
    return create_local_df(
        spark,
        zip(map(int, labels), map(float, probabilities)),
        f"{LABEL} int, p double",
    )


@pytest.fixture(autouse=True)
def many_ranges(monkeypatch):
    """Reduce the range size so that small test inputs span many value ranges."""
    monkeypatch.setattr(ranks, "VALUES_PER_RANGE", 8)


@pytest.fixture(scope="module")
def tied_scores():
    """Return labels and probabilities, with a third of the probabilities tied and another cluster within 1e-6."""
    rng = np.random.default_rng(1)
    probabilities = np.concatenate(
        [
            np.full(200, 0.5),
            rng.random(300).round(2),
            0.7 + rng.random(98) * 1e-6,
            [0, 1],
        ]
    )
    return (rng.random(600) < probabilities).astype(int), probabilities


def test_running_totals_handle_mixed_signs_magnitudes_and_null_groups(spark):
    numbers = [-1e300, -2.0, -1e-9, 0.0, 1e-9, 1.0, 1.0 + 1e-12, 1e300]
    counts_df = create_local_df(
        spark,
        [(group, x, 2) for group in ("a", None) for x in numbers],
        "g string, x double, n bigint",
    )
    totals = values(
        ranks.running_totals(counts_df, ["g"], "x", ["n"]),
        "g",
        "x",
        "n_tied",
        "n_upto",
        "n_total",
    )
    assert totals == [
        (group, x, 2, 2 * i + 2, 16)
        for group in (None, "a")
        for i, x in enumerate(numbers)
    ]


def test_tightly_clustered_values_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts_df = session.range(4_000).selectExpr(
        "'a' AS g", "0.5D + id * 1e-15 AS x", "1L AS n"
    )
    rows = (
        ranks.running_totals(counts_df, ["g"], "x", ["n"])
        .selectExpr("spark_partition_id() AS task", "n_upto")
        .collect()
    )
    assert sorted(row.n_upto for row in rows) == list(range(1, 4_001))
    assert max(np.bincount([row.task for row in rows])) < 1_000


@pytest.mark.parametrize("size", [1, 2, 11, 600])
def test_exact_quantiles_interpolate_linearly(spark, tied_scores, size):
    labels, probabilities = (column[-size:] for column in tied_scores)
    counts_df = ranks.value_counts(make_scored_df(spark, labels, probabilities), ["p"])
    result = ranks.exact_quantiles(
        counts_df, [Fraction(k, 10) for k in range(11)]
    ).first()
    assert result.quantiles == pytest.approx(
        np.quantile(probabilities, np.arange(11) / 10), abs=1e-14
    )


def test_ks_statistic_equals_max_ecdf_difference(spark, tied_scores):
    labels, p = tied_scores
    result = distributions.kolmogorov_smirnov(
        make_scored_df(spark, labels, p), ["p"], f"{LABEL} = 1"
    ).first()
    ecdf_diffs = [
        abs((p[labels == 1] <= x).mean() - (p[labels == 0] <= x).mean()) for x in p
    ]
    assert (result.ks_statistic, result.n_first) == (
        pytest.approx(max(ecdf_diffs), abs=1e-14),
        labels.sum(),
    )


def test_histogram_of_constant_column_fills_only_first_bin(spark):
    histogram_df = distributions.histograms(
        make_scored_df(spark, [1, 1], [0.3, 0.3]), ["p"], {"all": "true"}, bins=3
    )
    assert values(histogram_df, "bin_no", "bin_low", "n_rows") == [
        (0, 0.3, 2),
        (1, 0.3, 0),
        (2, 0.3, 0),
    ]


def test_seeded_sample_depends_on_seed_but_not_partitioning(spark):
    def draw_sample(n_partitions, seed):
        return values(
            distributions.seeded_sample(
                spark.range(500).repartition(n_partitions), ["id"], 9, seed
            ),
            "sample_no",
            "id",
        )

    assert draw_sample(1, 42) == draw_sample(7, 42) != draw_sample(7, 43)
