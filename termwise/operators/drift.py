"""Drift baselines and the population stability index (PSI).

Features are unpivoted to long format and joined with the bins, so all features, baselines and groups are counted
in one pass. Only the per-bin counts are shuffled.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise, starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from termwise.functions.bands import DRIFT_SEVERITY, drift_status
from termwise.functions.expressions import (
    encode_category,
    literal,
    map_lookup,
    aliased_columns,
    stack,
)
from termwise.functions.numeric import ratio
from termwise.operators.history import FEATURE_DECIMALS
from termwise.operators.keys import join_aggregates
from termwise.operators.ranks import exact_quantiles
from termwise.schema import (
    CATEGORICAL_INPUTS,
    FLAG_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
)
from termwise.session import cached, collect_at_most, run_in_parallel, create_local_df

BASELINE_BINS = 10
MIN_SAMPLES = 30

# Minimum bin proportion, which keeps the logarithm finite for empty bins.
SHARE_FLOOR = 1e-4

# Sentinel slot offset for versions without a baseline. Adding a feature index never yields a valid slot.
_NO_SLOT = -1_000_000

BIN_SCHEMA = (
    "feature string, bin_no int, feature_type string, bin_low double, bin_high double, category string, "
    "proportion double"
)


class Bin(NamedTuple):
    """A category or a half-open range ``[bin_low, bin_high)``. An unbounded edge is None."""

    feature: str
    bin_no: int
    feature_type: str
    bin_low: float | None
    bin_high: float | None
    category: str | None
    proportion: float | None


def _make_range_bins(feature: str, inner_edges: Sequence[float]) -> list[Bin]:
    bounds = pairwise([None, *map(float, inner_edges), None])
    return [
        Bin(feature, i, "numeric", low, high, None, None)
        for i, (low, high) in enumerate(bounds)
    ]


def _make_category_bins(feature: str, shares: Sequence[tuple[str, float]]) -> list[Bin]:
    return [
        Bin(feature, i, "categorical", None, None, name, share)
        for i, (name, share) in enumerate(shares)
    ]


@dataclass(frozen=True)
class Baseline:
    """The feature distributions of a model's training data."""

    bins: tuple[Bin, ...]
    n_rows: int | None

    @classmethod
    def from_document(cls, document: Mapping) -> "Baseline":
        """Deserialize a baseline from the JSON document saved with a model."""
        bins = []
        for feature, entry in document.get("numeric", {}).items():
            shares = zip(
                _make_range_bins(feature, entry["bin_edges"][1:-1]),
                entry["proportions"],
                strict=True,
            )
            bins += [bin_._replace(proportion=share) for bin_, share in shares]
        for feature, entry in document.get("categorical", {}).items():
            bins += _make_category_bins(
                feature,
                list(zip(entry["categories"], entry["proportions"], strict=True)),
            )
        return cls(tuple(bins), document.get("n_reference_rows"))

    def to_document(self) -> dict:
        """Serialize the baseline to a JSON document, with infinite outer bin edges."""
        document = {"numeric": {}, "categorical": {}, "n_reference_rows": self.n_rows}
        for bin_ in self.bins:
            entry = document[bin_.feature_type].setdefault(bin_.feature, {})
            if bin_.feature_type == "numeric":
                entry.setdefault("bin_edges", [-math.inf]).append(
                    math.inf if bin_.bin_high is None else bin_.bin_high
                )
            else:
                entry.setdefault("categories", []).append(bin_.category)
            entry.setdefault("proportions", []).append(bin_.proportion)
        return document


def _unpivot_features(
    df: DataFrame, feature_types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to ``feature_no`` and either ``value`` or ``category``. Both are null for a missing column."""
    available_columns = set(df.columns)

    def build_stack_row(feature_no: int, feature: str) -> tuple[str, str, str]:
        column = f"`{feature}`" if feature in available_columns else "NULL"
        value, category = (
            (column, "NULL")
            if feature_types[feature] == "numeric"
            else ("NULL", column)
        )
        return str(feature_no), f"double({value})", f"string({category})"

    stack_expr = stack(
        starmap(build_stack_row, enumerate(feature_types)),
        ["feature_no", "value", "category"],
    )
    return df.selectExpr(*keep, stack_expr)


class Binning:
    """Assigns feature values to the baseline bins of one or more model versions.

    Each (version, feature) pair gets a surrogate key, ``slot``, so the unpivoted rows are joined and aggregated on
    small integers. The slot and bin lookup tables are as small as the baselines, and are broadcast.
    """

    def __init__(self, spark: SparkSession, baselines: Mapping[str, Baseline]):
        self._types = {
            bin_.feature: bin_.feature_type
            for baseline in baselines.values()
            for bin_ in baseline.bins
        }
        self._first_slots = {
            version: i * len(self._types) for i, version in enumerate(baselines)
        }
        slots, bins = [], []
        for version, baseline in baselines.items():
            for slot, feature in enumerate(
                self._types, start=self._first_slots[version]
            ):
                if feature_bins := [
                    bin_ for bin_ in baseline.bins if bin_.feature == feature
                ]:
                    edges = [
                        bin_.bin_high
                        for bin_ in feature_bins
                        if bin_.bin_high is not None
                    ]
                    slots.append(
                        (
                            slot,
                            version,
                            feature,
                            edges,
                            [bin_.category for bin_ in feature_bins],
                        )
                    )
                    bins += [
                        (slot, version, baseline.n_rows, *bin_) for bin_ in feature_bins
                    ]
        self._most_edges = max(len(edges) for *_, edges, _ in slots)
        self._slots = create_local_df(
            spark,
            slots,
            "slot int, model_version string, feature string, edges array<double>, names array<string>",
        )
        self._bins = create_local_df(
            spark,
            bins,
            f"slot int, model_version string, n_reference_rows bigint, {BIN_SCHEMA}",
        )

    def place(self, values_df: DataFrame) -> DataFrame:
        """Add the ``bin_no`` of each value or category in its slot; null for missing values and unseen categories."""
        when_clauses = " ".join(
            f"WHEN value < get(edges, {i}) THEN {i}" for i in range(self._most_edges)
        )
        bin_no = f"""CASE WHEN value IS NULL THEN nullif(int(array_position(names, category)), 0) - 1
            {when_clauses} ELSE size(edges) END"""
        return values_df.join(broadcast(self._slots), "slot").selectExpr(
            "*", f"{bin_no} AS bin_no"
        )

    def binned(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Unpivot the features and bin each value using the baseline for its row's ``model_version``."""
        versioned_df = df.selectExpr(
            "*",
            f"coalesce({map_lookup('model_version', self._first_slots)}, {_NO_SLOT}) AS slot",
        )
        values_df = _unpivot_features(versioned_df, self._types, keep=[*keep, "slot"])
        return self.place(
            values_df.selectExpr(
                *keep, "slot + feature_no AS slot", "value", "category"
            )
        )

    def count(self, df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Count rows per group and bin. Supports streaming DataFrames."""
        return (
            self.binned(df, group_by)
            .groupBy(*group_by, "slot", "bin_no")
            .agg(
                *aliased_columns(
                    n_rows="count(*)",
                    n_values="count_if(value IS NOT NULL OR category IS NOT NULL)",
                )
            )
        )

    def shares(self, counts_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Compute ``n_in_bin``, ``actual_share`` and ``psi_term`` for every bin from the output of :meth:`count`.

        Unseen categories count toward a feature's ``n_values`` but have no PSI term. Without grouping columns,
        baselines with no matching rows are still included.
        """
        per_slot_df = counts_df.groupBy(*group_by, "slot").agg(
            *aliased_columns(
                n_current_rows="sum(n_rows)",
                n_values="sum(n_values)",
                per_bin="map_from_entries(collect_list(struct(coalesce(bin_no, -1), n_values)))",
            )
        )
        if group_by:
            bins_df = per_slot_df.join(broadcast(self._bins), "slot")
        else:
            # Coalesce this small table to one partition to avoid further shuffles.
            bins_df = join_aggregates(self._bins.coalesce(1), per_slot_df, "slot")
        shares_df = bins_df.fillna(0, ["n_current_rows", "n_values"]).selectExpr(
            "*",
            "coalesce(per_bin[bin_no], 0L) AS n_in_bin",
            f"{ratio('n_in_bin', 'n_values')} AS actual_share",
        )
        floor = literal(SHARE_FLOOR)
        actual, expected = (
            f"if({share} < {floor}, {floor}, {share})"
            for share in ("actual_share", "proportion")
        )
        return shares_df.selectExpr(
            "*", f"({actual} - {expected}) * ln({actual} / {expected}) AS psi_term"
        )

    def stability(
        self,
        counts_df: DataFrame,
        group_by: Sequence[str] = (),
        min_samples: int = MIN_SAMPLES,
    ) -> DataFrame:
        """Compute ``psi`` and ``status`` per feature from :meth:`count`. PSI is null with too few rows or no values."""
        feature_metadata = [
            "model_version",
            "feature",
            "feature_type",
            "n_reference_rows",
            "n_current_rows",
            "n_values",
        ]
        psi_df = (
            self.shares(counts_df, group_by)
            .groupBy(*group_by, *feature_metadata)
            .agg(
                *aliased_columns(
                    psi=f"if(n_current_rows < {min_samples}, NULL, sum(psi_term))"
                )
            )
        )
        return psi_df.selectExpr("*", f"{drift_status('psi')} AS status")


def build_baseline(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_INPUTS,
    categorical: Sequence[str] = CATEGORICAL_INPUTS,
    n_bins: int = BASELINE_BINS,
) -> Baseline:
    """Build a baseline with exact quantile bins for numeric columns and proportions for categorical columns.

    Duplicate quantiles are merged, so a binary column usually collapses to one bin, where drift is undetectable; see
    :func:`build_flag_baseline`.
    """
    feature_types = {
        **dict.fromkeys(numeric, "numeric"),
        **dict.fromkeys(categorical, "categorical"),
    }
    values_df = _unpivot_features(df, feature_types).withColumnRenamed(
        "feature_no", "slot"
    )
    with cached(
        values_df.groupBy("slot", "value", "category").agg(
            *aliased_columns(n="count(*)")
        )
    ) as counts_df:
        (n_rows,) = (
            counts_df.filter("slot = 0").selectExpr("coalesce(sum(n), 0)").first()
        )
        range_bins, category_bins = run_in_parallel(
            df.sparkSession,
            [
                lambda: _numeric_bins(counts_df, numeric, n_bins),
                lambda: _categorical_bins(counts_df, list(feature_types)),
            ],
        )
    return Baseline((*range_bins, *category_bins), n_rows)


def _numeric_bins(
    counts_df: DataFrame, features: Sequence[str], n_bins: int
) -> list[Bin]:
    if not features:
        return []
    values_df = counts_df.filter("value IS NOT NULL")
    levels = [Fraction(k, n_bins) for k in range(n_bins + 1)]
    quantiles_df = exact_quantiles(
        values_df.selectExpr("slot AS measure", "value", "n"), levels
    )
    edges_expr = (
        f"array_distinct(transform(quantiles, q -> round(q, {FEATURE_DECIMALS})))"
    )
    edges = dict(
        collect_at_most(
            quantiles_df.selectExpr("measure", edges_expr),
            len(features),
            "numeric features",
        )
    )
    bins = [
        bin_
        for slot, feature in enumerate(features)
        for bin_ in _make_range_bins(feature, edges.get(slot, [])[1:-1])
    ]

    binned_df = Binning(
        counts_df.sparkSession, {"": Baseline(tuple(bins), None)}
    ).place(values_df)
    counts_by_feature = {feature: Counter() for feature in features}
    for feature, bin_no, count in collect_at_most(
        binned_df.groupBy("feature", "bin_no").sum("n"), len(bins), "bins"
    ):
        counts_by_feature[feature][bin_no] = count
    return [
        bin_._replace(
            proportion=_proportion(counts_by_feature[bin_.feature], bin_.bin_no)
        )
        for bin_ in bins
    ]


def _categorical_bins(counts_df: DataFrame, features: Sequence[str]) -> list[Bin]:
    counts_by_feature = {feature: Counter() for feature in features}
    for row in counts_df.filter("category IS NOT NULL").collect():
        counts_by_feature[features[row.slot]][row.category] = row.n
    bins = []
    for feature, counts in counts_by_feature.items():
        categories_by_frequency = sorted(sorted(counts), key=counts.get, reverse=True)
        bins += _make_category_bins(
            feature,
            [(name, _proportion(counts, name)) for name in categories_by_frequency],
        )
    return bins


def _proportion(counts: Counter, key: int | str) -> float | None:
    return counts[key] / counts.total() if counts else None


def build_flag_baseline(df: DataFrame, flags: Sequence[str] = FLAG_INPUTS) -> Baseline:
    """Build a baseline for binary columns, with separate bins for 0 and 1."""
    n_rows, *means = df.selectExpr(
        "count(*)", *(f"avg({flag})" for flag in flags)
    ).first()
    bins = [
        bin_._replace(proportion=share)
        for flag, mean in zip(flags, means)
        for bin_, share in zip(
            _make_range_bins(flag, [0.5]),
            (None, None) if mean is None else (1 - mean, mean),
        )
    ]
    return Baseline(tuple(bins), n_rows)


def compute_stability_report(
    df: DataFrame,
    baseline: Baseline,
    group_by: Sequence[str] = (),
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Run :meth:`Binning.stability` on all rows against one baseline, adding ``report_rank`` and ``overall_status``.

    The overall status is the most severe feature status, with ties broken by model input order.
    """
    binning = Binning(df.sparkSession, {"": baseline})
    counts_df = binning.count(df.withColumn("model_version", lit("")), group_by)
    severity = map_lookup("status", DRIFT_SEVERITY)
    severity_window = f"PARTITION BY {', '.join(['model_version', *group_by])} ORDER BY {severity} DESC"
    input_order = f"{encode_category('feature', MODEL_INPUTS)} NULLS LAST, feature"
    report_df = binning.stability(counts_df, group_by, min_samples).selectExpr(
        "*",
        f"row_number() OVER ({severity_window}, feature) AS report_rank",
        f"first_value(status) OVER ({severity_window}, {input_order}) AS overall_status",
    )
    return report_df.drop("model_version")


def unseen_category_counts(
    log_df: DataFrame, baselines: Mapping[str, Baseline]
) -> DataFrame:
    """Return ``n_rows`` and ``first_id`` for each category missing from the baseline, per model version and feature.

    Known categories are grouped under a null ``category`` so that proportions can be computed.
    """
    binned_df = Binning(log_df.sparkSession, baselines).binned(
        log_df.select("id", "model_version", *CATEGORICAL_INPUTS), ["id"]
    )
    return (
        binned_df.filter("category IS NOT NULL")
        .selectExpr(
            "id",
            "model_version",
            "feature",
            "if(bin_no IS NULL, category, NULL) AS category",
        )
        .groupBy("model_version", "feature", "category")
        .agg(*aliased_columns(n_rows="count(*)", first_id="min(id)"))
    )
