"""Detect drift in the student population and logged requests relative to a model's training data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.bands import SPLITS
from termwise.functions.expressions import literal, is_in, stack
from termwise.operators import drift, payloads
from termwise.operators.distributions import histograms, kolmogorov_smirnov
from termwise.operators.drift import Baseline
from termwise.operators.ranks import approximate_quantiles
from termwise.plans.campus import CampusData
from termwise.schema import NUMERIC_INPUTS
from termwise.session import collect_at_most, create_local_df
from termwise.sources.inputs import Source
from termwise.sources.warehouse import VersionedDocument, Warehouse

# Features compared between the train and test terms when there is too little logged traffic.
MONITORED_INPUTS = ("term_gpa", "credit_completion_rate")


def drift_reference(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Build the drift baseline from the train terms: numeric decile bins and category proportions.

    The baseline is written as JSON to ``drift_baseline``, then read back and returned.
    """
    document = Warehouse(spark, warehouse).document("drift_baseline")
    document.write(
        drift.build_baseline(CampusData(spark, source).labelled("train")).to_document()
    )
    baseline = Baseline.from_document(document.read())
    rows = [(*feature_bin, baseline.n_rows) for feature_bin in baseline.bins]
    return create_local_df(spark, rows, f"{drift.BIN_SCHEMA}, n_reference_rows bigint")


def approx_feature_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each numeric feature's deciles on the train terms with quantile sketches, for use as cheap bin edges."""
    deciles = [Fraction(k, 10) for k in range(1, 10)]
    quantiles_df = approximate_quantiles(
        CampusData(spark, source).labelled("train"), NUMERIC_INPUTS, deciles
    )
    return quantiles_df.selectExpr("*", "posexplode(quantiles)").selectExpr(
        "measure AS feature", "pos + 1 AS decile", "col AS estimate", "n_values"
    )


def compute_recent_drift(
    log_df: DataFrame,
    baseline: Baseline,
    recent: int = payloads.RECENT_ROWS,
    min_samples: int = drift.MIN_SAMPLES,
) -> DataFrame:
    """Compare the latest logged requests with the baseline and return one ranked row per baseline feature."""
    recent_df = payloads.expand_payloads(
        payloads.newest(log_df.select("id", "features"), recent)
    )
    return drift.compute_stability_report(
        recent_df, baseline, min_samples=min_samples
    ).selectExpr(
        "feature",
        "feature_type",
        "psi",
        "status",
        "report_rank",
        "overall_status",
        "n_reference_rows",
        "n_current_rows",
    )


def write_drift_report(
    report_df: DataFrame,
    baseline: Baseline,
    document: VersionedDocument,
    min_samples: int = drift.MIN_SAMPLES,
) -> DataFrame:
    """Collect a :func:`compute_recent_drift` report, write it as one nested JSON document, and return its rows."""
    rows = sorted(
        collect_at_most(report_df, len(baseline.bins), "features"),
        key=lambda row: row.report_rank,
    )
    document.write(
        {
            **{
                name: rows[0][name]
                for name in ("overall_status", "n_reference_rows", "n_current_rows")
            },
            "min_samples_required": min_samples,
            "features": [
                {
                    name: row[name]
                    for name in ("feature", "feature_type", "psi", "status")
                }
                for row in rows
            ],
        }
    )
    return create_local_df(report_df.sparkSession, rows, report_df.schema)


def drift_report(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    recent: int = payloads.RECENT_ROWS,
    min_samples: int = drift.MIN_SAMPLES,
) -> DataFrame:
    """Report PSI and overall drift status for the latest logged requests against the serving model's baseline.

    The report is also written as JSON to ``reports/drift``.
    """
    campus = CampusData(spark, source)
    _, baseline = campus.models.serving_baseline()
    report_df = compute_recent_drift(
        campus.inputs.table("prediction_log"), baseline, recent, min_samples
    )
    return write_drift_report(
        report_df,
        baseline,
        Warehouse(spark, warehouse).document("reports/drift"),
        min_samples,
    )


def flag_drift_report(
    spark: SparkSession, source: Source, recent: int = payloads.RECENT_ROWS
) -> DataFrame:
    """Compute PSI for binary features in the latest logged requests against the train terms.

    Decile bins cannot detect drift in these features.
    """
    campus = CampusData(spark, source)
    baseline = drift.build_flag_baseline(campus.labelled("train"))
    return compute_recent_drift(
        campus.inputs.table("prediction_log"), baseline, recent
    ).drop("feature_type")


def drift_bin_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Break down PSI by bin and category, comparing all traffic for each saved version with its own baseline."""
    campus = CampusData(spark, source)
    baselines = campus.models.baselines()
    log_df = campus.inputs.table("prediction_log").filter(
        is_in("model_version", baselines)
    )
    binning = drift.Binning(spark, baselines)
    return binning.shares(binning.count(payloads.expand_payloads(log_df))).selectExpr(
        "model_version",
        "feature",
        "bin_no",
        "category",
        "proportion AS expected_share",
        "n_in_bin AS n_values",
        "actual_share",
        "psi_term",
    )


def drift_by_term(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-feature PSI against the training baseline for each term after the train terms."""
    campus = CampusData(spark, source)
    campus.hold_features()
    baseline = drift.build_baseline(campus.labelled("train"))
    later_terms_df = campus.features.filter(f"NOT ({SPLITS['train']})")
    return drift.compute_stability_report(
        later_terms_df, baseline, ["term_order"]
    ).select("term_order", "feature", "psi", "status", "n_current_rows")


def _compute_train_test_drift(campus: CampusData) -> DataFrame:
    return kolmogorov_smirnov(
        campus.labelled("train", "test"), MONITORED_INPUTS, in_first=SPLITS["train"]
    )


def ks_train_test(spark: SparkSession, source: Source) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on GPA and completion rate between the train and test terms."""
    return _compute_train_test_drift(CampusData(spark, source)).toDF(
        "feature", "ks_statistic", "p_value", "n_train", "n_test"
    )


def ks_log_vs_training(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the KS statistic for each numeric feature between all logged traffic and the train terms.

    The test needs no binning, so it also detects drift in binary features.
    """
    campus = CampusData(spark, source)
    train_df = campus.labelled("train").selectExpr(*NUMERIC_INPUTS, "true AS is_train")
    log_df = campus.inputs.table("prediction_log")
    logged_features_df = payloads.expand_payloads(log_df).selectExpr(
        *NUMERIC_INPUTS, "false AS is_train"
    )
    return kolmogorov_smirnov(
        train_df.unionByName(logged_features_df), NUMERIC_INPUTS, in_first="is_train"
    ).selectExpr(
        "measure AS feature",
        "ks_statistic",
        "n_first AS n_train",
        "n_second AS n_logged",
    )


def train_test_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of GPA and completion rate for the train and test terms, using shared bins."""
    splits = {name: SPLITS[name] for name in ("train", "test")}
    histograms_df = histograms(
        CampusData(spark, source).labelled(*splits), MONITORED_INPUTS, splits
    )
    return histograms_df.withColumnsRenamed(
        {"measure": "feature", "series": "data_split"}
    )


def monitoring_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report PSI on each saved version's recent traffic, falling back to train-test KS if there are too few samples.

    A feature with no values is reported with a statistic of 0 and the status ``insufficient_data``.
    """
    campus = CampusData(spark, source)
    baselines = campus.models.baselines()
    recent_df = payloads.latest_per_version(
        campus.inputs.table("prediction_log"), baselines
    )
    binning = drift.Binning(spark, baselines)
    psi_df = binning.stability(
        binning.count(payloads.expand_payloads(recent_df))
    ).selectExpr(
        "model_version",
        "feature",
        "'psi' AS measure",
        "coalesce(psi, 0D) AS statistic",
        "status",
        "n_current_rows AS n_recent",
    )
    rows = collect_at_most(
        psi_df,
        sum(len(baseline.bins) for baseline in baselines.values()),
        "baseline features",
    )
    low_traffic_counts = {
        row.model_version: row.n_recent
        for row in rows
        if row.n_recent < drift.MIN_SAMPLES
    }
    report_df = create_local_df(
        spark,
        [row for row in rows if row.model_version not in low_traffic_counts],
        psi_df.schema,
    )
    if not low_traffic_counts:
        return report_df
    low_traffic_versions_expr = stack(
        [
            (literal(version), f"{count}L")
            for version, count in low_traffic_counts.items()
        ],
        ["model_version", "n_recent"],
    )
    ks_df = _compute_train_test_drift(campus).selectExpr(
        low_traffic_versions_expr, "measure AS feature", "ks_statistic AS statistic"
    )
    return report_df.unionByName(
        ks_df.selectExpr("*", "'ks' AS measure"), allowMissingColumns=True
    )
