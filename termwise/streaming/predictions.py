"""Streaming jobs that monitor the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, window

from termwise.functions.expressions import literal, aliased_columns
from termwise.functions.numeric import utc_date
from termwise.operators import drift, payloads
from termwise.plans.monitoring.drift import write_drift_report, compute_recent_drift
from termwise.schema import RISK_CATEGORIES
from termwise.sources.inputs import Inputs, Source
from termwise.sources.registry import ModelRegistry
from termwise.sources.warehouse import MicroBatch, Warehouse
from termwise.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    for_each_batch,
    run_streaming_aggregation,
)


def stream_recent_drift(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a drift report for the latest 1,000 predictions, in ``recent_drift`` and as JSON.

    Only those rows are retained between batches, so the cost does not grow with the log.
    """
    inputs = Inputs(spark, source)
    store = Warehouse(spark, warehouse)
    _, baseline = ModelRegistry(inputs).serving_baseline()
    window_table = store.table("recent_predictions")
    report_table = store.table("recent_drift")

    def update_report(df: DataFrame, batch: MicroBatch) -> None:
        candidates, n_seen = df, df.count()
        if batch.number > 0:
            candidates = df.unionByName(window_table.read())
            n_seen = n_seen + window_table.notes()["n_seen"]
        recent_df = window_table.replace(
            payloads.newest(candidates), batch, {"n_seen": n_seen}
        )
        drift_df = write_drift_report(
            compute_recent_drift(recent_df, baseline),
            baseline,
            store.document("reports/recent_drift"),
        )
        report_df = drift_df.select(
            "feature", "psi", "status", "overall_status", "n_current_rows"
        )
        # A replayed batch leaves the window table unchanged, so use its committed count to avoid double counting.
        report_table.replace(
            report_df.withColumn(
                "n_seen", lit(window_table.notes()["n_seen"]).cast("bigint")
            )
        )

    log_df = inputs.stream("prediction_log", pace.files_per_batch).select(
        "id", "features"
    )
    for_each_batch(log_df, store, "recent_drift", update_report, pace)
    return report_table.read()


def stream_daily_drift(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each feature's PSI per UTC day against the serving model's baseline, in ``daily_drift/<version>``.

    The state is one counter per day and bin. A new serving version has different bins, so it uses a new checkpoint.
    """
    inputs = Inputs(spark, source)
    store = Warehouse(spark, warehouse)
    version, baseline = ModelRegistry(inputs).serving_baseline()
    binning = drift.Binning(spark, {version: baseline})
    log_df = inputs.stream("prediction_log", pace.files_per_batch).selectExpr(
        f"{literal(version)} AS model_version",
        f"{utc_date('logged_at_utc')} AS log_date",
        "features",
    )

    def compute_daily_psi(bin_counts: DataFrame) -> DataFrame:
        psi_df = binning.stability(bin_counts, ["log_date"])
        return psi_df.select(
            "log_date", "feature", "n_current_rows", "n_values", "psi", "status"
        )

    bin_counts = binning.count(payloads.expand_payloads(log_df), ["log_date"])
    return run_streaming_aggregation(
        bin_counts, store, f"daily_drift/{version}", pace, compute_daily_psi
    )


def stream_risk_mix(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain volume and risk mix per model version in ``risk_mix``, over 7-day windows sliding by one UTC day."""
    log_df = Inputs(spark, source).stream("prediction_log", pace.files_per_batch)
    count_exprs = {
        "n_logged": "count(*)",
        **{
            f"n_{name}": f"count_if(risk_category = {literal(name)})"
            for name in RISK_CATEGORIES
        },
    }
    daily_totals = log_df.groupBy(
        window("logged_at_utc", "1 day"), "model_version"
    ).agg(
        *aliased_columns(**count_exprs, total_risk="sum(1 - persistence_probability)")
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        """Roll daily totals up into 7-day sliding windows. Exploding totals is far cheaper than exploding raw rows."""
        day = utc_date("window.start")
        exploded_df = daily_df.selectExpr(
            "*", f"explode(sequence(date_sub({day}, 6), {day})) AS window_start"
        )
        return exploded_df.groupBy("window_start", "model_version").agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in count_exprs},
                mean_risk="sum(total_risk) / sum(n_logged)",
            )
        )

    return run_streaming_aggregation(
        daily_totals, Warehouse(spark, warehouse), "risk_mix", pace, aggregate_windows
    )
