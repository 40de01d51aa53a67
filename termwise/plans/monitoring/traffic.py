"""Traffic and payload reports for the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from termwise.functions.expressions import aliased_columns
from termwise.models.scoring import with_scores
from termwise.operators import payloads
from termwise.operators.drift import unseen_category_counts
from termwise.operators.keys import top_rows
from termwise.plans.campus import CampusData
from termwise.schema import MODEL_INPUTS
from termwise.session import materialized
from termwise.sources.inputs import Inputs, Source


def log_payload_expand(spark: SparkSession, source: Source) -> DataFrame:
    """Parse all logged JSON payloads into one typed column per model input."""
    log_df = Inputs(spark, source).table("prediction_log")
    return payloads.expand_payloads(log_df.select("id", "model_version", "features"))


def log_recent(
    spark: SparkSession, source: Source, recent: int = payloads.RECENT_ROWS
) -> DataFrame:
    """Return the latest ``recent`` predictions, ranked by recency, with the log's total row count."""
    log_df = Inputs(spark, source).table("prediction_log")
    ranked_df = top_rows(
        payloads.newest(log_df, recent), "id", recent, "recency_rank", descending=True
    )
    return payloads.expand_payloads(ranked_df).select(
        "id",
        "recency_rank",
        "logged_at_utc",
        "model_version",
        "persistence_probability",
        "risk_category",
        "term_gpa",
        "program",
        log_df.selectExpr("count(*)").scalar().alias("n_logged"),
    )


def model_usage(spark: SparkSession, source: Source) -> DataFrame:
    """List every saved or logged model version with its risk cutoffs and usage statistics."""
    inputs = Inputs(spark, source)
    versions_df = inputs.table("model_versions").select(
        "model_version", "model_type", "trained_at_utc", "low_max", "medium_max"
    )
    traffic_df = (
        inputs.table("prediction_log")
        .groupBy("model_version")
        .agg(
            *aliased_columns(
                n_logged="count(*)",
                first_logged_at_utc="min(logged_at_utc)",
                last_logged_at_utc="max(logged_at_utc)",
                high_risk_share="avg(int(risk_category = 'high'))",
            )
        )
    )
    is_serving = col("model_version").eqNullSafe(
        versions_df.selectExpr("max(model_version)").scalar()
    )
    return (
        versions_df.join(traffic_df, "model_version", "full")
        .fillna(0, ["n_logged"])
        .withColumn("is_serving", is_serving)
    )


def log_payload_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report payload schema changes across model versions: missing, null and extra keys."""
    return payloads.payload_key_counts(Inputs(spark, source).table("prediction_log"))


def log_rescore_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Rescore all logged requests with the serving model and summarize the risk category transitions.

    Payloads with a missing input are marked ``unscorable``; no values are imputed.
    """
    campus = CampusData(spark, source)
    log_df = campus.inputs.table("prediction_log").selectExpr(
        "model_version AS logged_version",
        "risk_category AS logged_category",
        "persistence_probability AS logged_probability",
        "features",
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_INPUTS)
    transitions_df = with_scores(
        payloads.expand_payloads(log_df), campus.serving
    ).selectExpr(
        "logged_version AS model_version",
        "logged_category",
        "logged_probability",
        f"if({is_complete}, risk_category, 'unscorable') AS new_category",
        f"if({is_complete}, persistence_probability, NULL) AS new_probability",
    )
    return transitions_df.groupBy(
        "model_version", "logged_category", "new_category"
    ).agg(
        *aliased_columns(
            n_rows="count(*)",
            mean_logged_probability="avg(logged_probability)",
            mean_new_probability="avg(new_probability)",
        )
    )


def unseen_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Find logged programs and entry types absent from the scoring model's baseline. PSI does not detect these."""
    campus = CampusData(spark, source)
    log_df = payloads.expand_payloads(campus.inputs.table("prediction_log"))
    counts_df = materialized(unseen_category_counts(log_df, campus.models.baselines()))
    # Safe to broadcast: one row per saved version and categorical feature, fewer than the baselines already in memory.
    totals_df = counts_df.groupBy("model_version", "feature").agg(
        *aliased_columns(n_values="sum(n_rows)")
    )
    return (
        counts_df.filter("category IS NOT NULL")
        .join(broadcast(totals_df), ["model_version", "feature"])
        .selectExpr(
            "model_version",
            "feature",
            "category",
            "n_rows",
            "n_rows / n_values AS traffic_share",
            "first_id",
        )
    )
