"""Validate, score and explain queued prediction requests."""

import logging

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.expressions import literal
from termwise.models.explain import (
    TOTAL_CONTRIBUTION,
    Explainer,
    explode_factors,
    with_top_factors,
)
from termwise.models.saved import SavedModel
from termwise.models.scoring import with_scores
from termwise.operators.requests import (
    get_accepted_records,
    validate_records,
    summarize_request_outcomes,
)
from termwise.plans.campus import CampusData
from termwise.session import run_in_parallel, materialized
from termwise.sources.inputs import Inputs, Source
from termwise.sources.prediction_log import RequestLog
from termwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CONTRIBUTION_DECIMALS = 4


def request_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status of each distinct request: accepted, or the reason for rejection."""
    outcomes_df = summarize_request_outcomes(
        validate_records(Inputs(spark, source).table("score_requests"))
    )
    return outcomes_df.select(
        "request_id", "endpoint", "status", "n_records", "n_invalid"
    )


def record_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each record against the declared types, ranges and allowed values, listing all invalid fields."""
    records_df = validate_records(Inputs(spark, source).table("score_requests")).filter(
        "record_no IS NOT NULL"
    )
    return records_df.selectExpr(
        "request_id",
        "record_no",
        "record_id",
        "size(bad_fields) = 0 AS is_valid",
        "bad_fields",
    )


def score_and_log_requests(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Score and explain the records of all accepted requests with the serving model.

    Predictions for requests not yet processed by any job are appended to the warehouse's ``prediction_log``.
    Rejected requests are upserted into ``rejected_requests`` with their rejection reasons. Predictions are returned
    even if writing the log fails.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    model = campus.serving
    explainer = campus.explainer(model)
    records_df = materialized(validate_records(campus.inputs.table("score_requests")))
    scored_df = with_scores(get_accepted_records(records_df), model)

    def upsert_rejected_requests() -> None:
        store.table("rejected_requests", ["request_id"]).upsert(
            summarize_request_outcomes(records_df).filter("status != 'accepted'")
        )

    def log_predictions() -> None:
        try:
            request_log = RequestLog(store)
            unprocessed_df = request_log.unanswered(records_df)
            request_log.record(
                with_scores(get_accepted_records(unprocessed_df), model),
                summarize_request_outcomes(unprocessed_df),
            )
        except Exception:
            logger.exception("The predictions were made but could not be logged.")

    run_in_parallel(spark, [upsert_rejected_requests, log_predictions])
    return with_top_factors(
        explainer.explain(scored_df), decimals=CONTRIBUTION_DECIMALS
    ).selectExpr(
        "request_id",
        "record_no",
        "record_id",
        "persistence_probability",
        "risk_probability",
        "risk_category",
        f"{literal(explainer.scale)} AS score_scale",
        "factors AS top_contributing_factors",
        "model_version",
    )


def explain_accepted_records(
    records_df: DataFrame, model: SavedModel, explainer: Explainer
) -> DataFrame:
    """Given validated records, return one row for each accepted record's top five features, with their values."""
    explained_df = explainer.explain(
        with_scores(get_accepted_records(records_df), model)
    )
    return explode_factors(
        with_top_factors(explained_df, decimals=CONTRIBUTION_DECIMALS)
    ).selectExpr(
        "request_id",
        "record_no",
        "factor_rank",
        "record_id",
        "model_version",
        "risk_probability",
        f"{literal(explainer.scale)} AS score_scale",
        f"bround(base_value, {CONTRIBUTION_DECIMALS}) AS base_value",
        f"bround({TOTAL_CONTRIBUTION}, {CONTRIBUTION_DECIMALS}) AS total_contribution",
        "feature",
        "numeric_value",
        "text_value",
        "contribution",
        "direction",
    )


def explain_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Explain each accepted record: base value, total contribution, and the top five features with their values."""
    campus = CampusData(spark, source)
    records_df = validate_records(campus.inputs.table("score_requests"))
    return explain_accepted_records(
        records_df, campus.serving, campus.explainer(campus.serving)
    )
