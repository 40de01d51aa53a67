"""Streaming jobs for incoming prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termwise.functions.expressions import aliased_columns
from termwise.functions.numeric import utc_date
from termwise.models.scoring import with_scores
from termwise.operators.payloads import expand_payloads
from termwise.operators.requests import (
    get_accepted_records,
    validate_records,
    summarize_request_outcomes,
)
from termwise.plans.campus import CampusData
from termwise.plans.serving.requests import explain_accepted_records
from termwise.session import cached
from termwise.sources.inputs import Inputs, Source
from termwise.sources.prediction_log import (
    RequestLog,
    filter_new_requests,
    get_request_table,
)
from termwise.sources.registry import ModelRegistry
from termwise.sources.warehouse import MicroBatch, Warehouse
from termwise.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, for_each_batch


def stream_score_log(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Validate and score requests as they arrive, and append each accepted record to ``prediction_log`` exactly once.

    ``request_ledger`` records the outcome and any rejection reasons for every request, whether it was processed by
    this stream or the batch job. The serving model is loaded once, at stream startup.
    """
    inputs = Inputs(spark, source)
    store = Warehouse(spark, warehouse)
    model = ModelRegistry(inputs).newest()
    request_log = RequestLog(store)

    def score_batch(requests: DataFrame, batch: MicroBatch) -> None:
        with cached(
            validate_records(
                request_log.unanswered(requests.dropDuplicates(["request_id"]))
            )
        ) as records:
            request_log.record(
                with_scores(get_accepted_records(records), model),
                summarize_request_outcomes(records),
                batch,
            )

    for_each_batch(
        inputs.stream("score_requests", pace.files_per_batch),
        store,
        "score_log",
        score_batch,
        pace,
    )
    return expand_payloads(
        request_log.log.read().filter("request_id IS NOT NULL")
    ).selectExpr(
        "request_id",
        "record_no",
        "model_version",
        "persistence_probability",
        "risk_category",
        "term_gpa",
        "int(enrollment_intensity_numeric) AS enrollment_intensity_numeric",
        "program",
    )


def stream_explain_requests(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Compute full explanations for incoming requests and append each to ``request_explanations`` exactly once.

    ``explained_requests`` records the outcome and any rejection reasons for every request. The serving model, which
    can be of any type, is loaded once, at stream startup.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    model = campus.serving
    explainer = campus.explainer(campus.serving)
    explanations = store.table("request_explanations")
    ledger = get_request_table(store, "explained_requests")

    def explain_batch(requests: DataFrame, batch: MicroBatch) -> None:
        # Write the ledger last, so a batch replayed after a partial write treats the same requests as new.
        with cached(
            validate_records(
                filter_new_requests(ledger, requests.dropDuplicates(["request_id"]))
            )
        ) as records:
            explanations.append(
                explain_accepted_records(records, model, explainer), batch
            )
            ledger.append(summarize_request_outcomes(records), batch)

    for_each_batch(
        campus.inputs.stream("score_requests", pace.files_per_batch),
        store,
        "explanations",
        explain_batch,
        pace,
    )
    return explanations.read()


def stream_rejected_fields(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count validation failures by UTC day, caller and field, in ``rejected_fields``.

    Each request's invalid fields are stored in ``invalid_fields``, which is re-aggregated for each batch's date range.
    """
    store = Warehouse(spark, warehouse)
    group_cols = ["request_date", "caller", "field_name"]
    ledger = get_request_table(store, "invalid_fields")
    daily_table = store.table("rejected_fields", group_cols)

    def update_counts(requests: DataFrame, batch: MicroBatch) -> None:
        request_date = utc_date("received_at")
        field_errors = validate_records(
            filter_new_requests(ledger, requests.dropDuplicates(["request_id"]))
        ).selectExpr(
            "request_id",
            f"{request_date} AS request_date",
            "caller",
            "explode_outer(bad_fields) AS field_name",
        )
        errors_by_request = field_errors.filter("field_name IS NOT NULL").groupBy(
            "request_id", *group_cols
        )
        ledger.append(
            errors_by_request.agg(*aliased_columns(n_records="count(*)")), batch
        )
        min_date, max_date = requests.selectExpr(
            f"min({request_date})", f"max({request_date})"
        ).first()
        affected_df = ledger.read().filter(
            col("request_date").between(min_date, max_date)
        )
        daily_table.upsert(
            affected_df.groupBy(*group_cols).agg(
                *aliased_columns(n_records="sum(n_records)", n_requests="count(*)")
            )
        )

    requests = Inputs(spark, source).stream("score_requests", pace.files_per_batch)
    for_each_batch(requests, store, "rejected_fields", update_counts, pace)
    return daily_table.read()
