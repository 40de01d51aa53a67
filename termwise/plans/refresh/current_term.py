"""Scheduled job that scores the registrar's current-term data and appends to the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.expressions import columns, true_condition_names
from termwise.models.saved import SavedModel
from termwise.models.scoring import with_scores
from termwise.operators.history import build_features
from termwise.operators.keys import build_bloom_filter
from termwise.operators.requests import INVALID_FIELD_CONDITIONS, RECORD_FIELDS
from termwise.plans.campus import CampusData
from termwise.plans.history.features import refresh_changed_features
from termwise.plans.loading.extract import stored_enrollments
from termwise.schema import MODEL_INPUTS
from termwise.session import run_in_parallel, materialized
from termwise.sources.inputs import Source
from termwise.sources.prediction_log import append_predictions
from termwise.sources.warehouse import MicroBatch, Warehouse

_PREDICTION_COLUMNS = ("persistence_probability", "risk_probability", "risk_category")


def _validate_and_score(records: DataFrame, model: SavedModel) -> DataFrame:
    """Validate feature rows against the request rules and score them. Rows with ``bad_fields`` get null predictions."""
    scored = with_scores(
        records.selectExpr(
            "*", f"{true_condition_names(INVALID_FIELD_CONDITIONS)} AS bad_fields"
        ),
        model,
    )
    return scored.withColumns(
        columns(
            **{
                name: f"if(size(bad_fields) = 0, {name}, NULL)"
                for name in _PREDICTION_COLUMNS
            }
        )
    )


def _log_predictions_once(scored: DataFrame, warehouse: Warehouse) -> None:
    """Append predictions idempotently. The log has no student ids, so a digest of the scored rows identifies a run."""
    (digest,) = scored.selectExpr(
        f"bit_xor(xxhash64(student_id, model_version, {', '.join(MODEL_INPUTS)}))"
    ).first()
    log_rows = scored.selectExpr(
        "*", "bigint(NULL) AS request_id", "int(NULL) AS record_no"
    )
    append_predictions(
        warehouse.table("prediction_log"),
        log_rows,
        MicroBatch(f"current-term-{digest}", 0),
    )


def score_current_term(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Apply corrections, refresh the features, then validate, score and log the latest term's continuing students.

    ``previous_category`` is the risk category computed from the uncorrected source enrollments. Records that fail
    request validation get no score and are written to ``quarantine/current_term`` with their ``bad_fields``.
    Rerunning with the same records and model adds nothing to the log.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    model = campus.serving
    read_uncorrected = campus.open_enrollments()
    refresh_changed_features(spark, source, store.root, csv_folder)
    refreshed = CampusData(spark, store.root)
    current_scores = materialized(
        _validate_and_score(refreshed.features.filter(refreshed.is_current), model)
    )
    rejected = current_scores.filter("size(bad_fields) > 0").select(
        "student_id", "term_id", "bad_fields", *RECORD_FIELDS
    )
    run_in_parallel(
        spark,
        [
            lambda: store.table("quarantine/current_term").replace(rejected),
            lambda: _log_predictions_once(
                current_scores.filter("size(bad_fields) = 0"), store
            ),
        ],
    )

    corrected_ids = (
        stored_enrollments(store)
        .read()
        .filter("origin != 'kept'")
        .select("student_id")
        .distinct()
    )
    corrected_ids = materialized(
        corrected_ids.join(current_scores, "student_id", "left_semi")
    )
    bloom_filter = build_bloom_filter(corrected_ids)
    histories = refreshed.calendar.with_order(read_uncorrected(bloom_filter))
    uncorrected_scores = _validate_and_score(
        build_features(
            histories, bloom_filter(refreshed.students), campus.tasks
        ).filter(refreshed.is_current),
        model,
    )
    previous_categories = corrected_ids.join(
        uncorrected_scores, "student_id", "left"
    ).selectExpr("student_id", "struct(risk_category) AS before")
    return current_scores.join(previous_categories, "student_id", "left").selectExpr(
        "student_id",
        "bad_fields",
        "risk_probability",
        "risk_category",
        "if(before IS NULL, risk_category, before.risk_category) AS previous_category",
        "model_version",
    )
