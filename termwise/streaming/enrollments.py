"""Streaming jobs for enrollment deliveries. Students and terms are read once, at stream startup."""

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.expressions import literal, aliased_columns, stack
from termwise.functions.numeric import utc_date
from termwise.operators.checks import ROW_CHECKS
from termwise.operators.constraints import (
    latest_histories,
    load_enrollments,
    rejected_enrollments,
)
from termwise.operators.corrections import as_uncorrected
from termwise.operators.history import get_latest_student_features
from termwise.operators.keys import estimate_num_partitions
from termwise.plans.campus import CampusData
from termwise.plans.loading.extract import stored_enrollments
from termwise.schema import ENROLLMENT_KEY, LABEL
from termwise.session import run_in_parallel, materialized
from termwise.sources.inputs import Inputs, Source
from termwise.sources.warehouse import MicroBatch, Warehouse, id_range_partition_expr
from termwise.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    for_each_batch,
    run_streaming_aggregation,
)

_HISTORY_COLUMNS = (
    "term_id",
    "term_number",
    "enrollment_intensity",
    "credits_attempted",
    "credits_completed",
    "term_gpa",
    "courses_withdrawn",
    "courses_repeated",
)
_STANDING_COLUMNS = (
    "student_id",
    "n_terms",
    "term_id AS last_term_id",
    "cumulative_credits_attempted",
    "cumulative_credits_completed",
    "cumulative_gpa",
    "gpa_change",
    "academic_momentum",
    "prior_term_enrolled_flag",
)


def stream_enrollment_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert a stream of new records, regrades and duplicates into the ``enrollments`` table.

    Rows with the same key are ranked by line, so stale records and replayed batches cannot overwrite a regrade.
    Invalid records are deduplicated and written to ``quarantine/streamed_enrollments``.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    students = materialized(campus.students.select("student_id"))
    calendar = campus.calendar
    table = stored_enrollments(store)
    quarantine = store.table(
        "quarantine/streamed_enrollments",
        ["line_id"],
        part=id_range_partition_expr("line_id"),
    )

    def upsert_batch(df: DataFrame, _: MicroBatch) -> None:
        run_in_parallel(
            spark,
            [
                lambda: table.upsert(
                    as_uncorrected(
                        load_enrollments(
                            df, students, calendar, estimate_num_partitions(df)
                        )
                    )
                ),
                lambda: quarantine.upsert(
                    rejected_enrollments(df, students, calendar).drop("n_copies")
                ),
            ],
        )

    for_each_batch(
        campus.inputs.stream("enrollments", pace.files_per_batch),
        store,
        "enrollment_upsert",
        upsert_batch,
        pace,
    )
    return table.read().select(
        *ENROLLMENT_KEY, "line_id", "term_gpa", "credits_completed", LABEL
    )


def stream_student_state(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each student's latest cumulative features in ``student_state``.

    A late or regraded term affects all later terms, so the streaming state holds the latest record per student and
    term, and the students in each batch are recomputed from that history. Adding terms to the calendar makes more
    records valid, so the stream then reprocesses its input with a new checkpoint.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    students = materialized(campus.students.select("student_id"))
    calendar = campus.calendar
    state_table = store.table("student_state", ["student_id"])

    def update_state(changed_df: DataFrame, _: MicroBatch) -> None:
        matched_df = materialized(changed_df).join(students, "student_id", "left_semi")
        state_table.upsert(
            get_latest_student_features(
                matched_df.selectExpr("student_id", "inline(history)")
            ).selectExpr(*_STANDING_COLUMNS)
        )

    histories = latest_histories(
        campus.inputs.stream("enrollments", pace.files_per_batch),
        calendar,
        _HISTORY_COLUMNS,
    )
    for_each_batch(
        histories,
        store,
        f"student_state/{len(calendar.terms)}_terms",
        update_state,
        pace,
        mode="update",
    )
    return state_table.read()


def stream_quality_counts(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count the raw records that fail each row check per UTC month of arrival, in ``quality/monthly_counts``."""
    raw_df = Inputs(spark, source).stream("enrollments", pace.files_per_batch)
    monthly_counts = (
        raw_df.selectExpr(
            "*", f"trunc({utc_date('received_at')}, 'month') AS received_month"
        )
        .groupBy("received_month")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                **{
                    name: f"count_if({failure_expr})"
                    for name, failure_expr in ROW_CHECKS.items()
                },
            )
        )
    )

    def unpivot_checks(counts_df: DataFrame) -> DataFrame:
        check_exprs = [
            (literal(name), "n_rows", name, f"{name} = 0") for name in ROW_CHECKS
        ]
        return counts_df.selectExpr(
            "received_month",
            stack(check_exprs, ["check_name", "n_rows", "failing_rows", "passed"]),
        )

    return run_streaming_aggregation(
        monthly_counts,
        Warehouse(spark, warehouse),
        "quality/monthly_counts",
        pace,
        unpivot_checks,
    )
