"""Tests that streaming output matches a batch run over all input, regardless of micro-batching or restarts."""

from itertools import count
from pathlib import Path

import pytest

from termwise.jobs import JOBS
from termwise.sources.warehouse import Warehouse
from termwise.streaming.enrollments import stream_enrollment_upsert
from termwise.streaming.predictions import stream_risk_mix
from termwise.streaming.requests import stream_score_log
from termwise.streaming.runner import TriggerConfig
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import (
    TERMS,
    write_input_tables,
    make_enrollment,
    record,
    make_request,
    student,
    values,
)

STREAM_SOURCE_TABLES = {
    "stream_score_log": "score_requests",
    "stream_explain_requests": "score_requests",
    "stream_rejected_fields": "score_requests",
    "stream_recent_drift": "prediction_log",
    "stream_daily_drift": "prediction_log",
    "stream_risk_mix": "prediction_log",
    "stream_enrollment_upsert": "enrollments",
    "stream_student_state": "enrollments",
    "stream_quality_counts": "enrollments",
}


@pytest.mark.parametrize(
    "name", ["stream_recent_drift", "stream_risk_mix", "stream_score_log"]
)
def test_stream_output_exists_before_first_input_file(
    spark, empty_sample, tmp_path, name
):
    (tmp_path / f"{STREAM_SOURCE_TABLES[name]}.parquet").mkdir()
    assert_same_rows(
        JOBS[name](spark, [tmp_path, empty_sample]),
        run_reference_query(name, empty_sample),
    )


def test_monitoring_stream_reads_log_written_by_scoring_stream(
    spark, small_sample, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    retried_request = make_request(record())
    for requests in (
        [retried_request, make_request("{")],
        [],
        [retried_request, make_request(record(term_gpa=4))],
    ):
        stream_score_log(
            spark,
            [write_input_tables(tmp_path, score_requests=requests), small_sample],
            warehouse.root,
        )
    assert len(set(values(warehouse.table("prediction_log").read(), "id"))) == 2
    assert values(warehouse.table("request_ledger").read(), "status") == [
        "accepted",
        "accepted",
        "malformed",
    ]
    assert (
        sum(values(stream_risk_mix(spark, warehouse.root, warehouse.root), "n_logged"))
        == 2 * 7
    )


def test_scratch_directories_do_not_accumulate_across_micro_batches(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source = write_input_tables(tmp_path, terms=TERMS, students=[student("A")])
    existing_paths = set(checkpoint_dir.iterdir())
    for term_order in (1, 2, 3):
        write_input_tables(tmp_path, enrollments=[make_enrollment("A", term_order)])
    assert (
        stream_enrollment_upsert(
            spark, source, str(tmp_path / "warehouse"), TriggerConfig(files_per_batch=1)
        ).count()
        == 3
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
