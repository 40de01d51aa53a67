"""Tests for validating, scoring and logging prediction requests. The malformed request bodies are synthetic."""

import json

import pytest

from termwise.operators.requests import validate_records, summarize_request_outcomes
from termwise.plans.serving.requests import score_and_log_requests
from termwise.schema import MODEL_INPUTS
from termwise.sources.prediction_log import RequestLog
from termwise.sources.warehouse import Warehouse
from termwise.streaming.requests import stream_score_log
from tests.support.rows import (
    write_input_tables,
    make_df,
    read_rows,
    record,
    make_request,
    values,
)

VALID_RECORD_JSON = json.dumps(record())


def make_batch_request(*records):
    return make_request({"records": list(records)}, "/batch_predict")


def test_each_request_gets_first_matching_status(spark):
    invalid_bodies = [
        None,
        "",
        " ",
        "[]",
        "7",
        '"{}"',
        VALID_RECORD_JSON[:-1],
        VALID_RECORD_JSON.replace('"', "'"),
        '{"a": NaN}',
        '{"a": 01}',
    ]
    trailing_data_bodies = [
        VALID_RECORD_JSON + suffix
        for suffix in (" x", "}", "]", ",1", ',"a":1', "{}", "] x", "} x")
    ]
    cases = [
        *(
            (make_request(body), "malformed")
            for body in invalid_bodies + trailing_data_bodies
        ),
        *(
            (make_request({"records": records}, "/batch_predict"), "malformed")
            for records in (None, "[]", {}, 3)
        ),
        (make_request({"Records": [record()]}, "/batch_predict"), "malformed"),
        (make_request(None, "/predict/"), "unknown_endpoint"),
        (make_batch_request(), "bad_size"),
        (make_batch_request(*[None] * 501), "bad_size"),
        (make_batch_request(record(), None), "invalid_record"),
        (make_batch_request(VALID_RECORD_JSON), "invalid_record"),
        (make_request(VALID_RECORD_JSON[:-1] + ', "term_gpa": 9}'), "invalid_record"),
        (make_request('{"term_gpa": 9, ' + VALID_RECORD_JSON[1:]), "accepted"),
        (
            make_request(
                f'{{"records": [], "records": [{VALID_RECORD_JSON}]}}', "/batch_predict"
            ),
            "accepted",
        ),
        (
            make_request(
                "\n "
                + VALID_RECORD_JSON.replace("program", "\\u0070rogram").replace(
                    "Biology", "\\u0042iology"
                )
                + "\t"
            ),
            "accepted",
        ),
        (make_batch_request(*[record()] * 500), "accepted"),
    ]
    outcomes_df = summarize_request_outcomes(
        validate_records(
            make_df(spark, "score_requests", [request for request, _ in cases] * 2)
        )
    )
    assert values(outcomes_df, "request_id", "status") == [
        (request["request_id"], status) for request, status in cases
    ]


def test_validates_type_and_range_per_field(spark):
    valid_values = {
        "term_number": [1, 3.0, "3", "3.0", 10**30],
        "credits_attempted": [0, 30, -0.0],
        "term_gpa": [0, 4, "3.5", 1e-7],
        "gpa_change": [-4, "-0.5"],
        "advising_contact_flag": [1, 1.0],
        "record_id": ["", "7", None],
    }
    invalid_values = {
        "term_number": [
            0,
            1.5,
            True,
            None,
            "",
            " 3",
            "3e0",
            "+3",
            "three",
            [3],
            {"value": 3},
        ],
        "credits_attempted": [-1, 31],
        "term_gpa": [4.0001, "NaN", "Infinity", "3.5d", "3,5"],
        "advising_contact_flag": ["1", True, 2, 0.5],
        "program": ["biology", "Biology ", ["Biology"], 3],
        "record_id": [7, False, [], {}],
    }
    cases = [
        (field, value, [])
        for field, field_values in valid_values.items()
        for value in field_values
    ]
    cases += [
        (field, value, [field])
        for field, field_values in invalid_values.items()
        for value in field_values
    ]
    request = make_batch_request(
        *(record(**{field: value, field.upper(): 1}) for field, value, _ in cases)
    )
    results = values(
        validate_records(make_df(spark, "score_requests", [request])),
        "record_no",
        "bad_fields",
    )
    assert [
        (field, value, bad_fields)
        for (field, value, _), (_, bad_fields) in zip(cases, results, strict=True)
    ] == cases


@pytest.fixture
def source(tmp_path, small_sample):
    requests = [
        make_request(record(record_id="r-1", shoe_size=9)),
        make_batch_request(record(term_gpa=4), record()),
        make_batch_request(record(), {}),
    ]
    return [
        write_input_tables(tmp_path / "requests", score_requests=requests),
        small_sample,
    ]


def test_appends_predictions_to_log_and_stores_rejected_requests(
    spark, source, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    single_prediction, high_gpa_prediction, batch_prediction = (
        score_and_log_requests(spark, source, warehouse.root)
        .orderBy("request_id", "record_no")
        .collect()
    )
    assert single_prediction[3:] == batch_prediction[3:]
    assert (
        single_prediction.record_id,
        high_gpa_prediction.persistence_probability
        > single_prediction.persistence_probability,
    ) == ("r-1", True)

    initial_ids = values(warehouse.table("prediction_log").read(), "id")
    write_input_tables(tmp_path / "requests", score_requests=[make_request(record())])
    assert score_and_log_requests(spark, source, warehouse.root).count() == 4
    log_rows = warehouse.table("prediction_log").read().orderBy("id").collect()
    assert [row.id for row in log_rows[:3]] == initial_ids
    assert len(log_rows) == len({row.id for row in log_rows}) == 4
    assert {tuple(json.loads(row.features)) for row in log_rows} == {MODEL_INPUTS}
    (rejected,) = warehouse.table("rejected_requests").read().collect()
    assert (
        rejected.status,
        [entry.record_no for entry in rejected.invalid_records],
    ) == ("invalid_record", [2])
    assert json.loads(rejected.body) == {"records": [record(), {}]}


@pytest.mark.parametrize(
    "model_type, scale", [("boosted_trees", "log_odds"), ("ensemble", "probability")]
)
def test_each_model_type_can_serve_requests(
    spark, source, small_sample, tmp_path, model_type, scale
):
    versions = [
        row
        for row in read_rows(small_sample, "model_versions")
        if row["model_type"] == model_type
    ]
    predictions = score_and_log_requests(
        spark, [write_input_tables(tmp_path, model_versions=versions), *source]
    ).collect()
    assert [
        (row.score_scale, len(row.top_contributing_factors)) for row in predictions
    ] == [(scale, 5)] * 3


def test_log_write_failure_does_not_fail_scoring(spark, source, tmp_path, caplog):
    (tmp_path / "prediction_log").write_text("a file where the log's folder should be")
    assert score_and_log_requests(spark, source, str(tmp_path)).count() == 3
    assert "could not be logged" in caplog.text


def test_batch_and_stream_log_requests_exactly_once_after_interruption(
    spark, source, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(RequestLog, "_enter", raise_interrupted)
        score_and_log_requests(spark, source, str(tmp_path / "warehouse"))
    write_input_tables(tmp_path / "requests", score_requests=[make_request(record())])
    keys = values(
        stream_score_log(spark, source, str(tmp_path / "warehouse")),
        "request_id",
        "record_no",
    )
    assert len(keys) == len(set(keys)) == 4
