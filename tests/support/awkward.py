"""Synthetic edge-case rows, deliberately malformed or extreme, to append to the sample tables."""

import json
import math
from datetime import UTC, datetime

from tests.support.rows import (
    make_correction,
    to_csv_line,
    make_enrollment,
    make_log_row,
    record,
    make_request,
    student,
)

INT_MAX = 2**31 - 1
QUOTED_PROGRAM = 'Poets\' \\ ${spark.master} "Lab" 🎓'
LAST_SECOND_OF_A_MONTH = datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC)
FIRST_SECOND_OF_A_MONTH = datetime(2024, 1, 1, tzinfo=UTC)


def _students() -> list[dict]:
    return [
        student("QUOTED", program=QUOTED_PROGRAM),
        student("", program="", gender=""),
        student("SHUFFLED", entry_term_id="2020FA"),
        student("HUGE", age_band="only one"),
        student("REDELIVERED"),
        student("REDELIVERED", entry_type="Transfer"),
        student("NEVER VALID", expected_program_terms=0, entry_term_id="1999FA"),
        student("ALL NULL")
        | dict.fromkeys(
            ["student_id", "entry_type", "program", "entry_term_id", "first_gen_flag"]
        ),
    ]


def _enrollments() -> list[dict]:
    duplicate_row = make_enrollment("REDELIVERED", 2, persisted_next_term=1)
    template_row = make_enrollment(None, 1)
    return [
        *(
            make_enrollment(student_id, term_order)
            for student_id in ("QUOTED", "", "NEVER VALID", "quoted")
            for term_order in (3, 13, 15, 20)
        ),
        *(
            make_enrollment(
                "SHUFFLED",
                term_order,
                term_number=term_number,
                term_gpa=gpa,
                persisted_next_term=1,
            )
            for term_order, term_number, gpa in [
                (5, 3, 1.0),
                (6, 1, 2.5),
                (9, 1, 4.0),
                (16, 2, 0.0),
                (17, 7, -0.0),
            ]
        ),
        make_enrollment("SHUFFLED", 2, term_number=9, is_graduating_term=1),
        make_enrollment(
            "HUGE",
            19,
            term_number=INT_MAX,
            credits_attempted=INT_MAX,
            persisted_next_term=1,
        ),
        make_enrollment(
            "HUGE",
            20,
            term_number=INT_MAX,
            credits_attempted=INT_MAX,
            persisted_next_term=None,
        ),
        *[duplicate_row] * 2_000,
        make_enrollment("REDELIVERED", 2, term_gpa=math.nan),
        make_enrollment(
            "REDELIVERED",
            4,
            term_gpa=math.inf,
            credits_attempted=None,
            credits_completed=-1,
        ),
        make_enrollment(
            "REDELIVERED", 5, credits_attempted=0, received_at=LAST_SECOND_OF_A_MONTH
        ),
        make_enrollment(
            "REDELIVERED", 5, term_gpa=1.5, received_at=FIRST_SECOND_OF_A_MONTH
        ),
        make_enrollment("REDELIVERED", 6, persisted_next_term=2, censored_flag=None),
        *(
            make_enrollment("HUGE", 1, term_id=term_id)
            for term_id in ("1999FA", "1999FA", "1999SP", "2026SU", None, None)
        ),
        make_enrollment(None, 7, persisted_next_term=1),
        make_enrollment(None, 7),
        make_enrollment(None, 8),
        dict.fromkeys(template_row)
        | {column: template_row[column] for column in ("line_id", "received_at")},
    ]


def _correction_lines() -> list[dict]:
    valid_line = to_csv_line(
        make_enrollment("SHUFFLED", 8, term_number=1, term_gpa=3.5)
    )
    csv_lines = [
        valid_line,
        f"{valid_line}\r",
        f'"{valid_line}',
        f"{valid_line},",
        "\r",
        " ",
        '"student_id",term_id',
        to_csv_line(make_enrollment("QUOTED", 3)),
        to_csv_line(make_enrollment("QUOTED", 13, persisted_next_term=None)),
        to_csv_line(make_enrollment("QUOTED", 15, credits_attempted=INT_MAX + 1)),
        to_csv_line(make_enrollment("QUOTED", 15, term_gpa="1e0")),
        to_csv_line(
            make_enrollment('"a,""b"""', 15, term_number="-0.00", courses_repeated='""')
        ),
    ]
    return [make_correction(line) for line in csv_lines]


def _score_requests() -> list[dict]:
    retried_request = make_request(
        record(term_gpa=7), caller=None, received_at=LAST_SECOND_OF_A_MONTH
    )
    edge_case_records = [
        7,
        "text",
        [record()],
        None,
        record(record_id=True),
        record(term_gpa=1e-7, term_number="3.0"),
    ]
    return [
        *[retried_request] * 200,
        *[make_request(record(record_id="é\n"))] * 3,
        make_request(record(cumulative_repeats=10**15, nested={"term_gpa": 9})),
        make_request(
            {"records": edge_case_records},
            "/batch_predict",
            received_at=FIRST_SECOND_OF_A_MONTH,
        ),
        make_request({"records": {"0": record()}}, "/batch_predict"),
        make_request({"records": [record()]}),
        make_request(json.dumps(record()) + " and more"),
        make_request({}),
        make_request("null"),
    ]


def _prediction_log(version: str) -> list[dict]:
    features = record(enrollment_intensity_numeric=0)
    return [
        make_log_row({}, model_version=version, logged_at_utc=LAST_SECOND_OF_A_MONTH),
        make_log_row(
            features | {"program": QUOTED_PROGRAM, "gpa_change": -0.0},
            model_version=version,
        ),
        make_log_row(
            features
            | {"program": 7, "entry_type": "", "term_gpa": "3.0", "term_number": True},
            model_version=version,
        ),
        make_log_row(
            features
            | {"term_gpa": {"term_gpa": 1}, "Term_Gpa": 2, "cumulative_gpa": "NaN"}
        ),
        make_log_row(
            features | {"credits_attempted": 1e300},
            logged_at_utc=FIRST_SECOND_OF_A_MONTH,
        ),
    ]


def _outreach_scenarios() -> list[dict]:
    scenarios = [
        (["high", None], 0.5, 0.5),
        ([], 1.0, 1.0),
        (["low", "low"], math.nan, 2.0),
        (["low"], 1.0, math.nan),
    ]
    columns = (
        "scenario_id",
        "target_categories",
        "participation_rate",
        "relative_risk_reduction",
    )
    return [
        dict(zip(columns, (-i, *scenario)))
        for i, scenario in enumerate(scenarios, start=1)
    ]


def edge_case_rows(serving_version: str) -> dict[str, list[dict]]:
    """Return the edge-case rows to append, keyed by table name."""
    return {
        "students": _students(),
        "enrollments": _enrollments(),
        "correction_lines": _correction_lines(),
        "score_requests": _score_requests(),
        "prediction_log": _prediction_log(serving_version),
        "outreach_scenarios": _outreach_scenarios(),
    }
