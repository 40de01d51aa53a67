"""Factories for test rows and small tables. All students, requests and models here are synthetic."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from termwise.schema import ENROLLMENT_FIELDS, TABLES
from termwise.sources.calendar import Calendar, Term

_FIRST_TERM = Term("2019FA", 1, "Fall term 2019")
CALENDAR = Calendar((_FIRST_TERM, *Calendar((_FIRST_TERM,)).upcoming(19)))
TERMS = [term._asdict() for term in CALENDAR.terms]
NOON = datetime(2023, 6, 1, 12, tzinfo=UTC)

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_id_counter = count(10**12)


def student(student_id: str | None, **changes) -> dict:
    """Build a valid student row with a monotonically increasing ``line_id``."""
    return {
        "line_id": next(_id_counter),
        "student_id": student_id,
        "entry_type": "first_time",
        "program": "Biology",
        "entry_term_id": "2019FA",
        "expected_program_terms": 8,
        "age_band": "18-20",
        "gender": "unstated",
        "first_gen_flag": 0,
        "distance_from_campus_band": "near",
    } | changes


def make_enrollment(student_id: str | None, term_order: int, **changes) -> dict:
    """Build a valid enrollment row with a monotonically increasing ``line_id``."""
    return {
        "line_id": next(_id_counter),
        "student_id": student_id,
        "term_id": CALENDAR.terms[term_order - 1].term_id,
        "term_number": term_order,
        "enrollment_intensity": "full_time",
        "credits_attempted": 12,
        "credits_completed": 9,
        "term_gpa": 3.0,
        "courses_withdrawn": 0,
        "courses_repeated": 0,
        "advising_contact_flag": 0,
        "financial_aid_flag": 1,
        "is_graduating_term": 0,
        "censored_flag": 0,
        "persisted_next_term": 0,
        "received_at": NOON,
    } | changes


def to_csv_line(enrollment: dict) -> str:
    """Serialize an enrollment as a CSV correction line."""
    return ",".join(
        "" if enrollment[name] is None else str(enrollment[name])
        for name in ENROLLMENT_FIELDS
    )


def make_correction(text: str) -> dict:
    """Build a correction row with a monotonically increasing ``line_id``."""
    return {
        "line_id": next(_id_counter),
        "file_name": "fixes.csv",
        "received_at": NOON,
        "line_text": text,
    }


def record(**changes) -> dict:
    """Build a valid input record for a prediction request."""
    return {
        "term_number": 4,
        "enrollment_intensity": "part_time",
        "credits_attempted": 8,
        "credits_completed": 6,
        "credit_completion_rate": 0.75,
        "cumulative_credits_attempted": 50,
        "cumulative_credits_completed": 45,
        "cumulative_credit_completion_rate": 0.9,
        "term_gpa": 2.25,
        "cumulative_gpa": 3.05,
        "gpa_change": -0.55,
        "academic_momentum": -0.65,
        "courses_withdrawn": 1,
        "cumulative_withdrawals": 2,
        "courses_repeated": 0,
        "cumulative_repeats": 1,
        "advising_contact_flag": 0,
        "financial_aid_flag": 1,
        "prior_term_enrolled_flag": 1,
        "program": "Biology",
        "entry_type": "transfer",
    } | changes


def make_request(
    body: dict | list | str | None, endpoint: str = "/predict", **changes
) -> dict:
    """Build a prediction request, serializing ``body`` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": next(_id_counter),
        "received_at": NOON,
        "caller": "portal",
        "endpoint": endpoint,
        "body": text,
    } | changes


def make_log_row(payload: dict | str, **changes) -> dict:
    """Build a prediction log row with a monotonically increasing ``id``."""
    return {
        "id": next(_id_counter),
        "logged_at_utc": NOON,
        "model_version": "20200101-000000",
        "features": payload if isinstance(payload, str) else json.dumps(payload),
        "persistence_probability": 0.5,
        "risk_category": "medium",
    } | changes


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table using the named table's declared schema."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _TYPES[dtype] for column, dtype in TABLES[name].items()}),
    )


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame using the named table's declared schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_input_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet part file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{next(_id_counter)}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read the named Parquet table in ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order as tuples, or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]
