"""Validate raw prediction requests and their records.

Deduplicating retries leaves the data partitioned by request, so deriving a request's status from its records needs no
further shuffle. Each group is bounded by the size of a single request body.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from termwise.functions.expressions import (
    columns,
    literal,
    aliased_columns,
    true_condition_names,
    is_in,
)
from termwise.functions.text import (
    parse_json_document,
    json_number,
    json_number_or_quoted,
    json_string,
)
from termwise.schema import ENTRY_TYPES, INTENSITIES, PROGRAMS

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/batch_predict"
MAX_BATCH_RECORDS = 500

OUTCOME_SCHEMA = (
    "request_id bigint, received_at timestamp, caller string, endpoint string, n_records int, n_invalid int, "
    "invalid_records array<struct<record_no: int, bad_fields: array<string>>>, body string, status string"
)

_REQUEST_COLUMNS = ("request_id", "received_at", "caller", "endpoint")
_JSON_OBJECT_START_PATTERN = literal(r"\A\s*\{")
_STATUS_EXPR = f"""CASE WHEN ({is_in("endpoint", [SINGLE_ENDPOINT, BATCH_ENDPOINT])}) IS NOT TRUE THEN 'unknown_endpoint'
    WHEN n_records IS NULL THEN 'malformed'
    WHEN n_records = 0 OR n_records > {MAX_BATCH_RECORDS} THEN 'bad_size'
    WHEN n_invalid > 0 THEN 'invalid_record'
    ELSE 'accepted' END"""


@dataclass(frozen=True)
class NumericField:
    """A numeric field with inclusive bounds."""

    low: int
    high: int | None = None
    whole: bool = False
    may_be_quoted: bool = True

    def allows(self, value: str) -> str:
        """Return a SQL predicate that checks whether ``value`` is valid."""
        upper_bound_check = "" if self.high is None else f" AND {value} <= {self.high}"
        integer_check = f" AND {value} % 1 = 0" if self.whole else ""
        return f"{value} >= {self.low}{upper_bound_check}{integer_check}"


@dataclass(frozen=True)
class EnumField:
    """A string field with a fixed set of allowed values."""

    values: tuple[str, ...]

    def allows(self, value: str) -> str:
        """Return a SQL predicate that checks whether ``value`` is valid."""
        return is_in(value, self.values)


_FLAG_FIELD = NumericField(0, 1, whole=True, may_be_quoted=False)

# Fields required for scoring, with their validation rules.
RECORD_FIELDS = {
    "term_number": NumericField(1, whole=True),
    "enrollment_intensity": EnumField(INTENSITIES),
    "credits_attempted": NumericField(0, 30, whole=True),
    "credits_completed": NumericField(0, 30, whole=True),
    "credit_completion_rate": NumericField(0, 1),
    "cumulative_credits_attempted": NumericField(0, whole=True),
    "cumulative_credits_completed": NumericField(0, whole=True),
    "cumulative_credit_completion_rate": NumericField(0, 1),
    "term_gpa": NumericField(0, 4),
    "cumulative_gpa": NumericField(0, 4),
    "gpa_change": NumericField(-4, 4),
    "academic_momentum": NumericField(-4, 4),
    "courses_withdrawn": NumericField(0, 20, whole=True),
    "cumulative_withdrawals": NumericField(0, whole=True),
    "courses_repeated": NumericField(0, 20, whole=True),
    "cumulative_repeats": NumericField(0, whole=True),
    "advising_contact_flag": _FLAG_FIELD,
    "financial_aid_flag": _FLAG_FIELD,
    "prior_term_enrolled_flag": _FLAG_FIELD,
    "program": EnumField(PROGRAMS),
    "entry_type": EnumField(ENTRY_TYPES),
}
INVALID_FIELD_CONDITIONS = {
    name: f"({field.allows(name)}) IS NOT TRUE" for name, field in RECORD_FIELDS.items()
}
_ALL_FIELDS = (*RECORD_FIELDS, "record_id")


def _parse_raw_records(requests: DataFrame) -> DataFrame:
    """Parse request bodies into one row per record, with the known fields as variants in the ``raw`` struct."""
    # Keep the last value of a duplicate JSON key. This needs a session config; by default Spark rejects the body.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records_expr = f"""CASE WHEN document IS NULL THEN NULL
        WHEN endpoint = {literal(SINGLE_ENDPOINT)} THEN array(document)
        WHEN endpoint = {literal(BATCH_ENDPOINT)} THEN try_variant_get(document, '$.records', 'array<variant>') END"""
    record_schema = ", ".join(f"{name}: variant" for name in _ALL_FIELDS)
    exploded = (
        requests.selectExpr(
            "*",
            f"if(body RLIKE {_JSON_OBJECT_START_PATTERN}, {parse_json_document('body')}, NULL) AS document",
        )
        .selectExpr("*", f"{records_expr} AS records")
        .selectExpr("*", "array_size(records) AS n_records")
        .selectExpr("*", "posexplode_outer(records) AS (pos, record)")
    )
    return exploded.selectExpr(
        *_REQUEST_COLUMNS,
        "if(pos > 0, NULL, body) AS body",
        "n_records",
        "pos + 1 AS record_no",
        f"try_cast(record AS struct<{record_schema}>) AS raw",
    )


def _cast_record_fields(raw_records: DataFrame) -> DataFrame:
    """Add a column per field, which is null if the field is missing or of the wrong type."""
    numeric_fields = [
        name for name, field in RECORD_FIELDS.items() if isinstance(field, NumericField)
    ]
    quotable_fields = [
        name for name in numeric_fields if RECORD_FIELDS[name].may_be_quoted
    ]
    # One transform instead of an expression per field keeps the generated code small enough for the JVM to compile.
    json_values = f"transform(array({', '.join(f'raw.{name}' for name in quotable_fields)}), field -> to_json(field))"
    field_exprs = {name: json_string(f"raw.{name}") for name in _ALL_FIELDS}
    field_exprs |= {
        name: json_number(f"to_json(raw.{name})") for name in numeric_fields
    }
    field_exprs |= {name: f"quotable[{i}]" for i, name in enumerate(quotable_fields)}
    with_numbers = raw_records.selectExpr(
        "*",
        f"transform({json_values}, text -> {json_number_or_quoted('text')}) AS quotable",
    )
    return with_numbers.selectExpr(
        *raw_records.columns,
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
    )


def validate_records(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and return one row per record: 1-based ``record_no``, field values and ``bad_fields``.

    A request without records keeps one row with a null ``record_no``. Its ``n_records`` is 0 for an empty batch, and
    null if the endpoint is unknown or the body is malformed. ``body`` is set only on a request's first row.
    """
    has_mistyped_id = "record_id IS NULL AND raw.record_id IS NOT NULL AND NOT is_variant_null(raw.record_id)"
    invalid_conditions = INVALID_FIELD_CONDITIONS | {"record_id": has_mistyped_id}
    typed_records = _cast_record_fields(
        _parse_raw_records(requests.dropDuplicates(["request_id"]))
    )
    return typed_records.selectExpr(
        "*",
        f"if(record_no IS NULL, array(), {true_condition_names(invalid_conditions)}) AS bad_fields",
    ).drop("raw")


def summarize_request_outcomes(records: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`validate_records` into one row per request with its ``status``.

    Rejected requests also include ``invalid_records`` and ``body``, so they can be fixed and resubmitted.
    """
    invalid_records_expr = (
        "collect_list(if(size(bad_fields) > 0, struct(record_no, bad_fields), NULL))"
    )
    requests = records.groupBy(*_REQUEST_COLUMNS, "n_records").agg(
        *aliased_columns(
            n_invalid="if(n_records IS NULL, NULL, int(count_if(size(bad_fields) > 0)))",
            invalid_records=f"sort_array({invalid_records_expr})",
            body="max(body)",
        )
    )
    with_status = requests.selectExpr("*", f"{_STATUS_EXPR} AS status")
    return with_status.withColumns(columns(body="if(status = 'accepted', NULL, body)"))


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return accepted records from :func:`validate_records` as model inputs. One invalid record rejects its batch."""
    with_invalid_count = records.selectExpr(
        "*",
        "count_if(size(bad_fields) > 0) OVER (PARTITION BY request_id) AS n_invalid",
    )
    return with_invalid_count.filter(f"{_STATUS_EXPR} = 'accepted'").selectExpr(
        "request_id",
        "record_no",
        *(name for name in _ALL_FIELDS if name != "enrollment_intensity"),
        "int(enrollment_intensity = 'full_time') AS enrollment_intensity_numeric",
    )
