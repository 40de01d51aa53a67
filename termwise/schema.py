"""Table schemas, model features and allowed categorical values."""

from collections.abc import Mapping

LABEL = "persisted_next_term"
ENROLLMENT_KEY = ("student_id", "term_id")
EXTRACT_TABLES = ("terms", "students", "enrollments")

# Allowed values of the categorical columns. A category's integer code is its index in the tuple.
INTENSITIES = ("full_time", "part_time")
ENTRY_TYPES = ("first_time", "transfer")
PROGRAMS = (
    "Business",
    "Engineering",
    "Social Sciences",
    "Biology",
    "Computer Science",
    "Undeclared",
)
RISK_CATEGORIES = ("low", "medium", "high")

# Model features. Encodings, explanations and tie-breaking all depend on this order.
NUMERIC_INPUTS = (
    "term_number",
    "enrollment_intensity_numeric",
    "credits_attempted",
    "credits_completed",
    "credit_completion_rate",
    "cumulative_credits_attempted",
    "cumulative_credits_completed",
    "cumulative_credit_completion_rate",
    "term_gpa",
    "cumulative_gpa",
    "gpa_change",
    "academic_momentum",
    "courses_withdrawn",
    "cumulative_withdrawals",
    "courses_repeated",
    "cumulative_repeats",
    "advising_contact_flag",
    "financial_aid_flag",
    "prior_term_enrolled_flag",
)
CATEGORICAL_INPUTS = ("program", "entry_type")
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS

# Numeric features that are binary (0 or 1).
FLAG_INPUTS = (
    "enrollment_intensity_numeric",
    "advising_contact_flag",
    "financial_aid_flag",
    "prior_term_enrolled_flag",
)

# Used to audit results by subgroup; never used as model features.
DEMOGRAPHICS = ("age_band", "gender", "first_gen_flag", "distance_from_campus_band")

TERM_FIELDS = {"term_id": "string", "term_order": "int", "term_name": "string"}

STUDENT_FIELDS = {
    "student_id": "string",
    "entry_type": "string",
    "program": "string",
    "entry_term_id": "string",
    "expected_program_terms": "int",
    "age_band": "string",
    "gender": "string",
    "first_gen_flag": "int",
    "distance_from_campus_band": "string",
}

ENROLLMENT_FIELDS = {
    "student_id": "string",
    "term_id": "string",
    "term_number": "int",
    "enrollment_intensity": "string",
    "credits_attempted": "int",
    "credits_completed": "int",
    "term_gpa": "double",
    "courses_withdrawn": "int",
    "courses_repeated": "int",
    "advising_contact_flag": "int",
    "financial_aid_flag": "int",
    "is_graduating_term": "int",
    "censored_flag": "int",
    LABEL: "int",
}

FEATURE_FIELDS = {
    "student_id": "string",
    "term_id": "string",
    "term_order": "int",
    "term_number": "int",
    "program": "string",
    "entry_type": "string",
    "age_band": "string",
    "gender": "string",
    "first_gen_flag": "int",
    "distance_from_campus_band": "string",
    "enrollment_intensity": "string",
    "enrollment_intensity_numeric": "int",
    "credits_attempted": "int",
    "credits_completed": "int",
    "credit_completion_rate": "double",
    "cumulative_credits_attempted": "bigint",
    "cumulative_credits_completed": "bigint",
    "cumulative_credit_completion_rate": "double",
    "term_gpa": "double",
    "cumulative_gpa": "double",
    "gpa_change": "double",
    "academic_momentum": "double",
    "courses_withdrawn": "int",
    "cumulative_withdrawals": "bigint",
    "courses_repeated": "int",
    "cumulative_repeats": "bigint",
    "advising_contact_flag": "int",
    "financial_aid_flag": "int",
    "prior_term_enrolled_flag": "int",
    "is_graduating_term": "int",
    "censored_flag": "int",
    LABEL: "int",
}

TABLES = {
    "terms": TERM_FIELDS,
    "students": {"line_id": "bigint", **STUDENT_FIELDS},
    "enrollments": {
        "line_id": "bigint",
        **ENROLLMENT_FIELDS,
        "received_at": "timestamp",
    },
    "features": FEATURE_FIELDS,
    "correction_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "line_text": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "caller": "string",
        "endpoint": "string",
        "body": "string",
    },
    "prediction_log": {
        "id": "bigint",
        "logged_at_utc": "timestamp",
        "model_version": "string",
        "features": "string",
        "persistence_probability": "double",
        "risk_category": "string",
    },
    "model_versions": {
        "model_version": "string",
        "model_type": "string",
        "trained_at_utc": "timestamp",
        "intercept": "double",
        "calibration_a": "double",
        "calibration_b": "double",
        "low_max": "double",
        "medium_max": "double",
        "reference_json": "string",
    },
    "model_weights": {
        "model_version": "string",
        "feature": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
        "weight": "double",
        "background_mean": "double",
    },
    "model_nodes": {
        "model_version": "string",
        "member_type": "string",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "category": "string",
        "threshold": "double",
        "left_no": "int",
        "right_no": "int",
        "leaf_value": "double",
        "n_rows": "bigint",
    },
    "outreach_scenarios": {
        "scenario_id": "bigint",
        "scenario_name": "string",
        "target_categories": "array<string>",
        "participation_rate": "double",
        "relative_risk_reduction": "double",
    },
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
