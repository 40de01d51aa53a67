"""Validate student and enrollment batches against the schema constraints and deduplicate them.

A row is *valid* if it passes every rule. For each key, the valid row with the highest ``line_id`` is *loaded*.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from termwise.functions.bits import pack_bits, unpack_bits
from termwise.functions.expressions import (
    columns,
    literal,
    aliased_columns,
    true_condition_names,
    is_in,
    stack,
)
from termwise.operators.keys import (
    repartition_by_key,
    hot_key_predicate,
    latest_per_key_repartitioned,
    latest_per_key,
    lookup_join,
)
from termwise.schema import (
    ENROLLMENT_FIELDS,
    ENROLLMENT_KEY,
    ENTRY_TYPES,
    INTENSITIES,
    LABEL,
    STUDENT_FIELDS,
)
from termwise.sources.calendar import Calendar

# Allowed values for each column. Nullability is checked separately.
_DOMAINS = {
    "entry_type": is_in("entry_type", ENTRY_TYPES),
    "expected_program_terms": "expected_program_terms > 0",
    "first_gen_flag": "first_gen_flag IN (0, 1)",
    "term_number": "term_number > 0",
    "enrollment_intensity": is_in("enrollment_intensity", INTENSITIES),
    "credits_attempted": "credits_attempted >= 0",
    "credits_completed": "credits_completed >= 0",
    "term_gpa": "term_gpa >= 0 AND term_gpa <= 4",
    "courses_withdrawn": "courses_withdrawn >= 0",
    "courses_repeated": "courses_repeated >= 0",
    "advising_contact_flag": "advising_contact_flag IN (0, 1)",
    "financial_aid_flag": "financial_aid_flag IN (0, 1)",
    "is_graduating_term": "is_graduating_term IN (0, 1)",
    "censored_flag": "censored_flag IN (0, 1)",
    LABEL: f"{LABEL} IN (0, 1)",
}
_TERM_REFERENCES = ("term_id", "entry_term_id")

# Bit widths for packing a valid enrollment's small values into three words during deduplication. Packing halves the
# largest shuffle in most jobs and keeps strings out of the aggregate, allowing hash instead of sort aggregation.
_PACKED_WORD_LAYOUTS = {
    "credits": {"credits_attempted": 31, "credits_completed": 31},
    "courses": {"courses_withdrawn": 31, "courses_repeated": 31},
    "standing": {
        "term_number": 31,
        "enrollment_intensity": 1,
        "advising_contact_flag": 1,
        "financial_aid_flag": 1,
        "is_graduating_term": 1,
        "censored_flag": 1,
        LABEL: 2,
    },
}


@dataclass(frozen=True)
class ColumnRule:
    """A validation rule for one column, expressed as SQL predicates that never evaluate to null."""

    column: str
    data_type: str
    kind: str
    allowed: str
    required: bool

    @property
    def present(self) -> str:
        """Predicate that is true when the column is neither null nor NaN."""
        not_nan = f" AND NOT isnan({self.column})" if self.data_type == "double" else ""
        return f"({self.column} IS NOT NULL{not_nan})"

    @property
    def holds(self) -> str:
        """Predicate that is true when the rule is satisfied."""
        return (
            f"({self.present} AND {self.allowed})"
            if self.required
            else f"(NOT {self.present} OR {self.allowed})"
        )

    @property
    def breaches(self) -> dict[str, str]:
        """Violation predicates, keyed by rule name."""
        null_check = {"not_null": f"NOT {self.present}"} if self.required else {}
        return {**null_check, self.kind: f"{self.present} AND NOT ({self.allowed})"}


def column_rules(fields: Mapping[str, str], calendar: Calendar) -> list[ColumnRule]:
    """Build the row-level validation rules, which cover everything except the enrollment-to-student foreign key."""
    return [
        (
            ColumnRule(
                name, data_type, "reference", calendar.contains(name), required=True
            )
            if name in _TERM_REFERENCES
            else ColumnRule(
                name,
                data_type,
                "domain",
                _DOMAINS.get(name, "true"),
                required=name != LABEL,
            )
        )
        for name, data_type in fields.items()
    ]


def _all_rules_predicate(rules: Sequence[ColumnRule]) -> str:
    return " AND ".join(rule.holds for rule in rules)


def _violation_predicates(rules: Sequence[ColumnRule]) -> dict[str, str]:
    return {rule.column: f"NOT {rule.holds}" for rule in rules}


def _deduplicate_latest(
    valid_df: DataFrame, key: Sequence[str], raw_df: DataFrame, tasks: int | None
) -> DataFrame:
    """Keep the latest row per key. Hot key detection uses ``raw_df`` to scan one column; ``valid_df`` needs all."""
    if not tasks:
        return latest_per_key(valid_df, key)
    return latest_per_key_repartitioned(
        valid_df,
        key,
        ["student_id"],
        tasks,
        hot_key_predicate(raw_df, ["student_id"], tasks),
    )


def load_students(
    raw_df: DataFrame, calendar: Calendar, tasks: int | None = None
) -> DataFrame:
    """Return the latest valid row per student. For large batches, ``tasks`` sets the number of student partitions."""
    return _deduplicate_latest(
        raw_df.filter(_all_rules_predicate(column_rules(STUDENT_FIELDS, calendar))),
        ["student_id"],
        raw_df,
        tasks,
    )


def latest_enrollments(
    raw_df: DataFrame, calendar: Calendar, tasks: int | None = None
) -> DataFrame:
    """Return the latest valid row per student and term, without checking that the student exists.

    Each student ends up with at most one row per calendar term, so downstream joins and windows by student are not
    skewed. If ``tasks`` is set, the result stays partitioned by student into that many partitions for those steps.
    """
    valid_df = raw_df.filter(
        _all_rules_predicate(column_rules(ENROLLMENT_FIELDS, calendar))
    )
    encoded_df = valid_df.withColumns(
        columns(
            enrollment_intensity="enrollment_intensity = 'full_time'",
            persisted_next_term=f"coalesce({LABEL}, 2)",
        )
    )
    decoded = {
        name: expr
        for word, widths in _PACKED_WORD_LAYOUTS.items()
        for name, expr in unpack_bits(word, widths).items()
    }
    decoded["enrollment_intensity"] = (
        f"if({decoded['enrollment_intensity']} = 1, 'full_time', 'part_time')"
    )
    decoded[LABEL] = f"nullif({decoded[LABEL]}, 2)"
    packed_df = encoded_df.selectExpr(
        *(name for name in raw_df.columns if name not in decoded),
        *(
            f"{pack_bits(widths)} AS {word}"
            for word, widths in _PACKED_WORD_LAYOUTS.items()
        ),
    )
    latest_df = _deduplicate_latest(packed_df, ENROLLMENT_KEY, raw_df, tasks)
    return latest_df.selectExpr(
        *(
            f"{decoded[name]} AS {name}" if name in decoded else name
            for name in raw_df.columns
        )
    )


def latest_histories(
    raw_df: DataFrame, calendar: Calendar, fields: Sequence[str]
) -> DataFrame:
    """Build a ``history`` array per student with ``term_order`` and ``fields`` of each :func:`latest_enrollments` row.

    Uses a single aggregation with one value per term, so it supports streaming and keeps per-student state bounded.
    """
    valid_df = calendar.with_order(
        raw_df.filter(_all_rules_predicate(column_rules(ENROLLMENT_FIELDS, calendar)))
    )
    entries_df = valid_df.selectExpr(
        "student_id",
        "term_order",
        f"struct(line_id, term_order, {', '.join(fields)}) AS entry",
    )
    term_aggs = ", ".join(
        f"max(entry) FILTER (WHERE term_order = {term.term_order})"
        for term in calendar.terms
    )
    return entries_df.groupBy("student_id").agg(
        *aliased_columns(history=f"array_compact(array({term_aggs}))")
    )


def load_enrollments(
    raw_df: DataFrame, students: DataFrame, calendar: Calendar, tasks: int | None = None
) -> DataFrame:
    """Return the latest valid row per student and term, restricted to the loaded ``students``.

    For large batches, ``tasks`` co-partitions both sides of the join by student, so enrollments are shuffled only once.
    """
    student_ids_df = repartition_by_key(
        students.select("student_id"), ["student_id"], tasks
    ).hint("merge")
    return (
        latest_enrollments(raw_df, calendar, tasks)
        .join(student_ids_df, "student_id", "left_semi")
        .selectExpr(*raw_df.columns)
    )


def rejected_students(raw_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the distinct invalid student rows, with ``broken_columns`` and ``n_copies``."""
    rules = column_rules(STUDENT_FIELDS, calendar)
    return _deduplicate_rejected(
        raw_df.filter(f"NOT ({_all_rules_predicate(rules)})"),
        raw_df.columns,
        _violation_predicates(rules),
    )


def rejected_enrollments(
    raw_df: DataFrame, students: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the distinct invalid enrollment rows, with ``broken_columns`` and ``n_copies``."""
    rules = column_rules(ENROLLMENT_FIELDS, calendar)
    flagged_df = _with_unknown_student_flag(raw_df, students)
    violations = _violation_predicates(rules) | {
        "student_id": "student_id IS NULL OR is_unknown"
    }
    return _deduplicate_rejected(
        flagged_df.filter(f"is_unknown OR NOT ({_all_rules_predicate(rules)})"),
        raw_df.columns,
        violations,
    )


def _deduplicate_rejected(
    invalid_df: DataFrame, output_columns: Sequence[str], violations: Mapping[str, str]
) -> DataFrame:
    distinct_df = invalid_df.groupBy(*invalid_df.columns).agg(
        *aliased_columns(n_copies="count(*)")
    )
    return distinct_df.selectExpr(
        *output_columns,
        f"{true_condition_names(violations)} AS broken_columns",
        "n_copies",
    )


def _with_unknown_student_flag(raw_df: DataFrame, students: DataFrame) -> DataFrame:
    unmatched_df = _lines_per_unknown_student(raw_df, students).selectExpr(
        "student_id", "true AS is_unknown"
    )
    return lookup_join(raw_df, unmatched_df, ["student_id"], "left")


def _lines_per_unknown_student(raw_df: DataFrame, students: DataFrame) -> DataFrame:
    counts_df = raw_df.filter("student_id IS NOT NULL").groupBy("student_id").count()
    return counts_df.join(students.hint("merge"), "student_id", "left_anti")


def count_rule_violations(raw_df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count the rows violating each column rule in one pass. Returns ``column_name, rule_name, failing_rows``."""
    count_exprs = [
        (literal(rule.column), literal(name), f"count_if({condition})")
        for rule in rules
        for name, condition in rule.breaches.items()
    ]
    return raw_df.selectExpr(
        stack(count_exprs, ["column_name", "rule_name", "failing_rows"])
    )


def count_duplicate_keys(raw_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows beyond the first for each fully non-null key, using the :func:`count_rule_violations` schema."""
    counts_df = raw_df.dropna(subset=list(key)).groupBy(*key).count()
    return counts_df.agg(
        *aliased_columns(
            column_name=literal(key[0]),
            rule_name="'primary_key'",
            failing_rows="sum(count - 1)",
        )
    )


def count_unknown_student_lines(raw_df: DataFrame, students: DataFrame) -> DataFrame:
    """Count rows referencing a student missing from ``students``, using the :func:`count_rule_violations` schema."""
    unmatched_df = _lines_per_unknown_student(raw_df, students)
    return unmatched_df.agg(
        *aliased_columns(
            column_name="'student_id'",
            rule_name="'reference'",
            failing_rows="sum(count)",
        )
    )
