"""Data quality checks on the raw extract, before invalid lines are filtered out."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.expressions import columns, aliased_columns, is_in, stack
from termwise.operators import checks, constraints
from termwise.operators.keys import (
    repartition_by_key,
    estimate_num_partitions,
    top_per_group,
    join_aggregates,
)
from termwise.plans.campus import CampusData
from termwise.schema import (
    ENROLLMENT_FIELDS,
    ENROLLMENT_KEY,
    EXTRACT_TABLES,
    LABEL,
    STUDENT_FIELDS,
    TERM_FIELDS,
    to_ddl,
)
from termwise.session import (
    collect_at_most,
    run_in_parallel,
    create_local_df,
    materialized,
)
from termwise.sources.calendar import SEASONS
from termwise.sources.inputs import Inputs, Source
from termwise.sources.warehouse import Warehouse

EXAMPLES_PER_CHECK = 5
_UNCHECKED_COLUMNS = ("advising_contact_flag", "financial_aid_flag")
_SAMPLE_FIELDS = {
    name: data_type
    for name, data_type in ENROLLMENT_FIELDS.items()
    if name not in _UNCHECKED_COLUMNS
}

# Log2 of the number of hashes a theta sketch retains, giving a 0.8% standard error. Counts below that size are exact.
HEADCOUNT_SKETCH_BITS = 14


def _collect_failure_samples(
    failures_df: DataFrame, enrollments_df: DataFrame
) -> tuple[dict[str, int], list[dict]]:
    """Collect each check's ``failing_rows`` total and its first failures with their source values (NaN as null)."""
    counts_df = failures_df.groupBy("check_name").sum("failing_rows")
    first_failures_df = top_per_group(
        failures_df, ["check_name"], "line_id", EXAMPLES_PER_CHECK, "sample_no"
    )
    totals, examples = run_in_parallel(
        failures_df.sparkSession,
        [
            lambda: dict(
                collect_at_most(counts_df, len(checks.DESCRIPTIONS), "checks")
            ),
            lambda: collect_at_most(
                first_failures_df,
                len(checks.DESCRIPTIONS) * EXAMPLES_PER_CHECK,
                "examples",
            ),
        ],
    )
    samples_df = enrollments_df.filter(
        is_in("line_id", {row.line_id for row in examples})
    ).select("line_id", *_SAMPLE_FIELDS)
    samples_df = samples_df.withColumns(
        columns(term_gpa="nanvl(term_gpa, NULL)")
    ).dropDuplicates(["line_id"])
    values_by_line_id = {
        row.line_id: row.asDict()
        for row in collect_at_most(samples_df, len(examples), "lines")
    }
    return totals, [
        row.asDict() | values_by_line_id[row.line_id]
        for row in sorted(examples, key=lambda row: row.sample_no)
    ]


def summarize_findings(findings_df: DataFrame, enrollments_df: DataFrame) -> list[dict]:
    """Return the description, failure count and sample failures for every check, including those that passed."""
    totals, examples = _collect_failure_samples(findings_df, enrollments_df)
    return [
        {
            "check_name": name,
            "description": description,
            "failing_rows": totals.get(name, 0),
            "passed": name not in totals,
            "examples": [
                {
                    column: example[column]
                    for column in (
                        "line_id",
                        *ENROLLMENT_KEY,
                        *checks.EVIDENCE.get(name, ()),
                    )
                }
                for example in examples
                if example["check_name"] == name
            ],
        }
        for name, description in checks.DESCRIPTIONS.items()
    ]


def validate_tables(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Run the eleven data quality and label checks, and report whether each one ``passed``.

    All findings are written to ``quality/findings``, and a report with examples to ``reports/validation``. The
    CLI exits with an error if any check fails.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    campus.inputs.require(*EXTRACT_TABLES)
    enrollments_df = campus.inputs.table("enrollments")
    findings_df = checks.findings(
        enrollments_df, campus.inputs.table("students"), campus.calendar
    )
    summary = summarize_findings(
        store.table("quality/findings").replace(findings_df), enrollments_df
    )
    store.document("reports/validation").write(
        {"passed": all(check["passed"] for check in summary), "checks": summary}
    )
    check_results = [
        (check["check_name"], check["failing_rows"], check["passed"])
        for check in summary
    ]
    return create_local_df(
        spark, check_results, "check_name string, failing_rows bigint, passed boolean"
    )


def validation_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first five failures of each check with their source values, for the registrar to fix."""
    campus = CampusData(spark, source)
    enrollments_df = campus.inputs.table("enrollments")
    failures_df = materialized(
        checks.failing_lines(
            enrollments_df, campus.inputs.table("students"), campus.calendar
        )
    )
    totals, examples = _collect_failure_samples(failures_df, enrollments_df)
    bigint_fields = dict.fromkeys(("failing_rows", "n_rows", "line_id"), "bigint")
    fields = {
        "check_name": "string",
        "sample_no": "int",
        **bigint_fields,
        **_SAMPLE_FIELDS,
    }
    samples = (
        example | {"failing_rows": totals[example["check_name"]]}
        for example in examples
    )
    return create_local_df(
        spark, ([sample[name] for name in fields] for sample in samples), to_ddl(fields)
    )


def quarantined_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollment lines that fail schema validation, with all their invalid columns, for the registrar to fix."""
    campus = CampusData(spark, source)
    rejected_df = constraints.rejected_enrollments(
        campus.inputs.table("enrollments"), campus.students, campus.calendar
    )
    return rejected_df.select("line_id", *ENROLLMENT_KEY, "broken_columns", "n_copies")


def schema_rule_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the student and enrollment lines that violate each not-null, domain, foreign key and unique constraint."""
    campus = CampusData(spark, source)
    students_df = campus.inputs.table("students")
    enrollments_df = campus.inputs.table("enrollments")
    counts_by_table = {
        "students": [
            constraints.count_rule_violations(
                students_df, constraints.column_rules(STUDENT_FIELDS, campus.calendar)
            ),
            constraints.count_duplicate_keys(students_df, ["student_id"]),
        ],
        "enrollments": [
            constraints.count_rule_violations(
                enrollments_df,
                constraints.column_rules(ENROLLMENT_FIELDS, campus.calendar),
            ),
            constraints.count_duplicate_keys(enrollments_df, ENROLLMENT_KEY),
            constraints.count_unknown_student_lines(enrollments_df, campus.students),
        ],
    }
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, dfs in counts_by_table.items()
        for df in dfs
    )
    return reduce(DataFrame.unionByName, tagged_dfs).filter("failing_rows > 0")


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate student-term keys and term numbers.

    A single distinct line indicates a redelivery; multiple distinct lines indicate conflicting records.
    """
    enrollments_df = Inputs(spark, source).table("enrollments")
    num_partitions = estimate_num_partitions(enrollments_df)
    duplicate_terms_df = checks.repeated_groups(
        enrollments_df, "term_id", "duplicate_enrollment_rows", num_partitions
    )
    duplicate_term_numbers_df = checks.repeated_groups(
        enrollments_df, "term_number", "duplicate_student_term_number", num_partitions
    )
    return duplicate_terms_df.unionByName(
        duplicate_term_numbers_df, allowMissingColumns=True
    ).select(
        "check_name",
        *ENROLLMENT_KEY,
        "term_number",
        "n_rows",
        "n_lines",
        "last_line_id",
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List student and term IDs referenced by enrollment lines but missing from their parent tables."""
    campus = CampusData(spark, source)
    return checks.orphans(
        campus.inputs.table("enrollments"),
        campus.inputs.table("students"),
        campus.calendar,
    )


def row_check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List lines with invalid values, missing fields, or a label that is inconsistent with their flags."""
    failures_df = checks.row_failures(Inputs(spark, source).table("enrollments"))
    return failures_df.select("line_id", "check_name", *ENROLLMENT_KEY).distinct()


def label_adjacency_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List lines whose label is inconsistent with the presence or absence of a next-term enrollment."""
    campus = CampusData(spark, source)
    violations_df = checks.contradicted_labels(
        campus.inputs.table("enrollments"), campus.calendar
    )
    fault_expr = f"if({LABEL} = 1, 'no_next_row', 'unexpected_next_row') AS fault"
    return violations_df.selectExpr(
        "line_id", *ENROLLMENT_KEY, "term_order", LABEL, fault_expr
    ).distinct()


def calendar_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Extend the calendar by a year and count source lines and students per term, to detect missing files."""
    campus = CampusData(spark, source)
    terms = [(*term, False) for term in campus.calendar.terms]
    terms += [(*term, True) for term in campus.calendar.upcoming(len(SEASONS))]
    extended_calendar_df = create_local_df(
        spark, terms, f"{to_ddl(TERM_FIELDS)}, is_added boolean"
    )
    enrollments_df = campus.inputs.table("enrollments").filter(
        is_in("term_id", [term_id for term_id, *_ in terms])
    )
    repartitioned_df = repartition_by_key(
        enrollments_df, [*ENROLLMENT_KEY, "line_id"], campus.tasks
    )
    # Duplicates of a line share a student ID, so distinct lines can be counted per student and then summed.
    student_counts_df = repartitioned_df.groupBy("term_id", "student_id").agg(
        *aliased_columns(n="count(DISTINCT line_id)")
    )
    term_counts_df = student_counts_df.groupBy("term_id").agg(
        *aliased_columns(n_lines="sum(n)", n_students="count(student_id)")
    )
    return join_aggregates(extended_calendar_df, term_counts_df, "term_id").fillna(
        0, ["n_lines", "n_students"]
    )


def approx_distinct_students(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate headcounts per term, per year and overall, using one theta sketch per term to avoid shuffling rows."""
    campus = CampusData(spark, source)
    enrollments_df = campus.inputs.table("enrollments").filter(
        f"student_id IS NOT NULL AND {campus.calendar.contains('term_id')}"
    )
    term_sketches_df = enrollments_df.groupBy("term_id").agg(
        *aliased_columns(
            n_rows="count(*)",
            sketch=f"theta_sketch_agg(xxhash64(student_id), {HEADCOUNT_SKETCH_BITS})",
        )
    )
    periods_expr = stack(
        [("'term'", "term_id"), ("'year'", "left(term_id, 4)"), ("'all'", "'all'")],
        ["grain", "period_name"],
    )
    headcount_expr = (
        f"theta_sketch_estimate(theta_union_agg(sketch, {HEADCOUNT_SKETCH_BITS}))"
    )
    return (
        term_sketches_df.selectExpr(periods_expr, "n_rows", "sketch")
        .groupBy("grain", "period_name")
        .agg(*aliased_columns(n_rows="sum(n_rows)", n_students=headcount_expr))
    )
