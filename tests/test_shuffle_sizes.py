"""Tests that sorts and aggregations use more partitions as enrollments grow, without changing the results."""

import re
from collections import Counter

import pytest

from termwise import plain_sql
from termwise.jobs import JOBS
from termwise.operators import keys
from termwise.plans.campus import CampusData
from termwise.plans.refresh import current_term
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import (
    TERMS,
    make_correction,
    to_csv_line,
    write_input_tables,
    make_enrollment,
    student,
    values,
)


@pytest.fixture
def sized_shuffles(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a job with a target of five rows per task.

    It checks the output against the reference query and returns the partition keys of shuffles sized for that target.
    """
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 5)
    student_ids = [f"S{i}" for i in range(spark.sparkContext.defaultParallelism + 3)]
    enrollments = [
        make_enrollment(
            student_id,
            term_order,
            term_number=term_number,
            term_gpa=term_order / 2,
            persisted_next_term=1,
        )
        for student_id in student_ids
        for term_order, term_number in [(1, 1), (2, 4), (3, 2), (3, 2)]
    ]
    source = write_input_tables(
        tmp_path,
        terms=TERMS,
        students=list(map(student, student_ids[1:])),
        enrollments=enrollments + enrollments[::4],
    )

    def run_job(job_name):
        result_df = JOBS[job_name](spark, source)
        assert_same_rows(result_df, run_reference_query(job_name, source))
        result_df.explain()
        plan = re.sub(
            r"#\d+L?", "", capsys.readouterr().out.split("== Initial Plan ==")[0]
        )
        return sorted(
            re.findall(
                rf"hashpartitioning\((.*), {len(student_ids)}\), REPARTITION_BY_NUM",
                plan,
            )
        )

    return run_job


def test_duplicate_keys_bounds_partition_size(sized_shuffles):
    assert sized_shuffles("duplicate_keys") == [
        "student_id, term_id, line_id",
        "student_id, term_number, line_id",
    ]


def test_calendar_coverage_bounds_partition_size(sized_shuffles):
    assert sized_shuffles("calendar_coverage") == ["student_id, term_id, line_id"]


def count_shuffled_rows(plan):
    """Count the shuffle records written by an executed plan, grouped by shuffle origin."""
    counts = sum(
        (
            count_shuffled_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        ),
        Counter(),
    )
    if plan.nodeName() == "Exchange":
        counts[plan.shuffleOrigin().toString()] += (
            plan.metrics().apply("shuffleRecordsWritten").value()
        )
    return counts


@pytest.mark.parametrize(
    ("job", "rows_per_student"),
    [
        (JOBS["missing_next_term_number"], 1),
        (lambda spark, source: CampusData(spark, source).enrollments, 2),
    ],
    ids=["audit", "load"],
)
def test_enrollment_deduplication_bounds_partition_size(
    spark, tmp_path, monkeypatch, job, rows_per_student
):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    student_ids = [
        f"S{i}" for i in range(200 * (spark.sparkContext.defaultParallelism + 1))
    ]
    duplicate_ids = ["S0"] * len(student_ids)
    enrollments = [
        make_enrollment(student_id, term_order, persisted_next_term=1)
        for student_id in student_ids + duplicate_ids
        for term_order in (1, 2)
    ]
    result_df = job(
        session,
        write_input_tables(
            tmp_path,
            terms=TERMS,
            students=list(map(student, student_ids)),
            enrollments=enrollments,
        ),
    )
    assert Counter(row.student_id for row in result_df.collect()) == dict.fromkeys(
        student_ids, rows_per_student
    )
    shuffled_rows = count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
    assert shuffled_rows["ENSURE_REQUIREMENTS"] < len(student_ids) / 10
    # Per student, two enrollment rows are shuffled once and the student row twice. Duplicates are not shuffled.
    assert shuffled_rows["REPARTITION_BY_NUM"] == 4 * len(student_ids)


@pytest.fixture
def one_regrade(tmp_path):
    """Write an extract with 200 students in the latest term and a correction for only the first student."""
    student_ids = [f"S{i}" for i in range(200)]
    term_order = len(TERMS)
    return write_input_tables(
        tmp_path / "extract",
        terms=TERMS,
        students=list(map(student, student_ids)),
        enrollments=[
            make_enrollment(student_id, term_order, term_number=1)
            for student_id in student_ids
        ],
        correction_lines=[
            make_correction(
                to_csv_line(
                    make_enrollment("S0", term_order, term_number=1, term_gpa=0.5)
                )
            )
        ],
    )


def test_undersized_bloom_filter_has_no_false_negatives_or_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(keys, "SIEVE_WORDS", 8)
    filtered_df = keys.build_bloom_filter(spark.range(0, 1_000, 10))(spark.range(1_000))
    assert set(range(0, 1_000, 10)) < set(values(filtered_df, "id")) < set(range(1_000))
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_pre_correction_scores_are_computed_only_for_corrected_current_students(
    spark, one_regrade, small_sample, tmp_path, monkeypatch
):
    original_build_features = current_term.build_features
    rebuilt_ids = []

    def spy_build_features(histories_df, *args):
        rebuilt_ids.extend(values(histories_df, "student_id"))
        return original_build_features(histories_df, *args)

    corrections = [
        make_correction(to_csv_line(make_enrollment("left", 1, term_gpa=1.0)))
    ]
    former_student_tables = {
        "students": [student("left")],
        "enrollments": [make_enrollment("left", 1)],
        "correction_lines": corrections,
    }
    write_input_tables(tmp_path / "extract", **former_student_tables)
    monkeypatch.setattr(current_term, "build_features", spy_build_features)
    assert (
        current_term.score_current_term(spark, [one_regrade, small_sample]).count()
        == 200
    )
    assert rebuilt_ids == ["S0"]


@pytest.mark.parametrize("name", ["validate_tables", "score_current_term"])
def test_large_table_code_path_returns_same_rows_on_edge_cases(
    spark, awkward_sample, monkeypatch, name
):
    has_sql = name in plain_sql.names()
    expected = (
        run_reference_query(name, awkward_sample)
        if has_sql
        else JOBS[name](spark, awkward_sample).toArrow()
    )
    n_rows = spark.read.parquet(f"{awkward_sample}/enrollments.parquet").count()
    monkeypatch.setattr(
        keys, "ROWS_PER_TASK", n_rows // (spark.sparkContext.defaultParallelism + 1)
    )
    assert_same_rows(JOBS[name](spark, awkward_sample), expected)
