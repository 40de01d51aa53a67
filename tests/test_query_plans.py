"""Scalability checks on the jobs' physical plans and partitioning."""

import re

import pytest

from termwise.jobs import JOBS
from termwise.operators import payloads
from termwise.operators.constraints import latest_enrollments
from tests.support.rows import CALENDAR, make_enrollment, make_df


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that runs a job and returns its executed plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")

    def run_job(job_name, source):
        result_df = JOBS[job_name](session, source)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_job


def find_table_scans(plan, table):
    return re.findall(rf"FileScan parquet .*/{table}\b.*", plan)


def test_score_cohort_uses_three_shuffles_one_window_and_no_python_udfs(
    final_plan, small_sample
):
    plan = final_plan("score_cohort", small_sample)
    assert (plan.count("Exchange hashpartitioning"), plan.count("Window [")) == (3, 1)
    assert not re.search("Broadcast|Python|SinglePartition", plan)
    (enrollments_scan,), (students_scan,) = find_table_scans(
        plan, "enrollments"
    ), find_table_scans(plan, "students")
    assert (
        "GreaterThan(term_number,0)" in enrollments_scan
        and "received_at" not in enrollments_scan
    )
    assert "In(entry_type" in students_scan


@pytest.mark.parametrize("name", ["risk_thresholds", "ks_train_test"])
def test_exact_ranks_score_once_and_partition_windows_by_value_range(
    final_plan, small_sample, name
):
    plan = final_plan(name, small_sample)
    assert not find_table_scans(plan, "enrollments")
    assert all(
        "value_range" in window
        for window in re.findall(r"windowspecdefinition\(.*?specifiedwindowframe", plan)
    )


def test_tree_udf_and_json_parsing_are_evaluated_once(final_plan, small_sample):
    assert (
        final_plan("score_saved_ensemble", small_sample).count("ArrowEvalPython") == 1
    )
    assert final_plan("record_validation", small_sample).count("parseJson") == 1


def test_latest_enrollments_partially_aggregates_before_shuffle(spark, capsys):
    latest_enrollments(
        make_df(
            spark, "enrollments", [make_enrollment("A", 1), make_enrollment("A", 1)]
        ),
        CALENDAR,
    ).explain()
    _, map_side_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning(student_id"
    )
    assert "HashAggregate" in map_side_plan and "partial_max_by" in map_side_plan


@pytest.mark.parametrize(
    "name", ["drift_report", "flag_drift_report", "monitoring_report", "log_recent"]
)
def test_recent_payload_scan_pushes_down_id_filter(
    spark, small_sample, monkeypatch, capsys, name
):
    def explain_and_abort(log_df):
        original_expand_payloads(log_df).explain("formatted")
        raise InterruptedError

    original_expand_payloads = payloads.expand_payloads
    monkeypatch.setattr(payloads, "expand_payloads", explain_and_abort)
    with pytest.raises(InterruptedError):
        JOBS[name](spark, small_sample)
    plan = capsys.readouterr().out
    assert (
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(id,", plan)
        and "rangepartitioning" not in plan
    )
