"""Tests for the refresh pipelines and the CLI."""

import inspect

import pytest

from termwise import cli
from termwise.plans.quality.delivery import validate_tables
from termwise.plans.refresh.dashboard import DESCRIPTIVE_DATASETS, dashboard_refresh
from termwise.streaming.enrollments import stream_enrollment_upsert
from tests.support.rows import (
    TERMS,
    write_input_tables,
    make_enrollment,
    student,
    values,
)


def test_dashboard_refresh_writes_descriptive_datasets_without_model(spark, tmp_path):
    source = write_input_tables(
        tmp_path / "extract",
        terms=TERMS,
        students=[student("A")],
        enrollments=[make_enrollment("A", 1)],
    )
    row_counts_df = dashboard_refresh(spark, source, str(tmp_path))
    assert values(row_counts_df.filter("n_rows > 0"), *row_counts_df.columns) == [
        ("bottleneck_report", 4, None),
        ("overview_kpis", 1, None),
    ]
    assert {path.name for path in (tmp_path / "dashboard").iterdir()} == set(
        DESCRIPTIVE_DATASETS
    )


@pytest.fixture
def run(spark, monkeypatch, capsys, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    return lambda *args: (
        cli.main([*map(str, args), *warehouse_args]),
        capsys.readouterr(),
    )


def test_validation_exits_nonzero_only_when_check_fails(run, tmp_path):
    source = write_input_tables(
        tmp_path,
        terms=TERMS,
        students=[student("A")],
        enrollments=[make_enrollment("A", 1)],
    )
    assert run("validate_tables", "--source", source)[0] == 0
    write_input_tables(tmp_path, enrollments=[make_enrollment("NOBODY", 1)])
    exit_code, captured = run("validate_tables", "--source", source)
    assert (exit_code, "1 of 11 checks failed" in captured.err) == (1, True)
    assert (
        "FAILED  orphaned_enrollment_student" in captured.out
        and "NOBODY" in captured.out
    )
