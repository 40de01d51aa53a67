"""Tests for loading extracts and corrections."""

import csv
import uuid

import pytest

from termwise.errors import QualityGateError
from termwise.plans.loading.corrections import ingest_correction_csv, merge_corrections
from termwise.plans.quality.delivery import validate_tables
from termwise.schema import ENROLLMENT_FIELDS
from termwise.session import setting
from termwise.sources.calendar import Calendar
from termwise.sources.warehouse import Table, Warehouse
from tests.support.rows import (
    CALENDAR,
    TERMS,
    make_correction,
    to_csv_line,
    write_input_tables,
    make_enrollment,
    make_df,
    student,
    values,
)


def write_csv(path, fields, rows):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, sorted(fields), extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture
def extract(tmp_path):
    enrollments = [
        make_enrollment("A", 1, persisted_next_term=1),
        make_enrollment("A", 2),
        make_enrollment("B", 1),
    ]
    return write_input_tables(
        tmp_path / "extract",
        terms=TERMS,
        students=[student("A"), student("B")],
        enrollments=enrollments,
    )


def test_upcoming_terms_cross_year_boundary():
    assert CALENDAR.upcoming(3) == [
        ("2026SU", 21, "Summer term 2026"),
        ("2026FA", 22, "Fall term 2026"),
        ("2027SP", 23, "Spring term 2027"),
    ]


def test_calendar_rejects_duplicate_term_order(spark):
    with pytest.raises(QualityGateError):
        Calendar.of(make_df(spark, "terms", [*TERMS, TERMS[0] | {"term_id": "2030FA"}]))


def test_validation_report_lists_all_checks_with_at_most_five_examples(spark, tmp_path):
    enrollments = [
        make_enrollment("A", term_order, term_gpa=4.5) for term_order in range(1, 15, 2)
    ]
    validate_tables(
        spark,
        write_input_tables(
            tmp_path, terms=TERMS, students=[student("A")], enrollments=enrollments
        ),
        str(tmp_path),
    )
    report = Warehouse(spark, str(tmp_path)).document("reports/validation").read()
    (failed_check,) = [check for check in report["checks"] if not check["passed"]]
    assert (report["passed"], len(report["checks"])) == (False, 11)
    assert (failed_check["check_name"], failed_check["failing_rows"]) == (
        "invalid_gpa_range",
        7,
    )
    assert [example["line_id"] for example in failed_check["examples"]] == [
        row["line_id"] for row in enrollments[:5]
    ]
    assert {example["term_gpa"] for example in failed_check["examples"]} == {4.5}


def test_correction_files_are_ingested_once_in_arrival_order(spark, tmp_path):
    def write_correction_file(filename, *gpas):
        lines = [
            ",".join(ENROLLMENT_FIELDS),
            *(to_csv_line(make_enrollment("A", 1, term_gpa=gpa)) for gpa in gpas),
        ]
        (tmp_path / filename).write_text("\r\n".join(lines))

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_correction_file("week 2+.csv", 1.0, "pending", 2.0)
    ingest_correction_csv(spark, [], warehouse.root, csv_folder=str(tmp_path))
    write_correction_file("a late file.csv", 3.0)
    ingest_correction_csv(spark, [], warehouse.root, csv_folder=str(tmp_path))
    assert [
        gpa
        for _, gpa in values(
            warehouse.table("corrections").read(), "line_id", "term_gpa"
        )
    ] == [1.0, 2.0, 3.0]
    (malformed_line,) = values(
        warehouse.table("quarantine/malformed_corrections").read(), "line_text"
    )
    assert "pending" in malformed_line


def test_line_ids_are_independent_of_input_split_size(spark, tmp_path):
    (tmp_path / "fixes.csv").write_text(
        "\n".join(to_csv_line(make_enrollment(f"S{i}", 1)) for i in range(300))
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for split_bytes in (1_500, 1 << 20):
        with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            ingest_correction_csv(spark, [], warehouse.root, csv_folder=str(tmp_path))
    stored_rows = values(warehouse.table("corrections").read(), "line_id", "student_id")
    assert stored_rows == [((1 << 40) + i + 1, f"S{i}") for i in range(300)]


def test_new_correction_file_with_reused_name_is_applied(spark, extract, tmp_path):
    for day, gpa in [("tue", 1.0), ("fri", 2.0)]:
        (tmp_path / day).mkdir()
        (tmp_path / day / "fixes.csv").write_text(
            to_csv_line(make_enrollment("B", 1, term_gpa=gpa))
        )
        merged_df = merge_corrections(
            spark, extract, str(tmp_path / "warehouse"), csv_folder=str(tmp_path / day)
        )
        assert values(merged_df.filter("student_id = 'B'"), "term_gpa") == [gpa]


def test_merge_corrections_is_independent_of_order_and_batching(
    spark, extract, tmp_path
):
    def make_corrections(gpa):
        return [
            make_correction(to_csv_line(make_enrollment("A", term_order, term_gpa=gpa)))
            for term_order in (1, 3)
        ]

    earlier = make_corrections(1.0)
    later = [
        *make_corrections(2.0),
        make_correction("cut,line"),
        make_correction(to_csv_line(make_enrollment("NOBODY", 1))),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for batch_name, corrections in [("first", later), ("second", earlier + later)]:
        merged_df = merge_corrections(
            spark,
            [
                extract,
                write_input_tables(tmp_path / batch_name, correction_lines=corrections),
            ],
            warehouse.root,
        )
        assert values(merged_df, "student_id", "term_number", "term_gpa", "origin") == [
            ("A", 1, 2.0, "updated"),
            ("A", 2, 3.0, "kept"),
            ("A", 3, 2.0, "inserted"),
            ("B", 1, 3.0, "kept"),
        ]
    assert values(
        warehouse.table("quarantine/corrections").read(),
        "is_malformed",
        "broken_columns",
    ) == [
        (False, ["student_id"]),
        (True, None),
    ]
