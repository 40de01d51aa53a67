"""Spark session and sample data fixtures. ``TEST_DATA_DIR`` is the directory containing ``sf0.001`` and ``sf0.01``."""

import os
from pathlib import Path
from random import Random

import pytest

from termwise.schema import TABLES
from termwise.session import build_session
from tests.support.awkward import edge_case_rows
from tests.support.rows import write_input_tables, make_enrollment, read_rows, student

INPUT_TABLES = [name for name in TABLES if name != "features"]
INCREMENTAL_TABLES = (
    "students",
    "enrollments",
    "correction_lines",
    "score_requests",
    "prediction_log",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a time zone far from UTC, to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_sample(small_sample, tmp_path_factory) -> str:
    """The small sample plus malformed and edge-case rows, shuffled and split into two files per table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    edge_cases = edge_case_rows(
        max(row["model_version"] for row in read_rows(small_sample, "model_versions"))
    )
    for name in INPUT_TABLES:
        rows = read_rows(small_sample, name) + edge_cases.get(name, [])
        Random(name).shuffle(rows)
        write_input_tables(data_dir, **{name: rows[::2]})
        write_input_tables(data_dir, **{name: rows[1::2]})
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_sample(small_sample, tmp_path_factory) -> str:
    """The small sample's calendar, model and scenario tables, with all incremental tables empty."""
    tables = {
        name: [] if name in INCREMENTAL_TABLES else read_rows(small_sample, name)
        for name in INPUT_TABLES
    }
    return write_input_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def tied_sample(small_sample, tmp_path_factory) -> str:
    """Synthetic data with tied scores: the serving model's weights are 0, one calibration is flat and one inverted."""
    tables = {
        name: read_rows(small_sample, name)
        for name in INPUT_TABLES
        if name not in INCREMENTAL_TABLES
    }
    versions = sorted(tables["model_versions"], key=lambda row: row["model_version"])
    for row, slope in zip(versions, [0.0, 2.0]):
        row["calibration_a"] = slope
    for row in tables["model_weights"]:
        if row["model_version"] == versions[-1]["model_version"]:
            row["weight"] = 0.0
    gpas = {"A": 1.0, "B": 2.0, "C": 2.0}
    enrollments = [
        make_enrollment(
            student_id,
            term_order,
            term_gpa=gpa,
            persisted_next_term=int(term_order > 14 or student_id != "A"),
        )
        for student_id, gpa in gpas.items()
        for term_order in (1, 13, 15, 20)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("tied"),
        **tables,
        students=list(map(student, gpas)),
        enrollments=enrollments
    )
