"""Read correction files and merge them into the stored enrollments."""

from pyspark.sql import DataFrame, SparkSession

from termwise.errors import MissingInputError
from termwise.operators.constraints import load_enrollments, rejected_enrollments
from termwise.operators.corrections import parse_lines, pending_changes
from termwise.operators.keys import build_bloom_filter, estimate_num_partitions
from termwise.plans.campus import CampusData
from termwise.plans.loading.extract import store_loaded, stored_enrollments
from termwise.schema import ENROLLMENT_FIELDS, ENROLLMENT_KEY, EXTRACT_TABLES, TABLES
from termwise.session import run_in_parallel, materialized
from termwise.sources import csv_files, files
from termwise.sources.inputs import Inputs, Source
from termwise.sources.warehouse import Warehouse

_RAW_LINE_COLUMNS = tuple(TABLES["correction_lines"])


def read_corrections(
    inputs: Inputs, warehouse: Warehouse, csv_folder: str | None
) -> DataFrame:
    """Read and parse corrections from the ``correction_lines`` table or the ``*.csv`` files in ``csv_folder``.

    Files are identified by path, size and modification time. New files are ordered after those already recorded in the
    warehouse, then by name.
    """
    if csv_folder is None:
        return materialized(parse_lines(inputs.table("correction_lines")))
    pattern = f"{csv_folder}/*.csv"
    if not files.get_last_matching_name(inputs.spark, pattern):
        raise MissingInputError(f"No CSV files in {csv_folder}.")
    return materialized(
        parse_lines(
            csv_files.read_lines(
                inputs.spark, pattern, warehouse.table("correction_files")
            )
        )
    )


def ingest_correction_csv(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Parse raw correction lines into typed rows and quarantine malformed lines.

    New well-formed rows are appended to ``corrections``, and new malformed lines, with their raw text, to
    ``quarantine/malformed_corrections``. Value ranges and referential integrity are checked only at merge time.
    """
    store = Warehouse(spark, warehouse)
    parsed_df = read_corrections(Inputs(spark, source), store, csv_folder)

    def append_new_rows(table_name: str, df: DataFrame) -> None:
        table = store.table(table_name)
        table.append(
            df.join(table.read(), "line_id", "left_anti") if table.exists() else df
        )

    run_in_parallel(
        spark,
        [
            lambda: append_new_rows(
                "corrections",
                parsed_df.filter("NOT is_malformed").drop("line_text", "is_malformed"),
            ),
            lambda: append_new_rows(
                "quarantine/malformed_corrections",
                parsed_df.filter("is_malformed").select(*_RAW_LINE_COLUMNS),
            ),
        ],
    )
    return parsed_df.selectExpr(
        "line_id", "file_name", "is_malformed", *ENROLLMENT_FIELDS
    )


def ensure_loaded(campus: CampusData, warehouse: Warehouse) -> CampusData:
    """Return a ``CampusData`` backed by the warehouse, loading the extract tables first if any are missing."""
    if not all(warehouse.table(name).exists() for name in EXTRACT_TABLES):
        campus.inputs.require(*EXTRACT_TABLES)
        store_loaded(campus, warehouse)
    return CampusData(campus.spark, warehouse.root)


def apply_corrections(
    parsed_df: DataFrame, stored_campus: CampusData, warehouse: Warehouse
) -> None:
    """Upsert the valid lines into the stored enrollments, and the others into ``quarantine/corrections``."""
    students_df = stored_campus.students
    calendar = stored_campus.calendar
    table = stored_enrollments(warehouse, precedence=None)
    well_formed_df = parsed_df.filter("NOT is_malformed")

    def upsert_valid_rows() -> None:
        corrections_df = well_formed_df.selectExpr(*TABLES["enrollments"])
        valid_df = materialized(
            load_enrollments(
                corrections_df,
                students_df,
                calendar,
                estimate_num_partitions(corrections_df),
            )
        )
        table.upsert(
            pending_changes(
                valid_df,
                table.read_around(
                    valid_df, build_bloom_filter(valid_df.select(*ENROLLMENT_KEY))
                ),
            )
        )

    def quarantine_rejected_rows() -> None:
        invalid_df = rejected_enrollments(well_formed_df, students_df, calendar).select(
            *_RAW_LINE_COLUMNS, "is_malformed", "broken_columns"
        )
        malformed_df = parsed_df.filter("is_malformed").select(
            *_RAW_LINE_COLUMNS, "is_malformed"
        )
        rejected_df = invalid_df.unionByName(malformed_df, allowMissingColumns=True)
        warehouse.table("quarantine/corrections", ["line_id"]).upsert(rejected_df)

    run_in_parallel(warehouse.spark, [upsert_valid_rows, quarantine_rejected_rows])


def merge_corrections(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert corrections into the stored enrollments, and return the merged table with each row's ``origin``.

    The latest valid correction for each key replaces the entire row. Only changed rows are written, and the merge is
    idempotent.
    """
    campus = CampusData(spark, source)
    store = Warehouse(spark, warehouse)
    parsed_df, stored_campus = run_in_parallel(
        spark,
        [
            lambda: read_corrections(campus.inputs, store, csv_folder),
            lambda: ensure_loaded(campus, store),
        ],
    )
    apply_corrections(parsed_df, stored_campus, store)
    return stored_enrollments(store).read().selectExpr(*ENROLLMENT_FIELDS, "origin")
