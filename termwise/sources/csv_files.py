"""CSV ingestion: full table extracts with a header, and directories of correction files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from termwise.errors import MissingInputError
from termwise.functions.expressions import array_literal, literal, aliased_columns
from termwise.functions.text import parse_csv_fields
from termwise.operators.keys import lookup_join
from termwise.session import materialized
from termwise.sources.warehouse import Table

CORRUPT_RECORD_COLUMN = "damaged_text"

# Number of low bits in line_id that hold the line number. The high bits hold the file number.
_POSITION_BITS = 40

# Composite key used to recognize previously ingested files.
_FILE_KEY = ["file_path", "file_size", "received_at"]

_INGESTION_COLUMNS = {"line_id": "position", "received_at": "changed_at"}


def read_table(spark: SparkSession, path: str, fields: Mapping[str, str]) -> DataFrame:
    """Read a CSV with a header and cast it to the schema. Columns are matched by name, and 1.0 is a valid int.

    A line with the wrong field count, an unclosed quote or an unparseable value is corrupt. All its fields are set to
    null, so it fails validation, and the raw line is preserved in :data:`CORRUPT_RECORD_COLUMN`.

    If absent, ``line_id`` and ``received_at`` default to the line's position and the file's modification time.
    Positions are only ordered within a file, so a multi-file table with duplicate keys must supply its own ids.
    """
    header = spark.read.csv(path, header=True, escape='"').columns
    if missing := [
        name for name in fields if name not in header and name not in _INGESTION_COLUMNS
    ]:
        raise MissingInputError(f"{path} lacks the columns {', '.join(missing)}.")
    raw_exprs = {
        name: f"cells[{header.index(name)}]" for name in fields if name in header
    }
    cast_exprs = {
        name: _cast_expr(expr, fields[name]) for name, expr in raw_exprs.items()
    }
    cast_failed = " OR ".join(
        f"({expr} IS NOT NULL AND {cast_exprs[name]} IS NULL)"
        for name, expr in raw_exprs.items()
    )
    column_order_error = literal(
        f"The files of {path} do not have their columns in the same order."
    )
    is_data_row = f"""CASE WHEN array({", ".join(raw_exprs.values())}) = {array_literal(raw_exprs)} THEN false
        WHEN array_size(array_except({array_literal(raw_exprs)}, cells)) = 0 THEN raise_error({column_order_error}) ELSE true END"""
    # explode() blocks predicate pushdown, which would otherwise repeat the CSV parsing in each downstream filter.
    lines_df = (
        spark.read.text(path)
        .filter("value != ''")
        .selectExpr(
            "value",
            "_metadata.file_modification_time AS changed_at",
            f"explode(array({parse_csv_fields('value', ['string'] * len(header))})) AS cells",
        )
    )
    flagged_df = lines_df.filter(is_data_row).selectExpr(
        "*",
        "monotonically_increasing_id() AS position",
        f"cells IS NULL OR {cast_failed} AS is_damaged",
    )
    corrupt_defaults = {"line_id": "-1 - position", "received_at": "changed_at"}
    column_exprs = _INGESTION_COLUMNS | {
        name: f"if(is_damaged, {corrupt_defaults.get(name, 'NULL')}, {expr})"
        for name, expr in cast_exprs.items()
    }
    return flagged_df.selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in fields),
        f"if(is_damaged, value, NULL) AS {CORRUPT_RECORD_COLUMN}",
    )


def _cast_expr(expr: str, data_type: str) -> str:
    double_expr = f"try_cast({expr} AS double)"
    if data_type == "int":
        return f"if({double_expr} % 1 = 0, try_cast({double_expr} AS int), NULL)"
    return f"try_cast({expr} AS {data_type})"


def read_lines(spark: SparkSession, pattern: str, file_registry: Table) -> DataFrame:
    """Read text files as ``correction_lines`` rows.

    ``line_id`` combines the file number from ``file_registry`` with the line number, so it is deterministic regardless
    of how Spark splits the files. Lines are numbered within each split, then offset by the preceding splits' counts.
    """
    lines_df = materialized(
        spark.read.text(pattern, lineSep="\n").selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time AS received_at",
            "_metadata.file_block_start AS split_start",
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "monotonically_increasing_id() AS read_order",
            "value AS line_text",
        )
    )
    split_key = [*_FILE_KEY, "split_start"]
    splits_df = materialized(
        lines_df.groupBy(*split_key).agg(
            *aliased_columns(n_lines="count(*)", last_read="max(read_order)")
        )
    )
    last_line_id_expr = f"sum(n_lines) OVER (PARTITION BY file_no ORDER BY split_start) + shiftleft(file_no, {_POSITION_BITS})"
    numbered_df = splits_df.join(
        _register_new_files(splits_df.select(*_FILE_KEY).distinct(), file_registry),
        _FILE_KEY,
    )
    offsets_df = numbered_df.selectExpr(
        *split_key, f"{last_line_id_expr} - last_read AS id_offset"
    )
    return lookup_join(lines_df, offsets_df, split_key).selectExpr(
        "read_order + id_offset AS line_id", "file_name", "received_at", "line_text"
    )


def _register_new_files(files_df: DataFrame, file_registry: Table) -> DataFrame:
    """Append new files to the registry, continuing its numbering in path order, and return the updated registry."""
    n_registered = 0
    if file_registry.exists():
        files_df = files_df.join(file_registry.read(), _FILE_KEY, "left_anti")
        n_registered = file_registry.read().count()
    file_registry.append(
        files_df.selectExpr(
            "*", f"{n_registered}L + row_number() OVER (ORDER BY file_path) AS file_no"
        )
    )
    return file_registry.read()
