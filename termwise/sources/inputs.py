"""Resolve a job's input tables and read them in batch or streaming mode with their declared schemas."""

import os
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwise.errors import MissingInputError
from termwise.schema import TABLES, to_ddl
from termwise.session import run_in_parallel
from termwise.sources import csv_files, files
from termwise.sources.database import Database
from termwise.sources.warehouse import Table, Warehouse

Source = str | os.PathLike | Sequence[str | os.PathLike]


@dataclass(frozen=True)
class _TableSource:
    """Base class for reading a table from a location in a specific storage format."""

    spark: SparkSession
    place: str
    name: str

    suffix = ""

    @property
    def path(self) -> str:
        return f"{self.place}/{self.name}{self.suffix}"

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        raise NotImplementedError

    def refuse_without(self, columns: Collection[str], source_label: str) -> None:
        if missing := [name for name in TABLES[self.name] if name not in columns]:
            raise MissingInputError(
                f"{source_label} lacks the columns {', '.join(missing)}."
            )

    def files_to_follow(self) -> str:
        raise MissingInputError(
            f"{self.name} cannot be followed: streams read Parquet files or an appended table."
        )

    def signature(self) -> str:
        return f"{self.path}:{files.get_path_signature(self.spark, self.path)}"


class _ParquetSource(_TableSource):
    suffix = ".parquet"

    def read(self) -> DataFrame:
        """Read with the declared schema and check for missing columns, which Spark would fill with nulls.

        Checking one footer is usually enough and avoids a Spark job, but footers do not list partition columns.
        """
        df = self.spark.read.schema(to_ddl(TABLES[self.name])).parquet(self.path)
        if not files.first_file_has_columns(df, TABLES[self.name]):
            self.refuse_without(self.spark.read.parquet(self.path).columns, self.path)
        return df

    def files_to_follow(self) -> str:
        # The streaming file source only accepts a single file as a glob, so wrap the name in braces.
        return f"{self.place}/{{{self.name}{self.suffix}}}"


class _CsvSource(_TableSource):
    suffix = ".csv"

    def read(self) -> DataFrame:
        return csv_files.read_table(self.spark, self.path, TABLES[self.name])


class _WarehouseSource(_TableSource):
    def exists(self) -> bool:
        return Table(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        df = Table(self.spark, self.path).read()
        self.refuse_without(df.columns, self.path)
        return df.selectExpr(*TABLES[self.name])

    def files_to_follow(self) -> str:
        appends_dir = f"{self.path}/appends"
        return (
            f"{appends_dir}/*"
            if files.exists(self.spark, appends_dir)
            else super().files_to_follow()
        )

    def signature(self) -> str:
        table = Table(self.spark, self.path)
        return f"{table.folders()[-1]}@{table.edition()}"


class _JdbcSource(_TableSource):
    def exists(self) -> bool:
        return Database(self.spark, self.place).has(self.name)

    def read(self) -> DataFrame:
        """Read over JDBC. With one row per key and no delivery history, ``line_id`` can default to a row hash."""
        df = Database(self.spark, self.place).read(self.name)
        column_exprs = {"line_id": "xxhash64(*)", "received_at": "current_timestamp()"}
        column_exprs |= {column.lower(): f"`{column}`" for column in df.columns}
        self.refuse_without(column_exprs, f"The database table {self.name}")
        return df.selectExpr(
            *(
                f"cast({column_exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in TABLES[self.name].items()
            )
        )

    def signature(self) -> str:
        """Return a new signature on every call, since the database does not report when a table changed."""
        return uuid.uuid4().hex


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


class Inputs:
    """Input tables in one or more locations. Each table is read from the first location that contains it.

    A location is a directory or a JDBC URL. In a directory, a table is ``<name>.parquet`` or ``<name>.csv`` (a single
    file or a directory of files), or a warehouse table.
    """

    def __init__(self, spark: SparkSession, places: Source):
        self.spark = spark
        locations = [places] if isinstance(places, (str, os.PathLike)) else places
        self._places = [str(location).rstrip("/") for location in locations]
        self._opened: dict[str, DataFrame] = {}

    def __str__(self) -> str:
        """List the locations, redacting JDBC URLs because they may contain a password."""
        return ", ".join(
            "the database" if _is_jdbc_url(location) else location
            for location in self._places
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in any location."""
        return self._find(name) is not None

    def is_stored(self, name: str) -> bool:
        """Return whether the table comes from a warehouse, where the load rules have already been applied."""
        return isinstance(self._find(name), _WarehouseSource)

    def require(self, *names: str) -> None:
        """Validate the tables, raising ``MissingInputError`` listing any missing tables or columns."""
        if missing := [name for name in names if not self.has(name)]:
            raise MissingInputError(f"No table {', '.join(missing)} in {self}.")

        def get_read_error(name: str) -> str | None:
            try:
                self.delivered(name)
            except MissingInputError as error:
                return str(error)
            return None

        if errors := list(
            filter(
                None,
                run_in_parallel(
                    self.spark, [partial(get_read_error, name) for name in names]
                ),
            )
        ):
            raise MissingInputError(" ".join(errors))

    def table(self, name: str) -> DataFrame:
        """Read a table as of its first access. Raise an error listing all missing columns, if there are any."""
        return self.delivered(name).drop(csv_files.CORRUPT_RECORD_COLUMN)

    def delivered(self, name: str) -> DataFrame:
        """Like :meth:`table`, but keep the corrupt record column with the raw text of malformed CSV lines."""
        if name not in self._opened:
            self._opened[name] = self._locate(name).read()
        return self._opened[name]

    def warehouses(self) -> list[Warehouse]:
        """Return a warehouse for each input directory, in order, to access job outputs beyond the declared tables."""
        return [
            Warehouse(self.spark, location)
            for location in self._places
            if not _is_jdbc_url(location)
        ]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table, or the appends to a warehouse table, as a file stream."""
        self.require(name)
        reader = self.spark.readStream.schema(to_ddl(TABLES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self._locate(name).files_to_follow())

    def signature(self, *names: str) -> list[str]:
        """Return a signature for each table that changes whenever the table does."""
        return [self._locate(name).signature() for name in names]

    def _locate(self, name: str) -> _TableSource:
        if source := self._find(name):
            return source
        raise MissingInputError(f"No table {name} in {self}.")

    def _find(self, name: str) -> _TableSource | None:
        candidates = (
            source_cls(self.spark, location, name)
            for location in self._places
            for source_cls in (
                [_JdbcSource]
                if _is_jdbc_url(location)
                else [_ParquetSource, _CsvSource, _WarehouseSource]
            )
        )
        return next((candidate for candidate in candidates if candidate.exists()), None)
