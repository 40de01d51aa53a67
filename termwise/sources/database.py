"""JDBC source and sink for relational database tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from termwise.errors import TermwiseError
from termwise.session import create_local_df, materialized

NUM_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000

# Identifiers and codes are stored inline as VARCHAR. Other strings are free text and use the database's large text type.
_VARCHAR_LENGTHS = {
    "student_id": 1_000,
    "term_id": 100,
    "entry_term_id": 100,
    "entry_type": 100,
    "enrollment_intensity": 100,
    "risk_category": 100,
}

# Indexed column used to range-partition parallel reads of each growing table.
_PARTITION_COLUMNS = {
    "students": "student_id",
    "enrollments": "student_id",
    "features": "student_id",
    "correction_lines": "line_id",
    "score_requests": "request_id",
    "prediction_log": "id",
}

# SQLSTATE that Derby raises after successfully dropping a database.
_DERBY_DROPPED_SQLSTATE = "08006"


def _open_connection(spark: SparkSession, url: str):
    return spark._jvm.java.sql.DriverManager.getConnection(url)


def _sql_literal(value: str | int) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


class Database:
    """Reads and writes full tables over parallel JDBC connections. Credentials are part of the URL."""

    def __init__(
        self, spark: SparkSession, url: str, connections: int = NUM_CONNECTIONS
    ):
        self.spark = spark
        self.url = url
        self.connections = connections

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._in_catalog(
            name,
            lambda metadata, identifier: metadata.getTables(
                None, None, identifier, None
            ),
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace a table. Each column's SQL type depends on its name and declared type, never its values."""
        self._write(name, df, "overwrite")
        if key := _PARTITION_COLUMNS.get(name):
            self._execute(f'CREATE INDEX {name}_by_key ON {name} ("{key}")')

    def append_new(self, name: str, df: DataFrame) -> None:
        """Insert rows whose key is not already in the table, creating the table and its primary key if needed."""
        key = _PARTITION_COLUMNS[name]
        if not self.has(name):
            schema = StructType(
                [
                    StructField(field.name, field.dataType, field.name != key)
                    for field in df.schema
                ]
            )
            self._write(name, create_local_df(self.spark, [], schema), "errorifexists")
        if not self._in_catalog(
            name,
            lambda metadata, identifier: metadata.getPrimaryKeys(
                None, None, identifier
            ),
        ):
            self._execute(f'ALTER TABLE {name} ADD PRIMARY KEY ("{key}")')
        self._write(
            name,
            df.join(materialized(self.read(name).select(key)), key, "left_anti"),
            "append",
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, using evenly sized range partitions if it has a partition column.

        Predicate pushdown is disabled because a database may ignore case or trailing spaces when comparing strings.
        """
        options = {"fetchsize": str(JDBC_BATCH_SIZE), "pushDownPredicate": "false"}
        unpartitioned_df = self.spark.read.jdbc(self.url, name, properties=options)
        key = next(
            (
                f'"{column}"'
                for column in unpartitioned_df.columns
                if column.lower() == _PARTITION_COLUMNS.get(name)
            ),
            None,
        )
        if key is None or not (bounds := self._cuts(name, key)):
            return unpartitioned_df
        predicates = [
            f"{key} IS NULL",
            f"{key} < {bounds[0]}",
            *(f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)),
            f"{key} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=options
        )

    def _cuts(self, name: str, key: str) -> list[str]:
        """Return partition bounds at even row intervals, in the database's collation order so ranges never overlap."""
        (count,) = self._column(f"SELECT count({key}) FROM {name}")
        row_numbers = {
            count * i // self.connections + 1 for i in range(1, self.connections)
        }
        ordered_query = (
            f"SELECT {key} FROM {name} WHERE {key} IS NOT NULL ORDER BY {key}"
        )
        numbered_query = f"SELECT {key}, row_number() OVER () AS place FROM ({ordered_query}) ordered"
        bounds_query = f"SELECT {key} FROM ({numbered_query}) numbered WHERE place IN ({', '.join(map(str, [0, *row_numbers]))})"
        return list(map(_sql_literal, self._column(f"{bounds_query} ORDER BY {key}")))

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        options = {"batchsize": str(JDBC_BATCH_SIZE)}
        if varchar_columns := [
            f"{column} VARCHAR({size})"
            for column, size in _VARCHAR_LENGTHS.items()
            if column in df.columns
        ]:
            options["createTableColumnTypes"] = ", ".join(varchar_columns)
        partitioned_df = (
            df.repartition(self.connections, _PARTITION_COLUMNS[name])
            if name in _PARTITION_COLUMNS
            else df.coalesce(1)
        )
        partitioned_df.write.jdbc(self.url, name, mode, options)

    def _in_catalog(self, name: str, lookup: Callable) -> bool:
        """Return whether a metadata lookup has results, also trying the uppercase name to handle case folding."""
        with closing(_open_connection(self.spark, self.url)) as connection:
            return any(
                lookup(connection.getMetaData(), identifier).next()
                for identifier in (name, name.upper())
            )

    def _execute(self, statement: str) -> None:
        with closing(_open_connection(self.spark, self.url)) as connection:
            connection.createStatement().executeUpdate(statement)

    def _column(self, query: str) -> list:
        with closing(_open_connection(self.spark, self.url)) as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getObject(1) for _ in iter(result_set.next, False)]


@contextmanager
def connect(
    spark: SparkSession, url: str | None, connections: int = NUM_CONNECTIONS
) -> Iterator[Database]:
    """Yield the database at ``url`` or, if no URL is given, an in-memory Derby database that is dropped on exit.

    The in-memory database is embedded in the driver and opens no port, so it only works in local mode.
    """
    if url:
        yield Database(spark, url, connections)
        return
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise TermwiseError(
            "Executors cannot reach an in-memory database; pass the URL of one that they can."
        )
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    embedded_db = Database(
        spark, f"jdbc:derby:memory:termwise_{uuid.uuid4().hex}", connections
    )
    _open_connection(spark, f"{embedded_db.url};create=true").close()
    try:
        yield embedded_db
    finally:
        try:
            _open_connection(spark, f"{embedded_db.url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
