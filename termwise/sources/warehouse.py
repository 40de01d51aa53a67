"""Storage for job outputs: Parquet tables and JSON documents with atomic commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses the table. Here every write goes
to a new directory, and a small JSON commit file then lists the directories that make up the table. Nothing is modified
or deleted in place. Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termwise.errors import MissingInputError
from termwise.functions.expressions import literal
from termwise.operators.keys import KeyFilter, apply_changes, filter_new_or_superseding
from termwise.session import create_local_df, materialized, create_scratch_dir
from termwise.sources import files

# Upserts are merged on read until this many are pending, then compacted into the affected partitions.
MAX_PENDING_UPSERTS = 16

# Appends are compacted into one directory at this threshold, so a long-running stream does not slow down reads.
MAX_SEPARATE_APPENDS = 64


def id_range_partition_expr(column: str) -> str:
    """Return SQL that maps increasing IDs to at most 1,024 partitions, in ranges of about a million IDs."""
    return f"pmod(shiftright({column}, 20), 1024)"


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch. A batch replayed after a restart has the same identifier."""

    stream: str
    number: int


class VersionedDocument:
    """A JSON document stored as one numbered file per version. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def edition(self) -> int:
        """Return the current version number, or 0 if the document has never been written."""
        name = files.get_last_matching_name(self.spark, f"{self.path}/*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self) -> Any:
        """Return the current content, or None if the document does not exist."""
        version = self.edition()
        return (
            json.loads(files.read_text(self.spark, self._file(version)))
            if version
            else None
        )

    def write(self, content: Any) -> None:
        """Write ``content`` as a new version."""
        files.create_text_file(
            self.spark, self._file(self.edition() + 1), json.dumps(content, indent=2)
        )

    def _file(self, version: int) -> str:
        return f"{self.path}/{version:010d}.json"


def _prune_partition_dirs(
    folders: Sequence[str], partitions: Collection[str] | None
) -> list[str]:
    """Return the directories that may contain rows of the given partitions."""
    folder_partitions = (
        (folder, unquote(folder.partition("/part=")[2])) for folder in folders
    )
    return [
        folder
        for folder, value in folder_partitions
        if partitions is None or not value or value in partitions
    ]


class Table:
    """A versioned Parquet table.

    Upserts require a ``key``. When two rows share a key, the one with the higher ``precedence`` (a SQL expression)
    is kept; by default, the last write wins. ``part`` is a low-cardinality SQL expression over the key that partitions
    the table, so operations on some partitions neither read nor rewrite the others. ``notes`` are small metadata
    entries committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        precedence: str | None = None,
        part: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.precedence = precedence
        self._part = part and f"coalesce(nullif(string({part}), ''), 'none')"
        self._commits = VersionedDocument(spark, f"{path}/commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.edition() > 0

    def edition(self) -> int:
        """Return the table version, which is the number of commits."""
        return self._commits.edition()

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed so far."""
        return self._state()["notes"]

    def folders(self) -> list[str]:
        """List the table's Parquet directories, with pending upserts last."""
        state = self._state()
        return [
            f"{self.path}/{folder}" for folder in state["folders"] + state["upserts"]
        ]

    def superseded_folders(self) -> list[str]:
        """List superseded or uncommitted directories, which can be deleted once no job or stream reads them."""
        all_folders = [
            f"{self.path}/{folder}"
            for kind in ("snapshots", "upserts", "appends")
            for name in files.list_matching_names(self.spark, f"{self.path}/{kind}/*")
            for folder in self._leaves(f"{kind}/{name}")
        ]
        return sorted(set(all_folders) - set(self.folders()))

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and self.notes().get(batch.stream, -1) >= batch.number

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._current(None)

    def read_through(self, key_filter: KeyFilter) -> DataFrame:
        """Read the rows matching ``key_filter``, applying the filter before merging pending upserts."""
        return self._current(None, key_filter)

    def read_around(
        self, keys_df: DataFrame, key_filter: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read a superset of the rows whose key is in ``keys_df``, pruning unrelated partitions."""
        return self._current(self._parts_of(keys_df), key_filter)

    def read_added(self, previous_folders: Collection[str]) -> DataFrame:
        """Read a superset of the rows written since the table consisted of ``previous_folders``."""
        added = (
            folder.removeprefix(f"{self.path}/")
            for folder in self.folders()
            if folder not in previous_folders
        )
        return self._read(list(added), StructType.fromJson(self._state()["schema"]))

    def replace(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        if not self.holds(batch):
            self._commit(self._write(df, "snapshots"), [], df.schema, batch, notes)
        return self.read()

    def replace_part(self, part: str, df: DataFrame) -> None:
        """Overwrite one partition with ``df``. All rows must belong to that partition."""
        if self.exists():
            self._fold_upserts()
            df = df.unionByName(
                self._current([part]).filter(f"{self._part} != {literal(part)}")
            )
        self._swap([part], df)

    def append(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append ``df``, creating the table if needed. Replaying a committed ``batch`` is a no-op."""
        if self.holds(batch):
            return
        self._fold_upserts()
        # Streams read the append directories directly, so reuse a finished but uncommitted write to avoid duplicates.
        prefix = f"{batch.stream}-{batch.number}-{self.edition()}-" if batch else ""
        added = (batch and self._finished_append(prefix)) or self._write(
            df, "appends", prefix
        )
        folders = self._state()["folders"] + added
        append_folders = [name for name in folders if name.startswith("appends/")]
        if (
            len({name.partition("/part=")[0] for name in append_folders})
            >= MAX_SEPARATE_APPENDS
        ):
            compacted = self._write(self._read(append_folders, df.schema), "snapshots")
            folders = [
                name for name in folders if not name.startswith("appends/")
            ] + compacted
        self._commit(folders, [], df.schema, batch, notes)

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both inputs.

        Only the changes are written. ``precedence`` is resolved at write time, so readers need not evaluate it.
        """
        if not self.key:
            raise ValueError(f"{self.path} was opened without a key.")
        if not self.exists():
            self.replace(df, notes=notes)
            return
        if self.precedence:
            df = materialized(df)
            df = filter_new_or_superseding(
                df, self.read_around(df), self.key, self.precedence
            )
        state = self._state()
        folder = f"upserts/{uuid.uuid4().hex}"
        changes = df.selectExpr("*", "false AS is_deleted")
        if deleted is not None:
            changes = changes.unionByName(
                deleted.selectExpr(*self.key, "true AS is_deleted"),
                allowMissingColumns=True,
            )
        changes.selectExpr("*", f"{len(state['upserts'])} AS change_no").write.parquet(
            f"{self.path}/{folder}"
        )
        upserts = [*state["upserts"], folder]
        self._commit(state["folders"], upserts, df.schema, notes=notes)
        if len(upserts) >= MAX_PENDING_UPSERTS:
            self._fold_upserts()

    def _fold_upserts(self) -> None:
        """Compact all pending upserts by rewriting the affected partitions."""
        state = self._state()
        if state["upserts"]:
            affected_partitions = self._parts_of(
                self._read(state["upserts"], StructType.fromJson(state["schema"]))
            )
            self._swap(affected_partitions, self._current(affected_partitions))

    def _state(self) -> dict:
        return self._commits.read() or {"folders": [], "upserts": [], "notes": {}}

    def _current(
        self, partitions: Collection[str] | None, key_filter: KeyFilter = lambda df: df
    ) -> DataFrame:
        state = self._state()
        if "schema" not in state:
            raise MissingInputError(f"No table has been stored at {self.path}.")
        schema = StructType.fromJson(state["schema"])
        base_df = key_filter(
            self._read(_prune_partition_dirs(state["folders"], partitions), schema)
        )
        if not state["upserts"]:
            return base_df
        change_schema = (
            StructType(list(schema))
            .add("is_deleted", "boolean")
            .add("change_no", "integer")
        )
        return apply_changes(
            base_df,
            key_filter(self._read(state["upserts"], change_schema)),
            state["key"],
        )

    def _parts_of(self, df: DataFrame) -> set[str] | None:
        return (
            {
                partition
                for (partition,) in df.selectExpr(self._part).distinct().collect()
            }
            if self._part
            else None
        )

    def _swap(self, partitions: Collection[str] | None, df: DataFrame) -> None:
        """Replace all data read by ``_current(partitions)`` with ``df``."""
        folders = self._state()["folders"]
        unaffected_folders = sorted(
            set(folders) - set(_prune_partition_dirs(folders, partitions))
        )
        self._commit(unaffected_folders + self._write(df, "snapshots"), [], df.schema)

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, kind: str, prefix: str = "") -> list[str]:
        folder = f"{kind}/{prefix}{uuid.uuid4().hex}"
        writer = (
            df.selectExpr("*", f"{self._part} AS part").write.partitionBy("part")
            if self._part
            else df.write
        )
        writer.parquet(f"{self.path}/{folder}")
        return self._leaves(folder)

    def _leaves(self, folder: str) -> list[str]:
        partitions = files.list_matching_names(
            self.spark, f"{self.path}/{folder}/part=*"
        )
        return [f"{folder}/{partition}" for partition in partitions] or [folder]

    def _finished_append(self, prefix: str) -> list[str] | None:
        attempts = (
            f"appends/{name}"
            for name in files.list_matching_names(
                self.spark, f"{self.path}/appends/{prefix}*"
            )
        )
        finished = (
            folder
            for folder in attempts
            if files.exists(self.spark, f"{self.path}/{folder}/_SUCCESS")
        )
        return next(map(self._leaves, finished), None)

    def _commit(
        self,
        folders: list[str],
        upserts: list[str],
        schema: StructType,
        batch: MicroBatch | None = None,
        notes: Mapping | None = None,
    ) -> None:
        progress = {batch.stream: batch.number} if batch else {}
        self._commits.write(
            {
                "folders": folders,
                "upserts": upserts,
                "key": self.key,
                "notes": {**self.notes(), **progress, **(notes or {})},
                "schema": schema.jsonValue(),
            }
        )


class Warehouse:
    """A directory of tables, documents and stream checkpoints. Uses a temporary directory if ``root`` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        precedence: str | None = None,
        part: str | None = None,
    ) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", key, precedence, part)

    def document(self, name: str) -> VersionedDocument:
        """Open a JSON document, which need not exist yet."""
        return VersionedDocument(self.spark, f"{self.root}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, inside the warehouse so that it stays with the output."""
        return f"{self.root}/checkpoints/{stream_name}"
