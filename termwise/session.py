"""Spark session setup and helpers for caching, checkpointing and materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwise.errors import TermwiseError, TooLargeError
from termwise.sources import files

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure resources through ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("termwise").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is used to size salting and range bucketing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the application's current total unified memory (storage and execution), in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch directory shared by all executors, deleted when its scope (or else the application) ends."""
    if scope_dir := _SCRATCH_SCOPE.get():
        return f"{scope_dir}/{uuid.uuid4().hex}"
    return _create_unique_dir(spark, _get_shared_dir(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results written within the context on exit. They must not be read afterwards."""
    with files.short_lived_folder(spark, _get_shared_dir(spark)) as scope_dir:
        token = _SCRATCH_SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def _create_unique_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/termwise-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, path)
    return path


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TermwiseError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(_create_unique_dir(spark, Path(tempfile.gettempdir()).as_uri()))
    return sc.getCheckpointDir()


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a shared scratch directory as Parquet and read it back.

    This truncates the lineage, survives executor loss, and enables column pruning in later scans.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_dir(spark))


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Like :func:`materialized`, but preserves the exact partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost partitions are recomputed."""
    # Let AQE coalesce partitions; otherwise even a small cached DataFrame spans all shuffle partitions.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise TooLargeError(f"Found more than {limit:,} {description}.")
    return collected_rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so it needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
