"""Helpers for working with Arrow batches and NumPy arrays inside a task."""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
READ_AHEAD_BYTES = 256 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already configures a limit.

    The setting must not be restored afterwards, because Spark reads it when the plan runs, not when it is built.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def read_ahead(
    batches: Iterator[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Prefetch up to ``READ_AHEAD_BYTES``, normally the whole partition, before yielding the first batch.

    Use this in tasks that write more than they read. Spark keeps sending input while such a task is blocked on output,
    and on some kernels the connection deadlocks once both of the worker's socket buffers are full.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > READ_AHEAD_BYTES:
            buffered_bytes -= buffer[0].nbytes
            yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_slices(values: np.ndarray) -> list[slice]:
    """Return one slice for each run of equal values."""
    bounds = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based offset of each repeat within its run."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]
