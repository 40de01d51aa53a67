"""Exact substring deduplication across documents, using log-structured suffix arrays.

The index is sharded by content: Spark routes each suffix to a shard based only on its leading bytes (see
:mod:`termwise.llm.segments`), so all occurrences of a passage are co-located and no task holds more than a few
megabytes. Each shard processes its suffixes in batches, in document order. Each batch gets a suffix array and is
merge-scanned against the existing levels; levels of equal size are merged (see :mod:`termwise.llm.suffix_levels`).

Hashes are only used to route suffixes and filter out unique ones. Every match is verified by comparing bytes.
For incremental ingestion, :mod:`termwise.llm.passage_index` persists the levels between runs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh32_intdigest

from termwise.llm.batches import limit_arrow_batch_size, read_ahead, run_slices
from termwise.llm.frames import (
    broadcast_if_small,
    stored,
    deterministic_uniform,
    text_or_empty,
)
from termwise.llm.segments import (
    Segments,
    split_into_segments,
    compress_matrix,
    decompress_matrices,
    window_hashes,
)
from termwise.llm.suffix_levels import first_occurrences
from termwise.session import get_shuffle_partitions

_SPANS_TYPE = "array<struct<start: long, end: long>>"
MATCH_SCHEMA = "doc_id long, start long, end long"
_SEGMENT_BLOCK_DDL = (
    "shard long, lane long, places binary, content binary, spans binary"
)
_SEGMENT_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "lane": pa.int64(),
        "places": pa.binary(),
        "content": pa.binary(),
        "spans": pa.binary(),
    }
)
_SEGMENT_HASH_BATCH_SIZE = 1024
_SPANS_PER_BLOCK = 1024
_SHARDS_PER_TASK = 4
_MAX_TASKS = 100_000
_PREFILTER_BITS = 24


@dataclass(frozen=True)
class IndexLayout:
    """Partitioning and batching settings. None of them affect the result.

    Each shard covers ``shard_bytes`` of text, and each batch holds ``batch_size`` suffixes. A task writes to at most
    ``fan_out`` destinations so that blocks stay large enough to compress; higher shard counts need additional shuffle
    hops. An anchor is hot if a ``probe_share`` sample of the documents suggests it has more than ``crowded_segments``
    distinct segments. The top ``max_crowded`` hot anchors are spread across all shards to limit skew.
    """

    shard_bytes: int = 4 << 20
    batch_size: int = 1 << 15
    fan_out: int = 1024
    probe_share: float = 0.01
    crowded_segments: int = 100_000
    max_crowded: int = 1 << 16


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 50, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans`` (maximal removed ranges, as half-open UTF-8 byte offsets) and ``kept_bytes`` (the remaining
    content). A span boundary may split a character; use ``make_valid_utf8`` to convert the bytes to text. Matches
    never cross document boundaries and are computed on the original input.

    Null text is treated as empty, and long texts are not truncated. Rows sharing a ``doc_id`` are treated as one
    document: they do not match each other and have the same spans removed. Rows with a null id are excluded from
    matching and left intact. Empty input produces empty output.
    """
    return remove_spans(docs, find_repeated_spans(docs, min_length, layout))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` (empty for documents not in ``spans``) and ``kept_bytes``, the bytes outside them."""
    spans = broadcast_if_small(spans)
    base_docs = docs.drop("removed_spans", "kept_bytes")
    return (
        base_docs.join(spans, base_docs["doc_id"] == spans["doc_id"], "left")
        .drop(spans["doc_id"])
        .withColumn(
            "removed_spans", coalesce("removed_spans", array().cast(_SPANS_TYPE))
        )
        .withColumn(
            "kept_bytes", _bytes_outside_spans(text_or_empty(), col("removed_spans"))
        )
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = 50, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return ``doc_id`` and ``removed_spans`` for each document that :func:`remove_repeated_passages` would modify."""
    texts = indexable_texts(docs, min_length)
    index = plan_index(
        texts, texts.agg(F.sum(F.length("text"))).first()[0] or 0, min_length, layout
    )
    # Each hop rewrites the segments. Run one pass per hop, each on a subset of the shards, to bound peak disk usage.
    shard_bounds = pairwise(
        index.shards * i // index.hops for i in range(index.hops + 1)
    )
    return merge_spans(
        reduce(
            DataFrame.union,
            [_find_matches(texts, index, range(*bounds)) for bounds in shard_bounds],
        )
    )


def indexable_texts(docs: DataFrame, min_length: int) -> DataFrame:
    """Select ``doc_id`` and binary ``text`` from rows with a non-null id and at least ``min_length`` bytes."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return texts.filter(col("doc_id").isNotNull() & (F.length("text") >= min_length))


def plan_index(
    texts: DataFrame, total_bytes: int, min_length: int, layout: IndexLayout
) -> "ShardedIndex":
    """Choose the shard count and routing for a corpus of ``total_bytes``, using ``texts`` as representative data."""
    if min_length < 1 or layout.fan_out < 2:
        raise ValueError("min_length must be at least 1 and fan_out at least 2.")
    shards = max(
        get_shuffle_partitions(texts.sparkSession),
        -(-total_bytes // layout.shard_bytes),
    )
    # Shorter anchors produce fewer segments, but each doubling of the shard count needs about one more anchor byte.
    anchor_length = min(
        max(min_length // 4, shards.bit_length()), (min_length + 1) // 2
    )
    hot_anchors = _find_hot_anchors(texts, min_length, anchor_length, layout)
    return ShardedIndex(min_length, anchor_length, layout, shards, hot_anchors)


def route_segment_blocks(
    texts: DataFrame, index: "ShardedIndex", shards: range
) -> DataFrame:
    """Pack the segments for ``shards`` into blocks and route them until they are one hop from their ``shard``."""
    first_reach, *relay_reaches = (
        index.layout.fan_out**hops_left for hops_left in reversed(range(index.hops))
    )
    blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(index.send, wanted=shards, reach=first_reach), _SEGMENT_BLOCK_DDL
    )
    for reach in relay_reaches:
        blocks = blocks.groupBy("shard", "lane").applyInArrow(
            index.relay(reach), _SEGMENT_BLOCK_DDL
        )
    return blocks


def _find_matches(texts: DataFrame, index: "ShardedIndex", shards: range) -> DataFrame:
    """Populate and search ``shards``. They are assigned to tasks round-robin, as hash partitioning would be uneven."""
    num_tasks = max(
        get_shuffle_partitions(texts.sparkSession),
        min(-(-len(shards) // _SHARDS_PER_TASK), _MAX_TASKS),
    )
    blocks = route_segment_blocks(texts, index, shards)
    partitioned = blocks.withColumn("shard", col("shard").cast("int")).repartitionById(
        num_tasks, "shard"
    )
    return stored(
        partitioned.groupBy("shard").applyInArrow(
            lambda group: index.search(group, index.repeated_windows), MATCH_SCHEMA
        )
    )


def _find_hot_anchors(
    texts: DataFrame, length: int, anchor_length: int, layout: IndexLayout
) -> np.ndarray:
    """Find anchors with enough distinct segments to overload a shard, such as the end of a very common line."""

    def count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _iter_text_chunks(batches, length, layout.shard_bytes):
            segments = split_into_segments(
                chunks, length, anchor_length, np.empty(0, np.uint32)
            )
            is_first = _first_segment_occurrences(
                segments, layout.batch_size
            ) == np.arange(len(segments))
            yield pa.record_batch(
                list(np.unique_counts(segments.routes[is_first])),
                ["anchor", "segments"],
            )

    sample = texts.filter(deterministic_uniform("doc_id") < layout.probe_share)
    counts = sample.mapInArrow(count_segments, "anchor long, segments long")
    totals = counts.groupBy("anchor").agg(F.sum("segments").alias("segments"))
    hot_anchors = totals.filter(
        col("segments") > layout.crowded_segments * layout.probe_share
    )
    return (
        hot_anchors.orderBy(desc("segments"), "anchor")
        .limit(layout.max_crowded)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch], length: int, size: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield about ``size`` bytes at a time. Longer texts are split into overlapping chunks so no window is lost."""
    chunks, buffered_bytes = [], 0
    for batch in read_ahead(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            for offset in range(0, len(text) - length + 1, size):
                chunks.append(
                    (doc_id, offset, chunk := text[offset : offset + size + length - 1])
                )
                buffered_bytes += len(chunk)
                if buffered_bytes >= size:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _first_segment_occurrences(segments: Segments, batch_size: int) -> np.ndarray:
    """For each segment, return the row index of the first identical one. This resolves the longest matches first."""
    width = segments.content.shape[1]
    return (
        first_occurrences(
            segments.content.ravel(),
            np.arange(len(segments)) * width,
            width,
            batch_size,
        )
        // width
    )


@dataclass(frozen=True)
class ShardedIndex:
    """Executor-side routing and search. Segments are always processed in document order; spans are (id, start, end).

    Each block targets ``reach`` consecutive shards, and its segments' routes are relative to the first of them.
    """

    length: int
    anchor_length: int
    layout: IndexLayout
    shards: int
    crowded: np.ndarray

    @property
    def hops(self) -> int:
        return next(
            hops for hops in count(1) if self.layout.fan_out**hops >= self.shards
        )

    def send(
        self, batches: Iterator[pa.RecordBatch], wanted: range, reach: int
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _iter_text_chunks(batches, self.length, self.layout.shard_bytes):
            segments = split_into_segments(
                chunks, self.length, self.anchor_length, self.crowded
            )
            shards = (segments.routes ^ segments.routes >> 13) % self.shards
            segments = segments.routed(shards).take(
                np.flatnonzero((shards >= wanted.start) & (shards < wanted.stop))
            )
            yield self._parcels(segments, np.empty((0, 3), np.int64), reach)

    def relay(self, reach: int):
        def forward(blocks: pa.Table) -> pa.Table:
            return pa.Table.from_batches([self._parcels(*self._opened(blocks), reach)])

        return forward

    def search(
        self, blocks: pa.Table, repeated_windows: Callable[[Segments], np.ndarray]
    ) -> pa.Table:
        """Return the duplicate spans in one shard, using ``repeated_windows`` to check its distinct segments."""
        segments, resolved_spans = self._opened(blocks)
        first_rows = _first_segment_occurrences(segments, self.layout.batch_size)
        is_duplicate = segments.doc_ids[first_rows] < segments.doc_ids
        is_first = first_rows == np.arange(len(segments))
        is_repeated = repeated_windows(segments.take(np.flatnonzero(is_first)))
        # A segment repeated within a document reuses the result of its first occurrence in that document.
        distinct_idx = (np.cumsum(is_first) - 1)[first_rows]
        partial_rows = np.flatnonzero(
            ~is_duplicate & is_repeated.any(axis=1)[distinct_idx]
        )
        rows, edges = np.nonzero(
            np.diff(
                is_repeated[distinct_idx[partial_rows]],
                axis=1,
                prepend=False,
                append=False,
            )
        )
        doc_ids, starts = segments.places[partial_rows[rows[::2]], :2].T
        partial_spans = np.column_stack(
            [doc_ids, starts + edges[::2], starts + edges[1::2] + self.length - 1]
        )
        spans = np.concatenate(
            [resolved_spans, self._whole_spans(segments)[is_duplicate], partial_spans]
        )
        return pa.table(list(spans.T), ["doc_id", "start", "end"])

    def repeated_windows(self, segments: Segments) -> np.ndarray:
        """Return a mask, by segment and suffix, of the windows that also occur in an earlier document."""
        width = segments.content.shape[1]
        offsets = self._possible_repeats(segments)
        first_offsets = first_occurrences(
            segments.content.ravel(), offsets, self.length, self.layout.batch_size
        )
        is_repeated = np.zeros((len(segments), width - self.length), bool)
        matched_offsets = offsets[
            segments.doc_ids[first_offsets // width]
            < segments.doc_ids[offsets // width]
        ]
        is_repeated[np.divmod(matched_offsets, width)] = True
        return is_repeated

    def _possible_repeats(self, segments: Segments) -> np.ndarray:
        """Return the offsets of candidate duplicate windows. Windows proven unique by their hash need no indexing."""
        width = segments.content.shape[1]
        is_window = np.tri(width, k=-1, dtype=bool)
        hashes = [np.empty(0, np.uint32)]
        for start in range(0, len(segments), _SEGMENT_HASH_BATCH_SIZE):
            content = segments.content[start : start + _SEGMENT_HASH_BATCH_SIZE]
            all_hashes = window_hashes(content.ravel(), self.length)
            hashes.append(
                all_hashes[
                    is_window.take(content[:, -1], axis=0).ravel()[: len(all_hashes)]
                ]
            )
        sorted_hashes = np.concatenate(hashes)
        sorted_hashes.sort()
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            >> (32 - _PREFILTER_BITS)
        ] = True
        candidates = np.flatnonzero(
            np.concatenate(
                [prefilter[batch >> (32 - _PREFILTER_BITS)] for batch in hashes]
            )
        )
        first_window_idx = (
            np.cumsum(segments.windows, dtype=np.int64) - segments.windows
        )
        rows = np.searchsorted(first_window_idx, candidates, side="right") - 1
        return rows * width + candidates - first_window_idx[rows]

    def _whole_spans(self, segments: Segments) -> np.ndarray:
        ends = segments.starts + segments.windows + self.length - 1
        return np.column_stack([segments.doc_ids, segments.starts, ends])

    def _parcels(
        self, segments: Segments, resolved_spans: np.ndarray, reach: int
    ) -> pa.RecordBatch:
        """Deduplicate segments locally so a common passage is shuffled once, then pack the rest by destination.

        Resolved spans are only passed through, so any shard can take them. Lanes split each destination into one
        task per shard.
        """

        def build_block(
            shard: int, block_segments: Segments, spans: np.ndarray
        ) -> dict:
            payload = {
                "places": compress_matrix(block_segments.places),
                "content": compress_matrix(block_segments.content),
                "spans": compress_matrix(spans),
            }
            return {
                "shard": shard,
                "lane": xxh32_intdigest(payload["places"] + payload["spans"]) % reach,
                **payload,
            }

        is_duplicate = (
            segments.doc_ids[_first_segment_occurrences(segments, len(segments) + 1)]
            < segments.doc_ids
        )
        resolved_spans = np.concatenate(
            [resolved_spans, self._whole_spans(segments)[is_duplicate]]
        )
        pending_rows = np.flatnonzero(~is_duplicate)
        destinations = segments.routes // reach * reach
        pending_rows = pending_rows[
            np.argsort(destinations[pending_rows], kind="stable")
        ]
        segments, destinations = (
            segments.routed(segments.routes - destinations).take(pending_rows),
            destinations[pending_rows],
        )
        blocks = [
            build_block(destinations[run.start], segments[run], resolved_spans[:0])
            for run in run_slices(destinations)
        ]
        for start in range(0, len(resolved_spans), _SPANS_PER_BLOCK):
            spans = resolved_spans[start : start + _SPANS_PER_BLOCK]
            blocks.append(
                build_block(
                    xxh32_intdigest(spans.tobytes()) % self.shards // reach * reach,
                    segments[:0],
                    spans,
                )
            )
        return pa.RecordBatch.from_pylist(blocks, _SEGMENT_BLOCK_SCHEMA)

    @staticmethod
    def _opened(blocks: pa.Table) -> tuple[Segments, np.ndarray]:
        locations = decompress_matrices(blocks["places"].to_pylist(), np.int64) + [
            0,
            0,
            blocks["shard"][0].as_py(),
        ]
        segments = Segments(
            locations, decompress_matrices(blocks["content"].to_pylist(), np.uint8)
        )
        sorted_segments = segments.take(np.lexsort([segments.starts, segments.doc_ids]))
        return sorted_segments, decompress_matrices(
            blocks["spans"].to_pylist(), np.int64
        )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = col("covered").isNull() | (col("start") > col("covered"))
    gaps = sort_array(collect_list(when(is_run_start, struct("start", "covered"))))
    return (
        spans.withColumn("covered", prev_max_end)
        .groupBy("doc_id")
        .agg(gaps.alias("gaps"), F.max("end").alias("last_end"))
        .selectExpr(
            "doc_id",
            "transform(gaps, (gap, at) -> struct(gap.start, coalesce(get(gaps, at + 1).covered, last_end) AS end))"
            " AS removed_spans",
        )
    )


def _bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text's bytes outside ``spans``. They are cast to strings only because ``array_join`` is linear."""
    starts = array_prepend(spans.getField("end"), lit(0).cast("long"))
    ends = array_append(spans.getField("start"), octet_length(text).cast("long"))

    def concat_slices(content: Column) -> Column:
        slices = zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return array_join(slices, "").cast("binary")

    return transform(array(text.cast("binary")), concat_slices)[0]
