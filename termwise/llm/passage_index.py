"""Incremental passage deduplication across batches, using levels of suffix arrays persisted between runs.

Each level is a Parquet table with one suffix array per shard. A new batch is routed to the same shards, indexed in its
own suffix arrays and merge-scanned against every level. Levels of equal size are then merged, so after n batches both
the number of levels and the number of writes per suffix are at most log2(n) + 1. Earlier documents are never reread.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from termwise.llm.batches import expand_counts
from termwise.llm.segments import Segments, compress_matrix, decompress_matrices
from termwise.llm.substring_dedup import (
    MATCH_SCHEMA,
    IndexLayout,
    ShardedIndex,
    route_segment_blocks,
    indexable_texts,
    merge_spans,
    plan_index,
    remove_spans,
)
from termwise.llm.suffix_levels import Level, SuffixLevels
from termwise.session import create_local_df
from termwise.sources.warehouse import VersionedDocument

_LEVEL_SCHEMA = "shard long, batches long, content binary, suffix_array binary"
_NO_MATCHES = pa.schema(
    dict.fromkeys(("doc_id", "start", "end"), pa.int64())
).empty_table()


class PassageIndex:
    """Persistent index of the passages in all ingested batches.

    ``path`` must be accessible to every executor. The index is append-only and supports one writer at a time.

    The first batch fixes ``min_length`` and the shard routing, with enough shards for ``expected_bytes`` of total text.
    Exceeding that size makes tasks larger but does not affect the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        expected_bytes: int,
        min_length: int = 50,
        layout: IndexLayout = IndexLayout(shard_bytes=1 << 20),
    ):
        self.spark, self.path = spark, path
        self.expected_bytes = expected_bytes
        self.min_length = min_length
        self.layout = layout
        self._commits = VersionedDocument(spark, f"{path}/commits")

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest level first."""
        state = self._commits.read()
        return _level_sizes(len(state["batches"])) if state else []

    def add(self, docs: DataFrame, name: str) -> DataFrame:
        """Index a batch and deduplicate it like :func:`termwise.llm.substring_dedup.remove_repeated_passages`.

        Documents from earlier batches take precedence regardless of ID. Adding a batch is atomic and idempotent: an
        already committed ``name`` returns its previous result, so an interrupted run can safely be retried.
        Nulls, long texts and duplicate rows are handled as in that function. Empty input returns an empty DataFrame
        but still counts as a batch.
        """
        texts_df = indexable_texts(docs, self.min_length)
        state = self._commits.read() or self._first_state(texts_df)
        if state["min_length"] != self.min_length:
            raise ValueError(
                f"{self.path} indexes passages of {state['min_length']} bytes."
            )
        if name not in state["batches"]:
            state["batches"][name] = self._write_batch(texts_df, state)
            self._commits.write(state)
        matches_df = self._read(state["batches"][name], "matches").select(
            *_NO_MATCHES.column_names
        )
        return remove_spans(docs, merge_spans(matches_df))

    def _first_state(self, texts_df: DataFrame) -> dict:
        index = plan_index(texts_df, self.expected_bytes, self.min_length, self.layout)
        routing = {
            "anchor_length": index.anchor_length,
            "shards": index.shards,
            "crowded": index.crowded.tolist(),
        }
        return {"min_length": index.length, **routing, "batches": {}}

    def _write_batch(self, texts_df: DataFrame, state: dict) -> str:
        """Write a batch's matches and its merged level to a new directory, and return the relative path."""
        hot_keys = np.array(state["crowded"], np.int64)
        index = ShardedIndex(
            self.min_length,
            state["anchor_length"],
            self.layout,
            state["shards"],
            hot_keys,
        )
        committed_dirs = list(state["batches"].values())
        sizes = _level_sizes(len(committed_dirs))
        # Each level is stored in the directory of its most recent batch.
        level_dfs = [
            self._read(committed_dirs[end - 1], "level")
            for end in np.cumsum(sizes, dtype=int)
        ]
        empty_df = create_local_df(self.spark, [], _LEVEL_SCHEMA)
        all_levels_df = reduce(
            DataFrame.union, [df.select(empty_df.columns) for df in level_dfs], empty_df
        )
        cogrouped = (
            route_segment_blocks(texts_df, index, range(index.shards))
            .groupBy("shard")
            .cogroup(all_levels_df.groupBy("shard"))
        )
        result_df = cogrouped.applyInArrow(
            lambda blocks, levels: _match_and_update_shard(
                index, sizes, blocks, levels
            ),
            f"{MATCH_SCHEMA}, {_LEVEL_SCHEMA}",
        )
        result_df = result_df.withColumn(
            "kind", when(col("shard").isNull(), "matches").otherwise("level")
        )
        batch_dir = f"batches/{uuid.uuid4().hex}"
        # Level rows are megabytes each, so Parquet must check its buffer size after every row.
        writer = result_df.write.option("parquet.page.size.row.check.min", 1)
        writer.parquet(f"{self.path}/{batch_dir}", partitionBy="kind")
        return batch_dir

    def _read(self, batch_dir: str, kind: str) -> DataFrame:
        df = self.spark.read.schema(
            f"{MATCH_SCHEMA}, {_LEVEL_SCHEMA}, kind string"
        ).parquet(f"{self.path}/{batch_dir}")
        return df.filter(col("kind") == kind)


def _level_sizes(num_batches: int) -> list[int]:
    return [
        1 << bit
        for bit in reversed(range(num_batches.bit_length()))
        if num_batches >> bit & 1
    ]


def _match_and_update_shard(
    index: ShardedIndex, sizes: Sequence[int], blocks: pa.Table, levels: pa.Table
) -> pa.Table:
    """Return a shard's matches followed by its newest level. Levels are merged even if the shard has no new data."""
    shard = _Shard(levels, sizes, index.length)
    matches = index.search(blocks, shard.add) if len(blocks) else _NO_MATCHES
    if not len(blocks):
        shard.add(Segments(np.empty((0, 3), np.int64), shard.contents[0][:0]))
    shard_id = (blocks if len(blocks) else levels)["shard"][0].as_py()
    level = pa.Table.from_pylist([{"shard": shard_id, **shard.newest_level()}])
    return pa.concat_tables([matches, level], promote_options="default")


class _Shard:
    """One shard's levels, loaded within a task. Suffix arrays hold offsets into the concatenated ``contents`` rows."""

    def __init__(self, stored_levels: pa.Table, sizes: Sequence[int], length: int):
        self.length, self.contents = length, []
        suffix_arrays = dict.fromkeys(sizes, np.empty(0, np.int64))
        for level in stored_levels.to_pylist():
            suffix_arrays[level["batches"]] = (
                decompress_matrices([level["suffix_array"]], np.int64).ravel()
                + self._held()
            )
            self.contents.append(decompress_matrices([level["content"]], np.uint8))
        self.levels = [Level(*level) for level in suffix_arrays.items()]

    def add(self, segments: Segments) -> np.ndarray:
        """Index a batch's segments and return a mask of the windows that also occur in an earlier document."""
        base_offset = self._held()
        width = segments.content.shape[1]
        self.contents = [np.concatenate([*self.contents, segments.content])]
        suffix_levels = SuffixLevels(self.contents[0].ravel(), self.length, self.levels)
        row, offset = expand_counts(segments.windows.astype(np.int64))
        first_row = (
            suffix_levels.add(base_offset + row * width + offset) - base_offset
        ) // width
        self.levels = suffix_levels.levels
        is_duplicate = np.zeros((len(segments), width - self.length), bool)
        is_duplicate[row, offset] = (first_row < 0) | (
            segments.doc_ids[first_row.clip(0)] < segments.doc_ids[row]
        )
        return is_duplicate

    def newest_level(self) -> dict:
        """Serialize the level containing the latest batch, including only the segments it references."""
        (content,), level = self.contents, self.levels[-1]
        row, offset = np.divmod(level.suffix_array, content.shape[1])
        is_used = np.bincount(row, minlength=len(content)) > 0
        suffix_array = (np.cumsum(is_used) - 1)[row] * content.shape[1] + offset
        compressed = {
            "content": compress_matrix(content[is_used]),
            "suffix_array": compress_matrix(suffix_array[:, None]),
        }
        return {"batches": level.batches, **compressed}

    def _held(self) -> int:
        return sum(content.size for content in self.contents)
