"""Detect near duplicates using SimHash fingerprints and pivot distance tables.

Each fingerprint gets a vector of Hamming distances to fixed pivots. By the triangle inequality, the difference in any
coordinate is a lower bound on the distance between two fingerprints. That bound prunes candidate pairs, and the
remaining pairs are verified.

Pivot filtering alone would leave a fixed fraction of all pairs to compare, so fingerprints are first bucketed into
cells by blocks of bits, such that any two within the distance threshold share a cell. A very large near-duplicate group
still skews its cells, but most of its members are found to be connected early and are not compared with each other
again. No step loses connectivity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from termwise.llm.batches import limit_arrow_batch_size, run_starts
from termwise.llm.components import connected_components, merge_components
from termwise.llm.frames import broadcast_if_small, split_by_ids, stored, text_or_empty

BITS = 64
HASH_SEED = 42
TYPICAL_CELL_SIZE = 128
MAX_TILE_SIDE = 1024
_MAX_DISTANCE = 15
_MAX_MATCHED_BLOCKS = 4
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, pivots: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Fingerprints that differ in at most ``max_distance`` bits share an edge, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. The number of ``pivots`` does not affect the result.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. Rows with a null ``doc_id`` are matched too, but ``component_id`` is null only if the component
    has no other id. Empty input gives empty output.
    """
    if (
        shingle_words < 1
        or not 0 <= max_distance <= _MAX_DISTANCE
        or not 1 <= pivots <= BITS
    ):
        raise ValueError(
            f"Need a word per shingle, a distance from 0 to {_MAX_DISTANCE} and 1 to {BITS} pivots."
        )
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = stored(
        docs.select(
            "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, pivots
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("size")
    )
    duplicate_groups = with_roots.join(
        broadcast_if_small(components.filter("size > 1")), "root"
    ).select("fingerprint", "component_id")
    return fingerprints.join(
        broadcast_if_small(duplicate_groups), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group from :func:`near_duplicate_groups`.

    All columns are preserved. Rows with the same id and text are deduplicated. Rows with a null ``doc_id`` cannot be
    identified, so they are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    keep_flags = groups.groupBy("doc_id").agg(
        expr("any(doc_id = component_id) AS stays"), F.count("*").alias("rows")
    )
    duplicates = stored(keep_flags.filter("NOT stays OR rows > 1"))
    _, unaffected_docs = split_by_ids(docs, duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        split_by_ids(docs, repeated_ids)[0].dropDuplicates(["doc_id", "text"])
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of non-null text: a bit is set if it is set in the XXH64 of over half the word shingles.

    Only A-Z are lowercased, and words are split only on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(value.as_py(), shingle_words) for value in texts), pa.int64()
        )

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, pivots: int = 32
) -> DataFrame:
    """Find edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    masks = cell_masks(fingerprints.count(), max_distance)
    cell_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = fingerprints.select(
        "fingerprint", explode(array(*cell_keys)).alias("cell")
    )
    hot_cells = broadcast_if_small(
        members.groupBy("cell")
        .agg(_num_parts(F.count("*")).alias("parts"))
        .filter("parts > 1")
    )
    search_tiles = partial(
        _search_tiles, pivots=walsh_pivots(pivots), max_distance=max_distance
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return (
            tiles.repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(search_tiles, "node long, root long")
        )

    tile_key = xxhash64("cell", _assign_part(coalesce("parts", lit(1))))
    edges = find_edges(
        members.join(hot_cells, "cell", "left").select(
            tile_key.alias("tile"), "fingerprint"
        )
    )
    if hot_cells.isEmpty():
        return edges
    roots = connected_components(edges)
    return find_edges(
        build_cross_part_tiles(members.join(hot_cells, "cell", "left_semi"), roots)
    ).union(roots)


def cell_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that, for any ``max_distance`` bits, at least one mask excludes them all.

    Masks combine more blocks as ``n_fingerprints`` grows, which keeps cells small.
    """
    matched_blocks = 1
    while (
        matched_blocks < _MAX_MATCHED_BLOCKS
        and n_fingerprints >> (BITS * matched_blocks // (max_distance + matched_blocks))
        > TYPICAL_CELL_SIZE
    ):
        matched_blocks += 1
    n_blocks = max_distance + matched_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, matched_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def walsh_pivots(n_pivots: int) -> np.ndarray:
    """Return Hadamard matrix rows as pivots. They are mutually orthogonal, so no pivot distance is redundant."""
    positions = np.arange(BITS, dtype=np.uint8)
    return np.packbits(
        np.bitwise_count(positions[:n_pivots, None] & positions) & 1
    ).view(np.uint64)


def build_cross_part_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a hot cell that is not yet connected according to ``roots``.

    The cell's largest component (the core) is split into ``core_parts`` parts and its other members into
    ``stray_parts`` parts. Each non-core part is paired with every part. Core parts are already connected, so they are
    not paired with each other.
    """
    with_roots = members.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = stored(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    component_sizes = with_roots.groupBy("cell", "root").count()
    cells = component_sizes.groupBy("cell").agg(
        F.max(struct("count", "root"))["root"].alias("core"),
        _num_parts(F.max("count")).alias("core_parts"),
        _num_parts(F.sum("count") - F.max("count")).alias("stray_parts"),
    )
    in_core = col("root") == col("core")
    core_parts = col("core_parts")
    non_core_parts = col("stray_parts")
    part_id = when(in_core, non_core_parts + _assign_part(core_parts)).otherwise(
        _assign_part(non_core_parts)
    )
    n_paired_parts = when(in_core, non_core_parts).otherwise(
        non_core_parts + core_parts
    )
    return (
        with_roots.join(broadcast_if_small(cells.filter(non_core_parts > 0)), "cell")
        .withColumn("other", explode(sequence(lit(0), n_paired_parts - 1)))
        .select(
            xxhash64("cell", least(part_id, "other"), greatest(part_id, "other")).alias(
                "tile"
            ),
            "fingerprint",
        )
    )


def _num_parts(count: Column) -> Column:
    return ceil(count / MAX_TILE_SIDE)


def _assign_part(n_parts: Column) -> Column:
    """Hash a fingerprint to a part. The hash includes the cell, so parts of different cells overlap and connect."""
    return pmod(xxhash64("cell", "fingerprint"), n_parts)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of each complete tile, buffering a batch's last tile because it may continue in the next."""
    tiles, fingerprints = np.empty((2, 0), np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _spanning_forest_edges(
            tiles[:last_tile_start],
            fingerprints[:last_tile_start],
            pivots,
            max_distance,
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _spanning_forest_edges(tiles, fingerprints, pivots, max_distance)


def _spanning_forest_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Sweep each tile by distance to the first pivot and return only a spanning forest, however dense the graph is."""
    pivot_distances = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ pivots
    ).astype(np.int8)
    sort_keys = np.cumsum(run_starts(tiles)) * 2 * BITS + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    fingerprints = fingerprints[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    roots = np.arange(len(fingerprints))
    active_rows = np.arange(len(fingerprints))
    offset = 1
    while len(
        active_rows := active_rows[active_rows + offset < window_ends[active_rows]]
    ):
        candidates = active_rows[
            np.abs(
                pivot_distances[active_rows] - pivot_distances[active_rows + offset]
            ).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            )
        )
        matches = candidates[distances <= max_distance]
        roots = merge_components(roots, matches, matches + offset)
        offset += 1
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"node": fingerprints[is_non_root], "root": fingerprints[roots[is_non_root]]}
    )
