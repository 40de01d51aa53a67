"""Partition a corpus into shards of equal byte size with histogram sort, using only DataFrame functions.

Documents are ordered by a 64-bit key. Each round computes the exact cumulative bytes at a set of probe keys across all
partitions, then refines the probes wherever a splitter is still too far from its target. These rounds read only keys
and sizes; the documents themselves are shuffled once, at the end.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from termwise.llm.frames import pack_row_struct, stored, stored_size, text_or_empty
from termwise.session import get_shuffle_partitions

MAX_PROBES = 1 << 16
_KEY_BITS = 64
_TIE_BITS = 24
_PROBE_BITS = 8
_ADDED_COLUMNS = ("size", "shard", "slot")


class Splitter(NamedTuple):
    """A range boundary after ``last_key``, with the exact cumulative row and byte counts at that point."""

    last_key: int
    rows: int
    size: int


@dataclass
class _SplitterSearch:
    """Search state for one splitter, which lies above ``floor`` among the keys that start with ``prefix``."""

    target: float
    tolerance: float
    prefix: int = 0
    floor: Splitter = Splitter(-(1 << 63), 0, 0)
    found: Splitter | None = None

    def narrow(self, bins: Sequence[Row], max_doc_size: int) -> None:
        """Accept the nearest probe if it is within tolerance or cannot be improved, else narrow to the target's bin."""
        probes = list(
            accumulate(
                bins,
                lambda acc, bin_row: Splitter(
                    bin_row.last_key, acc.rows + bin_row.rows, acc.size + bin_row.size
                ),
                initial=self.floor,
            )
        )
        idx = bisect_right(probes, self.target, key=lambda probe: probe.size) - 1
        nearest = min(
            probes[idx : idx + 2], key=lambda probe: abs(probe.size - self.target)
        )
        error = abs(nearest.size - self.target)
        target_bin = bins[idx]
        same_text_hash = (
            target_bin.first_key >> _TIE_BITS == target_bin.last_key >> _TIE_BITS
        )
        is_indivisible = target_bin.first_key == target_bin.last_key or (
            same_text_hash and 2 * error <= max_doc_size
        )
        if error <= self.tolerance or is_indivisible:
            self.found = nearest
        self.prefix, self.floor = target_bin.bin, probes[idx]


def assign_shards(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (the contiguous, zero-based position in the shard).

    Each boundary is within ``tolerance`` times the shard size, or half the largest document, of its ideal position.
    Rows are ordered by text hash, so shards are well mixed. Identical texts share a shard unless that bound requires
    splitting them. Shards are subdivided the same way to keep full parallelism even with few shards.

    Null text is treated as empty. Documents are never split, so a very long one can leave a shard empty. Duplicate
    rows, and identical texts with a null id, stay together and each get a slot. Empty input gives empty output.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "Need at least one shard and a tolerance that is not negative."
        )
    keyed = pack_row_struct(docs, *_ADDED_COLUMNS).withColumns(
        {"key": _sort_key(), "size": stored_size("row.text")}
    )
    ranges_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // shards)
    shard_splitters, range_splitters = find_splitters(
        stored(keyed.select("key", "size")), shards, ranges_per_shard, tolerance
    )
    splitters = sorted({*shard_splitters, *range_splitters})
    shard_by_range = [
        0,
        *(bisect_right(shard_splitters, splitter) for splitter in splitters),
    ]
    shard_starts = [0, *(splitter.rows for splitter in shard_splitters)]
    slot_offsets = [
        0,
        *(
            splitter.rows - shard_starts[shard]
            for splitter, shard in zip(splitters, shard_by_range[1:])
        ),
    ]
    position_in_range = (
        row_number().over(Window.partitionBy("range_no").orderBy("key", "row.doc_id"))
        - 1
    )
    return (
        keyed.withColumn(
            "range_no",
            _count_below([splitter.last_key for splitter in splitters], col("key")),
        )
        .repartitionById(len(splitters) + 1, "range_no")
        .withColumn(
            "slot", _long_array(slot_offsets)[col("range_no")] + position_in_range
        )
        .select(
            "row.*",
            "size",
            _long_array(shard_by_range)[col("range_no")].cast("int").alias("shard"),
            "slot",
        )
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, tolerance: float = 0.001
) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    Within each ``shard=N`` partition, reading the files in name order gives the rows in slot order.
    """
    sorted_docs = assign_shards(docs, shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(path, partitionBy="shard")


def find_splitters(
    keys: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[Splitter], list[Splitter]]:
    """Find the splitters between shards and the less precise ones within them, given ``key`` and ``size`` columns.

    Each round collects one count per probe: at most ``MAX_PROBES``, or two per unresolved splitter if that is more.
    """
    total_size, max_doc_size = keys.agg(F.sum("size"), F.max("size")).first()
    if not total_size:
        return [], []
    n_ranges = shards * ranges_per_shard
    shard_searches = [
        _SplitterSearch(total_size * i / shards, tolerance * total_size / shards)
        for i in range(1, shards)
    ]
    range_searches = [
        _SplitterSearch(total_size * i / n_ranges, total_size / n_ranges / 4)
        for i in range(n_ranges)
        if i % ranges_per_shard
    ]
    shift = _KEY_BITS
    while pending_searches := [
        search for search in shard_searches + range_searches if search.found is None
    ]:
        prefixes = {search.prefix for search in pending_searches}
        step = min(max((MAX_PROBES // len(prefixes)).bit_length() - 1, 1), _PROBE_BITS)
        bin_shift = max(shift - step, _TIE_BITS if shift > _TIE_BITS else 0)
        histogram = _histogram(keys, prefixes, shift, bin_shift)
        shift = bin_shift
        for search in pending_searches:
            search.narrow(histogram[search.prefix], max_doc_size)
    return sorted(search.found for search in shard_searches), sorted(
        search.found for search in range_searches
    )


def _histogram(
    keys: DataFrame, prefixes: set[int], prefix_shift: int, bin_shift: int
) -> dict[int, list[Row]]:
    """Return the totals of equal-width bins, in key order, for each prefix (``key >> prefix_shift``)."""
    prefix = (
        shiftright("key", prefix_shift)
        if prefix_shift < _KEY_BITS
        else lit(0).cast("long")
    )
    bins = (
        keys.withColumns({"prefix": prefix, "bin": shiftright("key", bin_shift)})
        .filter(f"prefix IN ({_long_literals(prefixes)})")
        .groupBy("prefix", "bin")
        .agg(
            count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
        )
    )
    return {
        prefix: list(group)
        for prefix, group in groupby(sorted(bins.collect()), key=lambda row: row.prefix)
    }


def _sort_key() -> Column:
    """Build a sort key from the text hash, with the id hash as a tiebreaker so large duplicate groups can be split.

    The key is never the minimum long value.
    """
    text_hash_bits = shiftleft(xxhash64(text_or_empty("row.text")), _TIE_BITS)
    return text_hash_bits + pmod(xxhash64("row.doc_id"), lit((1 << _TIE_BITS) - 1)) + 1


def _count_below(ascending: Sequence[int], value: Column) -> Column:
    """Count the elements of ``ascending`` that are less than ``value``, using binary search."""
    sorted_values = _long_array(ascending)
    steps = _long_array(
        1 << bit for bit in reversed(range(len(ascending).bit_length()))
    ).cast("array<int>")
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(sorted_values, idx + step - 1) < value, idx + step
        ).otherwise(idx),
    )


def _long_literals(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)


def _long_array(numbers: Iterable[int]) -> Column:
    return expr(f"array({_long_literals(numbers)})").cast("array<long>")
