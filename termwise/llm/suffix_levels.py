"""Incremental suffix array index over one task's text, using the logarithmic method (Bentley and Saxe, 1980)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from termwise.llm.batches import run_starts


class Level(NamedTuple):
    """A suffix array covering ``batches`` batches: text offsets, sorted bytewise by the suffix at each offset."""

    batches: int
    suffix_array: np.ndarray


class SuffixLevels:
    """Indexes suffixes in batches and finds the first occurrence of each suffix's ``prefix_length``-byte prefix.

    Levels hold 1, 2, 4, ... batches, as in a binary counter, so each batch is scanned against few levels and each
    suffix is merged O(log n) times. Duplicates are not indexed; only the first occurrence is stored.
    """

    def __init__(
        self, text: np.ndarray, prefix_length: int, levels: Iterable[Level] = ()
    ):
        self._suffixes = np.ndarray(
            (max(len(text) - prefix_length + 1, 0),),
            f"S{prefix_length}",
            text,
            strides=(1,),
        )
        self.levels = list(levels)

    def add(self, offsets: np.ndarray) -> np.ndarray:
        """Index a batch and return the offset of each suffix's first occurrence, which may be its own offset."""
        order, is_run_start = self._sort(offsets)
        suffix_array = offsets[order[is_run_start]]
        first_offsets = suffix_array.copy()
        unmatched = np.arange(len(suffix_array))
        for level in self.levels:
            matched, match_offsets = self._merge_scan(
                level.suffix_array, suffix_array[unmatched]
            )
            first_offsets[unmatched[matched]] = match_offsets
            unmatched = np.delete(unmatched, matched)
        self._push(Level(1, suffix_array[unmatched]))
        result = np.empty_like(offsets)
        result[order] = first_offsets[np.cumsum(is_run_start) - 1]
        return result

    def _sort(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stable sort order of the suffixes and a mask marking the start of each run of equal values.

        The stable sort detects presorted runs, so sorting two concatenated suffix arrays is a single linear merge.
        """
        suffixes = self._suffixes[offsets]
        order = np.argsort(suffixes, kind="stable")
        return order, run_starts(suffixes.take(order))

    def _merge_scan(
        self, existing: np.ndarray, incoming: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of duplicates in ``incoming`` and the text offsets of their matches in ``existing``."""
        order, is_run_start = self._sort(np.append(existing, incoming))
        matches = np.flatnonzero(~is_run_start)
        return order[matches] - len(existing), existing[order[matches - 1]]

    def _push(self, level: Level) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            combined = np.append(self.levels.pop().suffix_array, level.suffix_array)
            level = Level(
                2 * level.batches,
                combined[np.argsort(self._suffixes[combined], kind="stable")],
            )
        self.levels.append(level)


def first_occurrences(
    text: np.ndarray, offsets: np.ndarray, prefix_length: int, batch_size: int
) -> np.ndarray:
    """Map each offset to the first of ``offsets`` whose suffix starts with the same ``prefix_length`` bytes."""
    index = SuffixLevels(text, prefix_length)
    result = np.empty_like(offsets)
    for start in range(0, len(offsets), batch_size):
        result[start : start + batch_size] = index.add(
            offsets[start : start + batch_size]
        )
    return result
