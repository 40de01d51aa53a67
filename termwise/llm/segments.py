"""Split texts into segments, the units in which suffixes are shuffled to index shards.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is the smallest hash of its short substrings (its
minimizer), so identical windows always have the same anchor. Adjacent windows usually share an anchor too, and each
such run is shuffled as one *segment*. This shuffles about 3.5 bytes per byte of text instead of ``length``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from termwise.llm.batches import expand_counts, run_starts

_HASH_MULTIPLIER = 0x9E3779B1
_MAX_WINDOWS = 255


@dataclass(frozen=True)
class Segments:
    """A batch of segments, stored as two parallel arrays with one row per segment.

    A ``places`` row holds the document id, byte offset and routing key. A ``content`` row holds the segment's bytes,
    zero-padded to a fixed width and followed by the window count, so equal rows mean identical segments.
    """

    places: np.ndarray
    content: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: slice) -> "Segments":
        return Segments(self.places[rows], self.content[rows])

    @property
    def doc_ids(self) -> np.ndarray:
        return self.places[:, 0]

    @property
    def starts(self) -> np.ndarray:
        return self.places[:, 1]

    @property
    def routes(self) -> np.ndarray:
        return self.places[:, 2]

    @property
    def windows(self) -> np.ndarray:
        return self.content[:, -1]

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(
            self.places.take(indices, axis=0), self.content.take(indices, axis=0)
        )

    def routed(self, routing_keys: np.ndarray) -> "Segments":
        return Segments(
            np.column_stack([self.doc_ids, self.starts, routing_keys]), self.content
        )


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of every ``length``-byte window by repeatedly doubling the hashed length."""
    hashes = data.astype(np.uint32) + np.uint32(1)
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        extended_hashes = hashes[:-step] * np.uint32(
            pow(_HASH_MULTIPLIER, hashed_length, 1 << 32)
        )
        extended_hashes += hashes[step:]
        hashes = extended_hashes
        hashed_length = hashed_length + step
    hashes *= np.uint32(_HASH_MULTIPLIER)
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = np.minimum(values[:-step], values[step:])
        current_length = current_length + step
    return values


def split_into_segments(
    chunks: Sequence[tuple[int, int, bytes]],
    length: int,
    anchor_length: int,
    hot_anchors: np.ndarray,
) -> Segments:
    """Split text chunks into segments that contain each window exactly once, in order.

    Each chunk is ``(doc_id, offset, text)`` with at least ``length`` bytes of text. A segment's routing key is its
    anchor. A window whose anchor is in ``hot_anchors`` gets its own segment, routed by a hash of the whole window.
    """
    doc_ids, offsets, texts = zip(*chunks)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    max_windows = min(length - anchor_length + 1, _MAX_WINDOWS)
    width = length + max_windows
    data = np.frombuffer(b"".join([*texts, bytes(width)]), np.uint8)
    anchors = _sliding_minimum(
        window_hashes(data[:-width], anchor_length), length - anchor_length + 1
    )

    is_boundary = np.append(run_starts(anchors), True)
    is_boundary[ends - sizes] = is_boundary[ends - length + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_idx = np.searchsorted(ends, boundaries[:-1], side="right")
    in_chunk = boundaries[:-1] + length <= ends[chunk_idx]
    positions = boundaries[:-1][in_chunk]
    counts = np.diff(boundaries)[in_chunk]
    chunk_idx = chunk_idx[in_chunk]

    is_hot = np.isin(anchors[positions], hot_anchors)
    stride = np.where(is_hot, 1, max_windows)
    run_idx, split_idx = expand_counts(-(-counts // stride))
    run_offsets = split_idx * stride[run_idx]
    positions = positions[run_idx] + run_offsets
    counts = np.minimum(counts[run_idx] - run_offsets, stride[run_idx])
    chunk_idx = chunk_idx[run_idx]
    routing_keys = anchors[positions]
    if is_hot.any():
        routing_keys = np.where(
            is_hot[run_idx], window_hashes(data, length)[positions], routing_keys
        )

    content = sliding_window_view(data, width)[positions]
    content *= np.tri(width, k=-1, dtype=np.uint8).take(counts + length - 1, axis=0)
    content[:, -1] = counts
    starts = positions + (np.array(offsets) - ends + sizes)[chunk_idx]
    return Segments(
        np.column_stack([np.array(doc_ids)[chunk_idx], starts, routing_keys]), content
    )


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix with Zstandard. Integers are split into byte planes so their high bytes compress well."""
    planes = (
        matrix
        if matrix.dtype == np.uint8
        else np.ascontiguousarray(matrix).view(np.uint8).T
    )
    return np.array(matrix.shape, "<i4").tobytes() + zstandard.compress(
        planes.tobytes(), 1
    )


def decompress_matrices(payloads: Sequence[bytes], dtype: type) -> np.ndarray:
    """Decompress one or more matrices and concatenate their rows."""
    matrices = []
    for payload in payloads:
        n_rows, n_cols = np.frombuffer(payload, "<i4", 2).tolist()
        planes = np.frombuffer(zstandard.decompress(payload[8:]), np.uint8)
        if dtype != np.uint8:
            planes = (
                planes.reshape(n_cols * np.dtype(dtype).itemsize, n_rows)
                .T.ravel()
                .view(dtype)
            )
        matrices.append(planes.reshape(n_rows, n_cols))
    return np.concatenate(matrices)
