"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted integer sets.

Gaps in a uniformly sampled set are geometrically distributed, so this code is within a fraction of a bit of the
entropy. All remainders are stored before the unary quotients, so both encoding and decoding can be vectorized.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode_set(values: np.ndarray) -> bytes:
    """Encode non-negative integers that are sorted in ascending order."""
    gaps = np.diff(values, prepend=0)
    bit_width = max(int(gaps.mean()).bit_length() - 1, 0) if len(gaps) else 0
    gap_bytes = gaps.astype("<u8").view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(gap_bytes, axis=1, bitorder="little")[:, :bit_width]
    unary_lengths = (gaps >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(gaps), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode_set(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode_set` into the original integers."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
