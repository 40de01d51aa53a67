"""Bit-pack small non-negative integers into one ``bigint`` to reduce shuffle size."""

from collections.abc import Mapping
from itertools import accumulate


def _bit_offsets(widths: Mapping[str, int]) -> dict[str, int]:
    return dict(zip(widths, accumulate(widths.values(), initial=0)))


def pack_bits(widths: Mapping[str, int]) -> str:
    """Pack the named columns into one ``bigint`` using the given bit widths."""
    return " | ".join(
        f"shiftleft(bigint({name}), {offset})"
        for name, offset in _bit_offsets(widths).items()
    )


def unpack_bits(packed: str, widths: Mapping[str, int]) -> dict[str, str]:
    """Return expressions that extract the columns packed by :func:`pack_bits`, keyed by column name."""
    return {
        name: f"int(shiftright({packed}, {offset}) & {2 ** widths[name] - 1})"
        for name, offset in _bit_offsets(widths).items()
    }
