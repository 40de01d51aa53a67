"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

A word's bytes form a doubly linked list, and a priority queue orders candidate merges by rank and position. The queue
uses lazy deletion: entries invalidated by a merge are skipped when popped, so it never has to be searched.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from termwise.llm.batches import limit_arrow_batch_size, read_ahead
from termwise.llm.frames import pack_row_struct, text_or_empty

# Byte-level pre-tokenization pattern. It splits text into words, and merges never cross word boundaries.
WORD_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)
# Letters and digits added after Unicode 16. The tokenizers library does not recognise them and splits them as symbols.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_OVERHEAD = 150
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct(
    {
        "token_ids": _TOKEN_IDS_TYPE,
        "packed_ids": pa.binary(),
        "decoded_text": pa.string(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables: token id to bytes, byte to token id, and special token to token id.

    ``ranks[left][right]`` is the merge rank of a symbol pair, and ``merged[rank]`` is the resulting symbol.
    """

    pieces: list[bytes]
    byte_ids: list[int]
    special: dict[str, int]
    ranks: list[dict[int, int]]
    merged: list[int]

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "Vocabulary":
        """Load a plain byte-level BPE from a ``tokenizers`` JSON file. Raise ``ValueError`` for other tokenizers."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        to_latin = {ord(char): byte for byte, char in enumerate(alphabet)}
        pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, token_id in (ids | special).items():
            pieces[token_id] = (
                token.encode()
                if token in special
                else token.translate(to_latin).encode("latin-1")
            )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        ranks = [{} for _ in pieces]
        for rank, (left, right) in enumerate(pairs):
            ranks[ids[left]][ids[right]] = rank
        return cls(
            pieces,
            [ids[char] for char in alphabet],
            special,
            ranks,
            [ids["".join(pair)] for pair in pairs],
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode one word as token ids by repeatedly merging the lowest-ranked pair, leftmost first on ties."""
        ranks, merged = self.ranks, self.merged
        symbols = [*map(self.byte_ids.__getitem__, word), None]
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(word) + 1))
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        queue = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            if pair_ranks[pos] != rank:
                continue
            prev_pos = prev_links[pos]
            removed_pos = next_links[pos]
            symbol = symbols[pos] = merged[rank]
            symbols[removed_pos] = pair_ranks[removed_pos] = None
            next_pos = next_links[pos] = next_links[removed_pos]
            prev_links[next_pos] = pos
            rank = pair_ranks[pos] = ranks[symbol].get(symbols[next_pos])
            if rank is not None:
                heappush(queue, (rank, pos))
            if prev_pos >= 0:
                rank = pair_ranks[prev_pos] = ranks[symbols[prev_pos]].get(symbol)
                if rank is not None:
                    heappush(queue, (rank, prev_pos))
        return [symbol for symbol in symbols if symbol is not None]

    def text_of(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping out-of-vocabulary ids."""
        valid_ids = ids[(ids >= 0) & (ids < len(self.pieces))]
        return b"".join(self._piece_array[valid_ids].tolist()).decode(errors="replace")

    @cached_property
    def _piece_array(self) -> np.ndarray:
        return np.array(self.pieces, object)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one above U+00FF."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(0x100))
    ]


def build_word_splitter() -> Callable[[str], list[str]]:
    """Build a Unicode 16 ``WORD_PATTERN`` splitter. Only texts with newer characters use the slower exclusion regex."""
    newer = re.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), " ".join(NEWER_CODE_POINTS)
    ).replace(" ", "")
    has_newer = re.compile(f"[{newer[0]}-{newer[-1]}](?<=[{newer}])").search
    base_re = regex.compile(WORD_PATTERN)
    compat_re = regex.compile(
        re.sub(r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{newer}]]", WORD_PATTERN),
        regex.V1,
    )
    return lambda s: (
        compat_re if not s.isascii() and has_newer(s) else base_re
    ).findall(s, concurrent=False)


class _Encoder(dict):
    """Per-task text encoder that also acts as a size-limited cache from words to packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary, self._remembered = vocabulary, 0
        self._words = build_word_splitter()
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._around_special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split

    def __missing__(self, word: str) -> bytes:
        if self._remembered > MAX_CACHE_BYTES:
            self.clear()
            self._remembered = 0
        ids = self[word] = array("i", self._vocabulary.merge(word.encode())).tobytes()
        self._remembered += _CACHE_ENTRY_OVERHEAD + len(word) + len(ids)
        return ids

    def encode(self, text: str) -> np.ndarray:
        chunks = []
        for i, segment in enumerate(self._around_special(text)):
            if i % 2:
                chunks.append(array("i", [self._vocabulary.special[segment]]).tobytes())
            else:
                chunks.extend(map(self.__getitem__, self._words(segment)))
        return np.frombuffer(b"".join(chunks), np.int32)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncating, padding or adding special tokens.

    Special tokens already in the text map to their ids. Null and empty texts produce no tokens. Encoding is row-wise
    and reads only ``text``, so duplicates and nulls in other columns pass through. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "token_ids",
        _encode_column("text", vocabulary, _TOKEN_IDS_TYPE, lambda ids: ids),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, including special tokens.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in read_ahead(batches):
            ids = batch.flatten().fill_null(-1).to_numpy()
            end_offsets = np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            yield pa.array(
                map(vocabulary.text_of, np.split(ids, end_offsets)[:-1]), pa.string()
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded_text", decode_ids("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, so a corpus can be audited as it is tokenized.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format training data loaders read.
    """

    def pack_and_decode(ids: np.ndarray) -> tuple[np.ndarray, bytes, str]:
        return ids, ids.astype("<u4").tobytes(), vocabulary.text_of(ids)

    limit_arrow_batch_size(docs.sparkSession)
    tokens = _encode_column("row.text", vocabulary, _ROUND_TRIP_TYPE, pack_and_decode)
    return (
        pack_row_struct(docs, *_ROUND_TRIP_TYPE.names)
        .withColumn("tokens", tokens)
        .select("row.*", "tokens.*")
    )


def _encode_column(
    column: str,
    vocabulary: Vocabulary,
    dtype: pa.DataType,
    convert: Callable[[np.ndarray], object],
) -> Column:
    @arrow_udf(from_arrow_type(dtype))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for batch in read_ahead(batches):
            yield pa.array(
                [
                    convert(encoder.encode(text.as_py().decode(errors="replace")))
                    for text in batch
                ],
                dtype,
            )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for every downstream use of the ids.
    return encode_texts.asNondeterministic()(text_or_empty(column).cast("binary"))
