"""Vectorized tokenization and word hashing for batches of texts."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Tables for bytes.translate that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices of about ``size`` bytes of ``column`` to bound memory use."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // size)) + 1
        )
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply SplitMix64, a seeded pseudo-random permutation of the 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * int(_HASH_MULTIPLIER) % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its list, as a flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


@dataclass(frozen=True)
class Tokens:
    """One list of 64-bit values per text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def windows(self, width: int, base: np.uint64 = np.uint64(1)) -> "Tokens":
        """Evaluate each sliding window of ``width`` values as a polynomial in ``base``.

        The default base sums the window. A list shorter than ``width`` produces one window, and an
        empty list produces none.
        """
        lengths, padding = self.lengths, width - 1
        padded = np.zeros(len(self.values) + padding * (len(lengths) + 1), np.uint64)
        padded[np.arange(len(self.values)) + padding * self.owners()] = self.values
        acc = padded[: len(padded) - padding].copy()
        for step in range(1, width):
            acc *= base
            acc += padded[step : step + len(acc)]
        window_counts = np.maximum(lengths - padding, lengths > 0)
        starts = self.offsets[:-1] + padding * np.arange(len(lengths))
        return Tokens(
            acc[
                np.repeat(starts, window_counts) + positions_within_lists(window_counts)
            ],
            lengths_to_offsets(window_counts),
        )

    def shingles(self, width: int) -> "Tokens":
        """Hash each sliding window of ``width`` tokens. See :meth:`windows`."""
        window_hashes = self.windows(width, _HASH_MULTIPLIER)
        return Tokens(splitmix64(window_hashes.values), window_hashes.offsets)


@dataclass(frozen=True)
class Words:
    """Word positions for a batch of texts in a shared buffer. Create with :func:`split_words`."""

    buffer: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashed(self, max_bytes: int | None = None) -> Tokens:
        """Hash each word, or its first ``max_bytes`` bytes, in eight-byte chunks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = splitmix64(
            self._read(self.starts, lengths)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * (positions_within_lists(extra_chunk_counts) + 1)
        extra_chunks = self._read(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(extra_chunks ^ splitmix64(byte_offsets.view(np.uint64))),
        )
        return Tokens(hashes, self.offsets)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.buffer) - 7, "<u8", self.buffer, strides=(1,)
        )
        return strided_view[starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = WHITESPACE_TABLE
) -> Words:
    """Tokenize ``texts`` into words. The input must not contain nulls."""
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *encoded_texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    stops = boundaries[1::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    return Words(buffer, starts, stops - starts, offsets)


def pack_uint32_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of ``values`` into one binary value of little-endian uint32s."""
    buffers = map(pa.py_buffer, [4 * offsets.astype(np.int32), values.astype("<u4")])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack_uint32_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`pack_uint32_lists` output into values and offsets. Nulls become empty lists."""
    blobs = column.fill_null(b"").to_pylist()
    return np.frombuffer(b"".join(blobs), "<u4"), lengths_to_offsets(
        [len(blob) // 4 for blob in blobs]
    )
