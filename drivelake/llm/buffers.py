"""Vectorized word splitting and hashing of text batches, for operators that use NumPy inside their tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Approximate amount of text processed at a time, to bound task memory. A longer text is never split.
SLICE_BYTES = 1 << 19

# Space padding around each text, so that words and short windows cannot cross text boundaries.
PADDING_BYTES = 16

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def make_byte_class_table(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


NON_WHITESPACE_TABLE = make_byte_class_table(
    bytes(value for value in range(256) if value not in b" \t\n\v\f\r")
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with one step of SplitMix64."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class Spans(NamedTuple):
    """Ordered byte ranges in a buffer. ``owners`` holds the index of the text that contains each range."""

    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray


class TextBuffer:
    """A batch of texts concatenated into one padded UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = (b" " * PADDING_BYTES).join([b"", *self.parts, b""])
        self.raw = joined.lower() if fold_case else joined
        self.data = np.frombuffer(self.raw, np.uint8)
        offsets = sizes_to_offsets(
            np.array([len(part) + PADDING_BYTES for part in self.parts])
        )
        self.starts = offsets[:-1] + PADDING_BYTES
        self.stops = offsets[1:]

    def __len__(self) -> int:
        return len(self.parts)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in a class built by :func:`make_byte_class_table`."""
        return np.frombuffer(self.raw.translate(class_table), np.bool_)

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes of each text that are in a byte class. The class must exclude the space character."""
        return np.add.reduceat(self.mask(class_table), self.starts, dtype=np.int64)

    def count(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text index."""
        return np.bincount(text_indices, minlength=len(self))

    def words(self, class_table: bytes = NON_WHITESPACE_TABLE) -> Spans:
        """Return the maximal runs of bytes in a byte class. The class must exclude the space character."""
        in_word = self.mask(class_table)
        starts, stops = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        word_counts = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        return Spans(starts, stops, np.repeat(np.arange(len(self)), word_counts))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time. Ranges must be non-empty."""
        if not len(starts):
            return np.empty(0, np.uint64)
        lengths = stops - starts
        block_counts = (lengths + 7) >> 3
        span_indices, block_indices = expand_runs(block_counts)
        remaining = lengths[span_indices] - 8 * block_indices
        unaligned_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        blocks = (
            unaligned_view[starts[span_indices] + 8 * block_indices]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            splitmix64(blocks + remaining.view(np.uint64) * _GOLDEN_GAMMA),
            sizes_to_offsets(block_counts)[:-1],
        )


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every n-gram of ``size`` values that lies within a single text."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    starts = np.flatnonzero(text_indices[:count] == text_indices[size - 1 :])
    return splitmix64(combined[starts]), starts


def count_hashes_per_owner(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each 64-bit hash, return whether it is the first occurrence in its text, and its count in that text."""
    if not len(hashes):
        return np.empty(0, np.bool_), np.empty(0, np.int64)
    keys = hashes + text_indices.view(np.uint64) * _GOLDEN_GAMMA
    order = np.argsort(keys)
    sorted_keys = keys[order]
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    sizes = np.diff(run_starts, append=len(keys))
    is_first = np.zeros(len(keys), np.bool_)
    counts = np.empty(len(keys), np.int64)
    is_first[np.minimum.reduceat(order, run_starts)] = True
    counts[order] = np.repeat(sizes, sizes)
    return is_first, counts


def make_sliced_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``kernel`` on slices of each batch, sized by the lengths in its first argument."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(columns[0].type)
                else pc.binary_length
            )
            offsets = sizes_to_offsets(
                length_fn(columns[0]).fill_null(0).to_numpy() + PADDING_BYTES
            )[:-1]
            slice_starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1))
            for start, size in zip(
                slice_starts, np.diff(slice_starts, append=len(batch))
            ):
                yield kernel(*[column.slice(start, size) for column in columns])

    udf = arrow_udf(process_batches, result_type)
    return lambda *args: udf(
        struct(*[column.alias(f"_{i}") for i, column in enumerate(args)])
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
