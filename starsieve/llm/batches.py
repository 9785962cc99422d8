"""Helpers for the kernels that run on Arrow batches inside tasks."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead, excluding the text. Caps the number of rows in a chunk of very short texts.
ROW_BYTES = 512

_WORD_END = re.compile(r"(?<=\S)[ \t-\r]")
_WHITESPACE = re.compile(rb"[ \t-\r]")


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # each word's index in the vocabulary
    counts: np.ndarray  # the number of words in each text

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    counts = word_lists.value_lengths().to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    counts -= np.bincount(
        np.searchsorted(np.cumsum(counts), empty_indices, "right"),
        minlength=len(counts),
    )
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary, np.delete(encoded.indices.to_numpy(), empty_indices), counts
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split a column into row slices, each holding at most ``max_bytes`` in addition to its first text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    return run_slices(cumulative_bytes // max_bytes)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound a kernel's working memory."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max_bytes):
            yield batch[rows]


def split_text_segments(text: str, size: int) -> Iterator[str]:
    """Split a text at the first word end after every ``size`` characters. An empty text yields no segments."""
    start = 0
    while start < len(text):
        boundary = _WORD_END.search(text, start + size)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def apply_with_segmentation(
    texts: pa.Array,
    max_bytes: int,
    batch_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    segments_fn: Callable[[Iterator[pa.Array]], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``batch_fn`` to non-null texts and return the flattened values with their row offsets.

    A text larger than ``max_bytes`` is split on whitespace into single-row arrays and passed to ``segments_fn`` instead.
    """
    is_long = pc.binary_length(texts).to_numpy() > max_bytes
    if not is_long.any():
        return batch_fn(texts)
    values, sizes = [], []
    for rows in run_slices(np.cumsum(is_long) * 2 + is_long):
        if is_long[rows.start]:
            chunk_values = segments_fn(
                split_byte_segments(texts[rows.start].as_buffer(), max_bytes)
            )
            row_offsets = [0, len(chunk_values)]
        else:
            chunk_values, row_offsets = batch_fn(texts[rows])
        values.append(chunk_values)
        sizes.append(np.diff(row_offsets))
    return np.concatenate(values), offsets(np.concatenate(sizes))


def split_byte_segments(text: pa.Buffer, size: int) -> Iterator[pa.Array]:
    """Split a text into single-row arrays at the first whitespace after every ``size`` bytes."""
    start = 0
    while start < len(text):
        boundary = _WHITESPACE.search(text, start + size)
        end = boundary.start() if boundary else len(text)
        yield pa.array([text[start:end].to_pybytes()], pa.binary()).view(pa.string())
        start = end


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal values in the numeric column ``key``. Suited to many small groups."""
    pending, prev_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for rows in run_slices(keys):
            if pending and keys[rows.start] != prev_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[rows])
            prev_key = keys[rows.start]
    if pending:
        yield pa.concat_batches(pending)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def run_slices(values: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    ]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its segment."""
    segment_offsets = offsets(sizes)
    return np.arange(segment_offsets[-1]) - np.repeat(segment_offsets[:-1], sizes)


def to_binary(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows hold the bytes of ``values`` between consecutive offsets."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(np.asarray(row_offsets) * values[:1].nbytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Concatenate the rows of a binary column without nulls into a flat array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def chain_hash(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with the next value in its sequence."""
    mixed = (
        prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + values
    )  # SplitMix64 constants
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed
