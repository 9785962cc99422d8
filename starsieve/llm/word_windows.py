"""Tokenize texts into blocks of sliding n-gram windows for language model counting and lookup.

Each text is ASCII-lowercased, split on ASCII whitespace, and wrapped in begin and end tokens. A window of
``order`` tokens starts at every token and is padded if it extends past the end of the text. A block holds
either several complete texts or one segment of a very long text, so its size is always bounded.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsieve.llm.batches import (
    split_byte_segments,
    chain_hash,
    offsets,
    run_slices,
    split_words,
    chunk_text_batches,
)
from starsieve.llm.ngram_trie import Crown, word_ids
from starsieve.llm.parcels import SHARD_DTYPE
from starsieve.settings import ConfigLimit

# Maximum size of a text that is processed unsplit. Longer texts are split into segments of a quarter of this size.
WHOLE_TEXT_BYTES = ConfigLimit("spark.starsieve.wholeTextBytes", 5 << 20)

# Assumed bytes per word when sampling windows from the segments of a long text.
_WORD_BYTES = 6

_SPECIAL_TOKEN_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(name) for name in (b" begin", b" end", b" filler")],
    np.uint64,
)


class WindowBlock(NamedTuple):
    order: int
    fingerprints: np.ndarray  # hash of each distinct token
    tokens: np.ndarray  # token sequence, as indices into fingerprints
    starts: np.ndarray  # start offset of each window in tokens
    sizes: np.ndarray  # number of windows in each text
    n_repeated: int = (
        0  # number of leading windows that overlap with the previous block
    )

    def words(self, starts: np.ndarray, depth: int) -> np.ndarray:
        """Return the fingerprint of the word at offset ``depth`` in each window."""
        return self.fingerprints[self.tokens[starts + depth]]

    def distinct_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate windows, returning a start offset per distinct window in sorted order and the inverse index."""
        keys = self.tokens[self.starts]
        base = int(self.tokens.max()) + 1
        for depth in range(1, self.order):
            if int(keys.max()) * base >= 1 << 62:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * base + self.tokens[self.starts + depth]
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        starts = np.empty(len(unique_keys), np.int64)
        starts[inverse] = self.starts
        return starts, inverse

    def through_crown(
        self, starts: np.ndarray, trie_top: Crown
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, yield the indices of windows whose prefix is a context in ``trie_top``, and of those contexts."""
        window_indices = np.arange(len(starts))
        context_indices = np.zeros(len(starts), np.int64)
        yield window_indices, context_indices
        for depth in range(self.order - 1):
            ids = word_ids(self.words(starts[window_indices], depth), depth)
            context_indices = trie_top.find(
                chain_hash(trie_top.keys[context_indices], ids)
            )
            window_indices = window_indices[context_indices >= 0]
            context_indices = context_indices[context_indices >= 0]
            yield window_indices, context_indices

    def routed(
        self, starts: np.ndarray, trie_top: Crown, n_shards: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the given windows as one column of word IDs per position, along with each window's shard."""
        shard_keys = np.empty(len(starts), np.uint64)
        for depth, (window_indices, context_indices) in enumerate(
            self.through_crown(starts, trie_top)
        ):
            shard_keys[window_indices] = chain_hash(
                trie_top.keys[context_indices],
                self.words(starts[window_indices], depth),
            )
        ids = [
            word_ids(self.words(starts, depth), depth) for depth in range(self.order)
        ]
        return ids, (shard_keys % np.uint64(n_shards)).astype(SHARD_DTYPE)

    def shared_words(self, starts: np.ndarray) -> np.ndarray:
        """Return the common prefix length, in words, between each of the given distinct windows and the previous one."""
        prefix_lengths = np.zeros(len(starts), np.uint8)
        prefix_matches = True
        for depth in range(self.order - 1):
            prefix_matches = prefix_matches & (
                np.diff(self.tokens[starts + depth]) == 0
            )
            prefix_lengths[1:] += prefix_matches
        return prefix_lengths


def block_from_texts(texts: pa.Array, order: int) -> WindowBlock:
    words = split_words(pc.ascii_lower(texts))
    begin_token, end_token, pad_token = len(words.vocabulary) + np.arange(
        len(_SPECIAL_TOKEN_HASHES)
    )
    separator = [end_token, *[pad_token] * (order - 1), begin_token]
    insert_positions = np.repeat(offsets(words.counts)[1:], len(separator))
    tokens = np.append(
        begin_token,
        np.insert(words.codes, insert_positions, np.tile(separator, len(texts))),
    )[:-1]
    fingerprints = np.append(words.fingerprints(), _SPECIAL_TOKEN_HASHES)
    return WindowBlock(
        order,
        fingerprints,
        tokens,
        np.flatnonzero(tokens != pad_token),
        words.counts + 2,
    )


def block_from_tokens(tokens: np.ndarray, sizes: np.ndarray, order: int) -> WindowBlock:
    """Rebuild a :func:`block_from_texts` block without its fingerprints. Window equality and ordering are preserved."""
    pad_token = tokens[-1]
    return WindowBlock(
        order,
        np.empty(0, np.uint64),
        tokens.astype(np.int64),
        np.flatnonzero(tokens != pad_token),
        sizes,
    )


def iter_text_blocks(
    text: pa.StringScalar, order: int, max_text_bytes: int, overlap: int = 0
) -> Iterator[WindowBlock]:
    """Yield the windows of one text in order, in blocks that each repeat up to ``overlap`` preceding windows."""
    segments = (
        split_words(pc.ascii_lower(segment))
        for segment in _split_text(text, max_text_bytes)
    )
    suffix_hashes = np.repeat(_SPECIAL_TOKEN_HASHES[1:], [1, order - 1])
    buffer, n_repeated = _SPECIAL_TOKEN_HASHES[:1], 0
    for token_hashes in chain(
        (words.fingerprints()[words.codes] for words in segments), [suffix_hashes]
    ):
        buffer = np.concatenate([buffer, token_hashes])
        if (n_windows := len(buffer) - order + 1) > n_repeated:
            yield WindowBlock(
                order,
                *np.unique(buffer, return_inverse=True),
                np.arange(n_windows),
                np.array([n_windows]),
                n_repeated,
            )
            n_repeated = min(overlap, n_windows)
            buffer = buffer[n_windows - n_repeated :]


def iter_window_blocks(
    batches: Iterable[pa.RecordBatch], order: int, block_bytes: int, max_text_bytes: int
) -> Iterator[WindowBlock]:
    """Yield blocks that cover every window of the ``text`` column exactly once."""
    for texts, is_long in _batch_texts(batches, block_bytes, max_text_bytes):
        yield from (
            iter_text_blocks(texts[0], order, max_text_bytes)
            if is_long
            else [block_from_texts(texts, order)]
        )


def sample_windows(
    batches: Iterable[pa.RecordBatch],
    order: int,
    block_bytes: int,
    max_text_bytes: int,
    samples_per_byte: float,
    seed: int,
) -> Iterator[tuple[WindowBlock, np.ndarray]]:
    """Yield blocks with the start offsets of randomly sampled windows, about ``samples_per_byte`` per byte of text."""
    rng = np.random.default_rng(seed)
    for texts, is_long in _batch_texts(batches, block_bytes, max_text_bytes):
        if is_long:
            for block in iter_text_blocks(texts[0], order, max_text_bytes):
                yield block, rng.choice(
                    block.starts,
                    rng.poisson(len(block.starts) * _WORD_BYTES * samples_per_byte),
                )
        elif n_samples := rng.poisson(
            (pc.sum(pc.binary_length(texts)).as_py() + len(texts)) * samples_per_byte
        ):
            block = block_from_texts(texts, order)
            yield block, rng.choice(block.starts, n_samples)


def _batch_texts(
    batches: Iterable[pa.RecordBatch], block_bytes: int, max_text_bytes: int
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield ``(texts, is_long)`` pairs, batching consecutive short texts and yielding each long text separately."""
    for chunk in chunk_text_batches(batches, block_bytes):
        is_long = pc.binary_length(chunk["text"]).to_numpy() > max_text_bytes
        for rows in run_slices(np.cumsum(is_long) * 2 + is_long):
            yield chunk["text"][rows], is_long[rows.start]


def _split_text(text: pa.StringScalar, max_text_bytes: int) -> Iterator[pa.Array]:
    return split_byte_segments(text.as_buffer(), max_text_bytes // 4 + 1)
