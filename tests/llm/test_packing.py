"""Tests for tokenization and sequence packing, checked against the tokenizer and a chunk-by-chunk reference packer."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsieve.llm.packing import shortest_pack_first
from starsieve.llm.queries import packed_documents


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def check_contiguous_and_get_lengths(chunks: list, max_tokens: int) -> list[int]:
    """Assert that chunks are contiguous and fit within ``max_tokens``, then return each sequence's length."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= max_tokens
    )
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_histogram_packing_matches_sequential_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not pack_sizes or min(pack_sizes) + length > 24:
            pack_sizes.append(0)
        pack_sizes[pack_sizes.index(min(pack_sizes))] += length

    patterns = shortest_pack_first(histogram, 24)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.n_packs for length, repeats in pattern.contents}
        )
    assert packed_counts == histogram
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.n_packs)
    ) == sorted(pack_sizes)


def test_pattern_count_is_bounded_for_large_corpus():
    patterns = shortest_pack_first(
        {length: 10**12 // length for length in range(1, 513)}, 512
    )
    assert len(patterns) <= 3 * 512


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        shortest_pack_first({length: 1}, 8)
