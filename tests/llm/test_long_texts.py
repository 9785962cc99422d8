"""Test that chunked processing of long texts matches whole-text processing while using less memory."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from starsieve.llm import tokenizing
from starsieve.llm.minhash import MinHash
from starsieve.llm.word_windows import (
    WHOLE_TEXT_BYTES,
    WindowBlock,
    iter_window_blocks,
    iter_text_blocks,
)

FRAGMENTS = [
    "a",
    "B",
    "it's",
    "naïve",
    "語",
    "7",
    "^",
    "<|endoftext|>",
    " ",
    " ",
    "      ",
    "\n",
    "\t",
    " ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return tokenizing._Encoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )


def to_lists(arrays) -> list[list[int]]:
    return [array.tolist() for array in arrays]


def extract_ngrams(block: WindowBlock) -> list[tuple[int, ...]]:
    return list(
        zip(
            *(block.words(block.starts, depth).tolist() for depth in range(block.order))
        )
    )


def test_windowing_50mb_text_uses_less_memory_than_input():
    passage = " ".join(f"w{i}" for i in range(10_000)) + "\n"
    n_passages = 50_000_000 // len(passage) + 1
    batch = pa.record_batch({"text": [passage * n_passages]})
    tracemalloc.start()
    sizes = [
        len(block.distinct_windows()[1])
        for block in iter_window_blocks([batch], 3, 1 << 20, WHOLE_TEXT_BYTES.default)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(sizes) == 10_000 * n_passages + 2
    assert peak_bytes < batch.nbytes / 2


def test_shingling_50mb_text_uses_less_memory_than_input():
    passage = " ".join(f"w{i}" for i in range(10_000)) + "\n"
    text = pa.array([passage * (50_000_000 // len(passage) + 1)])
    tracemalloc.start()
    shingles, _ = MinHash().shingle_sets(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(shingles, MinHash().shingle_sets(pa.array([passage * 2]))[0])
    assert peak_bytes < text.nbytes / 2
