"""Test the Elias-Fano encoded trie against plain arrays, and the language model against a dict-based reference."""

import zlib
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starsieve.llm.elias_fano import EliasFano, encode
from starsieve.llm.ngram_trie import PROBABILITIES, quantise
from starsieve.llm.parcels import FAN_OUT, SHARD_TASKS
from starsieve.llm.queries import document_likelihoods
from starsieve.settings import BROADCAST_BYTES

BEGIN, END = " begin", " end"


def generate_markov_texts(n: int, seed: int) -> list[str]:
    """Generate synthetic texts in which each word largely depends on the previous one and one phrase is very frequent."""
    rng, texts = np.random.default_rng(seed), []
    for _ in range(n):
        word_ids = np.cumsum(
            rng.choice([1, 2, 37], rng.integers(1, 60), p=[0.7, 0.2, 0.1])
        ) + rng.integers(300)
        texts.append(
            " ".join(
                f"of the W{word_id % 300}" if word_id % 4 == 0 else f"w{word_id % 300}"
                for word_id in word_ids
            )
        )
    return texts


@settings(deadline=None)
@given(st.data(), st.sampled_from([5, 2**20, 2**63 - 1]))
def test_elias_fano_random_access_and_successor_match_numpy(data, max_value):
    values = np.array(
        sorted(data.draw(st.lists(st.integers(0, max_value), max_size=80))), np.int64
    )
    targets = np.array(
        [*values, *data.draw(st.lists(st.integers(0, max_value), min_size=1))], np.int64
    )
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in "ab")
    encoded = EliasFano(encode(values))
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    positions, is_match = encoded.successor(
        targets, np.full(len(targets), start), np.full(len(targets), end)
    )
    assert (
        positions.tolist()
        == (start + np.searchsorted(values[start:end], targets)).tolist()
    )
    assert is_match.tolist() == np.isin(targets, values[start:end]).tolist()


def test_encoded_size_and_quantization_error_are_bounded():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    assert 8 * len(encode(values)) / len(values) < 10.1
    exact_probs = np.logspace(-12, 0, 5000)
    assert (
        np.abs(np.log10(PROBABILITIES[quantise(exact_probs)] / exact_probs)).max()
        < 0.055
    )
