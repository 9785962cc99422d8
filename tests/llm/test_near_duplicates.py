"""Test near-duplicate grouping against brute-force pairwise comparison. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from starsieve.llm.minhash import MinHash
from starsieve.llm.queries import near_duplicate_documents
from starsieve.llm.queries_sql import NEAR_DUPLICATE_GROUPS


def reference_component_ids(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def replace_random_words(
    words: list[str], n_edits: int, rng: np.random.Generator
) -> list[str]:
    edit_positions = set(rng.choice(len(words), n_edits, replace=False))
    return [
        f"x{rng.integers(10**9)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_collision_rates_match_theory_at_jaccard_threshold():
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{pair_id}-{i}" for i in range(start, start + 45))
        for pair_id in range(2000)
        for start in (0, 5)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    hash_matches = signatures[::2] == signatures[1::2]
    band_matches = hash_matches.reshape(2000, minhash.bands, -1).all(axis=2)
    assert (hash_matches.mean(), band_matches.mean()) == pytest.approx(
        (0.8, 0.8**6), abs=0.006
    )
    assert band_matches.any(axis=1).all()
