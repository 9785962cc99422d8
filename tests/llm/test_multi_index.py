"""Test nearest-neighbor search against exhaustive search in NumPy."""

import os
from collections import defaultdict

import numpy as np
import pytest

from starsieve.llm.multi_index import (
    search,
    traverse_cells,
)
from starsieve.llm.queries import embedding_neighbors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def check_ranking_and_get_recall(
    rows: list, vectors: dict[int, np.ndarray], query_ids: list[int], k: int = 5
) -> float:
    """Assert that the rows are ranked by exact cosine similarity, and return recall@k."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    for query_id, neighbors in rows_by_query.items():
        cosines = dict(
            zip(
                vectors,
                (unit_vectors * vectors[query_id]).sum(axis=1)
                / np.linalg.norm(vectors[query_id]),
            )
        )
        del cosines[query_id]
        assert [
            row.rank
            for row in sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, k + 1))
        assert [row.score for row in neighbors] == pytest.approx(
            [cosines[row.vec_id] for row in neighbors], abs=1e-14
        )
        hits += len(
            {row.vec_id for row in neighbors}
            & set(sorted(cosines, key=lambda vec_id: (-cosines[vec_id], vec_id))[:k])
        )
    return hits / (k * len(rows_by_query))


def test_traverse_cells_orders_by_summed_distance():
    first_distances, second_distances = np.random.default_rng(0).random((2, 9))
    assert (
        list(traverse_cells(first_distances, second_distances))
        == np.argsort(
            np.add.outer(first_distances, second_distances), axis=None
        ).tolist()
    )
