"""Tests for splitting the crowded cells around a bright source into chunks."""

import pytest

from starsieve.operators.matching.crowded import coalesce_chunks
from starsieve.settings import TASK_ROWS
from starsieve.workspace import setting


@pytest.mark.parametrize(
    "n_tasks, task_rows, sizes",
    [(1, 900, [400] * 3), (24, 900, [400] * 3), (4, 400, [200] * 6)],
)
def test_chunks_per_cell_are_bounded_regardless_of_partition_count(
    spark, n_tasks, task_rows, sizes
):
    df = spark.range(0, 2400, 1, n_tasks).selectExpr(
        "id", "id DIV 1200 AS _cell", "monotonically_increasing_id() DIV 8 AS piece"
    )
    with setting(spark, TASK_ROWS.key, str(task_rows)):
        coalesced_rows = sorted(coalesce_chunks(df, "piece").collect())
    assert [row.id for row in coalesced_rows] == list(range(2400))
    assert [row.piece for row in coalesced_rows] == [
        chunk_no for chunk_no, size in enumerate(sizes) for _ in range(size)
    ] * 2
