"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and each pair of centroids defines a cell. A query
probes cells in order of summed distance, and their entries are reranked by exact cosine similarity.
The number of cells to probe is calibrated to reach a target recall against exhaustive search.

Entries are ordered by cell and split into equal-sized shards, so a large cell spans several shards.
Queries are routed to the shards that hold their cells, and each shard returns only its top-k results.
"""

import heapq
from collections.abc import Iterator
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.batches import offsets, positions_in_segments, run_starts
from starsieve.llm.tables import shuffle_partitions
from starsieve.operators.arrays import lists_to_matrix
from starsieve.operators.skew import GroupSummary
from starsieve.settings import ConfigLimit
from starsieve.workspace import scratch_folder, store, temporary_scratch

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 10

# Number of queries processed against a shard at once. A shard is replicated once per block of queries that probe it.
QUERY_BLOCK_SIZE = ConfigLimit("spark.starsieve.queryBlock", 4096)

NEIGHBORS_SCHEMA = "query_id long, rank int, vec_id long, score double"


class Codebooks(NamedTuple):
    """Equal-sized sets of centroids for the first and second half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) ** 2

    def distances(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half to its centroids, up to a per-vector constant."""
        first_half, second_half = _normalize_and_split(vectors, self.width)
        return _distances(first_half, self.first), _distances(second_half, self.second)


class MultiIndex(NamedTuple):
    codebooks: Codebooks
    cell_edges: Broadcast  # start offset of each cell's entries; at most MAX_CENTROIDS squared cells
    entries: DataFrame  # vec_id, vector and cell


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest candidates for each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (cosine similarity).

    A candidate with the same id as the query is skipped, and ties are broken by the smaller id. If there
    are fewer than ``k`` candidates, all are returned. Vectors that are null, empty or all zero, or that contain
    a null or non-finite value, are ignored. Only vectors of the same dimension are compared. Duplicate
    rows count once, and empty input gives empty output. Only the result is left in the shared folder.
    """
    output_path = scratch_folder(queries.sparkSession, "neighbors")
    with temporary_scratch(queries.sparkSession):
        queries, candidates = (
            store(select_valid_vectors(df, id_column, vector_column))
            for df in (queries, candidates)
        )
        return store(_search_by_dimension(queries, candidates, k, recall), output_path)


def _search_by_dimension(
    queries: DataFrame, candidates: DataFrame, k: int, recall: float
) -> DataFrame:
    dim_col = F.size("vector")
    results = [queries.sparkSession.createDataFrame([], NEIGHBORS_SCHEMA)]
    for (dim,) in (
        queries.select(dim_col)
        .distinct()
        .intersect(candidates.select(dim_col).distinct())
        .collect()
    ):
        index = build_index(candidates.filter(dim_col == dim))
        dim_queries = queries.filter(dim_col == dim)
        results.append(
            search(
                index, dim_queries, k, cells_for_recall(index, dim_queries, k, recall)
            ).drop("cell")
        )
    return reduce(DataFrame.union, results[1:] or results)


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return one finite, non-zero vector per non-null id, as ``vec_id`` and a ``vector`` of doubles."""
    return (
        df.select(
            F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
        )
        .toDF("vec_id", "vector")
        .filter(
            "vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def build_index(
    vectors: DataFrame, sample_rows: int = 16384, seed: int = 0
) -> MultiIndex:
    """Index valid vectors of a single dimension, fitting the centroids on at most ``sample_rows`` of them."""
    n_vectors = vectors.count()
    sample = (
        _sample(vectors, n_vectors, sample_rows).toArrow()["vector"].combine_chunks()
    )
    n_centroids = min(
        isqrt(n_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(sample)
    )
    rng = np.random.default_rng(seed)
    codebooks = Codebooks(
        *(
            _fit_centroids(half, n_centroids, rng)
            for half in _normalize_and_split(sample, len(sample[0]))
        )
    )

    @F.arrow_udf("int")
    def assign_cell(batch: pa.Array) -> pa.Array:
        first_dists, second_dists = codebooks.distances(batch)
        return pa.array(
            first_dists.argmin(axis=1) * n_centroids + second_dists.argmin(axis=1),
            pa.int32(),
        )

    entries = store(vectors.withColumn("cell", assign_cell("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(
        codebooks,
        vectors.sparkSession.sparkContext.broadcast(offsets(cell_sizes)),
        entries,
    )


def cells_for_recall(
    index: MultiIndex, queries: DataFrame, k: int, recall: float, sample_rows: int = 256
) -> int:
    """Return the minimum number of cells to probe to reach ``recall`` on a sample of up to ``sample_rows`` queries."""
    sample = store(_sample(queries, queries.count(), sample_rows))
    ground_truth = search(index, sample, k, index.codebooks.n_cells).toArrow()
    sample_table = sample.toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    probe_depths = []
    distances = index.codebooks.distances(sample_table["vector"].combine_chunks())
    for query_id, first_dists, second_dists in zip(
        sample_table["vec_id"].to_numpy(), *distances
    ):
        cell_dists = np.add.outer(first_dists, second_dists).ravel()
        probe_depths += [
            np.count_nonzero(cell_dists <= cell_dists[cell])
            for cell in cells[query_ids == query_id]
        ]
    return int(np.quantile(probe_depths or [1], recall, method="higher"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    n_cells: int,
    shard_entries: int = 4096,
) -> DataFrame:
    """Probe each query's ``n_cells`` nearest cells, and more if needed to find ``k`` candidates.

    Returns the columns of :func:`nearest_neighbors` plus each neighbour's ``cell``. Probing all cells
    is equivalent to exhaustive search.
    """
    cell_edges = index.cell_edges
    width = index.codebooks.width
    n_partitions = shuffle_partitions(queries)

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        start = cell_edges.value[cells.to_numpy()]
        end = cell_edges.value[cells.to_numpy() + 1]
        return pa.array((start + id_hashes.to_numpy() % (end - start)) // shard_entries)

    def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(probes, entries, width, k)

    probes = store(
        _route_queries(
            index,
            queries.repartition(n_partitions, "vec_id"),
            k + 1,
            n_cells,
            shard_entries,
        )
    )
    probe_counts = GroupSummary(
        store(probes.groupBy("shard").count()), "count", stored=True
    )
    last_block_sql = f"(count - 1) div {QUERY_BLOCK_SIZE.of(queries)}"
    probes = probe_counts.attach(probes, ["shard"]).withColumn(
        "block", F.expr(f"pmod(xxhash64(query_id), {last_block_sql} + 1)")
    )
    entries = probe_counts.attach(
        index.entries.withColumn("shard", assign_shard("cell", F.xxhash64("vec_id"))),
        ["shard"],
    )
    entries = entries.withColumn(
        "block", F.expr(f"explode(sequence(0L, {last_block_sql}))")
    )
    cogroup_keys = ("shard", "block")
    probes, entries = (
        df.drop("count").repartition(n_partitions, *cogroup_keys).groupBy(*cogroup_keys)
        for df in (probes, entries)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        probes.cogroup(entries)
        .applyInArrow(rerank, "query_id long, vec_id long, score double, cell int")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
            "cell",
        )
        .filter(F.col("rank") <= k)
    )


def traverse_cells(first_dists: np.ndarray, second_dists: np.ndarray) -> Iterator[int]:
    """Lazily yield cells in ascending order of summed distance, keeping only the frontier in a heap."""
    rows = np.argsort(first_dists).tolist()
    columns = np.argsort(second_dists).tolist()
    first_dists = first_dists[rows].tolist()
    second_dists = second_dists[columns].tolist()
    n = len(rows)
    frontier = [(first_dists[0] + second_dists[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * n + columns[j]
        if j == 0 and i + 1 < n:
            heapq.heappush(frontier, (first_dists[i + 1] + second_dists[0], i + 1, 0))
        if j + 1 < n:
            heapq.heappush(frontier, (first_dists[i] + second_dists[j + 1], i, j + 1))


def _route_queries(
    index: MultiIndex,
    queries: DataFrame,
    min_entries: int,
    n_cells: int,
    shard_entries: int,
) -> DataFrame:
    """Return one row per query and probed shard, with the ``cells`` to scan in that shard."""
    codebooks = index.codebooks
    cell_edges = index.cell_edges

    def select_cells(
        first_dists: np.ndarray, second_dists: np.ndarray, cell_sizes: list[int]
    ) -> np.ndarray:
        if n_cells >= codebooks.n_cells:
            return np.flatnonzero(cell_sizes)
        cells, n_entries = [], 0
        for n_probed, cell in enumerate(
            traverse_cells(first_dists, second_dists), start=1
        ):
            if cell_sizes[cell]:
                cells.append(cell)
                n_entries += cell_sizes[cell]
            if n_probed >= n_cells and n_entries >= min_entries:
                break
        return np.sort(cells)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_offsets = cell_edges.value
        cell_sizes = np.diff(cell_offsets).tolist()
        for batch in batches:
            for row, (first_dists, second_dists) in enumerate(
                zip(*codebooks.distances(batch["vector"]))
            ):
                cells = select_cells(first_dists, second_dists, cell_sizes)
                first_shards = cell_offsets[cells] // shard_entries
                shards_per_cell = (
                    (cell_offsets[cells + 1] - 1) // shard_entries - first_shards + 1
                )
                shards = np.repeat(
                    first_shards, shards_per_cell
                ) + positions_in_segments(shards_per_cell)
                starts = run_starts(shards)
                cells = np.repeat(cells, shards_per_cell).astype(np.int32)
                cell_lists = pa.ListArray.from_arrays(
                    np.append(starts, len(shards)), cells
                )
                probes = batch.take(np.full(len(starts), row)).append_column(
                    "shard", pa.array(shards[starts])
                )
                yield probes.append_column("cells", cell_lists)

    return queries.selectExpr("vec_id AS query_id", "vector").mapInArrow(
        route, "query_id long, vector array<double>, shard long, cells array<int>"
    )


def _rerank(probes: pa.Table, entries: pa.Table, width: int, k: int) -> pa.Table:
    """Return the top ``k`` entries from each probe's cells. Identical vectors get bit-identical scores."""
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    vectors, norms = _rescale_vectors(entries["vector"].combine_chunks(), width)
    result_query_ids, rows, scores = [], [], []
    queries = zip(
        query_ids,
        *_rescale_vectors(probes["vector"].combine_chunks(), width),
        probes["cells"],
    )
    for query_id, query, norm, probed_cells in queries:
        probed_cells = probed_cells.values.to_numpy()
        starts = np.searchsorted(cells, probed_cells)
        sizes = np.searchsorted(cells, probed_cells, "right") - starts
        candidates = np.repeat(starts, sizes) + positions_in_segments(sizes)
        candidates = candidates[ids[candidates] != query_id]
        cosines = np.einsum("ij,j->i", vectors[candidates], query) / (
            norms[candidates] * norm
        )
        shortlist = (
            np.flatnonzero(cosines >= np.partition(cosines, -k)[-k])
            if len(candidates) > k
            else np.arange(len(candidates))
        )
        top_k = shortlist[
            np.lexsort((ids[candidates[shortlist]], -cosines[shortlist]))[:k]
        ]
        result_query_ids += [query_id] * len(top_k)
        rows += candidates[top_k].tolist()
        scores += cosines[top_k].tolist()
    rows = np.array(rows, np.int64)
    return pa.table(
        {
            "query_id": np.array(result_query_ids, np.int64),
            "vec_id": ids[rows],
            "score": np.array(scores),
            "cell": cells[rows],
        }
    )


def _sample(vectors: DataFrame, n_vectors: int, n_rows: int) -> DataFrame:
    """Deterministically sample at most ``n_rows`` rows by hashing their ids."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_vectors, 1)))
    return (
        vectors.filter(hash_bucket < n_rows + 64)
        .orderBy(hash_bucket, "vec_id")
        .limit(n_rows)
    )


def _rescale_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms.

    Scaling by a power of two preserves cosine similarity and avoids overflow and underflow when squaring.
    """
    matrix = lists_to_matrix(vectors, width)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _normalize_and_split(vectors: pa.Array, width: int) -> list[np.ndarray]:
    matrix, norms = _rescale_vectors(vectors, width)
    return np.array_split(matrix / norms[:, None], 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_centroids(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    unique_points = rng.permutation(np.unique(points, axis=0))
    centroids = unique_points[np.arange(n_centroids) % len(unique_points)]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
