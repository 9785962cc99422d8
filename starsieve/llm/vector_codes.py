"""Compress vectors to one byte per subvector using product quantization (Jégou et al., 2011).

Each subspace has a codebook, fitted by k-means over all vectors in exact integer arithmetic, so the result is
independent of partitioning. Norm-of-sum bounds (Newling and Fleuret, 2016) avoid most full codebook scans.

Each subvector stores its distances to its assigned and second-nearest centroids, along with the iteration in
which each was computed. All earlier codebooks are retained, so a bound is loosened only by a centroid's net
displacement since that iteration, which never exceeds the sum of its per-iteration moves.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import finite_vector_sql
from starsieve.llm.batches import from_binary, to_binary
from starsieve.operators.arrays import lists_to_matrix, matrix_to_lists
from starsieve.settings import MODEL_BYTES
from starsieve.workspace import store, temporary_tables

# Per-subvector state: the assigned centroid (entry), the distances to it (own) and to the second-nearest
# centroid (rival), and the iteration in which each distance was computed.
BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("own", "<f4"),
        ("own_round", "<u2"),
        ("rival", "<f4"),
        ("rival_round", "<u2"),
    ]
)
COMPONENT_DTYPE = np.dtype("<i4")

# Bounds must hold by this factor, to allow for rounding error in distances stored in single precision.
_BOUND_SAFETY_FACTOR = 1 + 1e-6

# Full codebook scans run in slices of about this many element-wise differences.
_SLICE_VALUES = 1 << 18


class CompressedVectors(NamedTuple):
    codes: DataFrame
    codebooks: np.ndarray  # integers, indexed by subspace, centroid and component
    scale: int
    scans: list[
        int
    ]  # number of subvectors that needed a full codebook scan in each assignment step


def compress_vectors(
    vectors: DataFrame,
    n_subvectors: int = 8,
    n_centroids: int = 16,
    n_iterations: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Fit the codebooks and encode every vector.

    Each component x is quantized to floor(scale * x). Codebooks are initialized from the ``n_centroids`` vectors
    with the smallest ids, or from all vectors if there are fewer. Each iteration assigns every subvector to its
    nearest centroid (lowest index on ties) and moves each non-empty cluster's centroid to its mean, rounded down.

    ``codes`` has ``vec_id``, ``code`` (one byte per subvector), ``error`` (the squared reconstruction error,
    in scaled units) and the struct ``carried``, which holds the pass-through columns named in ``carry``.

    Rows with a null id are dropped, as are vectors that are null or empty, contain a null or non-finite component,
    or do not have the most common dimension. Duplicate rows are each counted and encoded. Empty input returns no
    rows and empty codebooks. Raises ``ValueError`` if a squared distance could overflow 64 bits.
    """
    if not (
        n_subvectors > 0
        and 0 < n_centroids <= 256
        and 0 <= n_iterations < 1 << 16
        and scale > 0
    ):
        raise ValueError(
            "Expected positive parts and scale, 1 to 256 entries, and 0 to 65,535 rounds."
        )
    spark = vectors.sparkSession
    valid_df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.struct(*carry or [id_column]).alias("carried"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter(f"vec_id IS NOT NULL AND {finite_vector_sql('vector', 'size(vector)')}")
    codes_schema = valid_df.selectExpr(
        "vec_id", "carried", "binary(NULL) AS code", "bigint(NULL) AS error"
    ).schema
    state_schema = valid_df.selectExpr(
        "vec_id",
        "carried",
        "binary(NULL) AS vector",
        "binary(NULL) AS bounds",
        "CAST(NULL AS array<long>) AS tally",
    ).schema

    width = _infer_and_validate_width(valid_df, n_subvectors, scale)
    if not width:
        return CompressedVectors(
            spark.createDataFrame([], codes_schema),
            np.empty((n_subvectors, 0, 0), np.int64),
            scale,
            [],
        )
    if 8 * (n_iterations + 1) * n_centroids * width > MODEL_BYTES.of(valid_df):
        raise ValueError(
            f"The codebooks of {n_iterations} rounds exceed {MODEL_BYTES.key}."
        )
    state = valid_df.filter(F.size("vector") == width)
    seed_vectors = (
        state.select("vec_id", "vector")
        .orderBy("vec_id", "vector")
        .limit(n_centroids)
        .toArrow()
    )
    history = [
        _to_subvectors(
            seed_vectors["vector"].combine_chunks(), n_subvectors, scale
        ).swapaxes(0, 1)
    ]
    scans = []

    # Write each iteration's bounds to shared storage, then delete those of the previous iteration.
    with ExitStack() as temp_tables:
        for _ in range(n_iterations):
            with temp_tables.pop_all():
                materialize = temp_tables.enter_context(temporary_tables(spark))
                state = materialize(
                    state.mapInArrow(
                        partial(_fit_round, np.array(history), scale), state_schema
                    )
                )
            codebooks, n_scans = _update_codebooks(state, history[-1])
            history.append(codebooks)
            scans.append(n_scans)
            state = state.drop("tally")
        codes = store(
            state.mapInArrow(
                partial(_encode_batches, np.array(history), scale), codes_schema
            )
        )
    return CompressedVectors(codes, history[-1], scale, scans)


def decompress(code: Column, codebooks: np.ndarray, scale: int) -> Column:
    """Reconstruct a vector from its code, in the original units. Returns null for a null code."""

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        n_subvectors = len(codebooks)
        centroid_ids = from_binary(
            codes.fill_null(bytes(n_subvectors)), np.uint8
        ).reshape(-1, n_subvectors)
        vectors = (
            codebooks[np.arange(n_subvectors), centroid_ids].reshape(len(codes), -1)
            + 0.5
        ) / scale
        return matrix_to_lists(
            vectors, null=codes.is_null().to_numpy(zero_copy_only=False)
        )

    return decode(code)


def reassign(subvectors: np.ndarray, bounds: np.ndarray, history: np.ndarray) -> int:
    """Update one subspace's ``bounds`` in place for its latest codebook and return the number of full scans.

    ``history`` holds the subspace's codebook for each iteration. A subvector needs no distance computation if its
    bounds prove that its centroid is strictly nearest, and only one if they do after recomputing that distance.
    """
    iteration = len(history) - 1
    codebook = history[-1]
    displacement = np.linalg.norm(history - codebook, axis=2)
    second_largest, largest = np.sort(np.pad(displacement, ((0, 0), (1, 0))))[:, -2:].T[
        :, :, None
    ]
    max_other_displacement = np.where(displacement == largest, second_largest, largest)

    def bounds_overlap(row_bounds: np.ndarray) -> np.ndarray:
        slack = (
            displacement[row_bounds["own_round"], row_bounds["entry"]]
            + max_other_displacement[row_bounds["rival_round"], row_bounds["entry"]]
        )
        return (row_bounds["own"] + slack) * _BOUND_SAFETY_FACTOR >= row_bounds["rival"]

    candidates = np.flatnonzero(bounds_overlap(bounds))
    bounds["own"][candidates] = np.sqrt(
        _squared_norms(subvectors[candidates] - codebook[bounds["entry"][candidates]])
    )
    bounds["own_round"][candidates] = iteration
    candidates = candidates[bounds_overlap(bounds[candidates])]

    for rows in np.array_split(
        candidates, len(candidates) * codebook.size // _SLICE_VALUES + 1
    ):
        squared_distances = _squared_norms(subvectors[rows, None] - codebook)
        nearest_two = np.partition(
            np.pad(
                np.sqrt(squared_distances), ((0, 0), (0, 1)), constant_values=np.inf
            ),
            1,
        )
        bounds["entry"][rows], bounds["rival_round"][rows] = (
            squared_distances.argmin(axis=1),
            iteration,
        )
        bounds["own"][rows], bounds["rival"][rows] = (
            nearest_two[:, 0],
            nearest_two[:, 1],
        )
    return len(candidates)


def _infer_and_validate_width(df: DataFrame, n_subvectors: int, scale: int) -> int:
    """Validate and return the most common vector dimension (the larger on ties), or 0 if there are no vectors."""
    most_common = (
        df.groupBy(F.size("vector").alias("width"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max(greatest(array_max(vector), -array_min(vector))) AS largest"),
        )
        .orderBy(F.desc("n"), F.desc("width"))
        .first()
    )
    if most_common is None:
        return 0
    width, _, max_magnitude = most_common
    if width % n_subvectors:
        raise ValueError(
            f"Vectors of {width} components cannot be cut into {n_subvectors} equal parts."
        )
    if 2 * (max_magnitude * scale + 1) > isqrt((2**63 - 1) // width):
        raise ValueError(
            f"A component of {max_magnitude} is too large for exact distances at scale {scale}."
        )
    return width


def _to_subvectors(vectors: pa.Array, n_subvectors: int, scale: int) -> np.ndarray:
    """Convert raw vectors, or those packed by an earlier iteration, to integers indexed by row, subspace and component."""
    if pa.types.is_list(vectors.type):
        components = np.floor(lists_to_matrix(vectors, len(vectors[0])) * scale)
    else:
        components = from_binary(vectors, COMPONENT_DTYPE)
    return components.astype(np.int64).reshape(len(vectors), n_subvectors, -1)


def _assign_batch(
    batch: pa.RecordBatch, history: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a batch's subvectors, their bounds under the latest codebooks, and the number of full scans."""
    subvectors = _to_subvectors(batch["vector"], history.shape[1], scale)
    bounds = np.zeros(subvectors.shape[:2], BOUNDS_DTYPE)
    if len(history) > 1:
        bounds[:] = from_binary(batch["bounds"], BOUNDS_DTYPE).reshape(bounds.shape)
    return (
        subvectors,
        bounds,
        sum(
            reassign(subvectors[:, i], bounds[:, i], history[:, i])
            for i in range(subvectors.shape[1])
        ),
    )


def _fit_round(
    history: np.ndarray, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one k-means assignment step and yield the rows with updated bounds.

    The first row of each batch holds the batch's partial aggregates in ``tally``: the number of full scans,
    followed by each centroid's count and component sums.
    """
    _, n_subvectors, n_centroids, subvector_width = history.shape
    for batch in batches:
        subvectors, bounds, n_scans = _assign_batch(batch, history, scale)
        flat_centroid_ids = (
            bounds["entry"] + n_centroids * np.arange(n_subvectors)
        ).ravel()
        totals = np.zeros((1 + subvector_width, n_subvectors * n_centroids), np.int64)
        for total, values in zip(
            totals, [1, *subvectors.reshape(-1, subvector_width).T]
        ):
            np.add.at(total, flat_centroid_ids, values)
        partial_sums = np.append(n_scans, totals.T)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "carried": batch["carried"],
                "vector": to_binary(subvectors.astype(COMPONENT_DTYPE), row_offsets),
                "bounds": to_binary(bounds.view(np.uint8), row_offsets),
                "tally": pa.ListArray.from_arrays(
                    np.minimum(row_offsets, 1) * len(partial_sums), partial_sums
                ),
            }
        )


def _update_codebooks(
    state: DataFrame, codebooks: np.ndarray
) -> tuple[np.ndarray, int]:
    """Merge the partial aggregates and return the updated codebooks and the number of full scans.

    Only the ``tally`` column is read, and the result collected to the driver is about the size of the codebooks.
    """
    totals_df = (
        state.select(F.posexplode("tally"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = totals_df.toArrow().sort_by("pos")["total"].to_numpy()
    counts, sums = np.split(totals[1:].reshape(*codebooks.shape[:2], -1), [1], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks), int(
        totals[0]
    )


def _encode_batches(
    history: np.ndarray, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subvectors, bounds, _ = _assign_batch(batch, history, scale)
        reconstructed = history[-1][np.arange(subvectors.shape[1]), bounds["entry"]]
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "carried": batch["carried"],
                "code": to_binary(bounds["entry"], np.arange(len(batch) + 1)),
                "error": _squared_norms(subvectors - reconstructed).sum(axis=1),
            }
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
