"""Tests for the tolerance join against a brute-force all-pairs comparison."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from starsieve.operators.matching import (
    Band,
    CellJoin,
    near_any,
    range_sweep,
    within_tolerance,
)
from starsieve.operators.matching.box_tree import BoxTree
from starsieve.operators.matching.range_sweep import summarize_matches
from starsieve.settings import BLOCK_ROWS, TASK_ROWS
from starsieve.workspace import setting
from tests.support import assert_same_rows, fetch, physical_plan

TOLERANCES = {"u": 0.2, "v": Band(0.0, 0.35)}

# Use multiples of 0.05 so that floating-point rounding puts differences on both sides of the tolerance boundary.
point_arrays = arrays(
    float,
    st.tuples(st.integers(1, 70), st.just(2)),
    elements=st.integers(-8, 8).map(lambda i: i * 0.05),
)


def reference_match_matrix(probes: np.ndarray, points: np.ndarray) -> np.ndarray:
    u, v = np.moveaxis(probes[:, None] - points, 2, 0)
    return (np.abs(u) < 0.2) & (v > 0) & (v < 0.35)


def make_random_join_input(seed: int, n: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    spread = rng.choice([0, 2, 10, 100], (n, 1))
    pdf = pd.DataFrame(
        rng.integers(-spread, spread + 1, (n, 2)) * 0.05 + [0, 0.1 * seed],
        columns=["u", "v"],
    )
    return pdf.assign(id=rng.permutation(n), bit=1 << rng.integers(0, 62, n))


@settings(deadline=None, database=None)
@given(point_arrays, point_arrays)
def test_range_sweep_aggregates_match_brute_force(probes, points):
    ids = np.arange(len(points))
    nullable_values = pa.array(ids * 0.5, mask=ids % 3 > 0)
    measures = [
        ("sum", pa.array(ids)),
        ("min", pa.array(ids)),
        ("max", nullable_values),
    ]
    with patch.object(range_sweep, "DIRECT_PAIRS", 0):
        sums, minimums, maximums = summarize_matches(
            probes, points, [(-0.2, 0.2), (0.0, 0.35)], measures
        )
    matches = [ids[row] for row in reference_match_matrix(probes, points)]
    assert sums.to_pylist() == [match_ids.sum() for match_ids in matches]
    assert minimums.to_pylist() == [
        min(match_ids, default=None) for match_ids in matches
    ]
    assert maximums.to_pylist() == [
        max(match_ids[match_ids % 3 == 0] * 0.5, default=None) for match_ids in matches
    ]


@settings(deadline=None, database=None)
@given(point_arrays, point_arrays)
def test_box_tree_finds_nearest_match_and_breaks_ties_by_lowest_id(probes, points):
    ids = np.arange(len(points))[::-1]
    separations = np.abs(probes[:, None] - points).max(axis=2)
    matches = reference_match_matrix(probes, points)
    expected = [
        (i, *min(zip(separations[i, row], ids[row])))
        for i, row in enumerate(matches)
        if row.any()
    ]
    assert (
        list(zip(*BoxTree(points, [(-0.2, 0.2), (0.0, 0.35)]).nearest(probes, ids)))
        == expected
    )


@pytest.mark.parametrize("n_axes", [1, 3, 4])
def test_range_sweep_matches_brute_force_on_source_wider_than_tolerance(n_axes):
    rng = np.random.default_rng(n_axes)
    probes, points = rng.normal(0, 0.1, (2, 2500, n_axes)).round(2)
    bits = 1 << rng.geometric(0.3, len(points)).clip(0, 60)
    measures = [("sum", pa.array(np.ones_like(bits))), ("bit_or", pa.array(bits))]
    counts, bitmasks = summarize_matches(
        probes, points, [(-0.2, 0.2)] * n_axes, measures
    )
    matches = (np.abs(probes[:, None] - points) < 0.2).all(axis=2)
    assert counts.to_pylist() == matches.sum(axis=1).tolist()
    assert bitmasks.to_pylist() == np.bitwise_or.reduce(matches * bits, axis=1).tolist()


def test_range_sweep_lookups_scale_near_linearly(monkeypatch):
    def count_lookups(n: int) -> int:
        lookup_counts = []
        points = np.random.default_rng(0).uniform(0, 0.3, (n, 3))
        monkeypatch.setattr(
            range_sweep._Accumulator,
            "add",
            lambda acc, probes, values: lookup_counts.append(len(probes)),
        )
        summarize_matches(
            points, points, [(-0.2, 0.2)] * 3, [("sum", pa.array(np.ones(n, int)))]
        )
        return sum(lookup_counts)

    monkeypatch.setattr(range_sweep, "DIRECT_PAIRS", 0)
    assert count_lookups(64_000) < 2 * 16 * count_lookups(4_000)


def test_box_tree_prunes_subtrees_of_tied_matches(monkeypatch):
    n = 4096
    comparison_counts = []
    original_compare = BoxTree._compare
    monkeypatch.setattr(
        BoxTree,
        "_compare",
        lambda *args: comparison_counts.append(len(args[-1]))
        or original_compare(*args),
    )
    collinear_points = np.column_stack([np.linspace(0, 0.01, n), np.zeros(n)])
    _, separation, match_id = BoxTree(collinear_points, [(-0.2, 0.2)] * 2).nearest(
        collinear_points + [0, 0.1], np.arange(n) + 7
    )
    assert (set(separation), set(match_id), sum(comparison_counts)) == ({0.1}, {7}, n)


def test_join_matches_brute_force(spark, either_route):
    probes = make_random_join_input(2, 400)
    points = make_random_join_input(0, 500)
    join = CellJoin(
        spark.createDataFrame(probes), spark.createDataFrame(points), TOLERANCES
    )

    left, right = np.nonzero(
        reference_match_matrix(
            probes[["u", "v"]].to_numpy(), points[["u", "v"]].to_numpy()
        )
    )
    matched = points.iloc[right].reset_index(drop=True).add_prefix("match_")
    pairs = probes.iloc[left].reset_index(drop=True).join(matched)
    assert_same_rows(join.pairs(), pairs)

    pairs["separation"] = np.maximum(
        (pairs.u - pairs.match_u).abs(), (pairs.v - pairs.match_v).abs()
    )
    by_probe = pairs.sort_values(["separation", "match_id"]).groupby("id")
    expected = probes.assign(
        total=by_probe.match_id.sum().reindex(probes.id, fill_value=0).to_numpy(),
        bits=by_probe.match_bit.agg(np.bitwise_or.reduce)
        .reindex(probes.id, fill_value=0)
        .to_numpy(),
        top=probes.id.map(by_probe.match_u.max()),
        separation=probes.id.map(by_probe.separation.first()),
        nearest_id=probes.id.map(by_probe.match_id.first()),
    )
    measures = {"total": ("sum", "id"), "bits": ("bit_or", "bit"), "top": ("max", "u")}
    assert_same_rows(join.summary_with_nearest(measures, "id"), expected)


def test_join_with_replicated_points_matches_brute_force(spark, either_route):
    probes = make_random_join_input(2, 400)
    points = make_random_join_input(0, 500)
    join = CellJoin(
        spark.createDataFrame(probes),
        spark.createDataFrame(points),
        TOLERANCES,
        points_visit=True,
    )
    matches = reference_match_matrix(
        probes[["u", "v"]].to_numpy(), points[["u", "v"]].to_numpy()
    )
    expected = [
        (probes.id[left], points.id[right]) for left, right in np.argwhere(matches)
    ]
    assert sorted(join.pairs().select("id", "match_id").collect()) == sorted(expected)
    assert_same_rows(
        join.summary({"total": ("sum", "id")}),
        probes.assign(total=matches @ points.id.to_numpy()),
    )


def test_join_with_replicated_points_shuffles_each_side_once_into_bounded_partitions(
    spark,
):
    df = spark.range(40_000).selectExpr("id * 0.15D AS u", "1L AS one")
    with setting(spark, TASK_ROWS.key, "4000"):
        join = CellJoin(df, df, {"u": 0.2}, points_visit=True)
    summary = join.summary({"n": ("sum", "one")})
    assert physical_plan(summary).count("Exchange") == 2
    assert sorted(summary.groupBy("n").count().collect()) == [(2, 2), (3, 39_998)]
    assert (
        join.points.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 4000
    )


def test_dense_source_is_counted_in_bounded_blocks_without_materializing_pairs(spark):
    n = 200_000
    dense_df = spark.range(n).selectExpr(f"id / {n} * 0.1D AS u", "1L AS one")
    join = CellJoin(dense_df, dense_df, {"u": 0.2})
    assert (
        join.crowded.probes.groupBy("_cell", "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= BLOCK_ROWS.default
    )
    assert join.summary({"n": ("sum", "one")}).groupBy("n").count().collect() == [
        (n, n)
    ]


@pytest.mark.parametrize(("side", "span"), [(3.2, 2), (22.0, 4), (400.0, 8)])
def test_cell_span_shrinks_with_density_without_losing_matches(spark, side, span):
    points = pd.DataFrame(
        np.random.default_rng(0).uniform(0, side, (4000, 2)), columns=["u", "v"]
    ).assign(one=1)
    df = spark.createDataFrame(points).coalesce(1)
    join = CellJoin(df, df, TOLERANCES)
    assert join.span == span
    expected = points.assign(
        n=reference_match_matrix(
            points[["u", "v"]].to_numpy(), points[["u", "v"]].to_numpy()
        ).sum(axis=1)
    )
    assert_same_rows(join.summary({"n": ("sum", "one")}), expected)


def test_near_any_keeps_every_match(spark):
    probes = make_random_join_input(2, 20)
    points = make_random_join_input(0, 500)
    candidates = fetch(
        near_any(
            spark.createDataFrame(points), spark.createDataFrame(probes), TOLERANCES
        )
    )
    is_matched = reference_match_matrix(
        probes[["u", "v"]].to_numpy(), points[["u", "v"]].to_numpy()
    ).any(axis=0)
    assert set(points.id[is_matched]) <= set(candidates.id) < set(points.id)
    assert candidates.id.is_unique


def test_tolerance_is_exclusive_and_compares_raw_doubles(spark):
    pairs = spark.createDataFrame(
        [(0.1, 0.3), (0.0, 0.2), (359.95, 0.05), (np.nan, np.nan)],
        "a_u double, b_u double",
    )
    assert pairs.where(within_tolerance("a_", "b_", {"u": 0.2})).collect() == [
        (0.1, 0.3)
    ]


@pytest.mark.parametrize(
    "tolerances", [{}, {"u": 0.0}, {"u": -1.0}, {"u": np.inf}, {"u": np.nan}]
)
def test_rejects_invalid_tolerances(spark, tolerances):
    with pytest.raises(ValueError, match="Tolerances"):
        within_tolerance("a_", "b_", tolerances)


def test_summary_rejects_wider_tolerances(spark):
    df = spark.range(3).selectExpr("double(id) AS u")
    with pytest.raises(ValueError, match="narrow"):
        CellJoin(df, df, {"u": 0.2}).summary({"top": ("max", "u")}, within={"u": 0.3})
