"""Detect star-shaped groups, and the direction and length of each branch, by clustering directions.

A bounded sample of each group is used only to propose candidate directions. Mean shift then refines them over all
points until convergence, and all counts, selections and lengths use the full data. No task loads an entire group.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import cos, radians
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.functions.vectors import dot_sql, numbered, vector_columns
from starsieve.operators.arrays import lists_to_matrix, matrix_to_lists, to_matrix
from starsieve.operators.ordering import with_ranks
from starsieve.operators.shapes.covariance import group_covariances
from starsieve.operators.shapes.directions import (
    find_cone_modes,
    intersect_branches,
    estimate_hub,
    select_separated_directions,
)
from starsieve.operators.skew import join_summary
from starsieve.workspace import store, temporary_tables

# Buckets per group sample, and points per bucket. Spark applies the per-bucket limit before the shuffle.
_SAMPLE_PARTS, _PART_POINTS = 4, 512

# Thresholds are relaxed on the sample by about four standard errors or more: a branch needs only a fifth of its
# required share, a star may cover five percent fewer points, and branches may be one degree closer.
_BRANCH_SLACK, _HELD_SLACK, _GAP_SLACK = 5, 5, 1

# A direction has converged once it is within this angle of the mean of its points.
_CONVERGENCE_DEGREES = 0.2

# The segment used to fit a branch's line. Nearer the hub the cone is narrower than the noise; beyond it are outliers.
_IS_ON_SHAFT = "reach BETWEEN 0.3 * branch_length AND 1.05 * branch_length"


class StarRule(NamedTuple):
    """Star detection thresholds. *Outer* points lie beyond ``outer_from`` times the mean distance from the centre."""

    outer_from: float = 1.0
    cone_degrees: float = 15.0  # a branch contains the outer points within this angle
    branch_percent: int = 1  # minimum percentage of outer points per branch
    fewest_held: int = 1  # minimum number of outer points per branch
    apart_degrees: float = 45.0  # the angle between branches must exceed this
    held_percent: int = 90  # minimum percentage of outer points covered by all branches
    fewest_branches: int = 3
    length_percent: int = (
        99  # percentile of point distances along a branch that defines its length
    )
    greedy: bool = (
        False  # select the largest branches first without backtracking, for cones that can be packed closely
    )

    def choose(
        self, directions: np.ndarray, weights: np.ndarray, total: float
    ) -> list[int]:
        """Return the indices of directions that form a star, if any, given their ``weights`` out of ``total``."""
        separation_cos = _cos_degrees(self.apart_degrees)
        min_weight = self.held_percent * total
        return select_separated_directions(
            directions,
            100 * weights,
            separation_cos,
            min_weight,
            self.fewest_branches,
            self.greedy,
        )


def find_star_branches(
    centered: DataFrame, by: str, rule: StarRule = StarRule()
) -> DataFrame:
    """Return one row per star and ``branch_no``, numbered from 1, longest first. Other groups are omitted.

    ``centered`` has distinct rows with each point's offset from its group's centre, and its ``distance``.
    Returns ``n_outer``, ``n_branches``, the unit direction ``d1``, ``d2``, ..., ``n_held`` and ``branch_length``.
    """
    if not 0 < 2 * rule.cone_degrees <= rule.apart_degrees < 180:
        raise ValueError("The cones of two branches must not overlap.")
    axes = vector_columns(centered)
    with temporary_tables(centered.sparkSession) as store_temp:
        means = centered.groupBy(by).agg(
            F.count("*").alias("_n"), F.avg("distance").alias("_mean")
        )
        outer_points = store_temp(
            join_summary(centered, means, [by], "_n")
            .filter(f"distance > {double_sql(rule.outer_from)} * _mean")
            .select(by, *axes, "distance", F.xxhash64(*centered.columns).alias("draw"))
        )
        branches = store_temp(
            _select_branches(
                _run_mean_shift(
                    outer_points,
                    store_temp(_propose_directions(outer_points, by, rule)),
                    by,
                    rule,
                    store_temp,
                ),
                by,
                rule,
            )
        )
        projections = _match_points_to_cones(outer_points, branches, by, rule).select(
            by, "branch", "reach", "draw"
        )
        lengths = with_ranks(
            projections, [by, "branch"], ["reach", "draw"], "rank", "n_held"
        ).filter(f"rank = ({rule.length_percent} * n_held + 99) DIV 100")
        direction_cols = numbered("d", len(axes))
        return store(
            branches.join(lengths, [by, "branch"]).select(
                by,
                F.row_number()
                .over(Window.partitionBy(by).orderBy(F.desc("reach"), *direction_cols))
                .alias("branch_no"),
                "n_outer",
                F.count("*")
                .over(Window.partitionBy(by))
                .cast("int")
                .alias("n_branches"),
                *direction_cols,
                "n_held",
                F.col("reach").alias("branch_length"),
            )
        )


def estimate_star_hubs(points: DataFrame, by: str) -> DataFrame:
    """Estimate each group's ``hub``, where its branches meet if it is a star, from at most 2,048 of its distinct rows.

    The estimate is accurate enough for branch detection; :func:`refit_hubs` then refines it using all points.
    """
    n_dims = len(vector_columns(points))

    def estimate_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs = [
                estimate_hub(lists_to_matrix(sample.values, n_dims))
                for sample in batch["sample"]
            ]
            yield pa.record_batch(
                {by: batch[by], "hub": matrix_to_lists(np.array(hubs))}
            )

    samples = _sample_points(points.withColumn("draw", F.xxhash64(*points.columns)), by)
    return samples.mapInArrow(
        estimate_hubs, samples.selectExpr(by, "sample[0] AS hub").schema
    )


def refit_hubs(
    centered: DataFrame, branches: DataFrame, by: str, rule: StarRule = StarRule()
) -> DataFrame:
    """Return each star's refined hub, as a ``shift`` from the centre used by :func:`find_star_branches`.

    A single pass computes the moments of all points on each branch, and the hub is where the fitted lines intersect.
    ``vectors`` point from the hub to the branch tips, longest first.
    """
    axes = vector_columns(centered)
    direction_cols, (triu_rows, triu_cols) = numbered("d", len(axes)), np.triu_indices(
        len(axes)
    )

    def refit_group(group: pa.Table) -> pa.Table:
        (group,) = group.sort_by("limb").combine_chunks().to_batches()
        covariances = np.zeros((len(group), len(axes), len(axes)))
        covariances[:, triu_rows, triu_cols] = lists_to_matrix(
            group["covariance"], len(triu_rows)
        )
        tips = (
            to_matrix(group.select(direction_cols).columns)
            * group["branch_length"].to_numpy()[:, None]
        )
        moments = (
            group["n_points"].to_numpy(),
            lists_to_matrix(group["centroid"], len(axes)),
            covariances,
        )
        hub, tips = intersect_branches(tips, *moments, _cos_degrees(rule.cone_degrees))
        vectors = (
            tips[np.argsort(-np.linalg.norm(tips - hub, axis=1), kind="stable")] - hub
        )
        return pa.table(
            [group[by][:1], matrix_to_lists(hub[None]), matrix_to_lists(vectors[None])],
            schema.names,
        )

    keyed_branches = branches.select(
        by,
        "n_outer",
        F.concat_ws("/", by, "branch_no").alias("limb"),
        *direction_cols,
        "branch_length",
    )
    segment_moments = group_covariances(
        _match_points_to_cones(centered, keyed_branches, by, rule)
        .filter(_IS_ON_SHAFT)
        .select("limb", *axes),
        "limb",
    )
    branch_stats = keyed_branches.join(segment_moments, "limb").withColumn(
        "covariance", F.coalesce("covariance", F.lit([0.0] * len(triu_rows)))
    )
    schema = branch_stats.selectExpr(
        by, "centroid AS shift", "array(centroid) AS vectors"
    ).schema.toNullable()
    return branch_stats.groupBy(by).applyInArrow(refit_group, schema)


def _sample_points(points: DataFrame, by: str) -> DataFrame:
    bucket_window = Window.partitionBy(
        by, F.pmod("draw", F.lit(_SAMPLE_PARTS))
    ).orderBy("draw")
    hashed_point = F.struct("draw", F.array(*vector_columns(points)).alias("point"))
    return (
        points.withColumn("_place", F.row_number().over(bucket_window))
        .filter(F.col("_place") <= _PART_POINTS)
        .groupBy(by)
        .agg(F.sort_array(F.collect_list(hashed_point))["point"].alias("sample"))
    )


def _propose_directions(outer_points: DataFrame, by: str, rule: StarRule) -> DataFrame:
    """Return candidate directions for the groups whose sample satisfies a relaxed star rule."""
    n_dims = len(vector_columns(outer_points))
    relaxed_rule = rule._replace(
        held_percent=rule.held_percent - _HELD_SLACK,
        apart_degrees=rule.apart_degrees - _GAP_SLACK,
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, sample in enumerate(batch["sample"]):
                modes, counts = find_cone_modes(
                    lists_to_matrix(sample.values, n_dims),
                    _cos_degrees(rule.cone_degrees),
                )
                is_candidate = (
                    100 * _BRANCH_SLACK * counts >= rule.branch_percent * len(sample)
                )
                modes = modes[is_candidate]
                if relaxed_rule.choose(modes, counts[is_candidate], len(sample)):
                    group = batch.select([by, "n_outer"]).take([row_idx] * len(modes))
                    yield pa.record_batch([*group.columns, *modes.T], schema.names)

    sizes = outer_points.groupBy(by).agg(F.count("*").alias("n_outer"))
    schema = sizes.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in numbered("d", n_dims))
    ).schema
    return (
        _sample_points(outer_points, by)
        .join(sizes, by)
        .mapInArrow(find_candidates, schema)
    )


def _match_points_to_cones(
    points: DataFrame, directions: DataFrame, by: str, rule: StarRule
) -> DataFrame:
    """Join each point to every direction whose cone contains it, adding its projection on that direction as ``reach``."""
    axes = vector_columns(points)
    struct_cols = directions.drop(by, "n_outer").columns
    group_directions = directions.groupBy(by, "n_outer").agg(
        F.collect_list(F.struct(*struct_cols)).alias("directions")
    )
    return (
        join_summary(points, group_directions, [by], "n_outer")
        .selectExpr(*points.columns, "n_outer", "inline(directions)")
        .selectExpr("*", f"{dot_sql(axes, numbered('d', len(axes)))} AS reach")
        .filter(f"reach >= {double_sql(_cos_degrees(rule.cone_degrees))} * distance")
    )


def _run_mean_shift(
    outer_points: DataFrame,
    active: DataFrame,
    by: str,
    rule: StarRule,
    store_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run mean shift on all groups' directions in one pass per iteration, adding exact point counts as ``n_held``."""
    axes, converged = vector_columns(outer_points), []
    direction_cols = numbered("d", len(axes))
    is_converged = f"{dot_sql(axes, direction_cols)} >= {double_sql(_cos_degrees(_CONVERGENCE_DEGREES))} * length"
    while not converged or not active.isEmpty():
        sums = store_temp(
            _match_points_to_cones(outer_points, active, by, rule)
            .groupBy(*active.columns)
            .agg(
                F.count("*").alias("n_held"),
                *(F.sum(axis).alias(axis) for axis in axes),
            )
            .selectExpr("*", f"sqrt({dot_sql(axes, axes)}) AS length")
        )
        converged.append(sums.filter(is_converged).select(*active.columns, "n_held"))
        mean_exprs = (
            f"{axis} / length AS {name}" for axis, name in zip(axes, direction_cols)
        )
        active = (
            sums.filter(f"NOT {is_converged}")
            .selectExpr(by, "n_outer", *mean_exprs)
            .distinct()
        )
    return reduce(DataFrame.union, converged)


def _select_branches(converged: DataFrame, by: str, rule: StarRule) -> DataFrame:
    direction_cols = vector_columns(converged, "d")

    def select_for_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in direction_cols])
        directions = to_matrix(group.select(direction_cols).columns)
        selected = rule.choose(
            directions, group["n_held"].to_numpy(), group["n_outer"][0].as_py()
        )
        selected = pa.array(selected, pa.int64())
        return (
            group.take(selected)
            .drop_columns("n_held")
            .append_column("branch", selected)
        )

    candidates = converged.filter(
        f"100 * n_held >= {rule.branch_percent} * n_outer AND n_held >= {rule.fewest_held}"
    )
    return candidates.groupBy(by).applyInArrow(
        select_for_group, candidates.withColumnRenamed("n_held", "branch").schema
    )


def _cos_degrees(degrees: float) -> float:
    return cos(radians(degrees))
