"""Per-group least-squares sphere fitting, which recovers the centre even of a partially scanned shell.

The fit minimises the sum of (distance^2 - radius^2)^2, a linear problem (Coope, 1993): along each principal
component, the centre is offset from the centroid by half the regression slope of the squared centroid distance.
It needs only moments that merge across tasks. These are taken about the centroid, so the fit stays
numerically stable far from the origin.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.functions.vectors import (
    dot_sql,
    euclidean_distance,
    numbered,
    unpack_sql,
    vector_columns,
)
from starsieve.operators.shapes.pca import (
    EIGENVALUE_TIE_TOLERANCE,
    cluster_pca,
    with_scores,
)
from starsieve.operators.skew import GroupSummary
from starsieve.workspace import materialize


def fit_spheres(points: DataFrame, pcs: DataFrame, by: str) -> DataFrame:
    """Fit a sphere to each group, returning its ``n_points``, ``center`` and ``radius``. ``pcs`` must be materialized.

    Rank-deficient groups, whose smallest eigenvalue is negligible, have no unique fit and are omitted.
    """
    width = len(vector_columns(points))
    full_rank_pcs = pcs.filter(
        f"eigenvalues[{width - 1}] > {double_sql(EIGENVALUE_TIE_TOLERANCE)} * eigenvalues[0]"
    )
    moments = (
        with_scores(points, full_rank_pcs, by, range(width), stored=True)
        .selectExpr(
            by, "distance * distance AS squared", *(f"score{i}" for i in range(width))
        )
        .groupBy(by)
        .agg(
            F.expr("avg(squared) AS spread"),
            *(
                F.expr(f"covar_samp(squared, score{i}) AS skew{i}")
                for i in range(width)
            ),
        )
    )
    offsets = [f"(skew{i} / eigenvalues[{i}] / 2)" for i in range(width)]
    loadings = (
        [f"components[{i}][{axis}]" for i in range(width)] for axis in range(width)
    )
    center_exprs = (
        f"centroid[{axis}] + {dot_sql(offsets, axis_loadings)}"
        for axis, axis_loadings in enumerate(loadings)
    )
    return full_rank_pcs.join(moments, by).selectExpr(
        by,
        "n_points",
        f"array({', '.join(center_exprs)}) AS center",
        f"sqrt(spread + {dot_sql(offsets, offsets)}) AS radius",
    )


def sphere_report(points: DataFrame, by: str) -> DataFrame:
    """Return every group's ``n_points``, fitted centre (``c1``, ``c2``, ...), ``radius`` and ``residual_rms``.

    A point's residual is its distance to the centre minus the radius. For a rank-deficient group, all results
    except ``n_points`` are null.
    """
    coord_cols = vector_columns(points)
    pcs = materialize(cluster_pca(points, by))
    center_cols = numbered("c", len(coord_cols))
    spheres = fit_spheres(points, pcs, by).selectExpr(
        by, "n_points", *unpack_sql("center", "c", len(coord_cols)), "radius"
    )
    spheres = GroupSummary(spheres, "n_points")
    residual = euclidean_distance(coord_cols, center_cols) - F.col("radius")
    rms_errors = (
        spheres.attach(points, [by])
        .groupBy(by)
        .agg(F.sqrt(F.avg(residual * residual)).alias("residual_rms"))
    )
    return pcs.select(by, "n_points").join(
        spheres.table.drop("n_points").join(rms_errors, by), by, "left"
    )
