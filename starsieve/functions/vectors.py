"""Vector arithmetic.

Point tables store vectors as numbered columns (``x1``, ``x2``, ...), which whole-stage code
generation compiles to scalar arithmetic; the ``*_sql`` helpers operate on these. Per-group tables
store vectors as arrays, which the Column functions operate on.

With dozens of columns the generated code is too large to compile, so *wide* point tables use a single
array column, ``x``. Clustering and PCA accept either layout.
"""

from collections.abc import Sequence
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Coordinates(NamedTuple):
    """The vector columns of a point table and the number of dimensions."""

    columns: list[str]
    width: int

    @classmethod
    def of(cls, points: DataFrame) -> "Coordinates":
        if axes := vector_columns(points):
            return cls(axes, len(axes))
        return cls(["x"], points.schema["x"].metadata["width"])

    @property
    def is_wide(self) -> bool:
        return self.columns == ["x"]


def to_wide_vector(array_col: str, width: int) -> Column:
    """Cast an array to the ``x`` column of a wide point table. Assumes it holds ``width`` finite numbers."""
    return F.col(array_col).cast("array<double>").alias("x", metadata={"width": width})


def numbered(prefix: str, size: int) -> list[str]:
    """Return the column names ``prefix1`` to ``prefix<size>``."""
    return [f"{prefix}{i}" for i in range(1, size + 1)]


def vector_columns(df: DataFrame, prefix: str = "x") -> list[str]:
    """Return the consecutive columns ``prefix1``, ``prefix2``, ... present in ``df``."""
    existing_cols = set(df.columns)
    return list(
        takewhile(existing_cols.__contains__, (f"{prefix}{i}" for i in count(1)))
    )


def elements_sql(array: str, size: int) -> list[str]:
    return [f"{array}[{i}]" for i in range(size)]


def unpack_sql(array: str, prefix: str, size: int) -> list[str]:
    """Return select expressions that unpack an array into numbered double columns."""
    return [
        f"double(get({array}, {i})) AS {name}"
        for i, name in enumerate(numbered(prefix, size))
    ]


def finite_vector_sql(array: str, size: int | str) -> str:
    """Return a SQL predicate that the array contains exactly ``size`` finite numbers.

    Arrays with a null element fail the predicate because ``array_contains`` returns null for them.
    """
    return (
        f"size({array}) = {size} AND NOT array_contains({array}, float('nan')) "
        f"AND array_min({array}) > double('-inf') AND array_max({array}) < double('inf')"
    )


def difference_sql(left: Sequence[str], right: Sequence[str]) -> list[str]:
    return [f"({a} - {b})" for a, b in zip(left, right, strict=True)]


def dot_sql(left: Sequence[str], right: Sequence[str]) -> str:
    return (
        "(" + " + ".join(f"{a} * {b}" for a, b in zip(left, right, strict=True)) + ")"
    )


def squared_distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    diffs = difference_sql(left, right)
    return dot_sql(diffs, diffs)


def euclidean_distance(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return the Euclidean distance between two vectors, each given as a list of columns."""
    return F.expr(f"sqrt({squared_distance_sql(left, right)})")


def vector_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def normalize_vector(vector: Column) -> Column:
    """Scale a vector to unit length. A zero vector yields null elements."""
    norm = vector_norm(vector)
    return F.transform(vector, lambda x: F.try_divide(x, norm))


def orientation_angles(vector: Column) -> Column:
    """Return the angles in degrees (0 to 180) between a vector and each positive axis."""
    return F.transform(
        normalize_vector(vector),
        lambda cosine: F.degrees(
            F.acos(F.when(F.abs(cosine) > 1, F.signum(cosine)).otherwise(cosine))
        ),
    )


def ellipsoid_volume(semi_axes: Column) -> Column:
    """Return the volume of the ellipsoid whose semi-axes are the first three elements of an array."""
    return F.pi() * (4 / 3) * semi_axes[0] * semi_axes[1] * semi_axes[2]
