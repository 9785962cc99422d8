"""Match predicates and cell join keys for tolerance joins.

A *probe* is a query row, and a *point* is a candidate match. They match when ``probe - point``,
computed as a double, lies strictly inside a band on every axis. Floating-point rounding is monotonic,
so the same test on the corners of a bounding box is exact for everything inside the box.
"""

from collections.abc import Mapping
from itertools import product
from math import isfinite
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql

# Candidate cell widths, in band widths. At the widest, one probe in eight overlaps a second cell on each axis.
CELL_SPANS = (2, 4, 8)
MAX_CELL_SPAN = max(CELL_SPANS)


class Band(NamedTuple):
    """The open interval that ``probe - point`` must lie in."""

    low: float
    high: float

    @property
    def width(self) -> float:
        return self.high - self.low


# Axis column -> a band, or a number t for the band from -t to t.
Tolerances = Mapping[str, float | Band]

# Output column -> (aggregate, point column). The aggregate is sum, min, max or bit_or.
Measures = Mapping[str, tuple[str, str]]


def as_bands(tolerances: Tolerances) -> dict[str, Band]:
    bands = {
        axis: tol if isinstance(tol, Band) else Band(-tol, tol)
        for axis, tol in tolerances.items()
    }
    if not bands or not all(
        band.width > 0 and isfinite(MAX_CELL_SPAN * band.width)
        for band in bands.values()
    ):
        raise ValueError(
            f"Tolerances must be positive and finite, on at least one axis: {dict(tolerances)}"
        )
    return bands


def mirror_bands(bands: Mapping[str, Band]) -> dict[str, Band]:
    """Return the bands that ``point - probe`` must lie in."""
    return {axis: Band(-band.high, -band.low) for axis, band in bands.items()}


def within_tolerance(
    left_prefix: str, right_prefix: str, tolerances: Tolerances
) -> Column:
    """Return a predicate that is true when the axis columns with the two given prefixes match.

    The comparison is strict and uses raw doubles: at a tolerance of 0.2, the values 0.1 and 0.3 match
    but 0.0 and 0.2 do not. Angles do not wrap around.
    """
    return all_match(
        (left_prefix, left_prefix), (right_prefix, right_prefix), as_bands(tolerances)
    )


def all_match(
    probe_box: tuple[str, str], point_box: tuple[str, str], bands: Mapping[str, Band]
) -> Column:
    """Return a predicate that is true when every probe in ``probe_box`` matches every point in ``point_box``.

    Each bounding box is specified by the column prefixes of its lower and upper corners.
    """
    (probe_low, probe_high), (point_low, point_high) = probe_box, point_box
    return F.expr(
        " AND ".join(
            f"{probe_low}{axis} - {point_high}{axis} > {double_sql(band.low)} "
            f"AND {probe_high}{axis} - {point_low}{axis} < {double_sql(band.high)}"
            for axis, band in bands.items()
        )
    )


def may_match(
    probe_box: tuple[str, str], point_box: tuple[str, str], bands: Mapping[str, Band]
) -> Column:
    """Return a predicate that is false only when no probe in ``probe_box`` can match any point in ``point_box``."""
    return all_match(probe_box[::-1], point_box[::-1], bands)


def point_cell_key(
    bands: Mapping[str, Band], span: int | str = MAX_CELL_SPAN
) -> Column:
    """Return the join key of the cell containing a point. ``span`` is the cell width in bands, or a column holding it.

    Cells that share a key, through a hash collision or an index outside the long range, act as one larger cell.
    """
    return F.expr(
        f"xxhash64({', '.join(_cell_sql(axis, band, span) for axis, band in bands.items())})"
    )


def explode_probe_cells(
    probes: DataFrame, bands: Mapping[str, Band], span: int | str = MAX_CELL_SPAN
) -> DataFrame:
    """Explode each probe into one row per ``_cell`` that may contain its matches, indexed from 0 by ``_visit``."""
    cell_bounds = [
        {
            f"_cell_{i}_{axis}": _cell_sql(f"{axis} - {double_sql(offset)}", band, span)
            for i, offset in enumerate(band)
        }
        for axis, band in bands.items()
    ]
    corner_keys = ", ".join(
        f"xxhash64({', '.join(corner)})" for corner in product(*cell_bounds)
    )
    return probes.selectExpr(
        "*",
        *(f"{sql} AS {name}" for bounds in cell_bounds for name, sql in bounds.items()),
    ).selectExpr(
        *probes.columns,
        f"posexplode(array_distinct(array({corner_keys}))) AS (_visit, _cell)",
    )


def _cell_sql(value: str, band: Band, span: int | str) -> str:
    return f"floor(({value}) / ({span} * {double_sql(band.width)}))"
