"""Match rows within a tolerance on multiple axes, without a cross join."""

from starsieve.operators.matching.bands import (
    Band,
    Measures,
    Tolerances,
    within_tolerance,
)
from starsieve.operators.matching.cell_join import CellJoin, near_any, tolerance_join

__all__ = [
    "Band",
    "CellJoin",
    "Measures",
    "Tolerances",
    "near_any",
    "tolerance_join",
    "within_tolerance",
]
