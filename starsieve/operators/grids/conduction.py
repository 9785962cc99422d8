"""The heat conduction system for one tile of a gap, at any multigrid level, as dense arrays within a task.

A cell at any level aggregates some of the plate's missing cells. It stores their bounding box, their links to
missing cells across its bottom and right faces, and their links to known cells. The conductance of a face is
its number of links divided by the distance between the centres that it connects.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The coarsest level is solved until its squared residual falls to this fraction of its initial value.
_RELATIVE_TOLERANCE = 1e-10


class ConductionSystem:
    """The linear system of one tile. Field arrays are indexed by (field, row, column) and are 0 at absent cells."""

    def __init__(self, cells: pa.Table):
        self.cells = cells
        r = cells["r"].to_numpy()
        c = cells["c"].to_numpy()
        self.at = (r - r.min(), c - c.min())
        self.shape = (np.ptp(r) + 1, np.ptp(c) + 1)
        self.present = np.zeros(self.shape, bool)
        self.present[self.at] = True

        height, width = (
            self.spread(["bottom", "right"]) - self.spread(["top", "left"]) + 1
        )
        down, across, rim_down, rim_across = self.spread(
            ["links_down", "links_across", "rim_down", "rim_across"]
        )
        self.down = 2 * down[:-1] / (height[:-1] + height[1:])
        self.across = 2 * across[:, :-1] / (width[:, :-1] + width[:, 1:])
        vertical = np.pad(self.down, ((1, 1), (0, 0)))
        horizontal = np.pad(self.across, ((0, 0), (1, 1)))
        self.total = 2 * rim_down / (height + 1) + 2 * rim_across / (width + 1)
        self.total += (
            vertical[:-1] + vertical[1:] + horizontal[:, :-1] + horizontal[:, 1:]
        )
        self.inverse = safe_divide(self.present, self.total)

    def spread(self, column_names: Sequence[str]) -> np.ndarray:
        """Scatter the given cell columns into dense field arrays."""
        fields = np.zeros((len(column_names), *self.shape))
        fields[:, *self.at] = [self.cells[name].to_numpy() for name in column_names]
        return fields

    def outflow(self, fields: np.ndarray) -> np.ndarray:
        """Apply the conduction operator: return each cell's net heat outflow, with known cells fixed at 0."""
        flow = self.total * fields
        flow[:, :-1] -= self.down * fields[:, 1:]
        flow[:, 1:] -= self.down * fields[:, :-1]
        flow[:, :, :-1] -= self.across * fields[:, :, 1:]
        flow[:, :, 1:] -= self.across * fields[:, :, :-1]
        return flow

    def smooth(self, rhs: np.ndarray, n_sweeps: int) -> tuple[np.ndarray, np.ndarray]:
        """Run Chebyshev smoothing on ``rhs`` and return the approximate solution and its low-frequency residual."""
        min_eigenvalue = min(12 / n_sweeps**2, 0.25)
        midpoint = 1 + min_eigenvalue / 2
        half_range = 1 - min_eigenvalue / 2
        solution = np.zeros_like(rhs)
        residual = rhs.copy()
        step = self.inverse * rhs / midpoint
        weight = half_range / midpoint
        for _ in range(n_sweeps):
            solution += step
            residual -= self.outflow(step)
            prev_weight = weight
            weight = 1 / (2 * midpoint / half_range - weight)
            step *= prev_weight * weight
            step += 2 * weight / half_range * self.inverse * residual
        return solution, residual

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve for the temperatures of a whole gap using Jacobi-preconditioned conjugate gradients."""
        solution = np.zeros_like(rhs)
        residual = rhs.copy()
        direction = self.inverse * rhs
        sq_norm = initial_sq_norm = dot(residual, direction)
        while (sq_norm > _RELATIVE_TOLERANCE * initial_sq_norm).any():
            flow = self.outflow(direction)
            step_size = safe_divide(sq_norm, dot(direction, flow))[:, None, None]
            solution += step_size * direction
            residual -= step_size * flow
            prev_sq_norm = sq_norm
            sq_norm = dot(residual, self.inverse * residual)
            direction = (
                self.inverse * residual
                + safe_divide(sq_norm, prev_sq_norm)[:, None, None] * direction
            )
        return solution


def dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute one inner product per field."""
    return np.einsum("frc,frc->f", x, y)


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where ``denominator`` is not positive."""
    return np.divide(
        numerator, denominator, out=np.zeros(denominator.shape), where=denominator > 0
    )
