"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from collections.abc import Iterable, Iterator
from math import isnan

import numpy as np
import pandas as pd

Cell = tuple[int, int]
Grid = dict[Cell, float]


class Shape:
    """Principal components of one group, computed by singular value decomposition of its centered points."""

    def __init__(self, points: np.ndarray):
        self.points, (self.n, n_features) = points, points.shape
        self.centroid = points.mean(axis=0)
        self.centered = points - self.centroid
        self.distances = np.linalg.norm(self.centered, axis=1)
        padded = np.vstack([self.centered, np.zeros((n_features, n_features))])
        _, singular_values, self.basis = np.linalg.svd(padded, full_matrices=False)
        for direction in self.basis:
            direction *= np.sign(direction[np.abs(direction).round(12).argmax()])

        has_variance = len(np.unique(points, axis=0)) > 1
        variances = (
            singular_values**2 / (self.n - 1)
            if has_variance
            else np.full(n_features, np.nan)
        )
        self.eigenvalues = np.where(variances < 1e-9 * variances[0], 0, variances)
        self.singular_values = np.sqrt((self.n - 1) * self.eigenvalues)
        self.shares = self.eigenvalues / self.eigenvalues.sum()
        self.n_dimensions = (
            (self.shares.cumsum() < 0.95).sum() + 1 if has_variance else np.nan
        )
        self.volume = 4 / 3 * np.pi * self.singular_values[:3].prod()
        is_distinct = (
            np.abs(self.eigenvalues - self.eigenvalues[:, None]) <= 1e-6 * variances[0]
        ).sum(axis=1) == 1
        self.components = np.where(is_distinct[:, None], self.basis, np.nan)
        self.scores = points @ self.components.T
        self.extents = np.ptp(self.scores, axis=0)
        self.angles = np.degrees(np.arccos(self.components.clip(-1, 1)))


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it."""
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def cluster_means(
    points: np.ndarray, labels: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else center
            for i, center in enumerate(fallback)
        ]
    )


def lloyd(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, int]:
    for n_iterations in range(1, 101):
        centers, prev_centers = (
            cluster_means(points, nearest(points, centers)[0], centers),
            centers,
        )
        if np.linalg.norm(centers - prev_centers, axis=1).max() <= 1e-4:
            break
    return centers, n_iterations


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 20) -> float:
    rng = np.random.default_rng(0)
    return min(
        nearest(points, lloyd(points, rng.choice(points, k, replace=False))[0])[1].sum()
        for _ in range(n_init)
    )


def build_layer_matrices(units: pd.DataFrame) -> list[np.ndarray]:
    """Build one matrix per layer, where each row holds a unit's weights followed by its bias."""
    layers = units.sort_values(["layer_no", "unit_no"]).groupby("layer_no")
    return [
        np.column_stack([np.stack(layer["weights"]), layer["bias"]])
        for _, layer in layers
    ]


def forward(layers: list[np.ndarray], activations: np.ndarray) -> np.ndarray:
    for layer in layers:
        linear = activations @ layer[:, :-1].T + layer[:, -1]
        activations = linear * (linear.real > 0)
    return linear


def loss_gradient(
    layers: list[np.ndarray], features: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute the mean squared error gradient by complex-step differentiation, one parameter at a time."""
    layers = [layer.astype(complex) for layer in layers]
    gradient = [np.zeros(layer.shape) for layer in layers]
    for layer, layer_gradient in zip(layers, gradient):
        for index in np.ndindex(layer.shape):
            layer[index] += 1e-30j
            layer_gradient[index] = (
                (forward(layers, features) - targets) ** 2
            ).mean().imag * 1e30
            layer[index] = layer[index].real
    return gradient


def iter_grids(cells: pd.DataFrame) -> Iterator[tuple[tuple[int, int], Grid]]:
    """Yield each grid's key and cells, with NaN for missing or non-finite values."""
    for key, rows in cells.groupby(["plate_id", "snapshot_no"]):
        yield key, {
            (r, c): t if np.isfinite(t) else np.nan
            for r, c, t in zip(rows.r, rows.c, rows.temperature)
        }


def neighbors(grid: Grid, cell: Cell) -> list[Cell]:
    r, c = cell
    return [
        neighbor
        for neighbor in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1))
        if neighbor in grid
    ]


def relax(
    grid: Grid, free_cells: list[Cell], max_sweeps: int
) -> tuple[Grid, list[tuple[float, float]]]:
    """Run Jacobi relaxation and return the final grid, plus each sweep's maximum change and free-cell mean."""
    history = []
    while (
        free_cells
        and len(history) < max_sweeps
        and (not history or history[-1][0] > 0.01)
    ):
        neighbor_values = {
            cell: [grid[neighbor] for neighbor in neighbors(grid, cell)] or [grid[cell]]
            for cell in free_cells
        }
        updated = {
            cell: np.add.accumulate(values)[-1] / len(values)
            for cell, values in neighbor_values.items()
        }
        history.append(
            (
                max(abs(updated[cell] - grid[cell]) for cell in free_cells),
                np.mean(list(updated.values())),
            )
        )
        grid = grid | updated
    return grid, history


def find_gap_regions(grid: Grid) -> Iterator[tuple[list[Cell], set[Cell]]]:
    """Yield each connected region of missing cells and its boundary cells, using flood fill."""
    unvisited = {cell for cell, value in grid.items() if isnan(value)}
    while unvisited:
        gap = [unvisited.pop()]
        for cell in gap:
            discovered = unvisited.intersection(neighbors(grid, cell))
            unvisited -= discovered
            gap.extend(discovered)
        yield gap, {
            neighbor for cell in gap for neighbor in neighbors(grid, cell)
        } - set(gap)


def solve_steady_state(grid: Grid, gap: list[Cell]) -> np.ndarray:
    cell_index = {cell: i for i, cell in enumerate(gap)}
    laplacian = np.zeros((len(gap), len(gap)))
    rhs = np.zeros(len(gap))
    for cell, i in cell_index.items():
        for neighbor in neighbors(grid, cell):
            laplacian[i, i] += 1
            if neighbor in cell_index:
                laplacian[i, cell_index[neighbor]] = -1
            else:
                rhs[i] += grid[neighbor]
    return np.linalg.solve(laplacian, rhs)


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return each connected component as a sorted list of nodes."""
    components = {node: [node] for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger += smaller
            components |= dict.fromkeys(smaller, larger)
    return [
        sorted(component)
        for node, component in components.items()
        if node == component[0]
    ]
