"""Error bounds for a filled gap relative to the steady-state solution, based on the maximum principle.

Both functions take a gap's ``max_norms``: the maximum absolute values of the expected random walk length, the
temperature, the temperature residual and the walk length residual, in that order. A residual is the update that
one Jacobi sweep would apply to a cell.
"""

import numpy as np

# Rounding error that one sweep may add to a residual, relative to the largest temperature.
_ROUNDING_ERROR = 4 * np.finfo(float).eps


def error_bound(max_norms: np.ndarray) -> np.ndarray:
    """Return an upper bound on the temperature error.

    Only valid once the walk length residual is at most 0.5, as the true length is then at most twice the estimate.
    """
    max_walk_length, _, value_residual, _ = max_norms
    return 2 * max_walk_length * value_residual


def has_converged(max_norms: np.ndarray, n_sweeps: int, max_error: float) -> np.ndarray:
    """Check whether the error bound is met or the residual is within the accumulated rounding error."""
    _, max_value, value_residual, steps_residual = max_norms
    is_roundoff = value_residual <= _ROUNDING_ERROR * np.sqrt(n_sweeps) * max_value
    return (steps_residual <= 0.5) & (
        (error_bound(max_norms) <= max_error)
        | is_roundoff
        | ~np.isfinite(value_residual)
    )
