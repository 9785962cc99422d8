"""Find all repetitions in a string, of any period, using O(n log n) rolling hash comparisons.

A run with period p covers some multiple of p and the position p characters later. It is therefore enough to
extend the match in both directions from each such pair of positions (Main and Lorentz, 1984).
"""

from collections.abc import Callable

import numpy as np

from starsieve.llm.batches import offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_PAIRS_PER_BATCH = 2048


def find_maximal_runs(text: str) -> np.ndarray:
    """Return a (start, end, shortest period) row for each maximal run that is at least two periods long."""
    n = len(text)
    run_batches = [np.empty((0, 3), np.int64)]
    powers = np.cumprod(np.full(n, _HASH_BASE, np.uint64))
    prefix_hashes = np.cumulative_sum(
        np.frombuffer(text.encode("utf-32-le"), "<u4") * powers, include_initial=True
    )

    def matches_shifted(
        start: np.ndarray, length: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        substring_hash = prefix_hashes.take(
            start + length, mode="clip"
        ) - prefix_hashes.take(start, mode="clip")
        shifted_hash = prefix_hashes.take(
            start + period + length, mode="clip"
        ) - prefix_hashes.take(start + period, mode="clip")
        return (
            (start >= 0)
            & (start + period + length <= n)
            & (substring_hash * powers[period - 1] == shifted_hash)
        )

    period_offsets = offsets(n // np.arange(1, n // 2 + 1))
    batch_size = max(n // 16, _MIN_PAIRS_PER_BATCH)
    for batch_start in range(0, period_offsets[-1], batch_size):
        pair_indices = np.arange(
            batch_start, min(batch_start + batch_size, period_offsets[-1])
        )
        period = period_offsets.searchsorted(pair_indices, "right")
        anchor = (pair_indices - period_offsets[period - 1]) * period
        half_period = (period + 1) // 2
        is_in_run = matches_shifted(anchor, half_period, period) | matches_shifted(
            anchor - half_period, half_period, period
        )
        is_first = is_in_run & ~matches_shifted(anchor - period, period, period)
        if is_first.any():
            run_batches.append(
                _extend_runs(anchor[is_first], period[is_first], matches_shifted, n)
            )
    runs = _deduplicate_runs(np.concatenate(run_batches))
    is_confirmed = (
        text[start : end - run_period] == text[start + run_period : end]
        for start, end, run_period in runs
    )
    return runs[np.fromiter(is_confirmed, bool)]


def _extend_runs(
    anchor: np.ndarray,
    period: np.ndarray,
    matches_shifted: Callable[..., np.ndarray],
    n: int,
) -> np.ndarray:
    start, end = anchor.copy(), anchor.copy()
    for bit in reversed(range(n.bit_length())):
        start -= matches_shifted(start - (1 << bit), 1 << bit, period) * (1 << bit)
        end += matches_shifted(end, 1 << bit, period) * (1 << bit)
    return _deduplicate_runs(
        np.column_stack([start, end + period, period])[end - start >= period]
    )


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by (start, end), keeping the shortest period. The input must be sorted by period."""
    return runs[np.unique(runs[:, 0] << 32 | runs[:, 1], return_index=True)[1]]
