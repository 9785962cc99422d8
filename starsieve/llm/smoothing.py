"""Compute smoothed text scores from the trie lookup results for a block's windows.

Arrays have one entry per window, concatenated across texts. A text's first window starts at its
beginning-of-sequence (BOS) marker.
"""

import numpy as np

from starsieve.llm.batches import offsets, positions_in_segments, run_starts
from starsieve.llm.ngram_trie import CERTAIN, IMPOSSIBLE, PROBABILITIES, quantise


def log_probabilities(
    unigram_probs: np.ndarray, codes: np.ndarray, text_lengths: np.ndarray
) -> np.ndarray:
    """Return each text's log10 probability, interpolating unigrams with the higher-order estimates in ``codes``."""
    return np.add.reduceat(
        token_log_probabilities(unigram_probs, codes, text_lengths),
        offsets(text_lengths)[:-1],
    )


def token_log_probabilities(
    unigram_probs: np.ndarray, codes: np.ndarray, text_lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each window's first token, or 0 for the first window of a text."""
    smoothed = unigram_probs.copy()
    positions = positions_in_segments(text_lengths)
    text_starts = offsets(text_lengths)[:-1]
    for length in range(1, codes.shape[1] + 1):
        backoff, discounted = (
            PROBABILITIES.take(codes[:-length, length - 1, field]) for field in (0, 1)
        )
        np.copyto(
            smoothed[length:],
            discounted + backoff * smoothed[length:],
            where=positions[length:] >= length,
        )
    smoothed[text_starts] = 1
    return np.log10(np.minimum(smoothed, 1))


def leave_one_out_estimates(
    counts: np.ndarray,
    successors: np.ndarray,
    common_prefix_lengths: np.ndarray,
    window_ids: np.ndarray,
    text_lengths: np.ndarray,
    unigram_denominator: int,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's unigram probability and codes as if its text had been held out of training.

    The first three arrays describe the distinct windows in sorted order: the corpus count of each prefix, its
    number of distinct successor words, and the length in words of the prefix shared with the previous window.
    ``window_ids`` maps each window to its index in those arrays.

    A text's own occurrences are subtracted from each count. An n-gram whose count drops to zero no longer
    counts as a successor of its context.
    """
    text_key_offsets = np.repeat(
        np.arange(len(text_lengths)) * len(counts), text_lengths
    )
    sort_order = np.argsort(text_key_offsets + window_ids)
    ranks = np.empty(len(window_ids), np.int64)
    ranks[sort_order] = np.arange(len(window_ids))
    window_ids = window_ids[sort_order]

    def group_ngrams_by_text(depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted start offsets and leave-one-out counts of each text's distinct n-grams, and each window's n-gram id."""
        starts = run_starts(
            text_key_offsets
            + np.cumsum(common_prefix_lengths <= depth).take(window_ids)
        )
        in_text_counts = np.diff(starts, append=len(window_ids))
        remaining_counts = np.maximum(
            counts[window_ids[starts], depth].astype(np.int64) - in_text_counts, 0
        )
        return (
            starts,
            remaining_counts,
            np.repeat(np.arange(len(starts), dtype=np.int32), in_text_counts),
        )

    text_starts = offsets(text_lengths)[:-1]
    codes = np.empty((len(window_ids), successors.shape[1], 2), np.uint8)
    context_starts, context_counts, context_ids = group_ngrams_by_text(0)
    word_counts = context_counts[context_ids[ranks]]
    n_removed_words = np.add.reduceat(
        context_counts == 0, context_ids[text_starts], dtype=np.int64
    ) - (word_counts[text_starts] == 0)
    unigram_probs = (word_counts + 1) / np.repeat(
        np.maximum(unigram_denominator - (text_lengths - 1) - n_removed_words, 1),
        text_lengths,
    )

    for depth in range(successors.shape[1]):
        starts, remaining_counts, ngram_ids = group_ngrams_by_text(depth + 1)
        contexts = context_ids[starts]
        seen = np.flatnonzero(remaining_counts)
        n_removed_successors = np.bincount(
            contexts[remaining_counts == 0], minlength=len(context_counts)
        )
        n_successors = (
            successors[window_ids[context_starts], depth].astype(np.int64)
            - n_removed_successors
        )
        backoffs = np.where(
            context_counts > 0,
            quantise(discount * n_successors / np.maximum(context_counts, 1)),
            CERTAIN,
        )
        ngram_codes = np.full((len(starts), 2), IMPOSSIBLE, np.uint8)
        ngram_codes[:, 0] = backoffs[contexts]
        ngram_codes[seen, 1] = quantise(
            (remaining_counts[seen] - discount)
            / np.maximum(context_counts[contexts[seen]], 1)
        )
        codes[:, depth] = ngram_codes.take(ngram_ids[ranks], axis=0)
        context_starts = starts
        context_counts = remaining_counts
        context_ids = ngram_ids
    return unigram_probs, codes
