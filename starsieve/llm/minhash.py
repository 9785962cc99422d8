"""Shingling, MinHash signatures, and the approximate and exact similarity checks run on a tile of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsieve.llm.batches import (
    chain_hash,
    apply_with_segmentation,
    offsets,
    positions_in_segments,
    split_words,
)

# Number of standard deviations by which a pair's signature matches may fall below the count expected at the threshold.
SIGNATURE_SLACK = 5

# Texts longer than this are shingled in segments of this size.
SEGMENT_BYTES = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Each text is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased. A shorter
    text forms a single shingle. Two texts match if their Jaccard similarity is at least ``min_percent`` percent.
    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is below one in a million at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 6
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus the per-text offsets."""
        return apply_with_segmentation(
            texts, SEGMENT_BYTES, self._sets_of_texts, self._set_of_stretches
        )

    def _set_of_stretches(self, segments: Iterator[pa.Array]) -> np.ndarray:
        """Return the shingle set of one segmented text, carrying each segment's trailing words over to the next."""
        segment_sets = []
        word_hashes = np.empty(0, np.uint64)
        for segment in segments:
            words = split_words(pc.ascii_lower(segment))
            word_hashes = np.append(word_hashes, words.fingerprints()[words.codes])
            if len(word_hashes) >= self.shingle_words:
                segment_sets.append(_sorted_unique(self._shingles(word_hashes)))
                word_hashes = word_hashes[len(word_hashes) - self.shingle_words + 1 :]
        if segment_sets:
            return _sorted_unique(np.concatenate(segment_sets))
        return (
            self._shingles(
                np.pad(word_hashes, (0, self.shingle_words - len(word_hashes)))
            )
            if len(word_hashes)
            else word_hashes
        )

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        shingles = np.zeros(len(word_hashes) - self.shingle_words + 1, np.uint64)
        for i in range(self.shingle_words):
            shingles = chain_hash(shingles, word_hashes[i : i + len(shingles)])
        return shingles

    def _sets_of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.fingerprints()[words.codes]
        word_offsets = offsets(words.counts)
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        positions = np.repeat(word_offsets[:-1], sizes) + positions_in_segments(sizes)
        text_ends = np.repeat(word_offsets[1:], sizes)
        shingles = np.zeros(len(positions), np.uint64)
        for _ in range(self.shingle_words):
            shingles = chain_hash(
                shingles,
                word_hashes.take(positions, mode="clip") * (positions < text_ends),
            )
            positions += 1

        shingle_offsets = offsets(sizes)
        for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
            text_shingles.sort()
        is_distinct = np.ones(len(shingles) + 1, bool)
        is_distinct[1:-1] = shingles[1:] != shingles[:-1]
        is_distinct[shingle_offsets] = True
        return shingles[is_distinct[:-1]], offsets(is_distinct)[shingle_offsets]

    def signatures(
        self, shingles: np.ndarray, shingle_offsets: np.ndarray
    ) -> np.ndarray:
        """Return one b-bit MinHash signature per set, keeping one byte per multiply-add hash (Li and König, 2010)."""
        rng = np.random.RandomState(self.seed)
        factors, addends = rng.randint(
            1 << 32, size=(2, self.n_hashes), dtype=np.uint32
        ) | np.uint32(1)
        nonempty_sets = np.flatnonzero(np.diff(shingle_offsets))
        values = shingles.astype(np.uint32)
        starts = shingle_offsets[nonempty_sets]
        hashed = np.empty_like(values)
        min_hashes = np.zeros((self.n_hashes, len(shingle_offsets) - 1), np.uint64)
        for row, factor, addend in zip(min_hashes, factors, addends):
            np.multiply(values, factor, out=hashed)
            hashed += addend
            row[nonempty_sets] = np.minimum.reduceat(hashed, starts)
        return (
            (chain_hash(min_hashes, addends[:, None]) >> np.uint64(56))
            .astype(np.uint8)
            .T
        )

    def plausible(
        self, signatures: np.ndarray, components: np.ndarray, band: int
    ) -> np.ndarray:
        """Return a mask of candidate rows, whose signature is similar to that of a row in another connected component.

        Pairs that also collide in a band before ``band`` are skipped, since that band's bucket handles them.
        """
        similarity = self.min_percent / 100
        min_matches = self.n_hashes * similarity - SIGNATURE_SLACK * sqrt(
            self.n_hashes * similarity * (1 - similarity)
        )
        is_candidate = np.zeros(len(components), bool)
        is_pending = np.ones(len(components), bool)
        for row in _rows_outside_largest_component(components):
            is_pending[row] = False
            other_rows = np.flatnonzero(
                is_pending
                & (components != components[row])
                & ~(is_candidate & is_candidate[row])
            )
            matches = signatures[other_rows] == signatures[row]
            is_similar = matches.sum(axis=1) >= min_matches
            if is_similar.any():
                shares_earlier_band = (
                    matches[is_similar]
                    .reshape(-1, self.bands, self.band_rows)[:, :band]
                    .all(axis=2)
                    .any(axis=1)
                )
                is_candidate[other_rows[is_similar][~shares_earlier_band]] = True
                is_candidate[row] |= not shares_earlier_band.all()
        return is_candidate

    def merged(self, texts: pa.Array, components: np.ndarray) -> np.ndarray:
        """Merge components whose texts match by exact Jaccard similarity and return each row's minimum component ID."""
        shingles, shingle_offsets = self.shingle_sets(texts)
        distinct_shingles, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(shingle_offsets)
        labels = components.copy()
        is_pending = np.diff(shingle_offsets) > 0
        for row in _rows_outside_largest_component(components):
            is_pending[row] = False
            is_candidate = is_pending & (labels != labels[row])
            if not is_candidate.any():
                continue
            in_row_set = np.zeros(len(distinct_shingles), bool)
            in_row_set[codes[shingle_offsets[row] : shingle_offsets[row + 1]]] = True
            intersection_sizes = np.diff(
                np.searchsorted(np.flatnonzero(in_row_set[codes]), shingle_offsets)
            )
            is_match = is_candidate & (
                100 * intersection_sizes
                >= self.min_percent * (sizes + sizes[row] - intersection_sizes)
            )
            if is_match.any():
                labels_to_merge = np.append(labels[is_match], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort a non-empty array in place and return its distinct values."""
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]


def _rows_outside_largest_component(components: np.ndarray) -> np.ndarray:
    """Return the indices of rows outside the largest component. Every cross-component pair includes at least one."""
    labels, sizes = np.unique(components, return_counts=True)
    return np.flatnonzero(components != labels[sizes.argmax()])
