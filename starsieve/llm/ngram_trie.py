"""One shard of an n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Level k stores the distinct k-grams, sorted by their first k - 1 words and then by the last word.
``pointers`` gives the range of each context's successors. ``ids`` stores each successor's id plus the
last value of the previous range, which makes the whole level a single non-decreasing sequence. ``counts``
stores prefix sums of the exact counts. Every level but the first stores a discounted probability per n-gram, and
every level but the last stores a back-off weight, each quantised to one byte.

Words are identified by their hashes: 63 bits on the first level, and 32 bits among the successors of one context
in one shard. The collision probability for a successor is therefore bounded by the shard size, not the corpus size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsieve.functions.numeric import double_sql
from starsieve.llm import elias_fano
from starsieve.llm.batches import chain_hash, offsets
from starsieve.llm.elias_fano import EliasFano

ROOT_KEY = 0

# Code c decodes to the probability 10 ** -(c / 64) ** 2, so resolution is highest near 1. The last code decodes to 0.
CODES_PER_UNIT = 64
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10.0 ** -((np.arange(IMPOSSIBLE) / CODES_PER_UNIT) ** 2), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(
        CODES_PER_UNIT * np.sqrt(-np.log10(probabilities.clip(PROBABILITIES[-2], 1)))
    )
    return codes.astype(np.uint8)


def quantised_sql(probability: str) -> str:
    """Return a SQL expression that quantises ``probability`` and decodes it again."""
    clipped = (
        f"least(greatest({probability}, {double_sql(float(PROBABILITIES[-2]))}), 1)"
    )
    return f"pow(10, -pow(rint({CODES_PER_UNIT} * sqrt(-log10({clipped}))) / {CODES_PER_UNIT}, 2))"


def id_type(depth: int) -> np.dtype:
    return np.dtype("<u4" if depth else "<u8")


def word_ids(fingerprints: np.ndarray, depth: int) -> np.ndarray:
    return (fingerprints >> np.uint64(32 if depth else 1)).astype(id_type(depth))


def lookup_result_dtype(order: int, count_type: np.dtype, exact: bool) -> np.dtype:
    """Return the dtype of a window's lookup result: its first word's count and a pair of ``codes`` per later word.

    Each pair holds the back-off weight of the word's context and the word's discounted probability given that context.
    With ``exact``, the result has the ``counts`` of all prefixes and, for all but the longest, the number of
    distinct ``successors``.
    """
    successor_fields = [("successors", count_type, (order - 1,))] if exact else []
    return np.dtype(
        [
            ("counts", count_type, (order if exact else 1,)),
            *successor_fields,
            ("codes", "u1", (order - 1, 2)),
        ]
    )


class Crown(NamedTuple):
    """The shared top of the trie: the root and the few hot contexts whose successors are spread across all shards."""

    keys: np.ndarray  # context hashes in ascending order, so the root comes first
    parents: np.ndarray  # index of the parent context, which is one word shorter
    counts: np.ndarray
    successors: np.ndarray  # number of distinct words that follow the context

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = np.searchsorted(self.keys, keys, "right") - 1
        return np.where(self.keys[indices] == keys, indices, -1)


class _Level(NamedTuple):
    """The distinct prefixes of one length in a batch of word windows, in trie order."""

    parents: np.ndarray
    ids: np.ndarray
    in_crown: np.ndarray
    of_window: np.ndarray


def build_shard(
    windows: list[np.ndarray], counts: np.ndarray, crown: Crown, discount: float
) -> tuple[pa.Table, np.ndarray]:
    """Return a table with one row per level, and the number of shard-local successors of each context in ``crown``.

    ``windows`` has one column of word ids per level, and ``counts`` gives the frequency of each window.
    """
    rows = []
    local_successors = np.zeros(len(crown.keys), np.int64)
    context_counts = crown.counts[:1]
    context_crown_indices = np.zeros(1, np.int64)
    for level in _iter_levels(windows, crown):
        node_counts = np.bincount(level.of_window, counts, len(level.ids)).astype(
            np.int64
        )
        node_counts = np.where(
            level.in_crown >= 0, crown.counts[level.in_crown], node_counts
        )
        n_successors = np.bincount(level.parents, minlength=len(context_counts))
        pointers = offsets(n_successors)
        bases = offsets(np.append(0, level.ids)[pointers[1:]])
        row = {
            "pointers": elias_fano.encode(pointers),
            "ids": elias_fano.encode(bases[level.parents] + level.ids),
            "counts": elias_fano.encode(offsets(node_counts)),
            "values": b"",
            "backoffs": b"",
        }
        if rows:
            row["values"] = quantise(
                (node_counts - discount) / context_counts[level.parents]
            ).tobytes()
            rows[-1]["backoffs"] = quantise(
                discount * n_successors / context_counts
            ).tobytes()
        rows.append(row)

        parent_crown_indices = context_crown_indices[level.parents]
        local_successors += np.bincount(
            parent_crown_indices[(parent_crown_indices >= 0) & (level.in_crown < 0)],
            minlength=len(crown.keys),
        )
        context_counts = node_counts
        context_crown_indices = level.in_crown
    return pa.Table.from_pylist(rows), local_successors


class Shard:
    """Looks up word windows in the levels built by :func:`build_shard`, without decompressing them."""

    def __init__(self, levels: pa.Table, crown: Crown, discount: float):
        self.pointers = [EliasFano(blob.as_buffer()) for blob in levels["pointers"]]
        self.ids = [EliasFano(blob.as_buffer()) for blob in levels["ids"]]
        self.running_counts = [EliasFano(blob.as_buffer()) for blob in levels["counts"]]
        self.probabilities = [
            np.frombuffer(blob.as_buffer(), np.uint8) for blob in levels["values"]
        ]
        self.backoffs = [
            np.frombuffer(blob.as_buffer(), np.uint8) for blob in levels["backoffs"]
        ]
        self.crown = crown
        clipped_counts = np.maximum(crown.counts, 1)
        self.crown_probabilities = quantise(
            (crown.counts - discount) / clipped_counts[crown.parents]
        )
        self.crown_backoffs = quantise(discount * crown.successors / clipped_counts)

    def look_up(self, windows: list[np.ndarray], wanted: np.dtype) -> np.ndarray:
        """Return one lookup result per window. ``wanted`` is a dtype from :func:`lookup_result_dtype`."""
        results = np.empty(len(windows[0]), wanted)
        codes = results["codes"]
        nodes = np.zeros(1, np.int64)
        parent_level = None
        for depth, level in enumerate(_iter_levels(windows, self.crown)):
            nodes, n_successors = self._children(depth, nodes, level)
            if depth < wanted["counts"].shape[0]:
                local_counts = (
                    self.running_counts[depth][nodes + 1]
                    - self.running_counts[depth][np.maximum(nodes, 0)]
                )
                results["counts"][:, depth] = _gather_window_values(
                    level, local_counts, self.crown.counts
                )
            if depth:
                probability_codes = _lookup_values(
                    level,
                    nodes,
                    self.probabilities[depth],
                    self.crown_probabilities,
                    IMPOSSIBLE,
                )
                codes[:, depth - 1, 1] = probability_codes
                if "successors" in wanted.names:
                    results["successors"][:, depth - 1] = _gather_window_values(
                        parent_level, n_successors, self.crown.successors
                    )
            if depth < len(windows) - 1:
                codes[:, depth, 0] = _lookup_values(
                    level, nodes, self.backoffs[depth], self.crown_backoffs, CERTAIN
                )
            parent_level = level
        return results

    def _children(
        self, depth: int, contexts: np.ndarray, level: _Level
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index of each prefix in ``level`` (-1 if not found) and the successor count of each context.

        ``contexts`` holds the node indices of the prefixes that are one word shorter.
        """
        pointers = self.pointers[depth]
        ids = self.ids[depth]
        found_contexts = np.flatnonzero(contexts >= 0)
        starts, ends, bases = np.zeros((3, len(contexts)), np.int64)
        starts[found_contexts], ends[found_contexts] = (
            pointers[contexts[found_contexts]],
            pointers[contexts[found_contexts] + 1],
        )
        bases[starts > 0] = ids[starts[starts > 0] - 1]

        candidates = np.flatnonzero(contexts[level.parents] >= 0)
        parents = level.parents[candidates]
        positions, is_match = ids.successor(
            bases[parents] + level.ids[candidates], starts[parents], ends[parents]
        )
        nodes = np.full(len(level.ids), -1)
        nodes[candidates[is_match]] = positions[is_match]
        return nodes, ends - starts


def _lookup_values(
    level: _Level,
    nodes: np.ndarray,
    shard_values: np.ndarray,
    crown_values: np.ndarray,
    default: int,
) -> np.ndarray:
    values = np.full(len(nodes), default, np.uint8)
    values[nodes >= 0] = shard_values[nodes[nodes >= 0]]
    return _gather_window_values(level, values, crown_values)


def _gather_window_values(
    level: _Level, local_values: np.ndarray, crown_values: np.ndarray
) -> np.ndarray:
    """Return the value of each window's prefix, from the :class:`Crown` if present there and otherwise from the shard."""
    return np.where(level.in_crown >= 0, crown_values[level.in_crown], local_values)[
        level.of_window
    ]


def _iter_levels(windows: list[np.ndarray], crown: Crown) -> Iterator[_Level]:
    prefix_indices = np.zeros(len(windows[0]), np.int64)
    crown_indices = np.zeros(1, np.int64)
    for depth, words in enumerate(windows):
        prefix_keys, prefix_indices = np.unique(
            prefix_indices << 32 | words.astype(np.int64), return_inverse=True
        )
        parents, ids = (
            (prefix_keys >> 32, prefix_keys & 0xFFFFFFFF)
            if depth
            else (np.zeros_like(prefix_keys), prefix_keys)
        )
        crown_indices = crown_indices[parents]
        crown_children = np.flatnonzero(crown_indices >= 0)
        crown_indices[crown_children] = crown.find(
            chain_hash(
                crown.keys[crown_indices[crown_children]],
                ids[crown_children].astype(np.uint64),
            )
        )
        yield _Level(parents, ids, crown_indices, prefix_indices)
