"""Linear-time byte-pair encoding (BPE) of a single pre-token, without applying the merges one by one.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*:
encoding the pair's bytes yields exactly those two tokens (Berglund and van der Merwe, 2023).
The encoder greedily picks the longest token compatible with the previous one and backtracks if there is
none. Each prefix has exactly one valid encoding, so no position is visited twice.

Tokens are identified by rank in this module: the 256 bytes first, then the result of each merge in order.
Bytes are represented as the Latin-1 characters with the same values.
"""

from collections.abc import Sequence
from math import inf

import ahocorasick

N_BYTES = 256

# The pair compatibility cache is populated lazily and cleared when it reaches this size.
PAIR_CACHE_SIZE = 1 << 19


class BacktrackingEncoder:
    """Backtracking BPE encoder. ``merges`` lists the ranks of the two tokens joined by each merge."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self.halves = [None] * N_BYTES + list(merges)
        self.merged = {pair: rank for rank, pair in enumerate(merges, N_BYTES)}
        self.compatible = {}

        # A merge never applies if an earlier one crosses its token boundary. Exclude such tokens from matching.
        token_strings = list(map(chr, range(N_BYTES)))
        is_reachable = [True] * N_BYTES
        for rank, (left, right) in enumerate(merges, N_BYTES):
            token_strings.append(token_strings[left] + token_strings[right])
            is_reachable.append(
                is_reachable[left]
                and is_reachable[right]
                and self._seam_holds(left, right, until=rank)
            )
        ranks = {
            token_string: rank
            for rank, token_string in enumerate(token_strings)
            if is_reachable[rank]
        }

        self.sizes = list(map(len, token_strings))
        self.shorter = [
            _longest_prefix(token_string, ranks) for token_string in token_strings
        ]
        self.reversed_tokens = ahocorasick.Automaton()
        for token_string, rank in ranks.items():
            self.reversed_tokens.add_word(token_string[::-1], rank)
        self.reversed_tokens.make_automaton()

    def encode(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token as a list of token ranks."""
        if not pretoken:
            return []
        matches = self._longest_matches(pretoken)
        sizes = self.sizes
        prefixes = self.shorter
        pair_cache = self.compatible
        token = matches[-1]
        remaining = len(pretoken)
        tokens = []
        vocab_size = len(sizes)
        while remaining:
            is_compatible = not tokens or pair_cache.get(
                tokens[-1] * vocab_size + token
            )
            if is_compatible is None:
                is_compatible = self._judge(tokens[-1], token)
            if is_compatible:
                tokens.append(token)
                remaining -= sizes[token]
                token = matches[remaining - 1]
            else:
                while (token := prefixes[token]) is None:
                    token = tokens.pop()
                    remaining += sizes[token]
        return tokens

    def _longest_matches(self, pretoken: bytes) -> list[int]:
        """Return the longest token starting at each byte, ordered from the last byte to the first.

        The Aho-Corasick automaton reports matches by end position, longest first, so the input is scanned in reverse.
        """
        matches, prev_position = [], -1
        for position, token in self.reversed_tokens.iter(
            pretoken[::-1].decode("latin-1")
        ):
            if position != prev_position:
                prev_position = position
                matches.append(token)
        return matches

    def _judge(self, left: int, right: int) -> bool:
        if len(self.compatible) >= PAIR_CACHE_SIZE:
            self.compatible.clear()
        is_compatible = self.compatible[left * len(self.sizes) + right] = (
            self._seam_holds(left, right)
        )
        return is_compatible

    def _seam_holds(self, left: int, right: int, until: float = inf) -> bool:
        """Check that no merge ranked below ``until`` crosses the boundary between the tokens as they are built.

        Repeatedly splits the higher-ranked token until only bytes remain. Merges of equal rank apply left to right.
        """
        while self.merged.get((left, right), inf) >= until:
            if max(left, right) < N_BYTES:
                return True
            if left > right:
                until, left = left, self.halves[left][1]
            else:
                until, right = right + 1, self.halves[right][0]
        return False


def _longest_prefix(token_string: str, ranks: dict[str, int]) -> int | None:
    for size in range(len(token_string) - 1, 0, -1):
        if token_string[:size] in ranks:
            return ranks[token_string[:size]]
    return None
