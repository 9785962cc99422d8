"""Estimate the number of guesses needed to crack a string from its minimum-cost segmentation (Wheeler, 2016).

A string is modeled as a sequence of words, dates, repeats, keyboard walks and brute-force spans.
Costs are log10 guesses, so they are additive across segments. Each segment also incurs a fixed cost for its kind.

Segment length is unbounded. A repeat covers all complete copies of a unit, aligned to either end of a periodic run.
"""

import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import merge
from itertools import groupby, pairwise, product
from math import ceil, inf, log10
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import numpy as np

from starsieve.llm.repetitions import find_maximal_runs

# Common passwords and password placeholders, in descending order of frequency.
COMMON_WORDS = """
password 123456 qwerty 123 abc secret changeme admin test example token key your here letmein welcome default
root user guest login pass dummy sample placeholder redacted hidden required optional none null true false
undefined string value api access private insert replace enter master dragon monkey football baseball iloveyou
sunshine princess shadow hunter trustno hello love spring summer autumn winter foo bar todo
""".split()

# QWERTY keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
ADJACENT_KEY_OFFSETS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))

# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")

SEGMENT_KINDS = ("word", "date", "repeat", "keyboard", "brute_force")
KIND_COST = log10(len(SEGMENT_KINDS))
N_YEARS = 200

# Only a prefix of each word is indexed, to limit the automaton's depth. The full word is checked on a prefix match.
_PREFIX_LENGTH = 64
_REPEAT_UNIT_CACHE_SIZE = 1000

_KEY_POSITIONS = {
    key: (r, c)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for r, row in enumerate(rows)
    for c, key in enumerate(row)
}
_KEY_PAIR_OFFSETS = {
    (a, b): step
    for a, b in product(_KEY_POSITIONS, repeat=2)
    if (
        step := (
            _KEY_POSITIONS[b][0] - _KEY_POSITIONS[a][0],
            _KEY_POSITIONS[b][1] - _KEY_POSITIONS[a][1],
        )
    )
    in ADJACENT_KEY_OFFSETS
}
_SHIFTED_KEYS = frozenset("".join(SHIFTED_KEYBOARD_ROWS))
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
_DATE_PATTERNS = {
    re.compile(f"(?=({_YEAR}))"): N_YEARS,
    re.compile(f"(?=({_DAY_AND_MONTH}[-./]?[0-9]{{2}}))"): 366 * 100,
    re.compile(
        f"(?=({_DAY_AND_MONTH}[-./]?{_YEAR}|{_YEAR}[-./]?{_DAY_AND_MONTH}))"
    ): 366
    * N_YEARS,
}


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Guess estimator built on the common passwords plus extra ``words``, each list ranked most frequent first."""

    def __init__(self, words: Iterable[str] = ()):
        self.words = [*COMMON_WORDS, *words]
        self.unit_costs = {}

    @cached_property
    def dictionary(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton mapping each prefix to the indices of the ``words`` that have it."""
        automaton = ahocorasick.Automaton()
        for index, word in enumerate(self.words):
            automaton.add_word(
                word[:_PREFIX_LENGTH],
                (*automaton.get(word[:_PREFIX_LENGTH], ()), index),
            )
        automaton.make_automaton()
        return automaton

    def log10_guesses(self, value: str) -> float:
        return sum(KIND_COST + segment.cost for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation, using dynamic programming over prefixes in near-linear time.

        Per-prefix state is stored in packed arrays, so a multi-megabyte value such as a hex dump fits in task memory.
        """
        kinds = bytearray()
        starts = array("q")
        costs = array("d")
        for segment in self._last_segments(value):
            kinds.append(SEGMENT_KINDS.index(segment.kind))
            starts.append(segment.start)
            costs.append(segment.cost)

        best_path, end = [], len(value)
        while end:
            best_path.append(
                Segment(
                    SEGMENT_KINDS[kinds[end - 1]], starts[end - 1], end, costs[end - 1]
                )
            )
            end = starts[end - 1]
        return best_path[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield all candidate word, date and repeat segments.

        Segments are ordered left to right: each is yielded before any segment that starts at or after its end.
        """
        lower = value.translate(_ASCII_LOWER_TABLE)
        variants = dict.fromkeys([lower, lower.translate(LEET_SUBSTITUTIONS)])
        return merge(
            *(self._words(value, lower, variant) for variant in variants),
            *(
                _find_date_segments(value, pattern, n_dates)
                for pattern, n_dates in _DATE_PATTERNS.items()
            ),
            self._repeats(value),
            key=attrgetter("start"),
        )

    def _last_segments(self, value: str) -> Iterator[Segment]:
        """Yield the last segment of the minimum-cost segmentation of each prefix.

        Keyboard walks and brute-force spans accrue cost per character, so only the best open one of each is tracked.
        """
        patterns = self.patterns(value)
        patterns_by_end = defaultdict(list)
        min_costs = array("d", [0])
        next_pattern = next(patterns, None)
        brute_force_spans = []
        walk_spans = []

        def select_best(*candidates: Segment) -> Segment:
            return min(
                candidates,
                key=lambda candidate: min_costs[candidate.start] + candidate.cost,
            )

        def extend_or_restart(
            open_spans: list[Segment], step_cost: float, new_span: Segment
        ) -> list[Segment]:
            return [
                select_best(
                    *(
                        Segment(kind, start, end + 1, cost + step_cost)
                        for kind, start, end, cost in open_spans
                    ),
                    new_span,
                )
            ]

        for pos, (char_cost, walk_costs) in enumerate(
            zip(map(character_cost, value), _keyboard_walk_costs(value))
        ):
            while next_pattern and next_pattern.start <= pos:
                patterns_by_end[next_pattern.end].append(next_pattern)
                next_pattern = next(patterns, None)
            brute_force_spans = extend_or_restart(
                brute_force_spans,
                char_cost,
                Segment("brute_force", pos, pos + 1, char_cost),
            )
            walk_spans = (
                extend_or_restart(
                    walk_spans,
                    walk_costs[0],
                    Segment("keyboard", pos - 2, pos + 1, walk_costs[1]),
                )
                if walk_costs
                else []
            )
            last_segment = select_best(
                *patterns_by_end.pop(pos + 1, ()), *walk_spans, *brute_force_spans
            )
            min_costs.append(
                min_costs[last_segment.start] + KIND_COST + last_segment.cost
            )
            yield last_segment

    def _words(self, value: str, lower: str, variant: str) -> Iterator[Segment]:
        for last_pos, word_indices in self.dictionary.iter(variant):
            for index in word_indices:
                word = self.words[index]
                rank = 1 + index - len(COMMON_WORDS) * (index >= len(COMMON_WORDS))
                if variant.startswith(
                    word, start := last_pos + 1 - min(len(word), _PREFIX_LENGTH)
                ):
                    span = slice(start, start + len(word))
                    variation_bits = _count_capitalization_variants(value[span]) + sum(
                        map(str.__ne__, lower[span], variant[span])
                    )
                    yield Segment(
                        "word",
                        start,
                        span.stop,
                        log10(rank) + variation_bits * log10(2),
                    )

    def _repeats(self, value: str) -> Iterator[Segment]:
        starts, ends, periods = find_maximal_runs(value).T
        remainders = (ends - starts) % periods
        spans = np.hstack(
            [
                [starts, ends - remainders, periods],
                np.array([starts + remainders, ends, periods])[:, remainders > 0],
            ]
        )
        for start, end, period in map(np.ndarray.tolist, spans.T[spans[0].argsort()]):
            unit = value[start : start + period]
            if (cost := self.unit_costs.get(unit)) is None:
                if len(self.unit_costs) >= _REPEAT_UNIT_CACHE_SIZE:
                    self.unit_costs.clear()
                cost = self.unit_costs[unit] = self.log10_guesses(unit) - KIND_COST
            yield Segment("repeat", start, end, cost + log10((end - start) / period))


def max_relevant_word_rank(min_log10_guesses: float) -> int:
    """Return the maximum rank at which a word can cost less than the threshold. Rarer words cannot put a value below it."""
    return ceil(10**min_log10_guesses / len(SEGMENT_KINDS))


def character_cost(character: str) -> float:
    """Return the log10 brute-force cost of a character, given its class size: 10 digits, 26 letters or 33 symbols."""
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _count_capitalization_variants(word: str) -> int:
    """Count binary capitalization choices: one for title case or all caps, otherwise one per uppercase letter."""
    return 1 if word.isupper() or word.istitle() else sum(map(str.isupper, word))


def _find_date_segments(
    value: str, pattern: re.Pattern, n_dates: int
) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), log10(n_dates))
        for match in pattern.finditer(value)
    )


def _keyboard_walk_costs(value: str) -> Iterator[tuple[float, float] | None]:
    """Yield (cost to extend a walk, cost of a new three-key walk) for each character ending three adjacent keys, else None.

    A walk's cost accounts for its starting key, its length (bounded by the enclosing run of adjacent keys), its
    initial direction, each turn and each shift key toggle.
    """
    yield None
    pos = 0
    for is_walk, run in groupby(pairwise(value), _KEY_PAIR_OFFSETS.__contains__):
        n_steps = sum(1 for _ in run)
        prev_step = None
        prev_shift_cost = 0.0
        for pos in range(pos + 1, pos + 1 + n_steps):
            a, b = value[pos - 1 : pos + 1]
            step = _KEY_PAIR_OFFSETS.get((a, b))
            shift_cost = log10(2) * ((a in _SHIFTED_KEYS) != (b in _SHIFTED_KEYS))
            if is_walk and prev_step:
                step_cost = shift_cost + log10(len(ADJACENT_KEY_OFFSETS)) * (
                    step != prev_step
                )
                yield step_cost, log10(
                    len(_KEY_POSITIONS) * (n_steps - 1) * len(ADJACENT_KEY_OFFSETS)
                ) + prev_shift_cost + step_cost
            else:
                yield None
            prev_step, prev_shift_cost = step, shift_cost
