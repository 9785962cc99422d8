"""Tests for guess cost estimation and secret span detection. All passwords, keys and tokens here are fake."""

import hashlib
import random
import re
import tracemalloc
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise, product
from math import log10
from os.path import commonprefix

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starsieve.llm import guess_cost
from starsieve.llm.guess_cost import (
    COMMON_WORDS,
    KIND_COST,
    LEET_SUBSTITUTIONS,
    GuessModel,
    character_cost,
    max_relevant_word_rank,
)
from starsieve.llm.queries import document_secrets
from starsieve.llm.repetitions import find_maximal_runs

MODEL = GuessModel(["horse", "battery"])
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_pattern_findings(text: str) -> list[tuple[int, int, str]]:
    matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": re.finditer("AKIA[A-Z0-9]{16,}", text),
        "hex": re.finditer("[0-9a-f]{24,}", text),
    }
    spans = (
        (i, kind, *match.span())
        for i, kind in enumerate(matches)
        for match in matches[kind]
    )
    return sorted((start, i, f"{kind}:{start}:{end}") for i, kind, start, end in spans)


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("HorseBattery1987", ["word", "word", "date"]),
        ("31.12.1999", ["date"]),
        ("xjqxjqxjqxjq", ["repeat"]),
        ("zxcvfr43", ["keyboard"]),
        ("k9Qz2Xb7", ["brute_force"]),
        ("dragon{k9Qz}qwertyui", ["word", "brute_force", "keyboard"]),
        ("", []),
    ],
)
def test_detects_each_segment_kind(value, kinds):
    assert [segment.kind for segment in MODEL.segments(value)] == kinds


def reference_segment_costs(
    value: str, start: int, end: int, words: tuple[str, ...]
) -> Iterator[float]:
    """Yield the log10 guess cost of each pattern matching ``value[start:end]``, independent of other segments."""
    substring = value[start:end]
    yield sum(map(character_cost, substring))

    case_bits = (
        1
        if substring.isupper() or substring.istitle()
        else sum(map(str.isupper, substring))
    )
    for wordlist, spelling in product(
        (COMMON_WORDS, words),
        (substring.lower(), substring.lower().translate(LEET_SUBSTITUTIONS)),
    ):
        if spelling in wordlist:
            yield log10(
                (wordlist.index(spelling) + 1)
                * 2 ** (case_bits + sum(map(str.__ne__, spelling, substring.lower())))
            )

    for pattern, n_dates in guess_cost._DATE_PATTERNS.items():
        if (date_match := pattern.match(value, start)) and date_match.end(1) == end:
            yield log10(n_dates)

    if (period := (substring + substring).find(substring, 1)) < len(substring):
        unit = substring[:period]
        left_extension = len(
            commonprefix([value[:start][::-1], (unit * len(value))[::-1]])
        )
        right_extension = len(commonprefix([value[end:], unit * len(value)]))
        if left_extension + right_extension < period and 0 in (
            left_extension,
            right_extension,
        ):
            yield plain_guesses(unit, words) - KIND_COST + log10(
                len(substring) / period
            )

    steps = [*map(guess_cost._KEY_PAIR_OFFSETS.get, pairwise(value)), None]
    if len(substring) > 2 and all(steps[start : end - 1]):
        n_steps = steps[start:].index(None) + [*steps[:start][::-1], None].index(None)
        n_turns = len(list(groupby(steps[start : end - 1])))
        n_shifts = (
            len(list(groupby(substring, guess_cost._SHIFTED_KEYS.__contains__))) - 1
        )
        yield log10(
            len(guess_cost._KEY_POSITIONS) * (n_steps - 1) * 6**n_turns * 2**n_shifts
        )


@cache
def plain_guesses(value: str, words: tuple[str, ...] = ("horse", "battery")) -> float:
    min_costs = [0.0]
    for end in range(1, len(value) + 1):
        min_costs.append(
            min(
                min_costs[i]
                + KIND_COST
                + min(reference_segment_costs(value, i, end, words))
                for i in range(end)
            )
        )
    return min_costs[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("pass word 2001 01 asd f aa Z $ é h0rse DE".split()), max_size=9
    ).map("".join)
)
@example("placeholdersecret" * 3)
@example("xplaceholdersecretplaceholdersecretplace")
@example("1234567890poiuytrewqasdfghjkl;/.,mnbvcxZAQ!")
def test_segmentation_minimizes_guess_cost(value):
    assert (
        "".join(value[segment.start : segment.end] for segment in MODEL.segments(value))
        == value
    )
    assert MODEL.log10_guesses(value) == pytest.approx(plain_guesses(value))


@settings(deadline=None)
@given(st.text("ab", max_size=60))
def test_finds_all_maximal_runs(value):
    runs = {}
    for period in range(len(value) // 2, 0, -1):
        match_mask = "".join(
            "=" if a == b else " " for a, b in zip(value, value[period:])
        )
        runs |= {
            (run.start(), run.end() + period): period
            for run in re.finditer(f"={{{period},}}", match_mask)
        }
    assert find_maximal_runs(value).tolist() == sorted(
        [*span, period] for span, period in runs.items()
    )


def test_repeats_keyboard_walks_and_words_have_no_length_limit():
    rng = random.Random(0)
    unit = rng.randbytes(200).hex()
    word = "".join(rng.choices("bcdfghjklm", k=5000))
    model = GuessModel([word[:64] + "x", word])
    values = unit * 3, "1234567890poiuytrewqasdfghjkl;/.,mnbvcxz", word
    kinds = [[segment.kind for segment in model.segments(value)] for value in values]
    assert kinds == [["repeat"], ["keyboard"], ["word"]]


def test_truncating_wordlist_at_max_relevant_rank_preserves_findings():
    words = ["".join(letters) for letters in product("bdgjkmpx", repeat=3)]
    full_model = GuessModel(words)
    truncated_model = GuessModel(words[: max_relevant_word_rank(3.0)])
    is_guessable = [full_model.log10_guesses(word) < 3.0 for word in words]
    assert (
        is_guessable == [truncated_model.log10_guesses(word) < 3.0 for word in words]
        and sum(is_guessable) >= 199
    )


@pytest.mark.parametrize(
    "value",
    [random.Random(0).randbytes(15_000).hex(), "a" * 30_000],
    ids=["dump", "run"],
)
def test_long_value_is_fully_segmented_within_memory_limit(value):
    tracemalloc.start()
    try:
        segments = MODEL.segments(value)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert peak_bytes < 50 * len(value)
