"""Split texts into the pre-tokens that a byte-level tokenizer encodes independently.

A pre-token is an English contraction or a run of letters, digits or other symbols, including one optional
leading space. Any other whitespace run is also a pre-token, but excludes its last character if more text follows.
"""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starsieve.llm.batches import offsets, to_binary

LETTER, NUMBER, SIGN, BLANK = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SURROGATES = range(0xD800, 0xE000)


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class according to ``tokenizers``, whose Unicode version may differ from Python's.

    The library splits a string of all characters into runs of one class. Each run is then classified by
    checking whether it merges with a preceding character of a known class.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    code_points = np.delete(
        np.arange(sys.maxunicode + 1, dtype="<u4"), [ord(" "), *_SURROGATES]
    )
    characters = code_points.tobytes().decode("utf-32-le")
    class_table = np.full(sys.maxunicode + 1, BLANK, np.uint8)
    for _, (start, end) in split(characters):
        for char_class, probe_char in ((LETTER, "a"), (NUMBER, "0"), (SIGN, "!")):
            if len(split(probe_char + characters[start])) == 1:
                class_table[code_points[start:end]] = char_class
    return class_table


def pretokenize(
    texts: Sequence[str], skip_split: Sequence[bool], class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pre-tokens of all texts and per-text offsets. A text flagged in ``skip_split`` is one pre-token."""
    joined = "".join(texts)
    text_offsets = offsets(list(map(len, texts)))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = class_table.take(code_points)
    continues_text = np.ones(len(code_points) + 1, bool)
    continues_text[text_offsets] = False

    is_start = ~continues_text
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_whitespace = (
        (char_classes[:-1] == BLANK)
        & (char_classes[1:] != BLANK)
        & continues_text[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                continues_text[matches + offset]
                & (code_points.take(matches + offset, mode="clip") == ord(letter))
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    for row in np.flatnonzero(skip_split):
        is_start[text_offsets[row] + 1 : text_offsets[row + 1]] = False

    # UTF-8 continuation bytes start with the bits 10.
    data = np.frombuffer(joined.encode() + b"\0", np.uint8)
    boundaries = np.flatnonzero(is_start)
    return to_binary(
        data, np.flatnonzero(data >> 6 != 0b10)[boundaries]
    ), np.searchsorted(boundaries, text_offsets)
