"""Test byte-pair encoding against the tokenizers library and a naive implementation that applies merges in order."""

import os
import random
import sys
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer
from starsieve.llm.backtracking import BacktrackingEncoder
from starsieve.llm.byte_pairs import TextEncoder, Vocabulary
from starsieve.llm.queries import BYTE_TOKENIZER_FILE, TOKENIZER_FILE, encoded_documents
from starsieve.llm.text_pieces import character_kinds

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)
FRAGMENTS = [
    *" \n\t'sStd1!é中😀\xa0\x85\x1c\x00²",
    "  ",
    "'ll",
    "'re",
    "ve",
    "the",
    "<|endoftext|>",
    "<|",
    "....",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary, character_kinds())


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    id_to_token = {97: "a", 98: "b"}
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(
            list(id_to_token),
            [4.0 ** -len(token) for token in id_to_token.values()],
            k=2,
        )
        if id_to_token[left] + id_to_token[right] not in id_to_token.values():
            id_to_token[256 + len(merges)] = id_to_token[left] + id_to_token[right]
            merges.append((left, right))
    encoder = BacktrackingEncoder(merges)
    for size in range(80):
        tokens = rng.choices(b"ab", k=size)
        input_bytes = bytes(tokens)
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            rank, position = min(candidates)
            tokens[position : position + 2] = [256 + rank]
        assert encoder.encode(input_bytes) == tokens


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
