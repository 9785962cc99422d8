"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle.

Texts are split into pre-tokens, and each distinct pre-token is encoded once by the backtracking encoder.
Decoding uses an offset table to copy each token's bytes from a single buffer.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.backtracking import N_BYTES, BacktrackingEncoder
from starsieve.llm.batches import (
    offsets,
    chunk_text_batches,
    slice_by_bytes,
    to_binary,
    split_text_segments,
)
from starsieve.llm.tables import broadcast_model, select_texts_with_ids
from starsieve.llm.text_pieces import character_kinds, pretokenize
from starsieve.llm.tokenizing import TOKEN_DTYPE
from starsieve.settings import MODEL_BYTES

CHUNK_BYTES = 1 << 20

# Limits for each Python worker's pre-token cache: the number of entries and the longest pre-token worth caching.
PRETOKEN_CACHE_SIZE = 600_000
MAX_CACHED_PRETOKEN_LENGTH = 32

# Tokenizer files represent these bytes as themselves and map the rest to code points starting at 256.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


class Vocabulary:
    """A byte-level BPE vocabulary, parsed from a JSON definition in the ``tokenizers`` library format.

    Truncation, padding and post-processing settings are ignored. Other tokenizer types are rejected.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        _check_supported(tokenizer)
        model = tokenizer["model"]
        unprintable_bytes = sorted(set(range(N_BYTES)) - set(PRINTABLE_BYTES))
        code_point_to_byte = dict(enumerate(unprintable_bytes, N_BYTES))
        byte_to_char = {
            byte: chr(code_point) for code_point, byte in code_point_to_byte.items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens_by_rank = [
            *(byte_to_char.get(byte, chr(byte)) for byte in range(N_BYTES)),
            *map("".join, pairs),
        ]
        ranks = {token: rank for rank, token in enumerate(tokens_by_rank)}
        self.merges = np.array(
            [ranks.get(token, len(tokens_by_rank)) for pair in pairs for token in pair]
        ).reshape(-1, 2)
        is_in_order = (
            self.merges < np.arange(N_BYTES, len(tokens_by_rank))[:, None]
        ).all()
        if (
            not is_in_order
            or len(ranks) < len(tokens_by_rank)
            or not ranks.keys() <= model["vocab"].keys()
        ):
            raise ValueError(
                "Every byte must be a token, and each merge must make a new token of two earlier ones."
            )

        self.ids_by_rank = np.array(
            [model["vocab"][token] for token in tokens_by_rank], TOKEN_DTYPE
        )
        self.added = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }
        bytes_by_id = {
            id_: _token_bytes(token, code_point_to_byte)
            for token, id_ in model["vocab"].items()
        }
        bytes_by_id |= {id_: content for content, id_ in self.added.items()}
        # Append an empty sentinel entry that all out-of-range ids map to.
        token_bytes = [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)]
        self.data = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.offsets = offsets(list(map(len, token_bytes)))

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"))

    def decode(self, rows: Iterable[bytes | None]) -> list[str | None]:
        lookup_table = to_binary(self.data, self.offsets)
        texts = []
        for row in rows:
            ids = np.frombuffer(
                row or b"", TOKEN_DTYPE, len(row or b"") // TOKEN_DTYPE.itemsize
            )
            byte_chunks = []
            for start in range(0, len(ids), CHUNK_BYTES):
                tokens = lookup_table.take(
                    np.minimum(ids[start : start + CHUNK_BYTES], len(lookup_table) - 1)
                )
                byte_chunks.append(tokens.buffers()[2][: tokens.total_values_length])
            texts.append(
                None if row is None else b"".join(byte_chunks).decode(errors="replace")
            )
        return texts


class TextEncoder:
    """Encodes texts as token ids. Each worker builds its automaton once and caches encoded pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, char_classes: np.ndarray):
        self.vocabulary = vocabulary
        self.kinds = char_classes
        self.remembered = {}
        longest_first = sorted(
            (content.decode() for content in vocabulary.added), key=len, reverse=True
        )
        self.added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded = [[] for _ in texts]
        for batch in self._stretches(texts):
            rows, segments, is_added = zip(*batch)
            pretokens, segment_offsets = pretokenize(segments, is_added, self.kinds)
            dict_encoded = pretokens.dictionary_encode()
            _, pretoken_offsets, data = (
                self._ids_of(dict_encoded.dictionary)
                .take(dict_encoded.indices)
                .buffers()
            )
            byte_offsets = np.frombuffer(pretoken_offsets, np.int64)[
                segment_offsets
            ].tolist()
            for row, start, end in zip(rows, byte_offsets, byte_offsets[1:]):
                encoded[row].append(data[start:end])
        return list(map(b"".join, encoded))

    def _stretches(self, texts: list[str]) -> Iterator[list[tuple[int, str, bool]]]:
        """Split texts around added tokens and yield size-bounded batches of ``(row, segment, is_added)``."""
        batch, size = [], 0
        for row, text in enumerate(texts):
            for i, part in enumerate(self.added_token.split(text)):
                for segment in (
                    [part] if i % 2 else split_text_segments(part, CHUNK_BYTES)
                ):
                    batch.append((row, segment, i % 2 == 1))
                    size += len(segment)
                    if size >= CHUNK_BYTES:
                        yield batch
                        batch, size = [], 0
        if batch:
            yield batch

    def _ids_of(self, distinct_pretokens: pa.Array) -> pa.Array:
        if len(self.remembered) > PRETOKEN_CACHE_SIZE:
            # Frequent pre-tokens tend to be cached early, so evict the newest entries.
            self.remembered = dict(
                islice(self.remembered.items(), PRETOKEN_CACHE_SIZE * 2 // 3)
            )
        get_cached = self.remembered.get
        pretokens = distinct_pretokens.to_numpy(zero_copy_only=False).tolist()
        return pa.array(
            [get_cached(pretoken) or self._spell(pretoken) for pretoken in pretokens],
            pa.large_binary(),
        )

    def _spell(self, pretoken: bytes) -> bytes:
        added_id = self.vocabulary.added.get(pretoken)
        ids = array(
            "I",
            (
                map(self._ids.__getitem__, self._encoder.encode(pretoken))
                if added_id is None
                else [added_id]
            ),
        )
        if not np.little_endian:
            ids.byteswap()
        packed = ids.tobytes()
        if len(pretoken) <= MAX_CACHED_PRETOKEN_LENGTH:
            self.remembered[pretoken] = packed
        return packed

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(list(map(tuple, self.vocabulary.merges.tolist())))

    @cached_property
    def _ids(self) -> list[int]:
        return self.vocabulary.ids_by_rank.tolist()


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document into a row of ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    No special tokens are inserted, but an added token that appears in a text is encoded as its id. Null or empty
    texts produce no ids, duplicate rows are each encoded, and empty input returns no rows. Long texts are processed
    one megabyte at a time, so only the text, its ids and its longest word are ever held in memory in full.
    """
    encoder = broadcast_model(
        docs.sparkSession,
        TextEncoder(_validate_vocabulary_size(vocabulary, docs), character_kinds()),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            ids = encoder.value.encode(chunk["text"].to_pylist())
            n_tokens = [len(row) // TOKEN_DTYPE.itemsize for row in ids]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )

    return select_texts_with_ids(docs, id_column, text_column).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary"
    )


def decode_ids(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's ids, including added tokens, into ``text_column``, replacing that column if it exists.

    Null decodes to null and an empty sequence to an empty string. Unknown ids and trailing bytes that do not form
    a complete id are skipped. Invalid UTF-8, such as a truncated multi-byte character, is replaced with U+FFFD.
    """
    broadcast_vocab = broadcast_model(
        encoded.sparkSession, _validate_vocabulary_size(vocabulary, encoded)
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = (ids[rows].to_pylist() for rows in slice_by_bytes(ids, CHUNK_BYTES))
        return pa.concat_arrays(
            [
                pa.array(broadcast_vocab.value.decode(chunk), pa.string())
                for chunk in chunks
            ]
        )

    return encoded.withColumn(text_column, decode(ids_column))


def _validate_vocabulary_size(vocabulary: Vocabulary, df: DataFrame) -> Vocabulary:
    if (
        vocabulary.data.nbytes + vocabulary.offsets.nbytes + vocabulary.merges.nbytes
        > MODEL_BYTES.of(df)
    ):
        raise ValueError(f"The vocabulary exceeds {MODEL_BYTES.key}.")
    return vocabulary


def _token_bytes(token: str, code_point_to_byte: dict[int, int]) -> bytes:
    """Convert a token to raw bytes, falling back to UTF-8 if it has characters outside the byte-level alphabet."""
    translated = token.translate(code_point_to_byte)
    return (
        translated.encode("latin-1")
        if max(translated, default="") < chr(N_BYTES)
        else token.encode()
    )


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Expected plain byte-level BPE: no normalizer, prefix space, affixes, dropout or stripping."
        )
