"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starsieve.llm.batches import (
    apply_with_segmentation,
    offsets,
    positions_in_segments,
    split_words,
    chunk_text_batches,
    to_binary,
)
from starsieve.llm.tables import broadcast_model, select_texts_with_ids

TOKEN_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 2 << 20

# Maximum size of each Python worker's cache of words and their token ids.
CACHE_BYTES = 32 << 20

# Maximum number of strings per tokenizer call.
ENCODE_BATCH_ROWS = 128

# Tokenizer call overhead exceeds the cost of encoding one word, so uncached words are encoded in groups
# of this size, joined by a rare separator word.
WORDS_PER_JOIN = 64
WORD_SEPARATOR = "^"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of at most ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text yields only the EOS token,
    a long text yields multiple pieces, and duplicate rows are each tokenized.

    Set ``by_word`` if the tokenizer discards whitespace and never merges across it. Each distinct word
    is then tokenized once and cached, which produces the same ids several times faster. Long texts are
    also tokenized in segments, so only the text itself and its ids are held in memory in full.
    """
    encoder = broadcast_model(
        docs.sparkSession, _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder.value.encode_by_word if by_word else encoder.value.encode_whole
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            ids, text_offsets = encode(chunk["text"])
            ids = np.insert(ids, text_offsets[1:], eos_id)
            doc_tokens = np.diff(text_offsets) + 1
            n_pieces = -(-doc_tokens // max_tokens)
            doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            start = positions_in_segments(n_pieces) * max_tokens
            length = np.minimum(doc_tokens[doc_indices] - start, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary(ids, offsets(length)),
                }
            )

    texts = select_texts_with_ids(docs, id_column, text_column)
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class _Encoder:
    """Encodes texts as concatenated token ids plus per-text offsets. Loaded once per worker."""

    def __init__(self, definition: str):
        self.definition = definition
        self.remembered = pa.RecordBatch.from_pylist(
            [], pa.schema({"word": pa.string(), "ids": pa.large_binary()})
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [np.empty(0, TOKEN_DTYPE)]
        lengths = []
        for start in range(0, len(strings), ENCODE_BATCH_ROWS):
            encoded = self.tokenizer.encode_batch_fast(
                strings[start : start + ENCODE_BATCH_ROWS], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE))
            lengths += map(len, id_lists)
        return np.concatenate(ids), offsets(lengths)

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode_segments(segments: Iterator[pa.Array]) -> np.ndarray:
            return np.concatenate(
                [self._encode_words(segment)[0] for segment in segments]
            )

        return apply_with_segmentation(
            texts, CHUNK_BYTES, self._encode_words, encode_segments
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        _, word_offsets, data = (
            self._recall_or_spell(words.vocabulary.cast(pa.string()))
            .take(words.codes)
            .buffers()
        )
        text_offsets = (
            np.frombuffer(word_offsets, np.int64)[offsets(words.counts)]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(data, TOKEN_DTYPE, text_offsets[-1]), text_offsets

    def _recall_or_spell(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word. Cache misses are encoded, and cached if there is room."""
        positions = pc.index_in(self.remembered["word"], vocabulary)
        cached_ids = self.remembered["ids"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        words = vocabulary.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
        groups = (
            words[start : start + WORDS_PER_JOIN]
            for start in range(0, len(words), WORDS_PER_JOIN)
        )
        new_entries = pa.record_batch(
            [words, list(chain.from_iterable(map(self._spell, groups)))],
            self.remembered.schema,
        )
        if self.remembered.nbytes + new_entries.nbytes <= CACHE_BYTES:
            self.remembered = pa.concat_batches([self.remembered, new_entries])
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays([cached_ids, new_entries["ids"]]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _spell(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids.

        If a word's ids include the separator id, the separator count will not match and each word is encoded separately.
        """
        ids = self._ids(f" {WORD_SEPARATOR} ".join(words))
        separator_offsets = (
            np.flatnonzero(ids == self._divider_id) * TOKEN_DTYPE.itemsize
        ).tolist()
        if len(separator_offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        return [
            data[start + TOKEN_DTYPE.itemsize : end]
            for start, end in pairwise(
                [-TOKEN_DTYPE.itemsize, *separator_offsets, len(data)]
            )
        ]

    @cached_property
    def _divider_id(self) -> int:
        ids = self._ids(WORD_SEPARATOR)
        return int(ids[0]) if len(ids) == 1 else -1

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )
