"""Detect and mask credentials in text.

Three fixed patterns match assignments, access keys and long hexadecimal strings. In addition, any value
in a credential context (after a password key, in an authorization header, in a URL) is scored by the
estimated number of guesses needed to crack it. Hard-to-guess values are reported as a ``credential``;
ordinary words and placeholders are easy to guess and are ignored.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsieve.llm.batches import split_words, chunk_text_batches
from starsieve.llm.guess_cost import GuessModel, max_relevant_word_rank
from starsieve.llm.tables import broadcast_model
from starsieve.operators.skew import estimate_size_bytes
from starsieve.settings import MODEL_BYTES
from starsieve.workspace import temporary_tables

# Maps each fixed kind to its pattern, which captures the secret value, and that value's minimum length.
PATTERNS = {
    "assign": (
        re.compile(
            """(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]+)"), 24),
}
KINDS = (*PATTERNS, "credential")

# Contexts in which a credential appears. Exactly one group matches, and it captures the value.
_CREDENTIAL_NAME = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key)"
_CREDENTIAL_PREFIX = rf"""{_CREDENTIAL_NAME}["']?[ \t]*(?::=|=>|[:=])[ \t]*|--{_CREDENTIAL_NAME} +|pass(?:word|phrase) is +|authorization: *\w+ +"""
CREDENTIAL_CONTEXT = re.compile(
    rf"""(?i)(?:{_CREDENTIAL_PREFIX})(?:"([^"\r\n]+)"|'([^'\r\n]+)'|([^\s"',;]+))|://[^\s/:@]*:([^\s/@]+)@""",
    re.ASCII,
)
MIN_CREDENTIAL_LENGTH = 6
MIN_LOG10_GUESSES = 6.0

# Values such as <name>, {{name}} and ${name} refer to a secret that is stored elsewhere.
PLACEHOLDER = re.compile(r"<[\w -]*>|\{\{.*\}\}|\$\{.*\}|\$\(.*\)|\$[A-Z_]+")

# False-positive filters for values that are part of a sentence or are labeled as a public digest.
PLAIN_WORD = re.compile(r"[A-Za-z][a-z]*[.!?]?")
PROSE_CONTEXT = re.compile(r"(?i)[a-z] (?:(secret|token)|[a-z]+): \Z")
DIGEST_LABEL = re.compile(
    r"(?i)\b(?:commit|revision|blob|tree|sha-?\d*|md5|hash|checksum|digest|etag)\W{1,3}\Z"
)
_LABEL_LOOKBEHIND_CHARS = 24

# Matches every text that has a finding. It runs on whole Arrow batches, so few texts need scanning in Python.
PREFILTER_PATTERN = r"(?i:pass|pwd|secret|token|credential|key|authorization)|://[^\s/]*@|AKIA|[0-9a-f]{24}"

CHUNK_BYTES = 8 << 20
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "log10_guesses": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    log10_guesses: float | None


def frequent_words(
    docs: DataFrame,
    n_words: int = max_relevant_word_rank(MIN_LOG10_GUESSES),
    text_column: str = "text",
) -> list[str]:
    """Return the most frequent words in the corpus, which an attacker would try first. Ties sort alphabetically.

    Values in a credential context are excluded, so a widely copied secret does not enter the word list.
    Null texts and empty tables contribute no words, and duplicate rows are each counted.

    With ``n_words`` from :func:`~starsieve.llm.guess_cost.max_relevant_word_rank`, the findings are identical to
    those from the full vocabulary.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            words = split_words(
                pc.ascii_lower(
                    pc.replace_substring_regex(
                        chunk["text"], CREDENTIAL_CONTEXT.pattern, " "
                    )
                )
            )
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            is_alphabetic = pc.match_substring_regex(words.vocabulary, "^[a-z]+$")
            yield pa.record_batch({"word": words.vocabulary, "n": counts}).filter(
                is_alphabetic
            )

    texts = docs.select(F.col(text_column).cast("string").alias("text")).dropna()
    with temporary_tables(docs.sparkSession) as persist:
        counts = persist(
            texts.mapInArrow(count_words, "word string, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        # Filter by a minimum count first. Otherwise each task sends its local top N, which is most of its words.
        min_count, n_candidates = 1, 0
        for bit_length, bucket_size in sorted(
            counts.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True
        ):
            if n_candidates < n_words:
                min_count, n_candidates = (
                    1 << bit_length - 1,
                    n_candidates + bucket_size,
                )
        top_words = persist(
            counts.where(F.col("n") >= min_count)
            .orderBy(F.desc("n"), "word")
            .limit(n_words)
        )
        if estimate_size_bytes(top_words) > MODEL_BYTES.of(docs):
            raise ValueError(f"The {n_words} commonest words exceed {MODEL_BYTES.key}.")
        return (
            top_words.toArrow()
            .sort_by([("n", "descending"), ("word", "ascending")])["word"]
            .to_pylist()
        )


def secret_spans(
    text: Column,
    words: Iterable[str] = (),
    min_log10_guesses: float = MIN_LOG10_GUESSES,
) -> Column:
    """Return all findings in a text, sorted by start and then by ``KINDS`` order. A null or empty text has none.

    Each finding has a ``kind``, a ``start`` and ``end`` in code points (end exclusive), the ``value_start`` of
    the secret itself, and, for a credential, its ``log10_guesses``. An assignment's span includes the key name.
    Findings of the same kind never overlap; findings of different kinds may.
    """
    model = broadcast_model(SparkSession.active(), GuessModel(words))

    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            findings = [[]] * len(texts)
            for row, content in _iter_candidate_texts(texts):
                findings[row] = find_spans(content, model.value, min_log10_guesses)
            yield pa.array(findings, SPANS_TYPE)

    return scan(text.cast("string"))


def mask_secrets(
    text: Column,
    words: Iterable[str] = (),
    min_log10_guesses: float = MIN_LOG10_GUESSES,
    mask: str = "<SECRET>",
) -> Column:
    """Replace each secret value found by :func:`secret_spans` with ``mask``.

    False positives, judged by guess count and context, are left unmasked: a plain word after a colon within a
    sentence, if it is easy to guess or follows "secret" or "token"; and hexadecimal strings that are all digits,
    are easy to guess, or are labeled as a commit or digest.

    Overlapping values are merged into one mask. Nulls and texts without findings are returned unchanged.
    """
    model = broadcast_model(SparkSession.active(), GuessModel(words))

    @F.arrow_udf("string")
    def mask_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            masked = [None] * len(texts)
            for row, content in _iter_candidate_texts(texts):
                spans = find_spans(content, model.value, min_log10_guesses)
                secrets = [
                    span
                    for span in spans
                    if not _is_false_positive(
                        span, content, model.value, min_log10_guesses
                    )
                ]
                masked[row] = _mask_spans(content, secrets, mask)
            yield pa.array(masked, pa.string())

    return F.coalesce(mask_candidates(text.cast("string")), text)


def find_spans(text: str, model: GuessModel, min_log10_guesses: float) -> list[Span]:
    spans = [
        Span(kind, *match.span(), match.start(1), None)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    for match in CREDENTIAL_CONTEXT.finditer(text):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if len(value) >= MIN_CREDENTIAL_LENGTH and not PLACEHOLDER.fullmatch(value):
            if (
                log10_guesses := model.log10_guesses(value.rstrip("."))
            ) >= min_log10_guesses:
                spans.append(Span("credential", start, end, start, log10_guesses))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _is_false_positive(
    span: Span, text: str, model: GuessModel, min_log10_guesses: float
) -> bool:
    value = text[span.value_start : span.end]
    lookbehind_range = (
        max(span.value_start - _LABEL_LOOKBEHIND_CHARS, 0),
        span.value_start,
    )
    if span.kind == "hex":
        is_exempt = value.isdigit() or DIGEST_LABEL.search(text, *lookbehind_range)
    elif PLAIN_WORD.fullmatch(value) and (
        prose_match := PROSE_CONTEXT.search(text, *lookbehind_range)
    ):
        is_exempt = prose_match[1]
    else:
        return False
    return (
        bool(is_exempt) or model.log10_guesses(value.rstrip(".!?")) < min_log10_guesses
    )


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
