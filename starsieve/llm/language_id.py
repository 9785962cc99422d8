"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of a text or language. N-grams are lowercased sequences of one
to three characters within a word, with a space marking each word boundary. Frequency ties are broken
alphabetically. A text is assigned the language whose profile has the smallest out-of-place distance.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.batches import (
    offsets,
    positions_in_segments,
    run_starts,
    chunk_text_batches,
    slice_by_bytes,
    split_text_segments,
)
from starsieve.llm.tables import broadcast_model
from starsieve.operators.skew import GroupSummary, broadcast_if_small
from starsieve.settings import MODEL_BYTES
from starsieve.workspace import store, temporary_tables

UNDETERMINED = "und"
CHUNK_BYTES = 256 << 10

# Each n-gram is packed into one integer as three code points of this bit width. Shorter n-grams are zero-padded.
CODE_POINT_BITS = 21
_SPACE = 1

# A non-trivial text with fewer distinct n-grams than this is just one short word repeated.
_MIN_DISTINCT_NGRAMS = 12


def learn_profiles(
    docs: DataFrame,
    profile_size: int = 1000,
    label_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Count n-grams in all labelled texts and return the most frequent per ``lang``, as ``ngram`` and 0-based ``rank``.

    Rows with a null label or text are ignored, duplicate rows are each counted, and empty input yields no profiles.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = []
            for chunk in chunk_text_batches([batch], CHUNK_BYTES):
                labels = chunk["lang"].dictionary_encode()
                ngram_counts = _count_ngrams(chunk["text"], labels.indices.to_numpy())
                langs = labels.dictionary.take(ngram_counts.owners)
                partial_counts.append(
                    pa.table(
                        {
                            "lang": langs,
                            "code": ngram_counts.codes(slice(None)),
                            "n": ngram_counts.counts,
                        }
                    )
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by(["lang", "code"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            ngrams = pa.array(_spell(totals["code"].to_numpy()), pa.string())
            yield from pa.table(
                {"lang": totals["lang"], "ngram": ngrams, "n": totals["n_sum"]}
            ).to_batches()

    labelled = docs.select(
        F.col(label_column).cast("string"), F.col(text_column).cast("string")
    ).toDF("lang", "text")
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    return store(
        labelled.dropna()
        .mapInArrow(count_partition, "lang string, ngram string, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= profile_size)
        .selectExpr("lang", "ngram", "place - 1 AS rank")
    )


def detect_language(
    text: Column, profiles: DataFrame, text_profile_size: int = 300
) -> Column:
    """Return a struct column with the closest ``lang`` and its ``score``, based on the n-grams of the full text.

    The score is 1 if all ranks match and 0 if no n-gram is in the language's profile. Ties are broken by
    language name. The result is ``und`` with score 0 if the text is null or has no letters, or if there are no
    profiles. Long texts are counted in segments, so memory usage stays close to the size of the text.
    """
    return _identify_language(text, profiles, text_profile_size).dropFields(
        "n_ngrams", "n_distinct"
    )


def filter_by_relative_score(
    docs: DataFrame, profiles: DataFrame, ratio: float = 0.55, text_column: str = "text"
) -> DataFrame:
    """Keep rows scoring at least ``ratio`` times the median for their language and length bucket, with all columns.

    Noise and other languages in a known script score up to about half the median. Texts that are null, have no
    letters or only repeat a short word are also dropped. A length bucket dominated by such texts falls back to the
    language's overall median. Each text is scored once, and duplicate rows are either all kept or all dropped.
    """
    text = F.col(text_column).cast("string")
    text_hash = F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("wording")
    with temporary_tables(docs.sparkSession) as store_temp:
        scores = store_temp(
            docs.select(
                text_hash, _identify_language(text, profiles).alias("found")
            ).selectExpr(
                "wording", "found.*", "length(bin(found.n_ngrams)) DIV 2 AS size_class"
            )
        )
        medians = scores.rollup("lang", "size_class").agg(
            F.count("*").alias("n"), F.percentile_approx("score", 0.5).alias("median")
        )
        lang_median = (
            "max(IF(size_class IS NULL, median, NULL)) OVER (PARTITION BY lang)"
        )
        thresholds = medians.selectExpr(
            "*",
            f"{ratio} * IF(median < {ratio} * {lang_median}, {lang_median}, median) AS floor",
        )
        rejected = (
            GroupSummary(store_temp(thresholds), "n", stored=True)
            .attach(scores, ["lang", "size_class"])
            .filter(
                f"score = 0 OR score < floor OR n_distinct < least(n_ngrams / 3, {_MIN_DISTINCT_NGRAMS})"
            )
        )
        rejected = broadcast_if_small(
            store(rejected.select("wording").distinct()), stored=True
        )
    return (
        docs.select(F.struct("*").alias("row"), text_hash)
        .join(rejected, "wording", "left_anti")
        .select("row.*")
    )


def compute_score_thresholds(
    docs: DataFrame,
    profiles: DataFrame,
    ratio: float = 0.4,
    label_column: str = "lang",
    text_column: str = "text",
) -> dict[str, float]:
    """Return a threshold per language: ``ratio`` times the mean score of texts both labelled and detected as it.

    No single threshold suits all languages: noise and foreign languages in a known script still score about 0.3
    from unigram matches, while a language with thousands of characters scores only slightly higher on its own
    texts. Rows with a null label or text are ignored, and empty input yields no thresholds.
    """
    labelled = (
        docs.select(F.col(label_column).cast("string"), text_column)
        .toDF("lang", "text")
        .dropna()
    )
    predictions = labelled.select(
        "lang", detect_language(F.col("text"), profiles).alias("found")
    )
    means = predictions.groupBy("found.lang").agg(
        F.expr("avg(IF(found.lang = lang, found.score, NULL)) AS mean")
    )
    return {lang: ratio * mean for lang, mean in means.dropna().collect()}


def filter_by_language(
    docs: DataFrame,
    profiles: DataFrame,
    min_score: float = 0.1,
    languages: list[str] | None = None,
    text_column: str = "text",
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep rows whose text is in any profiled language, or in one of ``languages`` if given, with all columns.

    The default ``min_score`` rejects texts with no letters and texts mostly in a script that no profile covers. If
    ``thresholds`` is given (see :func:`compute_score_thresholds`), a text must also meet its language's threshold.
    """
    predictions = docs.select(
        F.struct("*").alias("row"),
        detect_language(F.col(text_column), profiles).alias("found"),
    )
    is_allowed = (
        F.col("found.lang") != UNDETERMINED
        if languages is None
        else F.col("found.lang").isin(languages)
    )
    threshold = F.lit(min_score)
    if thresholds:
        threshold_map = F.map_from_arrays(
            F.lit(list(thresholds)), F.lit(list(thresholds.values()))
        )
        threshold = F.greatest(threshold, threshold_map[F.col("found.lang")])
    return predictions.filter(is_allowed & (F.col("found.score") >= threshold)).select(
        "row.*"
    )


def _identify_language(
    text: Column, profiles: DataFrame, text_profile_size: int = 300
) -> Column:
    model = _broadcast_ranks(profiles, text_profile_size)

    @F.arrow_udf(
        "struct<lang: string, score: double, n_ngrams: long, n_distinct: long>"
    )
    def identify(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                model.value.nearest(texts[rows])
                for rows in slice_by_bytes(texts, CHUNK_BYTES)
            ]
        )

    return identify(text.cast("string"))


class _NgramCounts(NamedTuple):
    """N-gram counts per group, sorted by group ID (``owners``) and then alphabetically."""

    owners: np.ndarray
    keys: np.ndarray  # three packed alphabet indices, each ``bits`` wide
    counts: np.ndarray
    alphabet: np.ndarray
    bits: int

    def codes(self, rows: np.ndarray | slice) -> np.ndarray:
        keys, mask = self.keys[rows], (1 << self.bits) - 1
        return sum(
            self.alphabet[keys >> i * self.bits & mask] << i * CODE_POINT_BITS
            for i in range(3)
        )


class _LanguageRanks(NamedTuple):
    languages: list[str]
    codes: (
        np.ndarray
    )  # sentinel 0, followed by the n-gram codes of all profiles in ascending order
    ranks: (
        np.ndarray
    )  # indexed by n-gram and language; -1 if the n-gram is missing from the profile
    penalty: int  # out-of-place distance for a missing n-gram
    text_profile_size: int

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        ngram_counts = _count_ngrams(texts, np.arange(len(texts)))
        n_distinct = np.bincount(ngram_counts.owners, minlength=len(texts))
        if self.languages and len(ngram_counts.counts):
            profile_sizes = np.minimum(n_distinct, self.text_profile_size)
            text_ranks = positions_in_segments(profile_sizes)
            frequency_order = np.argsort(
                (ngram_counts.owners << 40) - ngram_counts.counts, kind="stable"
            )
            codes = ngram_counts.codes(
                frequency_order[
                    np.repeat(offsets(n_distinct)[:-1], profile_sizes) + text_ranks
                ]
            )
            code_indices = np.searchsorted(self.codes, codes, "right") - 1
            ranks = self.ranks[code_indices * (self.codes[code_indices] == codes)]
            out_of_place = np.where(
                ranks < 0,
                self.penalty,
                np.abs(ranks - text_ranks.astype(np.int32)[:, None]),
            )
            nonempty_rows = np.flatnonzero(profile_sizes)
            distances = np.add.reduceat(
                out_of_place, offsets(profile_sizes)[nonempty_rows], dtype=np.int64
            )
            lang_indices[nonempty_rows] = distances.argmin(axis=1)
            scores[nonempty_rows] = 1 - distances.min(axis=1) / (
                profile_sizes[nonempty_rows] * self.penalty
            )
        langs = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        n_ngrams = np.diff(offsets(ngram_counts.counts)[offsets(n_distinct)])
        return pa.StructArray.from_arrays(
            [langs, scores, n_ngrams, n_distinct],
            ["lang", "score", "n_ngrams", "n_distinct"],
        )


def _broadcast_ranks(profiles: DataFrame, text_profile_size: int) -> Broadcast:
    n_ngrams, n_languages = profiles.select(
        F.count_distinct("ngram"), F.count_distinct("lang")
    ).first()
    if 4 * n_ngrams * n_languages > MODEL_BYTES.of(profiles):
        raise ValueError(
            f"The profiles of {n_languages} languages exceed {MODEL_BYTES.key}."
        )
    rows = profiles.select("lang", "ngram", "rank").toArrow()
    code_points = (
        np.array(rows["ngram"].to_pylist(), "<U3")
        .view("<u4")
        .reshape(-1, 3)
        .astype(np.int64)
    )
    row_codes = (
        code_points[:, 0] << 2 * CODE_POINT_BITS
        | code_points[:, 1] << CODE_POINT_BITS
        | code_points[:, 2]
    )
    codes = np.union1d([0], row_codes)
    languages, lang_indices = np.unique(rows["lang"].to_numpy(), return_inverse=True)
    ranks = np.full((len(codes), len(languages)), -1, np.int32)
    ranks[np.searchsorted(codes, row_codes), lang_indices] = rows["rank"].to_numpy()
    penalty = max(int(ranks.max(initial=0)) + 1, text_profile_size)
    return broadcast_model(
        profiles.sparkSession,
        _LanguageRanks(list(languages), codes, ranks, penalty, text_profile_size),
    )


def _spell(codes: np.ndarray) -> list[str]:
    code_points = (
        codes[:, None] >> np.array([2, 1, 0]) * CODE_POINT_BITS
        & (1 << CODE_POINT_BITS) - 1
    )
    return code_points.astype("<u4").view("<U3").ravel().tolist()


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> _NgramCounts:
    """Count n-grams per group ID, a small integer. N-grams never cross word boundaries, so long texts can be split."""
    strings = texts.to_numpy(zero_copy_only=False)
    if max(map(len, strings)) <= 4 * CHUNK_BYTES:
        return _count_ngrams_vectorized(strings, group_ids)
    partial_counts = []
    for text, group_id in zip(strings, group_ids):
        for segment in split_text_segments(text, CHUNK_BYTES):
            ngram_counts = _count_ngrams_vectorized([segment], np.array([group_id]))
            partial_counts.append(
                pa.table(
                    {
                        "owner": ngram_counts.owners,
                        "code": ngram_counts.codes(slice(None)),
                        "n": ngram_counts.counts,
                    }
                )
            )
            if sum(map(len, partial_counts)) > 2 * len(partial_counts[0]):
                partial_counts = [_sum_ngram_counts(partial_counts)]
    columns = (
        _sum_ngram_counts(partial_counts)
        .sort_by([("owner", "ascending"), ("code", "ascending")])
        .columns
    )
    return _NgramCounts(
        *(column.to_numpy() for column in columns),
        np.arange(1 << CODE_POINT_BITS),
        CODE_POINT_BITS,
    )


def _sum_ngram_counts(counts: list[pa.Table]) -> pa.Table:
    by_ngram = pa.concat_tables(counts).group_by(["owner", "code"], use_threads=False)
    return by_ngram.aggregate([("n", "sum")]).rename_columns(["owner", "code", "n"])


def _count_ngrams_vectorized(
    texts: Sequence[str], group_ids: np.ndarray
) -> _NgramCounts:
    """Count the n-grams of all texts with a single sort of bit-packed keys."""
    padded = [f" {text} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized_points = [
        ord(character.lower()[0] if character.isalpha() else " ")
        for character in map(chr, distinct_points)
    ]
    alphabet = np.union1d([0], normalized_points)
    bits = (len(alphabet) - 1).bit_length()
    key_type = (
        np.uint32 if int(group_ids.max()).bit_length() + 3 * bits <= 32 else np.uint64
    )
    symbol_lookup = np.zeros(distinct_points[-1] + 1, key_type)
    symbol_lookup[distinct_points] = np.searchsorted(alphabet, normalized_points)

    symbols = symbol_lookup[code_points]
    is_letter = symbols != _SPACE
    unigrams = (
        np.repeat(group_ids.astype(key_type) << 3 * bits, list(map(len, padded)))
        | symbols << 2 * bits
    )
    bigrams = unigrams[:-1] | symbols[1:] << bits
    trigrams = bigrams[:-1] | symbols[2:]
    keys = np.concatenate(
        [
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
    keys.sort()
    starts = run_starts(keys)
    distinct_keys = keys[starts].astype(np.uint64)
    counts = np.diff(starts, append=len(keys))
    return _NgramCounts(
        (distinct_keys >> 3 * bits).astype(np.int64),
        distinct_keys,
        counts,
        alphabet,
        bits,
    )
