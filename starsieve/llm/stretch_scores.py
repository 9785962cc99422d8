"""Score texts that are too long for one block by splitting them into segments.

Each segment looks up its windows in the trie and converts the responses to one row per distinct n-gram.
A text's scores are sums over those rows. Leave-one-out scoring needs the text's own counts across all of
its segments, so it is computed with aggregations and joins, one n-gram order at a time.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.llm import parcels
from starsieve.llm.batches import chain_hash
from starsieve.llm.ngram_trie import quantised_sql
from starsieve.llm.smoothing import token_log_probabilities
from starsieve.llm.word_windows import iter_text_blocks
from starsieve.operators.skew import GroupSummary
from starsieve.workspace import store, temporary_tables

# Fields of an n-gram suffix: its hash, its hash without the first token, its hash without the last token (the
# context), its corpus count, and the context's count and number of distinct successors.
_NGRAM_FIELDS = ("key", "shorter", "context", "count", "total", "successors")


def build_segment_requests(
    texts: DataFrame, model: Broadcast, span: int, max_block_bytes: int
) -> DataFrame:
    """Build lookup requests for each segment's distinct windows, with metadata for :func:`aggregate_segment_scores`.

    Sorting makes text numbering deterministic, so a retried task's rows are consistent with those already emitted.
    """
    order = model.value.order

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        sequence_numbers = count()
        for text_no, (doc_id, text, *flags) in enumerate(
            rows, TaskContext.get().partitionId() << 32
        ):
            text_info = np.array(
                [text_no, doc_id.as_py(), any(flag.as_py() for flag in flags)], np.int64
            )
            for block in iter_text_blocks(
                text, order, max_block_bytes, overlap=order - 1
            ):
                starts, window_ids = block.distinct_windows()
                metadata = (
                    text_info,
                    block.n_repeated,
                    window_ids.astype(np.uint32),
                    block.words(starts, 0),
                )
                windows, shards = block.routed(
                    starts, model.value.crown, model.value.n_shards
                )
                yield parcels.build_request_messages(
                    windows, shards, metadata, span, next(sequence_numbers)
                )

    return texts.sortWithinPartitions(*texts.columns).mapInArrow(
        build_requests, parcels.message_schema(order, "layout")
    )


def aggregate_segment_scores(
    responses: DataFrame, wanted: np.dtype, unigram_denominator: int, discount: float
) -> DataFrame:
    """Aggregate per-segment lookup responses into one row of scores per text."""
    n_suffixes = wanted["counts"].shape[0] if "successors" in wanted.names else 0
    suffix_type = f"struct<{', '.join(f'{name} long' for name in _NGRAM_FIELDS)}>"
    columns = [
        "text_no long, doc_id long, trained_on boolean, n long, word_count long, log_probability double"
    ]
    schema = ", ".join(
        columns
        + [f"ending{length} {suffix_type}" for length in range(1, n_suffixes + 1)]
    )

    def extract_ngrams(segment_responses: pa.Table) -> pa.Table:
        return _build_ngram_rows(
            segment_responses, wanted, n_suffixes, unigram_denominator
        )

    with temporary_tables(responses.sparkSession) as materialize:
        ngrams = materialize(
            responses.groupBy("sender").applyInArrow(extract_ngrams, schema)
        )
        scores = ngrams.groupBy("text_no", "doc_id").agg(
            F.expr("sum(n) AS n_tokens"),
            F.expr("sum(IF(word_count > 0, n, 0)) AS n_known"),
            F.expr(
                f"sum(n * log10((word_count + 1) / {unigram_denominator}L)) AS base_score"
            ),
            F.expr("sum(n * log_probability) AS score"),
        )
        if n_suffixes:
            unseen_scores = _compute_unseen_scores(
                ngrams.filter("trained_on"),
                n_suffixes,
                unigram_denominator,
                discount,
                materialize,
            )
            scores = scores.join(unseen_scores, "text_no", "left")
            scores = scores.withColumn(
                "unseen_score", F.coalesce("unseen_score", "score")
            )
        return store(scores.drop("text_no"))


def _build_ngram_rows(
    responses: pa.Table, wanted: np.dtype, n_suffixes: int, unigram_denominator: int
) -> pa.Table:
    """Return one row per distinct n-gram ending in a segment. Overlap windows and the BOS marker only provide context."""
    results, ((text_no, doc_id, trained_on), n_overlap, window_ids, words) = (
        parcels.unpack_responses(responses, wanted)
    )
    results, keys = results.take(window_ids), [np.zeros(len(window_ids), np.uint64)]
    for _ in range(results["codes"].shape[1] + 1):
        keys.append(chain_hash(np.pad(keys[-1][:-1], (1, 0)), words[window_ids]))
    first_scored = max(n_overlap, 1)
    _, end_positions, ngram_counts = np.unique(
        keys[-1][first_scored:], return_index=True, return_counts=True
    )

    def take_at_ends(values: np.ndarray, lag: int = 0) -> np.ndarray:
        """Return the value ``lag`` positions before each n-gram's end, or 0 if that precedes the start of the text."""
        return np.pad(values, (lag, 0))[end_positions + first_scored]

    word_counts = results["counts"][:, 0].astype(np.int64)
    log_probabilities = token_log_probabilities(
        (word_counts + 1) / unigram_denominator,
        results["codes"],
        np.array([len(window_ids)]),
    )
    columns = {
        "text_no": np.full(len(ngram_counts), text_no),
        "doc_id": np.full(len(ngram_counts), doc_id),
        "trained_on": np.full(len(ngram_counts), trained_on, bool),
        "n": ngram_counts,
        "word_count": take_at_ends(word_counts),
        "log_probability": take_at_ends(log_probabilities),
    }
    for depth in range(n_suffixes):
        hashes = (
            take_at_ends(keys[depth + 1]),
            take_at_ends(keys[depth]),
            take_at_ends(keys[depth], 1),
        )
        context_stats = (
            take_at_ends(results[name][:, depth - 1], depth) * (depth > 0)
            for name in ("counts", "successors")
        )
        fields = [
            *hashes,
            take_at_ends(results["counts"][:, depth], depth),
            *context_stats,
        ]
        columns[f"ending{depth + 1}"] = pa.StructArray.from_arrays(
            [field.astype(np.int64) for field in fields], _NGRAM_FIELDS
        )
    return pa.table(columns)


def _compute_unseen_scores(
    ngrams: DataFrame,
    order: int,
    unigram_denominator: int,
    discount: float,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each text's ``unseen_score`` using the formula in :func:`~starsieve.llm.smoothing.leave_one_out_estimates`."""
    remaining_total_sql = "greatest(total - n_own, 1)"
    discounted_sql = quantised_sql(
        f"(elsewhere - {double_sql(discount)}) / {remaining_total_sql}"
    )
    backoff_sql = quantised_sql(
        f"{double_sql(discount)} * (successors - n_lost) / {remaining_total_sql}"
    )
    interpolated_sql = f"IF(elsewhere > 0, {discounted_sql}, 0) + IF(total > n_own, {backoff_sql}, 1) * lower"
    add_one_sql = (
        f"(elsewhere + 1) / greatest({unigram_denominator}L - n_own - n_lost, 1)"
    )

    def count_ngrams_by_text(length: int) -> DataFrame:
        suffixes = materialize(
            ngrams.select("text_no", "n", f"ending{length}.*")
            .groupBy("text_no", *_NGRAM_FIELDS)
            .agg(F.sum("n").alias("n"))
            .withColumn("elsewhere", F.expr("greatest(count - n, 0)"))
        )
        contexts = suffixes.groupBy("text_no", "context").agg(
            F.expr("sum(n) AS n_own"),
            F.expr("count_if(elsewhere = 0) AS n_lost"),
            F.expr("count(*) AS n_rows"),
        )
        return GroupSummary(materialize(contexts), "n_rows", stored=True).attach(
            suffixes, ["text_no", "context"]
        )

    scored = count_ngrams_by_text(1).selectExpr(
        "text_no", "key", "n", f"{add_one_sql} AS probability"
    )
    for length in range(2, order + 1):
        lower_order = GroupSummary(
            materialize(scored.toDF("text_no", "shorter", "n_shorter", "lower")),
            "n_shorter",
            stored=True,
        )
        joined = lower_order.attach(
            count_ngrams_by_text(length), ["text_no", "shorter"]
        )
        scored = joined.selectExpr(
            "text_no", "key", "n", f"{interpolated_sql} AS probability"
        )
    return scored.groupBy("text_no").agg(
        F.expr("sum(n * log10(least(probability, 1))) AS unseen_score")
    )
