"""Train an n-gram language model on a full corpus and score texts with it.

The model uses interpolated absolute discounting (Ney et al., 1994) over add-one smoothed unigrams. It is
not pruned, so it grows with the corpus and is never broadcast in full: it is stored as a sharded trie in
memory-mapped files. A window of ``order`` words is partitioned by its shortest prefix outside the crown (the
trie's most frequent contexts). This avoids skew by spreading a common context's successors across all shards.

To score a block of texts, its distinct windows are shuffled to their shards, which return a few bytes per
window. Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-text token.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm import parcels, shared_files
from starsieve.llm.batches import (
    chain_hash,
    from_binary,
    offsets,
    iter_sorted_groups,
    chunk_text_batches,
)
from starsieve.llm.ngram_trie import (
    ROOT_KEY,
    Crown,
    Shard,
    lookup_result_dtype,
    build_shard,
    word_ids,
)
from starsieve.llm.smoothing import log_probabilities, leave_one_out_estimates
from starsieve.llm.stretch_scores import (
    aggregate_segment_scores,
    build_segment_requests,
)
from starsieve.llm.tables import broadcast_model, select_texts_with_ids
from starsieve.llm.word_windows import (
    WHOLE_TEXT_BYTES,
    iter_window_blocks,
    sample_windows,
    block_from_tokens,
    block_from_texts,
)
from starsieve.sources.filesystem import get_qualified_uri, touch
from starsieve.workspace import store

BLOCK_BYTES = 5 << 20

# A context is added to the crown if it is sampled at least CROWN_MIN_SAMPLES times. Taking about SAMPLES_PER_SHARD
# samples per shard, up to MAX_SAMPLES in total, bounds the crown's size. Sampling affects partitioning, never scores.
CROWN_MIN_SAMPLES = 16
SAMPLES_PER_SHARD = 256
MAX_SAMPLES = 1 << 24

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class LanguageModel(NamedTuple):
    folder: str
    order: int
    discount: float
    n_shards: int
    n_files: int  # shards are assigned to files round-robin
    n_tokens: int  # in the training corpus, including end-of-text tokens
    n_distinct: int
    crown: Crown

    @property
    def count_type(self) -> np.dtype:
        """An integer dtype wide enough for any n-gram count."""
        return np.dtype("<u4" if self.crown.counts[0] < 1 << 32 else "<i8")

    @property
    def unigram_mass(self) -> int:
        """The denominator of the add-one smoothed unigram probabilities."""
        return self.n_tokens + self.n_distinct + 1

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/shards/{shard % self.n_files}.arrow"


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.9,
    shard_bytes: int = 6 << 20,
    text_column: str = "text",
) -> LanguageModel:
    """Count all n-grams in the corpus and save the model to a new folder, which must be accessible to all executors.

    One shard is created per ``shard_bytes`` of text, and building it takes about twenty times that much
    memory. With more than ``SHARD_TASKS`` shards, each task builds several sequentially into one file.
    A null text is treated as empty and adds one end-of-text token, duplicate rows are each counted, and empty
    input yields an empty vocabulary. Very long texts are counted in segments, including n-grams across boundaries.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 2, and the discount between 0 and 1."
        )
    spark = docs.sparkSession
    touch(spark, f"{folder}/_STARTED")
    texts = docs.select(
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    )
    n_texts, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text) + 1), 0)"
    ).first()
    n_shards = n_bytes // shard_bytes + 1
    crown = _select_crown(
        texts, order, min(SAMPLES_PER_SHARD * n_shards, MAX_SAMPLES) / max(n_bytes, 1)
    )
    crown = crown._replace(
        counts=_count_crown_ngrams(texts, order, broadcast_model(spark, crown))
    )
    uri = get_qualified_uri(spark, folder)
    n_files = min(n_shards, parcels.SHARD_TASKS.of(docs))
    partial_model = broadcast_model(
        spark, LanguageModel(uri, order, discount, n_shards, n_files, 0, 0, crown)
    )

    successors = _write_shards(texts, n_bytes, partial_model) + np.bincount(
        crown.parents[1:], minlength=len(crown.keys)
    )
    model = partial_model.value._replace(
        n_tokens=int(crown.counts[0]) - n_texts,
        n_distinct=max(int(successors[0]) - 1, 0),
        crown=crown._replace(successors=successors),
    )
    settings = {
        name: value
        for name, value in model._asdict().items()
        if name not in ("folder", "crown")
    }
    crown_table = pa.table(
        model.crown._asdict(), metadata={"settings": json.dumps(settings)}
    )
    shared_files.write_table(f"{model.folder}/crown.arrow", [crown_table])
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    folder = get_qualified_uri(spark, folder)
    crown_table = shared_files.memory_map_table(f"{folder}/crown.arrow")
    crown = Crown(*(column.to_numpy() for column in crown_table.columns))
    return LanguageModel(
        folder=folder,
        crown=crown,
        **json.loads(crown_table.schema.metadata[b"settings"]),
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    n_passes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    trained_on: Column | None = None,
) -> DataFrame:
    """Score each text in full, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` uses only the add-one smoothed
    unigrams. ``n_known`` counts the tokens seen in training. A null text is treated as empty and has only the
    end-of-text token. Each input row, including duplicates, yields one output row, so empty input yields none. Texts
    over ``WHOLE_TEXT_BYTES`` are scored in segments with the same results, so only their raw bytes are held in full.

    The model assigns much higher probability to its own training texts, so ``score`` is unsuitable for ranking them.
    Passing ``trained_on``, a condition that is true for training rows, adds ``unseen_score``: the leave-one-out score
    with that row excluded. Duplicates of its text still count. If the condition is false or null, it equals ``score``.

    Documents are processed in ``n_passes`` passes, so only one pass's shuffle files are on disk at a time.
    """
    flag_columns = (
        []
        if trained_on is None
        else [F.coalesce(trained_on, F.lit(False)).alias("trained_on")]
    )
    texts = select_texts_with_ids(docs, id_column, text_column, extras=flag_columns)
    model_broadcast = broadcast_model(docs.sparkSession, model)
    whole_text_bytes = WHOLE_TEXT_BYTES.of(docs)
    is_short, is_long = (
        f"octet_length(text) {op} {whole_text_bytes}" for op in ("<=", ">")
    )
    size_exprs = (
        f"coalesce(sum(IF({condition}, octet_length(text) + 1, 0)), 0)"
        for condition in (is_short, is_long)
    )
    short_bytes, long_bytes = texts.selectExpr(*size_exprs).first()
    hop_spans = parcels.compute_hop_spans(model.n_shards, parcels.FAN_OUT.of(docs))
    result_dtype = lookup_result_dtype(
        model.order, model.count_type, exact=bool(flag_columns)
    )

    def run_lookups(questions: DataFrame, n_bytes: int) -> DataFrame:
        handler = partial(
            _serve_lookup_requests,
            model=model_broadcast,
            n_bytes=n_bytes,
            wanted=result_dtype,
        )
        return parcels.route_requests(
            questions, model.n_shards, hop_spans, n_bytes, handler, result_dtype
        )

    scores = []
    for pass_index in range(n_passes):
        pass_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_passes)) == pass_index
        )
        responses = run_lookups(
            _build_lookup_requests(
                pass_texts.filter(is_short), model_broadcast, hop_spans[0]
            ),
            short_bytes // n_passes,
        )
        scores.append(
            store(_aggregate_scores(responses, model_broadcast, result_dtype))
        )
        if long_bytes:
            requests = build_segment_requests(
                pass_texts.filter(is_long),
                model_broadcast,
                hop_spans[0],
                whole_text_bytes,
            )
            responses = run_lookups(requests, long_bytes // n_passes)
            scores.append(
                aggregate_segment_scores(
                    responses, result_dtype, model.unigram_mass, model.discount
                )
            )
    return reduce(DataFrame.union, scores)


def _select_crown(texts: DataFrame, order: int, samples_per_byte: float) -> Crown:
    whole_text_bytes = WHOLE_TEXT_BYTES.of(texts)

    def sample_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed = TaskContext.get().partitionId()
        for block, starts in sample_windows(
            batches, order, BLOCK_BYTES // 16, whole_text_bytes, samples_per_byte, seed
        ):
            keys = np.full(len(starts), ROOT_KEY, np.uint64)
            for depth in range(order - 1):
                parents = keys
                keys = chain_hash(keys, word_ids(block.words(starts, depth), depth))
                yield pa.record_batch(
                    {"key": keys.view(np.int64), "parent": parents.view(np.int64)}
                )

    samples = store(texts.mapInArrow(sample_contexts, "key long, parent long"))
    frequent_contexts = (
        samples.groupBy("key", "parent")
        .count()
        .filter(F.col("count") >= CROWN_MIN_SAMPLES)
        .toArrow()
    )
    keys, parents = (
        np.append(ROOT_KEY, frequent_contexts[name].to_numpy()).view(np.uint64)
        for name in ("key", "parent")
    )
    sort_order = np.argsort(keys)
    zero_counts = np.zeros(len(keys), np.int64)
    return Crown(
        keys[sort_order],
        np.searchsorted(keys[sort_order], parents[sort_order]),
        zero_counts,
        zero_counts,
    )


def _count_crown_ngrams(texts: DataFrame, order: int, crown: Broadcast) -> np.ndarray:
    whole_text_bytes = WHOLE_TEXT_BYTES.of(texts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(crown.value.keys), np.int64)
        for block in iter_window_blocks(
            batches, order, BLOCK_BYTES // 16, whole_text_bytes
        ):
            for _, node_indices in block.through_crown(block.starts, crown.value):
                np.add.at(counts, node_indices, 1)
        yield _to_count_batch(counts)

    return _sum_partial_counts(
        texts.mapInArrow(count_partition, "place long, n long"), crown.value
    )


def _write_shards(texts: DataFrame, n_bytes: int, model: Broadcast) -> np.ndarray:
    """Write all shards and return, for each crown context, the number of its successors outside the crown."""
    order = model.value.order
    n_shards = model.value.n_shards
    count_type = model.value.count_type
    hop_spans = parcels.compute_hop_spans(n_shards, parcels.FAN_OUT.of(texts))
    whole_text_bytes = WHOLE_TEXT_BYTES.of(texts)

    def emit_window_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_window_blocks(batches, order, BLOCK_BYTES, whole_text_bytes):
            starts, window_ids = block.distinct_windows()
            counts = np.bincount(window_ids).astype(count_type)
            yield parcels.build_count_messages(
                *block.routed(starts, model.value.crown, n_shards), counts, hop_spans[0]
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crown = model.value.crown
        discount = model.value.discount
        successors = np.zeros(len(crown.keys), np.int64)

        def build_levels(shard_batch: pa.RecordBatch) -> pa.Table:
            counts = from_binary(shard_batch["counts"], count_type)
            levels, shard_successors = build_shard(
                parcels.unpack_windows(shard_batch), counts, crown, discount
            )
            successors[:] += shard_successors
            return levels

        path = model.value.shard_file(TaskContext.get().partitionId())
        shared_files.write_table(
            path, map(build_levels, iter_sorted_groups(batches, "address"))
        )
        yield _to_count_batch(successors)

    messages = texts.mapInArrow(
        emit_window_counts, parcels.message_schema(order, "counts")
    )
    shard_placeholders = texts.sparkSession.range(n_shards).selectExpr(
        "int(id)", *["X''"] * (order + 1), "''", "X''"
    )
    routed = parcels.route_counts(
        messages, n_shards, hop_spans, n_bytes, count_type
    ).union(shard_placeholders)
    successor_counts = parcels.partition_by_address(
        routed, model.value.n_files
    ).mapInArrow(write_partition, "place long, n long")
    return _sum_partial_counts(successor_counts, model.value.crown)


def _to_count_batch(counts: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(counts)
    return pa.record_batch({"place": indices, "n": counts[indices]})


def _sum_partial_counts(partial_counts: DataFrame, crown: Crown) -> np.ndarray:
    sums = store(partial_counts.groupBy("place").agg(F.sum("n").alias("n"))).toArrow()
    totals = np.zeros(len(crown.keys), np.int64)
    totals[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _build_lookup_requests(texts: DataFrame, model: Broadcast, span: int) -> DataFrame:
    """Build lookup requests for each block's distinct windows, with the metadata :func:`_aggregate_scores` needs.

    The metadata carries token IDs, from which window IDs are recomputed. Words repeat far more often than
    windows, so token IDs take much less space in the shuffles.

    Sorting makes block boundaries deterministic, so a retried task's output is consistent with rows already shuffled.
    """
    order = model.value.order
    n_shards = model.value.n_shards

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, chunk in enumerate(chunk_text_batches(batches, BLOCK_BYTES)):
            block = block_from_texts(chunk["text"], order)
            starts = block.distinct_windows()[0]
            metadata = [
                chunk["doc_id"].to_numpy(),
                block.sizes,
                block.tokens.astype(np.uint32),
            ]
            if "trained_on" in chunk.column_names:
                metadata.append(chunk["trained_on"].to_numpy(zero_copy_only=False))
            yield parcels.build_request_messages(
                *block.routed(starts, model.value.crown, n_shards),
                metadata,
                span,
                block_index,
            )

    return texts.sortWithinPartitions(*texts.columns).mapInArrow(
        emit_requests, parcels.message_schema(order, "layout")
    )


def _serve_lookup_requests(
    questions: DataFrame, model: Broadcast, n_bytes: int, wanted: np.dtype
) -> DataFrame:
    """Look up the requested windows, with each task memory-mapping one file and reading its shards sequentially.

    Several tasks may share a file, so a model of any size can score a corpus of any size.
    """
    order = model.value.order
    n_files = model.value.n_files

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_table = None
        for shard_id, request_batches in groupby(
            parcels.iter_address_batches(batches),
            lambda batch: batch["address"][0].as_py(),
        ):
            if shard_table is None:
                shard_table = shared_files.memory_map_table(
                    model.value.shard_file(shard_id)
                )
            shard = Shard(
                shard_table.slice(shard_id // n_files * order, order),
                model.value.crown,
                model.value.discount,
            )
            for batch in request_batches:
                yield parcels.build_responses(
                    batch, shard.look_up(parcels.unpack_windows(batch), wanted)
                )

    return parcels.partition_by_address(questions, n_files, n_bytes).mapInArrow(
        serve_partition, parcels.RESPONSE_SCHEMA
    )


def _aggregate_scores(
    responses: DataFrame, model: Broadcast, wanted: np.dtype
) -> DataFrame:
    order = model.value.order
    unigram_mass = model.value.unigram_mass
    discount = model.value.discount
    is_exact = "successors" in wanted.names

    def assign_window_ids(
        tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        block = block_from_tokens(tokens, sizes, order)
        starts, window_ids = block.distinct_windows()
        return window_ids.astype(np.uint32), (
            block.shared_words(starts) if is_exact else None
        )

    def score_block(block_responses: pa.Table) -> pa.Table:
        results, (doc_ids, sizes, tokens, *flags) = parcels.unpack_responses(
            block_responses, wanted
        )
        window_ids, shared_words = assign_window_ids(tokens, sizes)
        counts = results["counts"][window_ids, 0].astype(np.int64)
        codes = results["codes"].take(window_ids, axis=0)
        doc_starts = offsets(sizes)[:-1]
        unigrams = (counts + 1) / unigram_mass
        counts[doc_starts] = 0
        scores = {
            "doc_id": doc_ids,
            "n_tokens": sizes - 1,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "base_score": log_probabilities(unigrams, codes[:, :0], sizes),
            "score": log_probabilities(unigrams, codes, sizes),
        }
        if is_exact:
            (trained_on,) = flags
            window_stats = results["counts"], results["successors"], shared_words
            unigrams, codes = leave_one_out_estimates(
                *window_stats, window_ids, sizes, unigram_mass, discount
            )
            scores["unseen_score"] = np.where(
                trained_on, log_probabilities(unigrams, codes, sizes), scores["score"]
            )
        return pa.table(scores)

    return responses.groupBy("sender").applyInArrow(
        score_block,
        f"{SCORES_SCHEMA}, unseen_score double" if is_exact else SCORES_SCHEMA,
    )
