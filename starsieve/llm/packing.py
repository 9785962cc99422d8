"""Pack document pieces into training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., 2021). The packing plan is computed from the
length histogram, whose size is bounded by the sequence length regardless of corpus size. Each piece is then
assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsieve.llm.tokenizing import TOKEN_DTYPE
from starsieve.operators.arrays import create_model_df
from starsieve.workspace import setting, store

# Pieces of the same length are ranked in salted buckets of about 1 / MAX_RANK_BUCKETS of all pieces, so a very
# common length is spread across tasks. The target bucket size is at least MIN_RANK_BUCKET_SIZE.
MAX_RANK_BUCKETS = 16384
MIN_RANK_BUCKET_SIZE = 64


class Pattern(NamedTuple):
    """A layout of piece lengths shared by ``n_packs`` sequences."""

    used: int
    contents: tuple[
        tuple[int, int], ...
    ]  # (length, number of pieces) pairs, longest first
    n_packs: int

    def extended(self, length: int, repeats: int, n_packs: int) -> "Pattern":
        prefix, existing_repeats = self.contents, 0
        if prefix and prefix[-1][0] == length:
            prefix, existing_repeats = prefix[:-1], prefix[-1][1]
        return Pattern(
            self.used + length * repeats,
            (*prefix, (length, existing_repeats + repeats)),
            n_packs,
        )


def shortest_pack_first(histogram: Mapping[int, int], max_tokens: int) -> list[Pattern]:
    """Assign pieces, in descending order of length, to the currently shortest packs.

    New packs are opened only for pieces that fit in no existing pack. Each length adds at most three patterns.
    """
    if not all(length is not None and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {max_tokens} tokens.")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            n_placed = min(remaining, shortest.n_packs)
            heapq.heappush(patterns, shortest.extended(length, 1, n_placed))
            if n_placed < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_placed)
                )
            remaining -= n_placed
        per_pack = max_tokens // length
        for repeats, n_packs in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if repeats and n_packs:
                heapq.heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), n_packs)
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are ordered deterministically by
    ``doc_id`` and ``start``, so the result does not depend on partitioning. Duplicate rows each get their own
    slot, and empty input gives empty output.
    """
    spark = pieces.sparkSession
    # Tokenization usually runs as part of this step. Small Arrow batches leave worker memory free for the tokenizer.
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"):
        pieces = store(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    patterns = shortest_pack_first(histogram, max_tokens)
    bucket_size = max(sum(histogram.values()) // MAX_RANK_BUCKETS, MIN_RANK_BUCKET_SIZE)

    salt_counts = _create_plan_table(
        spark,
        "length n_salts",
        ((length, -(-n // bucket_size)) for length, n in histogram.items()),
    )
    salted = (
        pieces.select("length", "doc_id", "start", F.struct("*").alias("piece"))
        .join(salt_counts, "length")
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), "n_salts"))
    )
    group_sizes = salted.groupBy("length", "salt").count().collect()
    group_window = Window.partitionBy("length", "salt").orderBy("doc_id", "start")
    return (
        salted.withColumn("place", F.row_number().over(group_window) - 1)
        .join(
            _create_plan_table(
                spark, "length salt group_rank", _iter_group_start_ranks(group_sizes)
            ),
            ["length", "salt"],
        )
        .selectExpr(
            "piece",
            "length",
            "group_rank + place AS rank",
            f"(group_rank + place) div {bucket_size} AS stretch",
        )
        .join(
            _create_plan_table(
                spark, " ".join(_Slots._fields), _iter_slots(patterns, bucket_size)
            ),
            ["length", "stretch"],
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    placed: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, the pieces' ``doc_ids`` and ``lengths`` in order, ``n_tokens`` and ``ids``.
    ``ids`` is padded to ``max_tokens`` unless ``n_tokens`` is a power of two.
    """
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    n_bytes = (
        padded_length(F.col("n_tokens"), max_tokens) * TOKEN_DTYPE.itemsize
    ).cast("int")
    return (
        placed.groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
            ).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            "n_tokens",
            F.rpad(
                F.expr("aggregate(pieces.ids, X'', (joined, ids) -> joined || ids)"),
                n_bytes,
                padding,
            ).alias("ids"),
        )
    )


def padded_length(n_tokens: Column, max_tokens: int) -> Column:
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_tokens)


class _Slots(NamedTuple):
    """The slots for one length in one pattern, repeated for each rank bucket (``stretch``) that they overlap."""

    length: int
    stretch: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def _iter_slots(patterns: list[Pattern], bucket_size: int) -> Iterator[_Slots]:
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.contents:
            first_rank = next_rank[length]
            end_rank = next_rank[length] + repeats * pattern.n_packs
            for rank_bucket in range(
                first_rank // bucket_size, (end_rank - 1) // bucket_size + 1
            ):
                yield _Slots(
                    length,
                    rank_bucket,
                    first_rank,
                    end_rank,
                    repeats,
                    sequence_id,
                    offset,
                )
            next_rank[length] = end_rank
            offset += length * repeats
        sequence_id += pattern.n_packs


def _iter_group_start_ranks(
    group_sizes: list[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    next_rank = Counter()
    for length, salt, size in sorted(group_sizes):
        yield length, salt, next_rank[length]
        next_rank[length] += size


def _create_plan_table(
    spark: SparkSession, column_names: str, rows: Iterator[tuple[int, ...]]
) -> DataFrame:
    """Create a broadcast lookup table for the plan. Its size is bounded by the sequence length and ``MAX_RANK_BUCKETS``."""
    columns = column_names.split()
    values = np.array(list(rows), np.int64).reshape(-1, len(columns))
    return F.broadcast(create_model_df(spark, dict(zip(columns, values.T))))
