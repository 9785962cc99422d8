"""Build a prefix trie of conversations to find shared prefixes and the number of words that reusing them saves.

A node is a distinct sequence of leading turns. Its members are the conversations that start with that prefix.

1. Turns are hashed, so no text is shuffled, and grouped into fixed-size blocks.
2. Each block is keyed by the digest of the prefix that ends with it. Conversations are grouped by that key,
   block by block.
3. Blocks with the same preceding digest are siblings. A block without siblings is a linear chain of nodes. Only
   siblings are regrouped, turn by turn, to find where they diverge.

A prefix digest has 128 bits. It is the XOR of its block hashes, each of which includes the turn depths, so it
can be accumulated across tasks. No step holds a whole conversation or all members of a node in memory.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.batches import run_starts
from starsieve.operators.ordering import with_ranks, with_running_totals
from starsieve.operators.skew import GroupSummary, join_summary
from starsieve.workspace import store, temporary_tables

BLOCK_TURNS = 4

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROOT_DIGEST_SQL = "struct(0L AS high, 0L AS low)"
_DIGEST_FIELDS = ("high", "low")
_DIGESTS_PER_BATCH = 10_000

PersistFn = Callable[[DataFrame], DataFrame]


class Trie(NamedTuple):
    """A conversation prefix trie. Each node is keyed by its smallest member id, ``conv_id``, and its ``depth``.

    ``nodes`` has ``parent_conv_id`` (null for the root), ``n_convs``, ``n_ending`` (members that end at the
    node), ``n_children``, the ``turn_digest`` and ``n_words`` of the last turn, and two subtree totals:
    ``n_leaves`` and ``saved_tokens``, the number of words that need no reprocessing for additional members.

    ``ends`` maps each conversation (``member``) to its terminal node and that node's ``n_ending``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> Trie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``. ``block_turns`` does not affect the result.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. A null role or text
    is treated as empty, and texts are compared in full regardless of length. A null turn sorts first, ties on
    ``turn`` are broken by digest, and duplicate rows count as separate turns. With no conversations, the trie
    is empty and has no root.
    """
    if block_turns < 1:
        raise ValueError("A block must hold at least one turn.")
    with temporary_tables(turns.sparkSession) as persist:
        blocks = persist(
            _with_prefix_digests(
                persist(
                    _group_into_blocks(
                        _hash_turns(turns).drop("role", "text"), block_turns
                    )
                )
            )
        )
        ends = blocks.filter("is_last").selectExpr("conv_id AS member", "after AS node")
        if conv_ids is not None:
            listed_ids = (
                conv_ids.selectExpr("bigint(conv_id) AS member").dropna().distinct()
            )
            ends = ends.union(
                listed_ids.join(ends, "member", "left_anti").selectExpr(
                    "member", _ROOT_DIGEST_SQL
                )
            )
        ends = persist(ends)

        nodes = persist(
            _build_nodes(blocks, persist).unionByName(
                _build_root(ends), allowMissingColumns=True
            )
        )
        shared_nodes = persist(
            _with_subtree_sums(persist(_find_shared_nodes(nodes)), blocks, persist)
        )
        parents = shared_nodes.selectExpr(
            "node AS parent", "conv_id AS parent_conv_id", "n_children AS n_siblings"
        )
        enriched_nodes = (
            GroupSummary(parents, "n_siblings", stored=True)
            .attach(nodes, ["parent"], "left")
            .join(
                shared_nodes.select("node", "n_children", "n_forks", "saved"),
                "node",
                "left",
            )
            .selectExpr(
                "conv_id",
                "depth",
                "IF(depth = 0, NULL, coalesce(parent_conv_id, conv_id)) AS parent_conv_id",
                "n_convs",
                "n_ending",
                "coalesce(n_children, 1 - n_ending) AS n_children",
                "coalesce(n_forks, 0) + 1 AS n_leaves",
                "coalesce(saved, 0) AS saved_tokens",
                "turn_digest",
                "n_words",
            )
        )
        terminal_nodes = nodes.filter("n_ending > 0").select(
            "node", "conv_id", "depth", "n_ending"
        )
        return Trie(
            store(enriched_nodes), store(ends.join(terminal_nodes, "node").drop("node"))
        )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each trie node's last turn. Both are null for the root."""
    node_counts = nodes.groupBy("turn_digest").agg(F.count("*").alias("n_nodes"))
    texts = (
        _hash_turns(turns)
        .select("turn_digest", "role", "text")
        .dropDuplicates(["turn_digest"])
    )
    joined = join_summary(
        nodes,
        texts.join(node_counts, "turn_digest"),
        ["turn_digest"],
        "n_nodes",
        "left",
    )
    return joined.select(*nodes.columns, "role", "text")


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the ascending, comma-joined decimal ids ending there.

    The ids of a heavily duplicated conversation are sorted and serialized across many tasks. SHA-256 cannot be
    parallelized, so the serialized runs are then streamed through it in order, one batch at a time.
    """
    multi_id_digests = (
        trie.ends.filter("n_ending > 1")
        .repartitionByRange("conv_id", "depth", "member")
        .sortWithinPartitions("conv_id", "depth", "member")
        .mapInArrow(
            _serialize_id_runs, "conv_id long, depth long, member long, spelled binary"
        )
        .repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "member")
        .mapInArrow(_hash_id_runs, "conv_id long, depth long, ends_sha256 string")
    )
    single_id_digests = trie.ends.filter("n_ending = 1").selectExpr(
        "conv_id", "depth", "sha2(string(member), 256)"
    )
    return trie.nodes.join(
        multi_id_digests.union(single_id_digests), ["conv_id", "depth"], "left"
    ).fillna({"ends_sha256": sha256().hexdigest()})


def _hash_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(
        F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32)
    )
    return turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("turn_digest"),
        F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    ).filter("conv_id IS NOT NULL")


def _group_into_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Group each conversation's turns into arrays of ``block_turns``. The final one (``is_last``) may be shorter."""
    return (
        with_ranks(turns, ["conv_id"], ["turn", "turn_digest"], "depth", "n_turns")
        .groupBy("conv_id", F.expr(f"(depth - 1) DIV {block_turns} AS block_no"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(depth, turn_digest, n_words))) AS turns"
            ),
            F.expr("bool_or(depth = n_turns) AS is_last"),
        )
    )


def _with_prefix_digests(blocks: DataFrame) -> DataFrame:
    """Add the digests of the conversation prefix ``before`` and ``after`` each block."""
    hashed = blocks.selectExpr(
        "*", *(f"xxhash64('{field}', turns) AS own_{field}" for field in _DIGEST_FIELDS)
    )
    aggregations = {field: ("bit_xor", f"own_{field}") for field in _DIGEST_FIELDS}
    return with_running_totals(hashed, "conv_id", "block_no", aggregations).selectExpr(
        *blocks.columns,
        "struct(high ^ own_high AS high, low ^ own_low AS low) AS before",
        "struct(high, low) AS after",
    )


def _prefix_digest_sql(n_turns: str) -> str:
    """Return the SQL expression for the prefix digest through the first ``n_turns`` turns of a block."""
    field_exprs = (
        f"before.{field} ^ xxhash64('{field}', slice(turns, 1, {n_turns})) AS {field}"
        for field in _DIGEST_FIELDS
    )
    return f"struct({', '.join(field_exprs)})"


def _explode_turns(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("*", "posexplode(turns) AS (place, turn)").selectExpr(
        "*",
        "turn.*",
        f"{_prefix_digest_sql('place + 1')} AS node",
        f"IF(place = 0, before, {_prefix_digest_sql('place')}) AS parent",
    )


def _build_nodes(blocks: DataFrame, persist: PersistFn) -> DataFrame:
    """Build all non-root nodes. ``may_fork`` flags nodes in blocks that have siblings."""
    distinct_blocks = persist(
        blocks.groupBy("after", "before", "turns").agg(
            F.expr("min(conv_id) AS conv_id"),
            F.expr("count(*) AS n_convs"),
            F.expr("count_if(is_last) AS n_last"),
        )
    )
    sibling_counts = persist(
        distinct_blocks.groupBy("before")
        .agg(F.count("*").alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    key_columns = ["node", "parent", "depth", "turn_digest", "n_words", "may_fork"]
    block_nodes = (
        _explode_turns(
            GroupSummary(sibling_counts, "n_blocks", stored=True).attach(
                distinct_blocks, ["before"], "left"
            )
        )
        .withColumn("may_fork", F.col("n_blocks").isNotNull())
        .selectExpr(
            *key_columns,
            "conv_id",
            "n_convs",
            "IF(place + 1 = size(turns), n_last, 0) AS n_ending",
        )
    )
    merged_nodes = (
        block_nodes.filter("may_fork")
        .groupBy(*key_columns)
        .agg(
            F.expr("min(conv_id) AS conv_id"),
            F.expr("sum(n_convs) AS n_convs"),
            F.expr("sum(n_ending) AS n_ending"),
        )
    )
    return block_nodes.filter("NOT may_fork").unionByName(merged_nodes)


def _build_root(ends: DataFrame) -> DataFrame:
    totals = ends.selectExpr(
        "min(member) AS conv_id",
        "count(*) AS n_convs",
        f"count_if(node = {_ROOT_DIGEST_SQL}) AS n_ending",
    )
    return totals.filter("n_convs > 0").selectExpr(
        "*", f"{_ROOT_DIGEST_SQL} AS node", "0L AS depth", "0L AS n_words"
    )


def _find_shared_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes with multiple members. Only these can save words or add leaves by branching."""
    forks = (
        nodes.filter("may_fork")
        .groupBy(F.col("parent").alias("node"))
        .count()
        .filter("count > 1")
    )
    return (
        nodes.filter("n_convs > 1")
        .join(forks, "node", "left")
        .selectExpr(
            "node",
            "conv_id",
            "depth",
            "coalesce(count, bigint(n_convs > n_ending)) AS n_children",
            "coalesce(count - 1, 0) AS own_forks",
            "(n_convs - 1) * n_words AS own_saved",
        )
    )


def _with_subtree_sums(
    shared_nodes: DataFrame, blocks: DataFrame, persist: PersistFn
) -> DataFrame:
    """Add the subtree totals ``n_forks`` and ``saved``, in a fixed number of steps regardless of trie depth.

    Each node's values are attributed to its smallest member. A subtree's total is then the sum of the values
    attributed to its root's members at or below the root's depth.
    """
    max_depths = shared_nodes.groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    block_counts = blocks.groupBy("conv_id").agg(F.count("*").alias("n_blocks"))
    conv_summary = GroupSummary(
        persist(max_depths.join(block_counts, "conv_id")), "n_blocks", stored=True
    )
    paths = (
        _explode_turns(conv_summary.attach(blocks, ["conv_id"]))
        .filter("depth <= deepest")
        .select("conv_id", "depth", "node")
        .union(max_depths.selectExpr("conv_id", "0L", _ROOT_DIGEST_SQL))
        .join(
            shared_nodes.select("conv_id", "depth", "own_forks", "own_saved"),
            ["conv_id", "depth"],
            "left",
        )
        .fillna(0, ["own_forks", "own_saved"])
    )
    aggregations = {"n_forks": ("sum", "own_forks"), "saved": ("sum", "own_saved")}
    suffix_sums = with_running_totals(
        persist(paths), "conv_id", "-1 - depth", aggregations
    )
    return shared_nodes.join(
        suffix_sums.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in aggregations)
        ),
        "node",
    )


def _serialize_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.union1d(
            run_starts(batch["conv_id"].to_numpy()),
            run_starts(batch["depth"].to_numpy()),
        )
        members = pa.ListArray.from_arrays(
            np.append(starts, len(batch)), batch["member"].cast(pa.string())
        )
        first_rows = batch.select(["conv_id", "depth", "member"]).take(starts)
        yield first_rows.append_column(
            "spelled", pc.binary_join(members, ",").cast(pa.binary())
        )


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, runs in groupby(rows, itemgetter(0, 1)):
            digest = sha256()
            for index, (*_, serialized_ids) in enumerate(runs):
                digest.update(b"," + serialized_ids if index else serialized_ids)
            yield *node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["conv_id", "depth", "ends_sha256"]
        )
