"""Near-duplicate document detection using MinHash with LSH banding.

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH bucket are compared in two passes:

1. Each node is compared with the leaders (smallest node ids) of its buckets. This resolves a cluster of
   near duplicates of any size in linear time.
2. In buckets that still contain several connected components, every node outside the largest component is compared
   with all other nodes. No link within a bucket is missed, and bucket sizes are not capped.

Texts with shared boilerplate create hot buckets without being near duplicates. Before the second pass, these nodes are
therefore re-bucketed by their rarest shingles (prefix filtering; Xiao et al., 2008), which also misses no links.

Both passes operate on tiles of bounded size, first filtering by signature and then verifying the remaining
nodes on their full shingle sets. Each tile returns a spanning forest of its links rather than all matching pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.batches import (
    from_binary,
    iter_sorted_groups,
    chunk_text_batches,
    to_binary,
)
from starsieve.llm.minhash import MinHash
from starsieve.llm.star_components import star_components
from starsieve.llm.tables import select_texts_with_ids, shuffle_partitions
from starsieve.operators.skew import GroupSummary, broadcast_if_small
from starsieve.settings import ConfigLimit
from starsieve.workspace import store, temporary_tables

# Bytes of text in each of a tile's two blocks. Each node adds NODE_BYTES of overhead, which bounds the nodes per block.
TILE_BLOCK_BYTES = ConfigLimit("spark.starsieve.tileBlockBytes", 1 << 20)
NODE_BYTES = 2048

# A bucket is hot if it has more than this many nodes outside its largest component.
HOT_BUCKET_NODES = ConfigLimit("spark.starsieve.crowdedNodes", 128)

# Small enough for a chunk's shingles to stay in the CPU cache across all hash functions.
CHUNK_BYTES = 512 << 10

PersistFn = Callable[[DataFrame], DataFrame]


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true for that id.
    Texts are compared in full, regardless of length. A null text, or one without words, has no shingles and no
    links. Duplicate rows each get the same result, and empty input gives empty output. Long texts are shingled
    one megabyte at a time, so only the text itself and its shingle set are held fully in memory.
    """
    texts = select_texts_with_ids(docs, id_column, text_column)
    with temporary_tables(docs.sparkSession) as persist:
        sketches = persist(_compute_signatures(texts, minhash))
        nodes = persist(
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("n_docs"),
                (F.max("n_bytes") + NODE_BYTES).alias("weight"),
                F.first("signature").alias("signature"),
            )
        )
        duplicate_sets = (
            nodes.join(_find_components(nodes, texts, minhash, persist), "node", "left")
            .filter("n_docs > 1 OR component IS NOT NULL")
            .selectExpr(
                "set_digest", "n_docs", "coalesce(component, node) AS component"
            )
        )
        return store(
            GroupSummary(persist(duplicate_sets), "n_docs", stored=True)
            .attach(
                sketches.select("doc_id", "n_shingles", "set_digest"),
                ["set_digest"],
                "left",
            )
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id = component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group of near duplicates, preserving all columns.

    Duplicate rows are reduced to one. Different texts that share an id are all kept if any of them represents
    its group, and all dropped otherwise. Rows with a null id and distinct documents without words are always kept.
    """
    groups = near_duplicate_groups(docs, minhash, id_column, text_column)
    doc_status = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = store(doc_status.filter("n_rows > 1 OR NOT kept"))
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(
        broadcast_if_small(affected_ids.select("doc_id"), stored=True),
        "doc_id",
        "left_anti",
    )
    repeated_ids = affected_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids, stored=True), "doc_id", "left_semi"
        )
        repeated_rows = repeated_rows.withColumn(
            "wording", F.xxhash64(F.col("row")[text_column])
        )
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(["doc_id", "wording"]).drop("wording")
        )
    return deduplicated.select("row.*")


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            shingles, offsets = minhash.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": chunk["n_bytes"],
                    "n_shingles": np.diff(offsets),
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "signature": to_binary(
                        minhash.signatures(shingles, offsets), np.arange(len(offsets))
                    ),
                }
            )

    return texts.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
        sketch_batches,
        "doc_id long, n_bytes long, n_shingles long, set_digest binary, signature binary",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, persist: PersistFn
) -> DataFrame:
    band_rows = minhash.band_rows
    banded = nodes.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_rows} + 1, {band_rows})) AS bucket",
        "band",
        "node",
        "weight",
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = persist(
        GroupSummary(persist(shared_buckets), "n", stored=True)
        .attach(banded, ["bucket"])
        .drop("n")
    )

    candidate_nodes = broadcast_if_small(
        persist(members.select("node").distinct()), stored=True
    )
    signatures = nodes.join(candidate_nodes, "node", "left_semi").select(
        "node", "signature"
    )
    node_texts = persist(
        texts.toDF("node", "text").join(candidate_nodes, "node", "left_semi")
    )

    def find_links(groups: DataFrame) -> DataFrame:
        return _verify_links(
            _filter_by_signature(_build_tiles(groups, persist), signatures, minhash),
            node_texts,
            minhash,
        )

    components = star_components(
        find_links(persist(_group_by_leader(members))), persist
    )
    new_links = persist(
        find_links(
            _refine_hot_buckets(
                _find_unresolved_buckets(members, components, persist),
                node_texts,
                minhash,
                persist,
            )
        )
    )
    return (
        components
        if new_links.isEmpty()
        else star_components(components.union(new_links), persist)
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group each node with the smallest and the most frequent leader among its buckets."""
    followers = (
        members.filter("node != leader")
        .groupBy("node", "weight", "leader")
        .count()
        .groupBy("node", "weight")
        .agg(
            F.expr(
                "array_distinct(array(min(leader), min(struct(-count, leader)).leader)) AS leaders"
            )
        )
        .selectExpr("explode(leaders) AS bucket", "node", "weight", "true AS in_core")
    )
    leaders = (
        followers.select("bucket")
        .distinct()
        .selectExpr("bucket", "bucket AS node", "1L", "false")
    )
    return followers.union(leaders).selectExpr("*", "node AS component", "0 AS band")


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return the members of buckets that span several components. ``in_core`` flags each bucket's largest component."""
    labelled = members.join(
        broadcast_if_small(components, stored=True), "node", "left"
    ).selectExpr(
        "bucket", "band", "node", "weight", "coalesce(component, node) AS component"
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("core"),
            F.sum("count").alias("n"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
        .drop("parts")
    )
    unresolved_members = GroupSummary(
        persist(unresolved_buckets), "n", stored=True
    ).attach(labelled, ["bucket"])
    return persist(
        unresolved_members.select(
            *labelled.columns, F.expr("component = core AS in_core")
        )
    )


def _refine_hot_buckets(
    buckets: DataFrame, node_texts: DataFrame, minhash: MinHash, persist: PersistFn
) -> DataFrame:
    """Replace hot buckets with buckets keyed by rare shingles, if that yields fewer candidate pairs."""
    hot_buckets = persist(
        _count_bucket_members(buckets).filter(
            F.col("n_outer") > HOT_BUCKET_NODES.of(buckets)
        )
    )
    if not (n_pairs := _count_candidate_pairs(hot_buckets)):
        return buckets
    flagged = GroupSummary(hot_buckets, "n", stored=True).attach(
        buckets, ["bucket"], "left"
    )
    hot_nodes = persist(
        flagged.filter("n IS NOT NULL").select("node", "weight", "component").distinct()
    )
    texts = node_texts.join(broadcast_if_small(hot_nodes, stored=True), "node")
    shingle_buckets = persist(
        _build_rare_shingle_buckets(
            persist(_build_prefix_shingles(texts, minhash, persist)), persist
        )
    )
    if _count_candidate_pairs(_count_bucket_members(shingle_buckets)) >= n_pairs:
        return buckets
    return persist(
        flagged.filter("n IS NULL")
        .select(*buckets.columns)
        .unionByName(shingle_buckets)
    )


def _count_bucket_members(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy("bucket").agg(
        F.expr("count(*) AS n"), F.expr("count_if(NOT in_core) AS n_outer")
    )


def _count_candidate_pairs(bucket_counts: DataFrame) -> float:
    return bucket_counts.selectExpr("sum(double(n) * n_outer)").first()[0] or 0.0


def _build_prefix_shingles(
    texts: DataFrame, minhash: MinHash, persist: PersistFn
) -> DataFrame:
    """Return each text's prefix shingles as ``bucket``: those that could be the rarest it shares with a near duplicate.

    Ranked by descending frequency, that shingle's rank is at least the overlap size. The overlap is a larger
    fraction of the smaller text, so ``is_passive`` flags the shingles on which only a smaller text could match.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            shingles, offsets = minhash.shingle_sets(chunk["text"])
            shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield chunk.drop_columns("text").append_column("own", shingle_lists)

    shingle_sets = texts.select(
        "node", "weight", "component", F.xxhash64("text").alias("wording"), "text"
    ).mapInArrow(
        extract_shingles,
        "node long, weight long, component long, wording long, own array<long>",
    )
    exploded = shingle_sets.selectExpr(
        "* EXCEPT (own)", "size(own) AS size", "explode(own) AS bucket"
    )
    shingle_stats = exploded.groupBy("bucket").agg(
        F.expr("count(*) AS n"), F.expr("min(component) < max(component) AS is_mixed")
    )
    frequency_window = Window.partitionBy("node", "wording").orderBy(
        F.desc("n"), "bucket"
    )
    min_percent = minhash.min_percent
    return (
        GroupSummary(persist(shingle_stats.filter("is_mixed")), "n", stored=True)
        .attach(exploded, ["bucket"])
        .withColumn("place", F.dense_rank().over(frequency_window))
        .filter(f"100L * place >= {min_percent}L * size")
        .withColumn(
            "is_passive",
            F.expr(f"{100 + min_percent}L * place < {2 * min_percent}L * size"),
        )
        .select("bucket", "node", "weight", "component", "is_passive")
    )


def _build_rare_shingle_buckets(prefixes: DataFrame, persist: PersistFn) -> DataFrame:
    """Build one bucket per distinct member set. ``in_core`` flags either its largest component or its passive members."""
    component_stats = prefixes.groupBy("bucket", "component").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(is_passive) AS n_passive"),
        F.expr("sum(CAST(xxhash64(node, is_passive) AS decimal(20, 0))) AS members"),
    )
    distinct_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(members) AS members"),
            F.expr("count(*) > 1 AND sum(n_passive) < sum(n) AS has_pairs"),
            F.expr(
                "IF(max(n) >= sum(n_passive), max(struct(n, component)).component, NULL) AS core"
            ),
        )
        .filter("has_pairs")
        .groupBy("members", "n", "core")
        .agg(F.min("bucket").alias("bucket"))
    )
    return (
        GroupSummary(persist(distinct_buckets.drop("members")), "n", stored=True)
        .attach(prefixes, ["bucket"])
        .selectExpr(
            "bucket",
            "0 AS band",
            "node",
            "weight",
            "component",
            "coalesce(component = core, is_passive) AS in_core",
        )
    )


def _build_tiles(groups: DataFrame, persist: PersistFn) -> DataFrame:
    """Hash each bucket into blocks and pair them into tiles, so any two nodes share a tile unless both are ``in_core``."""
    block_bytes = TILE_BLOCK_BYTES.of(groups)
    large_buckets = (
        groups.groupBy("bucket")
        .agg(
            F.expr(
                f"ceil(sum(IF(in_core, 0, weight)) / {block_bytes}) AS outer_blocks"
            ),
            F.expr(f"ceil(sum(IF(in_core, weight, 0)) / {block_bytes}) AS core_blocks"),
            F.count("*").alias("n"),
        )
        .filter("outer_blocks + core_blocks > 2")
    )
    return (
        GroupSummary(persist(large_buckets), "n", stored=True)
        .attach(groups, ["bucket"], "left")
        .fillna(1, ["outer_blocks", "core_blocks"])
        .selectExpr(
            "*",
            "IF(in_core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks)) AS own",
            "explode(sequence(0L, outer_blocks + IF(in_core, 0, core_blocks) - 1)) AS other",
        )
        .filter("own != other")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "band",
            "node",
            "component",
        )
    )


def _filter_by_signature(
    tiles: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    def filter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            signature_matrix = from_binary(tile["signature"], np.uint8).reshape(
                len(tile), -1
            )
            is_candidate = minhash.plausible(
                signature_matrix,
                tile["component"].to_numpy(),
                tile["band"].to_numpy().min(),
            )
            if is_candidate.any():
                yield tile.select(["tile", "node", "component"]).filter(is_candidate)

    return _partition_by_tile(tiles.join(signatures, "node")).mapInArrow(
        filter_tiles, "tile long, node long, component long"
    )


def _verify_links(
    tiles: DataFrame, node_texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            old_components = tile["component"].to_numpy()
            new_components = minhash.merged(tile["text"], old_components)
            if (changed := old_components != new_components).any():
                yield pa.record_batch(
                    {
                        "node": old_components[changed],
                        "component": new_components[changed],
                    }
                )

    return _partition_by_tile(tiles.join(node_texts, "node")).mapInArrow(
        verify_tiles, "node long, component long"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "node"
    )
