"""Detect benchmark contamination in documents, using only Spark SQL.

A document contains a benchmark item if it has at least ``min_percent`` of the item's distinct shingles. The
Jaccard similarity of a short item and a long document is near 0 regardless of overlap, so the search uses MinHash
for containment (Broder, 1997), tuned separately for each size partition of the items (Zhu et al., 2016):

1. Items are partitioned by shingle count, in powers of two.
2. An item's sketch is its k + 1 smallest hashes, where k is the number a matching document may be missing.
   Every matching document, of any length, therefore has at least one of them, so there are no false negatives.
3. A document's sketch is its hashes up to the highest cutoff among the partitions it is large enough to match.
4. Candidate pairs with overlapping sketches are verified by counting shared shingles, compared as text.

Many items may share a *template* of boilerplate shingles and have too few unique ones to fill a sketch. The template
is then searched for once, as a synthetic item. A document is paired with all of the template's items only if it has
enough of the template to contain each of them. Otherwise it is paired only with items whose unique shingles it matches.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks.
In scripts written without spaces between words, each character is treated as a word.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.tables import select_texts_with_ids
from starsieve.operators.skew import (
    GroupSummary,
    broadcast_if_small,
    estimate_size_bytes,
)
from starsieve.settings import BROADCAST_BYTES
from starsieve.workspace import store, temporary_tables

# Unicode blocks for Thai and Lao, Myanmar, Khmer, Japanese kana, and Han characters.
UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿"
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
WORD_PATTERN = f"[{WORD_CHARACTER}&&[^{UNSPACED_SCRIPT_RANGES}]]+|{WORD_CHARACTER}"

# Items with the same id are disambiguated by a hash of their words.
_ITEM_KEYS = ["item_id", "wording"]

# Memory footprint of one 64-bit word of a broadcast Bloom filter.
_FILTER_WORD_BYTES = 32

PersistFn = Callable[[DataFrame], DataFrame]


class _SketchPartition(NamedTuple):
    width: int  # words per shingle
    fewest_shared: (
        int  # minimum shingles a document needs to contain any item in the partition
    )
    cutoff: int  # maximum hash across the partition's item sketches


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching document-item pair: ``doc_id``, ``item_id``, ``n_copies`` and ``containment``.

    ``items`` must have ``item_id`` and ``text``. Items with identical words are deduplicated under their smallest
    id and counted in ``n_copies``. An item with fewer than ``shingle_words`` words must match in full. Null texts
    and texts without words never match, duplicate rows count once, and empty input returns no rows.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    texts = select_texts_with_ids(docs, id_column, text_column)
    with temporary_tables(docs.sparkSession) as persist:
        shingles = persist(_build_item_shingles(items, shingle_words, min_percent))
        shared_hashes = persist(
            shingles.groupBy("hash")
            .agg(F.count("*").alias("n_holders"))
            .filter("n_holders > 1")
        )
        flagged_shingles = persist(
            _with_sketches(
                GroupSummary(shared_hashes, "n_holders", stored=True).attach(
                    shingles, ["hash"], "left"
                )
            )
        )
        search_shingles = persist(_build_search_shingles(flagged_shingles))
        sketches = search_shingles.filter("in_sketch")
        partitions = _build_sketch_partitions(sketches)
        widths = sorted({partition.width for partition in partitions} | {shingle_words})

        candidates = persist(
            _find_candidate_pairs(
                _build_document_sketches(texts, widths, partitions), sketches, persist
            )
        )
        matches = (
            _find_shared_shingles(candidates, search_shingles, texts, widths, persist)
            .groupBy("doc_id", *_ITEM_KEYS, "n_copies", "n_shingles", "needed")
            .count()
            .filter("count >= needed")
        )
        return store(_expand_templates(matches, flagged_shingles, persist))


def contamination_report(
    docs: DataFrame, matches: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Summarize the output of :func:`find_contamination` for each row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the item with
    the highest containment (ties broken by smallest id). The last two are null and 0 for a clean document.
    """
    doc_summary = matches.groupBy("doc_id").agg(
        F.sum("n_copies").alias("n_items"),
        F.expr("min(struct(-containment, item_id)).item_id AS item_id"),
        F.max("containment").alias("containment"),
    )
    doc_ids = docs.select(F.col(id_column).cast("long").alias("doc_id")).dropna()
    return doc_ids.join(doc_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        store(matches.select("doc_id").distinct()), stored=True
    )
    return docs.join(
        contaminated_ids, docs[id_column] == contaminated_ids["doc_id"], "left_anti"
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words")


def _shingle_text() -> Column:
    return F.expr("array_join(slice(words, place + 1, width), ' ') AS shingle")


def _shingle_hash(max_width: int) -> Column:
    """Hash the ``width`` words starting at index ``place``. Null arguments do not affect the hash."""
    return F.xxhash64(
        "width",
        *(
            F.expr(f"IF({i} < width, words[place + {i}], NULL)")
            for i in range(max_width)
        ),
    )


def _explode_shingle_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per shingle start index (``place``) and ``width``. Codegen passes ``words`` through without copying."""
    return (
        texts.select("doc_id", _words())
        .select("*", F.explode(F.lit(widths)).alias("width"))
        .selectExpr(
            "*",
            "explode(IF(size(words) >= width, sequence(0, size(words) - width), NULL)) AS place",
        )
    )


def _build_item_shingles(
    items: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each deduplicated item's distinct shingles, with their count and the match threshold (``needed``)."""
    distinct_items = (
        select_texts_with_ids(items, "item_id", "text", "item_id")
        .groupBy(_words())
        .agg(
            F.min("item_id").alias("item_id"),
            F.count_distinct("item_id").alias("n_copies"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            "xxhash64(words) AS wording",
            f"least(size(words), {shingle_words}) AS width",
        )
    )
    return (
        distinct_items.selectExpr(
            "*", "explode(sequence(0, size(words) - width)) AS place"
        )
        .select(
            *_ITEM_KEYS,
            "n_copies",
            "width",
            _shingle_text(),
            _shingle_hash(shingle_words).alias("hash"),
        )
        .distinct()
        .withColumn("n_shingles", F.count("*").over(Window.partitionBy(*_ITEM_KEYS)))
        .withColumn("needed", F.expr(f"(n_shingles * {min_percent} + 99) div 100"))
    )


def _with_sketches(shingles: DataFrame) -> DataFrame:
    """Flag each item's rarest shingles as ``in_sketch``, and assign a ``template`` if any of them is shared.

    The template consists of the item's shingles that are more than half as frequent as its most frequent sketch shingle.
    """
    item_window = Window.partitionBy(*_ITEM_KEYS)
    rank = F.row_number().over(
        item_window.orderBy(F.asc_nulls_first("n_holders"), "hash")
    )
    max_sketch_frequency = F.expr("max(IF(in_sketch, n_holders, NULL))").over(
        item_window
    )
    return (
        shingles.withColumn("in_sketch", rank <= F.expr("n_shingles - needed + 1"))
        .withColumn(
            "is_stock", (2 * F.col("n_holders") > max_sketch_frequency).eqNullSafe(True)
        )
        .withColumn(
            "template",
            F.expr("bit_xor(IF(is_stock, xxhash64(shingle, needed), NULL))").over(
                item_window
            ),
        )
    )


def _build_search_shingles(flagged_shingles: DataFrame) -> DataFrame:
    """Union the item and template shingles to search for. A template is represented as an item with ``n_copies = 0``."""
    common_columns = ["width", "shingle", "hash", "needed"]
    items = flagged_shingles.selectExpr(
        *_ITEM_KEYS,
        "n_copies",
        "n_shingles",
        *common_columns,
        "in_sketch AND NOT is_stock AS in_sketch",
    )
    templates = flagged_shingles.filter("is_stock").selectExpr(
        "0L", "template", "0L", "needed AS n_shingles", *common_columns, "in_sketch"
    )
    return items.union(templates.toDF(*items.columns).distinct())


def _expand_templates(
    matches: DataFrame, flagged_shingles: DataFrame, persist: PersistFn
) -> DataFrame:
    """Expand each template match into one match per item that uses the template."""
    item = F.struct(*_ITEM_KEYS, "n_copies", "n_shingles")
    template_items = persist(
        flagged_shingles.filter("is_stock")
        .select("template", item.alias("member"))
        .distinct()
    )
    return (
        matches.join(
            broadcast_if_small(template_items, stored=True),
            F.expr("n_copies = 0 AND wording = template"),
            "left",
        )
        .groupBy("doc_id", F.coalesce("member", item).alias("item"))
        .agg(F.max("count").alias("n_shared"))
        .selectExpr(
            "doc_id",
            "item.item_id",
            "item.n_copies",
            "n_shared / item.n_shingles AS containment",
        )
    )


def _find_candidate_pairs(
    doc_hashes: DataFrame, sketches: DataFrame, persist: PersistFn
) -> DataFrame:
    """Pair each document with every item whose sketch contains one of the document's hashes.

    If the sketches are too large to broadcast, a size-bounded Bloom filter is broadcast instead. Only hashes that
    pass the filter are shuffled, and hot keys are salted.
    """
    sketches, max_bytes = sketches.select("hash", *_ITEM_KEYS), BROADCAST_BYTES.of(
        sketches
    )
    if estimate_size_bytes(sketches) <= max_bytes:
        return (
            doc_hashes.join(F.broadcast(sketches), "hash")
            .select("doc_id", *_ITEM_KEYS)
            .distinct()
        )

    word_index = F.expr(
        f"pmod(hash, {max(max_bytes // _FILTER_WORD_BYTES, 1)}) AS word"
    )
    bitmask = F.expr(" | ".join(f"shiftleft(1L, hash(hash, {i}))" for i in range(3)))
    bloom_filter = sketches.groupBy(word_index).agg(F.bit_or(bitmask).alias("set_bits"))
    probes = doc_hashes.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    filtered_hashes = persist(
        probes.filter(F.col("set_bits").bitwiseAND(bitmask) == bitmask).select(
            "doc_id", "hash"
        )
    )
    items_by_hash = sketches.groupBy("hash").agg(
        F.collect_list(F.struct(*_ITEM_KEYS)).alias("items")
    )
    items_by_hash = GroupSummary(
        persist(items_by_hash.join(filtered_hashes.groupBy("hash").count(), "hash")),
        "count",
        stored=True,
    )
    return (
        items_by_hash.attach(filtered_hashes, ["hash"])
        .selectExpr("doc_id", "inline(items)")
        .distinct()
    )


def _build_sketch_partitions(sketches: DataFrame) -> list[_SketchPartition]:
    """Collect partition statistics to the driver: at most one row per power-of-two size class and per shorter width."""
    by_size = sketches.groupBy(
        "width", F.ceil(F.log2("n_shingles")).alias("size_class")
    )
    return [
        _SketchPartition(*row)
        for row in by_size.agg(F.min("needed"), F.max("hash"))
        .drop("size_class")
        .collect()
    ]


def _build_document_sketches(
    texts: DataFrame, widths: list[int], partitions: list[_SketchPartition]
) -> DataFrame:
    cutoff = F.lit(None).cast("long")
    for partition in sorted(partitions, key=lambda partition: partition.cutoff):
        condition = f"width = {partition.width} AND size(words) - width + 1 >= {partition.fewest_shared}"
        cutoff = F.when(F.expr(condition), partition.cutoff).otherwise(cutoff)
    hashes = _explode_shingle_windows(texts, widths).withColumn(
        "hash", _shingle_hash(max(widths))
    )
    return hashes.filter(F.col("hash") <= cutoff).select("doc_id", "hash")


def _find_shared_shingles(
    candidates: DataFrame,
    shingles: DataFrame,
    texts: DataFrame,
    widths: list[int],
    persist: PersistFn,
) -> DataFrame:
    """Return one row per candidate pair and shingle that appears in both the item and the document.

    Items quoted by many documents use a broadcast or salted join to handle skew. Document shingles are
    compared as text only if their hash appears in a candidate item.
    """
    candidate_items = persist(
        shingles.join(
            candidates.groupBy(*_ITEM_KEYS).agg(F.count("*").alias("n_docs")),
            _ITEM_KEYS,
        )
        .groupBy(*_ITEM_KEYS, "n_copies", "n_shingles", "needed", "n_docs")
        .agg(F.collect_list(F.struct("hash", "shingle")).alias("shingles"))
    )
    pair_shingles = (
        GroupSummary(candidate_items, "n_docs", stored=True)
        .attach(candidates, _ITEM_KEYS)
        .selectExpr("*", "inline(shingles)")
    )
    hash_counts = persist(
        candidate_items.selectExpr("n_docs", "inline(shingles)")
        .groupBy("hash")
        .agg(F.sum("n_docs").alias("n_docs"))
    )

    candidate_doc_ids = broadcast_if_small(
        persist(candidates.select("doc_id").distinct()), stored=True
    )
    windows = _explode_shingle_windows(
        texts.join(candidate_doc_ids, "doc_id", "left_semi"), widths
    ).select("doc_id", _shingle_hash(max(widths)).alias("hash"), _shingle_text())
    doc_shingles = (
        GroupSummary(hash_counts, "n_docs", stored=True)
        .attach(windows, ["hash"])
        .select("doc_id", "shingle")
        .distinct()
    )
    return pair_shingles.drop("shingles").join(doc_shingles, ["doc_id", "shingle"])
