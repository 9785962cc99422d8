"""Match URLs against a table of allow and block rules using a sort-merge range join.

The join key is the host with its labels reversed, followed by the path, as in ``com.example?/en/``.
A rule covers the interval of keys that have its key as a prefix, so any two intervals are either
nested or disjoint. A URL has one key per parent domain. Rules and URLs are range-partitioned and
sorted together, and each partition is scanned once with a stack of the open rule intervals.
Neither table is broadcast, so both can be arbitrarily large.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.batches import positions_in_segments
from starsieve.llm.tables import shuffle_partitions

URL_PATTERN = "://([^/?#]*)([^?#]*)"

# Number of keys sampled per range to choose the partition boundaries, which only affect load balancing.
SAMPLES_PER_RANGE = 40
MAX_BOUNDARY_LENGTH = 1024

# This byte never occurs in UTF-8, so appending it to a key gives an upper bound for all keys with that prefix.
UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule wins, with ties going to the more specific host.
    For duplicate rules, block takes precedence over allow. A rule without a path matches every path, and
    a rule without a host or verdict is ignored.

    Unmatched pages get a null rule and the ``default`` verdict. A null URL, or one without ``://``,
    has an empty host and path. Duplicate rows are deduplicated, and empty input returns no rows.
    """
    urls = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
    ).filter("page_id IS NOT NULL")
    intervals = _build_rule_intervals(rules)
    n_rules, max_depth = intervals.selectExpr(
        "count(*)", "coalesce(max(depth), 1)"
    ).first()
    events = intervals.unionByName(
        _build_probe_keys(urls, max_depth), allowMissingColumns=True
    )
    return (
        _match_innermost_rules(_range_partition_events(events, n_rules + urls.count()))
        .groupBy("page_id", "host", "path")
        .agg(
            F.max(F.struct(F.length("rule"), "depth", "rule", "verdict")).alias("best")
        )
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_reversed_host_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("labels", F.reverse(F.split("host", r"\.")))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    distinct_rules = (
        rules.groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .filter("host != '' AND verdict IS NOT NULL AND NOT path RLIKE '[?#]'")
    )
    return _with_reversed_host_labels(distinct_rules).selectExpr(
        "binary(array_join(labels, '.') || '?' || path) AS key",
        "size(labels) AS depth",
        "host || path AS rule",
        "verdict",
    )


def _build_probe_keys(urls: DataFrame, max_depth: int) -> DataFrame:
    """Build one join key per parent domain, salted with the page id so a hot URL can spread across partitions."""
    return (
        _with_reversed_host_labels(urls)
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_depth}))) AS depth"
        )
        .withColumn(
            "key",
            F.expr(
                "binary(array_join(slice(labels, 1, depth), '.') || '?' || path || '#' || page_id)"
            ),
        )
        .drop("labels")
    )


def _range_partition_events(events: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition and sort rules and URLs by key, replicating each rule to every range its interval overlaps."""
    n_ranges = shuffle_partitions(events)
    sampled_events = events.sample(
        min(1.0, SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1)), seed=0
    )
    sampled_keys = sorted(
        bytes(key)
        for (key,) in sampled_events.select(
            F.substring("key", 1, MAX_BOUNDARY_LENGTH)
        ).collect()
    )
    boundary_keys = (
        [sampled_keys[len(sampled_keys) * i // n_ranges] for i in range(1, n_ranges)]
        if sampled_keys
        else []
    )
    boundaries = events.sparkSession.sparkContext.broadcast(
        np.array(boundary_keys, object)
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            is_rule = batch["rule"].is_valid().to_numpy(zero_copy_only=False)
            first_range = np.searchsorted(boundaries.value, keys, "right")
            n_copies = np.ones(len(keys), np.int64)
            n_copies[is_rule] += (
                np.searchsorted(boundaries.value, keys[is_rule] + UPPER_BOUND_SENTINEL)
                - first_range[is_rule]
            )
            rows = np.repeat(np.arange(len(keys)), n_copies)
            yield batch.take(rows).append_column(
                "range_no",
                pa.array(
                    first_range[rows] + positions_in_segments(n_copies), pa.int32()
                ),
            )

    assigned_events = events.mapInArrow(
        assign_ranges, events.withColumn("range_no", F.lit(0)).schema
    )
    return assigned_events.repartitionById(n_ranges, "range_no").sortWithinPartitions(
        "key"
    )


def _match_innermost_rules(sorted_events: DataFrame) -> DataFrame:
    """Match each URL key to the innermost rule interval containing it. Keep at most one unmatched key per URL."""
    passthrough_columns = ["page_id", "host", "path", "depth"]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = [(b"", None, None)]
        for batch in batches:
            rows, matched_rules, verdicts = [], [], []
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("key", "depth", "rule", "verdict")
            )
            for row, (key, depth, rule, verdict) in enumerate(zip(*columns)):
                while not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict))
                elif len(stack) > 1 or depth == 1:
                    rows.append(row)
                    matched_rules.append(stack[-1][1])
                    verdicts.append(stack[-1][2])
            matches = batch.select(passthrough_columns).take(pa.array(rows, pa.int64()))
            matches = matches.append_column(
                "rule", pa.array(matched_rules, pa.string())
            )
            yield matches.append_column("verdict", pa.array(verdicts, pa.string()))

    return sorted_events.mapInArrow(
        match_partition,
        sorted_events.select(*passthrough_columns, "rule", "verdict").schema,
    )
