"""Build a catalogue of radio sources and update it incrementally from new detection files.

A source is a connected component of matching detections. An update reads only the stored signals near the
new ones and the rows of their sources. Stored signals are never rewritten: when a source merges into another,
its row remains as a ``merged_into`` pointer. Each update is one atomic commit, so a failed update has no effect.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve import workspace
from starsieve.jobs.loading import load_signal_files
from starsieve.jobs.signal_counts import read_nearby_signals
from starsieve.operators.matching import Tolerances
from starsieve.operators.signals.catalog import (
    SIGNAL_KEY_TYPE,
    key_archive_signals,
    compute_catalog_changes,
    format_entries,
    key_file_signals,
    build_initial_catalog,
    format_signal_key,
)
from starsieve.operators.signals.counts import (
    FREQUENCY_TOLERANCE,
    POSITION_TOLERANCE,
    SITE_COLUMNS,
    signal_tolerances,
)
from starsieve.operators.signals.updates import with_cell_key
from starsieve.operators.skew import join_summary
from starsieve.sources.filesystem import read_bytes, write_bytes
from starsieve.sources.outputs import write_table
from starsieve.sources.store import Store, Table
from starsieve.sources.tables import SCHEMAS, clean_signals
from starsieve.workspace import materialize

_TABLES = {
    "signals": Table(
        f"signal_id {SIGNAL_KEY_TYPE}, ascension double, declination double, frequency double, t double, "
        f"source {SIGNAL_KEY_TYPE}, cell long",
        cluster_by="cell",
    ),
    "sources": Table(
        f"source {SIGNAL_KEY_TYPE}, n_archive long, n_new long, n_previous long, first_t double, last_t double, "
        f"merged_into {SIGNAL_KEY_TYPE}, slot long",
        keys=["source"],
        cluster_by="slot",
    ),
    "added_files": Table("file_id long, fingerprint long", cluster_by="file_id"),
}
_SOURCE_HASH_SQL = "xxhash64(source) AS slot"


def build_catalog(
    spark: SparkSession,
    path: str,
    output: str,
    position_tolerance: float = POSITION_TOLERANCE,
    frequency_tolerance: float = FREQUENCY_TOLERANCE,
) -> DataFrame:
    """Build a source catalogue from a Parquet table of detections, including single-detection sources."""
    tolerances = signal_tolerances(position_tolerance, frequency_tolerance)
    write_bytes(
        spark, f"{output}/tolerances.json", json.dumps(dict(tolerances)).encode()
    )
    archive = key_archive_signals(
        clean_signals(spark.read.schema(SCHEMAS["radio_signals"]).parquet(path))
    )
    store, (signals, sources, _) = Store(spark, output, _TABLES), build_initial_catalog(
        archive, tolerances
    )
    _commit(store, signals, sources, store.read("added_files"), tolerances)
    return read_catalog(spark, output)


def update_catalog(
    spark: SparkSession,
    catalog: str,
    path: str,
    output: str,
    position_tolerance: float = POSITION_TOLERANCE,
    frequency_tolerance: float = FREQUENCY_TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Ingest detection files into a catalogue, inserting new sources and updating or merging existing ones.

    Previously ingested files are skipped. Reusing a file id with different detections raises an error, so
    file numbers or names must be unique across batches. The result does not depend on ingestion order.

    Returns the full catalogue. Writes ``signals`` (parsed records and quarantined lines) and ``merges``
    (each ``source_key`` merged by this update and its ``merged_into`` target) under ``output``.
    """
    tolerances = signal_tolerances(position_tolerance, frequency_tolerance)
    store = Store(spark, catalog, _TABLES)
    if store.version < 0:
        raise FileNotFoundError(f"There is no catalogue in {catalog}.")
    if (
        stored_tolerances := json.loads(read_bytes(spark, f"{catalog}/tolerances.json"))
    ) != tolerances:
        raise ValueError(
            f"The catalogue was built with other tolerances: {stored_tolerances}"
        )

    records = load_signal_files(spark, path, f"{output}/signals", strict).records
    new_files = _find_new_files(store, records)
    merges = spark.createDataFrame(
        [], f"source {SIGNAL_KEY_TYPE}, merged_into {SIGNAL_KEY_TYPE}"
    )
    if new_files.isEmpty():
        _write_merges(merges, output)
        return read_catalog(spark, catalog)

    new_signals = workspace.store(
        key_file_signals(join_summary(records, new_files, ["file_id"], "n_signals"))
    )
    nearby_signals = read_nearby_signals(
        store, "signals", new_signals, tolerances
    ).withColumnRenamed("source", "stored_as")
    resolved = _resolve_current_sources(
        store, nearby_signals.groupBy("stored_as").agg(F.count("*").alias("n_nearby"))
    )
    redirects = resolved.filter("stored_as != source").select(
        "stored_as", "n_nearby", "source"
    )
    existing_sources = resolved.drop("stored_as", "n_nearby").distinct()
    signals, sources, merges = compute_catalog_changes(
        new_signals, nearby_signals, redirects, existing_sources, tolerances
    )

    # Path compression: point redirected keys directly at their root source to keep merge chains short.
    compressed_redirects = redirects.join(merges, "source", "left").selectExpr(
        "stored_as AS source", "coalesce(merged_into, source) AS merged_into"
    )
    _write_merges(merges, output)
    _commit(
        store,
        signals,
        sources.unionByName(
            merges.union(compressed_redirects), allowMissingColumns=True
        ),
        new_files,
        tolerances,
    )
    return read_catalog(spark, catalog)


def read_catalog(spark: SparkSession, catalog: str) -> DataFrame:
    """Return one row per current source, with its key, archive and file signal counts, status and time span."""
    return format_entries(
        Store(spark, catalog, _TABLES).read("sources").filter("merged_into IS NULL")
    )


def _find_new_files(store: Store, records: DataFrame) -> DataFrame:
    incoming_files = materialize(
        records.groupBy("file_id").agg(
            F.count("*").alias("n_signals"),
            F.bit_xor(F.xxhash64("line_no", *SITE_COLUMNS, "t")).alias("fingerprint"),
        )
    )
    ingested_files = store.read(
        "added_files", touching=incoming_files.select("file_id")
    ).selectExpr("file_id", "fingerprint AS added")
    files = materialize(incoming_files.join(ingested_files, "file_id", "left"))
    if conflict := files.filter("fingerprint != added").first():
        raise ValueError(
            f"The catalogue holds another file with the id {conflict.file_id}."
        )
    return files.filter("added IS NULL")


def _resolve_current_sources(store: Store, stored_keys: DataFrame) -> DataFrame:
    """Resolve each ``stored_as`` key to its current ``source`` row by following ``merged_into`` pointers."""
    resolved_dfs = []
    pending = materialize(stored_keys).withColumn("source", F.col("stored_as"))
    while True:
        sources = store.read(
            "sources", touching=pending.selectExpr(_SOURCE_HASH_SQL)
        ).drop("slot", "version")
        joined = workspace.store(pending.join(sources, "source"))
        resolved_dfs.append(joined.filter("merged_into IS NULL").drop("merged_into"))
        pending = joined.filter("merged_into IS NOT NULL").selectExpr(
            *stored_keys.columns, "merged_into AS source"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)


def _write_merges(merges: DataFrame, output: str) -> None:
    formatted_merges = merges.select(
        format_signal_key("source").alias("source_key"),
        format_signal_key("merged_into").alias("merged_into"),
    )
    write_table(formatted_merges, f"{output}/merges")


def _commit(
    store: Store,
    signals: DataFrame,
    sources: DataFrame,
    files: DataFrame,
    tolerances: Tolerances,
) -> None:
    sources = workspace.store(sources.selectExpr("*", _SOURCE_HASH_SQL))
    store.commit(
        {
            "signals": with_cell_key(signals, tolerances),
            "sources": sources,
            "added_files": files,
        }
    )
    store.compact_in_tiers()
