"""Exactly-once delivery of micro-batches into a store."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsieve.settings import STATE_PARTITIONS
from starsieve.sources.store import COMMITS_PER_TIER, Store
from starsieve.workspace import setting

# Compact the store after this many batches to bound the number of commits a reader must merge.
BATCHES_PER_COMPACTION = COMMITS_PER_TIER

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream_df: DataFrame, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes available data and stops.

    Late rows are always accepted, so state never expires. It is kept on disk in RocksDB with changelog
    checkpointing. The query copies these settings at startup; any already set on the session take precedence.
    """
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with (
        setting(
            spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER
        ),
        setting(
            spark,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
        setting(
            spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS.of(stream_df))
        ),
    ):
        return (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame], Mapping[str, DataFrame]],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit ``compute_changes(batch_df)`` to the store for each micro-batch, using the batch ID as the version.

    Commits are idempotent. Spark replays the last batch after a crash: if that version is already committed,
    the batch is skipped; otherwise ``compute_changes`` sees the same store state as the first attempt.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = store.version
        if batch_id < version:
            raise RuntimeError(
                f"The checkpoint under {store.path} is older than the tables beside it."
            )
        if batch_id == version:
            # Upstream stateful operators commit their state only once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        store.commit(compute_changes(batch_df), batch_id)
        store.compact_in_tiers(BATCHES_PER_COMPACTION)

    return start(
        stream_df,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        store.path,
        every,
    )
