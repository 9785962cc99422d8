"""Replay a stored table through a streaming job, for backfills and test runs."""

from collections.abc import Callable, Iterable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsieve.workspace import scratch_folder

NUM_REPLAY_BATCHES = 3


def replay_batches(
    batches: Iterable[DataFrame], job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Append each batch to an input directory and run ``job`` on a file stream over that directory.

    The job stops after each batch and restarts from its checkpoint for the next one, as it would
    under a scheduler.
    """
    input_dir = None
    for batch_df in batches:
        input_dir = input_dir or scratch_folder(batch_df.sparkSession, "inbox")
        batch_df.write.mode("append").parquet(input_dir)
        job(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(input_dir)
        ).awaitTermination()


def split_by_hash(
    df: DataFrame, *keys: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into batches by a hash of the keys, so that most rows arrive out of order."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_batches))
    return [df.filter(bucket == i) for i in range(num_batches)]


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges of ``time_col``, which must not contain nulls."""
    min_date, max_date = df.agg(
        F.min(F.to_date(time_col)), F.max(F.to_date(time_col))
    ).first()
    if min_date is None:
        return [df]
    interval = timedelta((max_date - min_date).days // num_batches + 1)
    bounds = [
        F.lit(min_date + i * interval).cast(df.schema[time_col].dataType)
        for i in range(num_batches + 1)
    ]
    return [
        df.filter((F.col(time_col) >= start) & (F.col(time_col) < end))
        for start, end in pairwise(bounds)
    ]
