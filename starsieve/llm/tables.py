"""Corpus table readers and Spark helpers shared by the operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, directory: str, table_name: str
) -> DataFrame:
    """Read a table without enforcing a schema, so that filters can pass all of its columns through."""
    return spark.read.parquet(table_path(directory, table_name))


def select_texts_with_ids(
    df: DataFrame,
    id_column: str,
    text_column: str,
    id_alias: str = "doc_id",
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Select the id as ``id_alias``, ``text`` and any ``extras``. Drop rows with a null id and replace null text with ""."""
    return df.select(
        F.col(id_column).cast("long").alias(id_alias),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        *extras,
    ).filter(F.col(id_alias).isNotNull())


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to a repartition stops Spark from coalescing partitions that are small but compute-heavy.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
