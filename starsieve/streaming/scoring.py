"""Streaming predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsieve.functions.vectors import finite_vector_sql
from starsieve.operators.regression.network import Network
from starsieve.operators.regression.scoring import predict_regressor, with_errors
from starsieve.streaming.sink import start


def score_samples(
    samples: DataFrame, network: Network, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a prediction for each new ``row_id`` with valid features, plus its error if targets are known."""
    valid_df = samples.filter(
        finite_vector_sql("features", network.sizes[0])
    ).dropDuplicates(["row_id"])
    scored_df = with_errors(
        predict_regressor(valid_df, network), network.sizes[-1]
    ).select("row_id", "prediction", "mae")
    return start(
        scored_df,
        scored_df.writeStream.format("parquet").option("path", f"{output}/predictions"),
        output,
        every,
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read all predictions committed by :func:`score_samples` under ``output``."""
    return spark.read.schema(
        "row_id long, prediction array<double>, mae double"
    ).parquet(f"{output}/predictions")
