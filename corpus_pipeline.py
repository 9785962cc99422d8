"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns, including any extra ones, and empty input
produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import warnings
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm.decontamination import drop_contaminated, find_contamination
from starsieve.llm.language_id import filter_by_relative_score, learn_profiles
from starsieve.llm.near_duplicates import drop_near_duplicates
from starsieve.llm.packing import assemble_sequences, pack_pieces
from starsieve.llm.queries import SEQUENCE_TOKENS, training_pieces
from starsieve.llm.secret_scan import frequent_words, mask_secrets
from starsieve.llm.tables import read_corpus_table
from starsieve.session import build_session
from starsieve.sources.filesystem import exists
from starsieve.workspace import scratch_folder, store, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn a profile per labelled language and drop texts that match none, including null and empty texts.

    A text matches if it scores at least 55% of the median for its language and length, which excludes noise,
    encoded data and other languages. Documents are filtered on their score, whether or not they have a label.
    If no profile can be learned, keep every text that contains a letter and emit a warning.
    """
    profiles = learn_profiles(docs)
    if not profiles.isEmpty():
        return filter_by_relative_score(docs, profiles)
    docs_with_letters = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not docs_with_letters.isEmpty():
        warnings.warn(
            "No document is labelled with a language, so none is dropped for its language.",
            stacklevel=2,
        )
    return docs_with_letters


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts linked by 80% five-word shingle overlap, keeping one row per group with the smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Rows with null or empty text or a null id are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and, if the ``n_chars`` column exists, recompute it for modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    masked_text = mask_secrets(F.col("text"), frequent_words(docs))
    n_chars = F.when(masked_text != F.col("text"), F.length(masked_text)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns(
        {"text": masked_text}
        | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 4,096-token sequence.

    A null or empty text yields only the end token. Duplicate rows are each packed; rows with a null id are skipped.
    """
    return pack_pieces(
        training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result under its stage name in ``output``.

    Stages already completed in the same ``output`` are skipped. Scratch tables are deleted after each stage.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _get_or_write_table(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline and assemble its chunks into the padded ``sequences`` table used for training."""
    chunks = run(spark, sf_dir, output)
    return _get_or_write_table(
        spark,
        f"{output}/sequences",
        partial(assemble_sequences, chunks, SEQUENCE_TOKENS),
    )


def _get_or_write_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed table at ``path``, or compute and write it.

    Partial writes are left in place, and retries use ``path-2``, ``path-3`` and so on.
    """
    for attempt in count(1):
        attempt_path = path if attempt == 1 else f"{path}-{attempt}"
        if exists(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)
        if not exists(spark, attempt_path):
            with temporary_scratch(spark):
                return store(compute(), attempt_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a folder for the result of each stage; a run that stopped resumes in it",
    )
    arguments = parser.parse_args()
    write_sequences(
        build_session("corpus-pipeline"), arguments.tables, arguments.output
    )
