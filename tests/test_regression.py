"""Tests for neural network computation, training and persistence."""

from itertools import count

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from starsieve.plans.files_sql import TRAINING_PAIRS
from starsieve.plans.regression_sql import TAIL_SPLIT
from starsieve.sources.models import read_networks
from starsieve.sources.tables import SCHEMAS, table_path


def make_nonlinear_samples(n: int) -> tuple[np.ndarray, np.ndarray]:
    features = np.random.default_rng(0).uniform(-1, 1, (n, 2))
    return features, np.column_stack(
        [np.sin(3 * features[:, 0]), features.prod(axis=1), np.abs(features[:, 1])]
    )


@pytest.fixture(scope="module")
def examples(sql) -> pd.DataFrame:
    return sql(
        f"SELECT DISTINCT ON (row_id) * FROM orbit_samples JOIN ({TAIL_SPLIT}) USING (row_id) ORDER BY row_id"
    )


def run_and_get_job_ids(spark, job_group: str, action) -> list[int]:
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


@pytest.mark.parametrize(
    ("unit", "complaint"),
    [
        ((2, 1, "linear", 0.0, [1.0, 1.0]), "with 1 weights"),
        ((1, 1, "relu", 0.0, [1.0]), "must come once"),
        ((2, 1, "tanh", 0.0, [1.0]), "activations"),
        ((2, 1, "linear", np.inf, [1.0]), "finite"),
    ],
)
def test_read_networks_rejects_invalid_layers(spark, tmp_path, unit, complaint):
    units = spark.createDataFrame(
        [("net", 1, 1, "relu", 0.0, [1.0]), ("net", *unit)], SCHEMAS["network_units"]
    )
    units.coalesce(1).write.parquet(table_path(str(tmp_path), "network_units"))
    with pytest.raises(ValueError, match=complaint):
        read_networks(spark, str(tmp_path))
