"""Model persistence. Centers, mixtures and networks are stored as Parquet tables."""

import io

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators.arrays import matrix_to_lists, create_model_df
from starsieve.operators.clustering.centers import Centers
from starsieve.operators.clustering.mixture import BACKGROUND_CLUSTER, Mixture
from starsieve.operators.regression.network import Network
from starsieve.operators.regression.training import Training
from starsieve.operators.skew import estimate_size_bytes
from starsieve.settings import MODEL_BYTES
from starsieve.sources.filesystem import list_names_descending, read_bytes, write_bytes
from starsieve.sources.store import Store, Table
from starsieve.sources.tables import read_table

_ACTIVATIONS = ("relu", "linear")
_CENTER_SCHEMA = "cluster_no long, center array<double>"
_NETWORK_TABLES = {
    "units": Table(
        "layer_no long, unit_no long, activation string, bias double, weights array<double>"
    )
}


def read_center_sets(spark: SparkSession, data_dir: str) -> dict[str, Centers]:
    """Read all center sets from the ``center_sets`` table, keyed by name."""
    centers_pdf = _collect_model(read_table(spark, data_dir, "center_sets"))
    return {
        name: _build_centers(rows) for name, rows in centers_pdf.groupby("center_set")
    }


def read_center_set(spark: SparkSession, data_dir: str, name: str) -> Centers:
    """Read one set from ``center_sets``. Other sets are not collected and do not count toward the size limit."""
    return _build_centers(
        _collect_model(
            read_table(spark, data_dir, "center_sets").where(
                F.col("center_set") == name
            )
        )
    )


def save_centers(spark: SparkSession, centers: Centers, path: str) -> None:
    centers.to_table(spark).coalesce(1).write.parquet(path)


def load_centers(
    spark: SparkSession, path: str, center_set: str | None = None
) -> Centers:
    """Load saved centers, optionally selecting one ``center_set`` from a table that holds several."""
    centers = spark.read.schema(f"{_CENTER_SCHEMA}, center_set string").parquet(path)
    return _build_centers(
        _collect_model(
            centers.where(F.col("center_set") == center_set) if center_set else centers
        )
    )


def save_mixture(spark: SparkSession, mixture: Mixture, path: str) -> None:
    """Write one row per component. The background has a ``log_density`` instead of a ``mean`` and ``covariance``."""
    is_background = mixture.part_numbers == BACKGROUND_CLUSTER
    components = {
        "cluster_no": mixture.part_numbers,
        "weight": mixture.weights,
        "mean": matrix_to_lists(
            np.insert(mixture.means, 0, 0, axis=0), null=is_background
        ),
        "covariance": matrix_to_lists(
            np.insert(mixture.covariances, 0, 0, axis=0), null=is_background
        ),
        "log_density": pa.array(
            np.full(len(is_background), mixture.log_background), mask=~is_background
        ),
    }
    create_model_df(spark, components).coalesce(1).write.parquet(path)


def load_mixture(spark: SparkSession, path: str) -> Mixture:
    """Load a saved mixture with no loss of precision."""
    components = _collect_model(spark.read.parquet(path)).sort_values("cluster_no")
    gaussians = components.iloc[1:]
    return Mixture(
        gaussians["cluster_no"].to_numpy(),
        components["weight"].to_numpy(),
        np.stack(gaussians["mean"]),
        np.stack([np.stack(rows) for rows in gaussians["covariance"]]),
        components["log_density"].iloc[0],
    )


def read_networks(spark: SparkSession, data_dir: str) -> dict[str, Network]:
    """Read all networks from the ``network_units`` table, keyed by name."""
    units_pdf = _collect_model(read_table(spark, data_dir, "network_units"))
    return {name: _build_network(units) for name, units in units_pdf.groupby("network")}


def read_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Read one network from ``network_units``. Others are not collected and do not count toward the size limit."""
    return _build_network(
        _collect_model(
            read_table(spark, data_dir, "network_units").where(F.col("network") == name)
        )
    )


def save_regressor(spark: SparkSession, network: Network, path: str) -> None:
    """Write one row per unit with its activation, bias and input weights, replacing any previously saved network."""
    layer_sizes = network.sizes[1:]
    units = {
        "layer_no": np.repeat(np.arange(1, len(layer_sizes) + 1), layer_sizes),
        "unit_no": np.concatenate([np.arange(1, size + 1) for size in layer_sizes]),
        "activation": np.repeat(network.activations, layer_sizes),
        "bias": np.concatenate([biases for _, biases in network.layers()]),
        "weights": pa.concat_arrays(
            [matrix_to_lists(weights.T) for weights, _ in network.layers()]
        ),
    }
    Store(spark, path, _NETWORK_TABLES).replace(
        {"units": create_model_df(spark, units).coalesce(1)}
    )


def load_regressor(spark: SparkSession, path: str) -> Network:
    """Load a saved network with no loss of precision, and validate that its layer shapes are compatible."""
    return _build_network(
        _collect_model(Store(spark, path, _NETWORK_TABLES).read("units"))
    )


def save_training_checkpoint(
    spark: SparkSession, checkpoint_dir: str, training: Training
) -> None:
    """Atomically write the training state to a new file in ``checkpoint_dir``."""
    buffer = io.BytesIO()
    np.savez(
        buffer,
        parameters=training.network.parameters,
        moments=training.moments,
        history=training.history,
    )
    write_bytes(
        spark, f"{checkpoint_dir}/epoch-{training.epochs:09d}.npz", buffer.getvalue()
    )


def load_training_checkpoint(
    spark: SparkSession, checkpoint_dir: str, start: Training
) -> Training:
    """Load the latest checkpoint of the run initialized with ``start``, or return ``start`` if there is none."""
    latest_file = next(list_names_descending(spark, checkpoint_dir), None)
    if latest_file is None:
        return start
    checkpoint = np.load(
        io.BytesIO(read_bytes(spark, f"{checkpoint_dir}/{latest_file}"))
    )
    if checkpoint["parameters"].shape != start.network.parameters.shape:
        raise ValueError(
            f"The progress in {checkpoint_dir} belongs to a network of another shape."
        )
    return Training(
        start.network._replace(parameters=checkpoint["parameters"]),
        checkpoint["moments"],
        checkpoint["history"],
    )


def _collect_model(model: DataFrame) -> pd.DataFrame:
    """Collect a stored model to the driver, after checking that its in-memory size is small enough to broadcast."""
    n_bytes = estimate_size_bytes(model)
    if n_bytes > MODEL_BYTES.of(model):
        raise ValueError(
            f"A model of {n_bytes} bytes is too large to broadcast; raise {MODEL_BYTES.key}."
        )
    return model.toArrow().to_pandas()


def _build_centers(centers_pdf: pd.DataFrame) -> Centers:
    centers_pdf = centers_pdf.sort_values("cluster_no")
    coordinates = np.stack(centers_pdf["center"])
    if not centers_pdf["cluster_no"].is_unique or not np.isfinite(coordinates).all():
        raise ValueError("Centres must be finite and have distinct numbers.")
    return Centers(centers_pdf["cluster_no"].to_numpy(np.int64), coordinates)


def _build_network(units_pdf: pd.DataFrame) -> Network:
    if units_pdf.empty:
        raise ValueError("The network has no units.")
    units_pdf = units_pdf.sort_values(["layer_no", "unit_no"])
    sizes = [len(units_pdf["weights"].iloc[0])]
    activations = []
    layer_params = []
    for layer_no, layer in units_pdf.groupby("layer_no"):
        activation = layer["activation"].iloc[0]
        if activation not in _ACTIVATIONS or (layer["activation"] != activation).any():
            raise ValueError(
                f"All units of layer {layer_no} must share one of the activations {_ACTIVATIONS}."
            )
        if (
            not layer["unit_no"].is_unique
            or (layer["weights"].map(len) != sizes[-1]).any()
        ):
            raise ValueError(
                f"Each unit of layer {layer_no} must come once, with {sizes[-1]} weights."
            )
        sizes.append(len(layer))
        activations.append(activation)
        layer_params.append(
            np.append(np.stack(layer["weights"], axis=1), layer["bias"])
        )
    network = Network(tuple(sizes), tuple(activations), np.concatenate(layer_params))
    if not np.isfinite(network.parameters).all():
        raise ValueError("All weights and biases must be finite.")
    return network
