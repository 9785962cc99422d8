"""End-to-end tests for the batch jobs and their outputs, run through the CLI. All input files are synthetic."""

import numpy as np
import pandas as pd
import pytest

from starsieve.cli import main
from starsieve.jobs.object_summaries import merge_object_points, open_summary_store
from starsieve.jobs.signal_counts import open_counts_store, merge_signal_counts
from starsieve.operators.shapes.pca import cluster_pca
from starsieve.operators.shapes.profile import cluster_moments
from starsieve.operators.signals.counts import TOLERANCES
from starsieve.operators.signals.updates import get_candidate_cells
from starsieve.plans import clusters, objects, plates, signals
from starsieve.plans.signals_sql import ARCHIVE
from starsieve.settings import FILE_ROWS
from starsieve.sources.models import load_centers
from starsieve.sources.outputs import read_cluster_summary, write_cluster_summary
from starsieve.sources.tables import (
    SCHEMAS,
    read_table,
    table_path,
    clean_object_points,
    clean_signals,
)
from starsieve.workspace import setting
from tests.awkward_rows import BOX, LINE, SAMPLE_DETECTIONS
from tests.support import assert_same_rows, make_points_df
from tests.test_shapes import SHAPES, generate_shape_points


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job, writing to ``tmp_path / "out"``, and returns a reader for its output tables."""

    def run_job(job: str, inputs: list, *options: str):
        main([job, *map(str, inputs), str(tmp_path / "out"), *options], spark)
        return lambda name: spark.read.parquet(str(tmp_path / "out" / name))

    return run_job


@pytest.fixture
def detection_file(tmp_path):
    np.savetxt(
        tmp_path / "sky.dat",
        SAMPLE_DETECTIONS,
        header="ascension declination t frequency",
    )
    return tmp_path / "sky.dat"


def write_archive(spark, directory, detections: list[tuple]):
    spark.createDataFrame(detections, SCHEMAS["radio_signals"]).coalesce(
        1
    ).write.parquet(str(directory / "archive"))
    return directory / "archive"


def test_pulsar_search_applies_tolerance_options(run, detection_file):
    read_output = run(
        "pulsar-search",
        [detection_file],
        "--position-tolerance",
        "0.3",
        "--frequency-tolerance",
        "0.01",
    )
    assert sorted(read_output("report").collect()) == [
        (t, 50, 60, 200, 4, 3, 2) for t in (1, 4)
    ]
    assert read_output("signals/quarantine").collect() == [
        (0, 1, "# ascension declination t frequency", "field_count")
    ]


def test_pulsar_timing_finds_period_despite_missed_pulses_and_observation_gap(
    spark, run, tmp_path, either_route
):
    pulse_numbers = np.delete(np.arange(60), [3, 4, 20])
    periodic_times = 2.0**30 + np.concatenate(
        [1.5 * pulse_numbers, 1000.25 + 1.5 * pulse_numbers, [0]]
    )
    sources = {
        10.0: periodic_times,
        20.0: [0, 1, 2.3, 3.1, 4.4, 5.2],
        30.0: [0, 1, 2, 3, 3],
    }
    rows = [
        (ascension, float(t)) for ascension, times in sources.items() for t in times
    ]
    detections = [
        (i, ascension + 0.3 * (i % 2), 0.0, t, 100.0, None)
        for i, (ascension, t) in enumerate(rows)
    ]
    read_output = run(
        "pulsar-timing",
        [write_archive(spark, tmp_path, detections)],
        "--position-tolerance",
        "0.4",
    )

    sources_df = read_output("sources").select(
        "source_id", "n_signals", "n_times", "n_sittings", "is_pulsar"
    )
    assert sorted(sources_df.collect()) == [
        (0, 115, 114, 2, True),
        (115, 6, 6, 1, False),
    ]
    assert read_output("pulsars").select("frequency", "period").collect() == [
        (100, pytest.approx(1.5, abs=1e-12))
    ]
    pulses = sorted(
        read_output("pulses")
        .where("source_id = 0")
        .select("sitting", "turn", "residual")
        .collect()
    )
    assert pulses == [
        (session, pulse_no, pytest.approx(0, abs=1e-10))
        for session in (1, 2)
        for pulse_no in pulse_numbers
    ]


def test_interference_is_detected_relative_to_neighboring_channels(
    spark, run, tmp_path
):
    patch_counts = {channel: 2 for channel in range(500, 601)} | {
        550: 20,
        560: 19,
        2000: 10,
        3000: 9,
        5e31: 1,
    }
    rows = [
        (float(patch), channel / 5 + 0.1)
        for channel, n in patch_counts.items()
        for patch in [*range(n), 0.5]
    ]
    detections = [
        (i, ascension, 0.0, None, frequency, None)
        for i, (ascension, frequency) in enumerate(rows)
    ]
    read_output = run(
        "interference-filter", [write_archive(spark, tmp_path, detections * 2)]
    )
    assert sorted(read_output("channels").collect()) == [
        (550, 21, 20, 2, True),
        (2000, 11, 10, 1, True),
    ]
    assert (read_output("interfering").count(), read_output("clean").count()) == (
        32,
        len(rows) - 32,
    )


def test_object_discovery_classifies_and_measures_six_synthetic_objects(run, tmp_path):
    rng = np.random.default_rng(1)
    point_clouds = [generate_shape_points(shape, 1200, rng)[1:] for shape in SHAPES]
    point_clouds = [points - points.mean(axis=0) for points in point_clouds]
    point_clouds = [
        points * 2 / points.std() + 70 * np.eye(6)[i] + 25
        for i, points in enumerate(point_clouds)
    ]
    np.savetxt(
        tmp_path / "cloud.csv", np.vstack([*point_clouds, [121] * 6]), delimiter=","
    )
    read_output = run(
        "object-discovery",
        [tmp_path / "cloud.csv"],
        "--limits",
        "120,120,120",
        "--seed",
        "5",
    )

    assert (
        read_output("cost_curve").count() == 14
        and read_output("cost_curve").where("is_elbow").first().k == 6
    )
    discovered = sorted(
        read_output("objects").collect(), key=lambda row: np.argmax(row.centroid)
    )
    assert [(row.shape, row.n_points) for row in discovered] == [
        (shape.replace(" ", "_"), 1199) for shape in SHAPES
    ]
    for row, points in zip(discovered, point_clouds):
        centered = points - points.mean(axis=0)
        _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
        extents = np.ptp(centered @ axes[:3].T, axis=0)
        radius = [np.linalg.norm(centered, axis=1).mean()]
        volume = 4 / 3 * np.pi * singular_values[:3].prod()
        sizes = {
            "line": extents[:1],
            "star": radius,
            "sphere": radius,
            "ellipsoid": [volume],
        }
        assert [row.size1, row.size2, row.size3] == pytest.approx(
            [*sizes.get(row.shape, extents), None, None][:3]
        )


def test_cluster_geometry_fits_before_removing_outliers(spark, run, tmp_path):
    np.savetxt(
        tmp_path / "cloud.csv", np.vstack([BOX, LINE - 500, BOX + 500]), delimiter=","
    )
    read_output = run("cluster-geometry", [tmp_path / "cloud.csv"], "-k", "3")
    assert load_centers(spark, str(tmp_path / "out/centers")).coordinates[
        :, 0
    ] == pytest.approx([-490, 10, 510])
    extents = (
        read_output("report")
        .where("i = 1")
        .orderBy("cluster_no")
        .select("n_points", "extent")
        .collect()
    )
    assert extents == [(5, pytest.approx(28)), (8, pytest.approx(6)), (0, None)]
    row_counts = {
        "labelled": 21,
        "projections": 13,
        "cost_curve": 14,
        "shapes": 2,
        "components": 12,
        "angles": 36,
    }
    row_counts |= {"axis_variances": 12, "distance_histogram": 60, "shape_names": 2}
    assert {name: read_output(name).count() for name in row_counts} == row_counts
    assert read_cluster_summary(spark, str(tmp_path / "out/summary")).count() == 2


def write_files(directory, files: dict[str, str]) -> None:
    for name, text in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_text(text)


def test_regression_requires_n_inputs_when_row_widths_differ(run, tmp_path):
    write_files(
        tmp_path,
        {"x/train_X.csv": "1,2\n" * 5 + "1,2,3\n" * 2, "y/train_Y.csv": "1\n" * 7},
    )
    with pytest.raises(ValueError, match="from 2 to 3 numbers"):
        run("orbit-regression", [tmp_path / "x", tmp_path / "y"])
    read_output = run(
        "orbit-regression",
        [tmp_path / "x", tmp_path / "y"],
        "--n-inputs",
        "3",
        "--epochs",
        "1",
    )
    assert sorted(row.row_pos for row in read_output("pairs/records").collect()) == [
        5,
        6,
    ]


def test_regression_quarantines_row_count_mismatches_and_invalid_pairs(run, tmp_path):
    write_files(
        tmp_path, {"x/1.csv": "1,2\n3,oops\n5,6\n\n7,8\n", "y/1.csv": "\n1\n2\n3\n4\n"}
    )
    write_files(tmp_path, {"x/2.csv": "1,2\n3,4\n", "y/2.csv": "1\n"})
    read_output = run(
        "orbit-regression",
        [tmp_path / "x", tmp_path / "y"],
        "--epochs",
        "2",
        "--batch-size",
        "1",
    )
    rejected = read_output("pairs/quarantine").select("file_id", "row_pos", "reason")
    assert sorted(rejected.collect()) == [
        (1, 1, "bad_features"),
        (2, 0, "row_count"),
        (2, 1, "row_count"),
    ]
    assert read_output("history").select("epoch", "n_train", "n_val").collect() == [
        (1, 2, 1),
        (2, 2, 1),
    ]


def test_gap_fill_stores_known_cells_unchanged(run, tables, sql):
    read_output = run(
        "plate-gap-fill", [table_path(tables, "plate_cells")], "--max-sweeps", "3"
    )
    known = sql(
        "SELECT DISTINCT plate_id, snapshot_no, r, c, temperature FROM plate_cells WHERE isfinite(temperature)"
    )
    assert_same_rows(
        read_output("grids").where("NOT is_missing").select(*known.columns),
        known,
        atol=0,
    )
    assert {row.sweep for row in read_output("changes").collect()} == {1, 2, 3}


def test_write_cluster_summary_overwrites_previous_output(spark, tmp_path):
    for groups in ({0: BOX, 1: LINE}, {1: BOX}):
        points = make_points_df(spark, groups).withColumnRenamed("label", "cluster_no")
        write_cluster_summary(cluster_pca(points, "cluster_no"), str(tmp_path))
        summary = read_cluster_summary(spark, str(tmp_path))
        sizes = dict(summary.select("cluster_no", "n_points").collect())
        assert sizes == {key: len(members) for key, members in groups.items()}
        assert len(summary.inputFiles()) == len(groups)


def test_merge_signal_counts_is_idempotent_and_skips_unrelated_files(
    spark, tables, tmp_path
):
    existing_df = clean_signals(read_table(spark, tables, "radio_signals"))
    store = open_counts_store(spark, str(tmp_path))
    with setting(spark, FILE_ROWS.key, "20"):
        merge_signal_counts(store, existing_df)
    merge_signal_counts(store, existing_df.where("received_at >= '2025-03-25'"))

    distant_df = existing_df.where(
        "ascension BETWEEN 16 AND 20 OR ascension BETWEEN 301 AND 305"
    )
    cells = [cell for (cell,) in get_candidate_cells(distant_df, TOLERANCES).collect()]
    cell_ranges = {
        file: pd.read_parquet(file).cell.agg(["min", "max"])
        for file in (tmp_path / "counts").rglob("*.parquet")
    }
    unrelated_files = [
        file
        for file, (low, high) in cell_ranges.items()
        if not any(low <= cell <= high for cell in cells)
    ]
    for file in unrelated_files:
        file.write_text("made-up damage, which any read of this file would trip over")
    merge_signal_counts(store, distant_df)
    assert (
        store.version == 0 and len(unrelated_files) >= 22 and not distant_df.isEmpty()
    )


def test_side_outputs_can_be_read_back(spark, tables, sql, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    fitted = sorted(
        clusters.kmeans_fit(spark, tables, output=str(tmp_path / "centers")).collect()
    )
    assert load_centers(spark, str(tmp_path / "centers")).coordinates.tolist() == [
        list(row[1:7]) for row in fitted
    ]

    isolated = signals.signal_isolated_noise(spark, tables, str(tmp_path / "noise"))
    all_signal_ids = isolated.union(read_output("noise/repeating")).select("signal_id")
    assert_same_rows(
        all_signal_ids, sql(f"WITH {ARCHIVE} SELECT signal_id FROM signals")
    )

    objects.object_svd(spark, tables, str(tmp_path / "factors"))
    singular_values = objects.object_explained_variance(spark, tables).select(
        "object_id", "component", "singular_value"
    )
    assert_same_rows(
        read_output("factors").select(*singular_values.columns),
        singular_values,
        atol=1e-6,
    )

    plates.plate_smoothing_history(
        spark, tables, max_sweeps=1, output=str(tmp_path / "smoothed")
    )
    smoothed_once = plates.plate_smooth(spark, tables).selectExpr(
        "plate_id", "snapshot_no", "r", "c", "smoothed AS temperature"
    )
    assert_same_rows(
        read_output("smoothed").select(*smoothed_once.columns), smoothed_once
    )


def test_merge_object_points_deduplicates_across_batches(spark, tables, tmp_path):
    points = clean_object_points(read_table(spark, tables, "object_points"))
    store = open_summary_store(spark, str(tmp_path))
    for batch in (points.where("point_id % 2 = 0"), points, points):
        merge_object_points(store, batch)
    assert store.version == 1
    assert_same_rows(
        store.read("summaries").drop("merge_action", "version"),
        cluster_moments(points, "object_id"),
    )
