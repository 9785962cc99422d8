"""Tests for streaming jobs with cross-batch duplicates, late data, and failures."""

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from starsieve.operators.clustering.centers import Centers
from starsieve.plans import streams
from starsieve.settings import FILE_ROWS
from starsieve.sources.tables import SCHEMAS
from starsieve.streaming.plates import convergence_store, track_settling
from starsieve.streaming.points import center_store, update_centers_daily
from starsieve.streaming.replay import replay_batches
from starsieve.workspace import setting

STATEFUL_STREAMS = [
    streams.stream_cluster_labeling,
    streams.stream_kmeans_update,
    streams.stream_object_daily_moments,
    streams.stream_regressor_scoring,
    streams.stream_plate_latest,
]
STATELESS_STREAMS = [
    streams.stream_signal_file_load,
    streams.stream_densest_source,
    streams.stream_repeat_alerts,
    streams.stream_plate_settling,
]


def test_batch_skips_files_of_other_plates_and_old_snapshots(spark, tmp_path):
    def make_cells_df(*snapshot_keys: tuple[int, int]):
        return spark.createDataFrame(
            [(*key, 0, 0, float(key[1]), None) for key in snapshot_keys],
            SCHEMAS["plate_cells"],
        )

    def generate_batches():
        yield make_cells_df((1, 0), (1, 20), (2, 20), (3, 20))
        for file in (tmp_path / "known_cells").rglob("*.parquet"):
            if tuple(pd.read_parquet(file).iloc[0, :2]) in ((1, 0), (2, 20)):
                file.write_text(
                    "made-up damage, which any read of this file would trip over"
                )
        yield make_cells_df((1, 22), (3, 25))

    with setting(spark, FILE_ROWS.key, "1"):
        replay_batches(
            generate_batches(), lambda stream: track_settling(stream, str(tmp_path))
        )
    actual = (
        convergence_store(spark, str(tmp_path))
        .read("plates")
        .select("plate_id", "last_change")
    )
    assert sorted(actual.collect()) == [(1, 2), (2, None), (3, 5)]


def test_late_snapshot_corrects_plate_convergence(spark, tmp_path):
    published = []

    def generate_batches():
        for readings in ([(1, 20.0), (5, 20.005)], [(3, 25.0)]):
            yield spark.createDataFrame(
                [
                    (7, snapshot_no, 0, 0, value, None)
                    for snapshot_no, value in readings
                ],
                SCHEMAS["plate_cells"],
            )
            published.extend(
                convergence_store(spark, str(tmp_path))
                .read("plates")
                .drop("version")
                .collect()
            )

    replay_batches(
        generate_batches(), lambda stream: track_settling(stream, str(tmp_path))
    )
    assert published == [
        (7, 2, 5, pytest.approx(0.005)),
        (7, 3, None, pytest.approx(4.995)),
    ]


def test_date_can_span_batches_but_out_of_order_date_fails(spark, tmp_path):
    def make_batch_df(*rows: tuple[int, float, int]):
        return spark.createDataFrame(
            rows, "point_id long, x double, day int"
        ).selectExpr(
            "point_id",
            "array_repeat(x, 6) AS features",
            "make_timestamp_ntz(2025, 3, day, 0, 0, 0) AS received_at",
        )

    # The point at 6 is assigned to the center at 10, even though the center at 0 moved to 4 earlier that day.
    batches = [
        make_batch_df((1, 4.0, 1)),
        make_batch_df((1, 4.0, 1), (2, 6.0, 1), (3, 2.0, 1), (4, 5.0, 2)),
        make_batch_df((5, 0.0, 1)),
    ]
    initial_centers = Centers.numbered([[0] * 6, [10] * 6])
    with pytest.raises(StreamingQueryException, match="arrived after"):
        replay_batches(
            batches,
            lambda stream: update_centers_daily(stream, initial_centers, str(tmp_path)),
        )
    centers = center_store(spark, str(tmp_path)).read("centers")
    actual = centers.selectExpr(
        "day(received_on)", "cluster_no", "n_points", "center[0]"
    ).collect()
    assert sorted(actual) == [
        (1, 0, 2, 3.0),
        (1, 1, 1, 6.0),
        (2, 0, 2, 3.0),
        (2, 1, 2, 5.5),
    ]
