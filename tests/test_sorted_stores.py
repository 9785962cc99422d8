"""Tests that data skipping on key-clustered stores limits the rows a batch scans without missing matches."""

import numpy as np
import pytest

from starsieve.jobs.signal_counts import open_counts_store
from starsieve.operators.signals.counts import TOLERANCES
from starsieve.operators.signals.updates import get_candidate_cells, with_cell_key
from starsieve.settings import FILE_ROWS, MAX_LOOKUP_KEYS
from starsieve.sources import key_ranges
from starsieve.sources.key_ranges import KeyRanges
from starsieve.sources.store import Store, Table
from starsieve.streaming.plates import (
    read_paired_snapshot_cells,
    convergence_store,
    with_strip_key,
)
from starsieve.workspace import setting
from tests.support import count_scanned_rows

CLUSTERED_TABLES = {
    "state": Table("key long, value long", ["key"], cluster_by="key"),
    "log": Table("key long", cluster_by="key"),
}


def keys(spark, values):
    return spark.createDataFrame(
        [(int(value),) for value in values], "key long"
    ).coalesce(1)


def make_signals_df(spark, n: int):
    def uniform_expr(seed: int, upper_bound: int) -> str:
        return f"pmod(xxhash64(id, {seed}), {upper_bound * 1000}) / 1000"

    axes = (
        f"{uniform_expr(1, 360)} AS ascension",
        f"{uniform_expr(2, 180)} - 90 AS declination",
        f"{uniform_expr(3, 7000)} AS frequency",
    )
    return spark.range(n).selectExpr("id AS signal_id", *axes)


def test_signal_lookup_scan_stays_bounded_with_tenfold_history(spark, tmp_path):
    def measure_scan(n_stored: int) -> int:
        store = open_counts_store(spark, str(tmp_path / str(n_stored)))
        store.commit(
            {"counts": with_cell_key(make_signals_df(spark, n_stored), TOLERANCES)}
        )
        candidates = store.read(
            "counts",
            touching=get_candidate_cells(make_signals_df(spark, 80), TOLERANCES),
        )
        assert candidates.filter("signal_id < 80").count() == 80
        return count_scanned_rows(candidates)

    small_scan = measure_scan(60_000)
    large_scan = measure_scan(600_000)
    assert large_scan < 1.5 * small_scan < 20_000


def test_plate_strip_lookup_scan_stays_bounded_with_tenfold_history(spark, tmp_path):
    def make_cells_df(n_plates: int, n_rows: int):
        snapshot_exprs = (
            f"id % {n_plates} AS plate_id",
            f"id DIV {n_plates} % 2 AS snapshot_no",
        )
        position_exprs = (
            f"id DIV {2 * n_plates} % {n_rows} AS r",
            f"id DIV {2 * n_plates * n_rows} AS c",
        )
        return spark.range(8 * n_plates * n_rows).selectExpr(
            *snapshot_exprs, *position_exprs, "1D AS temperature"
        )

    def measure_scan(n_plates: int, n_rows: int) -> int:
        store = convergence_store(spark, str(tmp_path / str(n_plates)))
        empty_tables = {name: store.read(name) for name in store.tables}
        store.commit(
            empty_tables
            | {"known_cells": with_strip_key(make_cells_df(n_plates, n_rows))}
        )
        batch = (
            make_cells_df(200, 8)
            .filter("plate_id % 4 = 0 AND snapshot_no = 0")
            .replace(0, 2, "snapshot_no")
        )
        pairs = batch.selectExpr(
            "plate_id", "snapshot_no", "1L AS previous_no"
        ).distinct()
        paired_cells = read_paired_snapshot_cells(store, batch, pairs)
        assert paired_cells.filter("r < 8").count() == batch.count() == 50 * 8 * 4
        return count_scanned_rows(paired_cells)

    small_scan = measure_scan(200, 41)
    large_scan = measure_scan(400, 205)
    assert large_scan < 1.5 * small_scan < 20_000


@pytest.mark.parametrize("most_keys", ["1000", "40", "0"])
def test_key_ranges_cover_all_keys_at_any_lookup_limit(spark, monkeypatch, most_keys):
    monkeypatch.setattr(key_ranges, "MOST_GAPS", 30)
    lookup_keys = keys(
        spark,
        [-(2**63), 2**63 - 1, *np.random.default_rng(0).integers(-9000, 9000, 100)],
    )
    with setting(spark, MAX_LOOKUP_KEYS.key, most_keys):
        ranges = KeyRanges.of(lookup_keys)
    assert len(ranges.lows) <= max(int(most_keys), 1)
    assert (
        lookup_keys.filter(ranges.filter("key") & ranges.overlaps("key", "key")).count()
        == 102
    )
    assert keys(spark, [2**40]).filter(ranges.filter("key")).isEmpty() == (
        most_keys != "0"
    )


def test_sparse_keys_are_collected_at_most_twice(spark, monkeypatch):
    lookup_keys = spark.range(2000).selectExpr("xxhash64(id) AS key")
    take_sizes = []
    original_take = type(lookup_keys).take
    monkeypatch.setattr(
        type(lookup_keys),
        "take",
        lambda df, n: take_sizes.append(n) or original_take(df, n),
    )
    with setting(spark, MAX_LOOKUP_KEYS.key, "40"):
        assert len(KeyRanges.of(lookup_keys).lows) == 16
    assert [n for n in take_sizes if n > 1] == [41, 41]


@pytest.mark.parametrize("axes", ["x", "xy", "xyz"])
def test_zorder_keys_interleave_coordinate_bits(spark, axes):
    rows = np.random.default_rng(0).integers(-(2**40), 2**40, (50, len(axes))).tolist()
    n = len(axes)
    for *coords, cell in key_ranges.with_zorder_cells(
        spark.createDataFrame(rows, list(axes)), dict.fromkeys(axes, 1)
    ).collect():
        assert cell == sum(
            (coords[bit % n] >> bit // n & 1) << bit for bit in range(63 // n * n)
        )


def test_lookup_excludes_stale_rows_in_files_scanned_for_other_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MOST_GAPS", 0)
    store = Store(spark, str(tmp_path), CLUSTERED_TABLES)
    store.commit(
        dict.fromkeys(
            CLUSTERED_TABLES, keys(spark, range(9)).selectExpr("key", "0L AS value")
        )
    )
    with setting(spark, FILE_ROWS.key, "1"):
        store.commit(
            dict.fromkeys(
                CLUSTERED_TABLES, keys(spark, [4, 8]).selectExpr("key", "1L AS value")
            )
        )
    assert sorted(store.read("state", touching=keys(spark, [0, 8])).collect()) == [
        (0, 0, 0),
        (8, 1, 1),
    ]
    assert store.read("state", touching=keys(spark, [])).isEmpty()


def test_tiered_compaction_preserves_rows_without_rewriting_old_runs(spark, tmp_path):
    store = Store(spark, str(tmp_path), CLUSTERED_TABLES)
    for version in range(7):
        batch = keys(spark, [version, version + 1]).selectExpr(
            "key", f"{version}L AS value"
        )
        store.commit(dict.fromkeys(CLUSTERED_TABLES, batch))
        store.compact_in_tiers(2)
    assert sorted(store.read("state").collect()) == [
        (key, min(key, 6), min(key, 6)) for key in range(8)
    ]
    assert sorted(store.read("log").collect()) == sorted(
        (v + offset, v) for v in range(7) for offset in (0, 1)
    )
    runs = {file.split("commit=")[1][:16] for file in store.read("log").inputFiles()}
    assert runs == {"0000000003-merge", "0000000005-merge", "0000000006-delta"}
