"""Tests for signal operators on hand-checkable datasets, and for the error bounds of approximate counts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsieve.operators.signals import linking, periods
from starsieve.operators.signals.cliques import label_site_components
from starsieve.operators.signals.counts import (
    SITE_COLUMNS,
    densest_source,
    detection_times,
    neighbor_counts,
    source_detections,
    top_sources,
)
from starsieve.operators.signals.estimates import approx_densest_signal
from starsieve.operators.signals.linking import link_sources
from starsieve.plans.signals import (
    signal_densest_source_approx,
    signal_neighbor_counts_approx,
)
from starsieve.plans.signals_sql import ARCHIVE, match_condition
from starsieve.settings import TASK_ROWS
from starsieve.workspace import materialize, setting
from tests.awkward_rows import SAMPLE_DETECTIONS
from tests.brute_force import connected_components
from tests.support import fetch, physical_plan, count_scanned_rows


def make_signals_df(spark, detections):
    rows = [(i, *map(float, detection)) for i, detection in enumerate(detections, 1)]
    return spark.createDataFrame(
        rows, ["signal_id", "ascension", "declination", "t", "frequency"]
    )


def exact_neighbor_counts(sql, tolerance: float):
    self_join = f"signals a JOIN signals b ON {match_condition(f'{tolerance}::DOUBLE')}"
    counts = sql(
        f"WITH {ARCHIVE} SELECT a.signal_id, count(*) AS n FROM {self_join} GROUP BY 1"
    )
    return counts.set_index("signal_id").n.sort_index()


def test_neighbor_counts_and_time_spans(spark):
    counts = neighbor_counts(make_signals_df(spark, SAMPLE_DETECTIONS))
    actual = {row.ascension: (row.n_blips, row.time_span) for row in counts.collect()}
    expected_chain = {10.0: (2, 5), 10.125: (3, 10), 10.25: (2, 5)}
    assert actual == expected_chain | {
        50.0: (4, 3),
        0.0: (1, 0),
        0.2: (1, 0),
        0.1: (2, 2),
        0.3: (2, 2),
    }
    assert top_sources(counts).first().ascension == 50.0
    assert [
        row.ascension for row in top_sources(counts, 3, by="n_neighbors").collect()
    ] == [10.125, 0.1, 0.3]


def test_detection_times_count_each_colocated_signal_once(spark):
    signals = make_signals_df(spark, SAMPLE_DETECTIONS)
    times = detection_times(source_detections(signals, densest_source(signals)))
    assert sorted(times.select("t", "blips_at_t", "n_blips").collect()) == [
        (1.0, 2, 4),
        (4.0, 2, 4),
    ]


@pytest.mark.parametrize("tolerance", [0.25, 3.0])
def test_linking_tolerance_is_exclusive(spark, tolerance):
    steps = tolerance * np.array([-2, 1 - 2**-20, 1 - 2**-20, 1, 0.5, 1 - 2**-20, 1.5])
    linked = link_sources(
        make_signals_df(spark, [(x, x, 0, -x) for x in steps.cumsum()]),
        dict.fromkeys(SITE_COLUMNS, tolerance),
    )
    assert sorted(linked.collect()) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (5, 4, 3),
        (6, 4, 3),
        (7, 7, 1),
    ]


def compute_expected_components(
    sites: np.ndarray, tolerances: np.ndarray | float
) -> list[list[int]]:
    with np.errstate(over="ignore"):
        edges = np.argwhere((np.abs(sites[:, None] - sites) < tolerances).all(axis=2))
    return sorted(map(sorted, connected_components(range(len(sites)), edges.tolist())))


@pytest.mark.parametrize("n_axes", [1, 2, 3])
@pytest.mark.parametrize("spread", [0.3, 1, 8])
def test_site_components_match_brute_force(n_axes, spread):
    sites = np.random.default_rng(0).normal(0, spread, (200, n_axes)).round(2)
    sites[:5] = [[1e308], [1e308], [-1e308], [2.0**49], [-1e-300]]
    tolerances = np.array([0.2, 0.25, 0.13])[:n_axes]
    labels = label_site_components(sites, tolerances)
    assert sorted(
        np.flatnonzero(labels == label).tolist() for label in set(labels)
    ) == compute_expected_components(sites, tolerances)


def assert_links_across_tiles(spark) -> None:
    """Check linking on a synthetic cluster at a corner shared by eight tiles, with a trail through two more corners."""
    rng = np.random.default_rng(0)
    sites = rng.permutation(
        np.vstack(
            [
                rng.normal(0, 0.4, (150, 3)),
                np.arange(0, 27, 0.15).repeat(3).reshape(-1, 3),
            ]
        )
    )
    linked = link_sources(
        make_signals_df(spark, [(x, y, i, z) for i, (x, y, z) in enumerate(sites)]),
        carry=["t"],
    )
    expected = [
        (i + 1, component[0] + 1, len(component), i)
        for component in compute_expected_components(sites, 0.2)
        for i in component
    ]
    assert sorted(linked.collect()) == sorted(expected)


def test_linking_avoids_self_join_without_skew(spark, monkeypatch):
    monkeypatch.setattr(linking, "CellJoin", None)
    assert_links_across_tiles(spark)


def test_components_span_skewed_and_regular_tiles(spark, tight_limits):
    assert_links_across_tiles(spark)


def test_linked_signals_use_single_scan_with_filter_pushdown(spark):
    # Synthetic data: a component crossing a tile boundary, a pair within one tile, and an isolated signal.
    signals = make_signals_df(
        spark, [(x, 5, t, 5) for t, x in enumerate([-0.25, -0.1, 0.05, 5.0, 5.1, 9.0])]
    )
    signals = signals.withColumn("t", F.expr("IF(t IN (1, 4), NULL, t)"))
    linked = link_sources(signals, carry=["t"])
    expected = [
        (1, 1, 3, 0),
        (2, 1, 3, None),
        (3, 1, 3, 2),
        (4, 4, 2, 3),
        (5, 4, 2, None),
        (6, 6, 1, 5),
    ]
    assert physical_plan(linked).count("FileScan") == 1
    assert count_scanned_rows(linked) == 6
    assert sorted(linked.collect()) == expected

    untimed = link_sources(
        signals, carry=["t"], flags={"is_timed": F.isnotnull("t")}
    ).where("NOT is_timed")
    assert count_scanned_rows(untimed) == 2
    assert sorted(untimed.collect()) == [(2, 1, 3, None, False), (5, 4, 2, None, False)]


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        ([], []),
        ([(1, 5.0), (1, 5.0)], [(1, 1, 2), (1, 1, 2)]),
        ([(1, -0.05), (2, 0.05)], [(1, 1, 2), (2, 1, 2)]),
    ],
    ids=["no signals", "copies within a tile", "all on an edge"],
)
def test_linking_handles_missing_interior_or_boundary_components(
    spark, places, expected
):
    signals = spark.createDataFrame(places, "signal_id long, x double")
    assert sorted(link_sources(signals, {"x": 0.2}).collect()) == expected


def test_approx_counts_are_bounded_by_exact_counts_at_adjacent_tolerances(
    spark, tables, sql
):
    estimates = (
        fetch(signal_neighbor_counts_approx(spark, tables))
        .set_index("signal_id")
        .sort_index()
    )
    assert estimates.n_estimate.between(
        exact_neighbor_counts(sql, 0.15), exact_neighbor_counts(sql, 0.25)
    ).all()
    assert (estimates.groupby(list(SITE_COLUMNS)).n_estimate.nunique() == 1).all()


def test_approx_densest_signal_is_close_to_exact_maximum(spark, tables, sql):
    (actual,) = signal_densest_source_approx(spark, tables).collect()
    counts = exact_neighbor_counts(sql, 0.2)
    assert actual.n_signals == len(counts)
    assert actual.n_estimate == counts[actual.signal_id] >= 0.9 * counts.max()


def test_approx_densest_signal_ignores_duplicates(spark):
    signals = make_signals_df(spark, [(0.8, 0.8, 0, 0.8)] + [(40.8, 0.8, 0, 0.8)] * 5)
    duplicates = (
        signals.where("signal_id = 1")
        .selectExpr("*", "explode(sequence(1, 50)) AS copy")
        .drop("copy")
    )
    assert approx_densest_signal(signals.union(duplicates)).select(
        "signal_id", "n_neighbors"
    ).collect() == [(2, 5)]


def test_drifting_source_periods_are_exact_without_tolerance_join(spark, monkeypatch):
    monkeypatch.setattr(periods, "tolerance_join", None)
    rng, n = np.random.default_rng(0), 20_000
    sites = np.column_stack(
        [rng.normal(10, 0.03, n), rng.normal(3.2, 0.03, n), np.linspace(99, 100, n)]
    )
    times = np.round(np.arange(n) * 0.7 + rng.normal(0, 1, n), 1)
    signals = spark.createDataFrame(
        pd.DataFrame(sites, columns=SITE_COLUMNS).assign(t=times)
    )
    actual = fetch(periods.pulse_periods(signals)).sort_values("frequency").to_numpy()
    assert len(actual) == n
    for row in actual[::23]:
        gaps = np.diff(np.unique(times[(np.abs(sites - row[:3]) < 0.2).all(axis=1)]))
        assert row[3:].tolist() == [len(gaps) + 1, np.median(gaps), gaps.min()]


def make_edge_case_signals(spark, n_copies: int):
    """Build synthetic signals covering null and duplicate times, a site with only two times, and signed zeros."""
    rows = [
        (1.0, 0.0),
        (1.0, 2.0),
        (1.1, 2.0),
        (1.1, 6.0),
        (1.15, None),
        (9.0, 1.0),
        (9.0, 2.0),
        (9.0, None),
    ]
    rows += [(20.0, None), (0.0, 0.0), (-0.0, -0.0), (-0.0, 1.0), (0.0, 2.0)]
    return spark.createDataFrame(rows * n_copies, "x double, t double")


EXPECTED_EDGE_CASE_PERIODS = [
    (0.0, 3, 1.0, 1.0),
    (1.0, 3, 3.0, 2.0),
    (1.1, 3, 3.0, 2.0),
    (1.15, 3, 3.0, 2.0),
]


@pytest.mark.parametrize("n_copies", [0, 3, 50])
def test_duplicates_and_null_times_do_not_change_periods_or_join_strategy(
    spark, monkeypatch, n_copies
):
    monkeypatch.setattr(periods, "tolerance_join", None)
    with setting(spark, TASK_ROWS.key, "100"):
        actual = periods.pulse_periods(
            make_edge_case_signals(spark, n_copies), {"x": 0.2}
        )
    assert sorted(actual.collect()) == (EXPECTED_EDGE_CASE_PERIODS if n_copies else [])


def test_site_bounding_boxes_require_three_shuffles(spark, monkeypatch):
    signals = make_edge_case_signals(spark, 1)
    plans = []
    monkeypatch.setattr(
        periods,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            sorted(periods.pulse_periods(signals, {"x": 0.2}).collect())
            == EXPECTED_EDGE_CASE_PERIODS
        )
    first_join_step = next(step for step, plan in enumerate(plans, 1) if "Join" in plan)
    assert "".join(plans[:first_join_step]).count("Exchange") == 3
