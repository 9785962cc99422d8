"""Tests comparing incremental source catalog updates with a full recompute. The inline data is synthetic."""

import numpy as np
import pandas as pd
import pytest
from starsieve.jobs.source_catalog import build_catalog, update_catalog
from starsieve.operators.signals import linking
from starsieve.plans.files_sql import PARSED_SIGNAL_LINES
from starsieve.plans.signals import source_catalog_update_job
from starsieve.plans.signals_sql import ARCHIVE
from starsieve.sources.tables import SCHEMAS
from starsieve.workspace import store
from tests.brute_force import connected_components
from tests.support import assert_same_rows


@np.errstate(over="ignore")
def sources_of(signals: pd.DataFrame) -> list[list[int]]:
    sites = signals[["ascension", "declination", "frequency"]].to_numpy()
    matches = (
        np.flatnonzero((np.abs(sites[:i] - site) < 0.2).all(axis=1))
        for i, site in enumerate(sites)
    )
    edges = ((i, j) for i, neighbors in enumerate(matches) for j in neighbors)
    return connected_components(range(len(sites)), edges)


def test_incremental_catalog_update_matches_full_recompute(
    spark, tables, sql, tmp_path
):
    archive = sql(
        f"WITH {ARCHIVE} SELECT signal_id::VARCHAR AS name, * FROM signals ORDER BY signal_id"
    )
    lines_query = (
        f"SELECT file_id || ':' || line_no AS name, * FROM ({PARSED_SIGNAL_LINES})"
    )
    new_signals = sql(f"{lines_query} WHERE status = 'ok' ORDER BY file_id, line_no")
    signals = pd.concat([archive, new_signals], ignore_index=True)
    archive_roots = {source[0] for source in sources_of(archive)}
    expected_rows, expected_merges = [], []
    for source in sources_of(signals):
        key, previous_roots = signals.name[source[0]], sorted(
            archive_roots.intersection(source)
        )
        n_new = sum(member >= len(archive) for member in source)
        status = (
            "new"
            if not previous_roots
            else (
                "merged"
                if len(previous_roots) > 1
                else "grown" if n_new else "unchanged"
            )
        )
        times = signals.t[source]
        expected_rows.append(
            (
                key,
                len(source) - n_new,
                n_new,
                len(previous_roots),
                status,
                times.max() - times.min(),
            )
        )
        expected_merges += [
            (signals.name[merged_root], key) for merged_root in previous_roots[1:]
        ]

    result = source_catalog_update_job(spark, tables, str(tmp_path))
    assert_same_rows(result, pd.DataFrame(expected_rows, columns=result.columns))
    assert sorted(
        spark.read.parquet(str(tmp_path / "update/merges")).collect()
    ) == sorted(expected_merges)


def test_catalog_update_links_signals_without_materializing_input(
    spark, tmp_path, monkeypatch
):
    detections = [
        (1, -0.15, 1.0),
        (1, -0.15, 1.0),
        (2, 0.15, None),
        (3, None, 2.0),
        (4, 9.0, float("inf")),
    ]
    archive = [(signal_id, x, 5.0, t, 100.0, None) for signal_id, x, t in detections]
    spark.createDataFrame(archive, SCHEMAS["radio_signals"]).coalesce(1).write.parquet(
        str(tmp_path / "archive")
    )
    build_catalog(spark, str(tmp_path / "archive"), str(tmp_path / "catalog"))
    (tmp_path / "7.dat").write_text("0 5 4 100\n0 5 4 100\n\nbad\n")

    written_columns = []
    monkeypatch.setattr(
        linking,
        "store",
        lambda df, *args: written_columns.append(df.columns) or store(df, *args),
    )
    updated = update_catalog(
        spark, str(tmp_path / "catalog"), str(tmp_path / "7.dat"), str(tmp_path / "out")
    )
    assert sorted(updated.collect()) == [
        ("1", 2, 2, 2, "merged", 3),
        ("4", 1, 0, 1, "unchanged", None),
    ]
    assert written_columns and all(
        "source_id" in columns for columns in written_columns
    )
