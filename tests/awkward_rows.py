"""Edge-case rows for the input tables. All rows, including the corrupted text, are synthetic test data."""

from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starsieve.sources.tables import SCHEMAS

EDGE_CASE_BASE_ID = 7_000_000_000_000
CENTRE = np.array([10.0, 20, 30, 40, 50, 60])

BOX = CENTRE + [[*corner, 0, 0, 0] for corner in product((-3, 3), (-2, 2), (-1, 1))]
SHELL = CENTRE + np.vstack([5 * np.eye(6), -5 * np.eye(6), np.zeros(6)])
LINE = CENTRE + np.outer(range(-2, 3), [2, 3, 6, 0, 0, 0])

# (ascension, declination, t, frequency) rows covering a chain of matches, two detections at one site,
# a pair just outside the tolerance and a pair just inside it.
SAMPLE_DETECTIONS = [
    (10.0, 20.0, 0.0, 100.0),
    (10.125, 20.0, 5.0, 100.0),
    (10.25, 20.0, 10.0, 100.0),
    (50.0, 60.0, 1.0, 200.0),
    (50.0, 60.0, 4.0, 200.0),
    (0.0, 0.0, 2.0, 300.0),
    (0.2, 0.0, 3.0, 300.0),
    (0.1, 0.0, 6.0, 400.0),
    (0.3, 0.0, 8.0, 400.0),
]

VALID_NUMBERS = ["+.5", "1.", "-0", "1E-1", "0.1e+1", "1e-999"]
INVALID_NUMBERS = [
    "nan",
    "-inf",
    "Infinity",
    "7.5f",
    "1d",
    "0x1p3",
    "1e999",
    ".",
    "1e",
    "1_0",
    "\u22121",
    "\u0661",
]
INVALID_NUMBERS += [
    "1\u00a0",
    "1\x0c",
    "1\x00",
    "1\x85",
    "1\u2028",
    '"1"',
    "9" * 4000 + "x",
]


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``output_dir`` with the edge-case rows appended."""
    extra_rows = {
        "signal_lines": _lines(" \t", 4),
        "point_lines": _lines(", ", 6),
        "feature_lines": _lines(",", 3)
        + [(8, 1, "0,0,0"), (9, 1, ""), (9, 2, "0,0,1")],
        "target_lines": _lines("\t,", 4)
        + [(9, 1, "0,0,1,1"), (9, 2, " "), (10, 1, "1,1")],
        "radio_signals": _signals(),
        "space_points": _space_points(),
        "object_points": _object_points(),
        "center_sets": [("twins", cluster_no, [50.0] * 6) for cluster_no in (4, 2)],
        "orbit_samples": _samples(),
        "plate_cells": _plate_cells(),
        "embeddings": _embeddings(),
    }
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in extra_rows.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )


def _make_timestamp(i: int) -> datetime:
    return datetime(2025, 3, 1) + timedelta(hours=i * 37 % 720)


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::5] + rows[:1] * 40


def _invalid_vectors(width: int) -> list:
    return [None, [], [1.0] * (width - 1), [1.0] * (width + 1)] + [
        [1.0] * (width - 1) + [invalid_value]
        for invalid_value in (None, nan, inf, -inf)
    ]


def _lines(separator: str, width: int) -> list[tuple]:
    valid = separator.join(["1"] * width)
    texts = [
        "\ufeff" + valid,
        "",
        " \t ",
        "\u00a0",
        f"\t{valid} ",
        valid + separator + "x",
        valid[:-1],
        valid,
        valid,
    ]
    texts += [
        separator.join(["1"] * (width - 1) + [field])
        for field in VALID_NUMBERS + INVALID_NUMBERS
    ]
    nonconsecutive_lines = [
        (-3, line_no, valid) for line_no in (2, 3, 7, EDGE_CASE_BASE_ID)
    ]
    return (
        [(EDGE_CASE_BASE_ID, line_no, text) for line_no, text in enumerate(texts, 1)]
        + nonconsecutive_lines
        + [(5, 1, ""), (5, 2, "")]
    )


def _signals() -> list[tuple]:
    rng = np.random.default_rng(1)
    # A point cloud wider than the tolerance, centered on a corner shared by eight grid cells.
    cloud = np.round(
        rng.uniform(-1, 1, (150, 4)) * [0.2, 0.2, 200, 0.2] + [16, -8, 500, 800], 2
    )
    drifting = [(30.0, 30.0, 7.0 * i, 900 + 0.19 * i) for i in rng.permutation(60)]
    same_site = [
        (70.0, 7.0, t, 700.0)
        for t in (0.0, -0.0, 60.0, 120.5, 120.5, 130.0, None, nan, inf)
    ]
    extremes = [
        (x, 1.0, 1.0, y)
        for x in (0.0, -0.0, 5e-324, 1e18, 1e18 + 128, 1.7e308, -1.7e308)
        for y in (1.0, 1.1)
    ]
    incomplete = [
        (invalid_value, 1.0, 1.0, 1.0) for invalid_value in (None, nan, inf)
    ] + [(-5.0, -5.0, None, -5.0)] * 2
    values = [*SAMPLE_DETECTIONS, *cloud, *drifting, *same_site, *extremes, *incomplete]
    return _with_duplicates(
        [
            (EDGE_CASE_BASE_ID + i, *signal, _make_timestamp(i))
            for i, signal in enumerate(values)
        ]
    )


def _space_points() -> list[tuple]:
    boundary_points = [
        [90.0, 1, 1, 1, 1, 1],
        [1, 1, 90.0001, 1, 1, 1],
        [1, 1, 1, 150.0, 1, 1],
    ] + [[-5.0] * 6] * 3
    return _with_duplicates(
        [
            (EDGE_CASE_BASE_ID + i, point, _make_timestamp(i))
            for i, point in enumerate(boundary_points + _invalid_vectors(6))
        ]
    )


def _object_points() -> list[tuple]:
    offset_cloud = (
        np.random.default_rng(2).normal(size=(60, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 100_000
    )
    objects = {
        -1: BOX,
        -2: SHELL,
        -3: LINE * [[1], [1], [1.01], [1], [1]],
        -4: [CENTRE],
        -5: [CENTRE + 99_999.1] * 23,
        -6: [CENTRE, CENTRE + [1, -1, 0, 0, 0, 0]],
        -7: _invalid_vectors(6),
        EDGE_CASE_BASE_ID: [*offset_cloud, offset_cloud[0] + 100],
        None: [CENTRE],
    }
    points = [
        (object_id, point)
        for object_id, members in objects.items()
        for point in members
    ]
    return _with_duplicates(
        [
            (
                EDGE_CASE_BASE_ID + 5003 * i,
                *point,
                _make_timestamp(i) if i % 9 else None,
            )
            for i, point in enumerate(points)
        ]
    )


def _samples() -> list[tuple]:
    pairs = [([0.1, 0.2, t], [0.5] * 4) for t in (0.25, 0.25, -0.0, -0.1)]
    pairs += [(invalid, [0.0] * 4) for invalid in _invalid_vectors(3)] + [
        ([0.0] * 3, invalid) for invalid in _invalid_vectors(4)
    ]
    return _with_duplicates(
        [(EDGE_CASE_BASE_ID + 3 * i, *pair) for i, pair in enumerate(pairs)]
    )


def _plate_cells() -> list[tuple]:
    def temperature_at(r: int, c: int) -> float | None:
        return (
            None
            if 9 < r < 24 and 12 < c < 27 or (r * 7 + c * 3) % 31 == 0
            else 40 + r * c / 9 + (r == c) * 9
        )

    cells = [
        (EDGE_CASE_BASE_ID, 1, r, c, temperature_at(r, c))
        for r, c in product(range(-4, 32), repeat=2)
        if (r + 5 * c) % 67
    ]
    cells += [(-1, 3, r, c, nan) for r, c in product(range(3), repeat=2)]
    cells += [
        (-1, snapshot_no, r, c, 20.0 + (snapshot_no > 9) * 0.005)
        for snapshot_no in (1, 9, 12)
        for r, c in product(range(3), repeat=2)
    ]
    cells += [
        (-2, 1, 0, c, value)
        for c, value in enumerate([None, inf, 10.0, None, -inf, None, 30.0])
    ]
    cells += [
        (-3, 1, 0, 0, 5.0),
        (-3, 1, 1, 1, None),
        (-3, 2, EDGE_CASE_BASE_ID, 0, 6.0),
    ]
    return _with_duplicates(
        [(*cell, _make_timestamp(i)) for i, cell in enumerate(cells)]
    )


def _embeddings() -> list[tuple]:
    vector = list(np.linspace(-0.2, 0.3, 64))
    labelled = [
        (vector, None),
        (vector, 50),
        *[(vector, 51)] * 3,
        (vector, 52),
        (vector[::-1], 52),
    ]
    return [
        (EDGE_CASE_BASE_ID + i, *row)
        for i, row in enumerate(
            labelled + [(invalid, 53) for invalid in _invalid_vectors(64)]
        )
    ]
