"""Data skipping for tables sorted by an integer key.

Rows are range-partitioned into files, and each file is written with small pages. Readers prune files by key
range and push down a predicate that lets Parquet skip row groups and pages using min/max statistics. The
amount of data read therefore scales with the number of lookup keys, not the size of the table.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql, z_order_sql
from starsieve.settings import FILE_ROWS, MAX_LOOKUP_KEYS

# A page is the smallest readable unit. Reading one loads its row group's entire page index, so row groups are
# kept small too. Dictionary encoding is disabled because it would also require loading the entire dictionary.
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 128,
    "parquet.block.size": 256 << 10,
    "parquet.enable.dictionary": False,
}

# Options for single-page reads. On a mounted directory, Spark's default buffer would fetch 64 kB per small index.
SMALL_READ_OPTIONS = {"io.file.buffer.size": 4096, "fs.file.impl.disable.cache": True}

# Maximum gaps between keys that a predicate excludes (widest first), so that its generated code still compiles.
MOST_GAPS = 255


class KeyRanges(NamedTuple):
    """Sorted, inclusive ranges that cover a set of keys, possibly with false positives."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyRanges":
        """Build ranges from a column of non-null keys, dropping low bits until few enough prefixes remain to collect."""
        max_keys, (key_col,) = MAX_LOOKUP_KEYS.of(keys), keys.columns
        for shift in _candidate_bit_shifts(keys, max_keys):
            prefixes = (
                keys.select(F.shiftright(key_col, shift)).distinct().take(max_keys + 1)
            )
            if len(prefixes) <= max_keys:
                lows = (
                    np.sort(np.array([prefix for (prefix,) in prefixes], np.int64))
                    << shift
                )
                return cls(lows, lows + ((1 << shift) - 1))
        return cls(np.array([-(2**63)]), np.array([2**63 - 1]))

    def overlaps(self, min_col: str, max_col: str) -> Column:
        """Return a predicate that is true where ``[min_col, max_col]`` overlaps any of these ranges."""

        @F.arrow_udf("boolean")
        def overlaps_any_range(low: pa.Array, high: pa.Array) -> pa.Array:
            return pa.array(
                self.highs.searchsorted(low.to_numpy())
                < self.lows.searchsorted(high.to_numpy(), "right")
            )

        return overlaps_any_range(min_col, max_col)

    def filter(self, key: str) -> Column:
        """Return a Parquet pushdown predicate, structured as a binary search, that is true for all covered keys."""
        if not len(self.lows):
            return F.lit(False)
        gap_widths = self.lows[1:].view(np.uint64) - self.highs[:-1].view(np.uint64)
        gaps = np.flatnonzero(gap_widths > 1)
        # With very many gaps, excluding only a few would save less than it costs in query planning.
        gaps = gaps[: len(gaps) * (len(gaps) <= 4 * MOST_GAPS)]

        def exclude_gaps_sql(gaps: np.ndarray) -> str:
            if not len(gaps):
                return "true"
            left_gaps, (gap,), right_gaps = np.split(
                gaps, [len(gaps) // 2, len(gaps) // 2 + 1]
            )
            below = f"{key} <= {self.highs[gap]}L"
            above = f"{key} >= {self.lows[gap + 1]}L"
            return f"({below} AND {exclude_gaps_sql(left_gaps)} OR {above} AND {exclude_gaps_sql(right_gaps)})"

        widest_gaps = np.sort(gaps[gap_widths[gaps].argsort()[-MOST_GAPS:]])
        return F.expr(
            f"{key} >= {self.lows[0]}L AND {key} <= {self.highs[-1]}L AND {exclude_gaps_sql(widest_gaps)}"
        )


def _candidate_bit_shifts(keys: DataFrame, max_keys: int) -> Iterator[int]:
    """Yield right shifts to try: 0 first, then those that a single-pass cardinality estimate does not rule out."""
    yield 0
    shifts = range(6, 63, 6)
    estimates = keys.select(
        *(
            F.approx_count_distinct(F.shiftright(*keys.columns, shift), 0.1)
            for shift in shifts
        )
    )
    yield from (
        shift
        for shift, n_keys in zip(shifts, estimates.first())
        if n_keys <= 1.5 * max_keys
    )


def write_sorted(df: DataFrame, path: str, key: str) -> None:
    """Write a new table sorted by ``key``. Rows with a hot key are spread across multiple files and tasks."""
    (
        df.repartitionByRange(key, F.xxhash64(*df.columns))
        .sortWithinPartitions(key)
        .write.options(**_PARQUET_WRITE_OPTIONS, maxRecordsPerFile=FILE_ROWS.of(df))
        .parquet(path)
    )


def get_file_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Return each ``file`` name with its ``lowest`` and ``highest`` key. ``df`` must be a direct file scan."""
    by_file = df.groupBy(F.col("_metadata.file_name").alias("file"))
    return by_file.agg(F.min(key).alias("lowest"), F.max(key).alias("highest"))


def with_zorder_cells(
    df: DataFrame,
    widths: Mapping[str, float],
    margins: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add the Z-order key of each row's grid cell as ``cell``, so that nearby cells have nearby keys.

    With ``margins``, each row is replicated to every cell within the margins. Keys of distant cells may collide.
    """
    index_cols = [f"_step_{axis}" for axis in widths]
    columns = df.columns
    for index_col, (axis, width) in zip(index_cols, widths.items()):
        if margins:
            bounds = (
                f"floor(({axis} {sign} {double_sql(margins[axis])}) / {double_sql(width)})"
                for sign in "-+"
            )
            df = df.selectExpr(
                "*", f"explode(sequence({', '.join(bounds)})) AS {index_col}"
            )
        else:
            df = df.selectExpr(
                "*", f"floor({axis} / {double_sql(width)}) AS {index_col}"
            )
    return df.selectExpr(
        *columns, f"{z_order_sql(index_cols, 63 // len(index_cols))} AS cell"
    )
