"""Row numbering and ranking without shuffling a whole table into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.numeric import floor_div_sql
from starsieve.operators.skew import join_summary
from starsieve.settings import BLOCK_ROWS
from starsieve.workspace import materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33

# Aggregates that can be carried across blocks of rows, mapped to the SQL operator that merges them.
_RUNNING_TOTAL_OPERATORS = {"sum": "+", "bit_xor": "^"}


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based row index sorted by ``order_by``. Return the DataFrame and its row count.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected
    to the driver, to compute each partition's starting offset.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_serial, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_index = F.expr(
        f"{partition_offset} + (_serial & {(1 << _ROW_OFFSET_BITS) - 1}L)"
    )
    return sorted_df.withColumn(index_col, row_index).drop("_serial"), offsets[-1]


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's one-based rank within its group, sorted by ``order_by`` with nulls first, and the group size.

    Unlike a window function, this distributes a large group across tasks. Keys must not be null.
    """
    indexed_df, _ = with_row_index(df, [*keys, *order_by], rank_col)
    group_stats = indexed_df.groupBy(*keys).agg(
        F.count("*").alias(size_col), F.min(rank_col).alias("_first")
    )
    return join_summary(indexed_df, group_stats, keys, size_col).selectExpr(
        *df.columns, f"{rank_col} - _first + 1 AS {rank_col}", size_col
    )


def with_running_totals(
    df: DataFrame, key: str, index_expr: str, aggs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add running totals per group. ``aggs`` maps each output name to ``sum`` or ``bit_xor`` and a non-null column.

    ``index_expr`` is a SQL expression that numbers a group's rows consecutively. Windows cover bounded blocks of
    rows, and each block is combined with the totals of the preceding blocks. ``df`` is read twice.
    """
    blocked_df = df.selectExpr(
        "*", f"{floor_div_sql(index_expr, BLOCK_ROWS.of(df))} AS _run"
    )
    preceding_window = f"OVER (PARTITION BY {key} ORDER BY _run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_aggs = (
        F.expr(f"{agg_func}({column}) AS {name}")
        for name, (agg_func, column) in aggs.items()
    )
    preceding_aggs = (
        f"{agg_func}({name}) {preceding_window} AS _{name}"
        for name, (agg_func, _) in aggs.items()
    )
    preceding_totals = (
        blocked_df.groupBy(key, "_run")
        .agg(F.expr("count(*) AS _n"), *block_aggs)
        .selectExpr(key, "_run", "_n", *preceding_aggs)
        .dropna()
    )
    running_window = f"OVER (PARTITION BY {key}, _run ORDER BY {index_expr} ROWS UNBOUNDED PRECEDING)"
    running_exprs = (
        f"{agg_func}({column}) {running_window} {_RUNNING_TOTAL_OPERATORS[agg_func]} coalesce(_{name}, 0) AS {name}"
        for name, (agg_func, column) in aggs.items()
    )
    return join_summary(
        blocked_df, preceding_totals, [key, "_run"], "_n", "left"
    ).selectExpr(*df.columns, *running_exprs)


def with_gaps(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their global sort index (``place``) and ``gap`` to the previous one."""
    indexed_df, _ = with_row_index(
        materialize(df.select(*keys, value_col).distinct()), [*keys, value_col], "place"
    )
    lagged_df = indexed_df.selectExpr(
        *keys, "place + 1 AS place", f"{value_col} AS _before"
    )
    return indexed_df.join(lagged_df, [*keys, "place"], "left").selectExpr(
        *keys, value_col, "place", f"{value_col} - _before AS gap"
    )


def get_median_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Return each group's one or two median rows by ``value_col``, with the group's ``n_values`` and ``lowest``.

    ``tiebreak_col`` is a unique column that lets the sort distribute equal values across partitions.
    """
    ranked_df, _ = with_row_index(df, [*keys, value_col, tiebreak_col], "_rank")
    group_stats = ranked_df.groupBy(*keys).agg(
        F.expr("count(*) AS n_values"),
        F.expr(f"min({value_col}) AS lowest"),
        F.expr("min(_rank) + max(_rank) AS _ends"),
    )
    return (
        join_summary(ranked_df, group_stats, keys, "n_values")
        .filter("abs(2 * _rank - _ends) <= 1")
        .drop("_rank", "_ends")
    )


def get_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a one-based ``rank_no``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )
