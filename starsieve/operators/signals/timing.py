"""Pulsar timing: fit one period per source, allowing for missed pulses and pauses.

A single source may hold any fraction of all pulses, so they are ordered by a distributed sort, never in one task.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.operators.ordering import get_median_rows, with_gaps
from starsieve.operators.skew import GroupSummary, join_summary
from starsieve.settings import BLOCK_ROWS
from starsieve.workspace import materialize

MIN_DISTINCT_TIMES = 5

# The cycle count is unreliable after a gap longer than this many periods.
MAX_GAP_PERIODS = 100

# A source is classified as a pulsar if its RMS residual is below this fraction of its period.
MAX_RELATIVE_RESIDUAL = 0.01

_SOURCE = ["source_id"]
_SITTING = ["source_id", "sitting"]


class TimingFit(NamedTuple):
    """The result of a timing fit.

    ``sources`` has one fit per source. ``pulses`` has each time ``t`` with its observing session (``sitting``),
    cycle number (``turn``) and ``residual``.
    """

    sources: DataFrame
    pulses: DataFrame


def fit_pulse_timing(signals: DataFrame) -> TimingFit:
    """Regress the distinct times ``t`` on cycle number, for each ``source_id`` with enough distinct times.

    Each gap is rounded to a whole number of median gaps, and a long pause starts a new session. Least
    squares gives one slope, the ``period``, with one intercept per session. The result also includes each
    source's ``n_times``, ``n_sittings``, ``residual_rms`` and ``is_pulsar`` flag.
    """
    pulses = materialize(
        _add_cumulative_cycles(materialize(with_gaps(signals, _SOURCE, "t")))
    )
    # Measure from the start of each session to keep the sums small, regardless of the clock's epoch.
    session_starts = pulses.groupBy(*_SITTING).agg(
        *map(F.expr, ("min(t) AS t0", "min(turn) AS turn0", "count(*) AS n"))
    )
    pulses = join_summary(pulses, session_starts, _SITTING, "n").selectExpr(
        *_SITTING, "t", "turn - turn0 AS turn", "t - t0 AS elapsed"
    )
    session_stats = GroupSummary(
        pulses.groupBy(*_SITTING).agg(
            F.expr("count(*) AS n"),
            F.expr("avg(turn) AS mean_turn"),
            F.expr("avg(elapsed) AS mean_elapsed"),
            F.expr("regr_sxy(elapsed, turn) AS sxy"),
            F.expr("regr_sxx(elapsed, turn) AS sxx"),
        ),
        "n",
    )
    slopes = session_stats.table.groupBy(*_SOURCE).agg(
        F.expr("sum(n) AS n_times"),
        F.expr("count(*) AS n_sittings"),
        F.expr("try_divide(sum(sxy), sum(sxx)) AS period"),
    )
    fitted = join_summary(
        session_stats.attach(pulses, _SITTING), slopes, _SOURCE, "n_times"
    ).selectExpr(
        "*", "elapsed - mean_elapsed - period * (turn - mean_turn) AS residual"
    )
    sources = fitted.groupBy(*slopes.columns).agg(
        F.expr("sqrt(avg(residual * residual)) AS residual_rms")
    )
    return TimingFit(
        sources.selectExpr(
            "*",
            f"residual_rms < {double_sql(MAX_RELATIVE_RESIDUAL)} * period AS is_pulsar",
        ),
        fitted.select(*_SITTING, "turn", "t", "residual"),
    )


def _add_cumulative_cycles(gaps: DataFrame) -> DataFrame:
    """Compute running totals of cycles and pauses within bounded-size blocks, offset by the preceding blocks."""
    medians = (
        get_median_rows(gaps.filter("gap IS NOT NULL"), _SOURCE, "gap", "place")
        .groupBy(*_SOURCE, "n_values")
        .agg(F.min("gap").alias("median_gap"))
        .filter(f"n_values + 1 >= {MIN_DISTINCT_TIMES}")
    )
    increments = (
        join_summary(gaps, medians, _SOURCE, "n_values")
        .selectExpr("*", "coalesce(floor(gap / median_gap + 0.5D), 0) AS spanned")
        .selectExpr(
            *_SOURCE,
            "t",
            f"place DIV {BLOCK_ROWS.of(gaps)} AS block",
            f"IF(spanned > {MAX_GAP_PERIODS}, 0, spanned) AS turns",
            f"int(spanned > {MAX_GAP_PERIODS}) AS pauses",
        )
    )
    source_window = Window.partitionBy(*_SOURCE).orderBy("block")
    block_window = Window.partitionBy(*_SOURCE, "block").orderBy("t")
    block_offsets = increments.groupBy(*_SOURCE, "block").agg(
        *(
            (F.sum(F.sum(name)).over(source_window) - F.sum(name)).alias(
                f"{name}_before"
            )
            for name in ("turns", "pauses")
        )
    )
    return increments.join(block_offsets, [*_SOURCE, "block"]).select(
        *_SOURCE,
        "t",
        (F.col("pauses_before") + F.sum("pauses").over(block_window) + 1).alias(
            "sitting"
        ),
        (F.col("turns_before") + F.sum("turns").over(block_window)).alias("turn"),
    )
