"""Detect radio interference: frequency channels active across the sky, unlike a source, which has one position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import round_down_sql
from starsieve.operators.skew import join_summary
from starsieve.workspace import materialize

CHANNELS_PER_MHZ = 5

_CHANNEL_SQL = f"{round_down_sql(f'({CHANNELS_PER_MHZ}D * frequency)', 1)} AS channel"


def channel_spread(
    signals: DataFrame, window_radius: int = 50, factor: int = 10
) -> DataFrame:
    """Return one row per active ``channel``, with ``n_signals`` and ``n_patches``, the square degrees they occupy.

    ``usual_patches`` is the rolling median of ``n_patches`` over ``window_radius`` channels on each side, counting
    empty channels as 0, with a minimum of 1. ``is_interference`` is true at ``factor`` times that baseline or more.
    Channels are whole numbers stored as doubles, so that extreme frequencies still get their own channel.
    """
    patch_exprs = (
        f"{round_down_sql(axis, 1)} AS {axis}" for axis in ("ascension", "declination")
    )
    channels = materialize(
        signals.groupBy(*map(F.expr, (_CHANNEL_SQL, *patch_exprs)))
        .count()
        .groupBy("channel")
        .agg(F.sum("count").alias("n_signals"), F.count("*").alias("n_patches"))
    )
    baseline = (
        channels.selectExpr(
            "*", f"explode(sequence({-window_radius}, {window_radius})) AS step"
        )
        .filter("step = 0 OR channel + step - channel = step")
        .groupBy(F.expr("channel + step AS channel"))
        .agg(
            F.expr(
                f"coalesce(get(sort_array(collect_list(n_patches), false), {window_radius}), 1) AS usual_patches"
            )
        )
    )
    return channels.join(baseline, "channel").selectExpr(
        "*", f"n_patches >= {factor} * usual_patches AS is_interference"
    )


def flag_interference(signals: DataFrame, channels: DataFrame) -> DataFrame:
    """Join each signal to the :func:`channel_spread` statistics for its channel."""
    signals_with_channel = signals.selectExpr("*", _CHANNEL_SQL)
    return join_summary(signals_with_channel, channels, ["channel"], "n_signals").drop(
        "channel", "n_signals"
    )
