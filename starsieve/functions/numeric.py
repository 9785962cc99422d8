"""Scalar expression helpers.

Large arithmetic expressions in this package are built as SQL strings. They produce the same plan
as the Column API but need one JVM call rather than one per operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Return a SQL literal that round-trips the finite double ``value`` exactly."""
    return f"({float(value)!r}D)"


def finite_sql(*values: str) -> str:
    """Return a SQL predicate that no value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return " AND ".join(f"abs({value}) < double('inf')" for value in values)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column name."""
    return F.expr(f"IF({finite_sql(col_name)}, {col_name}, NULL) AS {col_name}")


def null_to_nan_sql(value: str) -> str:
    """Return SQL that replaces a null double with NaN, so generated code can skip null checks."""
    return f"coalesce({value}, double('nan'))"


def floor_div_sql(value: str, divisor: int) -> str:
    """Return SQL for integer floor division, exact over the full range of longs."""
    return f"((({value}) - pmod({value}, {divisor})) DIV {divisor})"


def round_down_sql(value: str, step: float) -> str:
    """Return SQL that rounds a double down to a multiple of ``step``, exactly if ``step`` is a power of two.

    Very large doubles pass through: they are already multiples and would overflow the long that ``floor`` returns.
    """
    rounded = f"floor({value} / {double_sql(step)}) * {double_sql(step)}"
    return f"IF(abs({value}) < {double_sql(step * 2**52)}, {rounded}, {value})"


def z_order_sql(coords: Sequence[str], bits: int) -> str:
    """Return SQL that interleaves the low ``bits`` of long coordinates into a Z-order (Morton) index.

    A lookup table spreads seven bits at a time, which keeps the generated code short.
    """
    n_axes = len(coords)

    def spread_bits(coord: str, offset: int) -> str:
        width = min(7, bits - offset)
        lookup = (
            sum((value >> bit & 1) << bit * n_axes for bit in range(width))
            for value in range(1 << width)
        )
        return f"array({', '.join(f'{entry}L' for entry in lookup)})[int(shiftright({coord}, {offset}) & {2**width - 1})]"

    return " | ".join(
        f"shiftleft({spread_bits(coord, offset)}, {offset * n_axes + i})"
        for i, coord in enumerate(coords)
        for offset in range(0, bits, 7)
    )


def bin_sql(value: str, low: str, high: str, bins: int) -> str:
    """Return SQL for a value's zero-based equal-width bin index. The last bin includes its upper edge."""
    return f"int(greatest(least(floor(({value} - {low}) / ({high} - {low}) * {bins}), {bins - 1}), 0))"
