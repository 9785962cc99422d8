"""Skew-resistant joins between a large table and a smaller one, using broadcasting or salting of hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starsieve.settings import BROADCAST_BYTES
from starsieve.workspace import materialize

# A salted join splits every group that holds more than 1 / SALT_BUCKETS of all rows. This
# also bounds the number of hot keys.
SALT_BUCKETS = 16384


class GroupSummary:
    """A materialized table with one row per group and an estimated size, for joining back to the groups' rows.

    A small summary is broadcast, which avoids shuffling the rows. A large one uses a shuffle join,
    and its ``size`` column, the row count of each group, determines which keys to salt.
    Set ``stored`` if the table is already stored, to skip materializing it again.
    """

    def __init__(self, table: DataFrame, size: str, stored: bool = False):
        self.table = table if stored else materialize(table)
        self.size = size
        n_bytes, self.n_rows = self.table.selectExpr(
            f"sum({_row_bytes_sql(table)})", f"sum({size})"
        ).first()
        self.is_small = (n_bytes or 0) <= BROADCAST_BYTES.of(table)

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        keys = list(keys)
        if self.is_small:
            return df.join(F.broadcast(self.table), keys, how)

        rows_per_salt = self.n_rows // SALT_BUCKETS + 1
        n_salts_sql = f"greatest(ceil({self.size} / {rows_per_salt}), 1)"
        hot_keys = self.table.filter(f"{self.size} > {rows_per_salt}").selectExpr(
            *keys, f"{n_salts_sql} AS _n_salts"
        )
        salted_df = (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn(
                "_salt",
                F.pmod(F.xxhash64(*df.columns), F.coalesce("_n_salts", F.lit(1))),
            )
            .drop("_n_salts")
        )
        salted_summary = self.table.selectExpr(
            "*", f"explode(sequence(0L, {n_salts_sql} - 1)) AS _salt"
        )
        return salted_df.join(salted_summary.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``summary`` to ``df`` through a single-use :class:`GroupSummary`."""
    return GroupSummary(summary, size).attach(df, keys, how)


def broadcast_if_small(df: DataFrame, stored: bool = False) -> DataFrame:
    """Materialize ``df`` unless already ``stored``, and add a broadcast hint if it is within the size threshold."""
    df = df if stored else materialize(df)
    return F.broadcast(df) if estimate_size_bytes(df) <= BROADCAST_BYTES.of(df) else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of ``df`` in bytes."""
    return df.selectExpr(f"sum({_row_bytes_sql(df)})").first()[0] or 0


def filter_to_range_of(
    df: DataFrame, reference_df: DataFrame, margins: Mapping[str, float]
) -> DataFrame:
    """Filter ``df`` to the min/max range of ``reference_df``, widened by a margin, on each column in ``margins``.

    The bounds are literals, so predicate pushdown lets a Parquet scan skip files and row groups outside them.
    """
    ranges = reference_df.select(
        *(F.array(F.min(name), F.max(name)) for name in margins)
    ).first()
    for (name, margin), (min_value, max_value) in zip(margins.items(), ranges):
        if min_value is None:
            return df.limit(0)
        df = df.filter(F.col(name).between(min_value - margin, max_value + margin))
    return df


def _row_bytes_sql(df: DataFrame) -> str:
    return " + ".join(
        ["16L", *(_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema)]
    )


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _bytes_sql("item", data_type.elementType)
        return f"16 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_bytes}), 0)"
    return "8"
