"""Cleaning operators: filling from peer rows, duplicate detection, recoding.

None of them relies on row order or on rows of one key fitting in one task:
donors and first records are found with partial aggregates, and duplicate
numbering splits large groups (see ``quarry.operators.numbering``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_null_safe
from quarry.operators.numbering import row_numbers


def peer_preview(df: DataFrame, key: str, row_id: str, col: str) -> DataFrame:
    """Pairs (a, b) of rows with equal ``key`` and different ``row_id`` where a
    lacks ``col``: what each peer would supply. NULL keys never match.

    This is an equi-join on the key with a residual ``!=`` condition; only rows
    missing the value are on the left, which is pushed below the join.
    """
    a = df.where(F.col(col).isNull()).select(
        F.col(key).alias("_a_key"), F.col(row_id).alias("a_id"), F.col(col).alias("a_val")
    )
    b = df.select(F.col(key).alias("_b_key"), F.col(row_id).alias("b_id"), F.col(col).alias("b_val"))
    return a.join(b, (F.col("_a_key") == F.col("_b_key")) & (F.col("a_id") != F.col("b_id"))).select(
        F.col("_a_key").alias(key), "a_id", "a_val", "b_id", "b_val"
    )


def fill_from_peers(df: DataFrame, key: str, row_id: str, col: str) -> DataFrame:
    """Fill NULL ``col`` from the peer (same ``key``) with the lowest ``row_id``
    that has a value; row count and non-NULL values are unchanged.

    One donor per key is chosen with ``min_by`` (a partial aggregate, so a key
    with very many rows is reduced before the shuffle). Only rows that need a
    value are joined to the donors; the others pass through without a shuffle.
    """
    donors = (
        df.where(F.col(col).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.col(col), F.col(row_id)).alias("_donor"))
    )
    have = df.where(F.col(col).isNotNull())
    need = df.where(F.col(col).isNull())
    filled = need.join(donors, key, "left").withColumn(col, F.col("_donor")).drop("_donor")
    return have.unionByName(filled.select(*df.columns))


def number_duplicates(df: DataFrame, keys: list[str], row_id: str, out: str = "row_num") -> DataFrame:
    """The rows whose ``keys`` (NULLs equal) occur more than once, numbered 1, 2, ... within
    each group by ascending ``row_id``. Rows without a copy drop out before the numbering."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")
    return row_numbers(join_null_safe(df, repeated, keys, "left_semi"), keys, row_id, out=out)


def first_of_groups(df: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Keep, per group of equal ``keys`` (NULLs equal), the row with the lowest
    ``row_id``. The winners are found with a partial ``min`` aggregate and kept
    with a semi-join on the (unique) row id, so no group is gathered in one task."""
    winners = df.groupBy(*keys).agg(F.min(row_id).alias(row_id)).select(row_id)
    return df.join(winners, row_id, "left_semi")


def drop_duplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Rows equal in every column except ``order_col`` collapse to one, which
    keeps the smallest ``order_col``. NULLs compare equal."""
    data_cols = [c for c in df.columns if c != order_col]
    kept = df.groupBy(*[F.col(f"`{c}`") for c in data_cols]).agg(F.min(order_col).alias(order_col))
    return kept.select(*df.columns)


__all__ = [
    "drop_duplicate_rows",
    "fill_from_peers",
    "first_of_groups",
    "join_null_safe",
    "number_duplicates",
    "peer_preview",
]
