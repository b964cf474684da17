"""Top-k reports and per-group rankings.

Ties at a limit are broken by the key columns so results are deterministic. A
global top-k is ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition (``TakeOrderedAndProject``),
never a full sort. Per-group top-k uses ``rank()`` with a filter, which Spark
pre-limits before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_null_safe


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    The positions are assigned over the k rows left after the limit, so the
    window touches at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within(
    df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked ``<= k`` within each group, ``rank()`` semantics: tied rows share
    a rank, the next rank skips, and ties can return more than k rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_k_keys(df: DataFrame, key: str, measure: Column, k: int) -> DataFrame:
    """The ``k`` keys with the largest summed ``measure`` (NULL totals last, ties
    by key ascending) with their total as ``total`` and position as ``rank``."""
    totals = df.groupBy(key).agg(measure.alias("total"))
    return top_k(totals, [F.col("total").desc_nulls_last(), F.col(key).asc_nulls_first()], k)


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (a top-k result, so its size
    is bounded by k and it is broadcast)."""
    return df.join(F.broadcast(keys.select(key)), key, "left_semi")


def peak_period(
    df: DataFrame, key: str, period: str, total: str, out: str = "is_peak"
) -> DataFrame:
    """Flag, per key, the one period with the largest total, the earliest period
    on ties (NULL totals rank last)."""
    w = Window.partitionBy(key).orderBy(F.col(total).desc_nulls_last(), F.col(period).asc())
    return df.withColumn(out, F.row_number().over(w) == 1)


def top_k_with_others(
    counts: DataFrame, key: str, count: str, k: int, label: str = "Others"
) -> DataFrame:
    """The ``k`` largest groups plus one row labelled ``label`` summing the rest.

    Groups are ranked by ``count`` descending then key ascending (NULL first).
    The remainder row's count is NULL when no group remains.
    """
    order = [F.col(count).desc(), F.col(key).asc_nulls_first()]
    head = counts.orderBy(*order).limit(k)
    rest = join_null_safe(counts, head.select(key), [key], how="left_anti")
    others = rest.agg(F.sum(count).cast("bigint").alias(count)).select(
        F.lit(label).alias(key), F.col(count)
    )
    return head.select(key, count).unionByName(others)
