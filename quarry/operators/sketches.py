"""Approximate and one-pass summaries for tables too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, key: str, item: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL ``item`` per ``key`` (HyperLogLog++,
    relative standard deviation ``rsd``; small counts are exact)."""
    return df.groupBy(key).agg(F.approx_count_distinct(item, rsd).alias("distinct_count"))


def approx_quantiles(
    df: DataFrame, col: str, probabilities: list[float], names: list[str], accuracy: int = 10000
) -> DataFrame:
    """One row of approximate quantiles (each a value of the column, with rank
    error about ``1/accuracy`` of the row count)."""
    q = F.percentile_approx(F.col(col), probabilities, accuracy)
    return df.where(F.col(col).isNotNull()).agg(q.alias("_q")).select(
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, key: str, measure: str, min_share: float) -> DataFrame:
    """Keys whose summed ``measure`` is at least ``min_share`` of the total (NULL
    measures count 0), with their share in percent.

    One pass over the rows: a partial sum per key is combined map-side, so the
    shuffle carries one row per key and task; the total is a scalar subquery over
    the per-key sums, not a second scan of the rows.
    """
    per_key = df.groupBy(key).agg(F.sum(F.coalesce(F.col(measure), F.lit(0))).alias("_sum"))
    total = per_key.select(F.sum("_sum")).scalar()
    share = F.try_divide(F.col("_sum").cast("double"), total.cast("double"))
    return per_key.where(share >= min_share).select(key, (share * 100.0).alias("est_share_pct"))
