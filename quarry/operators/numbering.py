"""Global numbering of sorted values without an unpartitioned window.

Ranking every distinct value of a column (dictionary codes, mid-ranks for rank
correlation, exact order statistics, row numbers inside a huge group) is often
written as ``row_number().over(Window.orderBy(v))``, which sends the whole column
through one task. Here Spark's range partitioning spreads the rows in sorted order,
each partition is numbered in its own task, and the partitions are shifted by the
prefix sums of their sizes. The number of ranges is that of the session's shuffle
partitions, so it grows with the deployment and not with any limit set here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_null_safe
from quarry.session import cut_lineage, output_root


def in_sorted_ranges(df: DataFrame, keys: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_range``, which never falls as ``keys`` rise; equal keys share one.

    Range borders come from a sample, and another evaluation may draw other ones. Sizes
    and rows must see the same borders, so the rows are stored with their range.
    """
    columns = [F.col(f"`{k}`") for k in keys]
    spread = df.repartitionByRange(*([ranges] if ranges else []), *columns)
    return cut_lineage(spread.withColumn("_range", F.spark_partition_id()), output_root(df.sparkSession, "scratch"))


def number_values(
    df: DataFrame,
    value: str,
    groups: list[str] | None = None,
    weight: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` by ``value`` within each group.

    ``df`` must hold non-NULL values. Adds these columns:

    * ``_index``: 0-based position of the row in ascending ``value`` order within
      its group (ties broken arbitrarily, so pass distinct values for dense codes);
    * ``_before``: sum of ``weight`` (or row count) over rows placed before it;
    * ``_total``: sum of ``weight`` (or row count) over the whole group.

    The windows over range sizes see at most one row per range and group. ``ranges``
    sets the number of ranges; without it the session's settings decide.
    """
    groups = list(groups or [])
    weighted = df.withColumn("_w", F.col(f"`{weight}`") if weight else F.lit(1).cast("bigint"))
    ranged = in_sorted_ranges(weighted, [*groups, value], ranges)

    sizes = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_wsum"))
    whole = Window.partitionBy(*groups)
    prior = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_wsum").over(prior), F.lit(0)).alias("_off_w"),
        F.sum("_wsum").over(whole).alias("_total"),
    )
    placed = join_null_safe(ranged, offsets, [*groups, "_range"])

    within = Window.partitionBy(*groups, "_range").orderBy(F.col(f"`{value}`"))
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn(
        "_index", (F.col("_off_n") + F.row_number().over(within) - 1).cast("bigint")
    ).withColumn(
        "_before", F.col("_off_w") + F.coalesce(F.sum("_w").over(earlier), F.lit(0))
    ).drop("_w", "_range", "_off_n", "_off_w")


def dense_codes(
    values: DataFrame, value: str, groups: list[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """0-based dense codes for distinct values.

    ``values`` holds one row per distinct (groups..., value). Codes follow the
    ascending order of ``order_by`` (default: the value itself), which must be
    unique within a group. Returns groups, value and ``code``.
    """
    groups = list(groups or [])
    numbered = number_values(values, order_by or value, groups=groups)
    return numbered.select(*groups, value, F.col("_index").alias("code"))


def row_numbers(
    df: DataFrame, keys: list[str], order: str, out: str = "row_num", ranges: int | None = None
) -> DataFrame:
    """1-based row numbers inside each group of ``keys`` by a unique ``order``
    column, NULL keys grouping together.

    Equivalent to ``row_number().over(Window.partitionBy(keys).orderBy(order))``
    but a large group is spread over several ranges, so a hot group of copies does
    not serialise on one executor.
    """
    numbered = number_values(df, order, groups=keys, ranges=ranges)
    return numbered.withColumn(out, (F.col("_index") + 1).cast("int")).drop("_index", "_before", "_total")
