"""Column profiles and distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import is_missing

_FLOATING = (T.DoubleType, T.FloatType)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_profile(
    df: DataFrame, exclude: tuple[str, ...] = (), nan_is_missing: bool = True
) -> DataFrame:
    """One row per column: position (1-based, after ``exclude``), column_name,
    data_type (Spark's simple type name) and pct_missing, the percentage of rows
    whose value is NULL (or NaN in floating columns) rounded half to even.

    All columns are profiled in a single aggregation pass; the one-row result is
    turned into rows with ``stack``.
    """
    fields = [f for f in df.schema.fields if f.name not in exclude]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        floating = nan_is_missing and isinstance(f.dataType, _FLOATING)
        aggs.append(F.sum(is_missing(F.col(f"`{f.name}`"), floating).cast("bigint")).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    entries = ", ".join(
        f"{i + 1}, {_sql_text(f.name)}, {_sql_text(f.dataType.simpleString())}, _m{i}"
        for i, f in enumerate(fields)
    )
    long = counts.selectExpr(
        "_rows", f"stack({len(fields)}, {entries}) AS (position, column_name, data_type, missing)"
    )
    pct = F.bround(F.try_divide(F.col("missing") * 100.0, F.col("_rows").cast("double")), 0)
    return long.select(
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        pct.cast("bigint").alias("pct_missing"),
    )


def _values(df: DataFrame, col: str) -> DataFrame:
    v = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    return df.select(v.alias("v")).where(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, col: str, probabilities: dict[str, float]) -> DataFrame:
    """One row: ``n`` and, per name, the quantile by linear interpolation between
    the neighbours at 0-based sorted position ``(n - 1) * p``.

    Values are first reduced to (value, count) pairs, numbered in sorted order by
    ``quarry.operators.numbering`` (no unpartitioned sort), and the order
    statistics are picked out in one aggregation: the value at position ``r`` is
    the largest value with at most ``r`` rows before it.
    """
    from quarry.operators.numbering import number_values

    counts = _values(df, col).groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    numbered = number_values(counts, "v", weight="w")
    aggs = []
    for name, p in probabilities.items():
        pos = (F.col("_total") - 1).cast("double") * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        lo_v = F.max(F.when(F.col("_before") <= lo, F.col("v")))
        hi_v = F.max(F.when(F.col("_before") <= hi, F.col("v")))
        frac = F.max(pos - lo)
        aggs.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return numbered.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n"), *aggs)


def _with_stats(values: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the columns of a one-row statistics table to every row.

    The row travels as one struct-valued scalar subquery projected into a
    column once (evaluated a single time, no join), then unpacked.
    """
    names = stats.columns
    packed = stats.select(F.struct(*names)).scalar()
    return values.withColumn("_stats", packed).select(
        *[F.col(f"`{c}`") for c in values.columns], *[F.col(f"_stats.`{n}`").alias(n) for n in names]
    )


def box_summary(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers of a column: n, quartiles, IQR, fences ``whis`` IQRs
    beyond the box, whiskers (furthest values inside the fences, never inside
    the box) and the count of values outside the fences. All NULL but ``n = 0``
    when the column has no value.

    The one-row quartile table is attached to the (value, count) pairs for the
    second pass, and the one-row tail summary back to the quartiles.
    """
    q = exact_quantiles(df, col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lower_fence", F.col("q1") - F.lit(whis) * F.col("iqr")).withColumn(
        "upper_fence", F.col("q3") + F.lit(whis) * F.col("iqr")
    )
    counts = _values(df, col).groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    v, lower, upper = F.col("v"), F.col("lower_fence"), F.col("upper_fence")
    tails = _with_stats(counts, q.select("lower_fence", "upper_fence")).agg(
        F.min(F.when(v >= lower, v)).alias("_lo"),
        F.max(F.when(v <= upper, v)).alias("_hi"),
        F.sum(F.when((v < lower) | (v > upper), F.col("w")).otherwise(0)).cast("bigint").alias("_out"),
    )
    return _with_stats(q, tails).select(
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.least(F.col("q1"), F.col("_lo")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("_hi")).alias("upper_whisker"),
        F.when(F.col("n") > 0, F.col("_out")).alias("outliers"),
    )


def box_outliers(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the box-plot fences; the one-row
    fence table is attached as a scalar, so the rows are filtered in one pass."""
    q = exact_quantiles(df, col, {"q1": 0.25, "q3": 0.75})
    fences = q.select(
        (F.col("q1") - F.lit(whis) * (F.col("q3") - F.col("q1"))).alias("_lower"),
        (F.col("q3") + F.lit(whis) * (F.col("q3") - F.col("q1"))).alias("_upper"),
    )
    v = F.col(col)
    return _with_stats(df, fences).where(~F.isnan(v) & ((v < F.col("_lower")) | (v > F.col("_upper")))).drop(
        "_lower", "_upper"
    )


def grid_density(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts per cell of an equal-width ``bins`` x ``bins`` grid spanning the
    complete (x, y) rows; the maximum falls in the last bin and a constant axis
    puts every value in bin 1."""
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())

    def bucket(c: str):
        lo = complete.select(F.min(c)).scalar()
        hi = complete.select(F.max(c)).scalar()
        raw = F.lit(1) + F.floor(F.lit(bins) * (F.col(c) - lo) / (hi - lo))
        return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")

    return complete.groupBy(bucket(x).alias("x_bin"), bucket(y).alias("y_bin")).agg(
        F.count(F.lit(1)).alias("films")
    )
