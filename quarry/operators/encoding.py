"""Dictionary encoding of many columns at once.

Each column's values are coded 0, 1, 2, ... either by first appearance in a
row order or by sorted value; missing values get -1. All columns are handled in
one long-form plan: every row is unpivoted into (column, value) pairs, the
dictionaries of all columns are built together by
``quarry.operators.numbering`` (no single-task window), joined back on
(column, value) and pivoted to one row per row id. Hot values are spread by
adaptive execution's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.numbering import dense_codes

_FLOATING = (T.DoubleType, T.FloatType)


def _as_text(df: DataFrame, name: str) -> Column:
    """The value as comparable text; NaN is missing and -0.0 equals 0.0."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, _FLOATING):
        c = F.nanvl(c, F.lit(None).cast("double"))
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _long(df: DataFrame, row_id: str, cols: list[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(i).alias("ci"), _as_text(df, c).alias("v")) for i, c in enumerate(cols)]
    )
    return df.select(F.col(row_id).alias("_rid"), F.explode(pairs).alias("p")).select(
        "_rid", "p.ci", "p.v"
    )


def _wide(df: DataFrame, coded: DataFrame, row_id: str, cols: list[str]) -> DataFrame:
    wide = coded.groupBy("_rid").agg(
        *[F.max(F.when(F.col("ci") == i, F.col("code"))).alias(c) for i, c in enumerate(cols)]
    )
    return wide.select(
        F.col("_rid").alias(row_id),
        *[F.coalesce(F.col(f"`{c}`"), F.lit(-1)).cast("bigint").alias(c) for c in cols],
    )


def _attach(long: DataFrame, codes: DataFrame) -> DataFrame:
    present = long.where(F.col("v").isNotNull()).join(codes, ["ci", "v"], "left")
    missing = long.where(F.col("v").isNull()).withColumn("code", F.lit(-1).cast("bigint"))
    return present.select("_rid", "ci", "code").unionByName(missing.select("_rid", "ci", "code"))


def encode_first_seen(df: DataFrame, cols: list[str], order: str) -> DataFrame:
    """Codes by order of first appearance when rows are read by ``order`` (a
    unique column); NULL and NaN are -1. Returns ``order`` and one code column
    per name in ``cols``."""
    long = _long(df, order, cols)
    firsts = long.where(F.col("v").isNotNull()).groupBy("ci", "v").agg(F.min("_rid").alias("_first"))
    codes = dense_codes(firsts, "v", groups=["ci"], order_by="_first")
    return _wide(df, _attach(long, codes), order, cols)


def encode_sorted(df: DataFrame, cols: list[str], row_id: str) -> DataFrame:
    """Codes by sorted value (code point order for text); NULL is -1. Returns
    ``row_id`` and one code column per name in ``cols``."""
    long = _long(df, row_id, cols)
    values = long.where(F.col("v").isNotNull()).select("ci", "v").distinct()
    codes = dense_codes(values, "v", groups=["ci"])
    return _wide(df, _attach(long, codes), row_id, cols)
