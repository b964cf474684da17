"""Reading delimited text without a declared schema.

Every value counts for a column's type, not a sample: one pass finds, for each column, the
narrowest of ``TYPES`` that fits all of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.records import read_records, same_parts
from quarry.sources.tables import write_and_read

# Kinds of value; each number type holds those before it.
TYPES = ["int", "bigint", "double", "timestamp", "string"]
INT, BIGINT, DOUBLE, TIMESTAMP, STRING = range(5)
_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def read_text_columns(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """All columns as text, under their header names (``_c<position>`` where one is empty).
    An empty field is NULL, quoted or not. With ``multi_line``, values may hold line breaks."""
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST"}
    reader = spark.read.options(**options, header=True, inferSchema=False)
    rows = reader.option("multiLine", multi_line).csv(path)
    if multi_line:  # Spark would read each file in one task
        records, layout = read_records(spark, path), ", ".join(f"`{c}` string" for c in rows.columns)
        if records is None:
            rows = reader.option("multiLine", False).csv(path)
        else:
            rows = records.select(F.from_csv("record", layout, options).alias("row")).select("row.*")
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def kind_of(text: Column) -> Column:
    """Position in ``TYPES`` of the narrowest type that holds one value; NULL for NULL."""
    return (
        F.when(text.rlike(_WHOLE) & text.try_cast("int").isNotNull(), INT)
        .when(text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(), BIGINT)
        .when(text.rlike(_DECIMAL), DOUBLE)
        .when(text.rlike(_TIME) & text.try_cast("timestamp_ntz").isNotNull(), TIMESTAMP)
        .when(text.isNotNull(), STRING)
    )


def column_types(rows: DataFrame) -> DataFrame:
    """``(position, column_name, column_type, filled)`` for each text column of ``rows``;
    ``filled`` counts its values."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    measures = [
        F.struct(F.min(kind_of(c)).alias("least"), F.max(kind_of(c)).alias("most"), F.count(c).alias("filled"), F.lit(name).alias("name"))
        for c, name in zip(columns, rows.columns)
    ]
    profile = rows.agg(F.array(*measures).alias("columns")).select(F.posexplode("columns").alias("position", "c"))
    same_family = (F.col("c.most") <= DOUBLE) | (F.col("c.least") == F.col("c.most"))
    kind = F.when(same_family, F.col("c.most")).otherwise(STRING)
    return profile.select("position", F.col("c.name").alias("column_name"), F.get(F.array(*map(F.lit, TYPES)), kind).alias("column_type"), "c.filled")


def load_inferred(spark: SparkSession, path: str, target: str, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write delimited text as a typed table at ``target``, replacing an earlier one. Returns
    the table and its ``column_types``."""
    with same_parts(spark):
        rows = read_text_columns(spark, path, multi_line=multi_line)
        found = column_types(rows).collect()  # a row for each column
        types = {r.column_name: {"timestamp": "timestamp_ntz"}.get(r.column_type, r.column_type) for r in found}
        table = write_and_read(rows.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in rows.columns]), target)
    return table, spark.createDataFrame(found, "position int, column_name string, column_type string, filled bigint")
