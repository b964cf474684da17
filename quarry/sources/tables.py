"""Table scans, replace-only writes, typed staging tables and named views.

Writes always *replace* their target (``mode("overwrite")``), so a rerun of a
job gives the same tables instead of appending a second copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage

MERGE_BUCKETS = 64


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as one parquet file or folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Scan a parquet table; with ``schema`` the declared types are enforced
    instead of trusting the file footer."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> None:
    """Write ``df`` as parquet at ``path``, replacing what was there.

    ``sort_within`` clusters rows inside each task (for example by the partition
    column) so a task keeps one open file per partition value at a time.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` (replacing) and return the table as stored, columns in the
    order of ``df``."""
    columns = df.columns
    schema = df.schema
    write_table(df, path, partition_by=partition_by, sort_within=partition_by)
    reader = df.sparkSession.read
    if partition_by:
        # Keep partition values as the text that was written rather than letting
        # Spark guess a type from directory names.
        reader = reader.schema(schema)
    return reader.parquet(path).select(*columns)


def create_typed_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str
) -> None:
    """Drop ``name`` if it exists, then declare it empty with the given types.

    The table is external (``LOCATION``), so its files live in a folder the job
    chose; an ``INSERT OVERWRITE`` then replaces them.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def insert_by_position(df: DataFrame, name: str, overwrite: bool = True) -> None:
    """Insert ``df`` into table ``name`` by column position, casting each value to
    the table's declared type (``INSERT INTO ... SELECT``). A value that does not fit is NULL."""
    target = df.sparkSession.table(name).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(
            f"{name} has {len(target.fields)} columns, the query gives {len(df.columns)}"
        )
    aligned = df.select(
        *[
            F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, target.fields)
        ]
    )
    aligned.write.insertInto(name, overwrite=overwrite)


def stored_table(tables_dir: str, name: str) -> str:
    """``name`` as SQL reads it from its files. A view over it follows appended and
    replaced files, which one over a DataFrame does not."""
    return f"parquet.`{table_path(tables_dir, name)}`"


def write_delimited(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """Write ``df`` as delimited text, replacing ``path``.

    Values holding the separator or a quote are quoted and inner quotes doubled;
    NULL is an empty field and empty text is written as ``""``, so the two stay
    apart when the file is read back.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


NULL_MARKER = "\u0000"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with a declared schema (no inference scan).

    Doubled quotes inside quoted fields are read as one quote; an unquoted empty
    field is NULL and a quoted empty field is empty text (the parser reports an
    unquoted empty field as the null marker, which never occurs in text). Spaces
    are kept. Header names in the file are ignored in favour of the schema, so
    callers check and rename them separately (``read_header``).
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def read_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header line of a delimited file as Spark reports
    them (an empty name comes back as ``_c<position>``). Only the first line is
    read; no data is scanned."""
    reader = (
        spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
        .option("inferSchema", False)
    )
    return list(reader.csv(path).columns)


def create_bucketed_table(like: DataFrame, target: str) -> None:
    """An empty key-bucketed table (see ``merge_by_keys``) with the columns of
    ``like``."""
    schema = T.StructType(like.schema.fields + [T.StructField("_bucket", T.IntegerType())])
    empty = like.sparkSession.createDataFrame([], schema)
    empty.write.mode("overwrite").partitionBy("_bucket").parquet(target)


def read_bucketed_table(spark: SparkSession, like: DataFrame, target: str) -> DataFrame:
    """Read a key-bucketed table without its bucket column."""
    schema = like.withColumn("_bucket", F.lit(0).cast("int")).schema
    return spark.read.schema(schema).parquet(target).drop("_bucket")


def merge_by_keys(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    keys: list[str],
    buckets: int = MERGE_BUCKETS,
    newest: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into the parquet table at ``target`` by ``keys``: matched
    keys are replaced, new keys inserted, so re-sending a batch changes nothing.

    Of several rows with equal keys in one batch, that with the highest ``newest``
    counts. Ties, and batches without such a column, go by the values of the whole row.

    The table is partitioned by a hash bucket of the keys. Only buckets the batch
    touches are read, merged and rewritten (dynamic partition overwrite), so a
    merge costs the size of those buckets, not of the whole table. The merged
    buckets are materialised before the overwrite because they are read from the
    folder being replaced.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    # Read three times below, so the batch is computed once and stored.
    row = F.struct(*([F.col(newest).alias("_newest")] if newest else []), *batch.columns)
    latest = batch.groupBy(*keys).agg(F.max(row).alias("_row")).select("_row.*").select(*batch.columns)
    incoming = cut_lineage(latest.withColumn("_bucket", bucket), f"{target}_scratch")
    touched = incoming.select("_bucket").distinct()
    existing = spark.read.schema(incoming.schema).parquet(target)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    new_keys = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    kept = existing.join(F.broadcast(touched), "_bucket", "left_semi").join(new_keys, same, "left_anti")
    # Cluster by bucket so each rewritten bucket is one file (buckets are hash
    # ranges of unique keys, so they are evenly sized).
    merged = kept.unionByName(incoming.select(*existing.columns)).repartition("_bucket")
    merged = cut_lineage(merged, f"{target}_scratch")
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(target)
    )
    return spark.read.schema(incoming.schema).parquet(target).drop("_bucket")
