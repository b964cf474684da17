"""Streaming versions of the incremental jobs.

All queries run with ``trigger(availableNow=True)``: they consume whatever is
in the source folder, commit, and stop -- the same code runs continuously with
a processing-time trigger. Aggregation state lives in the checkpoint. The line
numbers seen by the chart de-duplication outgrow memory, so that query keeps its
state in RocksDB, on the executors' disks, unless the session names another store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import parse_count
from quarry.plans import sales as sales_plan
from quarry.session import job_root
from quarry.sources import schemas
from quarry.sources.tables import create_bucketed_table, merge_by_keys, read_bucketed_table


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the parquet files in ``folder``, oldest first, with a declared schema.
    With ``file_glob``, only tables whose name matches it, be they files or folders of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # In braces even a plain name is a pattern, which Spark takes for files and folders alike.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def _snapshot(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete-mode results: each epoch's full result
    replaces the table (re-running an epoch rewrites the same rows)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def _merge(spark: SparkSession, target: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for update-mode results: changed rows are merged into
    the table by key (idempotent, so a re-run epoch changes nothing).

    A stream gives every shuffle as many tasks as its state has partitions, however few
    rows changed. So they are stored first and merged in ``spark``, which can fit the
    tasks to the rows."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        changed = f"{target}_scratch/changed-{uuid.uuid4().hex}"
        batch.write.parquet(changed)
        merge_by_keys(spark, spark.read.schema(batch.schema).parquet(changed), target, keys)

    return write


_STORE = "spark.sql.streaming.stateStore"
LARGE_STATE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # counting would look up every key before it is written
}


# Tasks for the state of totals that number a few thousand, however many lines they sum up.
# Each opens and commits a store of its own in every micro-batch, which costs more than its rows.
SMALL_STATE_PARTITIONS = 8


def _run(
    spark: SparkSession, writer, checkpoint: str, conf: dict[str, str] | None = None, most_partitions: int | None = None
) -> None:
    """Run a stream to the end of its input. It keeps the settings that it starts with, so
    ``conf`` holds for this stream alone; settings that the session has made go first, but
    its state gets ``most_partitions`` at most."""
    before = {key: spark.conf.get(key, None) for key in (conf or {})}
    own = {key: value for key, value in (conf or {}).items() if before[key] is None}
    partitions = "spark.sql.shuffle.partitions"
    if most_partitions and int(spark.conf.get(partitions)) > most_partitions:
        before[partitions], own[partitions] = spark.conf.get(partitions, None), str(most_partitions)
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key in own:
            spark.conf.unset(key) if before[key] is None else spark.conf.set(key, before[key])
    query.awaitTermination()


def vaccination_totals(stream: DataFrame) -> DataFrame:
    """Per location: summed readable new vaccinations, the number of rows with a
    readable count, and the latest report date."""
    nv = parse_count("new_vaccinations")
    return stream.groupBy("location").agg(
        F.sum(nv).alias("total_new_vaccinations"),
        F.count(nv).alias("reported_days"),
        F.max("date").alias("last_date"),
    )


def run_vaccination_totals(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None
) -> DataFrame:
    """Keep ``root/totals`` current from the vaccination reports in ``source``."""
    stream = table_stream(spark, source, schemas.EPI_VACCINATIONS, file_glob)
    writer = vaccination_totals(stream).writeStream.outputMode("complete").foreachBatch(
        _snapshot(f"{root}/totals")
    )
    _run(spark, writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/totals")


def region_totals(stream: DataFrame) -> DataFrame:
    """Per (region, chart date): distinct lines and their summed plays. Copies of
    a line (same line number) are dropped across the whole stream."""
    lines = stream.dropDuplicates(["_c0"])
    return lines.groupBy("region", "chart_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("total_streams")
    )


def run_region_totals(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep ``root/totals`` current from the chart lines in ``source``."""
    stream = table_stream(spark, source, schemas.CHART_ENTRIES, file_glob, max_files)
    writer = region_totals(stream).writeStream.outputMode("complete").foreachBatch(
        _snapshot(f"{root}/totals")
    )
    _run(spark, writer, f"{root}/checkpoint", LARGE_STATE)
    return spark.read.parquet(f"{root}/totals")


def late_cutoff_totals(stream: DataFrame, delay: str = "3 days") -> DataFrame:
    """Daily plays per region that ignore lines dated more than ``delay`` before
    the latest chart date seen so far (a watermark on the chart date)."""
    # Watermarks need a zoned timestamp; the session clock is UTC, so the cast
    # keeps the wall-clock value and is undone on output.
    events = stream.withColumn("_event", F.col("chart_date").cast("timestamp"))
    return (
        events.withWatermark("_event", delay)
        .groupBy("region", "_event")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("total_streams"))
        .select(
            "region", F.col("_event").cast("timestamp_ntz").alias("chart_date"), "entries", "total_streams"
        )
    )


def run_late_cutoff(
    spark: SparkSession, source: str, root: str, delay: str = "3 days", max_files: int = 1,
    file_glob: str | None = None,
) -> DataFrame:
    """Stream ``source`` (``max_files`` files per micro-batch, so the watermark
    advances between batches) and merge the changed daily totals into
    ``root/totals``."""
    stream = table_stream(spark, source, schemas.CHART_ENTRIES, file_glob, max_files)
    totals = late_cutoff_totals(stream, delay)
    target = f"{root}/totals"
    create_bucketed_table(totals, target)
    writer = totals.writeStream.outputMode("update").foreachBatch(
        _merge(spark, target, ["region", "chart_date"])
    )
    _run(spark, writer, f"{root}/checkpoint", most_partitions=SMALL_STATE_PARTITIONS)
    return read_bucketed_table(spark, totals, target)


STREAM_CLEAN_COLUMNS = [
    "unique_id",
    "parcel_id",
    "sale_price",
    "sold_as_vacant",
    "sale_date_converted",
    "property_split_address",
    "property_split_city",
    "owner_split_address",
    "owner_split_city",
    "owner_split_state",
]


def run_sales_clean(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None
) -> DataFrame:
    """Clean sales row by row as they arrive and append them to ``root/clean``.

    The parquet file sink records committed files in its own log, so together
    with the checkpoint every input row lands exactly once even across restarts.
    """
    stream = table_stream(spark, source, schemas.PROPERTY_SALES, file_glob)
    cleaned = sales_plan.clean_rows(stream).select(*STREAM_CLEAN_COLUMNS)
    writer = cleaned.writeStream.outputMode("append").format("parquet").option("path", f"{root}/clean")
    _run(spark, writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/clean")


# --- jobs over a folder of tables ------------------------------------------------


def vaccination_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_root(spark, "epi_vaccination_stream", tables_dir)
    return run_vaccination_totals(spark, tables_dir, root, "epi_vaccinations.parquet")


def region_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_root(spark, "chart_stream_region_totals", tables_dir)
    return run_region_totals(spark, tables_dir, root, "chart_entries.parquet")


def sales_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_root(spark, "sales_stream_clean", tables_dir)
    return run_sales_clean(spark, tables_dir, root, "property_sales.parquet")
