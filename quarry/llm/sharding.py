"""A uniform random shuffle of a table into shards, in two passes over disk.

The first pass scatters the records into buckets by a seeded hash; a bucket is small enough
to be held in memory. The second pass shuffles each bucket (Fisher-Yates) and lays the
buckets end to end; equal stretches of that order are the shards, so their record counts
differ by one at most. A task that runs again deals and shuffles in the same way.

Equal records are counted before the scatter and drawn for themselves after it, so no
bucket depends on how often a record repeats. A table without equal records is scattered as
it is read. The table is read several times and has to give the same records each time. An
empty table gives no shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import materialised
from quarry.session import output_root
from quarry.sources.tables import read_table, write_table

SHARDS = 16
BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 10_000


def shuffle_into_shards(
    records: DataFrame, shards: int = SHARDS, seed: int = 1, record_bytes: F.Column | None = None
) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard); columns of
    these names are replaced. ``record_bytes`` estimates the size of a record."""
    records = records.drop("shard", "slot")
    columns = records.columns
    total = records.select(
        F.count("*").alias("rows"), F.sum(F.lit(100) if record_bytes is None else record_bytes).alias("bytes")
    ).first()
    buckets = max(1, -(-total.rows // BUCKET_ROWS), -(-int(total.bytes or 0) // BUCKET_BYTES))

    repeats = records.groupBy(F.xxhash64(*columns)).agg(F.count("*").alias("_times")).where("_times > 1")
    if repeats.isEmpty():
        single = records.withColumn("_copy", F.lit(1).cast("long"))
    else:
        counted = materialised(records.groupBy(*columns).agg(F.count("*").alias("_times")))
        single = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).drop("_times")
    scattered = single.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), *columns, "_copy"), F.lit(buckets)))

    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("_bucket").agg(F.count("*").alias("_rows")).select(
        "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    record = F.struct("_copy", F.struct(*columns).alias("_record"))
    held = scattered.repartition(buckets, "_bucket").groupBy("_bucket").agg(F.sort_array(F.collect_list(record)).alias("_held"))
    # The shuffle draws from one generator per task, so the buckets of a task come in order.
    shuffled = held.sortWithinPartitions("_bucket").select("_bucket", F.shuffle("_held", seed).alias("_held"))
    placed = shuffled.select("_bucket", F.posexplode("_held").alias("_at", "_one")).join(starts, "_bucket")
    place, rows = F.col("_start") + F.col("_at"), F.lit(total.rows)
    return (
        placed.withColumn("_place", place)
        .withColumn("shard", F.floor(F.col("_place") * shards / rows).cast("int"))
        .withColumn("slot", F.col("_place") - F.ceil(F.col("shard") * rows / shards))
        .select("_one._record.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder per shard, records in the order of their slots within each file."""
    write_table(sharded, path, partition_by=["shard"], sort_within=["shard", "slot"])


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to shards of equal counts and lists them as stored. ``size`` is
    the bytes of a text and its end mark; ``text_crc32`` tells texts apart."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents")
    sharded = shuffle_into_shards(documents, record_bytes=F.octet_length(text) + 100)
    folder = f"{output_root(spark, 'document_shards')}/{uuid.uuid4().hex}"
    write_shards(sharded, folder)
    return spark.read.schema(sharded.schema).parquet(folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
