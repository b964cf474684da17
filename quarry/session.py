"""Session construction and the few session-level settings the jobs rely on."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with partition
# coalescing and skew-join splitting, ANSI SQL semantics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "quarry",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects. Master and
    number of shuffle partitions are those of the deployment unless given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession, job: str) -> str:
    """Folder where a job writes its tables when the caller names none.

    It lives under the session's warehouse directory, which on a cluster is
    shared storage, so written tables outlive executors.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/quarry/{job}"


def job_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of ``job`` run over the tables in ``tables_dir``.

    Keyed by the input folder so two inputs never share a streaming checkpoint
    (a checkpoint records which source files it has already consumed).
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark, job)}/{digest}"


def cut_lineage(df: DataFrame, scratch_root: str) -> DataFrame:
    """Materialise ``df`` so later steps do not recompute (or re-read) its inputs.

    Uses a reliable checkpoint in the session's ``spark.checkpoint.dir`` when one
    is configured, otherwise writes a parquet table in a fresh folder under
    ``scratch_root`` (shared storage chosen by the caller) and reads it back.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{scratch_root.rstrip('/')}/_lineage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
