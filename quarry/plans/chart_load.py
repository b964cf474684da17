"""Loading chart lines day by day, as they arrive, with a version for every change.

A line belongs to one region's chart of one day, but may arrive days later. Each load takes
the lines of one arrival day and writes a new version of every chart that got some. Nothing
written before is touched: a version adds the day's lines to the additions of earlier loads,
so a load reads its own lines and a few rows for each chart, however long the history is.

Folders under the load's root:

* ``entries/load_day=…``: lines by arrival day, copies of a line being one. The lines of a
  version are those of its chart that arrived up to its load day.
* ``versions/load_day=…``: what each load added to a chart, and the sum so far.
* ``log/<day>``: written last. A day counts as loaded once it is there, so a load that stopped
  midway is done again and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import job_root
from quarry.sources.tables import read_table, write_table

_TOP = "struct<streams: bigint, line: bigint, track_name: string>"
_VERSION = f"""region string, chart_date date, version int, new_entries bigint, entries bigint, new_streams bigint,
    total_streams bigint, new_top {_TOP}, top_track string, load_day date"""


def receive_lines(charts: DataFrame, arrivals: DataFrame, root: str) -> None:
    """Sort export lines by the day they arrived. Lines without an arrival are left out, and
    lines sharing a number count once. Spark splits days with many lines over several tasks."""
    days = arrivals.groupBy("_c0").agg(F.to_date(F.min("arrived_at")).alias("load_day")).where("load_day IS NOT NULL")
    lines = charts.withColumn("chart_date", F.to_date("chart_date")).join(days, "_c0").dropDuplicates(["_c0"])
    write_table(lines.hint("rebalance", "load_day"), f"{root}/entries", partition_by=["load_day"], sort_within=["load_day"])


def _folder(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def _dates(spark: SparkSession, path: str) -> list[dt.date]:
    """Dates that the names of the files and folders in ``path`` end with."""
    files, folder = _folder(spark, path)
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted(dt.date.fromisoformat(name[-10:]) for name in names if name[-10:-8] in ("19", "20", "21"))


def charts_by_day(entries: DataFrame) -> dict[dt.date, set[dt.date]]:
    """For each arrival day the days of the charts that its lines belong to."""
    days = entries.groupBy("load_day").agg(F.collect_set("chart_date").alias("charts"))
    return {row.load_day: set(row.charts) for row in sorted(days.collect())}  # dates only, a few for each day


def load_day(spark: SparkSession, root: str, day: dt.date, charts: dict[dt.date, set[dt.date]], lines: T.StructType) -> None:
    """Load the lines that arrived on ``day``; ``charts`` comes from ``charts_by_day`` and
    ``lines`` is the schema of the lines. Loading a day again gives the same versions."""
    arrived = spark.read.schema(lines).parquet(f"{root}/entries/load_day={day}")
    paths = [f"{root}/versions/load_day={other}" for other in charts if other < day and charts[other] & charts[day]]
    additions = arrived.select(
        "region", "chart_date", F.lit(0).alias("version"), F.lit(1).cast("long").alias("new_entries"),
        F.col("streams").alias("new_streams"), F.struct("streams", F.bitwise_not("_c0").alias("line"), "track_name").alias("new_top"),
        F.lit(True).alias("now"),
    )
    if paths:
        earlier = spark.read.schema(_VERSION).parquet(*paths).where(F.col("chart_date").isin(charts[day]))
        additions = additions.union(earlier.withColumn("now", F.lit(False)).select(additions.columns))
    mine = lambda column: F.when(F.col("now"), F.col(column))
    versions = additions.groupBy("region", "chart_date").agg(
        (F.max("version") + 1).alias("version"),
        F.sum(mine("new_entries")).alias("new_entries"), F.sum("new_entries").alias("entries"),
        F.sum(mine("new_streams")).alias("new_streams"), F.sum("new_streams").alias("total_streams"),
        F.max(mine("new_top")).alias("new_top"), F.max("new_top").alias("top"),
    ).where("new_entries IS NOT NULL")
    write_table(versions.withColumn("top_track", F.col("top.track_name")).drop("top"), f"{root}/versions/load_day={day}")
    files, name = _folder(spark, f"{root}/log/{day}")
    files.create(name, True).close()


def load_waiting_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Load every day that has lines and isn't in the log, in order, and return them."""
    entries, loaded = spark.read.parquet(f"{root}/entries"), set(_dates(spark, f"{root}/log"))
    charts = charts_by_day(entries)
    waiting = [day for day in charts if day not in loaded]
    for day in waiting:
        load_day(spark, root, day, charts, entries.drop("load_day").schema)
    return waiting


def chart_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every chart, of the days loaded so far."""
    loaded = spark.createDataFrame([(day,) for day in _dates(spark, f"{root}/log")], "load_day date")
    versions = spark.read.schema(_VERSION).parquet(f"{root}/versions")
    return versions.join(F.broadcast(loaded), "load_day", "left_semi").select(  # one row a day
        "region", F.col("chart_date").cast("timestamp_ntz"), "load_day", "version", "new_entries", "entries", "total_streams", "top_track"
    )


VERSIONS_SQL = """
WITH days AS (SELECT _c0, min(arrived_at)::DATE AS load_day FROM chart_arrivals GROUP BY _c0),
lines AS (SELECT DISTINCT ON (_c0) c.*, load_day FROM chart_entries c JOIN days USING (_c0)),
brought AS (SELECT region, chart_date, load_day, count(*) AS new_entries FROM lines GROUP BY ALL)
SELECT b.region, b.chart_date, b.load_day,
       row_number() OVER (PARTITION BY b.region, b.chart_date ORDER BY b.load_day)::INT AS version,
       any_value(b.new_entries) AS new_entries, count(*) AS entries, sum(l.streams)::BIGINT AS total_streams,
       first(l.track_name ORDER BY l.streams DESC NULLS LAST, l._c0) AS top_track
FROM brought b JOIN lines l ON l.region = b.region AND l.chart_date = b.chart_date AND l.load_day <= b.load_day
GROUP BY b.region, b.chart_date, b.load_day
"""


def daily_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive the chart export and load all days that earlier runs have not loaded."""
    root = job_root(spark, "chart_daily_load", tables_dir)
    receive_lines(read_table(spark, tables_dir, "chart_entries"), read_table(spark, tables_dir, "chart_arrivals"), root)
    load_waiting_days(spark, root)
    return chart_versions(spark, root)
