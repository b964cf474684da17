"""How long titles stayed on a region's chart without a break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.charts import unique_lines
from quarry.sources.tables import read_table

TITLE = ["region", "track_name", "artist_names"]


def title_runs(charts: DataFrame) -> DataFrame:
    """Unbroken runs of days that each title spent on each region's chart.

    A title is an exact pair of name and credit, NULL being a credit of its own. Lines are
    first added up by day, so the window that finds the runs sees at most one row for each
    day a chart was published. One shuffle by title and day serves both these sums and the
    removal of copies; dealt by title alone, a title with very many lines would fill one task.
    """
    title_day = (*TITLE, "day")
    lines = charts.select("_c0", *TITLE, F.to_date("chart_date").alias("day"), "position", "streams")
    days = unique_lines(lines.repartition(*title_day), title_day).groupBy(*title_day).agg(
        F.min("position").alias("position"), F.sum("streams").alias("streams")
    )
    # Consecutive dates less their rank give the same date all along a run.
    rank = F.row_number().over(Window.partitionBy(*TITLE).orderBy("day"))
    return days.withColumn("_run", F.date_sub("day", rank)).groupBy(*TITLE, "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.min("position").alias("best_position"), F.sum("streams").alias("total_streams"),
    ).drop("_run")


def title_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_runs(read_table(spark, tables_dir, "chart_entries"))


TITLE_RUNS_SQL = """
WITH l AS (SELECT DISTINCT ON (_c0) *, chart_date::DATE AS day FROM chart_entries),
starts AS (
  SELECT *, coalesce(day - lag(day) OVER t > 1, true)::INT AS new_run FROM l
  WINDOW t AS (PARTITION BY region, track_name, artist_names ORDER BY day)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY region, track_name, artist_names ORDER BY day) AS run FROM starts
)
SELECT region, track_name, artist_names, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS days,
       min(position) AS best_position, sum(streams)::BIGINT AS total_streams
FROM runs GROUP BY region, track_name, artist_names, run
"""
