"""How titles moved between a region's successive daily charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.charts import unique_lines
from quarry.sources.tables import read_table

TITLE = ["region", "track_name", "artist_names"]


def daily_movers(charts: DataFrame) -> DataFrame:
    """One row for each daily chart and title that is on it or on the region's previous one.

    The previous chart is the latest earlier one, however many days before. ``move`` is
    ``up``, ``down`` or ``same`` for titles on both charts, ``out`` for those that dropped
    out, ``return`` for those seen on an earlier chart only, and ``new`` for the others.

    Lines are first reduced to one row per title and day. Each such row tells its own move
    and, if the title is missing on the next chart, the drop-out there; so charts are
    never joined with each other.
    """
    placed = unique_lines(charts).groupBy(*TITLE, F.to_date("chart_date").alias("day")).agg(
        F.min("position").alias("position")
    )
    in_region = Window.partitionBy("region").orderBy("day")
    published = placed.select("region", "day").distinct().select(
        "region", "day", F.lag("day").over(in_region).alias("chart_before"), F.lead("day").over(in_region).alias("chart_after")
    )
    of_title = Window.partitionBy(*TITLE).orderBy("day")
    seen = placed.select(
        "*", F.lag("day").over(of_title).alias("seen_before"), F.lag("position").over(of_title).alias("last_position"),
        F.lead("day").over(of_title).alias("seen_after"),
    ).join(published, ["region", "day"])

    previous = F.when(F.col("seen_before") == F.col("chart_before"), F.col("last_position"))
    move = (
        F.when(F.col("seen_before").isNull(), "new").when(F.col("seen_before") < F.col("chart_before"), "return")
        .when(F.col("position") < previous, "up").when(F.col("position") > previous, "down").otherwise("same")
    )
    here = F.struct(F.col("day").alias("chart_day"), "position", previous.alias("previous_position"), move.alias("move"))
    missing_next = F.col("chart_after").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("chart_after"))
    dropped = F.when(missing_next, F.struct(
        F.col("chart_after").alias("chart_day"), F.lit(None).cast("int").alias("position"),
        F.col("position").alias("previous_position"), F.lit("out").alias("move"),
    ))
    moves = seen.select(*TITLE, F.explode(F.array_compact(F.array(here, dropped))).alias("m"))
    return moves.select("region", "m.chart_day", "track_name", "artist_names", "m.position", "m.previous_position", "m.move")


def daily_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_movers(read_table(spark, tables_dir, "chart_entries"))


DAILY_MOVERS_SQL = """
WITH l AS (
  SELECT region, chart_date::DATE AS day, track_name, artist_names, min(position) AS position
  FROM (SELECT DISTINCT ON (_c0) * FROM chart_entries) GROUP BY ALL
),
titles AS (SELECT *, min(day) OVER (PARTITION BY region, track_name, artist_names) AS first_day FROM l),
published AS (SELECT region, day, lag(day) OVER (PARTITION BY region ORDER BY day) AS before FROM (SELECT DISTINCT region, day FROM l)),
sides AS (
  SELECT region, day AS chart_day, track_name, artist_names, first_day, position, NULL AS previous_position FROM titles
  UNION ALL
  SELECT t.region, p.day, track_name, artist_names, first_day, NULL, position
  FROM titles t JOIN published p ON p.region = t.region AND p.before = t.day
),
paired AS (
  SELECT region, chart_day, track_name, artist_names, min(first_day) AS first_day, max(position)::INT AS position,
         max(previous_position)::INT AS previous_position
  FROM sides GROUP BY region, chart_day, track_name, artist_names
)
SELECT region, chart_day, track_name, artist_names, position, previous_position,
       CASE WHEN position IS NULL THEN 'out'
            WHEN previous_position IS NULL THEN CASE WHEN first_day < chart_day THEN 'return' ELSE 'new' END
            WHEN position < previous_position THEN 'up' WHEN position > previous_position THEN 'down' ELSE 'same' END AS move
FROM paired
"""
