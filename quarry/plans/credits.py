"""Songs and artists across spellings: one catalogue from both music sources, and who shares
credits with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_plays, strip_dash_suffix, strip_parenthesised
from quarry.plans.charts import global_chart, unique_lines
from quarry.session import output_root
from quarry.sources.tables import read_table, write_and_read


def song_name(title: str = "track_name") -> Column:
    """A title without case, surrounding spaces, bracketed parts and version suffix."""
    return F.lower(F.trim(strip_dash_suffix(strip_parenthesised(F.trim(title)))))


def song_catalog(tracks: DataFrame, charts: DataFrame) -> DataFrame:
    """Songs of the track list and of the global chart, matched by name and credit.

    Both sources are stacked and aggregated once, each with measures of its own, so a song
    in one source only needs no outer join. Rows without a credit are left out.
    """
    listed = tracks.select("track_name", "artist_names", parse_plays("streams").alias("list_streams"), F.lit(1).alias("listed"))
    charted = unique_lines(global_chart(charts)).select("track_name", "artist_names", F.col("streams").alias("chart_streams"), F.lit(1).alias("charted"))
    rows = listed.unionByName(charted, allowMissingColumns=True).where("artist_names IS NOT NULL")
    # Most lines repeat a title, so titles are added up before they are counted.
    titles = rows.groupBy("track_name", "artist_names").agg(
        F.count("listed").alias("list_tracks"), F.sum("list_streams").alias("list_streams"),
        F.count("charted").alias("chart_lines"), F.sum("chart_streams").alias("chart_streams"),
    )
    return titles.groupBy(song_name().alias("song"), F.lower(F.trim("artist_names")).alias("credit")).agg(
        F.count_distinct("track_name").alias("titles"),
        *[F.sum(c).alias(c) for c in ("list_tracks", "list_streams", "chart_lines", "chart_streams")],
    )


def collaborations(tracks: DataFrame) -> DataFrame:
    """Every two artists named in one credit, with the tracks and plays they share."""
    names = F.array_distinct(F.filter(F.transform(F.split("artist_names", ","), lambda name: F.trim(name)), lambda name: name != ""))
    pairs = F.flatten(F.transform("_names", lambda a, i: F.transform(
        F.slice("_names", i + 2, F.size("_names")), lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b"))
    )))
    credits = tracks.select(F.array_sort(names).alias("_names"), parse_plays("streams").alias("streams"), "released_year")
    return credits.select(F.explode(pairs).alias("pair"), "streams", "released_year").groupBy("pair.artist_a", "pair.artist_b").agg(
        F.count("*").alias("tracks"), F.sum("streams").alias("total_streams"), F.min("released_year").alias("first_year")
    )


def song_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the catalogue, replacing an earlier one."""
    catalog = song_catalog(read_table(spark, tables_dir, "tracks"), read_table(spark, tables_dir, "chart_entries"))
    return write_and_read(catalog, output_root(spark, "music_song_catalog"))


def collaborations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations(read_table(spark, tables_dir, "tracks"))


_PLAYS = "CASE WHEN regexp_full_match(trim(streams), '[0-9]+') THEN TRY_CAST(trim(streams) AS BIGINT) END"

SONG_CATALOG_SQL = rf"""
WITH l AS (
  SELECT track_name, artist_names, {_PLAYS} AS plays, 1 AS source FROM tracks
  UNION ALL
  SELECT track_name, artist_names, streams, 2 FROM (SELECT DISTINCT ON (_c0) * FROM chart_entries WHERE region = 'Global')
)
SELECT lower(trim(regexp_replace(regexp_replace(trim(track_name), '\([^()]*\)', '', 'g'), '(?s) -.*', ''))) AS song,
       lower(trim(artist_names)) AS credit, count(DISTINCT track_name) AS titles,
       count(*) FILTER (source = 1) AS list_tracks, (sum(plays) FILTER (source = 1))::BIGINT AS list_streams,
       count(*) FILTER (source = 2) AS chart_lines, (sum(plays) FILTER (source = 2))::BIGINT AS chart_streams
FROM l WHERE artist_names IS NOT NULL GROUP BY 1, 2
"""

COLLABORATIONS_SQL = f"""
WITH names AS (
  SELECT DISTINCT row_id, trim(name) AS name FROM (SELECT row_id, unnest(string_split(artist_names, ',')) AS name FROM tracks)
  WHERE trim(name) <> ''
)
SELECT a.name AS artist_a, b.name AS artist_b, count(*) AS tracks, sum({_PLAYS})::BIGINT AS total_streams, min(released_year) AS first_year
FROM names a JOIN names b ON a.row_id = b.row_id AND a.name < b.name JOIN tracks t ON t.row_id = a.row_id
GROUP BY 1, 2
"""
