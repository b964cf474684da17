"""Daily chart analyses over ``chart_entries``: one track on one region's chart
on one day.

Lines of the export that share ``_c0`` (the export line number) are copies.
Rankings on the global chart take the rows of region exactly ``'Global'``
(``'global'`` is another region) and count every row; jobs that load or
aggregate the chart drop the copies first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.metrics import running_total
from quarry.operators.ranking import rank_within
from quarry.operators.sketches import approx_distinct, heavy_hitters
from quarry.plans import music
from quarry.session import output_root
from quarry.sources import schemas
from quarry.sources.tables import read_table, write_and_read

GLOBAL_REGION = "Global"
ENTRY_COLUMNS = [f.name for f in schemas.CHART_ENTRIES.fields]


def global_chart(charts: DataFrame) -> DataFrame:
    """Rows of the global chart (exact region text), repeated lines included."""
    return charts.where(F.col("region") == GLOBAL_REGION)


def global_entries(charts: DataFrame) -> DataFrame:
    """The global chart without the export's line number."""
    return global_chart(charts).drop("_c0")


def unique_lines(charts: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per export line number (copies are equal rows).

    ``dealt_by`` names columns that ``charts`` is already partitioned by. Copies are equal in
    them too, so they lie in one partition and are found by sorting it, without a shuffle.
    """
    if not dealt_by:
        return charts.dropDuplicates(["_c0"])
    copy = F.row_number().over(Window.partitionBy(*dealt_by, "_c0").orderBy("_c0"))
    return charts.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def tracks_missing_from_list(charts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct (title, credit) pairs of the global chart absent from the track
    list; NULL matches NULL (``EXCEPT DISTINCT``, planned as an anti-join)."""
    pairs = global_chart(charts).select("track_name", "artist_names")
    listed = tracks.select("track_name", "artist_names")
    return pairs.subtract(listed)


def split_ingest(charts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine): unique lines with plays and credit, and the unique
    lines missing either.

    Copies share their region, so de-duplicating on (region, line number) after
    range-partitioning on the same pair needs no second shuffle, and each task
    then holds a few whole regions -- or a slice of a hot region, which the
    range bounds split by line number -- ready for a partitioned write.
    """
    lines = charts.repartitionByRange("region", "_c0").dropDuplicates(["region", "_c0"])
    complete = F.col("streams").isNotNull() & F.col("artist_names").isNotNull()
    return lines.where(complete), lines.where(~complete)


def ingest(charts: DataFrame, root: str) -> DataFrame:
    """Load the export into ``root/entries`` partitioned by region (quarantined
    lines to ``root/quarantine``), replacing earlier loads; returns the loaded
    table as stored.

    Rows are not hash-shuffled by region, which would put the hot global region
    in one task; see ``split_ingest`` for the layout.
    """
    loaded, quarantine = split_ingest(charts)
    write_and_read(quarantine.select(*ENTRY_COLUMNS), f"{root}/quarantine")
    return write_and_read(loaded.select(*ENTRY_COLUMNS), f"{root}/entries", partition_by=["region"])


def approx_distinct_tracks(charts: DataFrame) -> DataFrame:
    """Estimated distinct titles per region (within about 1% relative error)."""
    return approx_distinct(charts, "region", "track_name").select(
        "region", F.col("distinct_count").alias("distinct_tracks")
    )


def heavy_hitter_tracks(charts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Global-chart titles holding at least ``min_share`` of all global plays."""
    return heavy_hitters(global_chart(charts), "track_name", "streams", min_share)


def running_track_streams(charts: DataFrame) -> DataFrame:
    """Daily and cumulative global plays per title. The window runs over one row
    per (title, day), so its size is bounded by the number of chart days."""
    daily = (
        global_chart(charts)
        .groupBy("track_name", "chart_date")
        .agg(F.sum("streams").alias("daily_streams"))
    )
    return running_total(daily, ["track_name"], "chart_date", "daily_streams", "running_streams")


def daily_top(charts: DataFrame, k: int = 3) -> DataFrame:
    """Entries ranked ``<= k`` by plays on each region's chart each day (copies
    counted once, ties kept, NULL plays last)."""
    lines = unique_lines(charts)
    ranked = rank_within(lines, ["region", "chart_date"], [F.col("streams").desc_nulls_last()], k)
    return ranked.select(
        "region", "chart_date", F.col("rank").cast("int"), "_c0", "track_name", "artist_names", "streams"
    )


# --- jobs over a folder of tables ------------------------------------------------


def _charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_entries")


def _global_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_chart(_charts(spark, tables_dir))


def global_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_entries(_charts(spark, tables_dir))


def artists_by_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.artists_by_titles(_global_plays(spark, tables_dir))


def artists_by_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.artists_by_plays(_global_plays(spark, tables_dir))


def top_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.top_titles(_global_plays(spark, tables_dir))


def artist_top_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.artist_top_titles(_global_plays(spark, tables_dir))


def artist_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.artist_earnings(_global_plays(spark, tables_dir))


def tracks_missing_from_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks_missing_from_list(_charts(spark, tables_dir), read_table(spark, tables_dir, "tracks"))


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "chart_entries", schema=schemas.CHART_ENTRIES)
    return ingest(raw, output_root(spark, "chart_ingest"))


def approx_distinct_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_tracks(_charts(spark, tables_dir))


def heavy_hitter_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_tracks(_charts(spark, tables_dir))


def running_track_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_track_streams(_charts(spark, tables_dir))


def daily_top3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_top(_charts(spark, tables_dir), 3)


# --- reference SQL (DuckDB) used by the tests -------------------------------------

GLOBAL_PLAYS_SQL = "SELECT * FROM chart_entries WHERE region = 'Global'"

GLOBAL_ENTRIES_SQL = """
SELECT region, chart_date, position, track_name, artist_names, streams, peak_rank, weeks_on_chart
FROM chart_entries WHERE region = 'Global'
"""

ARTISTS_BY_TRACKS_SQL = music.top_by_sql(
    GLOBAL_PLAYS_SQL, "artist_names", "count(DISTINCT track_name)", "total_track_count"
)
ARTISTS_BY_STREAMS_SQL = music.top_by_sql(
    GLOBAL_PLAYS_SQL, "artist_names", "CAST(sum(streams) AS BIGINT)", "total_streams"
)
TOP_TRACKS_SQL = music.top_by_sql(GLOBAL_PLAYS_SQL, "track_name", "CAST(sum(streams) AS BIGINT)", "total_streams")
ARTIST_TOP_TRACKS_SQL = music.top_by_sql(
    GLOBAL_PLAYS_SQL, "track_name", "CAST(sum(streams) AS BIGINT)", "total_streams",
    where=f"contains(artist_names, '{music.DEFAULT_ARTIST}')",
)
ARTIST_EARNINGS_SQL = music.top_by_sql(
    GLOBAL_PLAYS_SQL, "track_name", "CAST(sum(streams) AS BIGINT)", "total_streams",
    where=f"contains(artist_names, '{music.DEFAULT_ARTIST}')",
    extra=f", total_streams * {music.EARNINGS_RATE} / {music.EARNINGS_PER} AS earnings",
)

TRACKS_MISSING_FROM_LIST_SQL = """
SELECT track_name, artist_names FROM chart_entries WHERE region = 'Global'
EXCEPT
SELECT track_name, artist_names FROM tracks
"""

INGEST_SQL = """
SELECT DISTINCT * FROM chart_entries WHERE streams IS NOT NULL AND artist_names IS NOT NULL
"""

HEAVY_HITTER_TRACKS_SQL = """
WITH g AS (SELECT track_name, coalesce(streams, 0) AS s FROM chart_entries WHERE region = 'Global'),
t AS (SELECT track_name, sum(s) AS ss FROM g GROUP BY 1),
n AS (SELECT sum(s) AS total FROM g)
SELECT track_name, ss * 100.0 / (SELECT total FROM n) AS est_share_pct
FROM t WHERE ss * 1.0 / (SELECT total FROM n) >= 0.01
"""

RUNNING_TRACK_STREAMS_SQL = """
WITH d AS (SELECT track_name, chart_date, CAST(sum(streams) AS BIGINT) AS daily_streams
           FROM chart_entries WHERE region = 'Global' GROUP BY 1, 2)
SELECT track_name, chart_date, daily_streams,
       CAST(sum(daily_streams) OVER (PARTITION BY track_name ORDER BY chart_date) AS BIGINT) AS running_streams
FROM d
"""

DAILY_TOP3_SQL = """
WITH l AS (SELECT DISTINCT * FROM chart_entries),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY region, chart_date ORDER BY streams DESC NULLS LAST)
             AS INTEGER) AS rank FROM l)
SELECT region, chart_date, rank, _c0, track_name, artist_names, streams FROM r WHERE rank <= 3
"""
