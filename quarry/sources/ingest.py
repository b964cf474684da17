"""Delimited-text ingest into typed tables.

Each reader checks the file's header against the expected layout, reads the
values with a declared schema (no inference pass over the data), fixes up the
column names and writes the typed table, replacing an earlier load. Files whose quoted
values hold line breaks need ``multi_line``; Spark then reads each file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.numbering import number_values
from quarry.sources import schemas
from quarry.sources.tables import read_delimited, read_header, write_and_read

# Headers of the original track-list export: an unnamed index column, the
# artist column spelt "artist(s)_name" and audio attributes with a "_%" suffix.
TRACK_EXPORT_RENAMES = {"": "row_id", "_c0": "row_id", "artist(s)_name": "artist_names"}
PERCENT_SUFFIX = "_%"


def _without(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


def _check_header(found: list[str], expected: list[str], path: str) -> None:
    if found != expected:
        raise ValueError(f"unexpected header in {path}: {found} (expected {expected})")


def with_file_order(df: DataFrame, out: str = "row_id") -> DataFrame:
    """Add the 0-based position of each row in file order (files by path, rows
    by position in the file).

    Within one file Spark's scan splits follow the byte offset, so
    ``monotonically_increasing_id`` grows with the line position.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    numbered = number_values(df.withColumn("_place", place), "_place")
    return numbered.withColumnRenamed("_index", out).drop("_place", "_before", "_total")


def ingest_films_csv(spark: SparkSession, path: str, target: str, multi_line: bool = False) -> DataFrame:
    """Film catalogue text (header of data columns, no row id) -> typed table
    with ``row_id`` = 0-based line position after the header."""
    layout = _without(schemas.FILMS, "row_id")
    _check_header(read_header(spark, path), layout.names, path)
    rows = with_file_order(read_delimited(spark, path, layout, multi_line=multi_line))
    return write_and_read(rows.select(*schemas.FILMS.names), target)


def plain_track_name(header: str) -> str:
    """Column name in the typed track table for a header of the original export."""
    if header in TRACK_EXPORT_RENAMES:
        return TRACK_EXPORT_RENAMES[header]
    return header[: -len(PERCENT_SUFFIX)] if header.endswith(PERCENT_SUFFIX) else header


def ingest_tracks_csv(spark: SparkSession, path: str, target: str, multi_line: bool = False) -> DataFrame:
    """Track-list export text -> typed track table: the unnamed index column
    becomes ``row_id``, odd headers get plain names, play counts stay text."""
    plain = [plain_track_name(h) for h in read_header(spark, path)]
    _check_header(plain, schemas.TRACKS.names, path)
    return write_and_read(read_delimited(spark, path, schemas.TRACKS, multi_line=multi_line), target)


def ingest_sales_csv(spark: SparkSession, path: str, target: str, multi_line: bool = False) -> DataFrame:
    """Sales export text -> typed sales table; header names are trimmed before
    they are checked (the export writes ``'unique_id '``)."""
    trimmed = [h.strip() for h in read_header(spark, path)]
    _check_header(trimmed, schemas.PROPERTY_SALES.names, path)
    return write_and_read(read_delimited(spark, path, schemas.PROPERTY_SALES, multi_line=multi_line), target)
