"""Films prepared for modelling: readable releases, and what was known before each release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nan_to_null
from quarry.plans.films import drop_duplicates
from quarry.session import output_root
from quarry.sources.tables import read_table, write_and_read

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
# 'Month d, yyyy', 'Month yyyy' or 'yyyy', each with or without ' (Country)'
RELEASE = rf"(?is)^(?:({'|'.join(MONTHS)}) (?:([0-9]{{1,2}}), )?)?([0-9]{{4}})(?: \((.+)\))?\z"
CREDITS = ["director", "star", "company"]


def split_releases(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, unreadable) films, repeated lines counting once.

    Clean films have ``release_date``, ``release_year`` and ``release_country`` in place of
    the release text; what the text does not name is NULL. Texts of another form and
    impossible dates make a film unreadable; those films keep their columns.
    """
    part = lambda group: F.regexp_extract(F.trim("released"), RELEASE, group)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(part(1))).cast("int")
    year, day = part(3).try_cast("int"), part(2).try_cast("int")
    zero = F.lit(0)
    date = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
    country = part(4)
    parsed = drop_duplicates(films).withColumns({
        "release_date": date, "release_year": year, "release_country": F.when(country != "", country),
    })
    readable = F.col("released").isNull() | (
        F.col("release_year").isNotNull() & (day.isNull() | F.col("release_date").isNotNull())
    )
    columns = [c for name in films.columns for c in (["release_date", "release_year", "release_country"] if name == "released" else [name])]
    return parsed.where(readable).select(*columns), parsed.where(~readable).select(*films.columns)


def clean_catalogue(films: DataFrame, root: str) -> DataFrame:
    """Write clean films to ``root/films`` and unreadable ones to ``root/quarantine``,
    replacing earlier runs; returns the clean table as stored."""
    clean, unreadable = split_releases(films)
    write_and_read(unreadable, f"{root}/quarantine")
    return write_and_read(clean, f"{root}/films")


def prior_records(films: DataFrame) -> DataFrame:
    """Number and average gross of the earlier films of each film's director, star and company.

    Only films of lower years count, so nothing is told that was unknown at the release.
    Films are added up by name and year first: the running sums see one row a year, and
    the join that brings them back can be split where one name has very many films.
    """
    once = drop_duplicates(films).select("row_id", "year", *CREDITS, nan_to_null("gross").alias("gross"))
    out = once
    for credit in CREDITS:
        earlier = Window.partitionBy(credit).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
        yearly = once.where(F.col(credit).isNotNull()).groupBy(credit, "year").agg(
            F.count("*").alias("films"), F.count("gross").alias("known"), F.sum("gross").alias("total")
        )
        average = F.try_divide(F.sum("total").over(earlier), F.sum("known").over(earlier))
        record = yearly.select(credit, "year", F.sum("films").over(earlier).alias(f"{credit}_films"), average.alias(f"{credit}_avg_gross"))
        out = out.join(record, [credit, "year"], "left")
    counts = [(F.coalesce(f"{c}_films", F.lit(0)).alias(f"{c}_films"), F.col(f"{c}_avg_gross")) for c in CREDITS]
    return out.select("row_id", "year", *[column for pair in counts for column in pair])


def clean_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_catalogue(read_table(spark, tables_dir, "films"), output_root(spark, "film_clean_catalogue"))


def prior_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prior_records(read_table(spark, tables_dir, "films"))


PRIOR_RECORDS_SQL = """
WITH f AS (
  SELECT min(row_id) AS row_id, year, director, star, company, CASE WHEN NOT isnan(gross) THEN gross END AS gross
  FROM films
  GROUP BY name, rating, genre, year, released, score, votes, director, writer, star, country, budget, films.gross, company, runtime
)
SELECT row_id, year,
  (SELECT count(*) FROM f p WHERE p.director = f.director AND p.year < f.year) AS director_films,
  (SELECT avg(gross) FROM f p WHERE p.director = f.director AND p.year < f.year) AS director_avg_gross,
  (SELECT count(*) FROM f p WHERE p.star = f.star AND p.year < f.year) AS star_films,
  (SELECT avg(gross) FROM f p WHERE p.star = f.star AND p.year < f.year) AS star_avg_gross,
  (SELECT count(*) FROM f p WHERE p.company = f.company AND p.year < f.year) AS company_films,
  (SELECT avg(gross) FROM f p WHERE p.company = f.company AND p.year < f.year) AS company_avg_gross
FROM f
"""
