"""Cases per week and head, and deaths by vaccination coverage, from reports that agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nan_to_null, parse_count, percent_ratio
from quarry.sources.tables import read_table

DAYS = 7
PER_PEOPLE = 100_000


def undisputed_reports(reports: DataFrame) -> DataFrame:
    """One row for each location and date, repeated reports counting once. Where reports of
    one location and date differ, none is kept."""
    data = [c for c in reports.columns if c not in ("location", "date")]
    row = F.struct(*[F.col(f"`{c}`") for c in data])
    per_key = reports.dropDuplicates().groupBy("location", "date").agg(F.count("*").alias("_n"), F.first(row).alias("_row"))
    return per_key.where("_n = 1").select("location", "date", "_row.*").select(*reports.columns)


def weekly_incidence(reports: DataFrame) -> DataFrame:
    """New cases of each country over the last seven calendar days, for every day with a
    report. Days without one add nothing, and do not stretch the window."""
    countries = undisputed_reports(reports).where("continent IS NOT NULL")
    day = F.unix_date(F.to_date("date"))
    week = Window.partitionBy("location").orderBy(day).rangeBetween(1 - DAYS, 0)
    cases = nan_to_null("new_cases")
    summed = countries.select("location", "date", "population", F.sum(cases).over(week).alias("cases_7d"), F.count(cases).over(week).cast("int").alias("days_counted"))
    rate = F.try_divide("cases_7d", nan_to_null("population")) * PER_PEOPLE
    return summed.select("location", "date", "cases_7d", "days_counted", rate.alias("incidence_7d"))


def fatality_by_coverage(reports: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Deaths as a percentage of cases at each level of vaccination coverage, in steps of
    ten percent, over all days of all countries with a known population.

    A day's coverage comes from the location's latest count up to that day, 0 before the
    first one. Both tables go through one window by location, in place of a join on
    date ranges. Spaces around location names are ignored between the tables.
    """
    people = nan_to_null("population")
    days = undisputed_reports(reports).where(F.col("continent").isNotNull() & (people > 0)).select(
        F.trim("location").alias("place"), "date", people.alias("people"), nan_to_null("new_cases").alias("cases"),
        parse_count("new_deaths").alias("deaths"),
    )
    counts = vaccinations.groupBy(F.trim("location").alias("place"), "date").agg(
        F.max(parse_count("people_vaccinated")).alias("counted")
    )
    so_far = Window.partitionBy("place").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.unionByName(counts, allowMissingColumns=True).withColumn(
        "vaccinated", F.coalesce(F.last("counted", ignorenulls=True).over(so_far), F.lit(0))
    )
    level = (F.floor(F.col("vaccinated") * F.lit(10.0) / F.col("people")) * 10).cast("int")
    sums = known.where("people IS NOT NULL").groupBy(level.alias("coverage_from")).agg(
        F.count("*").alias("country_days"), F.sum("cases").alias("new_cases"), F.sum("deaths").alias("new_deaths")
    )
    return sums.withColumn("death_percentage", percent_ratio("new_deaths", "new_cases"))


def fatality_by_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatality_by_coverage(read_table(spark, tables_dir, "epi_deaths"), read_table(spark, tables_dir, "epi_vaccinations"))


def weekly_incidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_incidence(read_table(spark, tables_dir, "epi_deaths"))


WEEKLY_INCIDENCE_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM epi_deaths),
agreed AS (SELECT location, date FROM distinct_rows GROUP BY 1, 2 HAVING count(*) = 1),
countries AS (
  SELECT location, date, CASE WHEN NOT isnan(population) THEN population END AS population,
         CASE WHEN NOT isnan(new_cases) THEN new_cases END AS cases
  FROM distinct_rows SEMI JOIN agreed USING (location, date) WHERE continent IS NOT NULL
)
SELECT c.location, c.date, sum(w.cases) AS cases_7d, count(w.cases)::INT AS days_counted,
       sum(w.cases) / nullif(any_value(c.population), 0) * 100000 AS incidence_7d
FROM countries c JOIN countries w ON w.location = c.location AND w.date BETWEEN c.date - INTERVAL 6 DAY AND c.date
GROUP BY c.location, c.date
"""

FATALITY_BY_COVERAGE_SQL = r"""
WITH distinct_rows AS (SELECT DISTINCT * FROM epi_deaths),
agreed AS (SELECT location, date FROM distinct_rows GROUP BY 1, 2 HAVING count(*) = 1),
days AS (
  SELECT trim(location) AS place, date, population, CASE WHEN NOT isnan(new_cases) THEN new_cases END AS cases,
         CASE WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+') THEN trim(new_deaths)::BIGINT END AS deaths
  FROM distinct_rows SEMI JOIN agreed USING (location, date)
  WHERE continent IS NOT NULL AND population > 0 AND NOT isnan(population)
),
counts AS (
  SELECT trim(location) AS place, date, max(trim(people_vaccinated)::BIGINT) AS counted
  FROM epi_vaccinations WHERE regexp_full_match(trim(people_vaccinated), '-?[0-9]+') GROUP BY 1, 2
),
levels AS (
  SELECT d.*, (10 * floor(10 * coalesce(counted, 0) / population))::INT AS coverage_from
  FROM days d ASOF LEFT JOIN counts c ON c.place = d.place AND c.date <= d.date
)
SELECT coverage_from, count(*) AS country_days, sum(cases) AS new_cases, sum(deaths)::BIGINT AS new_deaths,
       sum(deaths) / nullif(sum(cases), 0) * 100 AS death_percentage
FROM levels GROUP BY coverage_from
"""
