"""Epidemic panel: daily case and death reports per location, and vaccinations.

Inputs are the raw report tables ``epi_deaths`` (one report per location and
day, counts partly stored as text) and ``epi_vaccinations``. Aggregate rows
(income bands, unions) have no continent and are left out of country-level
figures. Counts stored as text are parsed strictly (see
``quarry.functions.parse_count``): junk, ``''`` and ``'12.0'`` are missing,
never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import contains_ignore_case, nan_to_null, parse_count, percent_ratio
from quarry.operators.metrics import distinct_with_null, spread_running_total
from quarry.session import output_root
from quarry.sources import schemas
from quarry.sources.tables import (
    create_typed_table,
    insert_by_position,
    read_table,
    stored_table,
    write_and_read,
)

DEFAULT_NEEDLE = "and"


def _countries(deaths: DataFrame) -> DataFrame:
    return deaths.where(F.col("continent").isNotNull())


def country_series(deaths: DataFrame) -> DataFrame:
    """Core daily figures of every country row (continent present), by location
    and date; repeated reports stay repeated."""
    return (
        _countries(deaths)
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def fatality_rate(deaths: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases, for locations whose
    name contains ``needle`` ignoring case (aggregates included)."""
    parsed = parse_count("total_deaths")
    return (
        deaths.where(contains_ignore_case("location", needle))
        .select(
            "location",
            "date",
            "total_cases",
            parsed.alias("total_deaths"),
            percent_ratio(parsed, "total_cases").alias("death_percentage"),
        )
        .orderBy("location", "date")
    )


def infection_rate(deaths: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Cumulative cases as a percentage of population, for locations whose name
    contains ``needle`` ignoring case."""
    return (
        deaths.where(contains_ignore_case("location", needle))
        .select(
            "location",
            "date",
            "population",
            nan_to_null("total_cases").alias("total_cases"),
            percent_ratio("total_cases", "population").alias("case_percentage"),
        )
        .orderBy("location", "date")
    )


def _peak_infection(deaths: DataFrame) -> DataFrame:
    cases = nan_to_null("total_cases")
    return (
        _countries(deaths)
        .groupBy("location", "population")
        .agg(
            F.max(cases).alias("highest_infection_count"),
            F.max(percent_ratio(cases, "population")).alias("percent_population_infected"),
        )
    )


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Per (location, population): the highest cumulative case count and the
    highest share of population infected."""
    return _peak_infection(deaths).orderBy(F.col("percent_population_infected").desc())


def deaths_by_location(deaths: DataFrame) -> DataFrame:
    """Per (location, population) -- population not shown -- the highest
    cumulative death count."""
    return (
        _countries(deaths)
        .groupBy("location", "population")
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
        .select("location", "total_death_count")
        .orderBy(F.col("total_death_count").desc())
    )


def deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Per continent, the highest cumulative death count of any one location in
    it (a maximum, not the continent's sum)."""
    return (
        _countries(deaths)
        .groupBy("continent")
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc())
    )


def _totals(cases: Column, deaths: Column) -> list[Column]:
    return [
        cases.alias("total_cases"),
        deaths.alias("total_deaths"),
        percent_ratio(deaths, cases).alias("death_percentage"),
    ]


def global_totals(deaths: DataFrame) -> DataFrame:
    """Worldwide sums of new cases and new deaths over country rows and deaths as
    a percentage of cases: one row."""
    sums = _countries(deaths).agg(
        F.sum(nan_to_null("new_cases")).alias("c"), F.sum(parse_count("new_deaths")).alias("d")
    )
    return sums.select(*_totals(F.col("c"), F.col("d")))


def daily_global_totals(deaths: DataFrame) -> DataFrame:
    """The worldwide totals per date."""
    sums = (
        _countries(deaths)
        .groupBy("date")
        .agg(F.sum(nan_to_null("new_cases")).alias("c"), F.sum(parse_count("new_deaths")).alias("d"))
    )
    return sums.select("date", *_totals(F.col("c"), F.col("d"))).orderBy("date")


def continent_daily_cases(deaths: DataFrame) -> DataFrame:
    """New cases and deaths summed per continent and date over country rows, with
    the number of distinct locations reporting."""
    return (
        _countries(deaths)
        .groupBy("continent", "date")
        .agg(
            F.sum(nan_to_null("new_cases")).alias("new_cases"),
            F.sum(parse_count("new_deaths")).alias("new_deaths"),
            F.count_distinct("location").alias("locations"),
        )
    )


def _vaccination_running(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    d = _countries(deaths).select("continent", "location", "date", "population")
    v = vaccinations.select(
        "location", "date", "new_vaccinations", parse_count("new_vaccinations").alias("_nv")
    )
    joined = d.join(v, ["location", "date"], "inner")
    return spread_running_total(joined, ["location"], "date", "_nv", "rolling_people_vaccinated")


def vaccination_progress(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running total of vaccinations per country and its share of population.

    Reports are matched on exact location text and date; every matching pair of
    reports is a row. The running total includes every row of the location dated
    on or before this one (rows of one date share it) and is NULL until the first
    readable count.
    """
    return _vaccination_running(deaths, vaccinations).select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        "rolling_people_vaccinated",
        percent_ratio("rolling_people_vaccinated", "population").alias("percent_people_vaccinated"),
    )


STAGING_TABLE = "percent_population_vaccinated"

# Declared types of the staging table: text keys, whole-number decimal measures.
STAGED_SCHEMA = T.StructType(
    schemas.struct("continent string, location string, date timestamp_ntz").fields
    + [
        T.StructField("population", T.DecimalType(18, 0)),
        T.StructField("new_vaccinations", T.DecimalType(18, 0)),
        T.StructField("rolling_people_vaccinated", T.DecimalType(18, 0)),
    ]
)


def vaccination_staged(
    spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame, location: str,
    table: str = STAGING_TABLE,
) -> DataFrame:
    """The vaccination progress stored through a typed staging table.

    The table is dropped if present, declared with whole-number
    ``decimal(18,0)`` measures, filled by column position (values are rounded
    half away from zero by the cast), then read back and the percentage computed
    from the stored decimals.
    """
    rows = _vaccination_running(deaths, vaccinations).select(
        "continent",
        "location",
        "date",
        "population",
        parse_count("new_vaccinations"),
        "rolling_people_vaccinated",
    )
    create_typed_table(spark, table, STAGED_SCHEMA, location)
    insert_by_position(rows, table, overwrite=True)
    stored = spark.table(table)
    pct = F.try_divide(F.col("rolling_people_vaccinated"), F.col("population")).cast("double") * 100.0
    return stored.withColumn("percent_people_vaccinated", pct)


VACCINATION_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       sum(CASE WHEN trim(v.new_vaccinations) RLIKE '^-?[0-9]+\\\\z'
                THEN try_cast(trim(v.new_vaccinations) AS BIGINT) END)
         OVER (PARTITION BY d.location ORDER BY d.date) AS rolling_people_vaccinated
FROM {deaths} d JOIN {vaccinations} v ON d.location = v.location AND d.date = v.date
WHERE d.continent IS NOT NULL
"""

INFECTION_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
SELECT location, population,
       max(nanvl(total_cases, CAST(NULL AS DOUBLE))) AS highest_infection_count,
       max(try_divide(nanvl(total_cases, CAST(NULL AS DOUBLE)),
                      nanvl(population, CAST(NULL AS DOUBLE))) * 100.0) AS percent_population_infected
FROM {deaths}
WHERE continent IS NOT NULL
GROUP BY location, population
"""


def vaccination_view(
    spark: SparkSession,
    deaths_table: str = "epi_deaths",
    vaccinations_table: str = "epi_vaccinations",
    view: str = "epi_vaccination_view",
) -> DataFrame:
    """Create (or replace) a named view of the vaccination running total over the
    two catalog tables and read it. The view stores its query, not its rows, so a
    later read reflects changes to the tables."""
    spark.sql(
        VACCINATION_VIEW_SQL.format(view=view, deaths=deaths_table, vaccinations=vaccinations_table)
    )
    return spark.table(view)


def infection_view(
    spark: SparkSession, deaths_table: str = "epi_deaths", view: str = "epi_infection_view"
) -> DataFrame:
    """Create (or replace) a named view of the per-country peak infection figures
    and read it."""
    spark.sql(INFECTION_VIEW_SQL.format(view=view, deaths=deaths_table))
    return spark.table(view)


def location_consistency(deaths: DataFrame) -> DataFrame:
    """Locations whose reports disagree on continent or population (NULL counts
    as a value), with the number of distinct values and of reports."""
    return (
        deaths.groupBy("location")
        .agg(
            distinct_with_null(F.col("continent")).alias("continents"),
            distinct_with_null(F.col("population")).alias("populations"),
            F.count(F.lit(1)).alias("report_rows"),
        )
        .where((F.col("continents") > 1) | (F.col("populations") > 1))
    )


PANEL_COLUMNS = [
    "iso_code",
    "continent",
    "location",
    "date",
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "hosp_patients",
    "reproduction_rate",
    "is_aggregate",
]


def split_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(panel, quarantine) from raw daily reports.

    Exact repeats count once. A (location, date) whose remaining reports still
    differ is a conflict and all its reports go to quarantine; every other pair
    gives one typed panel row.
    """
    distinct_reports = raw.dropDuplicates()
    per_key = distinct_reports.groupBy("location", "date").agg(F.count(F.lit(1)).alias("_versions"))
    tagged = distinct_reports.join(per_key, ["location", "date"])
    clean = tagged.where(F.col("_versions") == 1).select(
        "iso_code",
        "continent",
        "location",
        "date",
        "population",
        nan_to_null("total_cases").alias("total_cases"),
        nan_to_null("new_cases").alias("new_cases"),
        parse_count("total_deaths").alias("total_deaths"),
        parse_count("new_deaths").alias("new_deaths"),
        parse_count("hosp_patients").alias("hosp_patients"),
        nan_to_null("reproduction_rate").alias("reproduction_rate"),
        F.col("continent").isNull().alias("is_aggregate"),
    )
    conflicts = tagged.where(F.col("_versions") > 1).select(*raw.columns)
    return clean, conflicts


def panel_ingest(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Read raw reports with the declared schema, write the typed panel to
    ``root/panel`` and conflicting reports to ``root/quarantine`` (both replaced
    on rerun), and return the panel as written."""
    raw = read_table(spark, tables_dir, "epi_deaths", schema=schemas.EPI_DEATHS)
    panel, quarantine = split_panel(raw)
    write_and_read(quarantine, f"{root}/quarantine")
    return write_and_read(panel, f"{root}/panel")


# --- jobs over a folder of tables ------------------------------------------------


def _deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "epi_deaths")


def _vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "epi_vaccinations")


def country_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_series(_deaths(spark, tables_dir))


def fatality_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatality_rate(_deaths(spark, tables_dir))


def infection_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infection_rate(_deaths(spark, tables_dir))


def peak_infection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_infection(_deaths(spark, tables_dir))


def deaths_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_by_location(_deaths(spark, tables_dir))


def deaths_by_continent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_by_continent(_deaths(spark, tables_dir))


def global_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_totals(_deaths(spark, tables_dir))


def daily_global_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_global_totals(_deaths(spark, tables_dir))


def continent_daily_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_daily_cases(_deaths(spark, tables_dir))


def vaccination_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_progress(_deaths(spark, tables_dir), _vaccinations(spark, tables_dir))


def vaccination_staged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = f"{output_root(spark, 'epidemic')}/{STAGING_TABLE}"
    return vaccination_staged(
        spark, _deaths(spark, tables_dir), _vaccinations(spark, tables_dir), location
    )


def vaccination_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_view(spark, *(stored_table(tables_dir, t) for t in ("epi_deaths", "epi_vaccinations")))


def infection_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infection_view(spark, stored_table(tables_dir, "epi_deaths"))


def location_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_consistency(_deaths(spark, tables_dir))


def panel_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_ingest(spark, tables_dir, output_root(spark, "epi_panel"))


# --- reference SQL (DuckDB) used by the tests -------------------------------------

# Strict count parsing, written for DuckDB.
_COUNT = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_NONAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _count(c: str) -> str:
    return _COUNT.format(c=c)


def _nonan(c: str) -> str:
    return _NONAN.format(c=c)


COUNTRY_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM epi_deaths WHERE continent IS NOT NULL
"""

FATALITY_RATE_SQL = f"""
SELECT location, date, total_cases, {_count('total_deaths')} AS total_deaths,
       CAST({_count('total_deaths')} AS DOUBLE) / nullif({_nonan('total_cases')}, 0) * 100 AS death_percentage
FROM epi_deaths WHERE contains(lower(location), lower('{DEFAULT_NEEDLE}'))
"""

INFECTION_RATE_SQL = f"""
SELECT location, date, population, {_nonan('total_cases')} AS total_cases,
       {_nonan('total_cases')} / nullif({_nonan('population')}, 0) * 100 AS case_percentage
FROM epi_deaths WHERE contains(lower(location), lower('{DEFAULT_NEEDLE}'))
"""

PEAK_INFECTION_SQL = f"""
SELECT location, population, max({_nonan('total_cases')}) AS highest_infection_count,
       max({_nonan('total_cases')} / nullif({_nonan('population')}, 0) * 100) AS percent_population_infected
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY location, population
"""

DEATHS_BY_LOCATION_SQL = f"""
SELECT location, max({_count('total_deaths')}) AS total_death_count
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY location, population
"""

DEATHS_BY_CONTINENT_SQL = f"""
SELECT continent, max({_count('total_deaths')}) AS total_death_count
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY continent
"""

GLOBAL_TOTALS_SQL = f"""
SELECT sum({_nonan('new_cases')}) AS total_cases,
       CAST(sum({_count('new_deaths')}) AS BIGINT) AS total_deaths,
       CAST(sum({_count('new_deaths')}) AS DOUBLE) / nullif(sum({_nonan('new_cases')}), 0) * 100 AS death_percentage
FROM epi_deaths WHERE continent IS NOT NULL
"""

DAILY_GLOBAL_TOTALS_SQL = f"""
SELECT date, sum({_nonan('new_cases')}) AS total_cases,
       CAST(sum({_count('new_deaths')}) AS BIGINT) AS total_deaths,
       CAST(sum({_count('new_deaths')}) AS DOUBLE) / nullif(sum({_nonan('new_cases')}), 0) * 100 AS death_percentage
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY date
"""

CONTINENT_DAILY_CASES_SQL = f"""
SELECT continent, date, sum({_nonan('new_cases')}) AS new_cases,
       CAST(sum({_count('new_deaths')}) AS BIGINT) AS new_deaths,
       count(DISTINCT location) AS locations
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY continent, date
"""

VACCINATION_PROGRESS_SQL = f"""
WITH j AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         {_count('v.new_vaccinations')} AS nv
  FROM epi_deaths d JOIN epi_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
), r AS (
  SELECT *, CAST(sum(nv) OVER (PARTITION BY location ORDER BY date
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
  FROM j
)
SELECT continent, location, date, population, new_vaccinations, rolling_people_vaccinated,
       rolling_people_vaccinated / nullif({_nonan('population')}, 0) * 100 AS percent_people_vaccinated
FROM r
"""

VACCINATION_VIEW_ORACLE_SQL = f"""
WITH j AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         {_count('v.new_vaccinations')} AS nv
  FROM epi_deaths d JOIN epi_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
)
SELECT continent, location, date, population, new_vaccinations,
       CAST(sum(nv) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
FROM j
"""

LOCATION_CONSISTENCY_SQL = """
SELECT location,
       count(DISTINCT continent) + max(CASE WHEN continent IS NULL THEN 1 ELSE 0 END) AS continents,
       count(DISTINCT population) + max(CASE WHEN population IS NULL THEN 1 ELSE 0 END) AS populations,
       count(*) AS report_rows
FROM epi_deaths GROUP BY location
HAVING count(DISTINCT continent) + max(CASE WHEN continent IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT population) + max(CASE WHEN population IS NULL THEN 1 ELSE 0 END) > 1
"""
