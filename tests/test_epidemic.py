import pytest
from pyspark.sql import functions as F

from quarry.plans import epidemic as epi
from quarry.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark

CASES = [
    (epi.country_series_job, epi.COUNTRY_SERIES_SQL),
    (epi.fatality_rate_job, epi.FATALITY_RATE_SQL),
    (epi.infection_rate_job, epi.INFECTION_RATE_SQL),
    (epi.peak_infection_job, epi.PEAK_INFECTION_SQL),
    (epi.deaths_by_location_job, epi.DEATHS_BY_LOCATION_SQL),
    (epi.deaths_by_continent_job, epi.DEATHS_BY_CONTINENT_SQL),
    (epi.global_totals_job, epi.GLOBAL_TOTALS_SQL),
    (epi.daily_global_totals_job, epi.DAILY_GLOBAL_TOTALS_SQL),
    (epi.continent_daily_cases_job, epi.CONTINENT_DAILY_CASES_SQL),
    (epi.vaccination_progress_job, epi.VACCINATION_PROGRESS_SQL),
    (epi.vaccination_view_job, epi.VACCINATION_VIEW_ORACLE_SQL),
    (epi.infection_view_job, epi.PEAK_INFECTION_SQL),
    (epi.location_consistency_job, epi.LOCATION_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_needle_ignores_case(spark, tables_dir):
    deaths = read_table(spark, tables_dir, "epi_deaths")
    lower = rows_of_spark(epi.fatality_rate(deaths, "and"))
    upper = rows_of_spark(epi.fatality_rate(deaths, "AND"))
    assert lower and lower == upper


def test_staged_agrees_with_progress(spark, tables_dir, scratch_dir):
    deaths = read_table(spark, tables_dir, "epi_deaths")
    vacc = read_table(spark, tables_dir, "epi_vaccinations")
    staged = epi.vaccination_staged(spark, deaths, vacc, f"{scratch_dir}/staged")
    assert dict(staged.dtypes)["population"] == "decimal(18,0)"
    first = rows_of_spark(staged)
    # A rerun replaces the staging table and gives the same rows.
    again = rows_of_spark(epi.vaccination_staged(spark, deaths, vacc, f"{scratch_dir}/staged"))
    assert_same_rows(again, first)
    progress = epi.vaccination_progress(deaths, vacc)
    a = [(r[1], r[2], None if r[5] is None else int(r[5])) for r in first]
    b = rows_of_spark(progress.select("location", "date", "rolling_people_vaccinated"))
    assert_same_rows(a, b)


def test_staged_rounds_half_away_from_zero(spark, scratch_dir):
    deaths = spark.createDataFrame(
        [("Asia", "X", 2.5)], "continent string, location string, population double"
    ).withColumn("date", F.lit("2021-01-01").cast("timestamp_ntz"))
    vacc = spark.createDataFrame([("X", " 4 ")], "location string, new_vaccinations string").withColumn(
        "date", F.lit("2021-01-01").cast("timestamp_ntz")
    )
    row = epi.vaccination_staged(spark, deaths, vacc, f"{scratch_dir}/t", table="t_round").collect()[0]
    assert int(row.population) == 3 and int(row.rolling_people_vaccinated) == 4
    assert row.percent_people_vaccinated == pytest.approx(4 / 3 * 100)


def test_running_total_ties_and_nulls(spark):
    # (day, value): (1, NULL), (2, 5), (2, 7), (3, NULL) -> NULL, 12, 12, 12
    deaths = spark.createDataFrame(
        [("Asia", "X", 1, 100.0), ("Asia", "X", 2, 100.0), ("Asia", "X", 3, 100.0)],
        "continent string, location string, d int, population double",
    ).withColumn("date", F.make_timestamp_ntz(F.lit(2021), F.lit(1), "d", F.lit(0), F.lit(0), F.lit(0))).drop("d")
    vacc = spark.createDataFrame(
        [("X", 1, None), ("X", 2, "5"), ("X", 2, "7"), ("X", 3, "n/a")],
        "location string, d int, new_vaccinations string",
    ).withColumn("date", F.make_timestamp_ntz(F.lit(2021), F.lit(1), "d", F.lit(0), F.lit(0), F.lit(0))).drop("d")
    out = epi.vaccination_progress(deaths, vacc).orderBy("date", "new_vaccinations")
    assert [r.rolling_people_vaccinated for r in out.collect()] == [None, 12, 12, 12]


def test_panel_quarantines_conflicts(spark, odd_tables_dir, scratch_dir):
    panel = epi.panel_ingest(spark, odd_tables_dir, scratch_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    raw = read_table(spark, odd_tables_dir, "epi_deaths")
    keys = raw.select("location", "date").distinct().count()
    qkeys = quarantine.select("location", "date").distinct().count()
    assert panel.count() + qkeys == keys
    assert panel.groupBy("location", "date").count().where("count > 1").count() == 0
    assert panel.columns == epi.PANEL_COLUMNS
    first = panel.count()
    again = epi.panel_ingest(spark, odd_tables_dir, scratch_dir)
    assert again.count() == first


def test_view_follows_its_table(spark, tables_dir, scratch_dir):
    deaths = spark.read.parquet(f"{tables_dir}/epi_deaths.parquet")
    deaths.where("location < 'C'").write.parquet(f"{scratch_dir}/epi_deaths.parquet")
    before = epi.infection_view_job(spark, scratch_dir).count()
    deaths.where("location >= 'C'").write.mode("append").parquet(f"{scratch_dir}/epi_deaths.parquet")
    after = spark.table("epi_infection_view").count()
    assert before < after == epi.peak_infection_job(spark, tables_dir).count()
