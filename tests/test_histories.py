"""Runs, resales, weekly windows and credits: against reference SQL, and on made-up rows."""

import datetime as dt
import math

import numpy as np
import pytest

from quarry.plans import chart_moves, chart_runs, credits, film_history, incidence, resales
from tests.helpers import assert_matches_sql

CASES = [
    (chart_moves.daily_movers_job, chart_moves.DAILY_MOVERS_SQL),
    (film_history.prior_records_job, film_history.PRIOR_RECORDS_SQL),
    (chart_runs.title_runs_job, chart_runs.TITLE_RUNS_SQL),
    (credits.song_catalog_job, credits.SONG_CATALOG_SQL),
    (credits.collaborations_job, credits.COLLABORATIONS_SQL),
    (resales.resale_price_changes_job, resales.RESALE_PRICE_CHANGES_SQL),
    (incidence.fatality_by_coverage_job, incidence.FATALITY_BY_COVERAGE_SQL),
    (incidence.weekly_incidence_job, incidence.WEEKLY_INCIDENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_runs_break_at_missing_days_whatever_the_order_of_lines(spark):
    march = lambda day: dt.datetime(2022, 3, day)
    lines = [(1, "R", march(5), 4, "T", None, 1), (2, "R", march(2), 9, "T", None, None), (3, "R", march(2), 7, "T", None, 5),
             (4, "R", march(3), 8, "T", None, None), (5, "R", march(1), 8, "T", None, 2), (5, "R", march(1), 8, "T", None, 2), (6, "r", march(4), 1, "T", None, 1)]
    charts = spark.createDataFrame(lines, "_c0 long, region string, chart_date timestamp_ntz, position int, track_name string, artist_names string, streams long")
    runs = {(r.region, r.first_day.day): (r.last_day.day, r.days, r.best_position, r.total_streams) for r in chart_runs.title_runs(charts).collect()}
    assert runs == {("R", 1): (3, 3, 7, 7), ("R", 5): (5, 1, 4, 1), ("r", 4): (4, 1, 1, 1)}


def test_runs_need_two_shuffles_and_keep_missing_names_apart(spark):
    march = lambda day: dt.datetime(2022, 3, day)
    lines = [(1, None, march(1), 3, None, "", 4), (1, None, march(1), 3, None, "", 4), (2, None, march(2), 2, None, "", 4),
             (3, None, march(2), 1, None, None, None), (4, "", march(1), None, None, None, 1), (5, "", None, 5, None, None, 1)]
    charts = spark.createDataFrame(lines * 2, "_c0 long, region string, chart_date timestamp_ntz, position int, track_name string, artist_names string, streams long")
    runs = chart_runs.title_runs(charts)
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    day = lambda d: dt.date(2022, 3, d)
    assert sorted(map(tuple, runs.collect()), key=str) == sorted([
        (None, None, "", day(1), day(2), 2, 2, 8), (None, None, None, day(2), day(2), 1, 1, None),
        ("", None, None, day(1), day(1), 1, None, 1), ("", None, None, None, None, 1, 5, 1),
    ], key=str)
    assert chart_runs.title_runs(charts.limit(0)).count() == 0


def test_songs_match_across_sources_and_spellings(spark):
    tracks = spark.createDataFrame([("Night Sky (Live) - Remix", " Ann ", "5"), ("night sky", "ANN", "x"), ("Other", None, "1")], "track_name string, artist_names string, streams string")
    lines = [(1, "Global", "NIGHT SKY ", "ann", 7), (1, "Global", "NIGHT SKY ", "ann", 7), (2, "global", "Night Sky", "ann", 1), (3, "Global", "New", "Bo", None)]
    charts = spark.createDataFrame(lines, "_c0 long, region string, track_name string, artist_names string, streams long")
    assert sorted(map(tuple, credits.song_catalog(tracks, charts).collect())) == [("new", "bo", 1, 0, None, 1, None), ("night sky", "ann", 3, 2, 5, 1, 7)]


def test_pairs_ignore_order_and_repeated_names(spark):
    rows = [("B, A", "1", 2001), ("A, B ", "n/a", 1999), ("A, A", "9", 1990), ("C,,a, B", "4", 2000), (None, "1", 1980)]
    tracks = spark.createDataFrame(rows, "artist_names string, streams string, released_year int")
    found = {(r.artist_a, r.artist_b): tuple(r)[2:] for r in credits.collaborations(tracks).collect()}
    assert found == {("A", "B"): (2, 1, 1999), ("B", "C"): (1, 4, 2000), ("C", "a"): (1, 4, 2000), ("B", "a"): (1, 4, 2000)}


def test_resales_skip_double_keyed_and_free_sales(spark):
    day = lambda d, hour=0: dt.datetime(2015, 1, d, hour)
    rows = [(9, "P", "x", day(1), 100.0, "r"), (3, "P", None, day(5, 9), 150.0, "s"), (4, "P", "x", day(5), 150.0, "s"), (5, "P", "x", day(6), 0.0, "t"),
            (6, "P", "x", day(7), math.nan, "u"), (7, "P", "x", day(5), 75.0, "v"), (8, "Q", "y", day(1), 1.0, "w")]
    sales = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string, sale_date timestamp_ntz, sale_price double, legal_reference string")
    found = [tuple(r)[4:] for r in resales.resale_price_changes(sales).orderBy("sale_date", "unique_id").collect()]
    assert found == [(9, 100.0, 4, 50.0), (3, 150.0, 0, -50.0)]


def test_a_week_is_seven_days_and_conflicts_are_left_out(spark):
    day = lambda d: dt.datetime(2021, 5, d)
    rows = [("E", "L", day(1), 200.0, 5.0), ("E", "L", day(1), 200.0, 5.0), ("E", "L", day(7), 200.0, math.nan), ("E", "L", day(8), 0.0, -1.0),
            ("E", "L", day(9), 200.0, 3.0), ("E", "L", day(9), 200.0, 4.0), (None, "W", day(1), 9.0, 9.0)]
    reports = spark.createDataFrame(rows, "continent string, location string, date timestamp_ntz, population double, new_cases double")
    found = {r.date.day: tuple(r)[2:] for r in incidence.weekly_incidence(reports).collect()}
    assert found == {1: (5.0, 1, 2500.0), 7: (5.0, 1, 2500.0), 8: (-1.0, 1, None)}


def test_moves_compare_with_the_chart_before_even_after_a_gap(spark):
    march = lambda day: dt.datetime(2022, 3, day)
    lines = [(1, "R", march(1), 3, "T", None), (2, "R", march(4), 1, "T", None), (3, "R", march(4), 5, "T", None), (4, "R", march(5), 1, "Other", "A"), (5, "R", march(9), 2, "T", None)]
    charts = spark.createDataFrame(lines[::-1], "_c0 long, region string, chart_date timestamp_ntz, position int, track_name string, artist_names string")
    moves = [tuple(r)[4:] for r in chart_moves.daily_movers(charts).where("track_name = 'T'").orderBy("chart_day").collect()]
    assert moves == [(3, None, "new"), (1, 3, "up"), (None, 1, "out"), (2, None, "return")]


def test_releases_are_split_or_put_aside(spark, scratch_dir):
    texts = ["June 3, 1981 (Quoria)", " 1981 ", "may 1990 (New (Old) Land)", None, "February 30, 1990 (X)", "Juny 3, 1981", "1981 ()", "June 3 1981", "1981\n", "June 3, 1981 (Quoria)"]
    films = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "row_id long, released string, gross double")
    for _ in range(2):
        clean = film_history.clean_catalogue(films, scratch_dir)
    assert clean.columns == ["row_id", "release_date", "release_year", "release_country", "gross"]
    assert sorted(tuple(r)[:4] for r in clean.collect()) == [
        (0, dt.date(1981, 6, 3), 1981, "Quoria"), (1, None, 1981, None), (2, None, 1990, "New (Old) Land"), (3, None, None, None)]
    assert sorted(r.row_id for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()) == [4, 5, 6, 7, 8]


def test_prior_records_leave_out_films_of_the_same_year(spark):
    rows = [(1, 1990, "D", "S", None, 10.0), (2, 1990, "D", None, None, None), (3, 1992, "D", "D", None, math.nan), (4, 1992, "D", "D", None, math.nan), (5, 1995, "S", "S", "C", 1.0)]
    films = spark.createDataFrame(rows, "row_id long, year int, director string, star string, company string, gross double")
    found = {r.row_id: tuple(r)[2:] for r in film_history.prior_records(films).collect()}
    none = (0, None)
    assert found == {1: none * 3, 2: none * 3, 3: (2, 10.0) + none * 2, 5: none + (1, 10.0) + none}


def test_coverage_is_the_latest_count_up_to_the_day(spark):
    day = lambda d: dt.datetime(2021, 5, d)
    rows = [("E", "L", day(1), 100.0, 10.0, "1"), ("E", "L", day(3), 100.0, 20.0, " 4"), ("E", "L", day(4), 100.0, math.nan, "n/a"),
            ("E", "N", day(4), math.nan, 5.0, "5"), (None, "W", day(4), 100.0, 5.0, "5"), ("E", "M", day(4), 10.0, 0.0, "1")]
    reports = spark.createDataFrame(rows, "continent string, location string, date timestamp_ntz, population double, new_cases double, new_deaths string")
    counts = [("L ", day(2), "25"), ("L", day(2), "31"), ("L", day(3), ""), ("L", day(5), "90")]
    vaccinations = spark.createDataFrame(counts, "location string, date timestamp_ntz, people_vaccinated string")
    found = sorted(map(tuple, incidence.fatality_by_coverage(reports, vaccinations).collect()))
    assert found == [(0, 2, 10.0, 2, 20.0), (30, 2, 20.0, 4, 20.0)]


def test_price_index_equals_a_regression_over_all_pairs(spark, tables_dir):
    quarter = lambda day: (day.year, (day.month - 1) // 3)
    pairs = [(quarter(r.sale_date), quarter(r.sale_date - dt.timedelta(r.days_held)), math.log(r.sale_price / r.previous_price))
             for r in resales.resale_price_changes_job(spark, tables_dir).collect()]
    index = resales.price_index_job(spark, tables_dir).orderBy("quarter").collect()
    place = {quarter(r.quarter): i for i, r in enumerate(index)}
    design = np.zeros((len(pairs), len(index)))
    for row, (later, earlier, _) in enumerate(pairs):
        design[row, place[later]] += 1
        design[row, place[earlier]] -= 1
    levels = np.linalg.lstsq(design[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0]
    assert [r.price_index for r in index] == pytest.approx([100.0, *(100 * np.exp(levels))])
    assert sum(r.pairs for r in index) == len(pairs)


def test_price_index_is_missing_where_no_resale_leads(spark):
    rows = [(1, "P", 2013, 100.0), (2, "P", 2014, 150.0), (3, "Q", 2015, 10.0), (4, "Q", 2016, 20.0)]
    schema = "unique_id long, parcel_id string, property_address string, sale_date timestamp_ntz, sale_price double, legal_reference string"
    sales = spark.createDataFrame([(i, p, "x", dt.datetime(y, 5, 1), price, str(i)) for i, p, y, price in rows], schema)
    found = {r.quarter: (r.pairs, r.price_index and round(r.price_index, 6)) for r in resales.price_index(sales).collect()}
    assert found == {dt.date(2013, 4, 1): (0, 100.0), dt.date(2014, 4, 1): (1, 150.0), dt.date(2015, 4, 1): (0, None), dt.date(2016, 4, 1): (1, None)}
    assert resales.price_index(sales.where("false")).collect() == []
