import pytest
from pyspark.sql import functions as F

from quarry.plans import charts, music
from quarry.sources.tables import read_table
from tests.helpers import assert_matches_sql, duck, rows_of_spark

CASES = [
    (music.artists_by_tracks_job, music.ARTISTS_BY_TRACKS_SQL),
    (music.artist_count_job, music.ARTIST_COUNT_SQL),
    (music.artists_by_streams_job, music.ARTISTS_BY_STREAMS_SQL),
    (music.artist_catalog_job, music.ARTIST_CATALOG_SQL),
    (music.top_tracks_job, music.TOP_TRACKS_SQL),
    (music.artist_top_tracks_job, music.ARTIST_TOP_TRACKS_SQL),
    (music.artist_earnings_job, music.ARTIST_EARNINGS_SQL),
    (music.release_calendar_job, music.RELEASE_CALENDAR_SQL),
    (music.top_attribute_profile_job, music.TOP_ATTRIBUTE_PROFILE_SQL),
    (music.release_dates_job, music.RELEASE_DATES_SQL),
    (music.popularity_model_job, music.POPULARITY_MODEL_SQL),
    (music.artist_release_trend_job, music.ARTIST_RELEASE_TREND_SQL),
    (music.artist_best_year_job, music.ARTIST_BEST_YEAR_SQL),
    (music.artist_timelines_job, music.ARTIST_TIMELINES_SQL),
    (music.key_mode_shares_job, music.KEY_MODE_SHARES_SQL),
    (music.decade_top_rows_job, music.DECADE_TOP_ROWS_SQL),
    (music.decade_top_titles_job, music.DECADE_TOP_TITLES_SQL),
    (music.attribute_correlations_job, music.ATTRIBUTE_CORRELATIONS_SQL),
    (music.null_profile_job, music.TRACKS_NULL_PROFILE_SQL),
    (music.parse_streams_job, music.PARSE_STREAMS_SQL),
    (music.artist_list_vs_chart_job, music.ARTIST_LIST_VS_CHART_SQL),
    (charts.global_entries_job, charts.GLOBAL_ENTRIES_SQL),
    (charts.artists_by_tracks_job, charts.ARTISTS_BY_TRACKS_SQL),
    (charts.artists_by_streams_job, charts.ARTISTS_BY_STREAMS_SQL),
    (charts.top_tracks_job, charts.TOP_TRACKS_SQL),
    (charts.artist_top_tracks_job, charts.ARTIST_TOP_TRACKS_SQL),
    (charts.artist_earnings_job, charts.ARTIST_EARNINGS_SQL),
    (charts.tracks_missing_from_list_job, charts.TRACKS_MISSING_FROM_LIST_SQL),
    (charts.ingest_job, charts.INGEST_SQL),
    (charts.heavy_hitter_tracks_job, charts.HEAVY_HITTER_TRACKS_SQL),
    (charts.running_track_streams_job, charts.RUNNING_TRACK_STREAMS_SQL),
    (charts.daily_top3_job, charts.DAILY_TOP3_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_title_cleaning(spark):
    df = spark.createDataFrame([("A (x) - Live",), ("B (x (y) z)",), ("C-D",)], "t string")
    from quarry.functions import strip_dash_suffix, strip_parenthesised

    out = [r[0] for r in df.select(strip_dash_suffix(strip_parenthesised("t"))).collect()]
    assert out == ["A ", "B (x  z)", "C-D"]


def test_parse_plays_edge_cases(spark):
    from quarry.functions import parse_plays

    df = spark.createDataFrame([(" 12 ",), ("",), ("12.0",), ("n/a",), ("3000000000",), (None,),
                                ("99999999999999999999",)], "s string")
    out = [r[0] for r in df.select(parse_plays("s")).collect()]
    assert out == [12, None, None, None, 3000000000, None, None]


def test_attribute_model_finds_known_coefficients(spark, scratch_dir):
    # Made-up tracks whose plays are 1000 + 30 * danceability + 7 * energy.
    tracks = spark.range(40).selectExpr(
        "id AS row_id", "CAST(2000 + id AS INT) AS released_year", "id * 7 % 11 AS danceability", "id * 5 % 13 AS energy",
        *[f"id * {n} % 17 AS {name}" for n, name in enumerate(music.AUDIO_ATTRIBUTES, 2) if name not in ("danceability", "energy")],
    ).withColumn("streams", F.expr("CAST(1000 + 30 * danceability + 7 * energy AS STRING)"))
    unreadable = tracks.where("row_id = 0").withColumn("streams", F.lit("n/a"))
    out = music.attribute_model(tracks.union(unreadable), scratch_dir).collect()
    assert sorted(r.row_id for r in out if r.split == "test") == list(range(23, 40)) and len(out) == 40
    assert all(r.prediction == pytest.approx(r.streams, abs=1e-4) for r in out)
    weights = dict(map(tuple, spark.read.parquet(f"{scratch_dir}/weights").collect()))
    assert [weights[t] for t in ("intercept", "danceability", "energy", "valence")] == pytest.approx([1000, 30, 7, 0], abs=1e-4)
    scores = spark.read.parquet(f"{scratch_dir}/scores").collect()
    assert {r.split for r in scores} == {"train", "test"} and all(r.rmse < 1e-4 and r.r2 == pytest.approx(1) for r in scores)
    assert {r.prediction for r in music.attribute_model(tracks, scratch_dir, 1999).collect()} == {None}


def test_dependent_attributes_do_not_change_predictions(spark, scratch_dir):
    # Made-up tracks: one attribute is constant, and one is always twice another.
    plain = spark.range(60).selectExpr(
        "id AS row_id", "2000 AS released_year", "CAST(100000 + id * id AS STRING) AS streams",
        *[f"id * {n} % 23 AS {name}" for n, name in enumerate(music.AUDIO_ATTRIBUTES, 2)],
    ).withColumn("speechiness", F.lit(4))
    dependent = plain.withColumn("liveness", F.col("valence") * 2)
    predicted = lambda rows: [r.prediction for r in music.attribute_model(rows, scratch_dir).orderBy("row_id").collect()]
    without = predicted(plain.withColumn("liveness", F.lit(0)))
    assert predicted(dependent) == pytest.approx(without, rel=1e-6)
    assert sum(without) == pytest.approx(sum(100000 + i * i for i in range(60)))


def test_rank_keeps_ties(spark):
    df = spark.createDataFrame(
        [(1, 2001, "a", "9"), (2, 2002, "b", "7"), (3, 2003, "c", "7"), (4, 2004, "d", "5")],
        "row_id bigint, released_year int, track_name string, streams string",
    )
    out = music.decade_top_rows(df, k=2).orderBy("rank", "row_id").collect()
    assert [r.rank for r in out] == [1, 2, 2]


def test_others_row_is_null_when_nothing_remains(spark):
    from quarry.operators.ranking import top_k_with_others

    counts = spark.createDataFrame([(None, 4), ("a", 3), ("b", 2), ("c", 1)], "k string, n bigint")
    two = {r.k: r.n for r in top_k_with_others(counts, "k", "n", 2).collect()}
    assert two == {None: 4, "a": 3, "Others": 3}
    four = {r.k: r.n for r in top_k_with_others(counts, "k", "n", 4).collect()}
    assert four["Others"] is None and len(four) == 5


def test_approx_median_within_rank_error(spark, tables_dir):
    got = {r.decade: (r.n, r.median_streams) for r in music.approx_median_streams_job(spark, tables_dir).collect()}
    con = duck(tables_dir)
    values = con.sql(
        f"SELECT CAST(floor(released_year / 10) * 10 AS INTEGER) AS d, {music.PLAYS_TEXT} AS s FROM tracks"
    ).fetchall()
    by_decade = {}
    for d, s in values:
        if s is not None:
            by_decade.setdefault(d, []).append(s)
    assert set(got) == set(by_decade)
    for d, vals in by_decade.items():
        n, med = got[d]
        assert n == len(vals) and med in vals
        below = sum(1 for v in vals if v <= med)
        assert abs(below - n / 2) <= max(1, 0.01 * n) + 0.5


def test_approx_distinct_within_five_percent(spark, tables_dir):
    got = {r.region: r.distinct_tracks for r in charts.approx_distinct_tracks_job(spark, tables_dir).collect()}
    exact = dict(duck(tables_dir).sql(
        "SELECT region, count(DISTINCT track_name) FROM chart_entries GROUP BY region").fetchall())
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


def test_running_streams_never_decrease(spark, odd_tables_dir):
    out = charts.running_track_streams_job(spark, odd_tables_dir)
    from pyspark.sql import Window

    w = Window.partitionBy("track_name").orderBy("chart_date")
    bad = out.withColumn("prev", F.lag("running_streams").over(w)).where("running_streams < prev")
    assert bad.count() == 0


def test_ingest_law(spark, odd_tables_dir, scratch_dir):
    raw = read_table(spark, odd_tables_dir, "chart_entries")
    loaded = charts.ingest(raw, scratch_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    ids = {r[0] for r in loaded.select("_c0").collect()} | {r[0] for r in quarantine.select("_c0").collect()}
    assert ids == {r[0] for r in raw.select("_c0").distinct().collect()}
    assert loaded.columns == charts.ENTRY_COLUMNS
    assert rows_of_spark(loaded.where("region = 'global'").limit(1))
