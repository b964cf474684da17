from quarry.plans import epidemic, films, music, runs, sales
from quarry.sources.tables import read_table


def _manifest(df):
    return {r.output_name: r.row_count for r in df.collect()}


def test_sales_run(spark, tables_dir, scratch_dir):
    raw = read_table(spark, tables_dir, "property_sales")
    first = _manifest(runs.sales_run(spark, raw, scratch_dir))
    assert first["sales_clean_table"] == raw.count()
    assert first["sales_duplicate_report"] == sales.duplicate_report(raw).count()
    # A rerun replaces, never appends.
    assert _manifest(runs.sales_run(spark, raw, scratch_dir)) == first


def test_epidemic_run(spark, tables_dir, scratch_dir):
    deaths = read_table(spark, tables_dir, "epi_deaths")
    vacc = read_table(spark, tables_dir, "epi_vaccinations")
    got = _manifest(runs.epidemic_run(spark, tables_dir, "and", scratch_dir))
    assert len(got) == 11
    assert got["epi_vaccination_progress"] == epidemic.vaccination_progress(deaths, vacc).count()
    assert got["epi_vaccination_staged"] == got["epi_vaccination_view"] == got["epi_vaccination_progress"]
    assert got["epi_global_totals"] == 1


def test_film_run(spark, small_tables_dir, scratch_dir):
    catalogue = read_table(spark, small_tables_dir, "films")
    got = _manifest(runs.film_run(spark, catalogue, scratch_dir))
    assert len(got) == 12
    assert got["film_corr_kendall"] == 36 and got["film_encoded_correlations"] == 256
    assert got["film_top_companies"] == films.top_companies(catalogue).count()


def test_music_run(spark, small_tables_dir, scratch_dir):
    tracks = read_table(spark, small_tables_dir, "tracks")
    chart = read_table(spark, small_tables_dir, "chart_entries")
    got = _manifest(runs.music_run(spark, tracks, chart, music.DEFAULT_ARTIST, scratch_dir))
    assert len(got) == 21
    assert got["music_top_attribute_profile"] == 7
    quarantined = spark.read.parquet(f"{scratch_dir}/_quarantine").count()
    valid, _ = music.split_streams(tracks)
    assert quarantined + valid.count() == tracks.count()
