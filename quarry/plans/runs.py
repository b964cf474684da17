"""Whole-analysis runs: one entry point per analysis that computes every
result from the raw tables, writes each to its own folder under an output root
(replacing earlier runs) and returns a manifest of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import charts, epidemic, films, music, sales
from quarry.session import job_root
from quarry.sources.tables import read_table, write_and_read, write_table

MANIFEST_SCHEMA = "output_name string, row_count bigint"


def write_results(spark: SparkSession, results: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each result to ``root/<name>`` (replacing) and list the row counts
    read back from the written files. The manifest has one row per result, so
    its size is fixed by the analysis, not by the data."""
    rows = []
    for name, df in results.items():
        path = f"{root}/{name}"
        write_table(df, path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def epidemic_run(spark: SparkSession, tables_dir: str, needle: str, root: str) -> DataFrame:
    """The whole epidemic analysis: every result, the typed staging table and the
    two named views over the stored tables."""
    deaths = read_table(spark, tables_dir, "epi_deaths")
    vaccinations = read_table(spark, tables_dir, "epi_vaccinations")
    results = {
        "epi_country_series": epidemic.country_series(deaths),
        "epi_fatality_rate": epidemic.fatality_rate(deaths, needle),
        "epi_infection_rate": epidemic.infection_rate(deaths, needle),
        "epi_peak_infection": epidemic.peak_infection(deaths),
        "epi_deaths_by_location": epidemic.deaths_by_location(deaths),
        "epi_deaths_by_continent": epidemic.deaths_by_continent(deaths),
        "epi_global_totals": epidemic.global_totals(deaths),
        "epi_vaccination_progress": epidemic.vaccination_progress(deaths, vaccinations),
        "epi_vaccination_staged": epidemic.vaccination_staged(
            spark, deaths, vaccinations, f"{root}/_staging/{epidemic.STAGING_TABLE}"
        ),
        "epi_vaccination_view": epidemic.vaccination_view_job(spark, tables_dir),
        "epi_infection_view": epidemic.infection_view_job(spark, tables_dir),
    }
    return write_results(spark, results, root)


def sales_run(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """The sales cleaning script: flag counts of the raw flag (before recoding),
    the duplicate report and the cleaned table (input row count)."""
    results = {
        "sales_vacancy_flag_counts": sales.vacancy_flag_counts(raw),
        "sales_duplicate_report": sales.duplicate_report(raw),
        "sales_clean_table": sales.clean_table(raw),
    }
    return write_results(spark, results, root)


def film_run(spark: SparkSession, catalogue: DataFrame, root: str) -> DataFrame:
    """Every profile, correlation and ranking table of the film notebook."""
    pairs = films.numeric_pairs(catalogue)
    results = {
        "film_column_profile": films.column_profile(catalogue),
        "film_gross_box_summary": films.gross_box_summary(catalogue),
        "film_gross_outliers": films.gross_outliers(catalogue),
        "film_trends": films.trends(catalogue),
        "film_corr_pearson": films.corr_pearson(catalogue),
        "film_corr_spearman": films.corr_spearman(catalogue, pairs),
        "film_corr_kendall": films.corr_kendall(catalogue, pairs),
        "film_strong_pairs": films.strong_code_pairs(catalogue),
        "film_top_companies": films.top_companies(catalogue),
        "film_top_company_years": films.top_company_years(catalogue),
        "film_budget_gross_density": films.budget_gross_density(catalogue, 20),
        "film_encoded_correlations": films.encoded_correlations(catalogue),
    }
    return write_results(spark, results, root)


def music_run(
    spark: SparkSession, tracks: DataFrame, chart: DataFrame, artist: str, root: str
) -> DataFrame:
    """Every ranking, profile and model output of the music analysis.

    Play counts are validated first: unreadable ones are written to
    ``root/_quarantine`` before any ranking, and rankings see them as missing.
    """
    valid, quarantine = music.split_streams(tracks)
    write_and_read(quarantine, f"{root}/_quarantine")
    plays = music.track_plays(tracks)
    global_plays = charts.global_chart(chart)
    results = {
        "chart_global_entries": charts.global_entries(chart),
        "music_artists_by_tracks": music.artists_by_titles(plays),
        "chart_artists_by_tracks": music.artists_by_titles(global_plays),
        "music_artist_count": music.artist_count(tracks),
        "music_artists_by_streams": music.artists_by_plays(plays),
        "chart_artists_by_streams": music.artists_by_plays(global_plays),
        "music_artist_catalog": music.artist_catalog(tracks, artist),
        "music_top_tracks": music.top_titles(plays),
        "chart_top_tracks": music.top_titles(global_plays),
        "music_artist_top_tracks": music.artist_top_titles(plays, artist),
        "chart_artist_top_tracks": music.artist_top_titles(global_plays, artist),
        "music_artist_earnings": music.artist_earnings(plays, artist),
        "chart_artist_earnings": music.artist_earnings(global_plays, artist),
        "music_release_calendar": music.release_calendar(tracks),
        "music_top_attribute_profile": music.top_attribute_profile(tracks),
        "music_popularity_model": music.popularity_model(tracks, artist),
        "music_artist_best_year": music.artist_best_year(tracks),
        "music_artist_timelines": music.artist_timelines(tracks),
        "music_key_mode_shares": music.key_mode_shares(tracks),
        "music_decade_top_rows": music.decade_top_rows(tracks),
        "music_decade_top_titles": music.decade_top_titles(tracks),
    }
    return write_results(spark, results, root)


# --- jobs over a folder of tables ------------------------------------------------


def epidemic_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epidemic_run(spark, tables_dir, epidemic.DEFAULT_NEEDLE, job_root(spark, "epi_analysis_run", tables_dir))


def sales_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_run(
        spark, read_table(spark, tables_dir, "property_sales"), job_root(spark, "sales_cleaning_run", tables_dir)
    )


def film_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_run(spark, read_table(spark, tables_dir, "films"), job_root(spark, "film_profile_run", tables_dir))


def music_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music_run(
        spark,
        read_table(spark, tables_dir, "tracks"),
        read_table(spark, tables_dir, "chart_entries"),
        music.DEFAULT_ARTIST,
        job_root(spark, "music_analysis_run", tables_dir),
    )
