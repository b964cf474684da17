"""Music analyses over the yearly track list (``tracks``) and the daily chart
export (``chart_entries``).

Rankings are written once against a "plays" frame -- rows with
``track_name``, ``artist_names`` and an integer ``streams`` -- so the same
function ranks the track list (play counts parsed from text) and the global
chart (play counts already integers). Credits are compared as exact text: a
joint credit "A, B" is its own group, while an artist search is a substring
match and so also finds joint credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (
    date_from_parts,
    floor_bucket,
    parse_plays,
    scale_by_rate,
    strip_dash_suffix,
    strip_parenthesised,
)
from quarry.operators.correlation import pearson_pairs
from quarry.operators.profiling import null_profile
from quarry.operators.ranking import peak_period, rank_within, semi_join_keys, top_k, top_k_with_others
from quarry.operators.regression import line_aggregates, linear_fit, linear_predict, predict_line
from quarry.session import output_root
from quarry.sources import schemas
from quarry.sources.tables import read_table, write_and_read, write_table

DEFAULT_ARTIST = "Lumen Thale"
EARNINGS_RATE = 0.04
EARNINGS_PER = 10
AUDIO_ATTRIBUTES = [
    "danceability",
    "valence",
    "energy",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
]
CORRELATED_COLUMNS = ["streams", "in_playlists", "in_charts", "bpm", *AUDIO_ATTRIBUTES]


def track_plays(tracks: DataFrame) -> DataFrame:
    """The track list with ``streams`` read as an integer (NULL when unreadable)."""
    return tracks.withColumn("streams", parse_plays("streams"))


# --- rankings over a plays frame -----------------------------------------------------


def artists_by_titles(plays: DataFrame, k: int = 10) -> DataFrame:
    """Credits with the most distinct non-NULL titles (ties by credit, NULL first)."""
    counts = plays.groupBy("artist_names").agg(
        F.count_distinct("track_name").alias("total_track_count")
    )
    order = [F.col("total_track_count").desc(), F.col("artist_names").asc_nulls_first()]
    return top_k(counts, order, k).select(
        F.col("rank").cast("int"), "artist_names", "total_track_count"
    )


def artists_by_plays(plays: DataFrame, k: int = 10) -> DataFrame:
    """Most-played credits: summed plays, NULL totals last, ties by credit."""
    totals = plays.groupBy("artist_names").agg(F.sum("streams").alias("total_streams"))
    order = [F.col("total_streams").desc_nulls_last(), F.col("artist_names").asc_nulls_first()]
    return top_k(totals, order, k).select(F.col("rank").cast("int"), "artist_names", "total_streams")


def top_titles(plays: DataFrame, k: int = 10) -> DataFrame:
    """Most-played titles, equal titles by different artists merged."""
    totals = plays.groupBy("track_name").agg(F.sum("streams").alias("total_streams"))
    order = [F.col("total_streams").desc_nulls_last(), F.col("track_name").asc_nulls_first()]
    return top_k(totals, order, k).select(F.col("rank").cast("int"), "track_name", "total_streams")


def crediting(plays: DataFrame, artist: str) -> DataFrame:
    """Rows whose credit mentions ``artist`` (case-sensitive substring, so joint
    credits match too)."""
    return plays.where(F.col("artist_names").contains(artist))


def artist_top_titles(plays: DataFrame, artist: str = DEFAULT_ARTIST, k: int = 10) -> DataFrame:
    """The artist's most-played titles."""
    return top_titles(crediting(plays, artist), k)


def artist_earnings(
    plays: DataFrame,
    artist: str = DEFAULT_ARTIST,
    rate: float = EARNINGS_RATE,
    per: float = EARNINGS_PER,
    k: int = 10,
) -> DataFrame:
    """The artist's top titles with estimated earnings at ``rate`` per ``per`` plays."""
    return artist_top_titles(plays, artist, k).withColumn(
        "earnings", scale_by_rate("total_streams", rate, per)
    )


def artist_catalog(plays: DataFrame, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Distinct titles of every row crediting the artist."""
    return crediting(plays, artist).select("track_name").distinct()


# --- track-list analyses -------------------------------------------------------------


def artist_count(tracks: DataFrame) -> DataFrame:
    """Number of distinct credits, NULL counting as one more."""
    c = F.col("artist_names")
    return tracks.agg(
        (F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0)))
        .cast("bigint")
        .alias("artist_groups")
    )


def release_calendar(tracks: DataFrame) -> DataFrame:
    """Tracks released per year, per month and per day of month (stored parts,
    even for impossible dates), in one pass: each row is unpivoted into its three
    (field, value) pairs and counted once."""
    long = tracks.select(
        F.expr(
            "stack(3, 'year', released_year, 'month', released_month, 'day', released_day)"
            " AS (field, value)"
        )
    )
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("tracks")).select(
        "field", F.col("value").cast("int"), "tracks"
    )


def top_attribute_profile(tracks: DataFrame, k: int = 100) -> DataFrame:
    """Mean audio attributes of the ``k`` most-played rows (ties by row id) and
    each mean's share of the sum of the means."""
    plays = track_plays(tracks)
    head = plays.orderBy(F.col("streams").desc_nulls_last(), F.col("row_id").asc()).limit(k)
    means = head.agg(*[F.avg(a).alias(a) for a in AUDIO_ATTRIBUTES])
    total = " + ".join(f"coalesce({a}, 0)" for a in AUDIO_ATTRIBUTES)
    entries = ", ".join(f"'{a}', {a}" for a in AUDIO_ATTRIBUTES)
    long = means.selectExpr(
        f"stack({len(AUDIO_ATTRIBUTES)}, {entries}) AS (attribute, mean_value)", f"{total} AS _sum"
    )
    return long.select(
        "attribute",
        F.col("mean_value").cast("double"),
        (F.try_divide(F.col("mean_value"), F.col("_sum")) * 100.0).alias("share_pct"),
    )


def release_dates(tracks: DataFrame) -> DataFrame:
    """Each track's release date (midnight) or NULL when the parts are not a real
    calendar date."""
    return tracks.select(
        "row_id", date_from_parts("released_year", "released_month", "released_day").alias("release_date")
    )


def _artist_rows(tracks: DataFrame, artist: str) -> DataFrame:
    rows = tracks.where(F.col("artist_names") == artist).select(
        "row_id",
        "released_year",
        date_from_parts("released_year", "released_month", "released_day").alias("date"),
        parse_plays("streams").alias("streams"),
    )
    return rows.where(F.col("date").isNotNull() & F.col("streams").isNotNull())


def popularity_model(
    tracks: DataFrame, artist: str = DEFAULT_ARTIST, cutoff_year: int = 2023
) -> DataFrame:
    """Fit play counts on play counts (the single feature is the label itself) for
    one exactly matched artist, trained on releases up to ``cutoff_year`` and
    scored on both halves. Predictions equal the play counts whenever training
    holds two distinct values."""
    rows = _artist_rows(tracks, artist)
    is_train = F.year("date") <= cutoff_year
    x = F.col("streams").cast("double")
    model = rows.where(is_train).agg(*line_aggregates(x, x))
    scored = predict_line(rows, model, F.col("streams"))
    return scored.select(
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        "date",
        "streams",
        "prediction",
    ).orderBy("date")


def artist_release_trend(
    tracks: DataFrame, artist: str = DEFAULT_ARTIST, cutoff_year: int = 2022
) -> DataFrame:
    """Play counts of one artist's releases regressed on the release date (days
    since 1970-01-01), fitted on releases up to ``cutoff_year`` and used to
    predict the later ones."""
    rows = _artist_rows(tracks, artist).withColumn("_x", F.unix_date(F.to_date("date")).cast("double"))
    is_train = F.col("released_year") <= cutoff_year
    model = rows.where(is_train).agg(*line_aggregates(F.col("_x"), F.col("streams").cast("double")))
    scored = predict_line(rows, model, F.col("_x"))
    return scored.select(
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        "row_id",
        F.col("date").alias("release_date"),
        "streams",
        "prediction",
    )


def attribute_model(tracks: DataFrame, root: str, cutoff_year: int = 2022) -> DataFrame:
    """Play counts fitted on all audio attributes together, on releases up to ``cutoff_year``,
    and predicted for every track. Tracks lacking the year, the plays or an attribute are left
    out; without training rows predictions are NULL.

    Writes the intercept and weights to ``root/weights``, and to ``root/scores`` how far each
    split's predictions are off: the root mean squared error, and R squared (NULL where all
    plays are equal)."""
    rows = track_plays(tracks).select(
        "row_id", F.when(F.col("released_year") <= cutoff_year, "train").otherwise("test").alias("split"),
        "released_year", "streams", F.col("streams").cast("double").alias("_label"), *AUDIO_ATTRIBUTES,
    ).dropna()
    train = rows.where("split = 'train'")
    if train.isEmpty():
        weights, scored = [(name, None) for name in ("intercept", *AUDIO_ATTRIBUTES)], rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model = linear_fit(train, AUDIO_ATTRIBUTES, "_label")
        weights = [("intercept", float(model.intercept)), *zip(AUDIO_ATTRIBUTES, map(float, model.coefficients))]
        scored = linear_predict(model, rows, AUDIO_ATTRIBUTES)
    write_table(tracks.sparkSession.createDataFrame(weights, "term string, weight double").coalesce(1), f"{root}/weights")
    error, spread = F.avg((F.col("prediction") - F.col("_label")) ** 2), F.var_pop("_label")
    write_table(scored.groupBy("split").agg(F.sqrt(error).alias("rmse"), (1 - F.try_divide(error, spread)).alias("r2")), f"{root}/scores")
    return scored.select("row_id", "split", "streams", "prediction")


def _top_credits(plays: DataFrame, k: int) -> DataFrame:
    totals = plays.groupBy("artist_names").agg(F.sum("streams").alias("total_streams"))
    order = [F.col("total_streams").desc_nulls_last(), F.col("artist_names").asc_nulls_first()]
    return top_k(totals, order, k)


def _year_totals(plays: DataFrame, credits: DataFrame) -> DataFrame:
    return (
        semi_join_keys(plays, credits, "artist_names")
        .groupBy("artist_names", "released_year")
        .agg(F.sum("streams").alias("year_streams"))
    )


def artist_best_year(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played credits with their total and the release year that
    earned them most (earliest on ties).

    Written as one plan: the top credits (k rows, broadcast) select their rows
    with a semi-join, and the best year is a ``max`` over (total, -year) structs
    -- no per-artist driver loop.
    """
    plays = track_plays(tracks)
    top = _top_credits(plays, k)
    years = _year_totals(plays, top)
    best = years.groupBy("artist_names").agg(
        F.max(F.struct(F.col("year_streams"), (-F.col("released_year")).alias("neg_year"))).alias("_b")
    )
    return top.join(best, "artist_names").select(
        F.col("rank").cast("int"),
        "artist_names",
        "total_streams",
        (-F.col("_b.neg_year")).cast("int").alias("best_year"),
        F.col("_b.year_streams").alias("best_year_streams"),
    )


def artist_timelines(tracks: DataFrame, k: int = 4) -> DataFrame:
    """Yearly play totals of the ``k`` most-played credits, each credit's peak year
    (largest total, earliest on ties) flagged."""
    plays = track_plays(tracks)
    years = _year_totals(plays, _top_credits(plays, k))
    flagged = peak_period(years, "artist_names", "released_year", "year_streams")
    return flagged.select(
        "artist_names",
        "released_year",
        F.col("year_streams").alias("total_streams"),
        "is_peak",
    )


def key_mode_shares(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest key-and-mode combinations plus one "Others" row, each
    with its share of all tracks."""
    key_mode = F.concat(F.col("key"), F.lit("_"), F.col("mode")).alias("key_mode")
    counts = tracks.groupBy(key_mode).agg(F.count(F.lit(1)).alias("tracks"))
    rows = top_k_with_others(counts, "key_mode", "tracks", k)
    total = tracks.select(F.count(F.lit(1))).scalar()
    return rows.withColumn(
        "share_pct", F.try_divide(F.col("tracks").cast("double"), total.cast("double")) * 100.0
    )


def decade_top_rows(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Rows ranked ``<= k`` by plays within each release decade, ties kept."""
    plays = track_plays(tracks).withColumn("decade", floor_bucket("released_year", 10))
    ranked = rank_within(plays, ["decade"], [F.col("streams").desc_nulls_last()], k)
    return ranked.select(F.col("decade").cast("int"), F.col("rank").cast("int"), "row_id", "track_name", "streams")


def decade_top_titles(tracks: DataFrame, k: int = 5, since: int = 1940) -> DataFrame:
    """Top titles by total plays per decade since ``since``; titles are cleaned of
    bracketed parts and dash suffixes only after ranking."""
    plays = track_plays(tracks).withColumn("decade", floor_bucket("released_year", 10))
    totals = (
        plays.where(F.col("decade") >= since)
        .groupBy("decade", "track_name")
        .agg(F.sum("streams").alias("total_streams"))
    )
    ranked = rank_within(totals, ["decade"], [F.col("total_streams").desc_nulls_last()], k)
    return ranked.select(
        F.col("decade").cast("int"),
        F.col("rank").cast("int"),
        strip_dash_suffix(strip_parenthesised("track_name")).alias("track_name"),
        "total_streams",
    )


def attribute_correlations(tracks: DataFrame) -> DataFrame:
    """Pearson correlation of plays, playlist and chart counts, tempo and the
    seven audio attributes, pairwise complete."""
    return pearson_pairs(track_plays(tracks), CORRELATED_COLUMNS)


def tracks_null_profile(tracks: DataFrame) -> DataFrame:
    """Type and missing share of every column but the row id."""
    return null_profile(tracks, exclude=("row_id",), nan_is_missing=False)


def split_streams(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): rows whose play count text is readable, with the
    integer count, and the others with their raw text."""
    parsed = tracks.withColumn("_plays", parse_plays("streams"))
    valid = parsed.where(F.col("_plays").isNotNull()).select(
        "row_id", "track_name", "artist_names", F.col("_plays").alias("streams")
    )
    quarantine = parsed.where(F.col("_plays").isNull()).drop("_plays")
    return valid, quarantine


def parse_streams(tracks: DataFrame, root: str) -> DataFrame:
    """Write valid rows to ``root/valid`` and unreadable ones to
    ``root/quarantine``; return the valid table as written."""
    valid, quarantine = split_streams(tracks)
    write_and_read(quarantine, f"{root}/quarantine")
    return write_and_read(valid, f"{root}/valid")


def approx_median_streams_by_decade(tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median play count per release decade (rank error about
    ``1/accuracy``), from mergeable quantile sketches in one aggregation."""
    plays = track_plays(tracks).where(F.col("streams").isNotNull())
    return plays.groupBy(floor_bucket("released_year", 10).alias("decade")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("streams", 0.5, accuracy).alias("median_streams"),
    )


def artist_list_vs_chart(tracks: DataFrame, charts: DataFrame) -> DataFrame:
    """Per credit present in both, plays in the track list against plays on the
    global chart and their ratio."""
    listed = (
        track_plays(tracks)
        .where(F.col("artist_names").isNotNull())
        .groupBy("artist_names")
        .agg(F.sum("streams").alias("list_streams"))
    )
    charted = (
        charts.where((F.col("region") == "Global") & F.col("artist_names").isNotNull())
        .groupBy("artist_names")
        .agg(F.sum("streams").alias("chart_streams"))
    )
    return listed.join(charted, "artist_names").withColumn(
        "chart_to_list_ratio",
        F.try_divide(F.col("chart_streams").cast("double"), F.col("list_streams").cast("double")),
    )


# --- jobs over a folder of tables ------------------------------------------------


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_plays(_tracks(spark, tables_dir))


def artists_by_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artists_by_titles(_plays(spark, tables_dir))


def artist_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_count(_tracks(spark, tables_dir))


def artists_by_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artists_by_plays(_plays(spark, tables_dir))


def artist_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_catalog(_tracks(spark, tables_dir))


def top_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles(_plays(spark, tables_dir))


def artist_top_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_top_titles(_plays(spark, tables_dir))


def artist_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_earnings(_plays(spark, tables_dir))


def release_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_calendar(_tracks(spark, tables_dir))


def top_attribute_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_attribute_profile(_tracks(spark, tables_dir))


def popularity_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity_model(_tracks(spark, tables_dir))


def artist_release_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_release_trend(_tracks(spark, tables_dir))


def attribute_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_model(_tracks(spark, tables_dir), output_root(spark, "music_attribute_model"))


def artist_best_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_best_year(_tracks(spark, tables_dir))


def artist_timelines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_timelines(_tracks(spark, tables_dir))


def key_mode_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_mode_shares(_tracks(spark, tables_dir))


def decade_top_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decade_top_rows(_tracks(spark, tables_dir))


def decade_top_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decade_top_titles(_tracks(spark, tables_dir))


def release_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_dates(_tracks(spark, tables_dir))


def attribute_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_correlations(_tracks(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks_null_profile(_tracks(spark, tables_dir))


def parse_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_streams(_tracks(spark, tables_dir), output_root(spark, "tracks_streams"))


def approx_median_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_streams_by_decade(_tracks(spark, tables_dir))


def artist_list_vs_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_list_vs_chart(
        _tracks(spark, tables_dir), read_table(spark, tables_dir, "chart_entries")
    )



# --- reference SQL (DuckDB) used by the tests -------------------------------------

# Play counts stored as text: trimmed digits only, else NULL.
PLAYS_TEXT = "CASE WHEN regexp_full_match(trim(streams), '[0-9]+') THEN TRY_CAST(trim(streams) AS BIGINT) END"
TRACK_PLAYS_SQL = f"SELECT *, {PLAYS_TEXT} AS plays FROM tracks"


def top_by_sql(plays_sql: str, key: str, value_sql: str, value_name: str, k: int = 10,
               where: str = "TRUE", extra: str = "") -> str:
    """Top-k groups of ``key`` by an aggregate, ranked 1..k (DuckDB)."""
    return f"""
WITH g AS (SELECT {key}, {value_sql} AS {value_name} FROM ({plays_sql}) WHERE {where} GROUP BY {key}),
r AS (SELECT CAST(row_number() OVER (ORDER BY {value_name} DESC NULLS LAST, {key} ASC NULLS FIRST)
             AS INTEGER) AS rank, {key}, {value_name} FROM g)
SELECT rank, {key}, {value_name}{extra} FROM r WHERE rank <= {k}
"""


ARTISTS_BY_TRACKS_SQL = top_by_sql(TRACK_PLAYS_SQL, "artist_names", "count(DISTINCT track_name)", "total_track_count")
ARTISTS_BY_STREAMS_SQL = top_by_sql(TRACK_PLAYS_SQL, "artist_names", "CAST(sum(plays) AS BIGINT)", "total_streams")
TOP_TRACKS_SQL = top_by_sql(TRACK_PLAYS_SQL, "track_name", "CAST(sum(plays) AS BIGINT)", "total_streams")
ARTIST_TOP_TRACKS_SQL = top_by_sql(
    TRACK_PLAYS_SQL, "track_name", "CAST(sum(plays) AS BIGINT)", "total_streams",
    where=f"contains(artist_names, '{DEFAULT_ARTIST}')",
)
ARTIST_EARNINGS_SQL = top_by_sql(
    TRACK_PLAYS_SQL, "track_name", "CAST(sum(plays) AS BIGINT)", "total_streams",
    where=f"contains(artist_names, '{DEFAULT_ARTIST}')",
    extra=f", total_streams * {EARNINGS_RATE} / {EARNINGS_PER} AS earnings",
)

ARTIST_COUNT_SQL = """
SELECT CAST(count(DISTINCT artist_names) + max(CASE WHEN artist_names IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS artist_groups
FROM tracks
"""

ARTIST_CATALOG_SQL = f"SELECT DISTINCT track_name FROM tracks WHERE contains(artist_names, '{DEFAULT_ARTIST}')"

RELEASE_CALENDAR_SQL = """
SELECT 'year' AS field, CAST(released_year AS INTEGER) AS value, count(*) AS tracks FROM tracks GROUP BY 2
UNION ALL
SELECT 'month', CAST(released_month AS INTEGER), count(*) FROM tracks GROUP BY 2
UNION ALL
SELECT 'day', CAST(released_day AS INTEGER), count(*) FROM tracks GROUP BY 2
"""

_MEANS = ", ".join(f"avg({a}) AS {a}" for a in AUDIO_ATTRIBUTES)
_SUM = " + ".join(f"coalesce({a}, 0)" for a in AUDIO_ATTRIBUTES)
TOP_ATTRIBUTE_PROFILE_SQL = f"""
WITH top AS (SELECT * FROM ({TRACK_PLAYS_SQL}) ORDER BY plays DESC NULLS LAST, row_id LIMIT 100),
m AS (SELECT {_MEANS} FROM top),
l AS ({' UNION ALL '.join(f"SELECT '{a}' AS attribute, {a} AS mean_value, {_SUM} AS s FROM m" for a in AUDIO_ATTRIBUTES)})
SELECT attribute, mean_value, mean_value / nullif(s, 0) * 100 AS share_pct FROM l
"""

_DATE = (
    "CAST(TRY_CAST(printf('%04d-%02d-%02d', released_year, released_month, released_day) AS DATE)"
    " AS TIMESTAMP)"
)
RELEASE_DATES_SQL = f"SELECT row_id, {_DATE} AS release_date FROM tracks"

POPULARITY_MODEL_SQL = f"""
WITH r AS (
  SELECT {_DATE} AS date, {PLAYS_TEXT} AS streams FROM tracks WHERE artist_names = '{DEFAULT_ARTIST}'
), k AS (SELECT * FROM r WHERE date IS NOT NULL AND streams IS NOT NULL),
m AS (SELECT regr_slope(streams, streams) AS b, regr_intercept(streams, streams) AS a
      FROM k WHERE year(date) <= 2023)
SELECT CASE WHEN year(date) <= 2023 THEN 'train' ELSE 'test' END AS split, date, streams,
       (SELECT a FROM m) + (SELECT b FROM m) * streams AS prediction
FROM k
"""

ARTIST_RELEASE_TREND_SQL = f"""
WITH r AS (
  SELECT row_id, released_year, {_DATE} AS release_date, {PLAYS_TEXT} AS streams
  FROM tracks WHERE artist_names = '{DEFAULT_ARTIST}'
), k AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', CAST(release_date AS DATE)) AS DOUBLE) AS x
         FROM r WHERE release_date IS NOT NULL AND streams IS NOT NULL),
m AS (SELECT regr_slope(streams, x) AS b, regr_intercept(streams, x) AS a FROM k WHERE released_year <= 2022)
SELECT CASE WHEN released_year <= 2022 THEN 'train' ELSE 'test' END AS split, row_id, release_date,
       streams, (SELECT a FROM m) + (SELECT b FROM m) * x AS prediction
FROM k
"""

_TOP_CREDITS = f"""
p AS ({TRACK_PLAYS_SQL}),
tot AS (SELECT artist_names, CAST(sum(plays) AS BIGINT) AS total_streams FROM p GROUP BY 1),
top AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY total_streams DESC NULLS LAST,
                                                     artist_names) AS rank FROM tot) WHERE rank <= {{k}}),
yr AS (SELECT artist_names, released_year, CAST(sum(plays) AS BIGINT) AS ys FROM p
       WHERE artist_names IN (SELECT artist_names FROM top) GROUP BY 1, 2),
ranked_years AS (SELECT *, row_number() OVER (PARTITION BY artist_names
                                              ORDER BY ys DESC NULLS LAST, released_year) AS rn FROM yr)
"""

ARTIST_BEST_YEAR_SQL = f"""
WITH {_TOP_CREDITS.format(k=10)}
SELECT CAST(t.rank AS INTEGER) AS rank, t.artist_names, t.total_streams,
       CAST(y.released_year AS INTEGER) AS best_year, y.ys AS best_year_streams
FROM top t JOIN ranked_years y ON t.artist_names = y.artist_names AND y.rn = 1
"""

ARTIST_TIMELINES_SQL = f"""
WITH {_TOP_CREDITS.format(k=4)}
SELECT artist_names, released_year, ys AS total_streams, rn = 1 AS is_peak FROM ranked_years
"""

KEY_MODE_SHARES_SQL = """
WITH c AS (SELECT key || '_' || mode AS key_mode, count(*) AS tracks FROM tracks GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY tracks DESC, key_mode ASC NULLS FIRST) AS rn FROM c),
n AS (SELECT count(*) AS total FROM tracks)
SELECT key_mode, tracks, tracks * 100.0 / (SELECT total FROM n) AS share_pct FROM r WHERE rn <= 10
UNION ALL
SELECT 'Others', CAST(sum(tracks) AS BIGINT), sum(tracks) * 100.0 / (SELECT total FROM n) FROM r WHERE rn > 10
"""

_DECADE = "CAST(floor(released_year / 10) * 10 AS INTEGER)"
DECADE_TOP_ROWS_SQL = f"""
WITH r AS (SELECT {_DECADE} AS decade, row_id, track_name, {PLAYS_TEXT} AS streams FROM tracks),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY decade ORDER BY streams DESC NULLS LAST) AS INTEGER) AS rank
      FROM r)
SELECT decade, rank, row_id, track_name, streams FROM k WHERE rank <= 5
"""

DECADE_TOP_TITLES_SQL = f"""
WITH r AS (SELECT {_DECADE} AS decade, track_name, {PLAYS_TEXT} AS streams FROM tracks),
t AS (SELECT decade, track_name, CAST(sum(streams) AS BIGINT) AS total_streams FROM r
      WHERE decade >= 1940 GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY decade ORDER BY total_streams DESC NULLS LAST)
             AS INTEGER) AS rank FROM t)
SELECT decade, rank,
       regexp_replace(regexp_replace(track_name, '\\([^()]*\\)', '', 'g'), '(?s) -.*$', '') AS track_name,
       total_streams
FROM k WHERE rank <= 5
"""


def pearson_sql(source_sql: str, cols: list[str]) -> str:
    """Every ordered pair's pairwise-complete Pearson correlation (DuckDB)."""
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_x, '{b}' AS col_y, "
                f"CAST(corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS DOUBLE) AS c FROM s"
            )
    return (
        f"WITH s AS ({source_sql}), p AS ({' UNION ALL '.join(parts)}) "
        "SELECT col_x, col_y, CASE WHEN isnan(c) THEN NULL ELSE c END AS corr FROM p"
    )


ATTRIBUTE_CORRELATIONS_SQL = pearson_sql(
    f"SELECT * REPLACE ({PLAYS_TEXT} AS streams) FROM tracks", CORRELATED_COLUMNS
)

PARSE_STREAMS_SQL = f"""
SELECT row_id, track_name, artist_names, {PLAYS_TEXT} AS streams FROM tracks WHERE {PLAYS_TEXT} IS NOT NULL
"""

ARTIST_LIST_VS_CHART_SQL = f"""
WITH l AS (SELECT artist_names, CAST(sum({PLAYS_TEXT}) AS BIGINT) AS list_streams FROM tracks
           WHERE artist_names IS NOT NULL GROUP BY 1),
c AS (SELECT artist_names, CAST(sum(streams) AS BIGINT) AS chart_streams FROM chart_entries
      WHERE region = 'Global' AND artist_names IS NOT NULL GROUP BY 1)
SELECT artist_names, list_streams, chart_streams,
       CAST(chart_streams AS DOUBLE) / nullif(list_streams, 0) AS chart_to_list_ratio
FROM l JOIN c USING (artist_names)
"""


def _null_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for i, (name, type_name) in enumerate(columns):
        parts.append(
            f"SELECT {i + 1} AS position, '{name}' AS column_name, '{type_name}' AS data_type, "
            f"CAST(round_even(100.0 * count(*) FILTER (WHERE \"{name}\" IS NULL) / count(*), 0) AS BIGINT) "
            f"AS pct_missing FROM {table}"
        )
    return " UNION ALL ".join(parts)


TRACKS_NULL_PROFILE_SQL = _null_profile_sql(
    "tracks",
    [(f.name, f.dataType.simpleString()) for f in schemas.TRACKS.fields if f.name != "row_id"],
)
