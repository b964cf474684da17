"""Film catalogue profiling: one film per line of the source file.

``row_id`` is the line position (file order); it is not a data column. The
analyses profile missing values and the gross distribution, fit the lines
behind the regression plots, correlate the numeric columns three ways, encode
every column as integer codes and rank production companies by gross.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import truncate_to_long
from quarry.operators.cleaning import drop_duplicate_rows
from quarry.operators.correlation import (
    kendall_pairs,
    pairs_to_matrix,
    pearson_pairs,
    spearman_pairs,
    stored_pairs,
    strong_pairs,
)
from quarry.operators.encoding import encode_first_seen, encode_sorted
from quarry.operators.profiling import box_outliers, box_summary, grid_density, null_profile
from quarry.operators.ranking import top_k
from quarry.operators.regression import line_aggregates, predict_line
from quarry.operators.sketches import approx_quantiles
from quarry.sources.tables import read_table

NUMERIC_COLUMNS = ["year", "score", "votes", "budget", "gross", "runtime"]
TEXT_COLUMNS = ["name", "rating", "genre", "released", "director", "writer", "star", "country", "company"]
DATA_COLUMNS = [
    "name", "rating", "genre", "year", "released", "score", "votes", "director", "writer",
    "star", "country", "budget", "gross", "company", "runtime",
]


def column_profile(films: DataFrame) -> DataFrame:
    """Type and missing share (NULL or NaN) of every data column, in table order."""
    return null_profile(films, exclude=("row_id",))


def drop_duplicates(films: DataFrame) -> DataFrame:
    """Films equal in every data column collapse to the first line (lowest row id)."""
    return drop_duplicate_rows(films, "row_id")


def gross_box_summary(films: DataFrame) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count of gross."""
    return box_summary(films, "gross")


def gross_outliers(films: DataFrame) -> DataFrame:
    """Films whose gross lies outside the box-plot fences."""
    return box_outliers(films, "gross").select("row_id", "name", "company", "year", "gross")


def trends(films: DataFrame) -> DataFrame:
    """The two regression-plot lines (budget on gross, gross on score), both
    fitted in one aggregation pass."""
    def line(x: str, y: str, tag: str):
        aggs = line_aggregates(F.col(x).cast("double"), F.col(y).cast("double"))
        return [a.alias(f"{tag}_{name}") for a, name in zip(aggs, ("slope", "intercept", "n"))]

    one = films.agg(*line("gross", "budget", "a"), *line("score", "gross", "b"))
    return one.selectExpr(
        "stack(2, 'budget_on_gross', 'gross', 'budget', a_slope, a_intercept, a_n, "
        "'gross_on_score', 'score', 'gross', b_slope, b_intercept, b_n) "
        "AS (trend, x_column, y_column, slope, intercept, n)"
    )


def corr_pearson(films: DataFrame) -> DataFrame:
    return pearson_pairs(films, NUMERIC_COLUMNS)


def numeric_pairs(films: DataFrame) -> DataFrame:
    """What both rank correlations start from, for runs that compute the two."""
    return stored_pairs(films, NUMERIC_COLUMNS)


def corr_spearman(films: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    return spearman_pairs(films, NUMERIC_COLUMNS, cells=pairs)


def corr_kendall(films: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    return kendall_pairs(films, NUMERIC_COLUMNS, cells=pairs)


def numeric_correlations(films: DataFrame) -> DataFrame:
    """Pearson, Spearman and Kendall correlation of the numeric columns in one
    long table keyed by (method, col_x, col_y)."""
    pairs = numeric_pairs(films)
    parts = [
        corr_pearson(films).withColumn("method", F.lit("pearson")),
        corr_spearman(films, pairs).withColumn("method", F.lit("spearman")),
        corr_kendall(films, pairs).withColumn("method", F.lit("kendall")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("method", "col_x", "col_y", "corr")


def correlation_heatmap(films: DataFrame) -> DataFrame:
    """The Pearson matrix in wide form: one row per column, one column per column."""
    return pairs_to_matrix(pearson_pairs(films, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def budget_gross_density(films: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of films per cell of an equal-width budget x gross grid."""
    return grid_density(films, "budget", "gross", bins)


def first_seen_codes(films: DataFrame) -> DataFrame:
    """Every data column coded by first appearance in file order, missing as -1."""
    return encode_first_seen(films, DATA_COLUMNS, "row_id")


def sorted_codes(films: DataFrame) -> DataFrame:
    """Text columns coded by sorted value, missing as -1."""
    return encode_sorted(films, TEXT_COLUMNS, "row_id")


def strong_code_pairs(films: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Correlated first-appearance codes with magnitude above ``threshold``."""
    return strong_pairs(pearson_pairs(first_seen_codes(films), DATA_COLUMNS), threshold).where(
        F.col("corr").isNotNull()
    )


def encoded_correlations(films: DataFrame) -> DataFrame:
    """Add the first four characters of the release text (missing read as
    ``'nan'``), code the text columns by sorted value and correlate all 16
    columns pairwise."""
    with_prefix = films.withColumn(
        "released_prefix", F.substr(F.coalesce(F.col("released"), F.lit("nan")), F.lit(1), F.lit(4))
    )
    text = TEXT_COLUMNS + ["released_prefix"]
    codes = encode_sorted(with_prefix, text, "row_id")
    numeric = with_prefix.select("row_id", *NUMERIC_COLUMNS)
    table = codes.join(numeric, "row_id")
    return pearson_pairs(table, DATA_COLUMNS + ["released_prefix"])


def top_companies(films: DataFrame, k: int = 15) -> DataFrame:
    """Companies with the highest total gross (all-missing totals count 0); the
    total is truncated to a whole number after ranking."""
    totals = (
        films.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.coalesce(F.sum("gross"), F.lit(0.0)).alias("total"))
    )
    ranked = top_k(totals, [F.col("total").desc(), F.col("company").desc()], k)
    return ranked.select(F.col("rank").cast("int"), "company", truncate_to_long("total").alias("gross"))


def top_company_years(films: DataFrame, k: int = 15) -> DataFrame:
    """The same per (company, year)."""
    totals = (
        films.where(F.col("company").isNotNull())
        .groupBy("company", "year")
        .agg(F.coalesce(F.sum("gross"), F.lit(0.0)).alias("total"))
    )
    order = [F.col("total").desc(), F.col("company").desc(), F.col("year").desc()]
    ranked = top_k(totals, order, k)
    return ranked.select(
        F.col("rank").cast("int"), "company", "year", truncate_to_long("total").alias("gross")
    )


def gross_regression(films: DataFrame) -> DataFrame:
    """Least-squares gross on budget, scored for every film with a budget."""
    model = films.agg(*line_aggregates(F.col("budget"), F.col("gross")))
    with_budget = films.where(F.col("budget").isNotNull()).select("row_id", "budget", "gross")
    return predict_line(with_budget, model, F.col("budget"))


def gross_approx_quartiles(films: DataFrame) -> DataFrame:
    """Approximate quartiles of gross (rank error about 1/10000 of the rows)."""
    return approx_quantiles(films, "gross", [0.25, 0.5, 0.75], ["q1", "median", "q3"])


# --- jobs over a folder of tables ------------------------------------------------


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(_films(spark, tables_dir))


def drop_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_duplicates(_films(spark, tables_dir))


def gross_box_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gross_box_summary(_films(spark, tables_dir))


def gross_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gross_outliers(_films(spark, tables_dir))


def trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends(_films(spark, tables_dir))


def corr_pearson_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corr_pearson(_films(spark, tables_dir))


def corr_spearman_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corr_spearman(_films(spark, tables_dir))


def corr_kendall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corr_kendall(_films(spark, tables_dir))


def numeric_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_correlations(_films(spark, tables_dir))


def correlation_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_heatmap(_films(spark, tables_dir))


def budget_gross_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budget_gross_density(_films(spark, tables_dir))


def encode_first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_seen_codes(_films(spark, tables_dir))


def encode_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_codes(_films(spark, tables_dir))


def strong_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strong_code_pairs(_films(spark, tables_dir))


def encoded_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoded_correlations(_films(spark, tables_dir))


def top_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_companies(_films(spark, tables_dir))


def top_company_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_company_years(_films(spark, tables_dir))


def gross_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gross_regression(_films(spark, tables_dir))


def gross_approx_quartiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gross_approx_quartiles(_films(spark, tables_dir))


# --- reference SQL (DuckDB) used by the tests -------------------------------------


def _null_profile_sql() -> str:
    from quarry.sources import schemas

    parts = []
    fields = [f for f in schemas.FILMS.fields if f.name != "row_id"]
    for i, f in enumerate(fields):
        t = f.dataType.simpleString()
        cond = f'"{f.name}" IS NULL' + (f' OR isnan("{f.name}")' if t == "double" else "")
        parts.append(
            f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{t}' AS data_type, "
            f"CAST(round_even(100.0 * count(*) FILTER (WHERE {cond}) / count(*), 0) AS BIGINT) AS pct_missing "
            "FROM films"
        )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _null_profile_sql()

DROP_DUPLICATES_SQL = f"""
SELECT min(row_id) AS row_id, {', '.join(DATA_COLUMNS)} FROM films GROUP BY {', '.join(DATA_COLUMNS)}
"""

GROSS_BOX_SUMMARY_SQL = """
WITH v AS (SELECT gross AS g FROM films WHERE gross IS NOT NULL AND NOT isnan(gross)),
q AS (SELECT count(*) AS n, quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median,
             quantile_cont(g, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT n, q1, median, q3, iqr, lf AS lower_fence, uf AS upper_fence,
       least(q1, (SELECT min(g) FROM v WHERE g >= lf)) AS lower_whisker,
       greatest(q3, (SELECT max(g) FROM v WHERE g <= uf)) AS upper_whisker,
       CASE WHEN n = 0 THEN NULL ELSE (SELECT count(*) FROM v WHERE g < lf OR g > uf) END AS outliers
FROM f
"""

GROSS_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(gross, 0.25) AS q1, quantile_cont(gross, 0.75) AS q3
           FROM films WHERE gross IS NOT NULL)
SELECT row_id, name, company, year, gross FROM films, q
WHERE gross < q1 - 1.5 * (q3 - q1) OR gross > q3 + 1.5 * (q3 - q1)
"""

TRENDS_SQL = """
SELECT 'budget_on_gross' AS trend, 'gross' AS x_column, 'budget' AS y_column,
       CASE WHEN var_pop(gross) FILTER (WHERE budget IS NOT NULL) > 0 THEN regr_slope(budget, gross) END AS slope,
       CASE WHEN var_pop(gross) FILTER (WHERE budget IS NOT NULL) > 0 THEN regr_intercept(budget, gross) END AS intercept,
       regr_count(budget, gross) AS n
FROM films
UNION ALL
SELECT 'gross_on_score', 'score', 'gross',
       CASE WHEN var_pop(score) FILTER (WHERE gross IS NOT NULL) > 0 THEN regr_slope(gross, score) END,
       CASE WHEN var_pop(score) FILTER (WHERE gross IS NOT NULL) > 0 THEN regr_intercept(gross, score) END,
       regr_count(gross, score)
FROM films
"""


def _pearson_sql(source: str, cols: list[str]) -> str:
    from quarry.plans.music import pearson_sql

    return pearson_sql(source, cols)


CORR_PEARSON_SQL = _pearson_sql("SELECT * FROM films", NUMERIC_COLUMNS)


def _spearman_sql() -> str:
    parts = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            parts.append(f"""
SELECT '{a}' AS col_x, '{b}' AS col_y, corr(rx, ry) AS c FROM (
  SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
  FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM films
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL))""")
    body = " UNION ALL ".join(parts)
    return f"SELECT col_x, col_y, CASE WHEN isnan(c) THEN NULL ELSE c END AS corr FROM ({body})"


CORR_SPEARMAN_SQL = _spearman_sql()


def _kendall_sql() -> str:
    parts = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            parts.append(f"""
SELECT '{a}' AS col_x, '{b}' AS col_y,
       sum(sign(p.x - q.x) * sign(p.y - q.y)) AS s, count(*) AS n0,
       count(*) FILTER (WHERE p.x = q.x) AS tx, count(*) FILTER (WHERE p.y = q.y) AS ty
FROM (SELECT row_id, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM films
      WHERE {a} IS NOT NULL AND {b} IS NOT NULL) p
JOIN (SELECT row_id, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM films
      WHERE {a} IS NOT NULL AND {b} IS NOT NULL) q ON p.row_id < q.row_id""")
    body = " UNION ALL ".join(parts)
    return (
        "SELECT col_x, col_y, CASE WHEN (n0 - tx) * (n0 - ty) > 0 "
        "THEN s / sqrt(CAST(n0 - tx AS DOUBLE) * CAST(n0 - ty AS DOUBLE)) END AS corr "
        f"FROM ({body})"
    )


CORR_KENDALL_SQL = _kendall_sql()

NUMERIC_CORRELATIONS_SQL = (
    f"SELECT 'pearson' AS method, * FROM ({CORR_PEARSON_SQL}) UNION ALL "
    f"SELECT 'spearman', * FROM ({CORR_SPEARMAN_SQL}) UNION ALL "
    f"SELECT 'kendall', * FROM ({CORR_KENDALL_SQL})"
)

CORRELATION_HEATMAP_SQL = (
    f"WITH p AS ({CORR_PEARSON_SQL}) SELECT col_x, "
    + ", ".join(f"max(corr) FILTER (WHERE col_y = '{c}') AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM p GROUP BY col_x"
)

BUDGET_GROSS_DENSITY_SQL = """
WITH c AS (SELECT budget, gross FROM films WHERE budget IS NOT NULL AND gross IS NOT NULL),
m AS (SELECT min(budget) AS bl, max(budget) AS bh, min(gross) AS gl, max(gross) AS gh FROM c),
b AS (SELECT CAST(CASE WHEN bh = bl THEN 1 ELSE least(1 + floor(20 * (budget - bl) / (bh - bl)), 20) END AS INTEGER) AS x_bin,
             CAST(CASE WHEN gh = gl THEN 1 ELSE least(1 + floor(20 * (gross - gl) / (gh - gl)), 20) END AS INTEGER) AS y_bin
      FROM c, m)
SELECT x_bin, y_bin, count(*) AS films FROM b GROUP BY x_bin, y_bin
"""


def _code_sql(cols: list[str], order: str, source: str = "films") -> str:
    """Per-column dictionaries (first appearance or sorted value) joined back."""
    ctes, joins, selects = [], [], []
    for i, c in enumerate(cols):
        valid = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("score", "votes", "budget", "gross", "runtime") else "")
        key = "min(row_id)" if order == "first" else c
        ctes.append(
            f"d{i} AS (SELECT {c} AS v, CAST(dense_rank() OVER (ORDER BY {key}) - 1 AS BIGINT) AS code "
            f"FROM {source} WHERE {valid} GROUP BY {c})"
        )
        joins.append(f"LEFT JOIN d{i} ON s.{c} = d{i}.v")
        selects.append(f"coalesce(d{i}.code, -1) AS {c}")
    return (
        f"WITH {', '.join(ctes)} SELECT s.row_id, {', '.join(selects)} FROM {source} s {' '.join(joins)}"
    )


ENCODE_FIRST_SEEN_SQL = _code_sql(DATA_COLUMNS, "first")
ENCODE_SORTED_SQL = _code_sql(TEXT_COLUMNS, "sorted")

STRONG_PAIRS_SQL = (
    f"WITH p AS ({_pearson_sql(ENCODE_FIRST_SEEN_SQL, DATA_COLUMNS)}) "
    "SELECT * FROM p WHERE abs(corr) > 0.5"
)

_PREFIXED = "(SELECT *, substr(coalesce(released, 'nan'), 1, 4) AS released_prefix FROM films)"
_ENCODED_TABLE = (
    f"SELECT c.*, f.year, f.score, f.votes, f.budget, f.gross, f.runtime FROM "
    f"({_code_sql(TEXT_COLUMNS + ['released_prefix'], 'sorted', _PREFIXED)}) c JOIN films f USING (row_id)"
)
ENCODED_CORRELATIONS_SQL = _pearson_sql(_ENCODED_TABLE, DATA_COLUMNS + ["released_prefix"])

TOP_COMPANIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, company DESC) AS INTEGER) AS rank, company,
       CAST(trunc(total) AS BIGINT) AS gross
FROM (SELECT company, coalesce(sum(gross), 0) AS total FROM films WHERE company IS NOT NULL GROUP BY company)
ORDER BY total DESC, company DESC LIMIT 15
"""

TOP_COMPANY_YEARS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, company DESC, year DESC) AS INTEGER) AS rank, company, year,
       CAST(trunc(total) AS BIGINT) AS gross
FROM (SELECT company, year, coalesce(sum(gross), 0) AS total FROM films WHERE company IS NOT NULL
      GROUP BY company, year)
ORDER BY total DESC, company DESC, year DESC LIMIT 15
"""

GROSS_REGRESSION_SQL = """
WITH m AS (SELECT regr_slope(gross, budget) AS b, regr_intercept(gross, budget) AS a FROM films)
SELECT row_id, budget, gross, (SELECT a FROM m) + (SELECT b FROM m) * budget AS prediction
FROM films WHERE budget IS NOT NULL
"""
