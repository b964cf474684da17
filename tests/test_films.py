import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import correlation
from quarry.operators.correlation import comparison_groups, kendall_pairs, pearson_pairs, spearman_pairs
from quarry.operators.encoding import encode_first_seen, encode_sorted
from quarry.operators.profiling import box_summary, null_profile
from quarry.operators.regression import trend_line
from quarry.plans import films
from tests.helpers import assert_matches_sql, duck

CASES = [
    (films.column_profile_job, films.COLUMN_PROFILE_SQL),
    (films.drop_duplicates_job, films.DROP_DUPLICATES_SQL),
    (films.gross_box_summary_job, films.GROSS_BOX_SUMMARY_SQL),
    (films.gross_outliers_job, films.GROSS_OUTLIERS_SQL),
    (films.trends_job, films.TRENDS_SQL),
    (films.corr_pearson_job, films.CORR_PEARSON_SQL),
    (films.corr_spearman_job, films.CORR_SPEARMAN_SQL),
    (films.corr_kendall_job, films.CORR_KENDALL_SQL),
    (films.correlation_heatmap_job, films.CORRELATION_HEATMAP_SQL),
    (films.numeric_correlations_job, films.NUMERIC_CORRELATIONS_SQL),
    (films.budget_gross_density_job, films.BUDGET_GROSS_DENSITY_SQL),
    (films.encode_first_seen_job, films.ENCODE_FIRST_SEEN_SQL),
    (films.encode_sorted_job, films.ENCODE_SORTED_SQL),
    (films.strong_pairs_job, films.STRONG_PAIRS_SQL),
    (films.encoded_correlations_job, films.ENCODED_CORRELATIONS_SQL),
    (films.top_companies_job, films.TOP_COMPANIES_SQL),
    (films.top_company_years_job, films.TOP_COMPANY_YEARS_SQL),
    (films.gross_regression_job, films.GROSS_REGRESSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), sql, tables)


POINTS = [(1.0, 2.0), (2.0, 2.0), (2.0, 5.0), (4.0, 3.0), (None, 4.0), (3.0, None)]


def _corr(df_fn, spark):
    df = spark.createDataFrame(POINTS, "a double, b double")
    return {(r.col_x, r.col_y): r.corr for r in df_fn(df, ["a", "b"]).collect()}


def test_correlation_examples(spark):
    assert _corr(pearson_pairs, spark)[("a", "b")] == pytest.approx(0.187317, abs=1e-6)
    assert _corr(spearman_pairs, spark)[("a", "b")] == pytest.approx(0.5)
    kendall = _corr(kendall_pairs, spark)
    assert kendall[("a", "b")] == pytest.approx(0.4)
    assert kendall[("b", "a")] == pytest.approx(0.4)
    assert kendall[("a", "a")] == 1.0


def test_constant_column_gives_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    for fn in (pearson_pairs, spearman_pairs, kendall_pairs):
        out = {(r.col_x, r.col_y): r.corr for r in fn(df, ["a", "b"]).collect()}
        assert out[("a", "b")] is None and out[("b", "b")] is None and out[("a", "a")] == 1.0


def _kendall_brute(xs, ys):
    s = tx = ty = n0 = 0
    for (x1, y1), (x2, y2) in itertools.combinations(zip(xs, ys), 2):
        n0 += 1
        s += np.sign(x1 - x2) * np.sign(y1 - y2)
        tx += x1 == x2
        ty += y1 == y2
    d = (n0 - tx) * (n0 - ty)
    return s / math.sqrt(d) if d > 0 else None


def _with_hot_x(spark, n):
    """Made-up points: a third of them share one x value."""
    rng = np.random.default_rng(7)
    xs = np.concatenate([np.full(n // 3, 5.0), rng.integers(0, 40, n - n // 3).astype(float)])
    ys = rng.integers(0, n // 4, n).astype(float)
    return xs, ys, spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")


@pytest.mark.parametrize("n", [90, 900])
def test_kendall_over_many_groups_equals_comparing_all_pairs(spark, n):
    xs, ys, df = _with_hot_x(spark, n)
    got = {(r.col_x, r.col_y): r.corr for r in kendall_pairs(df, ["x", "y"], group_rows=20, fan_out=4).collect()}
    assert got[("x", "y")] == pytest.approx(_kendall_brute(xs, ys), abs=1e-12)


def test_kendall_groups_stay_bounded_when_rows_grow_tenfold(spark):
    for n in (600, 6000):
        _, _, df = _with_hot_x(spark, n)
        cells = df.selectExpr("0 AS pid", "x", "y").groupBy("pid", "x", "y").agg(F.count("*").alias("w"))
        groups = comparison_groups(cells, n, group_rows=50, fan_out=8).groupBy("level", "part", "range").count()
        assert groups.agg(F.max("count")).collect()[0][0] < 2 * 50


def test_box_summary_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "g double")
    r = box_summary(df, "g").collect()[0]
    assert (r.n, r.q1, r.median, r.q3) == (4, 1.75, 2.5, 4.75)
    assert (r.lower_fence, r.upper_fence) == (-2.75, 9.25)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 4.75, 1)


def test_box_summary_empty(spark):
    df = spark.createDataFrame([(None,)], "g double")
    r = box_summary(df, "g").collect()[0]
    assert r.n == 0 and r.q1 is None and r.outliers is None


def test_encoders_example(spark):
    df = spark.createDataFrame([(0, "b"), (1, "B"), (2, None), (3, "a"), (4, "b")], "row_id bigint, v string")
    first = [r.v for r in encode_first_seen(df, ["v"], "row_id").orderBy("row_id").collect()]
    sort = [r.v for r in encode_sorted(df, ["v"], "row_id").orderBy("row_id").collect()]
    assert first == [0, 1, -1, 2, 0]
    assert sort == [2, 0, -1, 1, 2]


def test_trend_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (2.0, 5.0), (4.0, 3.0)], "x double, y double")
    r = trend_line(df, "x", "y").collect()[0]
    assert r.slope == pytest.approx(0.210526, abs=1e-6) and r.intercept == pytest.approx(2.526316, abs=1e-6)


def test_null_profile_rounds_half_even(spark):
    rows = [(None,)] + [(1.0,)] * 7
    r = null_profile(spark.createDataFrame(rows, "a double")).collect()[0]
    assert r.pct_missing == 12


def test_approx_quartiles_rank_error(spark, tables_dir):
    r = films.gross_approx_quartiles_job(spark, tables_dir).collect()[0]
    vals = [v for (v,) in duck(tables_dir).sql("SELECT gross FROM films WHERE gross IS NOT NULL").fetchall()]
    n = len(vals)
    for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
        assert q in vals
        assert abs(sum(1 for v in vals if v <= q) - p * n) <= max(1, 0.01 * n)


def test_rank_correlations_share_their_pairs(spark, monkeypatch):
    rows = [(2001, 5.0, 10.0, None, 3.0, 90.0), (2002, 6.5, None, 1.0, float("nan"), 91.0), (2002, 6.5, 12.0, 4.0, 5.0, 90.0), (None, 1.0, 9.0, 2.0, 4.0, None)] * 2
    films_table = spark.createDataFrame(rows, "year int, score double, votes double, budget double, gross double, runtime double")
    alone = {m: {(r.col_x, r.col_y): r.corr for r in f(films_table).collect()} for m, f in (("spearman", films.corr_spearman), ("kendall", films.corr_kendall))}
    computed, compute = [], correlation._complete_pairs
    monkeypatch.setattr(correlation, "_complete_pairs", lambda *given: computed.append(given) or compute(*given))
    together = films.numeric_correlations(films_table).where("method <> 'pearson'").collect()
    assert len(computed) == 1 and len(together) == 72
    for r in together:
        assert r.corr == pytest.approx(alone[r.method][r.col_x, r.col_y])
    assert {r.corr for r in films.numeric_correlations(films_table.limit(0)).collect()} == {None}
