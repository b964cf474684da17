"""Operators used inside the analyses, checked on small hand-made inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.correlation import matrix_to_pairs, pairs_to_matrix, pearson_pairs
from quarry.operators.ranking import peak_period, semi_join_keys, top_k_keys
from quarry.operators.regression import linear_fit, linear_predict, trend_line


def test_mllib_fit_agrees_with_closed_form_line(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (2.0, 5.0), (4.0, 3.0)], "x double, y double")
    model = linear_fit(df, ["x"], "y")
    line = trend_line(df, "x", "y").collect()[0]
    assert model.coefficients[0] == pytest.approx(line.slope, abs=1e-9)
    assert model.intercept == pytest.approx(line.intercept, abs=1e-9)
    scored = linear_predict(model, df, ["x"]).orderBy("x", "y").collect()
    assert scored[0].prediction == pytest.approx(line.intercept + line.slope * 1.0, abs=1e-9)


def test_peak_period_takes_earliest_on_ties(spark):
    df = spark.createDataFrame([("x", 2020, 5), ("x", 2021, 5), ("x", 2022, 1)], "k string, year int, total bigint")
    flagged = {r.year: r.is_peak for r in peak_period(df, "k", "year", "total").collect()}
    assert flagged == {2020: True, 2021: False, 2022: False}


def test_semi_join_on_top_keys(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("a", 2), ("c", 3)], "k string, n bigint")
    top = top_k_keys(df, "k", F.sum("n"), 2)
    kept = sorted(r.k for r in semi_join_keys(df, top, "k").collect())
    assert kept == ["a", "a", "c"]


def test_matrix_round_trip(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.5), (2.0, 1.0, 0.1), (3.0, 5.0, 0.7)], "a double, b double, c double")
    pairs = pearson_pairs(df, ["a", "b", "c"])
    wide = pairs_to_matrix(pairs, ["a", "b", "c"])
    back = {(r.col_x, r.col_y): r.corr for r in matrix_to_pairs(wide, ["a", "b", "c"]).collect()}
    orig = {(r.col_x, r.col_y): r.corr for r in pairs.collect()}
    assert back.keys() == orig.keys()
    for key, value in orig.items():
        assert back[key] == pytest.approx(value)
