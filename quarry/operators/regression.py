"""Least-squares lines and linear models.

A single-feature fit is two aggregates over the training rows (population
covariance of x with y, and of x with itself) evaluated in one pass; the slope
and intercept then enter the scoring plan as scalar subqueries, so nothing is
collected. Several features go through MLlib's ``LinearRegression`` with the
normal-equation solver, which distributes the Gram matrix computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_aggregates(x: Column, y: Column) -> list[Column]:
    """slope, intercept and n of ``y = intercept + slope * x`` over rows where
    both are non-NULL; slope and intercept are NULL when n < 2 or x is constant.

    Both moments use the same covariance aggregate, so a feature identical to the
    label gives a slope of exactly 1 and an intercept of exactly 0.
    """
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    slope = F.try_divide(F.covar_pop(x, y), F.covar_pop(x, x))
    intercept = F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)
    return [slope.alias("slope"), intercept.alias("intercept"), F.regr_count(y, x).alias("n")]


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: the least-squares line of ``y`` on ``x``."""
    return df.agg(*line_aggregates(F.col(x).cast("double"), F.col(y).cast("double")))


def predict_line(df: DataFrame, model: DataFrame, x: Column, out: str = "prediction") -> DataFrame:
    """Score ``df`` with a one-row (slope, intercept) model; the coefficients are
    scalar subqueries, evaluated once."""
    slope = model.select("slope").scalar()
    intercept = model.select("intercept").scalar()
    return df.withColumn(out, intercept + slope * x.cast("double"))


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an MLlib vector, skipping rows with a NULL."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="skip").transform(df)


def linear_fit(train: DataFrame, features: list[str], label: str):
    """Unregularised least squares with an intercept over several features
    (MLlib, normal equations). Returns the fitted model."""
    from pyspark.ml.regression import LinearRegression

    assembled = assemble_features(train, features)
    lr = LinearRegression(
        featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
        solver="normal", standardization=False, fitIntercept=True,
    )
    return lr.fit(assembled)


def linear_predict(model, df: DataFrame, features: list[str], out: str = "prediction") -> DataFrame:
    """Score rows with a model from ``linear_fit``."""
    scored = model.setPredictionCol(out).transform(assemble_features(df, features))
    return scored.drop("features")
