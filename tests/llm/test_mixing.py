"""Weighted mixing: totals and how often documents are taken."""

import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing, quality


def test_weights_shape_the_mix_and_totals_still_meet_the_target(spark):
    docs = spark.range(900).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 100).alias("text"), F.lit("s").alias("source"),
        F.when(F.col("id") < 300, 100.0).otherwise(1.0).alias("_last"),
    )
    mixed = mixing.mix_documents(docs, F.col("_last"))
    row = mixed.agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).first()
    assert row.target == 135_000 and abs(row.taken - row.target) <= 50 and row.most == 2
    assert mixed.where("_last = 100 AND copies < 2").isEmpty()


def test_documents_are_taken_as_often_as_their_weights_ask(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("s").alias("source"), (F.col("id") % 3 + 1).alias("weight")
    )
    copies = {w: [] for w in (1, 2, 3)}
    for seed in range(4):
        for row in mixing.mix_documents(docs, F.col("weight"), seed=seed).groupBy("weight").agg(F.mean("copies").alias("mean")).collect():
            copies[row.weight].append(row.mean)
    # Copies in proportion to weights, 2 at most, and 1.5 on average.
    for weight, expected in (1, 5 / 6), (2, 5 / 3), (3, 2):
        assert sum(copies[weight]) / 4 == pytest.approx(expected, abs=0.02)


def test_quality_takes_a_table_that_has_its_columns_already(spark):
    docs = spark.createDataFrame([(1, "one two", "en", 5, "x")], "doc_id long, text string, lang string, cutoff int, stratum string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    row = quality.judge_quality(docs, labels).first()
    assert (row.n_words, row.stratum, row.kept, row.cutoff) == (2, "x", False, None)
