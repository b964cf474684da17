"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import negatives


def brute_force(rows):
    usable = {}
    for i, label, vector in sorted((r for r in rows if None not in r), key=lambda r: r[:2]):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [math.floor(x * 256) for x in vector]))
    expected = []
    for anchor, (label, vector) in usable.items():
        if anchor % 5:
            continue
        scored = sorted(
            (-sum(int(a) * int(b) for a, b in zip(vector, other)), i, l) for i, (l, other) in usable.items() if i != anchor
        )
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            expected += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(window, 1)]
    return sorted(expected)


@pytest.mark.parametrize("tree_rows", [40, 10_000])
def test_negatives_equal_brute_force(spark, tree_rows):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 8))
    vectors = centres[random.integers(0, 6, 400)] + random.normal(0, 0.3, (400, 8))
    vectors[100:150] = vectors[100]  # copies, so that scores tie
    vectors[150:160] = 0
    rows = [(i, int(random.integers(0, 4)), [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    # Made-up odd rows: missing values, components that are no numbers, short and repeated ones.
    rows += [(None, 1, [1.0]), (500, None, [1.0]), (505, 1, None), (510, 1, [None, 1.0]), (515, 1, [math.nan]), (520, 2, [math.inf])]
    rows += [(525, 3, []), (530, 2, [2.0]), (535, 2, [2.0, 1.0]), (535, 2, [2.0, 1.0]), (-5, 9, [1.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "id long, label int, vector array<float>, score int")
    found = negatives.mine_hard_negatives(table, F.col("id") % 5 == 0, tree_rows=tree_rows)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_a_tree_covers_every_row_once():
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(size=(300, 5)), np.zeros((20, 5)), np.ones((700, 5))])
    order, radius, last = negatives.cover_tree(vectors)
    assert sorted(order) == list(range(len(vectors)))
    for place in range(len(order)):
        below = vectors[order[place : last[place]]]
        assert np.linalg.norm(below - below[0], axis=1).max() <= radius[place] + 1e-9


def test_empty_tables_give_no_negatives(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert negatives.mine_hard_negatives(empty, F.col("id") % 5 == 0).count() == 0
