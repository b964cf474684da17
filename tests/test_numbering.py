"""Global numbering across many value ranges, checked against direct sorting."""

import random

from quarry.operators.numbering import dense_codes, in_sorted_ranges, number_values, row_numbers


def _expected_before(values, weights):
    pairs = sorted(zip(values, weights))
    out, running = {}, 0
    for v, w in pairs:
        out[v] = running
        running += w
    return out, running


def test_ungrouped_many_ranges(spark):
    rng = random.Random(3)
    values = rng.sample(range(-5000, 5000), 2000)
    weights = [rng.randint(1, 5) for _ in values]
    df = spark.createDataFrame(list(zip([float(v) for v in values], weights)), "v double, w bigint")
    got = number_values(df, "v", weight="w", ranges=50).collect()
    before, total = _expected_before(values, weights)
    order = {v: i for i, v in enumerate(sorted(values))}
    assert len(got) == len(values)
    for r in got:
        assert r._before == before[int(r.v)]
        assert r._index == order[int(r.v)]
        assert r._total == total


def test_grouped_text_codes_many_ranges(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abcXYZé ") for _ in range(rng.randint(1, 9))) for _ in range(1500)})
    rows = [(g, w) for g in (0, 1) for w in words if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "g int, v string")
    numbered = number_values(df, "v", groups=["g"], ranges=96).collect()
    for g in (0, 1):
        mine = sorted((r.v, r._index) for r in numbered if r.g == g)
        expected = sorted(w for gg, w in rows if gg == g)
        # Spark orders text by UTF-8 bytes, which is code point order.
        expected = sorted(expected, key=lambda s: s.encode("utf-8"))
        assert [v for v, _ in sorted(mine, key=lambda t: t[1])] == expected


def test_row_numbers_split_hot_group(spark):
    rows = [(i, "hot") for i in range(1, 2501)] + [(10_000 + i, "cold") for i in range(5)] + [(20_000, None)]
    df = spark.createDataFrame(rows, "id bigint, k string")
    got = row_numbers(df, ["k"], "id", ranges=25).select("k", "id", "row_num").collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.id, r.row_num))
    for k, items in by_key.items():
        items.sort()
        assert [n for _, n in items] == list(range(1, len(items) + 1))
    assert len(by_key["hot"]) == 2500 and by_key[None] == [(20_000, 1)]


def test_dense_codes_follow_order_column(spark):
    df = spark.createDataFrame([(0, "b", 4), (0, "a", 9), (0, "c", 1), (1, "z", 2)], "g int, v string, first bigint")
    got = {(r.g, r.v): r.code for r in dense_codes(df, "v", groups=["g"], order_by="first").collect()}
    assert got == {(0, "c"): 0, (0, "b"): 1, (0, "a"): 2, (1, "z"): 0}


def test_ranges_split_texts_with_a_common_beginning(spark):
    df = spark.range(20_000).selectExpr("concat('September ', id) AS v")
    sizes = [r["count"] for r in in_sorted_ranges(df, ["v"], 16).groupBy("_range").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 3 * 20_000 / 16


def test_over_a_million_values_get_gapless_numbers(spark):
    df = spark.range(1_200_000).selectExpr("hash(id) * 4294967296 + id AS v")
    got = number_values(df, "v", ranges=12).selectExpr(
        "count(DISTINCT _index) AS n", "min(_index) AS low", "max(_index) AS high",
        "count_if(_index != _before) AS shifted",
    ).first()
    assert tuple(got) == (1_200_000, 0, 1_199_999, 0)
