"""Correlation matrices in long form (col_x, col_y, corr).

Missing values are dropped pair by pair: each pair uses the rows where both of
its columns have a value. An undefined correlation (fewer than two rows, or a
constant column) is NULL rather than an error or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.kernels import sign_sum_frame
from quarry.operators.numbering import number_values
from quarry.session import cut_lineage, output_root


def _q(name: str) -> str:
    return "'" + name.replace("'", "\\'") + "'"


def _clamp(c: Column) -> Column:
    """Round-off can push |corr| a hair above 1; NULL stays NULL (``least`` and
    ``greatest`` would skip it)."""
    return F.when(c.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def pearson_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, diagonal included.

    Each row is unpivoted into one (pair, x, y) record per pair it completes, and
    the co-moments are aggregated per pair (``regr_sxx``, ``regr_syy``,
    ``regr_sxy``: numerically stable, merged across partitions). Grouping by a
    pair id keeps the aggregation narrow -- a few buffers per group rather than
    hundreds of aggregate columns in one row -- so it stays in generated code.
    """
    points = _pair_points(df, cols)
    sums = points.groupBy("pid").agg(
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    corr = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    per_pair = sums.select("pid", corr.alias("corr"))
    return _assemble(df.sparkSession, cols, per_pair, _diagonal(df, cols))


def pairs_to_matrix(pairs: DataFrame, cols: list[str]) -> DataFrame:
    """Wide form of a long correlation table: one row per col_x, one column per
    name in ``cols`` (the heat-map table)."""
    return (
        pairs.groupBy("col_x").pivot("col_y", cols).agg(F.first("corr")).select("col_x", *cols)
    )


def matrix_to_pairs(matrix: DataFrame, cols: list[str]) -> DataFrame:
    """Long form of a wide matrix (inverse of ``pairs_to_matrix``)."""
    return matrix.unpivot("col_x", cols, "col_y", "corr")


def strong_pairs(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs whose correlation magnitude is strictly above ``threshold``, both
    orders and the diagonal kept, NULLs dropped, ordered by correlation."""
    return pairs.where(F.abs(F.col("corr")) > threshold).orderBy("corr")


def _pair_list(cols: list[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _number(name: str) -> str:
    """SQL for the column as a double with NaN read as missing."""
    return f"nanvl(CAST({_ident(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def _text_array(names: list[str]) -> Column:
    return F.expr("array(" + ", ".join(_q(n) for n in names) + ")")


def _pair_points(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form (pid, x, y): for every unordered pair of columns, the rows
    where both have a value (NaN counts as missing).

    The unpivot is written as one SQL expression, so building the plan costs
    one call however many pairs there are.
    """
    items = []
    for pid, (i, j) in enumerate(_pair_list(cols)):
        x, y = _number(cols[i]), _number(cols[j])
        items.append(
            f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL "
            f"THEN named_struct('pid', {pid}, 'x', {x}, 'y', {y}) END"
        )
    unpivot = f"explode(array_compact(array({', '.join(items)}))) AS p"
    return df.selectExpr(unpivot).select("p.*")


def _complete_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """The pair points collapsed to weighted (pid, x, y, w) cells."""
    return _pair_points(df, cols).groupBy("pid", "x", "y").agg(F.count(F.lit(1)).alias("w"))


def stored_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """The cells that ``spearman_pairs`` and ``kendall_pairs`` start from, computed once and
    stored, so that both can be given them. Each reads them several times."""
    return cut_lineage(_complete_pairs(df, cols), output_root(df.sparkSession, "scratch"))


def _assemble(spark, cols: list[str], per_pair: DataFrame, diagonal: DataFrame) -> DataFrame:
    """36-style output: both orders of each pair plus the diagonal, every pair
    present even when it has no complete rows."""
    pairs = _pair_list(cols)
    xs = _text_array([cols[i] for i, _ in pairs])
    ys = _text_array([cols[j] for _, j in pairs])
    ids = spark.range(len(pairs)).select(F.col("id").cast("int").alias("pid"))
    full = ids.join(per_pair, "pid", "left")
    named = full.select(
        F.element_at(xs, F.col("pid") + 1).alias("a"),
        F.element_at(ys, F.col("pid") + 1).alias("b"),
        _clamp(F.col("corr")).alias("corr"),
    )
    forward = named.select(F.col("a").alias("col_x"), F.col("b").alias("col_y"), "corr")
    backward = named.select(F.col("b").alias("col_x"), F.col("a").alias("col_y"), "corr")
    return forward.unionByName(backward).unionByName(diagonal)


def _diagonal(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = [
        F.expr(f"CASE WHEN regr_sxx({_number(c)}, {_number(c)}) > 0 THEN CAST(1.0 AS DOUBLE) END").alias(f"_d{i}")
        for i, c in enumerate(cols)
    ]
    entries = [f"{_q(c)}, {_q(c)}, _d{i}" for i, c in enumerate(cols)]
    return df.agg(*aggs).selectExpr(f"stack({len(cols)}, {', '.join(entries)}) AS (col_x, col_y, corr)")


def spearman_pairs(df: DataFrame, cols: list[str], cells: DataFrame | None = None) -> DataFrame:
    """Spearman rank correlation of every ordered pair, diagonal included.

    For each pair, both columns are ranked within the pair's complete rows (ties
    share the mean of their ranks) and the ranks are correlated. Ranks come from
    prefix sums of value counts computed by ``number_values`` per (pair, axis),
    so no column is sorted in one task; the rank tables are joined back to the
    weighted (x, y) cells and reduced with weighted sums. ``cells`` are the ``stored_pairs``
    of the same columns, if there are any.
    """
    cells = stored_pairs(df, cols) if cells is None else cells
    xs = cells.groupBy("pid", "x").agg(F.sum("w").alias("w")).select(
        "pid", F.lit(0).alias("axis"), F.col("x").alias("v"), "w"
    )
    ys = cells.groupBy("pid", "y").agg(F.sum("w").alias("w")).select(
        "pid", F.lit(1).alias("axis"), F.col("y").alias("v"), "w"
    )
    numbered = number_values(xs.unionByName(ys), "v", groups=["pid", "axis"], weight="w")
    ranks = numbered.select(
        "pid", "axis", "v", (F.col("_before") + (F.col("w") + 1) / 2.0).alias("r")
    )
    rx = ranks.where("axis = 0").select("pid", F.col("v").alias("x"), F.col("r").alias("rx"))
    ry = ranks.where("axis = 1").select("pid", F.col("v").alias("y"), F.col("r").alias("ry"))
    ranked = cells.join(rx, ["pid", "x"]).join(ry, ["pid", "y"])
    w = F.col("w").cast("double")
    sums = ranked.groupBy("pid").agg(
        F.sum(w).alias("m"),
        F.sum(w * F.col("rx")).alias("sx"),
        F.sum(w * F.col("ry")).alias("sy"),
        F.sum(w * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum(w * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(w * F.col("rx") * F.col("ry")).alias("sxy"),
        ((F.min("rx") < F.max("rx")) & (F.min("ry") < F.max("ry"))).alias("varied"),
    )
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("m")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("m")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("m")
    # All ranks of a constant column are equal; its variance is zero up to rounding only.
    corr = F.when(F.col("varied"), cov / F.sqrt(vx * vy))
    per_pair = sums.select("pid", corr.alias("corr"))
    return _assemble(df.sparkSession, cols, per_pair, _diagonal(df, cols))


# --- Kendall's tau-b ------------------------------------------------------------------


def kendall_pairs(
    df: DataFrame, cols: list[str], group_rows: int = 100_000, fan_out: int = 64, cells: DataFrame | None = None
) -> DataFrame:
    """Kendall's tau-b of every ordered pair, diagonal included, exact.

    ``tau = S / sqrt((n0 - Tx)(n0 - Ty))`` with ``S`` = concordant minus
    discordant pairs, ``n0 = m(m-1)/2`` and ``Tx``, ``Ty`` the pairs tied in x
    and in y. Comparing all pairs would be quadratic; ``S`` is added up from groups
    of fewer than ``group_rows`` x 2 points however many rows there are (see
    ``comparison_groups``), each counted by a vectorised kernel, and from prefix
    sums between the groups. ``cells`` are the ``stored_pairs`` of the same columns, if there
    are any.
    """
    rows = df.count()
    if cells is None:
        cells = stored_pairs(df, cols) if rows > group_rows else _complete_pairs(df, cols)
    w = F.col("w").cast("double")

    def ties(axis: str) -> DataFrame:
        c = cells.groupBy("pid", axis).agg(F.sum(w).alias("c"))
        return c.groupBy("pid").agg(
            F.sum(F.col("c") * (F.col("c") - 1) / 2.0).alias(f"t{axis}"), F.sum("c").alias(f"m{axis}")
        )

    signs = _sign_sums(cells, rows, group_rows, fan_out)
    stats = ties("x").join(ties("y").drop("my"), "pid").join(signs, "pid", "left")
    n0 = F.col("mx") * (F.col("mx") - 1) / 2.0
    denom = (n0 - F.col("tx")) * (n0 - F.col("ty"))
    tau = F.when(denom > 0, F.coalesce(F.col("s"), F.lit(0.0)) / F.sqrt(denom))
    per_pair = stats.select("pid", tau.alias("corr"))
    return _assemble(df.sparkSession, cols, per_pair, _diagonal(df, cols))


def _sign_sums(cells: DataFrame, rows: int, group_rows: int, fan_out: int) -> DataFrame:
    """Concordant minus discordant pairs (pid, s) of weighted (pid, x, y, w) cells."""
    if rows <= group_rows:
        points = cells.select("pid", F.col("x").alias("u"), F.col("y").alias("v"), "w")
        return points.groupBy("pid").applyInPandas(sign_sum_frame, "pid int, s double")
    groups = cut_lineage(
        comparison_groups(cells, rows, group_rows, fan_out), output_root(cells.sparkSession, "scratch")
    )
    inside = groups.groupBy("pid", "level", "part", "range").applyInPandas(sign_sum_frame, "pid int, s double")
    return inside.unionByName(_signs_between_ranges(groups, fan_out)).groupBy("pid").agg(F.sum("s").alias("s"))


def comparison_groups(cells: DataFrame, rows: int, group_rows: int, fan_out: int) -> DataFrame:
    """Points (pid, level, part, range, u, v, w) whose comparisons make up ``S``.

    The x values are cut into blocks of about ``group_rows`` cells; a value with more
    cells than that has a block of its own. ``fan_out`` blocks form a part of level 1,
    ``fan_out`` of those a part of level 2, up to one part that holds everything. Two
    cells with different x then meet in exactly one place:

    * level 0, when they share a block: x and y are compared as they are. A block of
      one x value has nothing to compare and is left out;
    * the lowest level where they share a part: x is replaced by the number of the
      piece of that part (``u``), so cells of equal piece and y become one point.

    From level 1 on, the points of a part are cut again, into ranges of y with about
    ``group_rows`` points. One y value has at most ``fan_out`` points there, so no
    group grows with the table, whatever values are frequent.
    """
    per_x = cells.groupBy("pid", "x").agg(F.count(F.lit(1)).alias("n"))
    block = F.floor(F.col("_before") / group_rows) * 2 + (F.col("n") > group_rows).cast("int")
    blocks = number_values(per_x, "x", groups=["pid"], weight="n").select("pid", "x", block.alias("block"))
    # Read for the groups within blocks, for the points between them and for their ranges.
    placed = cut_lineage(cells.join(blocks, ["pid", "x"]), output_root(cells.sparkSession, "scratch"))
    inside_blocks = placed.where("block % 2 = 0").select(
        "pid", F.lit(0).alias("level"), F.col("block").alias("part"), F.lit(0).cast("bigint").alias("range"),
        F.col("x").alias("u"), F.col("y").alias("v"), "w",
    )

    levels = 1
    while fan_out**levels < 2 * (rows // group_rows + 1):
        levels += 1
    places = ", ".join(
        f"named_struct('level', {level}, 'part', block div {fan_out**level}L, "
        f"'u', CAST(block div {fan_out ** (level - 1)}L % {fan_out} AS DOUBLE))"
        for level in range(1, levels + 1)
    )
    part = ["pid", "level", "part"]
    points = (
        placed.selectExpr("pid", "y AS v", "w", f"explode(array({places})) AS place")
        .select("pid", "place.*", "v", "w")
        .groupBy(*part, "u", "v")
        .agg(F.sum("w").alias("w"))
    )
    per_y = points.groupBy(*part, "v").agg(F.count(F.lit(1)).alias("n"))
    ranges = number_values(per_y, "v", groups=part, weight="n").select(
        *part, "v", F.floor(F.col("_before") / group_rows).alias("range")
    )
    return inside_blocks.unionByName(points.join(ranges, [*part, "v"]))


def _signs_between_ranges(groups: DataFrame, fan_out: int) -> DataFrame:
    """Comparisons of points in different y ranges of one part, from the weight of
    each (range, piece): every point counts the pieces below its own in earlier ranges
    as concordant and those above it as discordant."""
    part = ["pid", "level", "part"]
    weights = groups.where("level > 0").groupBy(*part, "range", F.col("u").cast("int").alias("u")).agg(
        F.sum("w").cast("double").alias("w")
    )
    # At most fan_out entries a range; pieces without points in a range need a row too.
    by_range = weights.groupBy(*part, "range").agg(
        F.map_from_entries(F.collect_list(F.struct("u", "w"))).alias("pieces")
    )
    full = by_range.select(
        *part, "range", "pieces", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("u")
    ).select(*part, "range", "u", F.coalesce(F.try_element_at("pieces", F.col("u")), F.lit(0.0)).alias("w"))
    before = (Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy(*part, "u").orderBy("range").rowsBetween(*before)
    same_range = Window.partitionBy(*part, "range")
    counted = (
        full.withColumn("earlier", F.coalesce(F.sum("w").over(earlier_ranges), F.lit(0.0)))
        .withColumn("below", F.coalesce(F.sum("earlier").over(same_range.orderBy("u").rowsBetween(*before)), F.lit(0.0)))
        .withColumn("above", F.sum("earlier").over(same_range) - F.col("below") - F.col("earlier"))
    )
    return counted.groupBy("pid").agg(F.sum(F.col("w") * (F.col("below") - F.col("above"))).alias("s"))
