"""Comparing the rows of a group with each other, however large the group, and finding the
connected components of the links that result."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, output_root

# Weight of the rows that are compared in one task; larger groups are dealt to several.
BLOCK = 2_000_000


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder."""
    return cut_lineage(df, output_root(df.sparkSession, "scratch"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; a component is named by its
    smallest node. Links with a null end are ignored.

    Each round hangs every node's larger neighbours on its smallest neighbour, then its
    smaller ones, until all links lead straight to the smallest node. A node with very
    many links is reduced by partial minimums and joined back, never gathered.
    """
    kept = F.col("a") > F.col("b")
    down = materialised(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
            "a IS NOT NULL AND b IS NOT NULL").distinct()
    )
    nodes = down.select(F.col("a").alias("node")).union(down.select("b")).distinct()
    down, before = down.where(kept), None
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        joined = down.join(least, "a")
        down = materialised(
            joined.select(F.col("a"), F.col("least").alias("b"))
            .union(joined.where("b > least").select("b", "least"))
            .distinct()
        )
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(down.withColumnsRenamed({"a": "node", "b": "component"}), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def dealt_in_blocks(rows: DataFrame, group: str, weight: F.Column) -> DataFrame:
    """``rows`` with columns ``i`` and ``j`` that split each group for comparison: any two
    rows of a group share an (i, j), and none holds much more than two ``BLOCK`` of weight.
    A group within ``BLOCK`` stays whole. ``block`` is the one of i and j that a row is in."""
    blocks = rows.groupBy(group).agg(F.ceil(F.sum(weight) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        rows.join(blocks, group).withColumn("block", own).withColumn("other", other)
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .drop("blocks", "other")
    )


def spanning_links(n: int, linked_to: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links of a spanning forest over items 0 to n - 1. ``linked_to(x, rest)`` tells which
    of the items ``rest`` link with x; items already reached are not asked about again."""
    members, roots = [], []
    rest = np.arange(n)
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            hit = linked_to(reached.pop(), rest)
            new, rest = rest[hit], rest[~hit]
            reached.extend(new)
            members.extend(new)
            roots.extend([root] * len(new))
    return members, roots
