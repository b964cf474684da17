"""Hard negatives by exact inner-product search with cover trees.

For each anchor the best-scoring rows of its own label are positives. Hard negatives of a
positive are the best rows of other labels whose score lies in a window below the positive's.

All rows are dealt to trees of at most ``TREE_ROWS``. A coordinate is added that gives all
vectors of a tree the same norm, so near neighbours have near inner products. Each row is a
node; its radius covers all rows below it, which bounds their scores. A search opens the most
promising nodes first, skips those outside every window it still has to fill, and scores
each row that it reaches exactly.

Rows without id, label or vector, and those with a null or non-finite component, take no
part. Of rows with equal ids one counts. A shorter vector counts as filled up with zeros.
Ties go to the smaller id. Scores are exact while sums of products stay below 2**53.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import materialised

TREE_ROWS = 16_384
# Trees that one task searches, so that anchors are sent to fewer places.
TREES_PER_TASK = 16
OPENED_AT_ONCE = 64
SHRINK = 0.5  # of the radius from one level of a tree to the next

_ROWS = "task long, tree long, id long, label long, vector array<double>, place int, radius double, last int"


def usable_rows(rows: DataFrame, scale: float) -> DataFrame:
    """``(id, label, vector)`` of rows that take part, with components rounded down to
    multiples of 1 / ``scale`` and counted in these."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    named = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector")
    return named.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite).withColumn("vector", whole)


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of one matrix, filled up with zeros to the longest."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out


def spread_out(points: np.ndarray, radius: float) -> tuple[list[int], np.ndarray]:
    """Centres more than ``radius`` apart, and for each point the number of one within it."""
    centres: list[int] = []
    owner = np.full(len(points), -1)
    squares = np.einsum("ij,ij->i", points, points)
    limit = radius * radius
    for start in range(0, len(points), 512):
        rest = np.arange(start, min(start + 512, len(points)))
        if centres:
            far = squares[rest, None] + squares[centres] - 2 * points[rest] @ points[centres].T
            nearest = far.argmin(1)
            near = far[np.arange(len(rest)), nearest] <= limit
            owner[rest[near]] = nearest[near]
            rest = rest[~near]
        while len(rest):
            near = squares[rest] + squares[rest[0]] - 2 * points[rest] @ points[rest[0]] <= limit
            near[0] = True
            owner[rest[near]] = len(centres)
            centres.append(int(rest[0]))
            rest = rest[~near]
    return centres, owner


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows in which each node is followed by all below it, with the radius of
    each node and the place behind its last descendant."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)])
    order, radius, last = [], np.zeros(len(points)), np.zeros(len(points), np.int64)
    # A task is a node with the rows below it, or the place of a node that is complete.
    waiting: list = [(0, np.arange(1, len(points)))] if len(points) else []
    while waiting:
        node, below = waiting.pop()
        if below is None:
            last[node] = len(order)
            continue
        place = len(order)
        order.append(node)
        waiting.append((place, None))
        far = np.linalg.norm(points[below] - points[node], axis=1)
        radius[place] = far.max(initial=0)
        level = radius[place]
        while len(below):
            level *= SHRINK
            outside = far > level if level > 1e-9 else np.ones(len(below), bool)
            if outside.any():
                group = below[outside]
                centres, owner = spread_out(points[group], level)
                members = np.argsort(owner, kind="stable")
                for part in np.split(members, np.flatnonzero(np.diff(owner[members])) + 1):
                    centre = centres[owner[part[0]]]
                    waiting.append((group[centre], group[part[part != centre]]))
                below, far = below[~outside], far[~outside]
    return np.array(order, np.int64), radius, last


class Tree:
    """A stored cover tree, ready for searches. Children of a node are found by jumping from
    each one's place to the place behind its descendants."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("place")
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.radius, self.last = rows["radius"].to_numpy(), rows["last"].to_numpy()
        self.vectors = matrix(rows["vector"])
        # Nodes sorted by parent, so that the children of one lie side by side.
        parent, way = np.full(len(self.ids), -1), []
        for place, last in enumerate(self.last.tolist()):
            while way and self.last[way[-1]] <= place:
                way.pop()
            parent[place] = way[-1] if way else -1
            if last > place + 1:
                way.append(place)
        self.by_parent = np.argsort(parent, kind="stable")
        self.first_child = np.searchsorted(parent[self.by_parent], np.arange(len(parent) + 1))

    def search(self, anchor: int, vector: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray], windows: list, k: int) -> list:
        """The ``k`` best (score, id) in each of ``windows`` (lowest and highest score), of
        rows whose labels are ``wanted``."""
        width = min(len(vector), self.vectors.shape[1])
        vector, vectors = vector[:width], self.vectors[:, :width]
        reach = np.linalg.norm(vector) * (1 + 1e-9)
        best: list[list] = [[] for _ in windows]
        floor = [low for low, _ in windows]  # what a row must score to enter a window's best
        new, queue = np.array([0]), []
        while True:
            scores = vectors[new] @ vector
            fits = wanted(self.labels[new]) & (self.ids[new] != anchor)
            for w, (_, high) in enumerate(windows):
                hit = np.flatnonzero(fits & (scores >= floor[w]) & (scores <= high))
                if len(hit) > 4 * k:
                    least = np.partition(scores[hit], len(hit) - k)[len(hit) - k]
                    hit = hit[scores[hit] >= least]
                if len(hit):
                    hit = hit[np.lexsort((self.ids[new[hit]], -scores[hit]))[:k]]
                    found = zip(scores[hit].tolist(), self.ids[new[hit]].tolist())
                    best[w] = sorted([*best[w], *found], key=lambda x: (-x[0], x[1]))[:k]
                    if len(best[w]) == k:
                        floor[w] = best[w][-1][0]
            inner = self.last[new] > new + 1
            slack = self.radius[new[inner]] * reach + 1e-6
            for node, low, high in zip(new[inner].tolist(), (scores[inner] - slack).tolist(), (scores[inner] + slack).tolist()):
                heapq.heappush(queue, (-high, low, node))
            opened = []
            while queue and len(opened) < OPENED_AT_ONCE:
                high, low, node = heapq.heappop(queue)
                if any(-high >= floor[w] and low <= top for w, (_, top) in enumerate(windows)):
                    opened.append(self.by_parent[self.first_child[node] : self.first_child[node + 1]])
            if not opened:
                return best
            new = np.concatenate(opened)


def build_index(rows: DataFrame, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Cover trees over ``rows(id, label, vector)``, a stored table with a row for each node."""
    trees = max(1, -(-rows.count() // tree_rows))
    tasks = max(-(-trees // TREES_PER_TASK), min(trees, rows.sparkSession.sparkContext.defaultParallelism))
    tree = F.pmod(F.xxhash64("id"), F.lit(trees))
    dealt = rows.withColumn("tree", tree).withColumn("task", F.col("tree") % tasks)

    def build(table: pa.Table) -> pa.Table:
        # Rows of one id are in one tree; the one of the smallest label counts.
        table = table.sort_by([("id", "ascending"), ("label", "ascending")])
        _, kept = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(kept)
        order, radius, last = cover_tree(matrix(table["vector"]))
        table = table.take(order).select(["task", "tree", "id", "label", "vector"])
        for name, values, kind in ("place", np.arange(len(order)), pa.int32()), ("radius", radius, pa.float64()), ("last", last, pa.int32()):
            table = table.append_column(name, pa.array(values, kind))
        return table

    return materialised(dealt.groupBy("task", "tree").applyInArrow(build, _ROWS))


def search_index(index: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(anchor, window, score, id, rank)``: for each window of each query the first ``k``
    rows of the index that have the query's label, or another one. ``queries(anchor,
    own_label, own_vector, windows)`` holds windows as arrays of lowest and highest score."""
    last = index.agg(F.max("task")).first()[0] or 0
    spread = queries.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(asked) and len(rows):
            anchors, labels, vectors = asked["anchor"].to_pylist(), asked["own_label"].to_pylist(), matrix(asked["own_vector"])
            windows = asked["windows"].to_pylist()
            for number in np.unique(rows["tree"].to_numpy()):
                tree = Tree(rows.filter(pa.compute.equal(rows["tree"], number)))
                for anchor, label, vector, own in zip(anchors, labels, vectors, windows):
                    wanted = (lambda x: x == label) if same_label else (lambda x: x != label)
                    for window, best in enumerate(tree.search(anchor, vector, wanted, own, k)):
                        found += [(anchor, window, score, i) for score, i in best]
        columns = list(zip(*found)) or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.float64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "window", "score", "id"])

    found = spread.groupBy("at").cogroup(index.groupBy("task")).applyInArrow(search, "anchor long, window int, score double, id long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: F.Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: float = 50,
    highest: float = 95,
    scale: float = 256,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Hard negatives for the anchors among ``rows(id, label, vector)``; ``is_anchor`` is a
    condition on ``id``.

    Each anchor has up to ``positives`` positives. Each of these gets up to ``negatives`` rows
    of other labels that score between ``lowest`` and ``highest`` percent of its own score.
    """
    index = build_index(usable_rows(rows, scale), tree_rows)
    anchors = index.where(is_anchor).select(F.col("id").alias("anchor"), F.col("label").alias("own_label"), F.col("vector").alias("own_vector"))
    everything = F.lit([[float("-inf"), float("inf")]]).cast("array<array<double>>")
    good = materialised(search_index(index, anchors.withColumn("windows", everything), True, positives))
    below = F.array(F.ceil(F.col("score") * lowest / 100).cast("double"), F.floor(F.col("score") * highest / 100).cast("double"))
    windows = good.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", below.alias("window")))).alias("windows"))
    bad = search_index(index, anchors.join(windows.withColumn("windows", F.col("windows.window")), "anchor"), False, negatives)
    paired = bad.withColumnsRenamed({"score": "negative_score", "id": "negative_id", "rank": "place"}).join(
        good.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor", "window"],
    )
    return paired.select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), "negative_id",
        F.col("positive_score").cast("long"), F.col("negative_score").cast("long"),
    )
