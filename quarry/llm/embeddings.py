"""Near duplicates among embeddings by counting collisions of projections.

Vectors are projected on many random directions. Two vectors collide on a direction if one
lies in a window around the other. Pairs at the similarity sought collide on most
directions, others on few, so only pairs with enough collisions are compared by their exact
cosine; window and count are set so that a pair at the threshold passes with the
probability ``RECALL``.

One projection's window holds a fixed share of all vectors, so counting over a whole table
would grow with its square. Vectors therefore meet in cells first: on which side of zero
each of a few projections lies. The number of projections per cell follows from the table's
size and that of cell tables from ``RECALL``, so that a pair at the threshold shares a cell
with that probability too.

Equal vectors count as one until the end. A vector that is null, zero, or has null or
non-finite components links with nothing, and vectors of different lengths never link.
Rows with equal ids are rows of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import BLOCK, connected_components, dealt_in_blocks, materialised
from quarry.sources.tables import read_table

RECALL = 0.995
DIRECTIONS = 32
CELL_ROWS = 400  # vectors in a cell, about
BLOCK_ROWS = 4_000  # of one cell that are compared in one task
SEED = 5


def collision_rule(cosine: float, directions: int = DIRECTIONS, recall: float = RECALL) -> tuple[float, int]:
    """Half width of the window, and the collisions that a pair needs."""
    distance = math.sqrt(2 - 2 * cosine)
    width = 1.6 * distance
    hit = 2 * NormalDist().cdf(width / distance) - 1
    below = 0.0
    for count in range(directions + 1):
        below += math.comb(directions, count) * hit**count * (1 - hit) ** (directions - count)
        if below > 1 - recall:
            return width, count
    return width, directions


def cell_tables(rows: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Projections per cell, and the number of tables of cells."""
    bits = max(0, min(24, round(math.log2(max(1, rows / CELL_ROWS)))))
    same_side = 1 - math.acos(cosine) / math.pi
    return bits, 1 if bits == 0 else math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits))


def directions(length: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([SEED, seed, length]).normal(size=(length, count))


def usable(vector: str = "embedding") -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cell_codes(distinct: DataFrame, bits: int, tables: int) -> DataFrame:
    """``distinct(node, times, vector)`` with ``codes``, the cell in each table."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            codes = []
            for vector in batch["vector"].to_pylist():
                sides = (np.array(vector) @ directions(len(vector), bits * tables, 1) > 0).reshape(tables, bits)
                codes.append((sides @ weights).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))], names=[*batch.schema.names, "codes"])

    return distinct.mapInArrow(encode, "node long, times long, vector array<double>, codes array<int>")


def linked_vectors(distinct: DataFrame, cosine: float) -> DataFrame:
    """``(a, b, links)``: vector a has ``links`` links found in one task and is connected
    with b there. A pair is looked at in the first table where it shares a cell only."""
    bits, tables = cell_tables(distinct.count(), cosine)
    width, needed = collision_rule(cosine)
    located = cell_codes(distinct, bits, tables).select("*", F.posexplode("codes").alias("table", "cell"))
    keyed = located.withColumn("key", F.xxhash64("table", "cell", F.size("vector")))
    dealt = dealt_in_blocks(keyed, "key", F.lit(BLOCK // BLOCK_ROWS))

    def compare(group: pa.Table) -> pa.Table:
        node, times, block = (group[c].to_numpy() for c in ("node", "times", "block"))
        vectors = np.array(group["vector"].to_pylist(), np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        codes, table = np.array(group["codes"].to_pylist(), np.int32), group["table"][0].as_py()
        places = (vectors @ directions(vectors.shape[1], DIRECTIONS, 2)).astype(np.float32)
        across = group["i"][0].as_py() != group["j"][0].as_py()
        label, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        for a in range(0, len(node), 128):
            # Each pair is looked at from its earlier end and counts for both.
            collisions = np.zeros((len(node[a : a + 128]), len(node) - a), np.uint8)
            for d in range(DIRECTIONS):
                collisions += np.abs(places[a : a + 128, d, None] - places[a:, d]) <= width
            q, o = np.nonzero(collisions >= needed)
            q, o = q + a, o + a
            new = (q < o) & ~(codes[q, :table] == codes[o, :table]).any(1)
            if across:
                new &= block[q] != block[o]
            q, o = q[new], o[new]
            close = np.einsum("nd,nd->n", vectors[q], vectors[o]) >= cosine
            q, o = q[close], o[close]
            np.add.at(links, q, times[o])
            np.add.at(links, o, times[q])
            for start, end in zip(*(np.searchsorted(q, np.unique(q), side) for side in ("left", "right"))):
                joined = np.unique(label[np.append(o[start:end], q[start])])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
        hit = links > 0
        return pa.table({"a": node[hit], "b": node[label[hit]], "links": links[hit]})

    return dealt.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long, links long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding)``:
    links with other vectors, the smallest id that links lead to, and whether it is its own."""
    rows = vectors.select("vec_id", F.when(usable(), F.xxhash64("embedding")).alias("node"), "embedding")
    distinct = materialised(
        rows.where("node IS NOT NULL").groupBy("node")
        .agg(F.count("*").alias("times"), F.first("embedding").cast("array<double>").alias("vector"))
    )
    found = materialised(linked_vectors(distinct, cosine))
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    classes = distinct.select("node", "times").join(links, "node", "left").join(groups, "node", "left")
    placed = rows.select("vec_id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    n_links = F.coalesce(F.col("times") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component = F.coalesce("smallest", "vec_id")
    return placed.join(smallest, "component", "left").select(
        "vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
