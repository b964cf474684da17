"""Prefix tree of conversations: which beginnings they share, and what a cache would save.

Every distinct sequence of first turns is a node; the root has no turns. Conversations are
sorted by their turns and cut into shards of neighbouring ones. Each shard numbers its turns
in a dictionary of its own, builds a ternary search tree over the numbers, inserting medians
first so that it is balanced, and adds up members, leaves and savings from the leaves to the
root. Only nodes on the way to a shard's first or last conversation can go on in the next
shard. These are merged by a hash of their turns; all others are complete.

Rows without a conversation id are left out. Null roles and texts are empty. Turns with
equal numbers, null ones included, are ordered by a hash of their contents. An empty table
has no nodes. A conversation's turns are held in one row as 16 bytes each, without texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import materialised

# Turns in one search tree, so that a task holds few of them however large its range is.
SHARD_TURNS = 100_000
FIRST, LAST = 1, 2  # ways to a shard's first and last conversation; a node can be on both

_PATHS = pa.schema([
    ("path", pa.list_(pa.binary())), ("costs", pa.list_(pa.int64())),
    ("first", pa.int64()), ("n", pa.int64()), ("ends", pa.string()),
])
_NODES = pa.schema([
    ("shard", pa.int64()), ("key", pa.binary()), ("up", pa.binary()), ("depth", pa.int64()), ("way", pa.int32()),
    ("first", pa.int64()), ("parent_first", pa.int64()), ("n", pa.int64()), ("children", pa.int64()),
    ("leaves", pa.int64()), ("saved", pa.int64()), ("cost", pa.int64()), ("ends", pa.string()),
])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
    kind = lambda t: f"array<{names[t.value_type]}>" if pa.types.is_list(t) else names[t]
    return ", ".join(f"{field.name} {kind(field.type)}" for field in schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, costs)``: hashes and costs of each conversation's turns, in order.
    The cost of a turn is the length of its text in bytes. ``conversations(conv_id)`` may
    add some without turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    one = F.struct("turn", content.alias("content"), F.octet_length(text).cast("long").alias("cost"))
    rows = turns.select("conv_id", one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("ones"))
    return rows.select("conv_id", F.col("ones.content").alias("path"), F.col("ones.cost").alias("costs"))


def _gather_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal ``whole``. Ids are hashed as they stream by, so copies
    of one conversation are never held together."""
    row, ids, now = None, None, None
    for batch in batches:
        done = []
        for i, (whole, conv) in enumerate(zip(batch["whole"].to_pylist(), batch["conv_id"].to_pylist())):
            if whole != now:
                if row:
                    done.append(row | {"ends": ids.hexdigest()})
                now, ids = whole, hashlib.sha256(str(conv).encode())
                row = {"path": batch["path"][i].as_py(), "costs": batch["costs"][i].as_py(), "first": conv, "n": 1}
            else:
                ids.update(f",{conv}".encode())
                row["n"] += 1
        yield pa.RecordBatch.from_pylist(done, _PATHS)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"ends": ids.hexdigest()}], _PATHS)


class SearchTree:
    """Ternary search tree over the numbered turns of sorted, distinct conversations. Node 0
    is the root. A node's ``child`` is one of the turns that may follow it; ``lower`` and
    ``higher`` lead to the others. Parents come before their children."""

    def __init__(self, rows: list[dict]):
        number = {turn: i for i, turn in enumerate(sorted({turn for row in rows for turn in row["path"]}))}
        self.turn, self.parent, self.cost = [None], [-1], [0]
        self.child, self.lower, self.higher = [-1], [-1], [-1]
        self.end = [0] * len(rows)  # the node at which each conversation ends
        self.names = list(number)
        ranges = [(0, len(rows))]
        while ranges:
            a, b = ranges.pop()
            if a < b:
                middle = (a + b) // 2
                self.end[middle] = self._insert([number[turn] for turn in rows[middle]["path"]], rows[middle]["costs"])
                ranges += [(a, middle), (middle + 1, b)]

    def _insert(self, turns: list[int], costs: list[int]) -> int:
        at = 0
        for turn, cost in zip(turns, costs):
            links, place = self.child, at
            while (node := links[place]) >= 0 and self.turn[node] != turn:
                links, place = self.lower if turn < self.turn[node] else self.higher, node
            if node < 0:
                node = links[place] = len(self.turn)
                for values, value in zip(
                    (self.turn, self.parent, self.cost, self.child, self.lower, self.higher), (turn, at, cost, -1, -1, -1)
                ):
                    values.append(value)
            at = node
        return at


def summarise(rows: list[dict], shard: int) -> pa.RecordBatch:
    """The nodes of one shard. Those that may go on in other shards get a ``key``, and their
    leaves and savings are only those of the complete nodes below them."""
    tree = SearchTree(rows)
    size = len(tree.turn)
    first, n, ends = [None] * size, [0] * size, [None] * size
    children, leaves, saved, depth, way, keys = [0] * size, [0] * size, [0] * size, [0] * size, [0] * size, [None] * size
    for row, node in zip(rows, tree.end):
        first[node], n[node], ends[node] = row["first"], row["n"], row["ends"]
    for flag, node in (FIRST, tree.end[0]), (LAST, tree.end[-1]):
        while node >= 0:
            way[node] |= flag
            node = tree.parent[node]
    keys[0] = b""
    for node in range(1, size):
        parent = tree.parent[node]
        depth[node] = depth[parent] + 1
        if way[node]:
            keys[node] = hashlib.md5(keys[parent] + tree.names[tree.turn[node]]).digest()
    for node in range(size - 1, -1, -1):
        parent = tree.parent[node]
        if not way[node]:
            leaves[node] += not children[node]
            saved[node] += (n[node] - 1) * tree.cost[node]
            children[parent] += 1
        if node:
            n[parent] += n[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    up = [keys[p] if p >= 0 else None for p in tree.parent]
    above = [first[p] if p >= 0 and keys[p] is None else None for p in tree.parent]
    columns = [[shard] * size, keys, up, depth, way, first, above, n, children, leaves, saved, tree.cost, ends]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)


def _build_shards(shard_turns: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                for row in batch.slice(start, 1000).to_pylist():
                    rows.append(row)
                    held += len(row["path"]) + 1
                    if held >= shard_turns:
                        yield summarise(rows, shard)
                        shard, rows, held = shard + 1, [], 0
        if rows:
            yield summarise(rows, shard)

    return build


def prefix_tree(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each node of the prefix tree over ``paths`` (see ``conversation_paths``).

    ``conv_id`` is the smallest conversation that begins with the node's ``depth`` turns, and
    ``parent_conv_id`` that of its parent (null for the root). ``n_convs`` counts these
    conversations and ``n_children`` the turns that follow. ``n_leaves`` and ``saved_tokens``
    cover the node and all below it: nodes without children, and the cost of each last turn
    for every conversation but one. ``ends_sha256`` is the SHA-256 hash of the ids that end
    at the node, ascending and separated by commas.
    """
    keyed = paths.withColumn("whole", F.md5(F.array_join(F.transform("path", F.hex), "").cast("binary")))
    members = keyed.repartition("whole").sortWithinPartitions("whole", "conv_id").mapInArrow(_gather_members, _ddl(_PATHS))
    shards = members.repartitionByRange("path").sortWithinPartitions("path")
    nodes = materialised(shards.mapInArrow(_build_shards(shard_turns), _ddl(_NODES)))

    open_nodes = nodes.where("key IS NOT NULL")
    merged = open_nodes.groupBy("key").agg(
        F.first("up").alias("up"), F.first("depth").alias("depth"), F.first("cost").alias("cost"), F.min("first").alias("first"),
        F.sum("n").alias("n"), F.sum("children").alias("inner"), F.max("ends").alias("ends"), F.min("shard").alias("owner"),
    )
    followers = merged.where("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("outer"))
    children = F.col("inner") + F.coalesce("outer", F.lit(0))
    merged = materialised(merged.join(followers, "key", "left").withColumn("children", children))

    # What merged nodes add themselves counts once, in the first shard that has them, and
    # there also for the nodes above them on the same way.
    own = merged.select(
        "key", "owner", (F.col("children") == 0).cast("long").alias("own_leaves"), ((F.col("n") - 1) * F.col("cost")).alias("own_saved")
    )
    placed = open_nodes.select("shard", "key", "depth", "way", "leaves", "saved").join(own, "key")

    def with_below(total: str) -> F.Column:
        mine = f"CASE WHEN owner = shard THEN own_{total} ELSE 0 END"
        below = "OVER (PARTITION BY shard ORDER BY depth DESC RANGE UNBOUNDED PRECEDING)"
        same_way = f"CASE way WHEN {FIRST} THEN sum(CASE WHEN way = {FIRST} THEN {mine} END) {below} " \
                   f"WHEN {LAST} THEN sum(CASE WHEN way = {LAST} THEN {mine} END) {below} ELSE sum({mine}) {below} END"
        return F.expr(f"{total} + {same_way}").alias(total)

    totals = placed.select("key", with_below("leaves"), with_below("saved")).groupBy("key").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    names = merged.select(F.col("key").alias("up"), F.col("first").alias("parent_first"))
    measures = ["first", "depth", "parent_first", "n", "children", "leaves", "saved", "ends"]
    complete = nodes.where("key IS NULL AND up IS NULL")
    # Parents are named within each shard, as the root may have any number of children.
    named = open_nodes.select("shard", F.col("key").alias("up")).join(names, "up")
    below_open = nodes.where("key IS NULL AND up IS NOT NULL").drop("parent_first").join(named, ["shard", "up"])
    joined = merged.join(totals, "key").join(names, "up", "left")
    every = complete.select(measures).union(below_open.select(measures)).union(joined.select(measures))
    return every.select(
        F.col("first").alias("conv_id"), "depth", F.col("parent_first").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
