"""Groups of documents whose sets of word shingles overlap, by an exact similarity join.

Two texts link when ``100 * common >= percent * union`` over their distinct shingles.
Each text puts its shingles in one order for all texts, the rarest first, and only its
first few are joined on: a linked pair has one of them in common. What meets there passes
filters on length, on the position of the common shingle and on counts of the remaining
shingles, and is then compared by whole sets, once, with the texts of its family.

Equal sets count as one from the start, and each comparison keeps links of a spanning
forest only, so that a large group of near copies costs no row per pair.

A text shorter than a shingle has one, of all its words. A text that is null or has no
word links with nothing. Rows with equal ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, dealt_in_blocks, materialised, spanning_links
from quarry.llm.textual import Words, chunks, give_back_memory, make_room, set_hash, shingles, text_bytes
from quarry.sources.tables import read_table

# Words are counted in 2**20 cells whatever the corpus, 4 MB in all. A shingle is as rare
# as the rarest of its words; words that share a cell only make the order less good.
COUNT_BITS = 20
SLICES = 64
# Cells of the table that marks documents with a candidate partner.
ID_CELLS = 1 << 18


def word_counts(docs: DataFrame) -> np.ndarray:
    """Number of words of all texts in each cell of the fixed-size count table."""
    cells = 1 << COUNT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        counts = np.zeros(cells, np.int64)
        for batch in batches:
            for chunk in chunks(text_bytes(batch.column(0))):
                hashes = Words(chunk).hashes
                counts += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=cells)
        small = counts.max() < 1 << 32  # nearly always; halves what is shuffled
        parts = np.split(counts.astype(np.uint32) if small else counts, SLICES)
        yield pa.record_batch({
            "slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array([part.tobytes() for part in parts], pa.binary())
        })

    def add(group: pa.Table) -> pa.Table:
        width = cells // SLICES * 4
        total = sum(
            np.frombuffer(c, np.uint32 if len(c) == width else np.int64).astype(np.int64) for c in group["counts"].to_pylist()
        )
        return pa.table({"slice": group["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    parts = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in rows}
    return np.concatenate([parts[i] for i in range(SLICES)]) if parts else np.zeros(cells, np.int64)


def signatures(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """For each document: its id, ``n`` distinct shingles, ``node`` (hash of the set, null
    if empty), ``prefix`` (order keys of its rarest shingles) and ``cells`` (its shingles
    counted by their last bits)."""
    rarity = np.minimum(32 * np.log2(counts + 1), 2047).astype(np.uint16)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        for batch in batches:
            n, node, prefix, cells = [], [], [], []
            for chunk in chunks(text_bytes(batch.column(1))):
                words = Words(chunk)
                rare = rarity[(words.hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                runs = np.concatenate([rare, np.full(size, 2047, np.uint16)])  # no rarer word beyond the end
                lowest = np.minimum.reduce([runs[k : k + len(rare)] for k in range(size)]) if len(rare) else rare
                for keys, at in shingles(words, size):
                    n.append(len(keys))
                    if not len(keys):
                        node.append(None), prefix.append(None), cells.append(None)
                        continue
                    ordered = (lowest[at].astype(np.uint64) << np.uint64(52)) | (keys >> np.uint64(12))
                    first = len(keys) - -(-percent * len(keys) // 100) + 1
                    if first < len(keys):
                        ordered = np.partition(ordered, first - 1)[:first]
                    width = 1 << max(3, int(len(keys) // 2).bit_length())
                    held = np.bincount((keys & np.uint64(width - 1)).astype(np.int64), minlength=width)
                    node.append(set_hash(keys))
                    prefix.append(np.sort(ordered).view(np.int64))
                    cells.append(held.astype(np.uint8).tobytes() if held.max() < 256 else b"")
            yield pa.record_batch([
                batch.column(0), pa.array(n, pa.int64()), pa.array(node, pa.int64()),
                pa.array(prefix, pa.list_(pa.int64())), pa.array(cells, pa.binary()),
            ], names=["doc_id", "n", "node", "prefix", "cells"])

    schema = f"doc_id {id_type}, n long, node long, prefix array<long>, cells binary"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


# Bytes of a group of texts after which its task returns memory.
LARGE_GROUP = 1 << 23


def _links(nodes: np.ndarray, found: tuple[list[int], list[int]]) -> pa.Table:
    return pa.table({"a": pa.array(nodes[found[0]], pa.int64()), "b": pa.array(nodes[found[1]], pa.int64())})


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that span the families of sets which may reach the threshold."""
    # Size and position share a column: this is the largest table that is shuffled.
    place = (F.shiftleft("n", 32) + F.col("position")).alias("place")
    postings = sets.select("node", "n", F.posexplode("prefix").alias("position", "key")).select("node", "key", place).repartition("key")
    # Shingles held by the same sets tell the same pairs; the first in order stands for all.
    held = postings.groupBy("key").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("who"), F.bit_xor(F.hash("node")).alias("who2")
    )
    lists = held.where("holders > 1").groupBy("holders", "who", "who2").agg(F.min("key").alias("key")).select("key")
    shared = materialised(postings.join(lists, "key"))
    members = dealt_in_blocks(shared, "key", F.shiftright("place", 32)).join(sets.select("node", "cells"), "node")

    def meet(group: pa.Table) -> pa.Table:
        nodes, place = group["node"].to_numpy(), group["place"].to_numpy()
        n, position = place >> 32, place & 0xFFFFFFFF
        cells = [np.frombuffer(c, np.uint8) for c in group["cells"].to_pylist()]
        widths = np.array([len(c) for c in cells])
        folded: dict[int, np.ndarray] = {}

        def may_link(x: int, rest: np.ndarray) -> np.ndarray:
            need = -(-percent * (n[x] + n[rest]) // (100 + percent))
            left = np.minimum(n[x] - position[x], n[rest] - position[rest])
            hit = (np.minimum(n[x], n[rest]) >= need) & (left >= need)
            width = max(4, widths[x] // 2)
            at = np.flatnonzero(hit & (widths[rest] >= width))
            if widths[x] and len(at):
                if width not in folded:
                    folded[width] = np.array([
                        c.reshape(-1, width).sum(0, dtype=np.uint16) if len(c) >= width else np.zeros(width, np.uint16) for c in cells
                    ])
                shared = np.minimum(folded[width][x], folded[width][rest[at]]).sum(1)
                hit[at] = shared >= need[at]
            return hit

        return _links(nodes, spanning_links(len(nodes), may_link))

    return members.groupBy("key", "i", "j").applyInArrow(meet, "a long, b long").distinct()


def verified_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that span the groups of sets which do reach the threshold. ``members`` gives
    the family, node and size of each candidate set and a document that has it."""

    def compare(group: pa.Table) -> pa.Table:
        texts = text_bytes(group["text"].combine_chunks())
        keys = (k for chunk in chunks(texts) for k, _ in shingles(Words(chunk), size))
        # An id may stand for other texts too; those do not have the hash of the set.
        sets = {node: k for node, k in zip(group["node"].to_pylist(), keys) if len(k) and set_hash(k) == node}
        nodes, sizes = np.array(list(sets), np.int64), np.array([len(k) for k in sets.values()])
        _, flat = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(flat.max() + 1, bool)
        state = {"rest": np.arange(len(nodes)), "flat": flat, "start": bounds[:-1]}

        def link(x: int, rest: np.ndarray) -> np.ndarray:
            if len(rest) * 2 <= len(state["rest"]):  # leave out the sets reached so far
                state.update(rest=rest, flat=np.concatenate([flat[bounds[i] : bounds[i + 1]] for i in rest]),
                             start=np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]))
            own = flat[bounds[x] : bounds[x + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[state["flat"]], state["start"], dtype=np.int64)
            marked[own] = False
            common = common[np.searchsorted(state["rest"], rest)]
            return (100 + percent) * common >= percent * (sizes[x] + sizes[rest])

        links = _links(nodes, spanning_links(len(nodes), link))
        if group.nbytes > LARGE_GROUP:
            state.clear()
            give_back_memory()
        return links

    dealt = dealt_in_blocks(members, "family", F.col("n"))
    # Most documents have no candidate partner: a table of bounded size keeps them from the join.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(ID_CELLS))
    cells = members.select(cell.alias("cell")).distinct()
    likely = docs.withColumn("cell", cell).join(F.broadcast(cells), "cell", "left_semi")
    texts = likely.join(dealt, likely["doc_id"].eqNullSafe(dealt["doc_id"])).select("family", "node", "text", "i", "j")
    return texts.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text, ...)``:
    the number of distinct shingles and the smallest id that links lead to."""
    signed = materialised(signatures(docs, size, percent, word_counts(docs)))
    sets = signed.where("node IS NOT NULL").dropDuplicates(["node"])
    families = connected_components(candidate_links(sets, percent))
    example = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    members = families.select("node", F.col("component").alias("family")).join(example, "node")
    groups = connected_components(verified_links(docs, members, size, percent))
    grouped = signed.select("doc_id", "n", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that of the smallest id. Of
    rows that repeat each other in id and text, one is left."""
    key = F.xxhash64("doc_id", "text")
    groups = similar_documents(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text"), size, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id.key").alias("_key")).distinct()
    nth = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(1)))
    return docs.withColumn("_key", key).join(kept, "_key").withColumn("_nth", nth).where("_nth = 1").select(*docs.columns)


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents over 4-word shingles at a similarity of 0.85."""
    return similar_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 4, 85)
