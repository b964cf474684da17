"""Exact token counts, with huge documents counted in overlapping chunks on many tasks.

A text of up to ``CHUNK`` characters goes to the tokenizer whole. A longer one is cut into
chunks that overlap, and the chunks of one document are dealt to all tasks. Two neighbouring
chunks are joined at a token that both contain at the same place. That border is proven to
be one of the whole text:

* The tokenizer splits a text into pieces from left to right, and what follows a piece does
  not depend on what came before it. So if a piece begins there in both chunks, the right
  chunk reads on as the whole text would.
* Inside a piece, merging leaves exactly those sequences in which each pair of neighbours
  is one that merging leaves alone. The token after the border is the same on both sides, so
  every pair of the joined sequence occurs in one of the chunks.
* The last characters of the left chunk do not count, since text cut off behind them could
  still change how they are split.

Where two chunks share no such token, as in a long run of one letter, the document is
counted anew with chunks and overlaps eight times as wide, at last in one piece.

Null texts count as empty and have no tokens. Special tokens written out in a text count as
the tokenizer's file asks. Repeated rows are each counted.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.bpe import read_vocabulary, slices
from quarry.llm.components import materialised
from quarry.sources.tables import read_table

CHUNK = 16_384  # characters
OVERLAP = 512
# More than the splitting pattern looks ahead; special tokens add their own length.
LOOK_AHEAD = 4
WIDEN = 8
TOKEN_LIMIT = 1_024


@functools.lru_cache(maxsize=2)
def tokenizer(definition: bytes) -> Tokenizer:
    """One tokenizer per definition and Python process. Spark spreads the texts, so the
    library starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own = Tokenizer.from_buffer(definition)
    own.no_truncation()
    own.no_padding()
    return own


def cut(text: str, chunk: int, overlap: int) -> list[str]:
    """Chunks that begin ``chunk`` characters apart and reach ``overlap`` into the next."""
    return [text[a : a + chunk + overlap] for a in range(0, max(1, len(text) - overlap), chunk)]


@functools.lru_cache(maxsize=2)
def look_ahead(own: Tokenizer) -> int:
    """How many characters behind a border can still move it."""
    return LOOK_AHEAD + max((len(t.content) for t in own.get_added_tokens_decoder().values()), default=0)


def landmarks(own: Tokenizer, text: str, chunk: int, overlap: int) -> dict:
    """Number of tokens in a chunk, and the tokens in its first and last ``overlap``
    characters. A token's ``mark`` holds its place in the overlap, its id and whether a
    piece begins with it. ``count`` is the number of tokens before it in the head, and of
    those from it on in the tail."""
    encoding = own.encode(text, add_special_tokens=False)
    ids, place, word = encoding.ids, encoding.token_to_chars, encoding.token_to_word
    n, last = len(ids), chunk + overlap - look_ahead(own)

    def mark(i: int, origin: int) -> int | None:
        start = place(i)[0]
        if i and place(i - 1)[1] > start:
            return None  # the token begins inside a character
        begins = i == 0 or word(i) != word(i - 1)
        return start - origin << 33 | ids[i] << 1 | begins

    head = takewhile(lambda i: place(i)[0] < overlap, range(n))
    tail = takewhile(lambda i: place(i)[0] >= chunk, range(n - 1, -1, -1))
    return {
        "tokens": n,
        "head": [{"mark": m, "count": i} for i in head if (m := mark(i, 0)) is not None],
        "tail": [{"mark": m, "count": n - i} for i in tail if place(i)[1] <= last and (m := mark(i, chunk)) is not None],
    }


def count_in_chunks(texts: DataFrame, definition: bytes, chunk: int, overlap: int) -> DataFrame:
    """``(key, n_tokens, aligned)`` for ``texts(key, text)``; rows of one key hold one text."""

    @F.arrow_udf("array<string>")
    def chunks_of(values: pa.Array) -> pa.Array:
        return pa.array([cut(text.as_py(), chunk, overlap) for text in values], pa.list_(pa.string()))

    marks = "array<struct<mark: bigint, count: int>>"

    @F.arrow_udf(f"tokens int, head {marks}, tail {marks}")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(definition)
        mark = pa.list_(pa.struct([("mark", pa.int64()), ("count", pa.int32())]))
        kind = pa.struct([("tokens", pa.int32()), ("head", mark), ("tail", mark)])
        for values in slices(batches):
            yield pa.array([landmarks(own, text.as_py(), chunk, overlap) for text in values], kind)

    pieces = texts.select("key", F.posexplode(chunks_of("text")).alias("number", "part"))
    measured = pieces.repartition("key", "number").select("key", "number", measure("part").alias("m"))
    nothing = F.lit(None)
    # Each chunk tells its left border what its head holds, and its right one about its tail.
    sides = F.explode(F.array(
        F.struct(F.col("number").alias("border"), F.col("m.tokens"), F.col("m.head"), nothing.cast(marks).alias("tail")),
        F.struct((F.col("number") + 1).alias("border"), F.lit(0).alias("tokens"), nothing.cast(marks).alias("head"), F.col("m.tail")),
    ))
    borders = measured.select("key", sides.alias("side")).groupBy("key", "side.border").agg(
        F.max("side.tokens").alias("tokens"),
        F.first("side.head", ignorenulls=True).alias("head"),
        F.first("side.tail", ignorenulls=True).alias("tail"),
    )
    shared = F.get(F.array_intersect("head.mark", "tail.mark"), F.lit(0))
    count_at = lambda side: F.get(F.filter(side, lambda m: m["mark"] == F.col("shared")), F.lit(0))["count"]
    twice = F.when(F.col("head").isNull() | F.col("tail").isNull(), 0).otherwise(count_at("head") + count_at("tail"))
    return borders.withColumn("shared", shared).withColumn("twice", twice).groupBy("key").agg(
        F.sum(F.col("tokens").cast("long") - F.col("twice")).alias("n_tokens"), F.every(F.col("twice").isNotNull()).alias("aligned")
    )


def count_tokens(docs: DataFrame, definition: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``n_tokens``, which replaces a column of that name. ``definition`` is
    the content of a byte-level vocabulary file of the ``tokenizers`` format."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(definition)
        for values in slices(batches):
            texts = [text.as_py() or "" for text in values]
            yield pa.array([len(e) for e in own.encode_batch_fast(texts, add_special_tokens=False)], pa.int64())

    huge = F.coalesce(F.char_length("text") > chunk + overlap, F.lit(False))
    docs = docs.drop("n_tokens")
    short = docs.where(~huge).withColumn("n_tokens", count("text"))
    long = docs.where(huge).withColumn("_key", F.sha2(F.col("text").cast("binary"), 256))
    waiting, counted = long.select(F.col("_key").alias("key"), "text"), None
    while True:
        found = materialised(count_in_chunks(waiting, definition, chunk, overlap))
        done = found.where("aligned").select(F.col("key").alias("_key"), "n_tokens")
        counted = done if counted is None else counted.union(done)
        failed = found.where("NOT aligned").select("key")
        if failed.isEmpty():
            return short.unionByName(long.join(counted, "_key").drop("_key"))
        waiting = waiting.join(failed, "key", "left_semi")
        chunk, overlap = chunk * WIDEN, overlap * WIDEN


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", size.alias("n_bytes"), "text")
    return count_tokens(docs, read_vocabulary()).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
