"""Byte-pair encoding and decoding with an existing byte-level vocabulary.

A token sequence is what byte-pair merging yields exactly if each pair of
neighbouring tokens is, so every prefix of a piece has one possible last token.
The encoder walks a piece once: an automaton over the vocabulary lists the tokens
that end at each byte, the one compatible with the last token of the prefix before
it is stored, and the ids are read off by following these links back.

Null texts count as empty and get no ids. The text of a special token in a document
becomes that token's id, as the vocabulary file asks. Every other text, however long
or odd, encodes to ids that decode to the same text.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textual import give_back_memory, kept_by_worker
from quarry.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Splits a text into the pieces that byte-level vocabularies of this family merge within.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces remembered per Python worker before it starts afresh.
REMEMBERED_PIECES = 120_000
SHORT_PIECE = 32  # bytes; longer pieces are encoded in one pass, with nothing to remember
# Results go back to Spark after so many rows, so that a worker holds few of them.
ROWS_AT_ONCE = 256


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@kept_by_worker
def token_bytes(definition: bytes) -> dict[int, bytes]:
    """The bytes that each id stands for; all that decoding needs."""
    spec, alphabet = json.loads(definition), byte_alphabet()
    tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items() if set(t) <= alphabet.keys()}
    return tokens | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> str:
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


class BytePairCodec:
    """Encoder for one vocabulary file of the ``tokenizers`` format."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        ids = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if set(t) <= alphabet.keys()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        names = {i: t for t, i in ids.items()}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = tuple(ids[bytes(alphabet[c] for c in x)] for x in (left, right))
            self.rank[pair] = rank
            self.parts.setdefault(ids[names[pair[0]] + names[pair[1]]], (*pair, rank))
        self.tokens = {t.decode("latin-1"): i for t, i in ids.items() if len(t) == 1 or i in self.parts}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.split = regex.compile(PIECES).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.compatible: dict[tuple[int, int], bool] = {}
        self.packed = {i: struct.pack("<I", i) for i in ids.values()}
        self.number = {packed: i for i, packed in self.packed.items()}
        self.prefixes: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _spine(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each
        with the rank of the merge that uses it up."""
        spine, until, parts = [], float("inf"), self.parts
        while True:
            spine.append((token, until))
            if token not in parts:
                return spine
            until = parts[token][2]
            token = parts[token][side]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the border between two tokens alone: no merge across
        it comes up before the merges that use up its two sides. Of two equal merges,
        the one further left goes first."""
        beginnings = self._spine(pair[1], 0)
        fits = not any(
            rank < until_x and rank <= until_y
            for x, until_x in self._spine(pair[0], 1)
            for y, until_y in beginnings
            if (rank := self.rank.get((x, y))) is not None
        )
        if len(self.compatible) >= 2 * REMEMBERED_PIECES:
            self.compatible.clear()
        self.compatible[pair] = fits
        return fits

    def _encode_prefix(self, data: str) -> bytes:
        """Ids of a short piece, or of a beginning that it shares with other pieces: the
        last token is the one ending here that fits the last token before it."""
        ids = self.prefixes.get(data)
        if ids is None:
            for before in range(len(data)):
                token = self.tokens.get(data[before:])
                if token is None:
                    continue
                if not before:
                    ids = self.packed[token]
                    break
                ids = self._encode_prefix(data[:before])
                pair = (self.number[ids[-4:]], token)
                known = self.compatible.get(pair)
                if self._fits(pair) if known is None else known:
                    ids += self.packed[token]
                    break
            self.prefixes[data] = ids
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian 32-bit integers."""
        data = piece.encode("utf-8").decode("latin-1")
        if len(data) <= SHORT_PIECE:
            if len(self.prefixes) >= REMEMBERED_PIECES:
                self.prefixes.clear()
            return self._encode_prefix(data)
        last = [-1] * (len(data) + 1)  # the last token of each prefix
        start = [0] * (len(data) + 1)
        compatible, fits = self.compatible.get, self._fits
        for end, (length, token) in self.automaton.iter(data):
            if last[end + 1] < 0:
                before = end + 1 - length
                if before:
                    pair = (last[before], token)
                    known = compatible(pair)
                    if not (fits(pair) if known is None else known):
                        continue
                last[end + 1], start[end + 1] = token, before
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at = start[at]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        out, known = [], self.known
        for i, part in enumerate(self.split_special(text) if self.special else [text]):
            if i % 2:
                out.append(struct.pack("<I", self.special[part]))
                continue
            for piece in self.split(part):
                ids = known.get(piece)
                if ids is None:
                    if len(known) >= REMEMBERED_PIECES:
                        known.clear()
                    ids = self.encode_piece(piece)
                    if len(piece) <= 64:
                        known[piece] = ids
                out.append(ids)
        return b"".join(out)


@kept_by_worker
def codec(definition: bytes) -> BytePairCodec:
    """One codec per vocabulary and Python process."""
    own = BytePairCodec(definition)
    give_back_memory()  # reading the definition takes more than the codec keeps
    return own


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a vocabulary file; without a path, of ``VOCABULARY`` in the folder
    that the environment variable TOKENIZER_DIR names. Spark's driver reads it, the
    executors get it with the task."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_column(text: Column, vocabulary: bytes) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers, in a binary column."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary)
        for texts in slices(batches):
            yield pa.array([own.encode(t.as_py() or "") for t in texts], pa.binary())
        give_back_memory()

    # Kept from being evaluated anew for every use of the result.
    return encode.asNondeterministic()(text)


def decode_column(ids: Column, vocabulary: bytes) -> Column:
    """The text that a column made by ``encode_column`` stands for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(vocabulary)
        for values in slices(batches):
            yield pa.array([decode_ids(v.as_py() or b"", tokens) for v in values], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` (binary, see ``encode_column``) and ``n_tokens``;
    columns of these names are replaced."""
    encoded = docs.withColumn("token_ids", encode_column(F.col("text"), vocabulary))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document and decodes it again: token count and the digests of the
    ids and of the decoded text, one row per document."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, vocabulary).select("doc_id", "n_tokens", "token_ids")
    decoded = encoded.withColumn("decoded", decode_column(F.col("token_ids"), vocabulary))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
