"""Language identification by piece probabilities summed over all segmentations.

Each language has a unigram distribution over the pieces of a fixed public vocabulary.
The probability of a word is the sum over every way to cut it into pieces (forward
algorithm), and that of a text the product over its words. The distributions are fitted
by expectation maximisation on a bounded sample of labelled documents
(``SAMPLE_DOCUMENTS`` per language, each at most ``SAMPLE_BYTES`` long); prediction reads
every word of every text.

A text that is null or has no letter gets the language ``und`` and score 0, and so does
every text when no labelled document exists. Ties go to the language first in order.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textual import give_back_memory, make_room, mix
from quarry.llm.training import fit_in_one_task, sample_of_each
from quarry.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400
SAMPLE_BYTES = 20_000
ROUNDS = 4
# Probabilities are brought back into range after so many bytes of a long word.
RESCALE = 16
# Longer words of the sample are fitted on in parts of this many bytes. They are scored whole.
FITTED_BYTES = 24
REMEMBERED_WORDS = 200_000

_LETTER = regex.compile(r"\p{L}")
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def read_pieces(path: str | None = None) -> list[bytes]:
    """The vocabulary's pieces and all single bytes. Without a path, ``VOCABULARY`` in the
    folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    return sorted(pieces | {bytes([b]) for b in range(256)})


def with_space(word: str) -> bytes:
    return b" " + word.encode("utf-8", "replace")


class Stretches:
    """64-bit hashes of all stretches of some equally long byte strings, given as columns."""

    def __init__(self, data: list[bytes]):
        letters = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1).T.astype(np.uint64) + np.uint64(1)
        powers = lambda base: np.cumprod(np.full((len(letters), 1), base, np.uint64), 0, np.uint64)
        self.sums = np.zeros((len(letters) + 1, len(data)), np.uint64)
        np.cumsum(letters * powers(_BASE), 0, out=self.sums[1:])
        self.back = powers(_BASE_INVERSE)

    def hashes(self, size: int) -> np.ndarray:
        """Of the stretches of ``size`` bytes, in rows by where they begin."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size] + np.uint64(size))


class PieceTable:
    """Finds the pieces of a vocabulary inside words. A piece's number is its hash's place in
    order."""

    def __init__(self, pieces: list[bytes]):
        by_size = {}
        for piece in pieces:
            by_size.setdefault(len(piece), []).append(piece)
        self.sizes, self.longest = sorted(by_size), max(by_size)
        self.hashes = np.sort(np.concatenate([Stretches(own).hashes(size)[0] for size, own in by_size.items()]))

    def within(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, int, list]]:
        """Words grouped by length: their positions, the length, and every piece in them as
        (end, size, columns, piece numbers), by end."""
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            own, stretches = Stretches([words[i] for i in at]), []
            for size in self.sizes:
                if size > length:
                    break
                hashes = own.hashes(size)
                place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                begin, column = np.nonzero(self.hashes[place] == hashes)
                piece = place[begin, column]
                edges = np.searchsorted(begin, np.arange(length - size + 2))
                for b in np.flatnonzero(np.diff(edges)).tolist():
                    part = slice(edges[b], edges[b + 1])
                    stretches.append((b + size, size, column[part], piece[part]))
            yield at, int(length), sorted(stretches, key=lambda s: s[:2])


class PieceModel:
    """Piece probabilities per language: ``probability[piece, language]``."""

    def __init__(self, languages: list[str], pieces: PieceTable, probability: np.ndarray):
        self.languages, self.pieces, self.probability = languages, pieces, probability
        self.forget()

    def __getstate__(self):
        return self.languages, self.pieces, self.probability

    def __setstate__(self, state):
        self.__init__(*state)

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(self.languages)))

    def _forward(self, n: int, length: int, stretches: list) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the first bytes of each word, summed over all segmentations, and the
        logarithm of what the last of them were divided by."""
        sums, scale = np.zeros((length + 1, n, len(self.languages))), np.zeros((n, len(self.languages)))
        sums[0], due = 1, RESCALE if length > FITTED_BYTES else length
        for end, size, column, piece in stretches:
            while end > due:
                recent = sums[max(0, due + 1 - self.pieces.longest) : due + 1]
                largest = recent.max(0)
                recent /= largest
                scale += np.log(largest)
                due += RESCALE
            sums[end, column] += sums[end - size, column] * self.probability[piece]
        return sums, scale

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for at, length, stretches in self.pieces.within(words):
            sums, scale = self._forward(len(at), length, stretches)
            out[at] = np.log(sums[length] + 1e-300) + scale
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of ``words``, none of which is
        longer than ``FITTED_BYTES``."""
        used = np.zeros_like(self.probability)
        for at, length, stretches in self.pieces.within(words):
            forward, _ = self._forward(len(at), length, stretches)
            backward = np.zeros_like(forward)
            backward[length] = counts[at] / (forward[length] + 1e-300)
            for end, size, column, piece in reversed(stretches):
                share = backward[end, column] * self.probability[piece]
                np.add.at(used, piece, share * forward[end - size, column])
                backward[end - size, column] += share
        return used

    def scores(self, texts: list[str]) -> np.ndarray:
        """Log probability of each whole text in each language."""
        split = [t.lower().split() for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = list({w for words in split for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.table = np.concatenate([self.table, self.log_probability(list(map(with_space, new)))])
        number = self.known.__getitem__
        return np.array([self.table[list(map(number, words))].sum(0) for words in split]).reshape(len(texts), len(self.languages))

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and posterior probability (equal priors) of each text."""
        predicted, posterior = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if self.languages:
            usable = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
            step = 256
            for a in range(0, len(usable), step):
                part = usable[a : a + step]
                for i, row in zip(part, self.scores([texts[i] for i in part])):
                    best = int(row.argmax())
                    predicted[i], posterior[i] = self.languages[best], float(1 / np.exp(row - row[best]).sum())
        return predicted, posterior


def fit(samples: list[tuple[str, str]], pieces: list[bytes], rounds: int = ROUNDS) -> PieceModel:
    """Piece probabilities from (language, text) rows by expectation maximisation. Every
    language shares a little of the overall distribution, so that no text is impossible."""
    languages = sorted({lang for lang, _ in samples})
    counted = {lang: Counter() for lang in languages}
    for lang, text in samples:
        for word in map(with_space, text.lower().split()):
            counted[lang].update(word[a : a + FITTED_BYTES] for a in range(0, len(word), FITTED_BYTES))
    words = sorted(set().union(*counted.values()))
    counts = np.array([[counted[lang][w] for lang in languages] for w in words], float).reshape(len(words), len(languages))
    table = PieceTable(pieces)
    model = PieceModel(languages, table, np.full((len(table.hashes), len(languages)), 1e-4))
    for _ in range(rounds if words else 0):
        used = model.expected_counts(words, counts)
        shared = used.sum(1, keepdims=True) + 0.01
        mixed = used / np.maximum(used.sum(0), 1) + 0.01 * shared / shared.sum()
        model = PieceModel(languages, table, mixed / mixed.sum(0))
    return model


def fit_documents(docs: DataFrame, pieces: list[bytes], per_language: int = SAMPLE_DOCUMENTS) -> PieceModel:
    """Model fitted on at most ``per_language`` documents of each language in ``docs``."""
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(F.octet_length("text") <= SAMPLE_BYTES)
    picked = sample_of_each(usable.select("doc_id", "lang"), "lang", per_language)
    # A few hundred ids for each language.
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "text")
    return fit_in_one_task(sample, lambda rows: fit(sorted(rows), pieces))


def identify_languages(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        make_room()
        predicted, posterior = [], []
        for start in range(0, len(texts), 256):
            names, scores = model.identify(texts.slice(start, 256).to_pylist())
            predicted += names
            posterior += scores
        give_back_memory()
        return pa.StructArray.from_arrays(
            [pa.array(predicted, pa.string()), pa.array(posterior, pa.float64())], names=["lang_pred", "score"]
        )

    found = docs.withColumn("_language", identify("text"))
    return found.withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}).drop("_language")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents kept out of fitting, a fifth of all, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits on the documents not held out and predicts the language of all."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_documents(docs.where(~held_out()), read_pieces())
    labelled = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(labelled, model).select("doc_id", "held_out", "lang_pred", "score")
