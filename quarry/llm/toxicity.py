"""Toxicity scores from a convolutional text classifier trained with numpy.

A word's embedding is the sum of those of its hash and of the hashes of its first letters,
so that an unseen form of a known stem still counts. Filters one, two and three words wide
run over the whole text; the strongest response of each filter decides. The model is fitted
on a bounded sample of labelled documents (``SAMPLE_DOCUMENTS`` of each label). All other
labelled documents, long ones too, are then scored to set a threshold for each language,
which the model tells from the words alone. Scores are shifted so that every language's
threshold is ``CUTOFF``.

A null or empty text has no words and gets the score of an empty one; without labels of
both kinds every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textual import Words, chunks, give_back_memory, make_room, text_bytes
from quarry.llm.training import fit_in_one_task, sample_of_each
from quarry.sources.tables import read_table

CUTOFF = 0.3
SAMPLE_DOCUMENTS = 3_000
SAMPLE_BYTES = 20_000
STEMS = (4, 6)  # bytes at the start of a word that have embeddings of their own
WIDTHS = (1, 2, 3)
FILTERS = 4  # of each width
SIZE = 8  # of an embedding
EPOCHS = 8
LEAST_DOCUMENTS = 3  # a word or stem of fewer sampled documents has no embedding
LEAST_TOXIC = 10  # a language with fewer toxic documents takes the common threshold
STEPS = 64  # to which one unit of a raw score is rounded when scores are counted


class Features:
    """Embedding numbers of the words of some texts, and where each text lies.

    Before each text lie as many blanks as the widest filter reaches beyond a word, so no
    filter sees two texts at once. Number 0 is a blank or an unknown word."""

    def __init__(self, texts: list[bytes], vocabulary: np.ndarray | None):
        words = Words(texts, letters_only=True)
        hashes = np.stack([words.hashes, *(words.beginnings(n) + np.uint64(n) for n in STEMS)], 1)
        counts, gap = np.diff(words.first), WIDTHS[-1] - 1
        self.start = words.first[:-1] + gap * np.arange(len(texts))
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.rows = np.arange(len(hashes)) + gap * (self.text + 1)
        self.hashes = hashes
        if vocabulary is not None:
            self.number = np.zeros((len(hashes) + gap * len(texts), hashes.shape[1]), np.int32)
            if len(vocabulary):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                self.number[self.rows] = np.where(vocabulary[at] == hashes, at + 1, 0)

    def forget_words(self) -> None:
        """Keeps what training reads, a quarter of the memory."""
        del self.text, self.rows, self.hashes


class ToxicityModel:
    def __init__(self, vocabulary: np.ndarray, n_languages: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.vocabulary = vocabulary
        self.embedding = random.normal(0, 0.1, (len(vocabulary) + 1, SIZE))
        self.embedding[0] = 0
        self.filters = [random.normal(0, 0.5, (w, SIZE, FILTERS)) for w in WIDTHS]
        self.weights = random.normal(0.5, 0.1, len(WIDTHS) * FILTERS)
        self.bias = np.array([-1.0])
        self.language = np.zeros((len(vocabulary) + 1, n_languages))
        self.thresholds = np.zeros(max(1, n_languages))

    def respond(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Response of every filter at every word, and the embeddings."""
        words = self.embedding[features.number].sum(1)
        padded = np.concatenate([words, np.zeros((WIDTHS[-1], SIZE))])
        return np.concatenate([sum(padded[k : k + len(words)] @ f[k] for k in range(len(f))) for f in self.filters], 1), padded

    def learn(self, features: Features, labels: np.ndarray, rate: float, memory: dict) -> None:
        """One step of adaptive gradient descent; only each filter's strongest place counts."""
        response, words = self.respond(features)
        strongest = np.maximum.reduceat(response, features.start)
        n, m = strongest.shape
        owner = np.searchsorted(features.start, np.arange(len(response)), "right") - 1
        row, column = np.nonzero(response == strongest[owner])
        _, first = np.unique(owner[row] * m + column, return_index=True)
        place = row[first].reshape(n, m)
        error = 1 / (1 + np.exp(-(strongest @ self.weights + self.bias))) - labels
        pull = error[:, None] * self.weights
        steps = [(self.weights, slice(None), error @ strongest / n), (self.bias, slice(None), error.mean(keepdims=True))]
        numbers, moves = [], []
        for j, f in enumerate(self.filters):
            own = slice(j * FILTERS, (j + 1) * FILTERS)
            gradient = np.zeros_like(f)
            for k in range(len(f)):
                at = np.minimum(place[:, own] + k, len(features.number) - 1)
                gradient[k] = np.einsum("nf,nfs->sf", pull[:, own], words[place[:, own] + k]) / n
                move = pull[:, own, None] * f[k].T[None]
                numbers.append(features.number[at].reshape(-1))
                moves.append(np.repeat(move.reshape(-1, SIZE), features.number.shape[1], 0))
            steps.append((f, slice(None), gradient))
        number, inverse = np.unique(np.concatenate(numbers), return_inverse=True)
        gradient = np.zeros((len(number), SIZE))
        np.add.at(gradient, inverse, np.concatenate(moves))
        gradient[number == 0] = 0
        steps.append((self.embedding, number, gradient / n))
        for values, at, gradient in steps:
            seen = memory.setdefault(id(values), np.full_like(values, 1e-8))
            seen[at] += gradient**2
            values[at] -= rate * gradient / np.sqrt(seen[at])

    def fold(self) -> None:
        """Multiplies embeddings and filters out, so that scoring only adds up rows."""
        parts = [self.embedding @ f[k] for f in self.filters for k in range(len(f))]
        self.table = np.concatenate([*parts, self.language], 1).astype(np.float32)

    def logits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Raw score of each text, and the number of the language its words suit best."""
        raw, languages = np.zeros(len(texts)), np.zeros(len(texts), int)
        at = 0
        for chunk in chunks(texts, 1 << 18):
            features = Features(chunk, self.vocabulary)
            rows = self.table[features.number[:, 0]]
            for j in range(1, features.number.shape[1]):
                rows += self.table[features.number[:, j]]
            responses, column = [], 0
            for width in WIDTHS:
                sums = rows[:, column : column + FILTERS].copy()
                for k in range(1, width):
                    sums[:-k] += rows[k:, column + k * FILTERS : column + (k + 1) * FILTERS]
                responses.append(sums)
                column += width * FILTERS
            strongest = np.maximum.reduceat(np.concatenate(responses, 1), features.start)
            raw[at : at + len(chunk)] = strongest @ self.weights + self.bias
            if rows.shape[1] > column:
                languages[at : at + len(chunk)] = np.add.reduceat(rows[:, column:], features.start).argmax(1)
            at += len(chunk)
        return raw, languages

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Between 0 and 1; ``CUTOFF`` at the threshold of the text's language."""
        raw, languages = self.logits(texts)
        shifted = np.clip(raw - self.thresholds[languages] + np.log(CUTOFF / (1 - CUTOFF)), -30, 30)
        return 1 / (1 + np.exp(-shifted))


def best_threshold(raw: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """Middle of the gap between neighbouring raw scores at which F1 is highest. Each row
    counts ``weight`` times."""
    values, place = np.unique(-raw, return_inverse=True)
    hits = np.cumsum(np.bincount(place, weight * toxic))
    f1 = 2 * hits / (np.cumsum(np.bincount(place, weight)) + hits[-1])
    at = int(f1.argmax())
    after = values[at + 1] if at + 1 < len(values) else values[at] + 1
    return float(-(values[at] + after) / 2)


def fit(samples: list[tuple[str, int, str | None]], epochs: int = EPOCHS) -> ToxicityModel | None:
    """Model from (text, label, language) rows, its thresholds not set yet; None unless both
    labels occur."""
    texts = [(t or "").encode("utf-8", "replace") for t, _, _ in samples]
    toxic = np.array([label for _, label, _ in samples], float)
    if len(set(toxic)) < 2:
        return None
    names = sorted({lang for _, _, lang in samples if lang is not None})
    lang = np.array([names.index(x) if x is not None else -1 for _, _, x in samples])
    hashes, counts = np.zeros(0, np.uint64), np.zeros(0)
    for a in range(0, len(texts), 200):
        features = Features(texts[a : a + 200], None)
        # Each text counts once for a word or stem.
        seen = [np.unique(np.stack([features.text.astype(np.uint64), column]), axis=1)[1] for column in features.hashes.T]
        new, times = np.unique(np.concatenate(seen), return_counts=True)
        hashes, place = np.unique(np.concatenate([hashes, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]))
    model = ToxicityModel(hashes[counts >= LEAST_DOCUMENTS], len(names))
    random = np.random.default_rng(11)
    training = random.permutation(len(texts))
    batches = [training[a : a + 32] for a in range(0, len(training), 32)]
    numbered, used = [], np.full_like(model.language, 0.5)
    for batch in batches:
        features = Features([texts[i] for i in batch], model.vocabulary)
        known = lang[batch][features.text] >= 0
        for j in range(features.number.shape[1]):
            np.add.at(used, (features.number[features.rows[known], j], lang[batch][features.text[known]]), 1)
        features.forget_words()
        numbered.append(features)
    if names:
        model.language = np.log(used / used.sum(0))
        model.language[0] = 0
    memory: dict = {}
    for epoch in range(epochs):
        for i in random.permutation(len(batches)):
            model.learn(numbered[i], toxic[batches[i]], 0.1 / (1 + epoch / 4), memory)
    model.fold()
    del model.embedding, model.language
    return model


def label_of_documents(labels: DataFrame) -> DataFrame:
    """``(doc_id, toxic)``; of several labels of one document, the highest holds."""
    return labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def may_train(text: str = "text") -> F.Column:
    """A fifth of the documents is left for the thresholds, so that small tables have some."""
    short = F.coalesce(F.octet_length(text) <= SAMPLE_BYTES, F.lit(False))
    return short & (F.pmod(F.xxhash64(F.lit("threshold"), "doc_id"), F.lit(5)) > 0)


def sample_labelled(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(doc_id, text, toxic, lang)`` of at most ``per_label`` documents of each label."""
    usable = docs.where(may_train())
    picked = sample_of_each(usable.select("doc_id").join(label_of_documents(labels), "doc_id"), "toxic", per_label)
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(picked), "doc_id")  # a few thousand ids
    return rows.select("doc_id", "text", "toxic", "lang").dropDuplicates(["doc_id"])


def set_thresholds(model: ToxicityModel, docs: DataFrame, labels: DataFrame, trained: list) -> None:
    """Sets each language's threshold by the scores of all labelled documents.

    Documents that the model was ``trained`` on score too well, so others of the same label
    and kind of length stand for them, with weights that keep the mix of the whole table."""

    @F.arrow_udf("language int, place int")
    def measure(texts: pa.Array) -> pa.Array:
        make_room()
        parts = [model.logits(part) for part in chunks(text_bytes(texts))] or [(np.zeros(0), np.zeros(0, int))]
        raw, language = (np.concatenate(x) for x in zip(*parts))
        place = np.rint(np.clip(raw, -30, 30) * STEPS)
        give_back_memory()
        return pa.StructArray.from_arrays([pa.array(language, pa.int32()), pa.array(place, pa.int32())], ["language", "place"])

    short = F.coalesce(F.octet_length("text") <= SAMPLE_BYTES, F.lit(False))
    # Scores are joined with the labels, not texts, so no text is shuffled.
    measured = docs.select("doc_id", short.alias("short"), measure("text").alias("measured"))
    counts = (
        measured.join(label_of_documents(labels), "doc_id")
        .groupBy("toxic", "short", (F.col("short") & F.col("doc_id").isin(trained)).alias("seen"), "measured.language", "measured.place")
        .count().collect()
    )
    toxic, short, seen, language, place, count = np.array([tuple(map(int, r)) for r in counts]).T
    weight = count.astype(float)
    for kind in {*zip(toxic, short)}:
        own = (toxic == kind[0]) & (short == kind[1])
        if (own & ~(seen > 0)).any():
            weight[own & (seen > 0)] = 0
            weight[own] *= count[own].sum() / weight[own].sum()
    raw, used = place / STEPS, weight > 0
    model.thresholds[:] = best_threshold(raw[used], toxic[used], weight[used])
    for k in range(len(model.thresholds)):
        own = used & (language == k)
        if count[own & (toxic > 0)].sum() >= LEAST_TOXIC:
            model.thresholds[k] = best_threshold(raw[own], toxic[own], weight[own])


def fit_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Model fitted on a sample of the labelled documents, with thresholds from all."""

    def fit_rows(rows: list[tuple]) -> tuple[ToxicityModel | None, list]:
        rows.sort(key=lambda row: row[0])
        return fit([row[1:] for row in rows]), [row[0] for row in rows]

    model, trained = fit_in_one_task(sample_labelled(docs, labels), fit_rows)
    if model is not None:
        set_thresholds(model, docs, labels, trained)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``CUTOFF`` up); columns of these
    names are replaced."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        make_room()
        scores = pa.array([score for part in chunks(text_bytes(texts)) for score in model.scores(part)], pa.float64())
        give_back_memory()
        return scores

    scored = docs.withColumn("score", F.lit(0.0) if model is None else score("text"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents kept out of fitting, a quarter of all, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits on the labelled documents not held out and scores all documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_documents(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
