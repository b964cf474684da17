"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that its predecessor kept, as a table with the columns of
``documents``, and returns the same columns; the last one returns token ids. Between stages
the documents are written as Parquet, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, jaccard, languages, mixing, toxicity
from quarry.session import output_root
from quarry.sources.tables import read_table, write_and_read

# A document stays if one language is likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, and those of no clear language."""
    model = languages.fit_documents(docs, languages.read_pieces())
    kept = languages.identify_languages(docs, model)
    kept = kept.where((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, fitted on ``labels``, finds toxic."""
    model = toxicity.fit_documents(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return jaccard.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for, a row for each time."""
    mixed = mixing.mix_documents(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language identification", keep_identified_languages),
    ("toxicity filter", drop_toxic),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{output_root(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
