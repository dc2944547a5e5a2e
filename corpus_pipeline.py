"""From raw documents to training samples: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefabric.llm.decontamination import drop_contaminated
from routefabric.llm.jobs import piece_vocabulary
from routefabric.llm.language_id import (
    UNKNOWN,
    LanguageModel,
    identify_language,
    language_samples,
)
from routefabric.llm.near_duplicates import drop_near_duplicates
from routefabric.llm.piece_sampling import sample_pieces
from routefabric.llm.secrets import fit_clearance, redact_secrets
from routefabric.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, and give those without a language label the one found.

    Without any label there is nothing to learn from, and all documents with letters stay.
    """
    model = LanguageModel.learn(language_samples(docs))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model, F.col("text"))
    known = found.filter(F.col("lang_pred") != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    text = F.col("text")
    blanked = docs.withColumn("text", redact_secrets(text, fit_clearance(docs, text)))
    return blanked.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of every text into SentencePiece ids."""
    return sample_pieces(docs, piece_vocabulary(), samples=2)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("secrets", blank_out_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
