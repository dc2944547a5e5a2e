"""Corpus jobs: each runs one operator over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routefabric.llm.chunk_repeats import repeated_chunks
from routefabric.llm.collocations import find_collocations
from routefabric.llm.decontamination import find_contamination
from routefabric.llm.html_text import extract_main_text
from routefabric.llm.language_id import LanguageModel, identify_language, language_samples
from routefabric.llm.lexical_search import search_documents
from routefabric.llm.licenses import scan_licenses
from routefabric.llm.near_duplicates import near_duplicate_groups
from routefabric.llm.piece_sampling import PieceVocabulary, sample_pieces
from routefabric.llm.quality import measure_quality, score_quality
from routefabric.llm.secrets import KINDS, fit_clearance, secret_spans
from routefabric.llm.sharding import deal_into_shards, write_shards
from routefabric.llm.suffix_repeats import repeated_passages
from routefabric.session import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, by word position."""
    return repeated_passages(_documents(spark, folder))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them, by id, teaches nothing and is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _documents(spark, folder).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = LanguageModel.learn(language_samples(docs.filter("NOT held_out")))
    found = identify_language(docs.select("doc_id", "held_out", "text"), model, F.col("text"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page, and its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    text = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def repeated_chunks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, by position in code points."""
    return repeated_chunks(_documents(spark, folder))


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(_documents(spark, folder), benchmark)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: a base test of length and repetition, then the rules' verdict."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = score_quality(measure_quality(_documents(spark, folder)))
    return scored.withColumn("base_failed", base_failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"),
        F.col("quality").alias("p_quality"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id of its near duplicates."""
    groups = near_duplicate_groups(_documents(spark, folder), shingle_words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence or licence notice in the documents."""
    return scan_licenses(_documents(spark, folder))


def piece_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """The SentencePiece vocabulary in a folder of tokenizers, ``TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceVocabulary.load(os.path.join(folder, "piece_bpe_32k.model"))


def piece_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct segmentations of every document into pieces, drawn by probability."""
    return sample_pieces(_documents(spark, folder), piece_vocabulary(), samples=2)


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    docs = _documents(spark, folder)
    cleared = fit_clearance(docs, F.col("text"))
    found = docs.select("doc_id", secret_spans(F.col("text"), cleared).alias("found"))
    known = _of_kinds("found", *KINDS[:3])
    counts = [F.size(_of_kinds("found", kind)).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return found.select(
        "doc_id", *counts, F.sha2(_written(known).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"))


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    found = search_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"),
                             query_id_col="item_id")
    return found.withColumnRenamed("query_id", "item_id")


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into 24 shards of equally many, in random order; list their places.

    A null text counts as an empty one.  ``grown_shard`` is for dealing by key and stays null.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.octet_length(data) + 8).cast("long")
    dealt = deal_into_shards(_documents(spark, folder), 24, size)
    path = f"{new_run_dir(spark, 'document_shards')}/shards"
    write_shards(dealt, path)
    return spark.read.schema(dealt.schema).parquet(path).select(
        "doc_id", size.alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that stand together most in each language."""
    return find_collocations(_documents(spark, folder)).select(
        F.col("language").alias("lang"), "rank", "phrase", F.col("seen").alias("a"),
        F.col("first_seen").alias("l"), F.col("rest_seen").alias("r"), F.col("all_words").alias("n"),
        "score")
