"""The operators applied to the tables of a data folder, whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routegraph.llm import digests, language, licenses, mixing, neardup, passages, phrases, pieces, quality, vectors
from routegraph.llm.training import in_fold


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def piece_model() -> bytes:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    return pieces.round_trip(_table(spark, base, "documents"), piece_model())


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vectors.top_scores(_table(spark, base, "embeddings"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Known licences that documents are, or name in a line."""
    return licenses.scan_licenses(_table(spark, base, "documents"))


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of vectors that point in nearly the same direction."""
    return vectors.link_vectors(_table(spark, base, "embeddings"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, base, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return neardup.near_duplicates(_table(spark, base, "documents"), width=4, percent=80)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, base, "documents")
    held_out = in_fold("doc_id", 4, 2)
    learnable = docs.where(~held_out & F.col("doc_id").isNotNull())
    found = language.identify_languages(docs, language.fit_languages(learnable))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A model of ``labels.quality`` from two thirds of the labelled documents."""
    return quality.fit_quality(docs, labels.where(~in_fold("doc_id", 3, 1)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, from 0 to 1."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, _table(spark, base, "labels")))
    return scored.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses to passages of 50 bytes that an earlier one has."""
    found = passages.remove_repeats(_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 most cohesive phrases of every language."""
    return phrases.collocations(_table(spark, base, "documents"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which of the documents with equal texts stays, by an index made for this run."""
    return digests.DigestIndex.fresh(spark).add(_table(spark, base, "documents"))
