"""Operators applied to a folder of tables: each query takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    class_lm,
    decontaminate,
    jaccard,
    language,
    near_marks,
    packing,
    phrases,
    pii,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> F.Column:
    """A document's part of `parts`, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, digest of the usual kinds, all spans."""
    return pii.span_digests(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of learning."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.filter(_fold(3) != 1))
    return language.predict_language(
        docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text"), model).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document; a fifth of the documents is held out of learning."""
    docs = _table(spark, folder, "documents")
    model = class_lm.learn_classes(docs.filter(_fold(5) != 1))
    return class_lm.score_texts(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, whole or edited."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of learning."""
    docs, labels = (_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.learn_toxicity(docs, labels.filter(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words keep most company."""
    return phrases.collocations(_table(spark, folder, "documents"))


def near_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group that near fingerprints link it to."""
    return near_marks.near_marks(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding, a row each."""
    return whitening.component_rows(whitening.whiten(_table(spark, folder, "embeddings")))
