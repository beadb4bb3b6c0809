"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the session, the documents that the one before kept and the folder of the input
tables.  A document is a row with its own doc_id; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontaminate, jaccard, language, packing, pii
from orderlake.llm.staging import keep_batches_small, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A text of which the learned languages explain less than this share is in none of them.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts in a language that the documents' own labels teach; without labels, keep all with letters."""
    keep_batches_small(spark)
    docs = docs.select(*COLUMNS)
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.predict_language(docs, model)
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*COLUMNS)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates keep the document with the smallest id."""
    groups = jaccard.near_duplicates(docs.filter("doc_id is not null"))
    return docs.select(*COLUMNS).join(groups.filter("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontaminate.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select(*COLUMNS).join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind; n_chars follows."""
    keep_batches_small(spark)
    masked = pii.with_spans(docs.select(*COLUMNS), redact=True)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    keep_batches_small(spark)
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
