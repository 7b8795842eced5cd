"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.  All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import bpe, language, lines, mixing, simhash
from tierflow.llm.storage import bound_batches, materialize, read_texts

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and label the others with the language found."""
    bound_batches(spark)
    found = docs.withColumn("_found", language.predict_language(F.col("text"), language.learn_from_documents(docs)))
    known = found.where((F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("_found.lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that are similar to an earlier line; documents of which nothing is left go."""
    cleaned = lines.drop_repeated_lines(docs, "doc_id", "text")
    cleaned = cleaned.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(mixing.WORD))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of SimHash near-duplicates."""
    groups = simhash.simhash_groups(docs, "doc_id", "text")
    dropped = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that their sources reach their target weights."""
    return mixing.mix_documents(docs, mixing.SOURCE_WEIGHTS, mixing.TOTAL_SHARE).select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    bound_batches(spark)
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.withColumn("ids", bpe.encode_text(F.col("text"), tokenizer))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
