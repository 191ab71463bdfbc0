"""Queries that run the operators with their production settings on the full tables of a corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, toxic)
and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from ferrocast.llm.hamming_search import find_nearest_codes, binarize_vector
from ferrocast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from ferrocast.llm.mixing import MixPlan, round_robin_weights, mix_sources
from ferrocast.llm.packing import pack_documents
from ferrocast.llm.sharding import shard_documents, stored_size
from ferrocast.llm.simhash import find_near_duplicate_groups
from ferrocast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from ferrocast.llm.vector_search import find_nearest_vectors

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Brute-force DuckDB equivalent of hamming_neighbours. Assumes all vectors have the same length.
HAMMING_NEIGHBOURS_SQL = """
WITH codes AS (
    SELECT vec_id,
           array_to_string([CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE len(embedding) > 0
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY bit_count(xor(q.code, c.code)), c.vec_id)::INT AS rank,
       c.vec_id,
       bit_count(xor(q.code, c.code))::INT AS distance
FROM codes q JOIN codes c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model, holding out 25% of the documents for evaluation."""
    return fit_language_model(docs.where(~_is_language_holdout()))


def train_corpus_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out 20% of the labels for evaluation."""
    return fit_toxicity_model(docs, labels.where(~_is_toxicity_holdout()))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with round-robin source weights of 1, 2 and 3, and at most three epochs per source."""
    return mix_sources(docs, round_robin_weights([1, 2, 3]), share=1.0, max_epochs=3)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences.

    The byte-level BPE vocabulary is read from the local ``tokenizer_dir``, which defaults to $TOKENIZER_DIR.
    """
    vocab_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    ).absolute()
    return pack_documents(docs, f"file://{vocab_path}", capacity=2048, end_id=0)


def hamming_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the exact 10 nearest neighbours of every 50th embedding, by Hamming distance between sign codes."""
    codes = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", binarize_vector(col("embedding")).alias("code")
    )
    return find_nearest_codes(
        codes.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"),
        codes,
        k=10,
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = identify_languages(docs, train_corpus_language_model(docs))
    return predictions.select(
        "doc_id", _is_language_holdout(), "lang_pred", "score", "ambiguous"
    )


def inner_product_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours of every 20th embedding, by inner product."""
    items = read_table(spark, corpus_dir, "embeddings").select("vec_id", "embedding")
    return find_nearest_vectors(
        items.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"),
        items,
        k=20,
    )


def sequence_packing(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    segments = pack_corpus(read_table(spark, corpus_dir, "documents"), tokenizer_dir)
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by bytes, colocating identical texts."""
    return shard_documents(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), shards=8
    ).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), MAX_BIT_DISTANCE, SHINGLE_WORDS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read_table(spark, corpus_dir, "documents")).counts()


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = score_toxicity(
        docs, train_corpus_toxicity_model(docs, read_table(spark, corpus_dir, "labels"))
    )
    return scored.select("doc_id", _is_toxicity_holdout(), "score", "predicted")
